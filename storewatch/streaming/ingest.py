"""Keep every monitoring table current as captures arrive as a stream.

`start_ingest` reads capture files with Structured Streaming and hands each
micro-batch to `apply_captures` through `foreachBatch`. The streaming checkpoint
records which files were consumed, so a restarted query resumes where it
stopped. Captures already in the outcome ledger are skipped, so a replayed batch
or a capture delivered twice changes nothing. A static batch of captures goes
the same way.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from storewatch import schemas
from storewatch.operators import filters, grid
from storewatch.sources.specs import ReportSpec
from storewatch.streaming.tables import Batch, MonitoringTables


def apply_captures(tables: MonitoringTables, captures: DataFrame, specs: dict[str, ReportSpec],
                   window: tuple[str, str] | None = None) -> MonitoringTables:
    """Parse captures once and bring every table up to date with those not applied before."""
    if window is not None:
        captures = filters.in_collection_window(captures, "captured_at", *window)
    parsed = grid.parse_captures(captures, specs)
    if tables.written("ledger"):
        parsed = parsed.join(tables.ledger().select("capture_id"), "capture_id", "left_anti")
    new = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch = Batch(new, specs)
        if batch.days:
            tables.apply(batch)
    finally:
        new.unpersist()
    return tables


def capture_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None, recursive: bool = False
                   ) -> DataFrame:
    """Captures as a stream of Parquet files landing in `source_dir`.

    With `recursive`, files in sub-folders (one per delivery, say) count too.
    """
    reader = (spark.readStream.schema(schemas.CAPTURES)
                              .option("pathGlobFilter", glob)
                              .option("recursiveFileLookup", str(recursive).lower()))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_ingest(spark: SparkSession, stream: DataFrame, tables: MonitoringTables,
                 specs: dict[str, ReportSpec], checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None, window=None):
    """Start the ingest query; returns the StreamingQuery."""
    def each_batch(batch: DataFrame, _: int) -> None:
        apply_captures(tables, batch, specs, window)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
