"""Reading and writing the monitoring tables.

Every read passes an explicit schema (no inference) and returns a lazy
DataFrame, so filters and column lists given to `read_table` reach the Parquet
scan or the JDBC query. Except for a plain append, writes can be repeated: a
rerun replaces the rows it is responsible for instead of appending twice.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewatch import schemas
from storewatch.functions.text import norm_feed
from storewatch.session import materialize


def table_path(base_dir: str, name: str) -> str:
    """Location of a table inside a folder of tables: `<base_dir>/<name>.parquet`."""
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder, with its declared schema."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_table(spark: SparkSession, source: str, where=None, columns=None,
               fmt: str = "parquet", schema=None, jdbc_options: dict | None = None
               ) -> DataFrame:
    """Scan a stored table with an optional predicate and column list.

    `source` is a path (Parquet/ORC/JSON) or, with fmt='jdbc', a table name.
    For JDBC pass `jdbc_options` such as url, user, password, driver and, for
    parallel reads, partitionColumn/lowerBound/upperBound/numPartitions. The
    predicate and projection are pushed into the source by Catalyst.
    """
    if fmt == "jdbc":
        opts = dict(jdbc_options or {})
        opts.setdefault("dbtable", source)
        df = spark.read.format("jdbc").options(**opts).load()
    else:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(source)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def is_written(spark: SparkSession, target: str) -> bool:
    """Whether Spark has finished a write to the folder `target` at least once."""
    done = spark._jvm.org.apache.hadoop.fs.Path(target + "/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def append_table(df: DataFrame, target: str, fmt: str = "parquet",
                 partition_by=None, jdbc_options: dict | None = None,
                 batchsize: int = 10000) -> None:
    """Append rows to a stored table (Parquet folder or JDBC table, in bulk)."""
    if fmt == "jdbc":
        opts = dict(jdbc_options or {})
        opts.setdefault("dbtable", target)
        opts.setdefault("batchsize", str(batchsize))
        df.write.format("jdbc").options(**opts).mode("append").save()
        return
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)


def overwrite_partitions(df: DataFrame, target: str, partition_by, fmt: str = "parquet"
                         ) -> None:
    """Replace exactly the partitions present in `df`; other partitions stay.

    Dynamic partition overwrite makes the write safe to repeat: a rerun with the
    same rows leaves the same files. A partition that should become empty must
    be written by the caller as its own (empty) replacement, since dynamic
    overwrite only touches partitions that receive rows.
    """
    (df.write.mode("overwrite").format(fmt)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .save(target))


def replace_keys(rows: DataFrame, replaced: DataFrame, target: str, day: str, keys: dict
                 ) -> None:
    """Replace the stored rows that share a key with `replaced`; all other rows stay.

    `target` is partitioned by the date column `day`, and only the days of those
    keys are read and written again. `keys` maps each key column of `replaced` to
    its expression over the stored rows. A day left without rows keeps one row of
    nulls, which `without_blanks` skips: an overwrite leaves a partition that gets
    no row as it was. Rerunning a load changes nothing.
    """
    spark = rows.sparkSession
    keys = keys | {day: F.col(day)}
    replaced = replaced.select(*keys).distinct()
    days = [r[0] for r in replaced.select(day).distinct().collect()]
    on_days = F.col(day).isin([d for d in days if d is not None])
    if None in days:
        on_days = on_days | F.col(day).isNull()
    try:
        stored = without_blanks(spark.read.schema(rows.schema).parquet(target), day).where(on_days)
        named = replaced.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = reduce(and_, [e.eqNullSafe(F.col(f"_{k}")) for k, e in keys.items()])
        rows = materialize(stored.join(named, same, "left_anti").unionByName(rows))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = materialize(rows)
    held = rows.select(F.col(day).alias("_held")).distinct()
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name != day]
    emptied = (replaced.select(day).distinct()
                       .join(held, F.col(day).eqNullSafe(F.col("_held")), "left_anti")
                       .select(*blank, day))
    overwrite_partitions(rows.unionByName(emptied), target, [day])


def without_blanks(stored: DataFrame, day: str) -> DataFrame:
    """Stored rows without those that only mark an emptied day."""
    return stored.where(reduce(or_, [F.col(c).isNotNull() for c in stored.columns if c != day]))


def write_lag_history(history: DataFrame, target: str, replace_all: bool = True,
                      replaced: DataFrame | None = None) -> None:
    """Store lag history partitioned by the calendar day of its cut-off.

    With `replace_all` (a backfill) the whole table is replaced. Otherwise only
    the snapshots (region, feed, cut_off) named by `replaced` are, by default those
    present in `history`; name a snapshot without rows there to empty it. Either
    way a rerun leaves the same rows instead of appending twice.
    """
    cols = [f.name for f in schemas.LAG_HISTORY.fields]
    day = F.to_date("cut_off").alias("cut_off_day")
    out = history.select(*cols, day)
    if replace_all:
        out.write.mode("overwrite").partitionBy("cut_off_day").parquet(target)
        return
    snapshots = (history if replaced is None else replaced).select(
        "region", norm_feed("feed").alias("feed"), "cut_off", day)
    replace_keys(out, snapshots, target, "cut_off_day",
                 {"region": F.col("region"), "feed": norm_feed("feed"), "cut_off": F.col("cut_off")})


def read_lag_history(spark: SparkSession, target: str, where=None) -> DataFrame:
    """Read history written by `write_lag_history`; filters on cut_off_day prune days."""
    schema = T.StructType(list(schemas.LAG_HISTORY.fields)
                          + [T.StructField("cut_off_day", T.DateType())])
    df = without_blanks(spark.read.schema(schema).parquet(target), "cut_off_day")
    if where is not None:
        df = df.where(where)
    return df.select(*[f.name for f in schemas.LAG_HISTORY.fields])


def write_daily_versions(rows: DataFrame, target: str, columns, replace_all: bool = False,
                         replaced: DataFrame | None = None) -> None:
    """Store a daily version table partitioned by load date.

    Without `replace_all` only the (region, day of loaded_at) pairs named by
    `replaced` are replaced, by default those present in `rows`.
    """
    day = F.to_date("loaded_at").alias("load_date")
    out = rows.select(*columns, day)
    if replace_all:
        out.write.mode("overwrite").partitionBy("load_date").parquet(target)
        return
    loads = (rows if replaced is None else replaced).select("region", day)
    replace_keys(out, loads, target, "load_date", {"region": F.col("region")})


def read_daily_versions(spark: SparkSession, target: str, columns) -> DataFrame:
    """Read a table written by `write_daily_versions`."""
    return without_blanks(spark.read.parquet(target), "load_date").select(*columns)
