"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept, and every stage but the
last returns the same columns. The folder also holds the labels that the
toxicity model learns from and the benchmark that must not leak.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewatch.llm.decontaminate import remove_contaminated
from storewatch.llm.packing import pack_documents
from storewatch.llm.personal import redact_documents
from storewatch.llm.simhash import drop_near_duplicates
from storewatch.llm.stored import stored
from storewatch.llm.toxicity import learn_toxicity, remove_toxic
from storewatch.sources.tables import load_table

#: Rows that Spark hands to a Python worker at a time. Documents are long, and with
#: Spark's default of 10,000 a few batches in flight fill an executor's memory.
BATCH_ROWS = 1000


def _in_small_batches(docs: DataFrame) -> DataFrame:
    """`docs`, after setting the session's batch size for the stages to come."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return docs


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = learn_toxicity(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels"))
    return remove_toxic(_in_small_batches(docs), model)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(_in_small_batches(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return remove_contaminated(_in_small_batches(docs), load_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their personal data replaced by its kind."""
    return redact_documents(_in_small_batches(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences."""
    return pack_documents(_in_small_batches(docs))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each result written and read again before the next."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
