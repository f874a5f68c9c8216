"""The operators applied to the tables of a folder: documents, labels, pages and benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewatch.llm.decontaminate import contaminated
from storewatch.llm.divergence import source_divergence
from storewatch.llm.line_rules import learn_lines, rule_report
from storewatch.llm.minhash import near_duplicate_sets
from storewatch.llm.packing import pack_documents
from storewatch.llm.personal import personal_report
from storewatch.llm.quality import learn_quality, quality_report
from storewatch.llm.repeats import remove_repeats
from storewatch.llm.secrets import secret_report
from storewatch.llm.simhash import near_duplicates
from storewatch.llm.toxicity import learn_toxicity, toxicity_report
from storewatch.llm.wrappers import main_text
from storewatch.sources.tables import load_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the bytes removed because an earlier document has them, and a digest of the rest."""
    return remove_repeats(load_table(spark, folder, "documents"), with_bytes=False)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(load_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, one row per item."""
    return contaminated(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_report(load_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = load_table(spark, folder, "documents")
    return toxicity_report(docs, learn_toxicity(docs, load_table(spark, folder, "labels")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_report(load_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether quality rules keep it."""
    docs = load_table(spark, folder, "documents")
    return rule_report(docs, learn_lines(docs, load_table(spark, folder, "labels"))).drop("content_share")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(load_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in training sequences."""
    return pack_documents(load_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = load_table(spark, folder, "documents")
    return quality_report(docs, learn_quality(docs, load_table(spark, folder, "labels")))


def near_duplicate_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by shared word shingles, and whether it stays."""
    found = near_duplicate_sets(load_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_terms(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language stand apart, and by which terms."""
    return source_divergence(load_table(spark, folder, "documents"))
