"""The whole pipeline over a small folder of documents."""

import os

import corpus_pipeline
from tests.conftest import data_root


def test_stages_hand_on_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        assert 0.7 * before < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.packing(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before
