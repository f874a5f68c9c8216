"""Trained models: accuracy on held-out rows, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from storewatch.llm.labels import held_out, labelled_sample
from storewatch.llm.line_rules import learn_lines, rule_report
from storewatch.llm.quality import learn_quality, quality_report
from storewatch.llm.simhash import drop_near_duplicates
from storewatch.llm.toxicity import Network, learn_toxicity, remove_toxic, toxicity_report
from tests.conftest import data_root
from tests.llm.rows import documents, empty, odd_texts


def tables(spark):
    folder = os.path.join(data_root(), "sf0.1")
    return (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))


def held_out_hits(report, labels, label, verdict):
    rows = report.join(labels, "doc_id").where(held_out(report["doc_id"]) & labels[label].isNotNull())
    rows = rows.select(label, verdict).collect()
    return [sum(bool(v) == bool(y) for y, v in rows if y == c) / sum(y == c for y, _ in rows) for c in (0, 1)]


def test_network_gradients_match_differences():
    draw, network = np.random.default_rng(1), Network(1)
    network.weights = {k: w.astype(float) for k, w in network.weights.items()}
    x, mask = draw.normal(size=(5, 3, 4)), np.ones((5, 3), bool)
    mask[3:, 1] = False
    x *= mask[:, :, None]
    labels = np.array([0.0, 1.0, 1.0])

    def loss():
        z = network.logits(x, mask)
        return float(np.mean(np.log1p(np.exp(z)) - labels * z))

    for name, slope in network.gradients(x, mask, labels).items():
        weights = network.weights[name].reshape(-1)
        for i in range(0, len(weights), 7):
            kept = weights[i]
            weights[i] = kept + 1e-3
            above = loss()
            weights[i] = kept - 1e-3
            below = loss()
            weights[i] = kept
            assert abs((above - below) / 2e-3 - slope.reshape(-1)[i]) < 1e-3, name


def test_toxicity(spark):
    docs, labels = tables(spark)
    model = learn_toxicity(docs, labels)
    clean, toxic = held_out_hits(toxicity_report(docs, model), labels, "toxic", "predicted")
    assert clean > 0.97 and toxic > 0.8
    odd = documents(spark, odd_texts())
    rows = toxicity_report(odd, model).collect()
    assert len(rows) == len(odd_texts()) and all(0 <= r["score"] <= 1 for r in rows)
    assert remove_toxic(odd, model).columns == odd.columns
    assert toxicity_report(empty(spark), model).count() == 0
    unlearned = learn_toxicity(docs, labels.where("false"))
    assert {r["score"] for r in toxicity_report(odd, unlearned).collect()} == {0.0}


def test_quality(spark):
    docs, labels = tables(spark)
    model = learn_quality(docs, labels)
    assert min(held_out_hits(quality_report(docs, model), labels, "quality", "predicted")) > 0.97
    rows = quality_report(documents(spark, odd_texts()), model).collect()
    assert len(rows) == len(odd_texts()) and all(0 <= r["score"] <= 1 for r in rows)
    assert quality_report(empty(spark), model).count() == 0
    assert learn_quality(docs, labels.where("false")).rules == []


def test_line_rules(spark):
    docs, labels = tables(spark)
    model = learn_lines(docs, labels)
    report = rule_report(docs, model)
    junk, good = held_out_hits(report.where("not base_failed"), labels, "quality", "kept")
    assert junk > 0.9 and good > 0.97
    made_up = [(70, "a b c d\na b c d\n \n \nx # |"), (71, "one two")]
    rows = {r["doc_id"]: r for r in rule_report(documents(spark, odd_texts() + made_up), model).collect()}
    assert rows[70][:7] == (70, 11, 11, 2, 1, 8, True)
    assert rows[1][:7] == (1, 0, 0, 0, 0, 0, True) and not rows[1]["kept"]
    assert rule_report(empty(spark), model).count() == 0


def test_helper_columns_may_clash_with_those_of_documents(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(40)])
    for name in ("learned_label", "labelled_id", "component_id", "kept_id", "print"):
        docs = docs.withColumn(name, F.lit(7))
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    drawn = labelled_sample(docs, labels, "toxic", 5, F.col("text"))
    assert sorted(label for label, _ in drawn) == [0] * 5 + [1] * 5
    assert drop_near_duplicates(docs).columns == docs.columns
