"""Labelled documents that models may learn from, as a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_FOLD = 1
FOLDS = 3


def held_out(doc_id: Column) -> Column:
    """True for documents whose labels no model may learn; false without an id."""
    fold = F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS))
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    *columns: Column, max_chars: int = 20_000) -> list[tuple]:
    """Rows (label, *columns) of documents outside the held-out fold.

    Of each label, 0 and 1, at most `per_class` documents are drawn in the order
    of a hash of their id, so the draw is the same every time and its size has a
    bound. Documents over `max_chars` are not learned from. Null labels are left
    out; where rows of `labels` repeat an id, the highest label counts.
    """
    known = (labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
                   .groupBy(F.col("doc_id").alias("labelled_id"))
                   .agg(F.max(F.col(label)).alias("learned_label")))
    drawn = [known.where(F.col("learned_label") == value)
                  .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_class)
             for value in (0, 1)]
    sample = drawn[0].unionByName(drawn[1])
    # Only the asked columns meet the labels, under names of their own.
    texts = docs.where(F.length("text") <= max_chars).select(
        "doc_id", *[c.alias(f"column_{i}") for i, c in enumerate(columns)])
    rows = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
    picked = rows.select("doc_id", "learned_label", *[f"column_{i}" for i in range(len(columns))]).collect()
    return [tuple(r)[1:] for r in sorted(picked, key=lambda r: (r["doc_id"], str(tuple(r))))]
