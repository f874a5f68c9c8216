"""Small made-up documents, with the odd rows that every operator must take."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, d string, place string"


def sentences(seed: int, n: int) -> str:
    draw = random.Random(seed)
    words = ["stone", "river", "lamp", "quiet", "market", "green", "walks", "under", "seven", "paper",
             "window", "carries", "old", "music", "north", "bread", "letter", "garden", "slow", "train"]
    return " ".join(draw.choice(words) + (f"{draw.randrange(10**4)}" if draw.random() < 0.2 else "")
                    for _ in range(n))


def documents(spark, texts):
    """Documents from (doc_id, text); two extra columns clash with names used inside operators."""
    return spark.createDataFrame(
        [(i, t, "en", "made-up", None if t is None else len(t), "x", "y") for i, t in texts], SCHEMA)


def odd_texts():
    """Null, empty, blank, non-Latin, very long and repeated texts."""
    long = sentences(5, 30_000)
    return [(1, None), (2, ""), (3, " \n\t "), (4, "é ß 漢字 😀"), (5, long), (6, long), (6, long),
            (7, sentences(7, 60)), (None, sentences(7, 60)), (8, "a" * 500), (9, sentences(5, 80) + "\nend")]


def empty(spark):
    return documents(spark, []).where(F.lit(False))
