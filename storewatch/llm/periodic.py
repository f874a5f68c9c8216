"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words with a smallest period q that covers at least four
periods and six words, and that no neighbouring word extends. Runs come from a
dictionary of basic factors: all word sequences of length 1, 2, 4, 8 and so on
get a name each, equal sequences the same one, and the names of one length are
pairs of names of the length before. Where a sequence occurs again within twice
its length, the distance to that successor proposes a period. Neighbouring
positions with one distance form an arithmetic progression of occurrences and
make one proposal, which is extended word by word as far as the period holds.
The same run proposed at several lengths counts once.

Names are told apart by text, and only sequences that occur in their text more
than once are named at the next length. Few are left after the first lengths,
so the work stays in proportion to the text. Many texts are worked on at once,
in slices of a few megabytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewatch.llm.text import Words, by_slice

LEAST_WORDS = 6
LEAST_PERIODS = 4

_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_ARROW = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])
_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_DIGEST = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: binary>"


def word_names(words: Words) -> np.ndarray:
    """A number for each word, equal words of a text the same, with one of its own after each text."""
    offsets = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int64)
    letters = np.frombuffer(words.bytes, np.uint8)
    each = pa.LargeStringArray.from_buffers(
        len(words.start), pa.py_buffer(offsets), pa.py_buffer(letters[letters != 0x20].tobytes()))
    names = each.dictionary_encode().indices.to_numpy().astype(np.int64)
    texts = np.arange(len(words.bounds) - 1)
    names += np.repeat(texts, np.diff(words.bounds)) * (len(names) + 1)
    return np.insert(names, words.bounds[1:], texts * (len(names) + 1) + len(names))


def _stretches(names: np.ndarray) -> np.ndarray:
    """Proposed (start, end, period): at each length, positions in a row with one distance to their successor."""
    found = [np.zeros((0, 3), np.int64)]
    place, length = np.arange(len(names)), 1
    while True:
        order = np.argsort(names, kind="stable")
        again = names[order[1:]] == names[order[:-1]]
        step = np.where(again, place[order[1:]] - place[order[:-1]], 0)
        near = (step > 0) & (step <= 2 * length)
        ahead = np.zeros(len(place), np.int64)
        ahead[order[:-1][near]] = step[near]
        first = np.flatnonzero(ahead)
        if len(first):
            new = np.ones(len(first), bool)
            new[1:] = (np.diff(place[first]) > 1) | (np.diff(ahead[first]) != 0)
            starts = np.flatnonzero(new)
            lasts = np.append(starts[1:], len(first)) - 1
            period = ahead[first[starts]]
            found.append(np.stack([place[first[starts]], place[first[lasts]] + length + period, period], 1))
        alive = np.zeros(len(place), bool)
        alive[order[1:][again]] = alive[order[:-1][again]] = True
        place, names = place[alive], names[alive]
        if not len(place):
            break
        half = np.searchsorted(place, place + length)
        half[half == len(place)] = 0
        whole = place[half] == place + length
        _, codes = np.unique(names, return_inverse=True)
        names = codes[whole] * (len(codes) + 1) + codes[half[whole]]
        place, length = place[whole], 2 * length
    return np.concatenate(found)


def _extended(names: np.ndarray, start: int, end: int, period: int) -> tuple[int, int, int]:
    """The stretch as far as words `period` apart stay the same in both directions."""
    step = 64
    while end < len(names):
        size = min(step, len(names) - end)
        differ = np.flatnonzero(names[end:end + size] != names[end - period:end - period + size])
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + size, 2 * step
    step = 64
    while start > 0:
        size = min(step, start)
        differ = np.flatnonzero(names[start - size:start] != names[start - size + period:start + period])
        if len(differ):
            start += int(differ[-1]) + 1 - size
            break
        start, step = start - size, 2 * step
    return start, end, period


def periodic_runs(names: np.ndarray) -> np.ndarray:
    """All runs (start, end, period) among named words, by start, then period."""
    proposed = _stretches(names)
    # A run spans enough periods that some length proposes at least a third of it.
    proposed = proposed[3 * (proposed[:, 1] - proposed[:, 0]) >= LEAST_PERIODS * proposed[:, 2]]
    runs = {_extended(names, *row) for row in proposed.tolist()}
    kept = [r for r in runs if r[1] - r[0] >= max(LEAST_WORDS, LEAST_PERIODS * r[2])]
    return np.array(sorted(kept, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _of_texts(texts: pa.Array, digest: bool) -> pa.Array:
    words = Words(texts, lower=False)
    count = len(texts)
    bounds = words.bounds
    shifted = bounds + np.arange(count + 1)  # one more name after each text
    runs = periodic_runs(word_names(words)) if len(words.start) else np.zeros((0, 3), np.int64)
    owner = np.searchsorted(shifted, runs[:, 0], side="right") - 1
    by_text = np.searchsorted(owner, np.arange(count + 1))
    dropped = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2] - owner, 1)
    np.add.at(dropped, runs[:, 1] - owner, -1)
    kept = np.cumsum(dropped)[:-1] == 0
    out = []
    for i in range(count):
        a, b = int(bounds[i]), int(bounds[i + 1])
        if by_text[i] == by_text[i + 1]:
            text = words.bytes[words.start[a]:words.end[b - 1]] if b > a else b""
        else:
            own = np.flatnonzero(kept[a:b]) + a
            text = b" ".join(words.bytes[s:e] for s, e in zip(words.start[own].tolist(), words.end[own].tolist()))
        out.append(hashlib.sha256(text).digest() if digest else text.decode())
    lists = pa.StructArray.from_arrays(
        [runs[:, 0] - shifted[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], fields=list(_RUN))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(by_text.astype(np.int32), lists), pa.array(out)], names=["runs", "collapsed"])


def _column(text, digest: bool):
    kind = pa.struct([_ARROW[0], ("collapsed", pa.binary())]) if digest else _ARROW

    @F.arrow_udf(_DIGEST if digest else _TYPE)
    def found(texts: pa.Array) -> pa.Array:
        return by_slice(texts, lambda part: _of_texts(part, digest), kind)

    return found(text)


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with `runs` (start, length, period of each run, in words) and `collapsed`.

    `collapsed` holds the text's words, joined by single spaces, without those
    that only repeat a run's first period. Null, empty and blank texts have no
    runs and collapse to an empty text. Columns of those two names are replaced;
    repeated rows are treated alike, and an empty table stays empty.
    """
    found = _column(F.col(text_col), digest=False)
    return (docs.drop("runs", "collapsed").withColumn("runs", found)
                .withColumn("collapsed", F.col("runs.collapsed")).withColumn("runs", F.col("runs.runs")))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its runs, the longest of them, and digests.

    (doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256). The longest run is the first of equal length, then that
    of the smaller period; the four columns are null without a run.
    `runs_sha256` covers `start,length,period` of every run, one a line. Odd
    rows count as in `collapse_runs`; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), _column(F.col(text_col), digest=True).alias("found"))
    runs = F.col("found.runs")
    best = F.array_min(F.transform(runs, lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(
        ",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    return rows.select("doc_id", "found", best.alias("best"), lines.alias("lines")).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "best.start", (-F.col("best.shorter")).alias("length"),
        "best.period", F.expr("(1000 * -best.shorter) div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.lower(F.hex("found.collapsed")).alias("collapsed_sha256"))
