"""Quality rules: plain text statistics, and how much of a text is content line by line.

A linear-chain conditional random field labels each line as content or
boilerplate. A line's own features speak for either label, and neighbouring
lines tend to share theirs. Viterbi decoding finds the best labelling of all
lines together. A text is kept if content lines hold at least half of its
characters, unless it fails the plain rules first.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewatch.llm.labels import labelled_sample
from storewatch.llm.text import Words, by_slice, shingle_hashes

LEAST_WORDS = 50
#: Most words, in percent, that may lie in repeated runs of `RUN_WORDS` words.
MOST_REPEATED = 50
RUN_WORDS = 3
CONTENT_SHARE = 0.5
#: Labelled texts learned from, for each label, and the most lines of one.
PER_CLASS = 1000
MOST_LINES = 64
CONTENT, BOILERPLATE = 0, 1

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_WHITE = " \t\n\v\f\r"


def line_features(lines: list[str]) -> np.ndarray:
    """Features of lines that have words, in order: shares and marks between 0 and 1."""
    rows, seen = [], set()
    for line in lines:
        words = line.split()
        n = max(1, len(words))
        stops = line.count(".") + line.count(",")
        rows.append((
            1.0,
            min(1.0, len(_SYMBOLS.findall(line)) / n),
            min(1.0, line.count("!") / n),
            float(line.isupper()),
            float(n <= 3),
            min(1.0, len(line) / n / 20),
            min(1.0, 5 * stops / n),
            float(line in seen),
        ))
        seen.add(line)
    return np.array(rows, float).reshape(-1, 8)


@dataclass
class LineModel:
    """A chain over two labels: weights of features per label, and of each pair of neighbours."""

    features: np.ndarray
    pairs: np.ndarray

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The labelling of all lines with the highest total weight; ties go to content."""
        own = (x @ self.features).tolist()
        (aa, ab), (ba, bb) = self.pairs.tolist()
        a, b = own[0]
        back = []
        for left, right in own[1:]:
            from_b_to_a, from_b_to_b = b + ba > a + aa, b + bb > a + ab
            back.append((from_b_to_a, from_b_to_b))
            a, b = (left + (b + ba if from_b_to_a else a + aa),
                    right + (b + bb if from_b_to_b else a + ab))
        labels = [int(b > a)]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return np.array(labels[::-1])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def fit_chain(texts: list[np.ndarray], labels: list[int], steps: int = 150) -> LineModel:
    """Maximum likelihood of the lines' labels by gradient ascent, all texts side by side."""
    longest, width = max(map(len, texts)), texts[0].shape[1]
    x = np.zeros((longest, len(texts), width))
    for i, lines in enumerate(texts):
        x[:len(lines), i] = lines
    real = np.arange(longest)[:, None] < np.array([len(t) for t in texts])
    linked = real[1:]
    truth = np.eye(2)[np.array(labels)]
    features, pairs = np.zeros((width, 2)), np.zeros((2, 2))
    wanted = np.einsum("tnf,nk->fk", x, truth)
    wanted_pairs = np.einsum("tn,nj,nk->jk", linked.astype(float), truth, truth)
    n = real.sum()
    for _ in range(steps):
        own = x @ features
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[0] = own[0]
        for t in range(1, longest):
            step = own[t] + _log_sum(ahead[t - 1][:, :, None] + pairs, 1)
            ahead[t] = np.where(real[t][:, None], step, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            step = _log_sum(pairs + (own[t + 1] + behind[t + 1])[:, None, :], 2)
            behind[t] = np.where(real[t + 1][:, None], step, 0)
        total = _log_sum(ahead[-1], 1)
        share = np.exp(ahead + behind - total[:, None]) * real[:, :, None]
        both = np.exp(ahead[:-1, :, :, None] + pairs + (own[1:] + behind[1:])[:, :, None, :]
                      - total[:, None, None]) * linked[:, :, None, None]
        features += 4 * ((wanted - np.einsum("tnf,tnk->fk", x, share)) / n - 1e-3 * features)
        pairs += 4 * ((wanted_pairs - both.sum((0, 1))) / n - 1e-3 * pairs)
    return LineModel(features, pairs)


def worded_lines(text: str) -> list[str]:
    return [line for line in text.split("\n") if line.strip(_WHITE)]


def learn_lines(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> LineModel:
    """Learn from whole texts: lines of good ones are content, of bad ones boilerplate.

    Texts of more than `MOST_LINES` lines are not learned from. Without both
    labels, every line is content.
    """
    sample = [(quality, worded_lines(text)) for quality, text in
              labelled_sample(docs, labels, "quality", per_class, F.col("text"))]
    sample = [(quality, lines) for quality, lines in sample if 0 < len(lines) <= MOST_LINES]
    if len({quality for quality, _ in sample}) < 2:
        return LineModel(np.zeros((8, 2)), np.zeros((2, 2)))
    return fit_chain([line_features(lines) for _, lines in sample],
                     [CONTENT if quality else BOILERPLATE for quality, _ in sample])


_FIELDS = [("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
           ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("content_share", pa.float64())]


def repeated_words(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and those of them in runs that occur in it twice or more."""
    words = Words(part, lower=False)
    counts = np.diff(words.bounds)
    hashes, bounds = shingle_hashes(words, RUN_WORDS, 0)
    owner = np.repeat(np.arange(len(part)), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again = np.zeros(len(hashes), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first = (np.arange(len(hashes)) - bounds[owner] + words.bounds[owner])[again]
    inside = np.zeros(counts.sum(), bool)
    for i in range(RUN_WORDS):
        inside[first + i] = True
    total = np.concatenate([[0], np.cumsum(inside)])
    return counts, total[words.bounds[1:]] - total[words.bounds[:-1]]


def line_statistics(text: Column, model: LineModel) -> Column:
    """Column with the plain counts of whole texts and the share of characters in content lines.

    A text without words has zero counts and no content.
    """

    def of(part: pa.Array) -> pa.Array:
        rows = []
        for value, n_words, repeated in zip(part, *repeated_words(part)):
            value = value.as_py() or ""
            lines = worded_lines(value)
            chars = np.array([len(line) for line in lines])
            content = (model.decode(line_features(lines)) == CONTENT) if lines else chars
            rows.append((int(n_words), len(value) - sum(map(value.count, _WHITE)),
                         len(_SYMBOLS.findall(value)), len(lines) - len(set(lines)), int(repeated),
                         float(chars[content].sum() / chars.sum()) if lines else 0.0))
        columns = zip(*rows)
        return pa.StructArray.from_arrays(
            [pa.array(c, kind) for c, (_, kind) in zip(columns, _FIELDS)], fields=[
                pa.field(*f) for f in _FIELDS])

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                 "n_repeat_words long, content_share double")
    def measure(texts: pa.Array) -> pa.Array:
        return by_slice(texts, of, pa.struct(_FIELDS))

    return measure(text)


def rule_report(docs: DataFrame, model: LineModel) -> DataFrame:
    """Counts of every row of `docs`, whether it fails the plain rules, and whether it is kept."""
    rows = docs.select("doc_id", line_statistics(F.col("text"), model).alias("m")).select("doc_id", "m.*")
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    return rows.select(
        "doc_id", *[name for name, _ in _FIELDS[:-1]], failed.alias("base_failed"),
        (~failed & (F.col("content_share") >= CONTENT_SHARE)).alias("kept"), "content_share")
