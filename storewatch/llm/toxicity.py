"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Every word enters the network by two kinds of evidence: the word as a whole,
and its character n-grams, which also tell inflected and compounded forms that
no labelled text contains. Evidence is the smoothed log-odds of a feature
between toxic and other labelled texts. While the network trains, each text's
evidence comes from texts of other folds, so rare words carry no label.

A text is cut into overlapping windows that together cover all of it. The
network reads a window in both directions, attention pools its states into one
score, and the highest-scoring window decides. Training follows the same rule:
of each text, the window that scores highest at the time is learned from.
Training is numpy on a bounded sample; scoring runs inside Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewatch.llm.labels import held_out, labelled_sample
from storewatch.llm.text import NOT_ALPHANUMERIC, Words, by_slice, xxh64

THRESHOLD = 0.7
#: Bytes of text scored at a time; windows and their states take many times as much.
SLICE_BYTES = 1 << 20
#: Labelled texts learned from, for each label.
PER_CLASS = 1500
WINDOW, STRIDE = 48, 32
STATES = 6
BUCKETS = 1 << 18
NGRAMS = (4, 5)
FOLDS = 5
INPUTS = 4
#: Windows that go through the network together.
BATCH = 4096


class Vocabulary:
    """The distinct words of some texts, and the evidence buckets of each.

    A word's buckets are one for the whole word and one for each of its
    character n-grams, taken over its bytes with a mark at either end.
    """

    def __init__(self, column: pa.Array):
        words = Words(pc.utf8_lower(column), NOT_ALPHANUMERIC)
        hashes = xxh64(words.bytes, words.start, words.end, 0)
        distinct, first, self.ids = np.unique(hashes, return_index=True, return_inverse=True)
        #: Text i has the words ids[bounds[i]] to ids[bounds[i + 1]].
        self.bounds = words.bounds
        self.whole = (distinct % np.uint64(BUCKETS)).astype(np.int64)
        size = words.end[first] - words.start[first] + 2
        end = np.cumsum(size)
        place = np.arange(size.sum()) - np.repeat(end - size, size)
        data = np.frombuffer(words.bytes + b" ", np.uint8)
        inner = (place > 0) & (place < np.repeat(size, size) - 1)
        marked = np.full(len(place) + max(NGRAMS), ord("<"), np.uint32)
        marked[np.flatnonzero(inner)] = data[(np.repeat(words.start[first] - 1, size) + place)[inner]]
        marked[end - 1] = ord(">")
        left = np.repeat(end, size) - np.arange(len(place))
        buckets, owners = [], []
        owner = np.repeat(np.arange(len(size)), size)
        for n in NGRAMS:
            at = np.flatnonzero(left >= n)
            code = np.full(len(at), n, np.uint32)
            for i in range(n):
                code = (code ^ marked[at + i]) * np.uint32(0x01000193)
            buckets.append((code ^ (code >> np.uint32(15))) % np.uint32(BUCKETS))
            owners.append(owner[at])
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        self.grams = np.concatenate(buckets)[order].astype(np.int64)
        #: Word i has the n-grams gram_bounds[i] to gram_bounds[i + 1]; a very short word has none.
        self.gram_bounds = np.searchsorted(owner[order], np.arange(len(size) + 1))

    def buckets_of(self, text: int) -> np.ndarray:
        """Every bucket that a text of the column has."""
        ids = np.unique(self.ids[self.bounds[text]:self.bounds[text + 1]])
        grams = [self.grams[self.gram_bounds[i]:self.gram_bounds[i + 1]] for i in ids.tolist()]
        return np.unique(np.concatenate([self.whole[ids], *grams]))

    def inputs(self, evidence: np.ndarray) -> np.ndarray:
        """The network's inputs: evidence of the word, and most, least and mean of its n-grams."""
        whole = evidence[self.whole]
        out = np.repeat(whole[:, None], INPUTS, axis=1)
        some = self.gram_bounds[1:] > self.gram_bounds[:-1]
        if some.any():
            found, first = evidence[self.grams], self.gram_bounds[:-1][some]
            out[some, 1] = np.maximum.reduceat(found, first)
            out[some, 2] = np.minimum.reduceat(found, first)
            out[some, 3] = np.add.reduceat(found, first) / np.diff(self.gram_bounds)[some]
        return out


def evidence_table(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """Log-odds of each feature by the texts that have it, smoothed towards none."""
    share = (n_toxic + 1) / (n_toxic + n_other + 2)
    seen = toxic + other
    rate = (toxic + 2 * share) / (seen + 2)
    rate = np.clip(rate, 1e-6, 1 - 1e-6)
    return (np.log(rate / (1 - rate)) - np.log(share / (1 - share))).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, one per direction, attention over their states, one logit."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        size = 3 * STATES
        self.weights = {
            **{f"{name}{side}": draw.normal(0, 0.4, shape).astype(np.float32)
               for side in "fb" for name, shape in (("w", (INPUTS, size)), ("u", (STATES, size)))},
            "bf": np.zeros(size, np.float32), "bb": np.zeros(size, np.float32),
            "a": draw.normal(0, 0.4, 2 * STATES).astype(np.float32),
            "v": draw.normal(0, 0.4, 2 * STATES).astype(np.float32),
            "c": np.zeros(1, np.float32),
        }

    def _read(self, x: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States after each word of windows x (time, window, input)."""
        w, s = self.weights, STATES
        inputs = x @ w["w" + side] + w["b" + side]
        state = np.zeros((x.shape[1], s), np.float32)
        out = np.empty((*x.shape[:2], s), np.float32)
        for t in range(len(x)) if side == "f" else reversed(range(len(x))):
            back = state @ w["u" + side]
            gates = _sigmoid(inputs[t, :, :2 * s] + back[:, :2 * s])
            update, reset = gates[:, :s], gates[:, s:]
            new = np.tanh(inputs[t, :, 2 * s:] + reset * back[:, 2 * s:])
            if keep is not None:
                keep.append((t, state, update, reset, new, back[:, 2 * s:]))
            state = new + update * (state - new)
            out[t] = state
        return out

    def logits(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        steps = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._read(x, side, steps[side]) for side in "fb"], axis=2)
        pull = np.where(mask, states @ self.weights["a"], -1e9)
        pull = np.exp(pull - pull.max(0))
        pull /= pull.sum(0)
        pooled = np.einsum("tn,tns->ns", pull, states)
        if keep is not None:
            keep.update(steps=steps, states=states, pull=pull, pooled=pooled)
        return pooled @ self.weights["v"] + self.weights["c"][0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        kept: dict = {}
        error = (_sigmoid(self.logits(x, mask, kept)) - labels).astype(np.float32) / len(labels)
        w, s = self.weights, STATES
        states, pull = kept["states"], kept["pull"]
        out = {"v": error @ kept["pooled"], "c": error.sum(keepdims=True)}
        towards = error[:, None] * w["v"]
        by_pull = np.einsum("ns,tns->tn", towards, states)
        by_pull = pull * (by_pull - (pull * by_pull).sum(0))
        out["a"] = np.einsum("tn,tns->s", by_pull, states)
        by_state = pull[:, :, None] * towards + by_pull[:, :, None] * w["a"]
        for side, part in (("f", slice(0, s)), ("b", slice(s, 2 * s))):
            u = w["u" + side]
            gw, gu, gb = (np.zeros_like(w[k + side]) for k in "wub")
            carried = np.zeros((x.shape[1], s), np.float32)
            for t, before, update, reset, new, back in reversed(kept["steps"][side]):
                total = carried + by_state[t, :, part]
                by_new = total * (1 - update) * (1 - new * new)
                by_update = total * (before - new) * update * (1 - update)
                by_reset = by_new * back * reset * (1 - reset)
                by_back = np.concatenate([by_update, by_reset, by_new * reset], axis=1)
                by_input = np.concatenate([by_update, by_reset, by_new], axis=1)
                gw += x[t].T @ by_input
                gb += by_input.sum(0)
                gu += before.T @ by_back
                carried = total * update + by_back @ u.T
            out |= {"w" + side: gw, "u" + side: gu, "b" + side: gb}
        return out


@dataclass
class ToxicityModel:
    evidence: np.ndarray
    network: Network | None
    #: Score where there is nothing to read, or nothing was learned.
    default: float = 0.0

    def scores(self, part: pa.Array) -> pa.Array:
        best = np.full(len(part), -np.inf)
        if self.network is not None:
            words = Vocabulary(part)
            inputs = words.inputs(self.evidence)
            for x, mask, owner in windows(inputs, words.ids, words.bounds):
                np.maximum.at(best, owner, self.network.logits(x, mask))
        return pa.array(np.where(np.isfinite(best), _sigmoid(best), self.default))


def windows(known: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
    """The overlapping windows that cover all texts, `BATCH` at a time.

    Yields their inputs (time, window, input), which of their words exist, and
    the text of each window.
    """
    starts, stops, owner = [], [], []
    for text, (at, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if end > at:
            first = np.arange(at, max(at + 1, end - WINDOW + STRIDE), STRIDE)
            starts.append(first)
            stops.append(np.minimum(first + WINDOW, end))
            owner.append(np.full(len(first), text))
    if not starts:
        return
    starts, stops, owner = map(np.concatenate, (starts, stops, owner))
    step = np.arange(WINDOW)[:, None]
    for i in range(0, len(starts), BATCH):
        place = starts[None, i:i + BATCH] + step
        mask = place < stops[None, i:i + BATCH]
        x = known[ids[np.where(mask, place, 0)]]
        x *= mask[:, :, None]
        yield x, mask, owner[i:i + BATCH]


def train(examples: list[tuple[int, str]], epochs: int = 12, seed: int = 0) -> ToxicityModel:
    """Fit evidence and network to (label, text) pairs; without both labels, score the one there is."""
    labels = np.array([label for label, _ in examples], np.float32)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), None, float(labels[:1].sum()))
    words = Vocabulary(pa.array([text for _, text in examples], pa.string()))
    fold = np.random.default_rng(seed).permutation(len(labels)) % FOLDS
    seen = np.zeros((FOLDS, 2, BUCKETS), np.int32)
    for text in range(len(labels)):
        seen[fold[text], int(labels[text]), words.buckets_of(text)] += 1
    sizes = np.array([[((fold == f) & (labels == c)).sum() for c in (0, 1)] for f in range(FOLDS)])

    def evidence(but: int | None) -> np.ndarray:
        kept = [f for f in range(FOLDS) if f != but]
        other, toxic = seen[kept].sum(0)
        return evidence_table(toxic, other, *sizes[kept].sum(0)[::-1])

    parts = []
    for f in range(FOLDS):
        for x, mask, owner in windows(words.inputs(evidence(f)), words.ids, words.bounds):
            mine = fold[owner] == f
            parts.append((x[:, mine], mask[:, mine], owner[mine]))
    if not parts:
        return ToxicityModel(evidence(None), None, float(labels.mean()))
    x, mask = (np.concatenate([p[i] for p in parts], 1) for i in (0, 1))
    owner = np.concatenate([p[2] for p in parts])

    network, draw = Network(seed), np.random.default_rng(seed)
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in network.weights.items()}
    step = 0
    for _ in range(epochs):
        scores = np.concatenate([network.logits(x[:, i:i + BATCH], mask[:, i:i + BATCH])
                                 for i in range(0, x.shape[1], BATCH)])
        order = np.lexsort((-scores, owner))
        chosen = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
        rounds = max(1, 1000 // len(chosen))
        for pick in (draw.permutation(chosen) for _ in range(rounds)):
            for i in range(0, len(pick), 64):
                batch = pick[i:i + 64]
                step += 1
                for k, g in network.gradients(x[:, batch], mask[:, batch], labels[owner[batch]]).items():
                    mean, square = moments[k]
                    mean += 0.1 * (g - mean)
                    square += 0.01 * (g * g - square)
                    rate = 0.02 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    network.weights[k] -= rate * mean / (np.sqrt(square) + 1e-7)
    return ToxicityModel(evidence(None), network)


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Train on at most `per_class` texts of either label, none of them held out."""
    return train(labelled_sample(docs, labels, "toxic", per_class, F.col("text")))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Column of scores from 0 to 1 of whole texts; null and wordless texts get the model's default."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return by_slice(texts, model.scores, pa.float64(), SLICE_BYTES)

    return score(text)


def toxicity_report(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Score and verdict of every row of `docs`; repeated rows are scored alike."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """`docs`, all columns, without the documents that score `threshold` or more."""
    return docs.where(toxicity(F.col("text"), model) < threshold)
