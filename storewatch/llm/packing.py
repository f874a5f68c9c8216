"""Packing of tokenized documents into sequences of a fixed length.

Only the histogram of piece lengths, at most one count per possible length,
reaches the driver. There, patterns of two to four lengths that fill a sequence
are enumerated, non-negative least squares fits how often to repeat each so
that together they match the histogram, and the repeats are rounded down. What
is left over goes best-fit into the remaining space, longest first, again by
counts and not document by document. The resulting plan says which ranks of
each length go to which sequences; its size depends on the sequence length
alone. Every piece finds its place from its length and its rank among equals.

Ranks are counted per task and offset by the counts of earlier tasks, so no
length, however common, is ever gathered in one task.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewatch.session import checkpoint_root

CAPACITY = 2048
SEPARATOR_ID = 0
#: Word encodings that a task remembers before it starts anew, and the longest words among them.
REMEMBERED_WORDS, REMEMBERED_CHARS = 200_000, 32
#: Strings that the vocabulary reads as one token wherever they occur, and their ids.
ADDED_TOKENS = {"<|endoftext|>": 50256}
#: Partner lengths tried for each length when patterns are enumerated.
PARTNERS = 12
FIT_STEPS = 400

# A tokenizer that starts a new word at a space never joins tokens across this place.
_WORD_START = re.compile(r"(?= \S)")
# Without this, every space of a text starts a word, and a plain split finds them faster.
_SPACES = re.compile(r" \s")
_ADDED = re.compile("(" + "|".join(map(re.escape, ADDED_TOKENS)) + ")")


# How the vocabulary's tokenizer parts a text before it merges bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordEncoder(dict):
    """Token ids of words after a space, as little-endian 32-bit bytes, encoded once and remembered."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokenize = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.tokenize(" " + word)).tobytes()
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; an added token parts it, and what lies between is encoded on its own."""
        if not _ADDED.search(text):
            return self._encode_plain(text)
        return b"".join(array("I", [ADDED_TOKENS[part]]).tobytes() if part in ADDED_TOKENS
                        else self._encode_plain(part) for part in _ADDED.split(text))

    def _encode_plain(self, text: str) -> bytes:
        if _SPACES.search(text):
            first, *words = _WORD_START.split(text)
            words = [word[1:] for word in words]
        else:
            first, *words = text.split(" ")
        return array("I", self.tokenize(first)).tobytes() + b"".join(map(self.__getitem__, words))


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, which later tasks use again."""
    return WordEncoder(path)


_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                     ("length", pa.int64()), ("ids_crc32", pa.int64()), ("task", pa.int32()),
                     ("nth", pa.int64()), ("ids", pa.binary())])


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool) -> DataFrame:
    """Each document's ids and a separator, cut where they exceed `capacity`, the rest first."""
    end = np.array([SEPARATOR_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                at, size = 0, (total - 1) % capacity + 1
                for piece in range(-(-total // capacity)):
                    part = ids[4 * at:4 * (at + size)]
                    rows.append((doc_id.as_py(), piece, at, size, zlib.crc32(part), task,
                                 seen[size], part if with_ids else None))
                    seen[size] += 1
                    at, size = at + size, capacity
            columns = zip(*rows) if rows else [[]] * len(_PIECES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES)

    kinds = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, "
             "nth long, ids binary")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, kinds)


def enumerate_patterns(counts: np.ndarray) -> list[tuple[int, ...]]:
    """Few-document patterns over the present lengths that fill a sequence, or nearly."""
    capacity = len(counts) - 1
    present = np.flatnonzero(counts)
    # The longest present length that fits a given space.
    fits = np.zeros(capacity + 1, int)
    fits[present] = present
    fits = np.maximum.accumulate(fits)
    common = present[np.argsort(-counts[present] * present, kind="stable")]
    found = {(capacity,)} if counts[capacity] else set()
    for a in present.tolist():
        space = capacity - a
        if fits[space]:
            found.add(tuple(sorted((a, int(fits[space])))))
        for b in common[common <= space][:PARTNERS].tolist():
            c = int(fits[space - b])
            if c:
                found.add(tuple(sorted((a, b, c))))
                if d := int(fits[space - b - c]):
                    found.add(tuple(sorted((a, b, c, d))))
    return sorted(found)


def fit_repeats(patterns: list[tuple[int, ...]], counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern that best match the histogram."""
    owner = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.array([x for p in patterns for x in p], int)
    wanted = counts.astype(float)

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(length, x[owner], len(counts))

    # The largest row sum of A'A bounds its largest eigenvalue, hence the step.
    step = 1 / np.bincount(owner, used(np.ones(len(patterns)))[length]).max()
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(FIT_STEPS):  # accelerated projected gradient
        slope = np.bincount(owner, (used(y) - wanted)[length], len(patterns))
        new = np.maximum(0, y - step * slope)
        t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        y, x = new + (last - 1) / t * (new - x), new
    return x


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset, number of ranks) that place every piece.

    `counts[n]` is the number of pieces of length n; the last index is the
    capacity. Pieces of consecutive ranks go to consecutive sequences.
    """
    left, taken = counts.copy(), np.zeros(len(counts), int)
    rows, sequences = [], 0

    def place(length: int, first: int, offset: int, n: int) -> None:
        rows.append((length, taken[length], first, offset, n))
        taken[length] += n
        left[length] -= n

    spaces: dict[int, list[tuple[int, int]]] = defaultdict(list)  # space: runs of sequences
    patterns = enumerate_patterns(counts)
    repeats = fit_repeats(patterns, counts) if patterns else np.zeros(0)
    for i in np.argsort(-repeats, kind="stable").tolist():
        pattern = patterns[i]
        n = min([int(repeats[i] + 1e-6), *(int(left[x]) // pattern.count(x) for x in pattern)])
        if n > 0:
            offset = 0
            for length in reversed(pattern):
                place(length, sequences, offset, n)
                offset += length
            if offset < len(counts) - 1:
                spaces[len(counts) - 1 - offset].append((sequences, n))
            sequences += n
    capacity = len(counts) - 1
    for length in range(capacity, 0, -1):
        while left[length]:
            space = min((s for s, runs in spaces.items() if s >= length and runs), default=0)
            if not space:
                space = capacity
                fresh = -(-int(left[length]) // (capacity // length))
                spaces[space].append((sequences, fresh))
                sequences += fresh
            first, n = spaces[space].pop()
            if n > left[length]:
                spaces[space].append((first + int(left[length]), n - int(left[length])))
                n = int(left[length])
            place(length, first, capacity - space, n)
            if space > length:
                spaces[space - length].append((first, n))
    return np.array(rows, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                   with_ids: bool = False) -> DataFrame:
    """One row per piece: where its document's ids lie, and its sequence and offset there.

    `tokenizer` is the path of a byte-level vocabulary as ranks, by default
    byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR; the ids are those of the
    tokenizer byte_bpe_50k.json. `with_ids` adds the ids as
    little-endian 32-bit bytes. A null or empty text is a separator alone.
    Repeated rows are packed one by one; extra columns are ignored.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    checkpoint_root(docs.sparkSession)
    pieces = tokenized_pieces(docs, tokenizer, capacity, with_ids).checkpoint()
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = plan_sequences(counts)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    starts = np.searchsorted(plan[:, 0], np.arange(capacity + 2))

    @F.arrow_udf("sequence_id long, offset long")
    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        row = np.empty(len(length), np.int64)
        for n in np.unique(length).tolist():
            mine = length == n
            firsts = plan[starts[n]:starts[n + 1], 1]
            row[mine] = starts[n] + np.searchsorted(firsts, rank[mine], side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(plan[row, 2] + rank - plan[row, 1]), pa.array(plan[row, 3])],
            names=["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn(
        "place", placed("length", F.col("before") + F.col("nth")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id",
                         "place.offset", *(["ids"] if with_ids else []))
