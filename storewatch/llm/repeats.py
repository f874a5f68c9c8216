"""Removal of passages that an earlier document already has, byte by byte.

A byte goes if some string of `LENGTH` bytes covering it also starts in a
document with a smaller id. That is a question about the order of suffixes, and
it is answered by growing prefixes: positions are ranked by a short prefix,
those with a rank of their own leave, and the others are ranked again by a
longer one, until each is unique or known to match over the whole length.

Doing so for every position would move far more data than the texts hold.
Positions are therefore ranked in groups. Of the strings starting near each
other, those that share their least 18-byte prefix hash form a group: equal
strings always choose the same anchor, so a group whose anchor occurs in no
other document leaves as a whole. A group whose full surroundings occur in an
earlier document is settled as a whole too. What remains, mostly the edges of
copied passages, is ranked again in groups of up to eleven strings by their
common 40 bytes, and at last string by string.

Ranks are hashes. Each ranking is a grouped minimum, reduced per task
before it is shuffled, and joined back to the positions, so a passage found in a
third of all documents is no single task's work. The joins hash the side that has
one row for each key, and leave the many positions and the texts unsorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewatch.llm.stored import short_lived, stored
from storewatch.llm.text import slices, utf8

LENGTH = 50
#: Bytes of the first prefix, and starts that may share its anchor.
PREFIX = 18
REACH = LENGTH - PREFIX + 1
#: Starts of a group in the second ranking.
GROUP = 11
#: Bytes of text ranked at a time; the arrays of a slice should fit a processor's cache.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_CODES, _OTHER_CODES = (np.random.default_rng(50).integers(0, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2)
                        + np.uint64(1))
_ROWS = pa.schema([("key", pa.int64()), ("context", pa.int64()), ("doc_id", pa.int64()),
                   ("text_id", pa.int64()), ("place", pa.int64())])
_KINDS = "key long, context long, doc_id long, text_id long, place long"


class Hasher:
    """Hashes of any substring of some bytes, from running sums of a polynomial."""

    _powers = np.ones((2, 1), np.uint64)

    def __init__(self, data: np.ndarray, codes: np.ndarray = _CODES):
        if Hasher._powers.shape[1] <= len(data):
            steps = np.empty((2, len(data) + 1), np.uint64)
            steps[:, 0], steps[0, 1:], steps[1, 1:] = 1, _BASE, pow(_BASE, -1, 2**64)
            Hasher._powers = np.multiply.accumulate(steps, axis=1)
        self.up = Hasher._powers[0]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * Hasher._powers[1, :len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.up[start]
        for _ in range(2):
            x ^= x >> np.uint64(32)
            x *= np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def pack(at: np.ndarray, back: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A group of `size` starts from `at`, whose anchor lies `back` bytes after the first."""
    return at << 16 | back << 8 | size


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 16, place >> 8 & 255, place & 255


def anchored(data: np.ndarray, starts: np.ndarray, keys_only: bool = False) -> tuple[np.ndarray, ...]:
    """Groups of starts by anchor: key and text, then context and place within the text unless `keys_only`."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(2 if keys_only else 4))
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    hashed = Hasher(data)
    n = len(data) - PREFIX + 1
    prefix = hashed(slice(0, n), slice(PREFIX, PREFIX + n))
    bits = np.uint64(len(data).bit_length())
    least = _least(prefix >> bits << bits | np.arange(n, dtype=np.uint64), REACH)
    whole = text[:len(least)] == text[LENGTH - 1:]
    new, last = whole.copy(), whole.copy()
    change = least[1:] != least[:-1]
    new[1:] &= change | ~whole[:-1]
    at = np.flatnonzero(new)
    anchor = (least[at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    key = prefix[anchor].view(np.int64)
    if keys_only:
        return key, text[at]
    last[:-1] &= change | ~whole[1:]
    end = np.flatnonzero(last) + 1
    return (key, text[at], hashed(at, end + LENGTH - 1).view(np.int64),
            pack(at - starts[text[at]], anchor - at, end - at))


def _first_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the first ranking and the documents that have them, which is all that counting needs."""
    for batch in batches:
        done = 0
        for part in slices(batch.column(1), SLICE_BYTES):
            key, text = anchored(*utf8(part), keys_only=True)
            ids = batch.column(0).slice(done, len(part)).to_numpy()[text]
            done += len(part)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids)], names=["key", "doc_id"])


def _first_ranking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for part in slices(batch.column(2), SLICE_BYTES):
            key, text, context, place = anchored(*utf8(part))
            ids = [batch.column(i).slice(done, len(part)).to_numpy()[text] for i in (0, 1)]
            done += len(part)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (key, context, *ids, place))), schema=_ROWS)


def divided(data: np.ndarray, places: np.ndarray, starts: np.ndarray, group: int) -> tuple[np.ndarray, ...]:
    """Open groups parted by distance to their anchor: key, context, owner, place in its text.

    Of the distances, 0 to `group` - 1 make one part, the next `group` another,
    so equal strings always fall into parts with the same common bytes. `starts`
    tells where each open group's text begins in `data`. The context is a second,
    independent hash, so single strings are told apart by 128 bits.
    """
    at, back, size = unpack(places)
    nearest, farthest = (back - size + 1) // group, back // group
    parts = farthest - nearest + 1
    owner = np.repeat(np.arange(len(places)), parts)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    near = (nearest[owner] + number) * group
    anchor, begin = at[owner] + back[owner], starts[owner]
    first = np.maximum(at[owner], anchor - near - group + 1)
    end = np.minimum((at + size)[owner], anchor - near + 1)
    hashed, other = Hasher(data), Hasher(data, _OTHER_CODES)
    core = hashed(begin + anchor - near, begin + anchor - near - group + 1 + LENGTH)
    return (core.view(np.int64), other(begin + first, begin + end + LENGTH - 1).view(np.int64), owner,
            pack(first, anchor - first, end - first))


def _split(group: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rank open groups again, in parts of at most `group` starts."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column(2), SLICE_BYTES):
                rows = batch.slice(done, len(part))
                done += len(part)
                data, starts = utf8(part)
                sizes = pc.list_value_length(rows.column(3)).to_numpy()
                text = np.repeat(np.arange(len(part)), sizes)
                key, context, owner, place = divided(data, rows.column(3).flatten().to_numpy(),
                                                     starts[text], group)
                ids = [rows.column(i).to_numpy()[text[owner]] for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (key, context, *ids, place))), schema=_ROWS)

    return split


def _hashed(one_per_key: DataFrame) -> DataFrame:
    """The side of a join to look up in; the other side, of positions or texts, needs no sort then."""
    return one_per_key.hint("shuffle_hash")


def settle(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rank groups; those found elsewhere come back as `known` (earlier, too) or still open.

    `keys` has at least the columns key and doc_id of `rows`.
    """
    with short_lived(rows.sparkSession) as kept:
        spread = kept(keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                          .where("low < high").select("key", "low"), "ranks")
        shared = kept(rows.join(_hashed(spread), "key"), "shared")
        first = kept(shared.groupBy("key", "low", "context").agg(F.min("doc_id").alias("first")), "contexts")
        several = first.groupBy("key").agg(F.max("first").alias("last")).withColumnRenamed("key", "k")
        first = first.join(_hashed(several), F.col("key") == F.col("k")).select("key", "context", "first", "last")
        return stored(shared.join(_hashed(first), ["key", "context"])
                            .where((F.col("doc_id") > F.col("first")) | (F.col("last") > F.col("low")))
                            .select("doc_id", "text_id", "place", (F.col("doc_id") > F.col("first")).alias("known")),
                      "groups")


def _by_text(groups: DataFrame) -> DataFrame:
    """Places per text; those that repeated rows bring again count once, so they don't multiply."""
    return (groups.groupBy(F.col("doc_id").alias("d"), F.col("text_id").alias("t"))
                  .agg(F.array_distinct(F.collect_list("place")).alias("places")))


def earlier_passages(docs: DataFrame) -> DataFrame:
    """(d, t, places): per document id and text hash, groups of starts of repeated strings."""
    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text_id", "text")
    groups = settle(rows.mapInArrow(_first_ranking, _KINDS),
                    rows.select("doc_id", "text").mapInArrow(_first_keys, "key long, doc_id long"))
    found = groups.where("known")
    for size in (GROUP, 1):
        still = _by_text(groups.where("not known"))
        joined = rows.join(_hashed(still), (F.col("doc_id") == F.col("d")) & (F.col("text_id") == F.col("t")))
        with short_lived(docs.sparkSession) as kept:
            parts = kept(joined.select("doc_id", "text_id", "text", "places").mapInArrow(_split(size), _KINDS), "parts")
            groups = settle(parts, parts)
        found = found.unionByName(groups.where("known"))
    return _by_text(found)


def _cut(data: bytes, places: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of `data`, the bytes removed, and the maximal runs they form."""
    at, _, size = unpack(places)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + size + LENGTH - 1, -1)
    gone = np.cumsum(change)[:-1] > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def remove_repeats(docs: DataFrame, with_bytes: bool = True) -> DataFrame:
    """Per row of `docs`: sizes, removed bytes and runs, digest and bytes of what is kept.

    Null and empty texts have no bytes. A row without an id is compared with no
    other. Rows that repeat an id do not remove anything from each other, nor
    does a document from itself. Texts are cut at bytes, so what is kept is
    binary; `with_bytes=False` leaves it out. Extra columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_id", F.xxhash64("text"))
    found = earlier_passages(docs)
    fields = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
              ("kept_sha256", pa.string()), ("kept", pa.binary())]

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, mine in zip(texts, places):
            data = text.as_py().encode()
            kept, removed, runs = _cut(data, mine.values.to_numpy()) if mine.is_valid else (data, 0, 0)
            rows.append((len(data), removed, runs, hashlib.sha256(kept).hexdigest(),
                         kept if with_bytes else None))
        columns = zip(*rows) if rows else [[]] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)],
                                          fields=[pa.field(*f) for f in fields])

    joined = docs.join(_hashed(found), (F.col("doc_id") == F.col("d")) & (F.col("text_id") == F.col("t")), "left")
    out = joined.select("doc_id", cut("text", "places").alias("cut")).select("doc_id", "cut.*")
    return out if with_bytes else out.drop("kept")
