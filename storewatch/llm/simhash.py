"""SimHash near-duplicates: 64-bit fingerprints, linked where few bits differ.

A fingerprint bit is set where over half of a text's shingle hashes set it.
Links are sought between distinct fingerprints only, so copies of one text
never meet each other. Two fingerprints that differ in at most two bits agree
on at least six of their eight bytes. Each is therefore dealt into one bucket
per choice of six bytes; the two bytes left out bound a bucket to 65,536
distinct fingerprints, whatever the input.

Inside a bucket, a pivot table holds the Hamming distance of every fingerprint
to a set of reference fingerprints. Distances to one reference differ by no
more than the fingerprints themselves do, so pairs whose coordinates lie
further apart than the limit are discarded, and survivors are verified bit by
bit. A bucket returns a spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewatch.llm.stored import stored
from storewatch.llm.text import Words, by_slice, shingle_hashes
from storewatch.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
PIVOTS = 24
#: Bytes of text hashed at a time.
SLICE_BYTES = 1 << 20
#: Fingerprints compared at a time with their neighbours along the first coordinate.
BLOCK = 256

_BYTE_PAIRS = list(combinations(range(8), MAX_BITS))
_REFERENCES = np.random.default_rng(SEED).integers(0, 2**64, PIVOTS, dtype=np.uint64)


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One fingerprint per text from its shingle hashes; zero for a text without any."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    some = bounds[1:] > bounds[:-1]
    if not some.any():
        return out
    starts, half = bounds[:-1][some], np.diff(bounds)[some].astype(np.uint64)
    found = np.zeros(len(starts), np.uint64)
    lanes, low = np.uint64((1 << 32) | 1), np.uint64(0xFFFFFFFF)
    for bit in range(32):  # two counts per sum: bit and bit + 32
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, starts)
        found |= ((sums & low) * np.uint64(2) > half).astype(np.uint64) << np.uint64(bit)
        found |= ((sums >> np.uint64(32)) * np.uint64(2) > half).astype(np.uint64) << np.uint64(bit + 32)
    out[some] = found
    return out


def fingerprint(text, shingle_words: int = SHINGLE_WORDS):
    """Column of fingerprints as signed 64-bit integers; null and empty texts give zero."""

    def of(part: pa.Array) -> pa.Array:
        hashes, bounds = shingle_hashes(Words(part), shingle_words, SEED)
        return pa.array(majority_bits(hashes, bounds).view(np.int64))

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return by_slice(texts, of, pa.int64(), SLICE_BYTES)

    return simhash(text)


def bucket_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """A spanning forest, as index pairs, of the links between distinct fingerprints."""
    table = np.bitwise_count(prints[:, None] ^ _REFERENCES[None, :]).astype(np.int8)
    order = np.lexsort(table.T[::-1])
    prints, table = prints[order], table[order]
    ends = np.searchsorted(table[:, 0], table[:, 0] + max_bits, side="right")
    root = list(range(len(prints)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for at in range(0, len(prints), BLOCK):
        rows = slice(at, min(at + BLOCK, len(prints)))
        stop = ends[rows].max()
        left, right = np.nonzero(
            np.abs(table[rows, None, 0] - table[None, at:stop, 0]) <= max_bits)
        left, right = left + at, right + at
        ahead = left < right
        left, right = left[ahead], right[ahead]
        for pivot in range(1, PIVOTS):
            near = np.abs(table[left, pivot] - table[right, pivot]) <= max_bits
            left, right = left[near], right[near]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        for a, b in zip(left[near].tolist(), right[near].tolist()):
            x, y = find(a), find(b)
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((int(order[a]), int(order[b])))
    return links


def _links(buckets: pa.Array) -> pa.Array:
    out = []
    for members in buckets:
        members = members.values
        ids = members.field("first_id")
        prints = members.field("print").to_numpy(zero_copy_only=False).view(np.uint64)
        out.append([{"a": ids[a].as_py(), "b": ids[b].as_py()} for a, b in bucket_links(prints)])
    return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print, component_id) for every row of `docs`.

    `component_id` is the least id reachable over links of at most two
    differing bits, a row's own id included. Equal texts, also repeated rows,
    share a component; rows with null or empty text form one, together with
    whatever lies near the zero fingerprint. Rows without an id get the
    component of their text, null where no row of it has an id. Other columns
    are ignored; an empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                fingerprint(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
                            .where(F.col("first_id").isNotNull()), "distinct-fingerprints")
    keys = F.array(*[
        F.struct(F.lit(i).alias("choice"),
                 F.col("print").bitwiseAND(F.lit(_mask(pair))).alias("rest"))
        for i, pair in enumerate(_BYTE_PAIRS)])
    # Spread first: each fingerprint becomes 28 rows, and most of them are alone in their bucket.
    dealt = distinct.repartition("print").select("print", "first_id", F.explode(keys).alias("key"))
    shared = dealt.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("key")
    buckets = dealt.join(shared, "key").groupBy("key").agg(F.collect_list(F.struct("print", "first_id")).alias("members"))
    linked = F.arrow_udf(_links, "array<struct<a: long, b: long>>")
    links = buckets.select(F.explode(linked("members")).alias("link")).select("link.a", "link.b")
    parts = connected_components(links)
    found = distinct.join(parts, distinct["first_id"] == parts["node"], "left").select(
        F.col("print").alias("shared"), F.coalesce("component", "first_id").alias("component_id"))
    return (prints.join(found, prints["print"] == found["shared"], "left")
                  .select("doc_id", "print", "component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs`, all columns, with the lowest id of every group of near-duplicates.

    Where several rows share that id, one of them stays. Rows without an id
    cannot be told apart by one and all stay.
    """
    found = near_duplicates(docs.where(F.col("doc_id").isNotNull()))
    first = found.select("component_id").distinct()
    kept = docs.join(first, docs["doc_id"] == first["component_id"], "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))


def _mask(dropped: tuple[int, ...]) -> int:
    value = (1 << 64) - 1
    for byte in dropped:
        value &= ~(0xFF << (8 * byte))
    return value - (1 << 64) if value >> 63 else value
