"""MinHash near-duplicates: texts whose sets of word shingles overlap by 80 % or more.

One hash per shingle fills all bins of a signature at once (one-permutation
hashing). A bin that stays empty copies the first filled bin that its own fixed
probe sequence meets (optimal densification), so two texts agree on any bin
with a probability equal to their similarity, also when they are short. Five
bins make a band; 28 bands let a pair at the limit slip through with a
probability of 15 in a million.

Texts with equal sets count as one node from the start. Nodes that share a band
lie in one bucket, and a bucket proposes the links of a star, not all its pairs.
The center is the node that shares most buckets with others: of many edited
copies, the one nearest to all. Every proposed link is confirmed on the full sets.
A bucket whose nodes are not all connected by then is looked at again: up to
`SMALL_BUCKET` nodes, all its open pairs are tried; beyond that, it forms stars
around other centers, round after round, until a round adds no link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewatch.llm.stored import stored
from storewatch.llm.text import Words, by_slice, shingle_hashes
from storewatch.operators.graph import connected_components
from storewatch.session import measured_joins

SHINGLE_WORDS = 4
#: Texts are linked if 100 times the shared shingles reach this many times all of them.
LEAST_PERCENT = 80
SEED = 42
BANDS, ROWS = 28, 5
BINS = BANDS * ROWS
#: Buckets of up to so many nodes try all pairs that the first star left open.
SMALL_BUCKET = 8
#: Stars that a larger open bucket forms in one round.
CENTERS = 2
#: Pairs of texts compared at a time.
PAIRS = 256

_EMPTY = np.uint32(0xFFFFFFFF)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PROBES = np.random.default_rng(SEED).integers(0, BINS, (2048, BINS))
_SKETCH = "struct<n_shingles: long, same: binary, bands: array<long>>"
_ARROW = pa.struct([("n_shingles", pa.int64()), ("same", pa.binary()), ("bands", pa.list_(pa.int64()))])


def shingle_sets(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, end to end, and where each text's start."""
    hashes, bounds = shingle_hashes(Words(texts), shingle_words, SEED)
    hashes = hashes.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    new = np.ones(len(hashes) + 1, bool)
    new[1:-1] = hashes[1:] != hashes[:-1]
    new[bounds] = True
    return hashes[new[:-1]], np.concatenate([[0], np.cumsum(new[:-1])])[bounds]


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The densified signature of each set, one row of `BINS` values; empty sets stay empty."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    bins = (((hashes * _MIX) >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    least = np.full(n * BINS, _EMPTY)
    np.minimum.at(least, owner * BINS + bins.astype(np.int64), (hashes & np.uint64(0xFFFFFFFE)).astype(np.uint32))
    least = least.reshape(n, BINS)
    out = least.copy()
    row, bin_ = np.nonzero((least == _EMPTY) & (np.diff(bounds) > 0)[:, None])
    for probe in _PROBES:
        if not len(row):
            return out
        found = least[row, probe[bin_]]
        out[row, bin_] = found
        row, bin_ = row[found == _EMPTY], bin_[found == _EMPTY]
    for i, b in zip(row.tolist(), bin_.tolist()):  # the next filled bin to the right
        filled = np.flatnonzero(least[i] != _EMPTY)
        out[i, b] = least[i, filled[np.searchsorted(filled, b) % len(filled)]]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    values = signature.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX, values.shape[:2]).copy()
    for i in range(ROWS):
        keys = (keys ^ values[:, :, i]) * _MIX
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _sketches(texts: pa.Array) -> pa.Array:
    hashes, bounds = shingle_sets(texts)
    sizes = np.diff(bounds)
    # A smaller set is linked with equal ones only.
    banded = sizes * 100 >= LEAST_PERCENT * (sizes + 1)
    counts = np.where(banded, BANDS, 0)
    filled = np.flatnonzero(banded)
    keep = np.repeat(banded, sizes)
    keys = band_keys(signatures(hashes[keep], np.concatenate([[0], np.cumsum(sizes[filled])])))
    bands = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), keys.ravel())
    same = [xxhash.xxh3_128_digest(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return pa.StructArray.from_arrays([pa.array(sizes), pa.array(same, pa.binary()), bands], fields=list(_ARROW))


def sketch(text):
    """Column of (n_shingles, same, bands): set size, digest of the set, and its band keys."""

    @F.arrow_udf(_SKETCH)
    def minhash(texts: pa.Array) -> pa.Array:
        return by_slice(texts, _sketches, _ARROW)

    return minhash(text)


def _linked(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for at in range(0, len(left), PAIRS):
        sides = []
        for column in (left, right):
            coded = column.slice(at, PAIRS).dictionary_encode()
            hashes, bounds = shingle_sets(coded.dictionary)
            sides.append([hashes[bounds[i]:bounds[i + 1]] for i in coded.indices.to_pylist()])
        for a, b in zip(*sides):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * shared >= LEAST_PERCENT * (len(a) + len(b) - shared))
    return pa.array(out, pa.bool_())


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough."""
    linked = F.arrow_udf(_linked, "boolean")
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return stored(pairs.join(left, "a").join(right, "b").where(linked("text_a", "text_b")).select("a", "b"), "links")


def _pairs(members: DataFrame, centers: DataFrame) -> DataFrame:
    """Distinct pairs of a center with the unconnected members of its bucket, where their set sizes allow a link."""
    around = centers.select("key", *[F.col(c).alias(f"center_{c}") for c in ("node", "size", "part")])
    small, large = F.least("size", "center_size"), F.greatest("size", "center_size")
    return (members.join(around, "key")
                   .where((F.col("part") != F.col("center_part")) & (small * 100 >= large * LEAST_PERCENT))
                   .select(F.least("node", "center_node").alias("a"), F.greatest("node", "center_node").alias("b"))
                   .distinct())


def _links(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links (a, b) that connect all similar nodes; `nodes` has (node, size, bands)."""
    banded = nodes.select("node", "size", F.col("node").alias("part"), F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    with measured_joins(nodes.sparkSession):
        members = stored(banded.join(shared, "key"), "members")
    known = members.groupBy("node").agg(F.count(F.lit(1)).alias("buckets"))
    centers = members.join(known, "node").groupBy("key").agg(
        F.max_by(F.struct("node", "size", "part"), F.struct("buckets", -F.col("node"))).alias("c"))
    links = found = _confirmed(_pairs(members, centers.select("key", "c.*")), texts)
    turn = 0
    while not found.isEmpty():
        parts = connected_components(links).withColumnRenamed("node", "known")
        placed = (members.where(F.col("n") > 2).drop("part")
                         .join(parts, F.col("node") == F.col("known"), "left")
                         .withColumn("part", F.coalesce("component", "node")))
        others = [F.min_by(F.struct("node", "size", "part"), F.xxhash64(F.lit(CENTERS * turn + i), "key", "node"))
                  for i in range(CENTERS)]
        unfinished = (placed.groupBy("key")
                            .agg(F.min("part").alias("low"), F.max("part").alias("high"), F.array(*others).alias("others"))
                            .where(F.col("low") < F.col("high")))
        large = F.col("n") > SMALL_BUCKET
        pairs = _pairs(placed.where(large), unfinished.select("key", F.explode("others").alias("c")).select("key", "c.*"))
        if turn == 0:
            pairs = pairs.unionByName(_pairs(placed.where(~large), placed.where(~large))).distinct()
        found = _confirmed(pairs, texts)
        links = links.unionByName(found)
        turn += 1
    return links


def near_duplicate_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    `component_id` is the least id reachable over links, a row's own id
    included. Repeated rows and texts with equal sets share a component. A text
    of one to three words has its whole sequence as its only shingle; null,
    empty and blank texts have none and are linked with nothing. Rows without
    an id get the component of their text, null where no row of it has an id.
    Other columns are ignored; an empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), sketch(F.col(text_col)).alias("s"))
                        .select("doc_id", "s.*"), "sketches")
    sets = prints.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    nodes = sets.groupBy("same").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"),
                                     F.first("bands").alias("bands"))
    nodes = stored(nodes, "nodes")
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    parts = connected_components(_links(nodes.drop("same"), texts)).withColumnRenamed("node", "known")
    found = (nodes.join(parts, F.col("node") == F.col("known"), "left")
                  .select(F.col("same").alias("shared"), F.coalesce("component", "node").alias("component")))
    own = F.when(F.col("n_shingles") > 0, F.col("same"))
    return (prints.join(found, own == F.col("shared"), "left")
                  .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
