"""Benchmark decontamination: which test items are contained in which documents.

A document contains an item when it has at least `threshold` of the item's
distinct word shingles, wherever they stand. Comparing whole documents by
MinHash would miss a short item inside a long text, so the search is one-sided
and partitioned by item size: an item of n shingles may lack floor((1 -
threshold) * n) of them, hence of its smallest hash values, one more than that,
at least one occurs in every document that contains it. Items are grouped by
size into powers of two, and each size class keeps as many smallest values as
its largest member needs. Documents that hit a kept value are verified against
the item's actual shingles. An item too short for a shingle is its own only one,
sought among the document's word runs of that length.

The items are the query set. They go to the tasks in blocks of a bounded number
of shingles, so neither the driver nor a broadcast grows with the benchmark;
each block is one pass over the documents, which are never shuffled.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewatch.llm.text import Words, by_slice, shingle_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SEED = 7
#: Item shingles held by a task at once; a larger benchmark takes more passes.
BLOCK_SHINGLES = 500_000
_HIT = pa.struct([("item_id", pa.int64()), ("n_shingles", pa.int64()), ("n_found", pa.int64())])


def _shingle_sets(part: pa.Array, size: int) -> list[set[bytes]]:
    """Distinct full shingles of each text; none for a text of fewer than `size` words."""
    words = Words(part)
    start, end, bounds = words.shingles(size)
    full = np.diff(words.bounds) >= size
    return [{words.bytes[a:b] for a, b in zip(start[i:j].tolist(), end[i:j].tolist())} if ok else set()
            for i, j, ok in zip(bounds[:-1].tolist(), bounds[1:].tolist(), full.tolist())]


class ItemIndex:
    """Smallest hash values of a block of items, by size class, and the items' shingles."""

    def __init__(self, items: list[tuple[int, str]], threshold: float, size: int):
        sets = _shingle_sets(pa.array([text for _, text in items], pa.string()), size)
        self.size, self.threshold = size, threshold
        self.items = [(item, found) for (item, _), found in zip(items, sets) if found]
        values, owners = [], []
        for at, (_, found) in enumerate(self.items):
            largest = (1 << len(found).bit_length()) - 1
            kept = int((1 - threshold) * largest + 1e-9) + 1
            hashes, _ = shingle_hashes(Words(pa.array(sorted(x.decode() for x in found))), size, SEED)
            smallest = np.sort(hashes)[:kept]
            values.append(smallest)
            owners.append(np.full(len(smallest), at))
        values = np.concatenate(values) if values else np.zeros(0, np.uint64)
        owners = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], owners[order]
        self.seen = np.zeros(1 << 22, bool)  # tells most hashes apart without a search
        self.seen[self.values & np.uint64(len(self.seen) - 1)] = True

    def search(self, part: pa.Array) -> pa.Array:
        """Per text, the items it contains, by item id."""
        hashes, bounds = shingle_hashes(Words(part), self.size, SEED)
        at = np.flatnonzero(self.seen[hashes & np.uint64(len(self.seen) - 1)])
        low = np.searchsorted(self.values, hashes[at], side="left")
        high = np.searchsorted(self.values, hashes[at], side="right")
        text = np.searchsorted(bounds, at, side="right") - 1
        pairs: dict[int, set[int]] = {}
        for i, a, b in zip(text.tolist(), low.tolist(), high.tolist()):
            if b > a:
                pairs.setdefault(i, set()).update(self.owners[a:b].tolist())
        out: list[list[dict]] = [[] for _ in range(len(part))]
        for i, candidates in pairs.items():
            [have] = _shingle_sets(part.slice(i, 1), self.size)
            for item, wanted in map(self.items.__getitem__, candidates):
                shared = len(wanted & have)
                if shared >= self.threshold * len(wanted) - 1e-9:
                    out[i].append({"item_id": item, "n_shingles": len(wanted), "n_found": shared})
            out[i].sort(key=lambda hit: hit["item_id"])
        return pa.array(out, pa.list_(_HIT))


def index_items(items: list[tuple[int, str]], threshold: float, size: int) -> list[ItemIndex]:
    """An index for items of at least `size` words, and one for each smaller number of words."""
    counts = np.diff(Words(pa.array([text for _, text in items], pa.string())).bounds)
    by_size: dict[int, list[tuple[int, str]]] = {}
    for item, words in zip(items, counts.tolist()):
        if words:
            by_size.setdefault(min(words, size), []).append(item)
    return [ItemIndex(found, threshold, words) for words, found in sorted(by_size.items())]


def search_all(indexes: list[ItemIndex], part: pa.Array) -> pa.Array:
    """Per text, the items of all `indexes` that it contains, by item id."""
    if len(indexes) == 1:
        return indexes[0].search(part)
    hits: list[list[dict]] = [[] for _ in range(len(part))]
    for index in indexes:
        for mine, found in zip(hits, index.search(part).to_pylist()):
            mine += found
    return pa.array([sorted(mine, key=lambda hit: hit["item_id"]) for mine in hits], pa.list_(_HIT))


def _search(block: list[tuple[int, str]], text: Column, threshold: float, size: int) -> Column:
    indexes: list[list[ItemIndex]] = []

    @F.arrow_udf("array<struct<item_id: long, n_shingles: long, n_found: long>>")
    def contained(texts: pa.Array) -> pa.Array:
        if not indexes:
            indexes.append(index_items(block, threshold, size))
        return by_slice(texts, lambda part: search_all(indexes[0], part), pa.list_(_HIT))

    return contained(text)


def contained_items(text: Column, items: DataFrame, threshold: float = THRESHOLD,
                    shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column with the benchmark items that each text contains: id, shingles, shingles found.

    `items` has `item_id` and `text`. Items without an id or without words, and
    null or empty texts, match nothing. An item of fewer than `shingle_words` words
    has its whole word sequence as its only shingle. An item that is repeated is
    reported once per row of `items`.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        F.col("item_id").isNotNull() & F.col("text").isNotNull())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (4 * BLOCK_SHINGLES)  # a word and its space take four characters or more
    hits = []
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(r["item_id"], r["text"]) for r in mine.collect()]
        hits.append(_search(rows, text, threshold, shingle_words))
    return reduce(lambda a, b: F.concat(a, b), hits)


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD,
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document and item it contains; clean documents give no row.

    Columns: doc_id, item_id, n_shingles (distinct shingles of the item),
    n_found (those in the document) and containment. Repeated document rows are
    searched one by one; extra columns are ignored.
    """
    hits = docs.select(F.col("doc_id").alias("doc_id"),
                       F.explode(contained_items(F.col("text"), items, threshold, shingle_words)).alias("hit"))
    return hits.select("doc_id", "hit.*",
                       (F.col("hit.n_found") / F.col("hit.n_shingles")).alias("containment"))


def remove_contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD,
                        shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`docs`, all columns, without the documents that contain a benchmark item."""
    return docs.where(F.size(contained_items(F.col("text"), items, threshold, shingle_words)) == 0)
