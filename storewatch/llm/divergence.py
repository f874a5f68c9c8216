"""How the sources of each language differ in their words.

Every source of a language is compared with the language as a whole, term by
term, and with every other source. A share p is smoothed and kept in billionths,
and the gap of a share p from a share q is floor((p - q)^2 / q). All arithmetic
is on whole numbers, so results do not depend on the order of rows or tasks.

Only terms that a source has are ever joined. What the many absent terms add to
the distance of two sources follows from counts of counts.

The most telling terms of a source have a high count there and a low count in
the language. A term that `top` others match or beat in both, and precede in
UTF-8 order, cannot be among the first `top`. Each partition therefore hands on
only its skyband, the terms beaten by fewer than `top` others. Skybands of
several partitions are merged the same way, and what remains is ranked exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewatch.llm.stored import stored

#: Terms in fewer documents of a language are left out of it.
LEAST_DOCS = 3
TOP = 200
#: Partial counts are handed on after so many terms or bytes of text.
MOST_TERMS, MOST_BYTES = 300_000, 64 << 20
#: Skybands of one source are merged in so many parts before the exact ranking.
MERGE_PARTS = 8
#: Rows gathered before a partition narrows them to their skybands.
NARROWED_ROWS = 200_000
#: Terms whose dominators are counted at a time.
BLOCK = 256

#: Letters and bytes beyond ASCII make terms, A-Z in lower case; all else parts them.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

_COUNTS = "lang string, source string, term string, n long, docs long"
_TERMS = "lang string, source string, term string, n long, lang_n long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of terms, and of documents that have them, by language and source."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    read = 0

    def flushed() -> Iterator[pa.RecordBatch]:
        for (lang, source), (total, docs) in counts.items():
            terms = pa.array(total.keys(), pa.binary()).cast(pa.string())
            same = pa.array([lang]).take(pa.array(np.zeros(len(total), np.int32)))
            yield pa.record_batch(
                [same, pa.array([source]).take(pa.array(np.zeros(len(total), np.int32))), terms,
                 pa.array(total.values(), pa.int64()), pa.array([docs[t] for t in total], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*[batch.column(c) for c in ("lang", "source", "text")]):
            data = (text.as_py() or "").encode()
            terms = data.translate(_FOLD).split()
            total, docs = counts.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            total.update(terms)
            docs.update(set(terms))
            read += len(data)
            if read >= MOST_BYTES or len(total) >= MOST_TERMS:
                yield from flushed()
                read = 0
    yield from flushed()


def skyband(n: np.ndarray, lang_n: np.ndarray, place: np.ndarray, top: int) -> np.ndarray:
    """Indices of the terms that fewer than `top` others dominate.

    A term dominates another if its count `n` is as high or higher, its count in
    the language as low or lower, and its `place` in UTF-8 order earlier.
    """
    order = np.lexsort((place, lang_n, -n))  # all dominators of a term come before it
    kept = np.zeros(0, np.int64)
    for at in range(0, len(order), BLOCK):
        block = order[at:at + BLOCK]
        # Dominators that were dropped themselves need no count: `top` kept ones stand for them.
        before = np.concatenate([kept, block])
        beats = (lang_n[before] <= lang_n[block, None]) & (place[before] < place[block, None])
        beats[:, len(kept):] &= np.tri(len(block), k=-1, dtype=bool)
        kept = np.concatenate([kept, block[beats.sum(1) < top]])
    return kept


def _skybands(top: int):
    def narrowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, least = [], 0, NARROWED_ROWS
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= least:
                held = _narrow(pa.Table.from_batches(held), top).to_batches()
                rows = sum(map(len, held))
                least = max(NARROWED_ROWS, 2 * rows)
        if held:
            yield from _narrow(pa.Table.from_batches(held), top).to_batches()
    return narrowed


def _narrow(rows: pa.Table, top: int) -> pa.Table:
    """The skyband of each language and source among `rows`."""
    rows = rows.sort_by([("lang", "ascending"), ("source", "ascending"), ("term", "ascending")])
    group = np.zeros(len(rows), np.int64)
    for name in ("lang", "source"):
        codes = rows[name].combine_chunks().dictionary_encode()
        codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
        group = group * (len(rows) + 1) + codes.indices.to_numpy()
    n, lang_n = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
    edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(rows)]])
    kept = [np.zeros(0, np.int64)]
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        kept.append(a + skyband(n[a:b], lang_n[a:b], np.arange(b - a), top))
    return rows.take(pa.array(np.concatenate(kept))).combine_chunks()


def _share(n: str, total: str) -> Column:
    """A count's smoothed share in billionths; `kept_terms` is the number of terms of the language."""
    return F.expr(f"1 + (CAST({n} + 1 AS DECIMAL(19, 0)) * 1000000000) div ({total} + kept_terms)")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div ({q})")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                       F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source of a language stands apart.

    Part `pair` ranks the other sources of the language by their distance, part
    `term` the `top` terms that a source uses more than the language does. Null
    text, language or source count as empty; a source without terms still has
    its pairs. Repeated rows count each time, and other columns are ignored. An
    empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = stored(docs.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term")
                         .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = (counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                   .where(F.col("docs") >= least_docs).drop("docs"))
    terms = stored(counted.drop("docs").join(kept, ["lang", "term"])
                          .select("lang", "source", "term", "n", "lang_n"), "kept-terms")
    by_source = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("held"))
    by_lang = (terms.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
                    .groupBy("lang").agg(F.count(F.lit(1)).alias("kept_terms"), F.sum("lang_n").alias("lang_total")))
    groups = (docs.select("lang", "source").distinct()
                  .join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").na.fill(0))
    groups = stored(groups.withColumn("absent", F.when(F.col("kept_terms") > 0, _share("0", "total"))), "sources")
    return (_ranked(_distances(terms, groups), "pair")
            .unionByName(_ranked(_telling(terms, groups, top), "term").where(F.col("rank") <= top)))


def _telling(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """(lang, source, item, value) of all terms that can be among the first `top` of their source."""
    shares = groups.select("lang", "source", "total", "lang_total", "kept_terms")
    above = (terms.join(shares, ["lang", "source"])
                  .where(_share("n", "total") > _share("lang_n", "lang_total"))
                  .select("lang", "source", "term", "n", "lang_n"))
    narrowed = (above.mapInArrow(_skybands(top), _TERMS)
                     .repartition("lang", "source", F.pmod(F.spark_partition_id(), F.lit(MERGE_PARTS)))
                     .mapInArrow(_skybands(top), _TERMS))
    return (narrowed.join(shares, ["lang", "source"])
                    .select("lang", "source", F.col("term").alias("item"),
                            _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
                    .select("lang", "source", "item", _gap("p", "q").alias("value")))


def _distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each ordered pair of sources, summed over all kept terms."""
    shares = groups.select("lang", "source", "total", "kept_terms", "absent")
    present = (terms.join(shares, ["lang", "source"])
                    .select("lang", "source", "term", _share("n", "total").alias("p"), "absent"))
    here = groups.select("lang", "source", "kept_terms", F.coalesce("held", F.lit(0)).alias("held"), "absent")
    there = groups.select("lang", F.col("source").alias("item"), F.col("held").alias("item_held"),
                          F.col("absent").alias("item_absent"))
    pairs = here.join(there, "lang").where(F.col("source") != F.col("item"))
    # As if no term were shared: those of either source against the other's share of an absent term.
    alike = present.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("k"))
    left = (pairs.join(alike, ["lang", "source"])
                 .select("lang", "source", "item", (F.col("k") * _gap("p", "item_absent")).alias("value")))
    right = (pairs.join(alike.withColumnRenamed("source", "item"), ["lang", "item"])
                  .select("lang", "source", "item", (F.col("k") * _gap("absent", "p")).alias("value")))
    neither = pairs.select("lang", "source", "item", F.coalesce(
        (F.col("kept_terms") - F.col("held") - F.col("item_held")) * _gap("absent", "item_absent"),
        F.lit(0)).alias("value"))
    # Shared terms then replace what was assumed of them.
    other = present.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"),
                           F.col("absent").alias("item_absent"))
    both = (present.join(other, ["lang", "term"]).where(F.col("source") != F.col("item"))
                   .select("lang", "source", "item",
                           (_gap("p", "q") - _gap("p", "item_absent") - _gap("absent", "q")
                            + _gap("absent", "item_absent")).alias("value")))
    return (left.unionByName(right).unionByName(neither).unionByName(both)
                .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
