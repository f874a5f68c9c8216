"""Connected components, and clusters of stores linked through shared warehouse codes.

Components come from alternating two steps over the edge list until it stops
changing: every node links its larger neighbours to the least node it knows
(large star), then its smaller neighbours to the least of them (small star).
What remains is one star per component around its least node. The number of
rounds grows with the logarithm of the longest path, not with its length.
Each step is a grouped minimum, which partial aggregation reduces per task
before the shuffle, joined back to the edges; edges are checkpointed each
round so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewatch.functions.text import clean_text
from storewatch.session import checkpoint_root, measured_joins


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges`, whose two columns hold linked nodes.

    `component` is the least node reachable. Self links and repeated or
    reversed links change nothing; a link with a null end is left out. `edges`
    is computed here, once, and its joins too broadcast only what is measured small.
    """
    with measured_joins(edges.sparkSession):
        return _components(edges)


def _components(edges: DataFrame) -> DataFrame:
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    links = _downward(edges.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint()
    state = _fingerprint(links)
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        previous, state = state, _fingerprint(links)
        if state == previous:
            break
    leaves = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return leaves.unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return (links.where(F.col("u") != F.col("v"))
                 .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                 .distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return _downward(both.join(least, "u").where(F.col("v") > F.col("u"))
                         .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _downward(moved.unionByName(least.select("u", F.col("m").alias("v"))))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
                      .first())


def store_components(history: DataFrame) -> DataFrame:
    """Per store code, the least store code of its cluster and the cluster's store count."""
    rows = history.select(clean_text("store_code").alias("store"),
                          clean_text("warehouse_code").alias("warehouse"))
    stores = rows.select("store").where(F.col("store").isNotNull()).distinct()
    shared = rows.where(F.col("store").isNotNull() & F.col("warehouse").isNotNull()
                        & (F.col("warehouse") != ""))
    # Each store links to the least store of every warehouse it shares.
    first = shared.groupBy("warehouse").agg(F.min("store").alias("first"))
    found = connected_components(shared.join(first, "warehouse").select("store", "first"))
    labels = stores.join(found, stores["store"] == found["node"], "left").select(
        "store", F.coalesce("component", "store").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_stores"))
    return labels.join(sizes, "label").select(
        F.col("store").alias("store_code"), F.col("label").alias("component"),
        "component_stores")
