"""Iterative graph operators over edge DataFrames.

Both loops keep their state as DataFrames, checkpoint it to the shared
checkpoint folder each round (so lineage stays short and a lost executor
only recomputes one round) and stop when a round changes nothing.  The only
values that reach the driver are per-round change counts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node links its larger neighbours to the smallest node of its neighbourhood.
    # The minima are stored first: Spark splits a hot node's join only when both
    # sides come straight from a shuffle, not from an aggregate.
    sym = _both_ways(edges)
    smallest = sym.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m")).checkpoint()
    linked = sym.where(F.col("dst") > F.col("src")).join(smallest, "src")
    return linked.select(F.col("dst").alias("src"), F.col("m").alias("dst")).where(
        F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node links itself and its smaller neighbours to the smallest of them.
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    smallest = down.groupBy("src").agg(F.min("dst").alias("m")).checkpoint()
    linked = down.join(smallest, "src")
    out = (linked.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
           .unionByName(smallest.select("src", F.col("m").alias("dst"))))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Count and order-free hashes of an edge set; equal sets have equal digests."""
    h = F.xxhash64(F.greatest("src", "dst"), F.least("src", "dst"))
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(20,0)")), F.bit_xor(h)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` holds (src, dst) pairs of any orderable type.  Alternating
    large-star and small-star rounds (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014) turn each component into a star around
    its smallest node in O(log^2 n) rounds; they go on until a round leaves
    the edges as they were.  Neighbourhood minima are partial aggregates, so
    a hub node costs one small buffer per task.  Returns (node, component).
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = (edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                                                & (F.col("src") != F.col("dst")))
               .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
               .distinct().checkpoint())
    before = _digest(current)
    while before[0]:
        large = _large_star(current).checkpoint()
        current = _small_star(large).checkpoint()
        after = _digest(current)
        if after == before:
            break
        before = after
    stars = _both_ways(current)
    return stars.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.col("src")).alias("component"))


def bipartite_hops(links: DataFrame, item: str, via: str, sources: DataFrame) -> DataFrame:
    """Breadth-first walk item -> via -> item from ``sources``; the fewest ``via`` steps per item.

    ``links`` holds (item, via) pairs and ``sources`` one ``item`` column.
    Each round expands only the newest items and keeps only items (and via
    nodes) not reached before, so every link is followed at most once.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    links = links.select(item, via).where(F.col(item).isNotNull() & F.col(via).isNotNull()).distinct()
    links = links.checkpoint()
    reached = sources.select(item).where(F.col(item).isNotNull()).distinct().withColumn(
        "hops", F.lit(0)).checkpoint()
    frontier = reached
    seen_via = spark.createDataFrame([], links.select(via).schema)
    for step in count(1):
        new_via = (frontier.join(links, item).select(via).distinct()
                   .join(seen_via, via, "left_anti")).checkpoint()
        if new_via.isEmpty():
            break
        seen_via = seen_via.unionByName(new_via).checkpoint()
        frontier = (new_via.join(links, via).select(item).distinct()
                    .join(reached, item, "left_anti").withColumn("hops", F.lit(step))).checkpoint()
        if frontier.isEmpty():
            break
        reached = reached.unionByName(frontier).checkpoint()
    return reached
