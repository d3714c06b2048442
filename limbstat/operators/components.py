"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limbstat.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang_on_smallest(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself.

    The minimum combines before the shuffle and the neighbours come back
    through a join, whose oversized partitions adaptive execution can split,
    so one node may have any number of neighbours."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("_m")).select(
        F.col("a").alias("_a"), F.least("_a", "_m").alias("_m"))
    near = neighbours.join(smallest, F.col("a") == F.col("_a"))
    if larger_only:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    return (near.select(F.col("b").alias("a"), F.col("_m").alias("b"))
            .unionByName(smallest.select(F.col("_a").alias("a"), F.col("_m").alias("b"))))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"),
                           F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (columns ``a``, ``b``), named by
    its smallest node, as (``node``, ``component``).

    Large-star and small-star steps alternate until the edges no longer change,
    which takes few rounds even for long chains; there is no round limit. Each
    round is checkpointed, and the driver sees only a count and two check
    sums. Edges with a null end and loops are ignored."""
    current = cut_lineage(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _fingerprint(current)
    while before[0]:
        large = _hang_on_smallest(_both_ways(current), larger_only=True).where("a <> b").distinct()
        current = cut_lineage(_hang_on_smallest(large, larger_only=False).where("a <> b").distinct())
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
