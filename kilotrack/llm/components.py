"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilotrack.plans.outputs import write_table
from kilotrack.session import new_run_dir


def _towards_least(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of each node (all, or those larger than it) to the least of the node and its neighbours."""
    if only_larger:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = edges.join(least, "a")
    moved = linked.where(F.col("b") > F.col("a")) if only_larger else linked.union(least.select("a", F.col("a").alias("b"), "least"))
    return moved.where(F.col("b") > F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b): component is the least node that it is linked with.

    Alternates two steps that pull nodes to their least neighbour until nothing
    changes, a few rounds even for long chains. Sums per node are partial ones
    and joins can be split, so one node may have any number of edges. Each
    round is written out, so that a lost executor doesn't start over.
    """
    spark, before = edges.sparkSession, None
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    while True:
        edges = write_table(_towards_least(_towards_least(edges, only_larger=True), only_larger=False), new_run_dir(spark, "components"))
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
