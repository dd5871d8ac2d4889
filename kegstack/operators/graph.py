"""Graph operators on DataFrames: lineage edges, upstream closure, connected components.

All are iterative joins and aggregations; each round's result is checkpointed to
the session's checkpoint folder every few rounds so plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kegstack.session import work_root

_CUT_EVERY = 4


def edges_from_jobs(jobs: DataFrame) -> DataFrame:
    """Link every input of a job to every output; per edge, the jobs making it and the last end time."""
    links = jobs.select(
        "log_name",
        "job_id",
        "ended_at",
        F.explode(F.array_distinct("inputs")).alias("source"),
        "outputs",
    ).select("log_name", "job_id", "ended_at", "source", F.explode(F.array_distinct("outputs")).alias("target"))
    return links.groupBy("source", "target").agg(
        F.count_distinct("log_name", "job_id").alias("jobs"), F.max("ended_at").alias("last_at")
    )


def _cut(df: DataFrame, step: int) -> DataFrame:
    return df.checkpoint(eager=True) if step % _CUT_EVERY == 0 else df


def upstream_closure(edges: DataFrame) -> DataFrame:
    """``(dataset, upstream, hops)`` for every upstream reachable along edges, shortest path length.

    Breadth-first expansion: each round extends the newest paths by one edge and
    keeps only pairs not reached before, so every pair is found at its shortest length.
    """
    work_root(edges.sparkSession)
    edges = edges.select("source", "target").distinct().checkpoint(eager=True)
    step_edges = edges.select(F.col("source").alias("up"), F.col("target").alias("via"))
    known = edges.select(F.col("target").alias("dataset"), F.col("source").alias("upstream"), F.lit(1).alias("hops"))
    frontier = known
    hops = 1
    while frontier.limit(1).count() > 0:
        hops += 1
        nxt = (
            frontier.join(step_edges, frontier["upstream"] == step_edges["via"])
            .select("dataset", F.col("up").alias("upstream"))
            .distinct()
            .join(known.select("dataset", "upstream"), ["dataset", "upstream"], "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        nxt = nxt.checkpoint(eager=True)
        known = _cut(known.unionByName(nxt), hops)
        frontier = nxt
    return known


def components(links: DataFrame) -> DataFrame:
    """``(item, root)`` for every item that occurs in a link ``(a, b)``; the root is its component's least item.

    Alternates two steps until nothing changes: every item passes its least neighbour on to its
    greater neighbours, then to its smaller ones. Long chains shrink to stars in a number of rounds that grows
    with the logarithm of their length. Each step moves the links once, never makes more of them, and can spill the
    neighbours of an item to disk. Each round is checkpointed.
    """
    work_root(links.sparkSession)
    near = Window.partitionBy("a")
    edges = links.select("a", "b").filter("a != b")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.withColumn("m", F.least("a", F.min("b").over(near))).filter("b > a")
        up = up.select(F.col("b").alias("a"), F.col("m").alias("b"), (F.col("a") != F.col("m")).alias("moved"))
        down = up.withColumn("m", F.min("b").over(near))
        other = F.col("b") != F.col("m")
        found = down.select(F.when(other, F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"), (F.col("moved") | other).alias("moved")).checkpoint()
        edges = found.select("a", "b")
        if found.filter("moved").isEmpty():
            break
    return edges.unionByName(edges.select(F.col("b").alias("a"), "b")).distinct().toDF("item", "root")


def connected_components(links: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label every node of a node-key graph with the least node of its component.

    ``links`` has one row per (node, key): nodes sharing a key are connected, and connection is
    transitive. A key links each of its nodes with its least one, so a hot key never
    makes pairs of all its nodes. Returns ``(node, component)``.
    """
    work_root(links.sparkSession)
    pairs = links.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct().checkpoint(eager=True)
    least = pairs.groupBy("k").agg(F.min("n").alias("b"))
    found = components(pairs.join(least, "k").select(F.col("n").alias("a"), "b"))
    nodes = pairs.select("n").distinct()
    return nodes.join(found, F.col("n") == F.col("item"), "left").select(F.col("n").alias(node), F.coalesce("root", "n").alias("component"))
