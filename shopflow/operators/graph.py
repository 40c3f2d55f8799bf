"""Iterative graph algorithms as Spark joins and aggregates.

Both algorithms keep one row per node and one row per edge, and iterate with
a join on the edge source followed by an aggregate on the target. Lineage is
cut with reliable ``checkpoint()`` into the session's checkpoint folder, so a
lost executor recomputes at most one block of iterations. The only values
brought to the driver are single numbers (node count, convergence measure).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root


def _materialise(df: DataFrame, checkpoint: bool) -> DataFrame:
    """Persist one iteration's result (shallow plans for the next step);
    every few iterations write a reliable checkpoint that cuts lineage."""
    if checkpoint:
        return df.checkpoint(eager=True)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def stationary_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
                    tol: float = 1e-12, max_iter: int = 500, block: int = 12,
                    unroll: int = 6) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread uniformly.

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst`` and weight ``w``.
    Solves ``rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/W(u)
    + sum_{W(u)=0} rank(u)/N)`` with ranks summing to 1.

    The dangling term is a global scalar each step; to avoid a driver round
    trip per step the iteration runs on ``y = 1/N + d * P^T y`` instead, whose
    solution is proportional to the rank (``rank = y / sum(y)``). Each node
    also gets a zero-weight self edge so that one join and one aggregate per
    step cover every node. ``unroll`` steps run as one Spark job; convergence
    is checked every ``block`` steps on the L1 change per step of the
    normalised vector.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("__W"))
    moves = edges.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("__W")).alias("p"))
    keep = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                        F.lit(0.0).alias("p"))
    trans = moves.unionByName(keep).repartition("src").checkpoint(eager=True)
    y = nodes.select("node", F.lit(1.0 / n).alias("y")).checkpoint(eager=True)

    def step(cur: DataFrame) -> DataFrame:
        return trans.join(cur, trans["src"] == cur["node"]).groupBy("dst").agg(
            (F.lit(1.0 / n) + F.lit(damping) * F.sum(F.col("p") * F.col("y"))).alias("y")) \
            .withColumnRenamed("dst", "node")

    held = []
    i = 0
    while i < max_iter:
        prev = y
        nxt = y
        for _ in range(unroll):
            nxt = step(nxt)
        i += unroll
        at_check = i % block == 0 or i >= max_iter
        y = _materialise(nxt, checkpoint=at_check)
        held.append(y)
        if at_check:
            stats = y.join(prev.withColumnRenamed("y", "y0"), "node").agg(
                F.sum(F.abs(F.col("y") - F.col("y0"))).alias("d"),
                F.sum("y").alias("s")).first()
            for old in held[:-1]:
                old.unpersist()
            held = held[-1:]
            if stats["s"] and stats["d"] / stats["s"] < tol * unroll:
                break
    # The loop ends on a checkpoint, so the persisted steps can be released.
    for old in held:
        if old is not y:
            old.unpersist()
    total = y.agg(F.sum("y")).first()[0]
    return y.select("node", (F.col("y") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected connected components of ``edges(a, b)``.

    Every node is labelled with the smallest node id of its component. Rounds of
    two steps turn each component into a star around its smallest node: first all
    larger neighbours of a node are tied to its smallest neighbour, then its smaller
    ones. The number of edges never grows, and a node with very many neighbours is
    only ever reduced to a minimum or joined on its edges, which adaptive execution
    splits. Rounds end when the edges stay as they are. Returns ``node, component``;
    edges with a null end are left out.
    """
    checkpoint_root(edges.sparkSession)
    # Written once: the edges may be costly to compute.
    pairs = edges.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    alone = pairs.where("high = low").toDF("node", "component")
    stars = pairs.where("high <> low")
    before = None
    while before != (now := stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast(
            "decimal(38,0)"))).first()):
        before = now
        both = stars.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
            stars.select(F.col("low").alias("u"), F.col("high").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        tied = both.where("v > u").join(least, "u") \
            .select(F.col("v").alias("high"), F.least("u", "m").alias("low"))
        lowest = tied.groupBy("high").agg(F.min("low").alias("m"))
        stars = tied.join(lowest, "high").where("low <> m") \
            .select(F.col("low").alias("high"), F.col("m").alias("low")) \
            .unionByName(lowest.withColumnRenamed("m", "low")).distinct().checkpoint()
    centres = stars.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")) \
        .unionByName(centres).unionByName(alone) \
        .groupBy("node").agg(F.min("component").alias("component"))
