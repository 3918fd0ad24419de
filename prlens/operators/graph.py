"""Iterative graph algorithms as DataFrame joins.

Vertices and edges are DataFrames. Each round reduces edges map-side before
its shuffles, so high-degree vertices (review bots) cost little, and joins
edges with one narrow row per vertex, which Spark splits where a vertex has
very many. Each round's state is written to the shared checkpoint folder,
which cuts lineage; states older than the last two are deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.session import Rounds


# With at most this many edges, what a round looks up is sent to every task.
BROADCAST_EDGES = 1_000_000


def _large_star(edges: DataFrame, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Tie every larger neighbour of a vertex to the smallest one, or to the vertex if that is smaller."""
    least = (edges.select(F.col("low").alias("v"), F.col("low").alias("to"))
             .unionByName(edges.select(F.col("high").alias("v"), F.col("low").alias("to")))
             .groupBy("v").agg(F.min("to").alias("to")))
    # Most vertices of a shrinking graph are their own smallest; only the others are looked up.
    moved = sent(least.where("to < v"))
    return (edges.join(moved, edges["low"] == moved["v"], "left")
            .select("high", F.coalesce("to", "low").alias("low")).distinct())


def _small_star(edges: DataFrame, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Tie the smaller neighbours of a vertex, and the vertex itself, to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("to"), F.count(F.lit(1)).alias("n"))
    several = sent(least.where("n > 1").select(F.col("high").alias("v"), "to"))
    rest = edges.join(several, edges["high"] == several["v"]).where("low > to").select(F.col("low").alias("high"), F.col("to").alias("low"))
    return rest.unionByName(least.select("high", F.col("to").alias("low"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(v, component)``: the smallest vertex id of each undirected component.

    Edges are contracted by alternating large-star and small-star steps: both
    move edges towards the smallest vertex around and keep what is
    connected, and neither adds edges. In the end every vertex has one edge, to the
    smallest of its component. Null ids and loops among the edges are ignored.
    """
    rounds = Rounds(vertices.sparkSession, "components")
    state = rounds.keep(edges.where("src != dst").select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct())
    before = None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        sent = F.broadcast if mark[0] <= BROADCAST_EDGES else lambda df: df
        state = rounds.keep(_small_star(_large_star(state, sent), sent))
    return (vertices.join(state, vertices["v"] == state["high"], "left")
            .select("v", F.coalesce("low", "v").alias("component")))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-10) -> DataFrame:
    """``(v, score)``: PageRank with uniform teleport and dangling mass spread evenly.

    Every vertex starts at ``1/N``. Each round a vertex receives
    ``score/out_degree`` from each in-neighbour; the mass of vertices without
    out-edges is shared by all ``N`` vertices. Rounds repeat until no score
    moves by more than ``tolerance``. One aggregate per round returns the
    largest change and the next round's dangling mass to the driver.
    """
    n = vertices.count()
    if n == 0:
        return vertices.select("v", F.lit(0.0).alias("score"))
    # Edges are hash-partitioned on their source by a checkpoint that keeps the
    # partitioning, so a round shuffles only the narrow vertex state and the sums.
    parts = int(vertices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = (edges.join(out_deg, "src")
                .select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("w"))
                .repartition(parts, "src").checkpoint())
    has_out = out_deg.select(F.col("src").alias("v"), F.lit(False).alias("_dangling"))
    rounds = Rounds(vertices.sparkSession, "pagerank")
    state = rounds.keep(vertices.join(has_out, "v", "left")
                        .select("v", F.coalesce("_dangling", F.lit(True)).alias("dangling"),
                                F.lit(1.0 / n).alias("score")))
    dangling_mass = state.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    while True:
        received = (weighted.join(state.select(F.col("v").alias("src"), "score"), "src")
                    .groupBy("dst").agg(F.sum(F.col("score") * F.col("w")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        nxt = rounds.keep(state.join(received, state["v"] == received["dst"], "left")
                          .select("v", "dangling",
                                  (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score"),
                                  F.col("score").alias("_old")))
        change, dangling_mass = nxt.agg(
            F.max(F.abs(F.col("score") - F.col("_old"))),
            F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(F.lit(0.0)))).first()
        dangling_mass = dangling_mass or 0.0
        state = nxt.drop("_old")
        if change is None or change <= tolerance:
            break
    return state.select("v", "score")
