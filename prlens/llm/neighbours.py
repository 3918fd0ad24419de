"""Approximate nearest neighbours in a few stable projections.

Vectors are projected on a few random Gaussian directions. Euclidean
distances survive as chi-square variables: for a pair at distance d, the
squared projected distance divided by d squared follows a chi-square law. A
kd-tree over the projections deals the vectors into leaves. A query looks at
candidates in order of projected distance and computes true distances until
the chi-square test says that a nearer one, if it were still ahead, would
have shown up already with the wanted confidence.

Each leaf is a distributed block of rows. A query first searches its own
leaf; the distance found there tells which other leaves it must visit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prlens.llm.frames import stored

PROJECTIONS = 8  # even, for the closed form of the chi-square law
CONFIDENCE = 0.98
VISITORS = 2048  # queries that one task compares with a block
LEAF = 2048  # vectors in a block
SAMPLE = 20_000  # vectors that place the tree's cuts; all vectors are indexed
NEIGHBOURS = 10


def chi_square(x: float, degrees: int = PROJECTIONS) -> float:
    """Distribution function for an even number of degrees of freedom."""
    half = x / 2
    return 1 - exp(-half) * sum(half**i / factorial(i) for i in range(degrees // 2))


def stopping_ratio(confidence: float = CONFIDENCE) -> float:
    """Squared projected over squared true distance beyond which the search may stop."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < confidence else (low, middle)
    return high


@dataclass
class Tree:
    """kd-tree with ``2**depth`` leaves; inner node i has the children 2i+1 and 2i+2."""

    directions: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), int)
        while len(node) and node[0] < len(self.axis):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - len(self.axis)

    def reach(self, point: np.ndarray) -> np.ndarray:
        """Squared projected distance from a point to each leaf's box."""
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)


def plant(sample: np.ndarray, directions: np.ndarray, depth: int) -> Tree:
    inner = 2**depth - 1
    axis, cut = np.zeros(inner, int), np.zeros(inner)
    low = np.full((2 * inner + 1, directions.shape[1]), -np.inf)
    high = -low
    parts = {0: sample @ directions}
    for node in range(inner):
        points = parts.pop(node)
        if len(points):
            axis[node] = np.ptp(points, axis=0).argmax()
            cut[node] = np.median(points[:, axis[node]])
        right = points[:, axis[node]] > cut[node]
        for child, rows in ((2 * node + 1, ~right), (2 * node + 2, right)):
            parts[child] = points[rows]
            low[child], high[child] = low[node], high[node]
        high[2 * node + 1, axis[node]] = low[2 * node + 2, axis[node]] = cut[node]
    return Tree(directions, axis, cut, low[inner:], high[inner:])


def usable(vector: str) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    finite = f"exists({vector}, x -> x IS NULL OR isnan(x) OR abs(double(x)) = double('infinity'))"
    return F.expr(f"{vector} IS NOT NULL AND NOT {finite} AND exists({vector}, x -> x <> 0)")


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _search(tree: Tree, ratio: float, count: int, size: int):
    """Group function: the nearest ``count`` of a block's vectors for each visiting query."""
    def nearest(block: pa.Table, visitors: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(block) and len(visitors):
            ids = block["vec_id"].to_numpy()
            vectors, wanted = (_vectors(c.combine_chunks(), size) for c in (block["vector"], visitors["query"]))
            places = vectors @ tree.directions
            for query_id, query in zip(visitors["query_id"].to_pylist(), wanted):
                projected = ((places - query @ tree.directions) ** 2).sum(axis=1)
                order = np.argsort(projected)
                order = order[ids[order] != query_id]
                slack = 1e-9 * (1 + query @ query)
                best_id, best = np.empty(0, int), np.empty(0)
                for start in range(0, len(order), 128):
                    if len(best) == count and projected[order[start]] > ratio * best[-1] + slack:
                        break
                    part = order[start:start + 128]
                    best_id = np.concatenate([best_id, ids[part]])
                    best = np.concatenate([best, ((vectors[part] - query) ** 2).sum(axis=1)])
                    keep = np.lexsort((best_id, best))[:count]
                    best_id, best = best_id[keep], best[keep]
                found += zip([query_id] * len(best), best_id.tolist(), np.sqrt(best).tolist())
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    return nearest


def nearest_neighbours(vectors: DataFrame, queries: Column, count: int = NEIGHBOURS, seed: int = 5,
                       confidence: float = CONFIDENCE, leaf: int = LEAF) -> DataFrame:
    """The ``count`` nearest other rows of each row of ``vectors`` (vec_id, vector) that ``queries`` marks.

    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do those of another length than the most common one. Returns
    query_id, rank, vec_id and score, the Euclidean distance, with ties to
    the smaller vec_id.
    """
    good = vectors.where(usable("vector")).withColumn("is_query", queries)
    sizes = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, rows = sizes or (1, 0)
    good = good.where(F.size("vector") == size)
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"]
    depth = min(int(np.ceil(np.log2(max(1, rows / leaf)))), int(np.log2(max(1, len(sample) / 32))))
    directions = np.random.default_rng(seed).normal(size=(size, PROJECTIONS))
    tree = plant(_vectors(sample.combine_chunks(), size) if rows else np.empty((0, size)), directions, depth)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = tree.leaf(_vectors(batch.column(1), size) @ directions)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home.astype(np.int32))], ["vec_id", "vector", "is_query", "leaf"])

    index = stored(good.select(F.col("vec_id").cast("long"), "vector", "is_query").mapInArrow(
        placed, "vec_id long, vector array<float>, is_query boolean, leaf int"), "neighbours")
    # Equal vectors share a leaf however many there are; a large leaf is split into blocks by id.
    blocks = F.broadcast(index.groupBy("leaf").agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / (2 * leaf))).alias("blocks")))
    dealt = index.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    asked = index.where("is_query").select(F.col("vec_id").alias("query_id"), "vector", "leaf")
    found_type = "query_id long, vec_id long, score double"
    ratio = stopping_ratio(confidence)

    def visit(visitors: DataFrame) -> DataFrame:
        # A leaf with many visitors is searched in several turns, each with a copy of its blocks.
        turns = F.broadcast(visitors.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / VISITORS).alias("turns")))
        spread = (visitors.join(blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                  .join(turns, "leaf").withColumn("turn", F.pmod(F.xxhash64("query_id"), F.col("turns"))))
        asking = spread.select("leaf", "block", "turn", "query_id", "vector").toDF("to_leaf", "to_block", "to_turn", "query_id", "query")
        searched = dealt.join(turns, "leaf").withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)))
        return (searched.select("leaf", "block", "turn", "vec_id", "vector").groupBy("leaf", "block", "turn")
                .cogroup(asking.groupBy("to_leaf", "to_block", "to_turn"))
                .applyInArrow(_search(tree, ratio, count, size), found_type))

    near = stored(visit(asked), "neighbours")
    reach = near.groupBy("query_id").agg(F.sort_array(F.collect_list("score")).alias("scores"))
    further = asked.join(reach, "query_id", "left").select(
        "query_id", "vector", "leaf", F.coalesce(F.expr(f"get(scores, {count - 1})"), F.lit(float("inf"))).alias("bound"))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _vectors(batch.column(1), size) @ directions
            bounds = batch.column(3).to_numpy() ** 2 * ratio + 1e-6
            for i, (home, point) in enumerate(zip(batch.column(2).to_pylist(), points)):
                leaves = np.flatnonzero(tree.reach(point) <= bounds[i])
                leaves = leaves[leaves != home].astype(np.int32)
                row = pa.array(np.full(len(leaves), i))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), pa.array(leaves)], ["query_id", "vector", "leaf"])

    far = visit(stored(further.mapInArrow(others, "query_id long, vector array<float>, leaf int"), "neighbours"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.unionByName(far).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest of all embeddings for every hundredth one."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
