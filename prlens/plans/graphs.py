"""Review-graph analyses: communities and influence of accounts.

Accounts are numeric user ids of pull-request authors and of reviewers. A
review links its reviewer to the pull request's author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.operators.graph import connected_components, pagerank
from prlens.operators.ranking import global_row_number


def review_graph(prs: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(vertices(v), edges(src=reviewer, dst=author))`` with distinct pairs, no self-loops."""
    authors = prs.select(F.col("id").alias("pr_id"), F.col("user_id").alias("dst"))
    vertices = (prs.select(F.col("user_id").alias("v"))
                .unionByName(reviews.select(F.col("user_id").alias("v")))
                .where(F.col("v").isNotNull()).distinct())
    edges = (reviews.select("pr_id", F.col("user_id").alias("src"))
             .where(F.col("src").isNotNull())
             .join(authors, "pr_id")
             .where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
             .select("src", "dst").distinct())
    return vertices, edges


def reviewer_author_components(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each account with its review community (smallest member id) and its size."""
    vertices, edges = review_graph(prs, reviews)
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "component")
            .select(F.col("v").alias("user_id"), "component", "size"))


def reviewer_rank(prs: DataFrame, reviews: DataFrame, damping: float = 0.85,
                  tolerance: float = 1e-10) -> DataFrame:
    """PageRank of accounts over reviewer -> author links, with a 1-based rank."""
    vertices, edges = review_graph(prs, reviews)
    scores = pagerank(vertices, edges, damping, tolerance).select(
        F.col("v").alias("user_id"), "score")
    return global_row_number(scores, [F.desc("score"), F.asc("user_id")], "rank")
