"""Inline review discussion threads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.operators.joins import review_pr_links
from prlens.operators.threads import thread_roots
from prlens.plans.languages import known_languages


def review_thread_depth(comments: DataFrame) -> DataFrame:
    """Thread start and reply depth of every inline review comment."""
    return thread_roots(comments.select("id", "in_reply_to_id"))


def review_thread_sizes_by_language(comments: DataFrame, reviews: DataFrame, prs: DataFrame,
                                    repos: DataFrame) -> DataFrame:
    """Threads, mean comments per thread and deepest reply, per language.

    A thread's language is that of the pull request of its first comment's
    review.
    """
    roots = thread_roots(comments.select("id", "in_reply_to_id"))
    threads = roots.groupBy("root_id").agg(F.count(F.lit(1)).alias("_comments"),
                                           F.max("depth").alias("_depth"))
    root_review = comments.select(F.col("id").alias("root_id"),
                                  F.col("pull_request_review_id").alias("review_id"))
    langs = (prs.select(F.col("id").alias("pr_id"), "repo_id")
             .join(known_languages(repos), "repo_id").select("pr_id", "language"))
    located = (threads.join(root_review, "root_id")
               .join(review_pr_links(reviews, distinct=True), "review_id")
               .join(langs, "pr_id"))
    return (located.groupBy("language")
            .agg(F.count(F.lit(1)).alias("threads"),
                 F.avg("_comments").alias("avg_comments"),
                 F.max("_depth").cast("int").alias("max_depth")))


# --- reference SQL (DuckDB) ------------------------------------------------
# The walk, one link at a time, never revisiting a comment.

REVIEW_THREAD_DEPTH_SQL = """
WITH RECURSIVE c AS (SELECT id, in_reply_to_id AS p FROM pr_review_comments),
walk(start, cur, depth, path) AS (
  SELECT id, id, 0, [id] FROM c
  UNION ALL
  SELECT w.start, c.p, w.depth + 1, list_append(w.path, c.p)
  FROM walk w JOIN c ON c.id = w.cur
  WHERE c.p IS NOT NULL AND c.p IN (SELECT id FROM c) AND NOT list_contains(w.path, c.p)),
ends AS (SELECT start, arg_max(cur, depth) AS root_id, max(depth) AS depth FROM walk GROUP BY start)
SELECT e.start AS comment_id, e.root_id, e.depth::INTEGER AS depth, c.p IS NOT NULL AS broken
FROM ends e JOIN c ON c.id = e.root_id
"""

REVIEW_THREAD_SIZES_BY_LANGUAGE_SQL = f"""
WITH t AS ({REVIEW_THREAD_DEPTH_SQL}),
th AS (SELECT root_id, count(*) AS n, max(depth) AS d FROM t GROUP BY root_id),
l AS (SELECT th.*, r.language
      FROM th JOIN pr_review_comments c ON c.id = th.root_id
      JOIN (SELECT DISTINCT id, pr_id FROM pr_reviews) rv ON rv.id = c.pull_request_review_id
      JOIN pull_request p ON p.id = rv.pr_id JOIN repository r ON r.id = p.repo_id
      WHERE r.language IS NOT NULL)
SELECT language, count(*) AS threads, avg(n) AS avg_comments, max(d)::INTEGER AS max_depth
FROM l GROUP BY language
"""
