"""Keyed lookups between the tables.

Every lookup is an equi-join on an id. Catalyst picks the physical strategy:
a side is broadcast only when its measured size is under the broadcast
threshold (AQE re-checks at run time), otherwise both sides are shuffled on
the key, and AQE splits skewed partitions (hot pull requests, review bots).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repo_languages(repos: DataFrame) -> DataFrame:
    """``(repo_id, language)`` from a repository table."""
    return repos.select(F.col("id").alias("repo_id"), F.col("language"))


def attach_language(df: DataFrame, repos: DataFrame, repo_key: str = "repo_id",
                    with_found: bool = False) -> DataFrame:
    """Add the repository language to rows carrying a repository id.

    Left join: rows whose repository is unknown keep a null language. With
    ``with_found`` a boolean ``repo_found`` tells whether a repository matched.
    """
    lookup = repos.select(F.col("id").alias("_lang_repo_id"), "language")
    if with_found:
        lookup = lookup.withColumn("repo_found", F.lit(True))
    joined = df.join(lookup, df[repo_key] == lookup["_lang_repo_id"], "left").drop("_lang_repo_id")
    if with_found:
        joined = joined.withColumn("repo_found", F.coalesce("repo_found", F.lit(False)))
    return joined


def review_pr_links(reviews: DataFrame, distinct: bool = False) -> DataFrame:
    """``(review_id, pr_id)`` for every review row.

    A review stored twice links its comments twice unless ``distinct`` is set.
    """
    links = reviews.select(F.col("id").alias("review_id"), "pr_id")
    return links.distinct() if distinct else links


def link_comments_to_prs(comments: DataFrame, reviews: DataFrame,
                         distinct_reviews: bool = False, how: str = "left") -> DataFrame:
    """Resolve each review comment to the pull request of its review.

    Adds ``review_id`` and ``pr_id``; comments of unknown reviews keep a null
    ``pr_id`` under a left join.
    """
    links = review_pr_links(reviews, distinct_reviews)
    return comments.join(
        links, comments["pull_request_review_id"] == links["review_id"], how
    )


def attach_comment_counts(prs: DataFrame, counts: DataFrame, pr_key: str = "id",
                          count_col: str = "num_comments") -> DataFrame:
    """Join per-PR counts ``(pr_id, <count_col>)`` back onto every pull request.

    Pull requests without a count keep null; ``fill_missing_counts`` turns it
    into 0.
    """
    renamed = counts.withColumnRenamed("pr_id", "_count_pr_id")
    return (prs.join(renamed, prs[pr_key] == renamed["_count_pr_id"], "left")
            .drop("_count_pr_id"))


def attach_comment_language(comments: DataFrame, pr_languages: DataFrame) -> DataFrame:
    """Carry each pull request's language down to its comments (``pr_id`` key)."""
    lookup = pr_languages.select(F.col("pr_id").alias("_lang_pr_id"), "language")
    return (comments.join(lookup, comments["pr_id"] == lookup["_lang_pr_id"], "left")
            .drop("_lang_pr_id"))


PR_FIELDS = ("title", "body", "agent", "created_at", "merged_at")


def attach_pr_to_commits(details: DataFrame, prs: DataFrame,
                         fields: tuple[str, ...] = PR_FIELDS) -> DataFrame:
    """Add pull-request fields to each commit-detail row (null when unknown)."""
    lookup = prs.select(F.col("id").alias("_pr_key"), *fields)
    return details.join(lookup, details["pr_id"] == lookup["_pr_key"], "left").drop("_pr_key")


def attach_discussion(rows: DataFrame, comments: DataFrame, comment_key: str = "id") -> DataFrame:
    """Add ``comment_body`` from the discussion comment whose ``comment_key`` equals ``pr_id``.

    ``comment_key='id'`` matches on the comment's own id, the commit-detail
    cohort summary's matching; ``'pr_id'`` attaches a pull request's comments (one row
    per comment).
    """
    lookup = comments.select(F.col(comment_key).alias("_comment_key"),
                             F.col("body").alias("comment_body"))
    return rows.join(lookup, rows["pr_id"] == lookup["_comment_key"], "left").drop("_comment_key")


def combine_summaries(base: DataFrame, others: list[DataFrame], keys: list[str]) -> DataFrame:
    """Left-join several aggregates on a shared key; a missing group gives nulls."""
    out = base
    for other in others:
        out = out.join(other, keys, "left")
    return out


def align_counts(totals: DataFrame, subset: DataFrame, key: str, count_col: str) -> DataFrame:
    """Give every key of ``totals`` its ``count_col`` from ``subset``, 0 when absent."""
    joined = totals.join(subset.select(key, count_col), key, "left")
    return joined.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long"))
