"""Pull-request facts shared by many analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.functions.time import epoch_micros, instant


# What pr_facts reads.
PR_FACT_COLUMNS = ("id", "agent", "user", "user_id", "repo_id", "created_at", "merged_at")


def pr_facts(prs: DataFrame, *extra: str) -> DataFrame:
    """One row per pull-request row with parsed instants and merge facts.

    Columns: ``pr_id, agent, user, user_id, repo_id, created, merged,
    is_merged, merge_micros`` plus any ``extra`` columns of ``prs``.
    ``merged`` is null unless ``merged_at`` parses to an instant;
    ``merge_micros`` is the signed merge delay, null unless both instants
    parse.
    """
    created = instant(prs, "created_at")
    merged = instant(prs, "merged_at")
    return prs.select(
        F.col("id").alias("pr_id"),
        "agent", "user", "user_id", "repo_id",
        created.alias("created"),
        merged.alias("merged"),
        merged.isNotNull().alias("is_merged"),
        (epoch_micros(merged) - epoch_micros(created)).alias("merge_micros"),
        *extra,
    )
