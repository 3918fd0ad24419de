"""The report suite: every language ranking and the cohort summary in one run.

All eight tables are read and their columns checked before any work. Each
report is overwritten whole under the output root (one folder per report),
so rerunning after a failure replaces every report completely. The returned
DataFrame has one row per report with its row count and first key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.plans import cohorts, languages as L
from prlens.sources.reports import write_ranking, write_summary

RANKING_REPORTS = (
    "language_pr_counts",
    "language_pr_counts_full",
    "language_merge_rate",
    "language_avg_comments",
    "language_avg_comment_words",
    "language_avg_reviewers",
)
SUMMARY_REPORT = "sar_agent_summary"


def _rankings(t: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, str]]:
    prs, repos = t["pull_request"], t["repository"]
    reviews, comments = t["pr_reviews"], t["pr_review_comments"]
    depth = L.review_depth_by_language(prs, repos, reviews, comments)
    return {
        "language_pr_counts": (L.language_pr_counts_ranked(prs, repos), "pr_count"),
        "language_pr_counts_full": (
            L.language_pr_counts_ranked(t["all_pull_request"], t["all_repository"]), "pr_count"),
        "language_merge_rate": (L.language_merge_rate_ranked(prs, repos), "merge_pct"),
        "language_avg_comments": (L.language_avg_comments_ranked(depth), "avg_comments"),
        "language_avg_comment_words": (L.language_avg_comment_words_ranked(depth), "avg_words"),
        "language_avg_reviewers": (
            L.language_avg_reviewers_ranked(prs, repos, reviews, comments), "avg_reviewers"),
    }


def report_suite(tables: dict[str, DataFrame], output_root: str) -> DataFrame:
    """Write all reports under ``output_root`` and return ``(report, rows, first_key)``.

    Each result is aggregated to one row per language or cohort, so it is
    cached while it is written and summarised.
    """
    stats = []
    for name, (ranked, value) in _rankings(tables).items():
        ranked = ranked.cache()
        write_ranking(L.published(ranked), "language", value, f"{output_root}/{name}")
        order = F.struct(F.col(L.SORT_COL).isNull(), -F.col(L.SORT_COL), F.col("language"))
        stats.append(ranked.agg(F.lit(name).alias("report"),
                                F.count(F.lit(1)).alias("rows"),
                                F.min_by("language", order).alias("first_key")))
    summary = cohorts.sar_agent_summary(tables["pr_commit_details"], tables["pull_request"],
                                        tables["pr_comments"]).cache()
    write_summary(summary, f"{output_root}/{SUMMARY_REPORT}")
    key = F.concat_ws("|", F.col("agent"), F.lower(F.col("is_sar").cast("string")))
    stats.append(summary.agg(F.lit(SUMMARY_REPORT).alias("report"),
                             F.count(F.lit(1)).alias("rows"),
                             F.min_by(key, F.struct("agent", "is_sar")).alias("first_key")))
    return reduce(DataFrame.unionByName, stats)


# --- reference SQL (DuckDB) ------------------------------------------------

def _suite_sql() -> str:
    from prlens.plans.cohorts import SAR_AGENT_SUMMARY_SQL

    parts = []
    for name in RANKING_REPORTS:
        sql = getattr(L, f"{name.upper()}_SQL")
        parts.append(f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS rows, "
                     f"(SELECT language FROM ({sql}) LIMIT 1) AS first_key")
    key = "agent || '|' || CASE WHEN is_sar THEN 'true' ELSE 'false' END"
    parts.append(f"SELECT '{SUMMARY_REPORT}', (SELECT count(*) FROM ({SAR_AGENT_SUMMARY_SQL})), "
                 f"(SELECT {key} FROM ({SAR_AGENT_SUMMARY_SQL}) LIMIT 1)")
    return "\nUNION ALL\n".join(parts)


REPORT_SUITE_RUN_SQL = _suite_sql()
