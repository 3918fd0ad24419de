"""Size of pull requests from their commit details.

Commit-detail rows are one per changed file of a commit; exact repeated rows
are counted once wherever sizes are summed. Repeats are found on a
fingerprint of the whole row, so the large ``patch`` text never crosses a
shuffle. One pull request may hold a tenth of all rows; every grouping on
``pr_id`` aggregates partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.functions.numeric import ratio
from prlens.functions.text import file_extension, word_count
from prlens.operators.aggregates import row_fingerprint
from prlens.operators.ranking import top_k
from prlens.plans import duckdb_sql as _q
from prlens.plans.common import pr_facts
from prlens.plans.languages import known_languages


def distinct_details(details: DataFrame, *columns: str) -> DataFrame:
    """Distinct commit-detail rows, keeping only ``columns`` (plus the fingerprint)."""
    keep = list(dict.fromkeys(["pr_id", *columns]))
    return (details.select(*keep, row_fingerprint(details).alias("_row"))
            .dropDuplicates(["pr_id", "_row"]))


def detail_sizes(details: DataFrame) -> DataFrame:
    """Per ``pr_id``: commits, files, additions, deletions over distinct rows."""
    rows = distinct_details(details, "sha", "filename", "additions", "deletions")
    return rows.groupBy("pr_id").agg(
        F.count_distinct("sha").alias("commits"),
        F.count_distinct("filename").alias("files"),
        F.sum("additions").alias("additions"),
        F.sum("deletions").alias("deletions"),
    )


def pr_churn(prs: DataFrame, details: DataFrame) -> DataFrame:
    """Commits, files and changed lines of every pull request (0 when none)."""
    facts = pr_facts(prs).select("pr_id", F.col("is_merged").alias("merged"))
    sizes = detail_sizes(details)
    zero = F.lit(0)
    return (facts.join(sizes, "pr_id", "left")
            .select("pr_id",
                    F.coalesce("commits", zero).cast("long").alias("commits"),
                    F.coalesce("files", zero).cast("long").alias("files"),
                    F.coalesce("additions", zero).cast("long").alias("additions"),
                    F.coalesce("deletions", zero).cast("long").alias("deletions"),
                    "merged"))


def commit_detail_sizes(details: DataFrame) -> DataFrame:
    """Per ``pr_id`` of the commit details: stored rows plus distinct-row sizes."""
    stored = details.groupBy("pr_id").agg(F.count(F.lit(1)).alias("detail_rows"))
    sizes = detail_sizes(details)
    return (stored.join(sizes, "pr_id")
            .select("pr_id", "detail_rows", "commits", "files", "additions", "deletions"))


def lines_band(lines: F.Column) -> F.Column:
    """Size band of changed lines: 0, 1-9, 10-99, 100-999, 1000-9999, 10000+."""
    return (F.when(lines <= 0, "0").when(lines < 10, "1-9").when(lines < 100, "10-99")
            .when(lines < 1000, "100-999").when(lines < 10000, "1000-9999").otherwise("10000+"))


def churn_bucket_merge_rate(prs: DataFrame, details: DataFrame) -> DataFrame:
    """Merge rate by band of changed lines."""
    churn = pr_churn(prs, details)
    band = lines_band(F.col("additions") + F.col("deletions"))
    return (churn.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("prs"), F.count_if("merged").alias("merged"))
            .withColumn("merge_rate", ratio(F.col("merged"), F.col("prs"))))


def merge_days_by_size_band(prs: DataFrame, details: DataFrame) -> DataFrame:
    """Merge time by pull-request size, per agent.

    Per agent and band of changed lines (as ``churn_bucket_merge_rate``):
    merged curated pull requests whose instants both parse, and the mean and
    exact median of their signed merge days. Sizes count each distinct
    commit-detail row once and are reduced per pull request before any join.
    """
    from prlens.functions.time import MICROS_PER_DAY, mean_days
    from prlens.operators.aggregates import group_quantiles

    facts = (pr_facts(prs).where(F.col("agent").isNotNull() & F.col("is_merged")
                                 & F.col("merge_micros").isNotNull())
             .select("pr_id", "agent", "merge_micros"))
    sizes = pr_churn(prs, details).select(
        "pr_id", lines_band(F.col("additions") + F.col("deletions")).alias("band"))
    merged = (facts.join(sizes, "pr_id")
              .withColumn("days", F.col("merge_micros") / float(MICROS_PER_DAY))
              .checkpoint())
    stats = merged.groupBy("agent", "band").agg(
        F.count(F.lit(1)).alias("merged_prs"),
        mean_days(F.col("merge_micros")).alias("avg_merge_days"))
    medians = group_quantiles(merged, ["agent", "band"], "days", [0.5], ["median_merge_days"],
                              tiebreak="pr_id")
    return (stats.join(medians, ["agent", "band"])
            .select("agent", "band", "merged_prs", "avg_merge_days", "median_merge_days")
            .orderBy("agent", "band"))


def largest_prs(prs: DataFrame, details: DataFrame, repos: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pull requests with the most changed lines (0 when they have no details)."""
    sizes = pr_churn(prs, details).select(
        "pr_id", "commits", (F.col("additions") + F.col("deletions")).alias("lines"))
    best = top_k(sizes, [F.desc("lines"), F.asc("pr_id")], k)
    info = (prs.select(F.col("id").alias("pr_id"), "agent", "repo_id")
            .join(known_languages(repos), "repo_id", "left"))
    return (best.join(info, "pr_id", "left")
            .select(F.col("rank").cast("int").alias("rank"), "pr_id", "agent", "language",
                    F.col("commits").cast("long").alias("commits"),
                    F.col("lines").cast("long").alias("lines"))
            .orderBy("rank"))


def extension_mix_by_language(details: DataFrame, prs: DataFrame, repos: DataFrame) -> DataFrame:
    """File extensions touched by commits, with their share, per language."""
    from pyspark.sql import Window

    langs = (prs.select(F.col("id").alias("pr_id"), "repo_id")
             .join(known_languages(repos), "repo_id").select("pr_id", "language"))
    files = distinct_details(details.where(F.col("filename").isNotNull()), "filename")
    # Files are counted per pull request and extension before meeting the
    # languages, so a pull request with a large share of the rows joins as a
    # handful of rows.
    per_pr = (files.groupBy("pr_id", file_extension("filename").alias("extension"))
              .agg(F.count(F.lit(1)).alias("_n")))
    counted = (per_pr.join(langs, "pr_id")
               .groupBy("language", "extension")
               .agg(F.sum("_n").cast("long").alias("files")))
    per_language = Window.partitionBy("language")
    return counted.withColumn("share", ratio(F.col("files"), F.sum("files").over(per_language)))


def commit_message_words_by_agent(details: DataFrame, prs: DataFrame) -> DataFrame:
    """Mean words per commit message and blank messages, per agent.

    Words are counted per stored row and reduced per commit, so message text
    stays in the scan.
    """
    agents = prs.where(F.col("agent").isNotNull()).select(F.col("id").alias("pr_id"), "agent")
    commits = (details.select("sha", "pr_id", word_count("message").alias("words"))
               .groupBy("sha", "pr_id").agg(F.max("words").alias("words")))
    # Commits are summed per pull request before meeting the agents, so a
    # pull request with many commits joins as one row.
    per_pr = commits.groupBy("pr_id").agg(
        F.count(F.lit(1)).alias("_commits"),
        F.sum("words").alias("_words"),
        F.count("words").alias("_worded"),
        F.count_if(F.col("words") == 0).alias("_empty"))
    return (per_pr.join(agents, "pr_id")
            .groupBy("agent")
            .agg(F.sum("_commits").cast("long").alias("commits"),
                 ratio(F.sum("_words"), F.sum("_worded")).alias("avg_words"),
                 F.sum("_empty").cast("long").alias("empty_messages"))
            .orderBy("agent"))


def top_repositories_by_prs(prs: DataFrame, repos: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` repositories that received the most pull requests."""
    per_repo = (pr_facts(prs).groupBy("repo_id")
                .agg(F.count(F.lit(1)).alias("prs"),
                     F.count_if("is_merged").alias("merged"),
                     F.count_distinct("agent").alias("agents")))
    rows = (repos.select(F.col("id").alias("repo_id"), "full_name", "language", "stars")
            .join(per_repo, "repo_id"))
    best = top_k(rows, [F.desc("prs"), F.asc("repo_id")], k)
    return best.select(F.col("rank").cast("int").alias("rank"), "repo_id", "full_name", "language",
                       "stars", "prs", "merged", "agents").orderBy("rank")


# --- reference SQL (DuckDB) ------------------------------------------------

_SIZES_SQL = """
SELECT pr_id, count(DISTINCT sha) AS commits, count(DISTINCT filename) AS files,
       sum(additions) AS additions, sum(deletions) AS deletions
FROM (SELECT DISTINCT * FROM pr_commit_details) GROUP BY pr_id
"""

PR_CHURN_SQL = f"""
SELECT p.id AS pr_id, coalesce(s.commits, 0) AS commits, coalesce(s.files, 0) AS files,
       coalesce(s.additions, 0)::BIGINT AS additions, coalesce(s.deletions, 0)::BIGINT AS deletions,
       {_q.instant('p.merged_at')} IS NOT NULL AS merged
FROM pull_request p LEFT JOIN ({_SIZES_SQL}) s ON s.pr_id = p.id
"""

COMMIT_DETAIL_SIZES_SQL = f"""
SELECT d.pr_id, d.detail_rows, s.commits, s.files, s.additions::BIGINT AS additions,
       s.deletions::BIGINT AS deletions
FROM (SELECT pr_id, count(*) AS detail_rows FROM pr_commit_details GROUP BY pr_id) d
JOIN ({_SIZES_SQL}) s ON s.pr_id = d.pr_id
"""

CHURN_BUCKET_MERGE_RATE_SQL = f"""
WITH c AS ({PR_CHURN_SQL}),
b AS (SELECT CASE WHEN additions + deletions <= 0 THEN '0' WHEN additions + deletions < 10 THEN '1-9'
                  WHEN additions + deletions < 100 THEN '10-99' WHEN additions + deletions < 1000 THEN '100-999'
                  WHEN additions + deletions < 10000 THEN '1000-9999' ELSE '10000+' END AS band, merged
      FROM c)
SELECT band, count(*) AS prs, count(*) FILTER (WHERE merged) AS merged,
       (count(*) FILTER (WHERE merged))::DOUBLE / count(*) AS merge_rate
FROM b GROUP BY band
"""

LARGEST_PRS_SQL = f"""
WITH s AS (SELECT pr_id, commits, (additions + deletions)::BIGINT AS lines FROM ({PR_CHURN_SQL})),
t AS (SELECT (row_number() OVER (ORDER BY lines DESC, pr_id))::INTEGER AS rank, * FROM s)
SELECT t.rank, t.pr_id, p.agent, r.language, t.commits, t.lines
FROM t JOIN pull_request p ON p.id = t.pr_id LEFT JOIN repository r ON r.id = p.repo_id
WHERE t.rank <= 10 ORDER BY t.rank
"""

EXTENSION_MIX_BY_LANGUAGE_SQL = f"""
WITH f AS (
  SELECT r.language, {_q.extension('d.filename')} AS extension
  FROM (SELECT DISTINCT * FROM pr_commit_details WHERE filename IS NOT NULL) d
  JOIN pull_request p ON p.id = d.pr_id JOIN repository r ON r.id = p.repo_id
  WHERE r.language IS NOT NULL),
c AS (SELECT language, extension, count(*) AS files FROM f GROUP BY 1, 2)
SELECT language, extension, files, files::DOUBLE / sum(files) OVER (PARTITION BY language) AS share FROM c
"""

COMMIT_MESSAGE_WORDS_BY_AGENT_SQL = f"""
WITH m AS (SELECT sha, pr_id, max({_q.words('message')}) AS w FROM pr_commit_details GROUP BY sha, pr_id)
SELECT p.agent, count(*) AS commits, avg(m.w) AS avg_words, count(*) FILTER (WHERE m.w = 0) AS empty_messages
FROM m JOIN pull_request p ON p.id = m.pr_id WHERE p.agent IS NOT NULL GROUP BY p.agent ORDER BY p.agent
"""

TOP_REPOSITORIES_BY_PRS_SQL = f"""
WITH c AS (
  SELECT repo_id, count(*) AS prs, count({_q.instant('merged_at')}) AS merged,
         count(DISTINCT agent) AS agents
  FROM pull_request GROUP BY repo_id),
t AS (SELECT (row_number() OVER (ORDER BY c.prs DESC, r.id))::INTEGER AS rank, r.id AS repo_id,
             r.full_name, r.language, r.stars, c.prs, c.merged, c.agents
      FROM repository r JOIN c ON c.repo_id = r.id)
SELECT * FROM t WHERE rank <= 20 ORDER BY rank
"""

MERGE_DAYS_BY_SIZE_BAND_SQL = f"""
WITH c AS ({PR_CHURN_SQL}),
f AS (SELECT id AS pr_id, agent,
             epoch_us({_q.instant('merged_at')}) - epoch_us({_q.instant('created_at')}) AS us
      FROM pull_request),
t AS (SELECT f.agent, f.us,
             CASE WHEN additions + deletions <= 0 THEN '0' WHEN additions + deletions < 10 THEN '1-9'
                  WHEN additions + deletions < 100 THEN '10-99' WHEN additions + deletions < 1000 THEN '100-999'
                  WHEN additions + deletions < 10000 THEN '1000-9999' ELSE '10000+' END AS band
      FROM f JOIN c ON c.pr_id = f.pr_id
      WHERE f.agent IS NOT NULL AND f.us IS NOT NULL)
SELECT agent, band, count(*) AS merged_prs,
       sum(us::HUGEINT)::DOUBLE / count(*) / 86400000000 AS avg_merge_days,
       quantile_cont(us / 86400000000, 0.5) AS median_merge_days
FROM t GROUP BY agent, band ORDER BY agent, band
"""
