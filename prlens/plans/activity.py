"""Pull-request activity: merge statistics, calendars and cross tables.

Merged means ``merged_at`` parses to an instant; merge times are signed (a
merge stamped before creation gives a negative value). Calendar buckets are
UTC days, ISO weeks starting Monday, and months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prlens.functions.numeric import ratio
from prlens.functions.time import (MICROS_PER_DAY, MICROS_PER_SECOND, instant, mean_days,
                                   utc_date, utc_month, utc_week)
from prlens.operators.snapshot import latest_snapshot
from prlens.plans import duckdb_sql as _q
from prlens.plans.common import PR_FACT_COLUMNS, pr_facts
from prlens.plans.languages import known_languages

# The coding agents of the dataset, as pivot columns (lower-cased names).
AGENTS = ("kestrel", "marlin", "brightpatch", "otterly", "sable")


def _days() -> F.Column:
    """Merge delay in days from ``merge_micros``."""
    return F.col("merge_micros") / float(MICROS_PER_DAY)


def pr_language(prs: DataFrame, repos: DataFrame) -> DataFrame:
    """Each pull request with its repository language and whether the repository is known."""
    lookup = repos.select(F.col("id").alias("repo_id"), "language", F.lit(True).alias("_found"))
    return (prs.select(F.col("id").alias("pr_id"), "repo_id")
            .join(lookup, "repo_id", "left")
            .select("pr_id", "repo_id", F.coalesce("_found", F.lit(False)).alias("repo_found"),
                    "language"))


def pr_merge_times(prs: DataFrame) -> DataFrame:
    """Parsed creation and merge instants and the merge time in days."""
    facts = pr_facts(prs)
    return facts.select("pr_id", "created", "merged", F.col("is_merged").alias("merged_flag"),
                        _days().alias("merge_days"))


def _merge_stats(group: DataFrame, *keys: str) -> DataFrame:
    merged_micros = F.when(F.col("is_merged"), F.col("merge_micros"))
    return group.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("prs"),
        F.count_if("is_merged").alias("merged"),
        mean_days(merged_micros).alias("avg_merge_days"),
    ).withColumn("merge_rate", ratio(F.col("merged"), F.col("prs")))


def agent_merge_stats(prs: DataFrame) -> DataFrame:
    """Volume, merges, merge rate and mean merge days per agent, most active first."""
    stats = _merge_stats(pr_facts(prs).where(F.col("agent").isNotNull()), "agent")
    return (stats.select("agent", "prs", "merged", "merge_rate", "avg_merge_days")
            .orderBy(F.desc("prs"), F.asc("agent")))


def author_pr_summary(prs: DataFrame) -> DataFrame:
    """Per author id: pull requests, merges, repositories, agents and activity span."""
    facts = pr_facts(prs).where(F.col("user_id").isNotNull())
    return facts.groupBy("user_id").agg(
        F.max("user").alias("login"),
        F.count(F.lit(1)).alias("prs"),
        F.count_if("is_merged").alias("merged"),
        F.count_distinct("repo_id").alias("repos"),
        F.count_distinct("agent").alias("agents"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )


def _latest_facts(all_prs: DataFrame) -> DataFrame:
    """Latest snapshots of the columns behind ``pr_facts``: titles and bodies are not read.

    Among different rows tied on the version, the greatest of these columns wins.
    """
    return latest_snapshot(all_prs.select("id", "updated_at", *(c for c in PR_FACT_COLUMNS if c != "id")))


def monthly_pr_volume(all_prs: DataFrame) -> DataFrame:
    """Pull requests opened and merged per agent and UTC month (latest snapshots).

    Each pull request yields an 'opened' event in its creation month and a
    'merged' event in its merge month; one pass explodes both and one
    aggregate counts them.
    """
    facts = pr_facts(_latest_facts(all_prs)).where(F.col("agent").isNotNull())
    events = F.explode(F.array(
        F.struct(utc_month(F.col("created")).alias("month"), F.lit(1).alias("o"), F.lit(0).alias("m")),
        F.struct(utc_month(F.col("merged")).alias("month"), F.lit(0).alias("o"), F.lit(1).alias("m")),
    ))
    exploded = facts.select("agent", events.alias("e")).where(F.col("e.month").isNotNull())
    return (exploded.groupBy("agent", F.col("e.month").alias("month"))
            .agg(F.sum("e.o").cast("long").alias("opened"), F.sum("e.m").cast("long").alias("merged"))
            .orderBy("agent", "month"))


def weekly_merge_rate_by_agent(prs: DataFrame, days: int = 7) -> DataFrame:
    """Share of pull requests merged within ``days`` of creation, per agent and week."""
    facts = pr_facts(prs).where(F.col("agent").isNotNull() & F.col("created").isNotNull())
    quick = F.col("is_merged") & (F.col("merge_micros") <= days * 86_400 * MICROS_PER_SECOND)
    return (facts.groupBy("agent", utc_week(F.col("created")).alias("week"))
            .agg(F.count(F.lit(1)).alias("prs"),
                 F.count_if(F.coalesce(quick, F.lit(False))).alias("merged_7d"))
            .withColumn("rate", ratio(F.col("merged_7d"), F.col("prs")))
            .orderBy("agent", "week"))


def open_pr_backlog_daily(prs: DataFrame) -> DataFrame:
    """Open pull requests at the end of each UTC day, per agent.

    A pull request is open at the end of day ``d`` when it was created on or
    before ``d`` and closed after ``d`` (or not at all). Each one adds +1 on
    its creation day and -1 on its closing day; a running sum per agent over
    the calendar gives the backlog. The calendar spans the creation dates of
    all rows, so its size follows the time span, not the row count.
    """
    created = instant(prs, "created_at")
    closed = instant(prs, "closed_at")
    facts = prs.select("agent", utc_date(created).alias("c_day"), utc_date(closed).alias("x_day"))
    scoped = facts.where(F.col("agent").isNotNull() & F.col("c_day").isNotNull())
    # A pull request closed on or before its creation day is never open at a day's end.
    live = scoped.where(F.col("x_day").isNull() | (F.col("x_day") > F.col("c_day")))
    deltas = (live.select("agent", F.explode(F.array(
        F.struct(F.col("c_day").alias("day"), F.lit(1).alias("d")),
        F.struct(F.col("x_day").alias("day"), F.lit(-1).alias("d")))).alias("e"))
        .where(F.col("e.day").isNotNull())
        .groupBy("agent", F.col("e.day").alias("day")).agg(F.sum("e.d").alias("delta")))
    # The calendar spans all rows (null agents included): take per-agent bounds,
    # then the overall bounds over that small per-agent table.
    everyone = Window.partitionBy()
    per_agent = (facts.groupBy("agent")
                 .agg(F.min("c_day").alias("lo"), F.max("c_day").alias("hi"))
                 .select("agent", F.min("lo").over(everyone).alias("lo"),
                         F.max("hi").over(everyone).alias("hi"))
                 .where(F.col("agent").isNotNull())
                 .join(scoped.select("agent").distinct(), "agent", "left_semi"))
    spine = per_agent.select("agent", F.explode(F.sequence("lo", "hi")).alias("day"))
    running = Window.partitionBy("agent").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (spine.join(deltas, ["agent", "day"], "left")
            .select("agent", "day",
                    F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("open_prs"))
            .orderBy("agent", "day"))


def approx_merge_days_quantiles(all_prs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of merge days per agent.

    ``percentile_approx`` keeps a bounded sketch per agent; its rank error is
    at most ``1 / accuracy`` of the group size and it returns observed values.
    """
    facts = (pr_facts(_latest_facts(all_prs))
             .where(F.col("agent").isNotNull() & F.col("is_merged") & F.col("merge_micros").isNotNull()))
    q = F.percentile_approx(_days(), [0.5, 0.9], accuracy)
    return (facts.groupBy("agent")
            .agg(F.count(F.lit(1)).alias("merged"), q.alias("q"))
            .select("agent", "merged", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))
            .orderBy("agent"))


def pr_discussion_activity(prs: DataFrame, comments: DataFrame) -> DataFrame:
    """Discussion comments, bot share, participants and first human response per pull request."""
    pr = pr_facts(prs).select("pr_id", F.col("user").alias("_author"), "created")
    posted = instant(comments, "created_at")
    com = comments.select("pr_id", "user", "user_type", posted.alias("posted"))
    bot = F.coalesce(F.col("user_type") == "Bot", F.lit(False))
    human_other = ~bot & (F.col("user").isNull() | ~F.col("user").eqNullSafe(F.col("_author")))
    per_pr = (com.join(pr.select("pr_id", "_author"), "pr_id")
              .groupBy("pr_id")
              .agg(F.count(F.lit(1)).alias("comments"),
                   F.count_if(bot).alias("bot_comments"),
                   F.count_distinct("user").alias("participants"),
                   F.min(F.when(human_other, F.col("posted"))).alias("_first_human")))
    hours = (F.unix_micros("_first_human") - F.unix_micros("created")) / 3.6e9
    return (pr.join(per_pr, "pr_id", "left")
            .select("pr_id",
                    F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
                    F.coalesce("bot_comments", F.lit(0)).cast("long").alias("bot_comments"),
                    F.coalesce("participants", F.lit(0)).cast("long").alias("participants"),
                    hours.alias("first_human_hours")))


def _agent_language_rows(prs: DataFrame, repos: DataFrame) -> DataFrame:
    facts = pr_facts(prs).where(F.col("agent").isNotNull())
    return facts.join(known_languages(repos), "repo_id")


def agent_language_matrix(prs: DataFrame, repos: DataFrame, agents=AGENTS) -> DataFrame:
    """Pull requests per language (rows) and agent (columns), with a row total.

    The columns are ``agents``, so the pivot needs no extra pass to find them.
    A pull request of any other agent fails the query rather than going
    uncounted.
    """
    name = F.lower("agent")
    known = F.when(name.isin(*agents), name).otherwise(F.raise_error(F.concat(F.lit("no column for agent "), name)))
    rows = _agent_language_rows(prs, repos).withColumn("_agent", known)
    pivoted = rows.groupBy("language").pivot("_agent", list(agents)).agg(F.count(F.lit(1)))
    filled = [F.coalesce(F.col(a), F.lit(0)).cast("long").alias(a) for a in agents]
    out = pivoted.select("language", *filled)
    total = sum((F.col(a) for a in agents), F.lit(0)).cast("long")
    return out.withColumn("total", total).where(F.col("total") > 0)


def agent_language_rollup(prs: DataFrame, repos: DataFrame) -> DataFrame:
    """Counts and merge rates by agent and language with all subtotals (a cube)."""
    rows = _agent_language_rows(prs, repos)
    level = (F.when(F.grouping_id() == 0, "agent_language")
             .when(F.grouping_id() == 1, "agent")
             .when(F.grouping_id() == 2, "language")
             .otherwise("all"))
    cubed = rows.cube("agent", "language").agg(
        level.alias("level"), F.count(F.lit(1)).alias("prs"), F.count_if("is_merged").alias("merged"))
    return cubed.select("level", "agent", "language", "prs", "merged",
                        ratio(F.col("merged"), F.col("prs")).alias("merge_rate"))


def license_merge_rate(prs: DataFrame, repos: DataFrame) -> DataFrame:
    """Merge rate by repository license (null license is its own group)."""
    lic = repos.select(F.col("id").alias("repo_id"), "license")
    facts = pr_facts(prs).join(lic, "repo_id")
    return (facts.groupBy("license")
            .agg(F.count(F.lit(1)).alias("prs"), F.count_if("is_merged").alias("merged"))
            .withColumn("merge_rate", ratio(F.col("merged"), F.col("prs"))))


def stars_band(stars: F.Column) -> F.Column:
    """Popularity band of a star count: 0-9, 10-99, 100-999, 1000-9999, 10000+."""
    return (F.when(stars < 10, "0-9").when(stars < 100, "10-99").when(stars < 1000, "100-999")
            .when(stars < 10000, "1000-9999").when(stars.isNotNull(), "10000+"))


def stars_band_merge_rate(all_prs: DataFrame, all_repos: DataFrame) -> DataFrame:
    """Merge rate of all pull requests (latest snapshots) by repository star band."""
    bands = all_repos.select(F.col("id").alias("repo_id"), stars_band(F.col("stars")).alias("band"))
    facts = pr_facts(_latest_facts(all_prs)).join(bands, "repo_id")
    return (facts.groupBy("band")
            .agg(F.count(F.lit(1)).alias("prs"), F.count_if("is_merged").alias("merged"))
            .withColumn("merge_rate", ratio(F.col("merged"), F.col("prs"))))


def language_merge_days(prs: DataFrame, repos: DataFrame) -> DataFrame:
    """Mean, minimum and maximum merge days per language."""
    facts = (pr_facts(prs).where(F.col("is_merged") & F.col("merge_micros").isNotNull())
             .join(known_languages(repos), "repo_id"))
    return (facts.groupBy("language")
            .agg(F.count(F.lit(1)).alias("merged_prs"),
                 mean_days(F.col("merge_micros")).alias("avg_days"),
                 F.min(_days()).alias("min_days"),
                 F.max(_days()).alias("max_days"))
            .orderBy(F.desc("avg_days"), F.asc("language")))


# --- reference SQL (DuckDB) ------------------------------------------------

def _facts_sql(table: str) -> str:
    return f"""
SELECT id AS pr_id, agent, "user", user_id, repo_id,
       {_q.instant('created_at')} AS created, {_q.instant('merged_at')} AS merged
FROM {table}
"""

PR_LANGUAGE_SQL = """
SELECT p.id AS pr_id, p.repo_id, r.id IS NOT NULL AS repo_found, r.language
FROM pull_request p LEFT JOIN repository r ON r.id = p.repo_id
"""

PR_MERGE_TIMES_SQL = f"""
SELECT pr_id, created, merged, merged IS NOT NULL AS merged_flag,
       {_q.days('created', 'merged')} AS merge_days
FROM ({_facts_sql('pull_request')})
"""

AGENT_MERGE_STATS_SQL = f"""
SELECT agent, count(*) AS prs, count(merged) AS merged, count(merged)::DOUBLE / count(*) AS merge_rate,
       avg({_q.days('created', 'merged')}) AS avg_merge_days
FROM ({_facts_sql('pull_request')}) WHERE agent IS NOT NULL
GROUP BY agent ORDER BY prs DESC, agent
"""

AUTHOR_PR_SUMMARY_SQL = f"""
SELECT user_id, max("user") AS login, count(*) AS prs, count(merged) AS merged,
       count(DISTINCT repo_id) AS repos, count(DISTINCT agent) AS agents,
       min(created) AS first_created, max(created) AS last_created
FROM ({_facts_sql('pull_request')}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

MONTHLY_PR_VOLUME_SQL = f"""
WITH f AS ({_facts_sql('(' + _q.LATEST_SNAPSHOT + ')')}),
e AS (SELECT agent, date_trunc('month', timezone('UTC', created))::DATE AS month, 1 AS o, 0 AS m FROM f
      UNION ALL
      SELECT agent, date_trunc('month', timezone('UTC', merged))::DATE, 0, 1 FROM f WHERE merged IS NOT NULL)
SELECT agent, month, sum(o)::BIGINT AS opened, sum(m)::BIGINT AS merged
FROM e WHERE agent IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

WEEKLY_MERGE_RATE_BY_AGENT_SQL = f"""
WITH f AS ({_facts_sql('pull_request')})
SELECT agent, date_trunc('week', timezone('UTC', created))::DATE AS week, count(*) AS prs,
       count(*) FILTER (WHERE merged IS NOT NULL AND epoch_us(merged) - epoch_us(created) <= 604800000000)
         AS merged_7d,
       (count(*) FILTER (WHERE merged IS NOT NULL
                           AND epoch_us(merged) - epoch_us(created) <= 604800000000))::DOUBLE
         / count(*) AS rate
FROM f WHERE agent IS NOT NULL AND created IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

OPEN_PR_BACKLOG_DAILY_SQL = f"""
WITH f AS (
  SELECT agent, timezone('UTC', {_q.instant('created_at')})::DATE AS c_day,
         timezone('UTC', {_q.instant('closed_at')})::DATE AS x_day
  FROM pull_request),
span AS (SELECT min(c_day) AS lo, max(c_day) AS hi FROM f),
days AS (SELECT d::DATE AS day FROM span, generate_series(lo, hi, INTERVAL 1 DAY) g(d)),
agents AS (SELECT DISTINCT agent FROM f WHERE agent IS NOT NULL AND c_day IS NOT NULL)
SELECT a.agent, d.day,
       (SELECT count(*) FROM f WHERE f.agent = a.agent AND f.c_day <= d.day
          AND (f.x_day IS NULL OR f.x_day > d.day)) AS open_prs
FROM agents a, days d ORDER BY 1, 2
"""

PR_DISCUSSION_ACTIVITY_SQL = f"""
WITH c AS (
  SELECT c.pr_id, count(*) AS comments, count(*) FILTER (WHERE c.user_type = 'Bot') AS bot_comments,
         count(DISTINCT c."user") AS participants,
         min(c.created_at) FILTER (WHERE c.user_type IS DISTINCT FROM 'Bot'
                                     AND (c."user" IS NULL OR c."user" IS DISTINCT FROM p."user"))
           AS first_human
  FROM pr_comments c JOIN pull_request p ON p.id = c.pr_id GROUP BY c.pr_id)
SELECT p.id AS pr_id, coalesce(c.comments, 0) AS comments, coalesce(c.bot_comments, 0) AS bot_comments,
       coalesce(c.participants, 0) AS participants,
       {_q.hours(_q.instant('p.created_at'), 'c.first_human')} AS first_human_hours
FROM pull_request p LEFT JOIN c ON c.pr_id = p.id
"""

_AGENT_LANG_SQL = f"""
SELECT f.agent, r.language, f.merged FROM ({_facts_sql('pull_request')}) f
JOIN repository r ON r.id = f.repo_id WHERE f.agent IS NOT NULL AND r.language IS NOT NULL
"""

AGENT_LANGUAGE_MATRIX_SQL = f"""
SELECT language,
       {", ".join(f"count(*) FILTER (WHERE lower(agent) = '{a}') AS {a}" for a in AGENTS)},
       count(*) FILTER (WHERE lower(agent) IN ({", ".join(f"'{a}'" for a in AGENTS)})) AS total
FROM ({_AGENT_LANG_SQL}) GROUP BY language
HAVING count(*) FILTER (WHERE lower(agent) IN ({", ".join(f"'{a}'" for a in AGENTS)})) > 0
"""

AGENT_LANGUAGE_ROLLUP_SQL = f"""
SELECT CASE grouping(agent, language) WHEN 0 THEN 'agent_language' WHEN 1 THEN 'agent'
            WHEN 2 THEN 'language' ELSE 'all' END AS level,
       agent, language, count(*) AS prs, count(merged) AS merged,
       count(merged)::DOUBLE / count(*) AS merge_rate
FROM ({_AGENT_LANG_SQL}) GROUP BY CUBE (agent, language)
"""

LICENSE_MERGE_RATE_SQL = f"""
SELECT r.license, count(*) AS prs, count(f.merged) AS merged, count(f.merged)::DOUBLE / count(*) AS merge_rate
FROM ({_facts_sql('pull_request')}) f JOIN repository r ON r.id = f.repo_id
GROUP BY r.license
"""

STARS_BAND_MERGE_RATE_SQL = f"""
WITH j AS (
  SELECT CASE WHEN r.stars < 10 THEN '0-9' WHEN r.stars < 100 THEN '10-99'
              WHEN r.stars < 1000 THEN '100-999' WHEN r.stars < 10000 THEN '1000-9999'
              WHEN r.stars IS NOT NULL THEN '10000+' END AS band, f.merged
  FROM ({_facts_sql('(' + _q.LATEST_SNAPSHOT + ')')}) f
  JOIN all_repository r ON r.id = f.repo_id)
SELECT band, count(*) AS prs, count(merged) AS merged, count(merged)::DOUBLE / count(*) AS merge_rate
FROM j GROUP BY band
"""

LANGUAGE_MERGE_DAYS_SQL = f"""
WITH j AS (
  SELECT r.language, {_q.days('f.created', 'f.merged')} AS d
  FROM ({_facts_sql('pull_request')}) f JOIN repository r ON r.id = f.repo_id
  WHERE r.language IS NOT NULL AND f.merged IS NOT NULL AND f.created IS NOT NULL)
SELECT language, count(*) AS merged_prs, avg(d) AS avg_days, min(d) AS min_days, max(d) AS max_days
FROM j GROUP BY language ORDER BY avg_days DESC, language
"""
