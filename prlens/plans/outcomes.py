"""What surrounds a pull request's outcome: earlier attempts, backlog, tools and reviewers.

Pull requests of the raw crawl count once, by their latest snapshot.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prlens.functions.numeric import ratio
from prlens.functions.text import WORD_PATTERN
from prlens.functions.time import MICROS_PER_DAY, epoch_micros, instant, utc_month
from prlens.operators.graph import connected_components
from prlens.operators.snapshot import latest_snapshot
from prlens.plans import duckdb_sql as _q
from prlens.plans.churn import lines_band


def _snapshots(all_prs: DataFrame, *columns: str) -> DataFrame:
    """Latest snapshots with ``id`` and ``columns``; those ending in ``_at`` become ``created``, ``merged`` ... instants."""
    latest = latest_snapshot(all_prs.select("id", "updated_at", *columns))
    return latest.select("id", *[instant(latest, c).alias(c.removesuffix("_at")) if c.endswith("_at") else c for c in columns])


# --- attempts at the same task -------------------------------------------------

def title_words(title: Column) -> Column:
    """The distinct words of a title, A-Z taken as a-z."""
    lower = F.translate(title, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.regexp_extract_all(lower, F.lit(WORD_PATTERN), F.lit(0)))


def alike_titles(titles: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of alike titles of a repository, from ``(title_id, repo_id, words)``; both directions.

    Alike titles share at least two thirds of their joint words. With words
    in order from rare to common, such titles have one of the first n/3
    (rounded down, plus one) words in common, so only those are joined.
    """
    words = titles.select("title_id", "repo_id", F.size("words").alias("n"), F.explode("words").alias("word"))
    held = words.groupBy("repo_id", "word").agg(F.count(F.lit(1)).alias("held"))
    ranked = (words.join(held, ["repo_id", "word"]).groupBy("title_id", "repo_id", "n")
              .agg(F.array_sort(F.collect_list(F.struct("held", "word"))).alias("_ranked"))
              .select("title_id", "repo_id", "n", F.col("_ranked.word").alias("words")))
    first = ranked.select("*", F.explode(F.slice("words", F.lit(1), F.floor(F.col("n") / 3).cast("int") + 1)).alias("word"))
    other = first.select("repo_id", "word", F.col("title_id").alias("_id"), F.col("n").alias("_n"), F.col("words").alias("_words"))
    shared = F.size(F.array_intersect("words", "_words"))
    pairs = (first.join(other, ["repo_id", "word"])
             .where("title_id < _id AND 3 * least(n, _n) >= 2 * greatest(n, _n)")
             .where(3 * shared >= 2 * (F.col("n") + F.col("_n") - shared))
             .select("title_id", "_id").distinct())
    return pairs.select(F.explode(F.array(F.struct(F.col("title_id").alias("a"), F.col("_id").alias("b")),
                                          F.struct(F.col("_id").alias("a"), F.col("title_id").alias("b")))).alias("p")).select("p.*")


def pr_task_attempts(all_prs: DataFrame) -> DataFrame:
    """Each pull request's task, its place among the task's attempts, and whether any of them was merged.

    A pull request goes on with the task of the last earlier one of its
    repository with an alike title, unless that had been merged by then.
    Equal titles are compared once, and a title's pull requests are walked in
    order of time, so many retries don't become pairs.
    """
    prs = _snapshots(all_prs, "repo_id", "agent", "title", "created_at", "merged_at").withColumn("words", F.array_sort(title_words(F.col("title")))).drop("title")
    titles = prs.where(F.size("words") > 0).groupBy("repo_id", "words").agg(F.min("id").alias("title_id")).checkpoint()
    titled = prs.join(titles, ["repo_id", "words"]).select("id", "created", "merged", "title_id").checkpoint()
    moment = F.struct(F.col("created").isNull().alias("undated"), "created", "id", "merged")
    # Each pull request looks for its predecessor in the line of every alike title, its own included.
    pairs = alike_titles(titles).unionByName(titles.select(F.col("title_id").alias("a"), F.col("title_id").alias("b")))
    asking = titled.join(pairs, titled["title_id"] == pairs["a"]).select(F.col("b").alias("line"), "created", "id", F.lit(None).cast("timestamp").alias("merged"), F.lit(True).alias("asks"))
    members = titled.select(F.col("title_id").alias("line"), "created", "id", "merged", F.lit(False).alias("asks"))
    earlier = Window.partitionBy("line").orderBy(F.asc_nulls_last("created"), "id", F.desc("asks")).rowsBetween(Window.unboundedPreceding, -1)
    previous = (asking.unionByName(members).withColumn("previous", F.last(F.when(~F.col("asks"), moment), ignorenulls=True).over(earlier))
                .where("asks AND previous IS NOT NULL").groupBy("id", "created").agg(F.max("previous").alias("previous")))
    retries = previous.where(~F.coalesce(F.col("previous.merged") < F.col("created"), F.lit(False))).select(
        F.col("id").alias("src"), F.col("previous.id").alias("dst")).checkpoint()
    tasks = connected_components(retries.select(F.explode(F.array("src", "dst")).alias("v")).distinct(), retries)
    task = Window.partitionBy("_task")
    in_order = task.orderBy(F.asc_nulls_last("created"), "id")
    merged = F.col("merged").isNotNull()
    return (prs.join(tasks, prs["id"] == tasks["v"], "left").withColumn("_task", F.coalesce("component", "id"))
            .select(F.col("id").alias("pr_id"), "repo_id", "agent", F.first("id").over(in_order).alias("task_id"),
                    F.row_number().over(in_order).alias("attempt"), F.count(F.lit(1)).over(task).alias("attempts"),
                    merged.alias("merged"), F.max(merged).over(task).alias("task_merged")))


# --- backlog ---------------------------------------------------------------------

def merge_rate_by_repository_backlog(all_prs: DataFrame, days: int = 7) -> DataFrame:
    """Merges within ``days`` by how many pull requests waited in the repository, against its usual rate.

    Pull requests younger than ``days`` at the latest update of the crawl only
    count as waiting. Waiting ones are carried over from day to day, so a
    task sorts one day of a repository, never all of it.
    """
    allowed = days * MICROS_PER_DAY
    latest = all_prs.select(epoch_micros(instant(all_prs, "updated_at")).alias("t")).agg(F.max("t")).scalar()
    prs = (_snapshots(all_prs, "repo_id", "created_at", "merged_at", "closed_at").where("created IS NOT NULL")
           .select("repo_id", *[epoch_micros(F.col(c)).alias(c) for c in ("created", "merged", "closed")])
           .withColumn("end", F.coalesce("merged", "closed")))
    waits = F.coalesce(F.col("end") > F.col("created"), F.lit(True)).cast("int")
    opening = F.struct(F.col("created").alias("at"), waits.alias("opened"), F.lit(0).alias("ended"),
                       (F.col("created") <= latest - allowed).alias("case"),
                       F.coalesce(F.col("merged") - F.col("created") <= allowed, F.lit(False)).alias("merged"))
    ending = F.struct(F.col("end").alias("at"), F.lit(0).alias("opened"), waits.alias("ended"), F.lit(False).alias("case"), F.lit(False).alias("merged"))
    events = (prs.select("repo_id", F.explode(F.array(opening, ending)).alias("e")).select("repo_id", "e.*").where("at IS NOT NULL")
              .withColumn("day", F.floor(F.col("at") / MICROS_PER_DAY)))
    until = Window.partitionBy("repo_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("repo_id", "day").agg(F.sum(F.col("opened") - F.col("ended")).alias("_net"))
               .select("repo_id", "day", F.coalesce(F.sum("_net").over(until), F.lit(0)).alias("carried")))
    today = Window.partitionBy("repo_id", "day").orderBy("at")
    waiting = (F.col("carried") + F.coalesce(F.sum("opened").over(today.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
               - F.sum("ended").over(today.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    per_repo = (events.join(carried, ["repo_id", "day"]).withColumn("waiting", waiting).where("case")
                .groupBy("repo_id", lines_band(F.col("waiting")).alias("band"))
                .agg(F.count(F.lit(1)).alias("prs"), F.count_if("merged").alias("merged")))
    whole = Window.partitionBy("repo_id")
    usual = F.sum("merged").over(whole) / F.sum("prs").over(whole)
    return (per_repo.withColumn("_usual", usual * F.col("prs")).groupBy("band")
            .agg(F.sum("prs").alias("prs"), F.sum("merged").alias("merged"), F.sum("_usual").alias("_usual"))
            .select("band", "prs", "merged", ratio(F.col("merged"), F.col("prs")).alias("merge_rate"),
                    (F.col("_usual") / F.col("prs")).alias("usual_rate")))


# --- staying with an agent -----------------------------------------------------------

def agent_repository_retention(all_prs: DataFrame) -> DataFrame:
    """Per agent and month of a repository's first pull request by it: who stayed and who switched, month by month."""
    active = (_snapshots(all_prs, "repo_id", "agent", "created_at").where("agent IS NOT NULL AND created IS NOT NULL")
              .select("repo_id", "agent", utc_month(F.col("created")).alias("month")).distinct().checkpoint())
    joined = active.groupBy("repo_id", "agent").agg(F.min("month").alias("cohort"))
    age = F.months_between("month", "cohort").cast("int")
    seen = (joined.join(active.withColumnRenamed("agent", "_by"), "repo_id").where("month >= cohort")
            .groupBy("repo_id", "agent", "cohort", age.alias("age")).agg(F.bool_or(F.col("_by") == F.col("agent")).alias("own"))
            .groupBy("agent", "cohort", "age").agg(F.count_if("own").alias("stayed"), F.count_if(~F.col("own")).alias("switched")))
    last = active.select("month").agg(F.max("month")).scalar()
    ages = F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort").cast("int")))
    cohorts = joined.groupBy("agent", "cohort").agg(F.count(F.lit(1)).alias("repos")).select("*", ages.alias("age"))
    return (cohorts.join(seen, ["agent", "cohort", "age"], "left").fillna(0, ["stayed", "switched"])
            .select("agent", "cohort", "age", "repos", "stayed", "switched", ratio(F.col("stayed"), F.col("repos")).alias("stay_share")))


# --- review bots -------------------------------------------------------------------

def review_bot_agreement(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """How each review bot's last verdicts match people's verdicts and the merges.

    People object if any of them does. ``chance_agreement`` is the agreement of
    two independent sides with the same shares of approvals.
    """
    verdicts = (reviews.withColumn("_at", instant(reviews, "submitted_at"))
                .where("state IN ('APPROVED', 'CHANGES_REQUESTED') AND user_type IN ('Bot', 'User') AND _at IS NOT NULL AND user_id IS NOT NULL")
                .select("pr_id", "user_id", "user_type", "_at", (F.col("state") == "CHANGES_REQUESTED").alias("_objects")))
    known = prs.select(F.col("id").alias("pr_id"), F.col("user_id").alias("_author"), instant(prs, "merged_at").isNotNull().alias("merged"))
    latest = (verdicts.join(known, "pr_id").where(~F.col("user_id").eqNullSafe(F.col("_author")))
              .groupBy("pr_id", "user_id", "user_type")
              .agg(F.max(F.struct("_at", "_objects"))["_objects"].alias("objects"), F.bool_or("merged").alias("merged")))
    people = F.bool_or(F.when(F.col("user_type") == "User", F.col("objects"))).over(Window.partitionBy("pr_id"))
    bots = latest.withColumn("people", people).where("user_type = 'Bot'")
    totals = bots.groupBy(F.col("user_id").alias("bot_id")).agg(*[F.count_if(F.expr(test)).alias(name) for name, test in {
        "approved": "NOT objects", "approved_merged": "NOT objects AND merged", "objected": "objects", "objected_merged": "objects AND merged",
        "shared": "people IS NOT NULL", "both_approved": "NOT objects AND NOT people", "both_objected": "objects AND people",
        "_bot": "NOT objects AND people IS NOT NULL", "_people": "NOT people"}.items()])
    bot, person = ratio(F.col("_bot"), F.col("shared")), ratio(F.col("_people"), F.col("shared"))
    return totals.withColumns({
        "agreement": ratio(F.col("both_approved") + F.col("both_objected"), F.col("shared")),
        "chance_agreement": bot * person + (1 - bot) * (1 - person)}).drop("_bot", "_people")


# --- reference SQL (DuckDB) ------------------------------------------------------------

_LATEST = f"""latest AS (SELECT *, {_q.instant('created_at')} AS c, {_q.instant('merged_at')} AS m, {_q.instant('closed_at')} AS x
  FROM ({_q.LATEST_SNAPSHOT}))"""

PR_TASK_ATTEMPTS_SQL = f"""
WITH RECURSIVE {_LATEST},
w AS (SELECT id, repo_id, agent, c, m, row_number() OVER (ORDER BY c NULLS LAST, id) AS o, list_distinct(regexp_extract_all(
        translate(title, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '[^{_q.WHITESPACE_SQL}]+')) AS words FROM latest),
p AS (SELECT b.id, max_by(a.id, a.o) AS previous, max_by(coalesce(a.m < b.c, false), a.o) AS done
      FROM w a JOIN w b ON a.repo_id = b.repo_id AND a.o < b.o
      WHERE len(a.words) > 0 AND 3 * len(list_intersect(a.words, b.words)) >= 2 * len(list_distinct(a.words || b.words)) GROUP BY b.id),
t AS (SELECT id, id AS task_id FROM w WHERE id NOT IN (SELECT id FROM p WHERE NOT done)
      UNION ALL SELECT p.id, t.task_id FROM p JOIN t ON p.previous = t.id WHERE NOT p.done)
SELECT id AS pr_id, repo_id, agent, task_id, row_number() OVER (PARTITION BY task_id ORDER BY o) AS attempt,
       count(*) OVER (PARTITION BY task_id) AS attempts, m IS NOT NULL AS merged, bool_or(m IS NOT NULL) OVER (PARTITION BY task_id) AS task_merged
FROM w JOIN t USING (id)
"""

MERGE_RATE_BY_REPOSITORY_BACKLOG_SQL = f"""
WITH {_LATEST},
f AS (SELECT id, repo_id, c, coalesce(m, x) AS e, coalesce(epoch_us(m) - epoch_us(c) <= 7 * 86400000000, false) AS merged,
             epoch_us(c) <= (SELECT max(epoch_us({_q.instant('updated_at')})) FROM all_pull_request) - 7 * 86400000000 AS old
      FROM latest WHERE c IS NOT NULL),
n AS (SELECT a.id, a.repo_id, any_value(a.merged) AS merged, count(b.id) AS waiting
      FROM f a LEFT JOIN f b ON a.repo_id = b.repo_id AND b.c < a.c AND (b.e IS NULL OR b.e > a.c) WHERE a.old GROUP BY a.id, a.repo_id),
u AS (SELECT *, avg(merged::INT) OVER (PARTITION BY repo_id) AS usual, CASE WHEN waiting = 0 THEN '0' WHEN waiting < 10 THEN '1-9'
      WHEN waiting < 100 THEN '10-99' WHEN waiting < 1000 THEN '100-999' WHEN waiting < 10000 THEN '1000-9999' ELSE '10000+' END AS band FROM n)
SELECT band, count(*) AS prs, count(*) FILTER (WHERE merged) AS merged, avg(merged::INT) AS merge_rate, avg(usual) AS usual_rate FROM u GROUP BY band
"""

AGENT_REPOSITORY_RETENTION_SQL = f"""
WITH {_LATEST},
a AS (SELECT DISTINCT repo_id, agent, date_trunc('month', c AT TIME ZONE 'UTC')::DATE AS month FROM latest WHERE agent IS NOT NULL AND c IS NOT NULL),
j AS (SELECT repo_id, agent, min(month) AS cohort FROM a GROUP BY ALL),
g AS (SELECT j.*, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM a)) + 1))::INT AS age FROM j),
s AS (SELECT *, EXISTS (FROM a WHERE a.repo_id = g.repo_id AND a.agent = g.agent AND a.month = g.cohort + to_months(g.age)) AS own,
             EXISTS (FROM a WHERE a.repo_id = g.repo_id AND a.agent <> g.agent AND a.month = g.cohort + to_months(g.age)) AS other FROM g)
SELECT agent, cohort, age, count(*) AS repos, count(*) FILTER (WHERE own) AS stayed,
       count(*) FILTER (WHERE other AND NOT own) AS switched, avg(own::INT) AS stay_share
FROM s GROUP BY agent, cohort, age
"""

REVIEW_BOT_AGREEMENT_SQL = f"""
WITH v AS (
  SELECT r.pr_id, r.user_id, r.user_type, arg_max(r.state, (r.submitted_at, r.state)) = 'APPROVED' AS ok, bool_or({_q.instant('p.merged_at')} IS NOT NULL) AS merged
  FROM pr_reviews r JOIN pull_request p ON p.id = r.pr_id
  WHERE r.state IN ('APPROVED', 'CHANGES_REQUESTED') AND r.submitted_at IS NOT NULL AND r.user_id IS NOT NULL
    AND r.user_type IN ('Bot', 'User') AND r.user_id IS DISTINCT FROM p.user_id
  GROUP BY ALL),
h AS (SELECT pr_id, bool_and(ok) AS people FROM v WHERE user_type = 'User' GROUP BY pr_id),
b AS (SELECT user_id AS bot_id, count(*) FILTER (WHERE ok) AS approved, count(*) FILTER (WHERE ok AND merged) AS approved_merged,
        count(*) FILTER (WHERE NOT ok) AS objected, count(*) FILTER (WHERE NOT ok AND merged) AS objected_merged, count(people) AS shared,
        count(*) FILTER (WHERE ok AND people) AS both_approved, count(*) FILTER (WHERE NOT ok AND NOT people) AS both_objected,
        avg((ok = people)::INT) AS agreement, avg(CASE WHEN people IS NOT NULL THEN ok::INT END) AS s, avg(people::INT) AS t
      FROM v LEFT JOIN h USING (pr_id) WHERE user_type = 'Bot' GROUP BY user_id)
SELECT * EXCLUDE (s, t), s * t + (1 - s) * (1 - t) AS chance_agreement FROM b
"""
