"""Comparisons of whole pull requests: one wide table, merge chances and waiting times.

Cohorts are those of ``plans.cohorts`` at pull-request grain: pull requests of
an agent with and without refactoring phrases.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prlens.functions.lexicon import DEFAULT_LEXICON, Lexicon
from prlens.functions.time import MICROS_PER_DAY, elapsed_days, epoch_micros, instant
from prlens.operators.aggregates import group_quantiles
from prlens.operators.projections import fill_missing_counts
from prlens.operators.ranking import global_row_number
from prlens.plans import duckdb_sql as _q
from prlens.plans.activity import PR_LANGUAGE_SQL, PR_MERGE_TIMES_SQL
from prlens.plans.churn import PR_CHURN_SQL, detail_sizes, lines_band
from prlens.plans.cohorts import PR_SAR_FLAGS_SQL, first_reviews, pr_flag_frame
from prlens.plans.languages import PR_REVIEWER_COUNTS_SQL, known_languages, pr_comment_totals, pr_commenters
from prlens.plans.reviews import PR_COMMENT_COUNTS_SQL


def pr_study_table(prs: DataFrame, repos: DataFrame, reviews: DataFrame, review_comments: DataFrame,
                   comments: DataFrame, details: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Language, outcome, timing, size, review depth and phrases of every pull request.

    Counts are 0 where nothing exists. Every table is reduced to one row per
    pull request before it joins.
    """
    depth = pr_comment_totals(reviews, review_comments).select(
        "pr_id", F.col("num_comments").alias("review_comments"), F.col("bodies").alias("text_comments"),
        F.col("words").alias("comment_words"))
    reviewers = pr_commenters(reviews, review_comments).groupBy("pr_id").agg(F.count(F.lit(1)).alias("reviewers"))
    discussion = comments.groupBy("pr_id").agg(F.count(F.lit(1)).alias("discussion_comments"))
    sizes = detail_sizes(details).select(
        "pr_id", "files", (F.coalesce("additions", F.lit(0)) + F.coalesce("deletions", F.lit(0))).alias("lines"))
    wide = pr_flag_frame(prs, details, comments, lexicon)
    for part in (first_reviews(reviews), depth, reviewers, discussion, sizes):
        wide = wide.join(part, "pr_id", "left")
    counts = ["review_comments", "text_comments", "comment_words", "reviewers", "discussion_comments", "files", "lines"]
    return fill_missing_counts(wide.join(known_languages(repos), "repo_id", "left"), *counts).select(
        "pr_id", "agent", "language", "created", F.col("is_merged").alias("merged"),
        elapsed_days(F.col("created"), F.col("merged")).alias("merge_days"),
        elapsed_days(F.col("created"), F.col("first_review")).alias("first_review_days"),
        *counts, "is_sar", *lexicon)


def merge_chance_by_age(prs: DataFrame, details: DataFrame, comments: DataFrame,
                        lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Chance of being merged by a given age in days, per agent and cohort.

    Pull requests still open count among those at risk up to their age at the
    latest update in the table (cumulative incidence with closing unmerged as
    the competing end). Pull requests without a creation instant have no age
    and are left out.
    """
    frame = pr_flag_frame(prs, details, comments, lexicon, extra=("closed_at",)).where(F.col("agent").isNotNull())
    frame = frame.withColumn("closed", instant(frame, "closed_at"))
    latest = prs.select(instant(prs, "updated_at").alias("t")).agg(F.max("t")).scalar()
    days = F.floor((epoch_micros(F.coalesce("merged", "closed", latest)) - epoch_micros(F.col("created"))) / MICROS_PER_DAY)
    cohort = ["agent", "is_sar"]
    per_age = (frame.withColumn("age", F.when(days < 0, 0).otherwise(days).cast("int")).where("age IS NOT NULL")
               .groupBy(*cohort, "age").agg(
                   F.count(F.lit(1)).alias("_prs"), F.count_if("is_merged").alias("merged"),
                   F.count_if(~F.col("is_merged") & F.col("closed").isNotNull()).alias("closed")))
    # From here on there is one row per cohort and day.
    younger = Window.partitionBy(*cohort).orderBy("age")
    ended = (per_age.withColumn("at_risk", F.sum("_prs").over(Window.partitionBy(*cohort).orderBy(F.desc("age"))))
             .where("merged + closed > 0")
             .withColumn("open_share", F.product(1 - (F.col("merged") + F.col("closed")) / F.col("at_risk")).over(younger))
             .withColumn("_before", F.lag("open_share", 1, 1.0).over(younger)))
    return ended.select(*cohort, "age", "at_risk", "merged", "closed", "open_share",
                        F.sum(F.col("merged") / F.col("at_risk") * F.col("_before")).over(younger).alias("merged_share"))


def sar_time_comparison(prs: DataFrame, details: DataFrame, comments: DataFrame, reviews: DataFrame,
                        lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Days to the first review and to the merge: phrase-carrying pull requests against others.

    Medians and a Mann-Whitney test per measure, for each agent and (agent
    null) for all together. Ranks come from one range-partitioned numbering,
    so no agent's delays meet in one task.
    """
    review = epoch_micros(F.col("first_review")) - epoch_micros(F.col("created"))
    measures = F.array(F.struct(F.lit("first_review").alias("measure"), review.alias("delay")),
                       F.struct(F.lit("merge").alias("measure"), F.col("merge_micros").alias("delay")))
    group = ["measure", "agent"]
    delays = (pr_flag_frame(prs, details, comments, lexicon).where(F.col("agent").isNotNull())
              .join(first_reviews(reviews), "pr_id", "left")
              .select("pr_id", "is_sar", "agent", F.explode(measures).alias("m"))
              .select("pr_id", "is_sar", "m.*", F.explode(F.array("agent", F.lit(None))).alias("agent"))
              .where("delay IS NOT NULL").checkpoint())
    ranked = global_row_number(delays, [F.col(c) for c in (*group, "delay", "pr_id")], "_r")
    exact = "decimal(38,0)"
    ties = ranked.groupBy(*group, "delay").agg(
        F.count(F.lit(1)).cast("decimal(12,0)").alias("_n"), F.count_if("is_sar").alias("_sar"),
        F.min("_r").alias("_low"), F.max("_r").alias("_high"))
    tests = ties.groupBy(*group).agg(
        F.sum("_n").cast("long").alias("_all"), F.sum("_sar").alias("sar_prs"), F.min("_low").alias("_first"),
        F.sum((F.col("_sar") * (F.col("_low") + F.col("_high")).cast("decimal(20,0)")).cast(exact)).alias("_ranks"),
        F.sum((F.col("_n") * F.col("_n") * F.col("_n") - F.col("_n")).cast(exact)).cast("double").alias("_ties"))
    sar, other, n = F.col("sar_prs"), F.col("other_prs"), F.col("_all").cast("double")
    pairs = sar.cast("double") * other
    # Twice the number of pairs in which the phrase-carrying one waits longer.
    longer = (F.col("_ranks") - sar.cast("decimal(18,0)") * (2 * F.col("_first") - 1 + sar).cast("decimal(19,0)")).cast("double")
    spread = F.sqrt(pairs / 12 * (n + 1 - F.col("_ties") / (n * (n - 1))))
    tests = (tests.withColumn("other_prs", F.col("_all") - sar).where("sar_prs > 0 AND other_prs > 0")
             .withColumn("longer_share", longer / 2 / pairs)
             .withColumn("z", F.when(spread > 0, (longer - pairs) / 2 / spread)))
    median = F.col("_median") / MICROS_PER_DAY
    medians = (group_quantiles(delays, [*group, "is_sar"], "delay", [0.5], ["_median"], tiebreak="pr_id")
               .groupBy(F.col("measure").alias("_measure"), F.col("agent").alias("_agent"))
               .agg(F.max(F.when(F.col("is_sar"), median)).alias("sar_median"),
                    F.max(F.when(~F.col("is_sar"), median)).alias("other_median")))
    return (tests.join(medians, (F.col("measure") == F.col("_measure")) & F.col("agent").eqNullSafe(F.col("_agent")))
            .select("agent", "measure", "sar_prs", "other_prs", "sar_median", "other_median", "longer_share", "z"))


def logistic_weights(terms: np.ndarray, cases: np.ndarray, successes: np.ndarray) -> np.ndarray:
    """Weights per column of ``terms`` with the least log loss plus half their squares.

    Each row stands for ``cases`` cases of which ``successes`` succeeded. An
    intercept is fitted too, without penalty. Newton steps, halved while they
    would raise the loss; both outcomes must occur.
    """
    x = np.column_stack([np.ones(len(terms)), terms])
    penalty = np.r_[0.0, np.ones(terms.shape[1])]

    def loss(w):
        return cases @ np.logaddexp(0, x @ w) - successes @ (x @ w) + penalty @ w**2 / 2

    w = np.zeros(x.shape[1])
    while True:
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (cases * p - successes) + penalty * w
        step = np.linalg.solve((x.T * (cases * p * (1 - p))) @ x + np.diag(penalty), slope)
        slack = 1e-14 * (1 + loss(w))
        if slope @ step <= slack:
            return (w - step)[1:]
        while loss(w - step) > loss(w) + slack:
            step /= 2
        w = w - step


def merge_odds_model(prs: DataFrame, repos: DataFrame, details: DataFrame, comments: DataFrame,
                     lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Odds ratio of a merge per language, agent, size band and for refactoring phrases.

    Spark counts cases and merges per combination of the four factors; the
    model is fitted to those counts, whose number depends on how many
    languages and agents there are, not on the pull requests.
    """
    sizes = detail_sizes(details).select("pr_id", (F.col("additions") + F.col("deletions")).alias("_lines"))
    cases = (pr_flag_frame(prs, details, comments, lexicon).where(F.col("agent").isNotNull())
             .join(known_languages(repos), "repo_id").join(sizes, "pr_id", "left"))
    counts = (cases.groupBy("language", "agent", lines_band(F.coalesce("_lines", F.lit(0))).alias("size"), "is_sar")
              .agg(F.count(F.lit(1)).alias("prs"), F.count_if("is_merged").alias("merged"))
              .orderBy("language", "agent", "size", "is_sar").collect())
    n, merged = (np.array([r[c] for r in counts], float) for c in ("prs", "merged"))
    rows = []
    if 0 < merged.sum() < n.sum():
        held = [[("language", r.language), ("agent", r.agent), ("size", r.size)] + [("sar", "true")] * r.is_sar for r in counts]
        terms = sorted({t for h in held for t in h})
        table = np.array([[t in h for t in terms] for h in held], float)
        odds = np.exp(logistic_weights(table, n, merged))
        rows = [(*t, int(table[:, i] @ n), int(table[:, i] @ merged), float(odds[i])) for i, t in enumerate(terms)]
    return prs.sparkSession.createDataFrame(rows, "factor string, level string, prs long, merged long, odds_ratio double")


# --- reference SQL (DuckDB) ------------------------------------------------

PR_STUDY_TABLE_SQL = f"""
WITH first AS (SELECT pr_id, min(submitted_at) AS at FROM pr_reviews GROUP BY pr_id),
links AS (SELECT r.pr_id, count(c.body) AS texts, sum({_q.words('c.body')}) AS words
          FROM pr_review_comments c JOIN pr_reviews r ON r.id = c.pull_request_review_id GROUP BY r.pr_id),
talk AS (SELECT pr_id, count(*) AS n FROM pr_comments GROUP BY pr_id)
SELECT pr_id, f.agent, l.language, m.created, m.merged_flag AS merged, m.merge_days,
       {_q.days('m.created', 'first.at')} AS first_review_days,
       c.num_comments AS review_comments, coalesce(links.texts, 0) AS text_comments,
       coalesce(links.words, 0)::BIGINT AS comment_words, v.num_reviewers AS reviewers,
       coalesce(talk.n, 0) AS discussion_comments, s.files, s.additions + s.deletions AS lines,
       f.is_sar, f.bug, f.internal, f.external, f.functional, f.smell
FROM ({PR_SAR_FLAGS_SQL}) f JOIN ({PR_LANGUAGE_SQL}) l USING (pr_id) JOIN ({PR_MERGE_TIMES_SQL}) m USING (pr_id)
JOIN ({PR_COMMENT_COUNTS_SQL}) c USING (pr_id) JOIN ({PR_REVIEWER_COUNTS_SQL}) v USING (pr_id)
JOIN ({PR_CHURN_SQL}) s USING (pr_id)
LEFT JOIN first USING (pr_id) LEFT JOIN links USING (pr_id) LEFT JOIN talk USING (pr_id)
"""

MERGE_CHANCE_BY_AGE_SQL = f"""
WITH ends AS (
  SELECT f.agent, f.is_sar, {_q.instant('p.created_at')} AS created, {_q.instant('p.merged_at')} AS merged,
         {_q.instant('p.closed_at')} AS closed, (SELECT max({_q.instant('updated_at')}) FROM pull_request) AS latest
  FROM ({PR_SAR_FLAGS_SQL}) f JOIN pull_request p ON p.id = f.pr_id WHERE f.agent IS NOT NULL),
aged AS (SELECT *, greatest(floor({_q.days('created', 'coalesce(merged, closed, latest)')}), 0)::INT AS age FROM ends),
ages AS (SELECT agent, is_sar, age, count(*) FILTER (WHERE merged IS NOT NULL) AS merged,
                count(*) FILTER (WHERE merged IS NULL) AS closed
         FROM aged WHERE merged IS NOT NULL OR closed IS NOT NULL GROUP BY ALL),
risk AS (SELECT *, (SELECT count(*) FROM aged a WHERE a.agent = g.agent AND a.is_sar = g.is_sar AND a.age >= g.age) AS at_risk
         FROM ages g),
shares AS (SELECT *, product(1 - (merged + closed) / at_risk) OVER w AS open_share FROM risk
           WINDOW w AS (PARTITION BY agent, is_sar ORDER BY age)),
steps AS (SELECT *, merged / at_risk * coalesce(lag(open_share) OVER w, 1) AS step FROM shares
          WINDOW w AS (PARTITION BY agent, is_sar ORDER BY age))
SELECT agent, is_sar, age, at_risk, merged, closed, open_share,
       sum(step) OVER (PARTITION BY agent, is_sar ORDER BY age) AS merged_share
FROM steps
"""

SAR_TIME_COMPARISON_SQL = f"""
WITH f AS (SELECT pr_id, s.agent, is_sar, {_q.instant('p.created_at')} AS created, {_q.instant('p.merged_at')} AS merged
           FROM ({PR_SAR_FLAGS_SQL}) s JOIN pull_request p ON p.id = s.pr_id WHERE s.agent IS NOT NULL),
first AS (SELECT pr_id, min(submitted_at) AS at FROM pr_reviews GROUP BY pr_id),
one AS (SELECT agent, is_sar, 'merge' AS measure, {_q.days('created', 'merged')} AS d FROM f
        UNION ALL SELECT agent, is_sar, 'first_review', {_q.days('created', 'first.at')} FROM f JOIN first USING (pr_id)),
d AS (SELECT * FROM one WHERE d IS NOT NULL UNION ALL SELECT NULL, is_sar, measure, d FROM one WHERE d IS NOT NULL),
g AS (SELECT agent, measure, count(*) FILTER (WHERE is_sar) AS sar_prs, count(*) FILTER (WHERE NOT is_sar) AS other_prs,
             median(d) FILTER (WHERE is_sar) AS sar_median, median(d) FILTER (WHERE NOT is_sar) AS other_median
      FROM d GROUP BY agent, measure),
u AS (SELECT a.agent, a.measure, avg(CASE WHEN a.d > b.d THEN 1.0 WHEN a.d = b.d THEN 0.5 ELSE 0 END) AS longer_share
      FROM d a JOIN d b ON a.measure = b.measure AND a.agent IS NOT DISTINCT FROM b.agent AND a.is_sar AND NOT b.is_sar
      GROUP BY a.agent, a.measure),
t AS (SELECT agent, measure, sum(n::DOUBLE ** 3 - n) AS ties
      FROM (SELECT agent, measure, d, count(*) AS n FROM d GROUP BY ALL) GROUP BY agent, measure)
SELECT g.*, longer_share,
       (longer_share - 0.5) * sar_prs * other_prs
       / nullif(sqrt(sar_prs * other_prs / 12
                     * (sar_prs + other_prs + 1 - ties / ((sar_prs + other_prs) * (sar_prs + other_prs - 1)))), 0) AS z
FROM g JOIN u ON g.measure = u.measure AND g.agent IS NOT DISTINCT FROM u.agent
JOIN t ON g.measure = t.measure AND g.agent IS NOT DISTINCT FROM t.agent
"""
