"""Review analyses: links, latencies, states, reviewers and comment content.

Review comments reach a pull request through their review
(``pull_request_review_id`` -> ``pr_reviews.id`` -> ``pr_id``). Where a
review stored twice must link its comments once, review links are made
distinct before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prlens.functions.numeric import ratio
from prlens.functions.text import file_extension, word_count
from prlens.functions.time import MICROS_PER_HOUR, elapsed_hours, instant, utc_month
from prlens.operators.joins import attach_comment_counts, review_pr_links
from prlens.operators.projections import fill_missing_counts
from prlens.operators.ranking import top_k
from prlens.plans import duckdb_sql as _q
from prlens.plans.common import pr_facts
from prlens.plans.languages import known_languages, pr_comment_totals


def _pr_language(prs: DataFrame, repos: DataFrame) -> DataFrame:
    """``(pr_id, language)`` for every pull request; language may be null."""
    pr = prs.select(F.col("id").alias("pr_id"), "repo_id")
    return (pr.join(known_languages(repos), "repo_id", "left")
            .select("pr_id", "language"))


def review_comment_prs(comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each review comment with the pull request of its review.

    Identical repeated review rows give one link; comments whose review is
    unknown keep a null ``pr_id``.
    """
    links = review_pr_links(reviews, distinct=True)
    return (comments.join(links, comments["pull_request_review_id"] == links["review_id"], "left")
            .select(comments["id"].alias("comment_id"),
                    comments["pull_request_review_id"].alias("review_id"),
                    "pr_id", comments["user"]))


def review_comment_language(comments: DataFrame, reviews: DataFrame, prs: DataFrame,
                            repos: DataFrame) -> DataFrame:
    """Each review comment with its pull request and repository language."""
    linked = review_comment_prs(comments, reviews)
    langs = _pr_language(prs, repos).withColumnRenamed("pr_id", "_pr")
    return (linked.join(langs, linked["pr_id"] == langs["_pr"], "left")
            .select("comment_id", "pr_id", "language"))


def pr_comment_counts(prs: DataFrame, reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """Review comments per pull request (repeated review rows count twice); 0 if none."""
    totals = pr_comment_totals(reviews, comments).select("pr_id", "num_comments")
    attached = attach_comment_counts(prs.select("id"), totals)
    return fill_missing_counts(attached, "num_comments").select(
        F.col("id").alias("pr_id"), "num_comments")


def comment_word_counts(comments: DataFrame) -> DataFrame:
    """Words in every review comment body (null body gives null)."""
    return comments.select(F.col("id").alias("comment_id"), word_count("body").alias("words"))


def first_review_latency_by_agent(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Hours from creation to first review, per agent."""
    from prlens.plans.cohorts import first_reviews

    pr = pr_facts(prs).where(F.col("agent").isNotNull()).select("pr_id", "agent", "created")
    hours = elapsed_hours(F.col("created"), F.col("first_review"))
    return (pr.join(first_reviews(reviews), "pr_id", "left")
            .groupBy("agent")
            .agg(F.count(F.lit(1)).alias("prs"),
                 F.count("first_review").alias("reviewed"),
                 F.avg(hours).alias("avg_hours"),
                 F.max(hours).alias("max_hours"))
            .orderBy("agent"))


def _distinct_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each distinct review row (exact repeats counted once).

    Rows are told apart by a fingerprint of all their columns, so review
    bodies never cross the shuffle that removes the repeats.
    """
    from prlens.operators.aggregates import row_fingerprint

    return (reviews.select(*columns, row_fingerprint(reviews).alias("_row"))
            .distinct().drop("_row"))


def review_state_counts(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct reviews per agent and state, with each state's share."""
    agents = prs.where(F.col("agent").isNotNull()).select(F.col("id").alias("pr_id"), "agent")
    counted = (_distinct_reviews(reviews, "pr_id", "state").join(agents, "pr_id")
               .groupBy("agent", "state").agg(F.count(F.lit(1)).alias("reviews")))
    per_agent = Window.partitionBy("agent")
    return (counted.withColumn("share", ratio(F.col("reviews"), F.sum("reviews").over(per_agent)))
            .orderBy("agent", "state"))


def self_review_rate_by_agent(prs: DataFrame, reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """How often authors review, or comment in reviews of, their own pull request."""
    pr = (prs.where(F.col("agent").isNotNull())
          .select(F.col("id").alias("pr_id"), "agent", F.col("user_id").alias("author_id")))
    reviewers = (reviews.where(F.col("user_id").isNotNull())
                 .select("pr_id", F.col("user_id").alias("author_id")).distinct()
                 .withColumn("self_reviewed", F.lit(True)))
    links = review_pr_links(reviews, distinct=True)
    commenters = (comments.where(F.col("user_id").isNotNull())
                  .select(F.col("pull_request_review_id").alias("review_id"),
                          F.col("user_id").alias("author_id")).distinct()
                  .join(links, "review_id")
                  .select("pr_id", "author_id").distinct()
                  .withColumn("self_commented", F.lit(True)))
    joined = (pr.join(reviewers, ["pr_id", "author_id"], "left")
              .join(commenters, ["pr_id", "author_id"], "left"))
    agg = joined.groupBy("agent").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count_if(F.coalesce("self_reviewed", F.lit(False))).alias("self_reviewed_prs"),
        F.count_if(F.coalesce("self_commented", F.lit(False))).alias("self_commented_prs"),
    )
    return (agg.withColumn("self_review_rate", ratio(F.col("self_reviewed_prs"), F.col("prs")))
            .orderBy("agent"))


def top_reviewers(reviews: DataFrame, prs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` reviewers who reviewed the most distinct pull requests."""
    known = prs.select(F.col("id").alias("pr_id")).distinct()
    scoped = reviews.where(F.col("user").isNotNull()).join(known, "pr_id", "left_semi")
    per_user = scoped.groupBy("user").agg(
        F.count_distinct("pr_id").alias("prs_reviewed"),
        F.count_distinct("id").alias("reviews"),
        F.bool_or(F.coalesce(F.col("user_type") == "Bot", F.lit(False))).alias("is_bot"),
    )
    ranked = top_k(per_user, [F.desc("prs_reviewed"), F.asc("user")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "user", "prs_reviewed",
                         "reviews", "is_bot")


def reviewer_load_by_week(reviews: DataFrame, prs: DataFrame) -> DataFrame:
    """Distinct pull requests and reviews per reviewer and UTC week of submission.

    Reviews of known pull requests with a login and a submission time count;
    the week starts on Monday. Shows how review work (bots included) spreads
    over time.
    """
    from prlens.functions.time import utc_week

    known = prs.select(F.col("id").alias("pr_id")).distinct()
    scoped = (reviews.where(F.col("user").isNotNull())
              .join(known, "pr_id", "left_semi")
              .select("user", "pr_id", "id", instant(reviews, "submitted_at").alias("submitted"))
              .where(F.col("submitted").isNotNull()))
    return (scoped.groupBy("user", utc_week(F.col("submitted")).alias("week"))
            .agg(F.count_distinct("pr_id").alias("prs_reviewed"),
                 F.count_distinct("id").alias("reviews")))


def _merged_prs(prs: DataFrame) -> DataFrame:
    return (pr_facts(prs).where(F.col("agent").isNotNull() & F.col("is_merged"))
            .select("pr_id", "agent", "merged"))


def _reviews_at(reviews: DataFrame, state: str) -> DataFrame:
    return (reviews.where(F.col("state") == state)
            .select("pr_id", F.col("id").alias("review_id"),
                    instant(reviews, "submitted_at").alias("submitted")))


def changes_requested_before_merge(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rounds of requested changes before the merge, per agent."""
    merged = _merged_prs(prs)
    requests = _reviews_at(reviews, "CHANGES_REQUESTED")
    rounds = (merged.join(requests, "pr_id")
              .where(F.col("submitted") <= F.col("merged"))
              .groupBy("pr_id").agg(F.count_distinct("review_id").alias("rounds")))
    joined = merged.join(rounds, "pr_id", "left").withColumn(
        "rounds", F.coalesce("rounds", F.lit(0)))
    return (joined.groupBy("agent")
            .agg(F.count(F.lit(1)).alias("merged_prs"),
                 F.count_if(F.col("rounds") > 0).alias("prs_with_changes"),
                 F.avg("rounds").alias("avg_rounds"))
            .orderBy("agent"))


def review_rounds_by_language(prs: DataFrame, repos: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rounds of requested changes before the merge, per repository language.

    Over merged curated pull requests with a known language: a round is a
    distinct review with state ``CHANGES_REQUESTED`` submitted no later than
    the merge. Per language: merged pull requests, those with at least one
    round, and the mean, exact median and maximum rounds per merged pull
    request (0 for none).
    """
    from prlens.operators.aggregates import group_quantiles

    merged = (pr_facts(prs).where(F.col("is_merged")).select("pr_id", "repo_id", "merged")
              .join(known_languages(repos), "repo_id"))
    requests = _reviews_at(reviews, "CHANGES_REQUESTED")
    rounds = (merged.select("pr_id", "merged").join(requests, "pr_id")
              .where(F.col("submitted") <= F.col("merged"))
              .groupBy("pr_id").agg(F.count_distinct("review_id").alias("rounds")))
    per_pr = (merged.join(rounds, "pr_id", "left")
              .select("pr_id", "language",
                      F.coalesce("rounds", F.lit(0)).cast("long").alias("rounds"))
              .checkpoint())
    stats = per_pr.groupBy("language").agg(
        F.count(F.lit(1)).alias("merged_prs"),
        F.count_if(F.col("rounds") > 0).alias("prs_with_changes"),
        F.avg("rounds").alias("avg_rounds"),
        F.max("rounds").alias("max_rounds"))
    medians = group_quantiles(per_pr, ["language"], "rounds", [0.5], ["median_rounds"],
                              tiebreak="pr_id")
    return (stats.join(medians, "language")
            .select("language", "merged_prs", "prs_with_changes", "avg_rounds", "median_rounds",
                    "max_rounds")
            .orderBy("language"))


def approval_to_merge_hours(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Hours from the last approval (at or before the merge) to the merge, per agent."""
    merged = _merged_prs(prs)
    approvals = _reviews_at(reviews, "APPROVED")
    last = (merged.join(approvals, "pr_id")
            .where(F.col("submitted") <= F.col("merged"))
            .groupBy("pr_id", "agent", "merged")
            .agg(F.max("submitted").alias("last_approval")))
    hours = elapsed_hours(F.col("last_approval"), F.col("merged"))
    return (last.groupBy("agent")
            .agg(F.count(F.lit(1)).alias("approved_merged"),
                 F.avg(hours).alias("avg_hours"),
                 F.min(hours).alias("min_hours"),
                 F.max(hours).alias("max_hours"))
            .orderBy("agent"))


def commented_file_extensions(comments: DataFrame) -> DataFrame:
    """Inline review comments and commenters per file extension."""
    return (comments.select(file_extension("path").alias("extension"), "user")
            .groupBy("extension")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count_distinct("user").alias("commenters"))
            .orderBy(F.desc("comments"), F.asc("extension")))


def comment_words_bot_vs_human(comments: DataFrame, reviews: DataFrame, prs: DataFrame) -> DataFrame:
    """Mean words per review comment by bots, people and deleted accounts, per agent."""
    kind = (F.when(F.col("user").isNull(), "unknown")
            .when(F.col("user").endswith("[bot]"), "bot")
            .otherwise("human"))
    links = review_pr_links(reviews, distinct=True)
    agents = prs.where(F.col("agent").isNotNull()).select(F.col("id").alias("pr_id"), "agent")
    per_review = (comments.select(F.col("pull_request_review_id").alias("review_id"),
                                  kind.alias("author_kind"), word_count("body").alias("words"))
                  .groupBy("review_id", "author_kind")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("words").alias("words"),
                       F.count("words").alias("bodies")))
    joined = per_review.join(links, "review_id").join(agents, "pr_id")
    return (joined.groupBy("agent", "author_kind")
            .agg(F.sum("n").alias("comments"),
                 ratio(F.sum("words"), F.sum("bodies")).alias("avg_words"))
            .orderBy("agent", "author_kind"))


def language_review_coverage(prs: DataFrame, repos: DataFrame, reviews: DataFrame,
                             comments: DataFrame) -> DataFrame:
    """Share of pull requests with any review, and with any review comment, per language."""
    pr = (prs.select(F.col("id").alias("pr_id"), "repo_id")
          .join(known_languages(repos), "repo_id"))
    reviewed = reviews.select("pr_id").distinct().withColumn("_reviewed", F.lit(True))
    links = review_pr_links(reviews, distinct=True)
    commented = (comments.select(F.col("pull_request_review_id").alias("review_id")).distinct()
                 .join(links, "review_id").select("pr_id").distinct()
                 .withColumn("_commented", F.lit(True)))
    joined = pr.join(reviewed, "pr_id", "left").join(commented, "pr_id", "left")
    agg = joined.groupBy("language").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count_if(F.coalesce("_reviewed", F.lit(False))).alias("reviewed"),
        F.count_if(F.coalesce("_commented", F.lit(False))).alias("commented"),
    )
    return agg.select("language", "prs", "reviewed", "commented",
                      ratio(F.col("reviewed"), F.col("prs")).alias("reviewed_share"),
                      ratio(F.col("commented"), F.col("prs")).alias("commented_share"))


def bot_review_share_by_language(prs: DataFrame, repos: DataFrame, reviews: DataFrame) -> DataFrame:
    """Share of distinct reviews written by bot accounts, per language."""
    langs = _pr_language(prs, repos).where(F.col("language").isNotNull())
    agg = (_distinct_reviews(reviews, "pr_id", "user_type").join(langs, "pr_id")
           .groupBy("language")
           .agg(F.count(F.lit(1)).alias("reviews"),
                F.count_if(F.col("user_type") == "Bot").alias("bot_reviews")))
    return agg.withColumn("bot_share", ratio(F.col("bot_reviews"), F.col("reviews")))


def bot_review_share_by_month(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews of curated pull requests per agent and UTC month, and the share bots wrote.

    A review stored twice counts once; months are those of the submission.
    """
    agents = prs.where(F.col("agent").isNotNull()).select(F.col("id").alias("pr_id"), "agent")
    dated = reviews.withColumn("month", utc_month(instant(reviews, "submitted_at"))).where(F.col("month").isNotNull())
    return (_distinct_reviews(dated, "pr_id", "user_type", "month").join(agents, "pr_id").groupBy("agent", "month")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("user_type") == "Bot").alias("bot_reviews"))
            .withColumn("bot_share", ratio(F.col("bot_reviews"), F.col("reviews"))))


def review_turnaround_by_language(prs: DataFrame, repos: DataFrame, reviews: DataFrame) -> DataFrame:
    """Hours from creation to first review per repository language.

    Per language of curated pull requests: all pull requests, those with a
    first review and a parseable creation instant (``reviewed_prs``), and the
    mean, exact median and exact 90th percentile of their signed hours to
    the first submitted review (a review stamped before creation counts
    negative). Quantiles interpolate linearly between order statistics and
    never gather a language in one task, however skewed languages are.
    """
    from prlens.operators.aggregates import group_quantiles
    from prlens.plans.cohorts import first_reviews

    pr = (pr_facts(prs).select("pr_id", "repo_id", "created")
          .join(known_languages(repos), "repo_id"))
    micros = F.unix_micros("first_review") - F.unix_micros("created")
    timed = (pr.join(first_reviews(reviews), "pr_id", "left")
             .select("pr_id", "language", micros.alias("micros"),
                     (micros / float(MICROS_PER_HOUR)).alias("hours"))
             .checkpoint())
    counts = timed.groupBy("language").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count("hours").alias("reviewed_prs"),
        (F.sum(F.col("micros").cast("decimal(38,0)")).cast("double") / F.count("micros")
         / float(MICROS_PER_HOUR)).alias("avg_hours"))
    quantiles = group_quantiles(timed, ["language"], "hours", [0.5, 0.9],
                                ["median_hours", "p90_hours"], tiebreak="pr_id")
    return (counts.join(quantiles, "language", "left")
            .select("language", "prs", "reviewed_prs", "avg_hours", "median_hours", "p90_hours")
            .orderBy("language"))


def first_review_by_reviewer_type(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Hours from creation to the first review by people and by bots, per agent.

    Per agent of curated pull requests and reviewer ``user_type`` (rows with
    a null type are left out): pull requests with a submitted review of that
    type and a parseable creation instant, and the mean, exact median and
    exact 90th percentile of signed hours to the earliest such review. The
    earliest review per pull request and type is found with partial
    aggregation, so review bots writing a fifth of all reviews cost one row
    per task and pull request before the shuffle.
    """
    from prlens.operators.aggregates import group_quantiles

    submitted = instant(reviews, "submitted_at")
    first = (reviews.select("pr_id", "user_type", submitted.alias("submitted"))
             .where(F.col("submitted").isNotNull() & F.col("user_type").isNotNull())
             .groupBy("pr_id", "user_type").agg(F.min("submitted").alias("first_review")))
    pr = pr_facts(prs).where(F.col("agent").isNotNull()).select("pr_id", "agent", "created")
    micros = F.unix_micros("first_review") - F.unix_micros("created")
    timed = (pr.join(first, "pr_id")
             .select("pr_id", "agent", "user_type", micros.alias("micros"))
             .where(F.col("micros").isNotNull())
             .withColumn("hours", F.col("micros") / float(MICROS_PER_HOUR))
             .checkpoint())
    stats = timed.groupBy("agent", "user_type").agg(
        F.count(F.lit(1)).alias("prs"),
        (F.sum(F.col("micros").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1))
         / float(MICROS_PER_HOUR)).alias("avg_hours"))
    quantiles = group_quantiles(timed, ["agent", "user_type"], "hours", [0.5, 0.9],
                                ["median_hours", "p90_hours"], tiebreak="pr_id")
    return (stats.join(quantiles, ["agent", "user_type"])
            .select("agent", "user_type", "prs", "avg_hours", "median_hours", "p90_hours")
            .orderBy("agent", "user_type"))


def language_comment_quantiles(prs: DataFrame, repos: DataFrame, reviews: DataFrame,
                               comments: DataFrame) -> DataFrame:
    """Spread of review comments per reviewed pull request, per repository language.

    Each stored review comment counts once (a review stored twice links its
    comments once). Over curated pull requests with at least one review
    comment: their number, and the mean, exact median, exact 90th percentile
    and maximum of comments per pull request. Comments are counted per review
    first, so a review with thousands of comments costs one row per task
    before the shuffle.
    """
    from prlens.operators.aggregates import group_quantiles

    per_review = comments.groupBy("pull_request_review_id").agg(F.count(F.lit(1)).alias("n"))
    links = review_pr_links(reviews, distinct=True)
    per_pr = (links.join(per_review, links["review_id"] == per_review["pull_request_review_id"])
              .groupBy("pr_id").agg(F.sum("n").alias("comments")))
    pr = prs.select(F.col("id").alias("pr_id"), "repo_id").join(known_languages(repos), "repo_id")
    counted = pr.join(per_pr, "pr_id").select("pr_id", "language", "comments").checkpoint()
    stats = counted.groupBy("language").agg(
        F.count(F.lit(1)).alias("reviewed_prs"),
        F.avg("comments").alias("avg_comments"),
        F.max("comments").alias("max_comments"))
    quantiles = group_quantiles(counted, ["language"], "comments", [0.5, 0.9],
                                ["median_comments", "p90_comments"], tiebreak="pr_id")
    return (stats.join(quantiles, "language")
            .select("language", "reviewed_prs", "avg_comments", "median_comments",
                    "p90_comments", "max_comments")
            .orderBy("language"))


def comment_languages(comments: DataFrame, reviews: DataFrame, prs: DataFrame,
                      repos: DataFrame) -> DataFrame:
    """``(language, user, comments)``: review comments per commenter and language.

    Comments are first counted per review and commenter (partially, before
    any shuffle), so a review holding thousands of comments joins as a few
    rows. Only comments whose pull request has a non-null language count.
    """
    links = review_pr_links(reviews, distinct=True)
    langs = _pr_language(prs, repos).where(F.col("language").isNotNull())
    per_review = (comments.groupBy(F.col("pull_request_review_id").alias("review_id"), "user")
                  .agg(F.count(F.lit(1)).alias("comments")))
    return (per_review.join(links, "review_id").join(langs, "pr_id")
            .select("language", "user", "comments"))


def approx_distinct_reviewers_by_language(comments: DataFrame, reviews: DataFrame, prs: DataFrame,
                                          repos: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact comment counts and HyperLogLog++ commenter estimates per language.

    ``rsd`` is the target relative standard deviation; 0.02 keeps the error
    under 5% with 95% confidence, with sketches of a few kilobytes per group.
    """
    return (comment_languages(comments, reviews, prs, repos)
            .groupBy("language")
            .agg(F.sum("comments").cast("long").alias("comments"),
                 F.approx_count_distinct("user", rsd).alias("approx_commenters")))


# --- reference SQL (DuckDB) ------------------------------------------------


_LINKS_SQL = "SELECT DISTINCT id AS review_id, pr_id FROM pr_reviews"

REVIEW_COMMENT_PRS_SQL = f"""
SELECT c.id AS comment_id, c.pull_request_review_id AS review_id, l.pr_id, c."user"
FROM pr_review_comments c LEFT JOIN ({_LINKS_SQL}) l ON l.review_id = c.pull_request_review_id
"""

REVIEW_COMMENT_LANGUAGE_SQL = f"""
SELECT c.id AS comment_id, l.pr_id, r.language
FROM pr_review_comments c
LEFT JOIN ({_LINKS_SQL}) l ON l.review_id = c.pull_request_review_id
LEFT JOIN pull_request p ON p.id = l.pr_id
LEFT JOIN repository r ON r.id = p.repo_id
"""

PR_COMMENT_COUNTS_SQL = """
SELECT p.id AS pr_id, count(c.pull_request_review_id) AS num_comments
FROM pull_request p
LEFT JOIN pr_reviews rv ON rv.pr_id = p.id
LEFT JOIN pr_review_comments c ON c.pull_request_review_id = rv.id
GROUP BY p.id
"""

COMMENT_WORD_COUNTS_SQL = f"SELECT id AS comment_id, {_q.words('body')} AS words FROM pr_review_comments"

FIRST_REVIEW_LATENCY_BY_AGENT_SQL = f"""
WITH fr AS (SELECT pr_id, min(submitted_at) AS f FROM pr_reviews
            WHERE submitted_at IS NOT NULL GROUP BY pr_id),
t AS (SELECT p.agent, fr.f, {_q.hours(_q.instant('p.created_at'), 'fr.f')} AS h
      FROM pull_request p LEFT JOIN fr ON fr.pr_id = p.id WHERE p.agent IS NOT NULL)
SELECT agent, count(*) AS prs, count(f) AS reviewed, avg(h) AS avg_hours, max(h) AS max_hours
FROM t GROUP BY agent ORDER BY agent
"""

REVIEW_STATE_COUNTS_SQL = """
WITH c AS (
  SELECT p.agent, r.state, count(*) AS reviews
  FROM (SELECT DISTINCT * FROM pr_reviews) r JOIN pull_request p ON p.id = r.pr_id
  WHERE p.agent IS NOT NULL GROUP BY 1, 2)
SELECT agent, state, reviews, reviews::DOUBLE / sum(reviews) OVER (PARTITION BY agent) AS share
FROM c ORDER BY agent, state
"""

SELF_REVIEW_RATE_BY_AGENT_SQL = """
WITH sr AS (SELECT DISTINCT r.pr_id FROM pr_reviews r JOIN pull_request p
              ON p.id = r.pr_id AND r.user_id = p.user_id),
sc AS (SELECT DISTINCT r.pr_id FROM pr_review_comments c
         JOIN (SELECT DISTINCT id, pr_id FROM pr_reviews) r ON r.id = c.pull_request_review_id
         JOIN pull_request p ON p.id = r.pr_id AND c.user_id = p.user_id)
SELECT p.agent, count(*) AS prs, count(sr.pr_id) AS self_reviewed_prs,
       count(sc.pr_id) AS self_commented_prs, count(sr.pr_id)::DOUBLE / count(*) AS self_review_rate
FROM pull_request p LEFT JOIN sr ON sr.pr_id = p.id LEFT JOIN sc ON sc.pr_id = p.id
WHERE p.agent IS NOT NULL GROUP BY p.agent ORDER BY p.agent
"""

TOP_REVIEWERS_SQL = """
WITH u AS (
  SELECT "user", count(DISTINCT pr_id) AS prs_reviewed, count(DISTINCT id) AS reviews,
         bool_or(coalesce(user_type = 'Bot', false)) AS is_bot
  FROM pr_reviews WHERE "user" IS NOT NULL AND pr_id IN (SELECT id FROM pull_request)
  GROUP BY "user")
SELECT (row_number() OVER (ORDER BY prs_reviewed DESC, "user"))::INTEGER AS rank,
       "user", prs_reviewed, reviews, is_bot
FROM u ORDER BY rank LIMIT 20
"""

_MERGED_SQL = f"""SELECT id, agent, {_q.instant('merged_at')} AS merged FROM pull_request
  WHERE agent IS NOT NULL AND {_q.instant('merged_at')} IS NOT NULL"""

CHANGES_REQUESTED_BEFORE_MERGE_SQL = f"""
WITH m AS ({_MERGED_SQL}),
r AS (SELECT m.id, count(DISTINCT rv.id) AS rounds FROM m JOIN pr_reviews rv ON rv.pr_id = m.id
      WHERE rv.state = 'CHANGES_REQUESTED' AND rv.submitted_at <= m.merged GROUP BY m.id)
SELECT m.agent, count(*) AS merged_prs,
       count(*) FILTER (WHERE coalesce(r.rounds, 0) > 0) AS prs_with_changes,
       avg(coalesce(r.rounds, 0)) AS avg_rounds
FROM m LEFT JOIN r ON r.id = m.id GROUP BY m.agent ORDER BY m.agent
"""

APPROVAL_TO_MERGE_HOURS_SQL = f"""
WITH m AS ({_MERGED_SQL}),
a AS (SELECT m.agent, m.merged, max(rv.submitted_at) AS last_approval
      FROM m JOIN pr_reviews rv ON rv.pr_id = m.id
      WHERE rv.state = 'APPROVED' AND rv.submitted_at <= m.merged GROUP BY m.id, m.agent, m.merged)
SELECT agent, count(*) AS approved_merged,
       avg({_q.hours('last_approval', 'merged')}) AS avg_hours,
       min({_q.hours('last_approval', 'merged')}) AS min_hours,
       max({_q.hours('last_approval', 'merged')}) AS max_hours
FROM a GROUP BY agent ORDER BY agent
"""

COMMENTED_FILE_EXTENSIONS_SQL = f"""
SELECT {_q.extension('path')} AS extension, count(*) AS comments, count(DISTINCT "user") AS commenters
FROM pr_review_comments GROUP BY 1 ORDER BY comments DESC, extension
"""

COMMENT_WORDS_BOT_VS_HUMAN_SQL = f"""
WITH j AS (
  SELECT p.agent,
         CASE WHEN c."user" IS NULL THEN 'unknown' WHEN ends_with(c."user", '[bot]') THEN 'bot'
              ELSE 'human' END AS author_kind,
         {_q.words('c.body')} AS w
  FROM pr_review_comments c
  JOIN ({_LINKS_SQL}) l ON l.review_id = c.pull_request_review_id
  JOIN pull_request p ON p.id = l.pr_id
  WHERE p.agent IS NOT NULL)
SELECT agent, author_kind, count(*) AS comments, avg(w) AS avg_words
FROM j GROUP BY 1, 2 ORDER BY 1, 2
"""

LANGUAGE_REVIEW_COVERAGE_SQL = f"""
WITH rv AS (SELECT DISTINCT pr_id FROM pr_reviews),
cm AS (SELECT DISTINCT l.pr_id FROM pr_review_comments c
         JOIN ({_LINKS_SQL}) l ON l.review_id = c.pull_request_review_id)
SELECT r.language, count(*) AS prs, count(rv.pr_id) AS reviewed, count(cm.pr_id) AS commented,
       count(rv.pr_id)::DOUBLE / count(*) AS reviewed_share,
       count(cm.pr_id)::DOUBLE / count(*) AS commented_share
FROM pull_request p JOIN repository r ON r.id = p.repo_id
LEFT JOIN rv ON rv.pr_id = p.id LEFT JOIN cm ON cm.pr_id = p.id
WHERE r.language IS NOT NULL GROUP BY r.language
"""

BOT_REVIEW_SHARE_BY_LANGUAGE_SQL = """
SELECT r.language, count(*) AS reviews, count(*) FILTER (WHERE x.user_type = 'Bot') AS bot_reviews,
       (count(*) FILTER (WHERE x.user_type = 'Bot'))::DOUBLE / count(*) AS bot_share
FROM (SELECT DISTINCT * FROM pr_reviews) x JOIN pull_request p ON p.id = x.pr_id
JOIN repository r ON r.id = p.repo_id
WHERE r.language IS NOT NULL GROUP BY r.language
"""

BOT_REVIEW_SHARE_BY_MONTH_SQL = """
SELECT p.agent, date_trunc('month', timezone('UTC', x.submitted_at))::DATE AS month, count(*) AS reviews,
       count(*) FILTER (WHERE x.user_type = 'Bot') AS bot_reviews,
       (count(*) FILTER (WHERE x.user_type = 'Bot'))::DOUBLE / count(*) AS bot_share
FROM (SELECT DISTINCT * FROM pr_reviews) x JOIN pull_request p ON p.id = x.pr_id
WHERE p.agent IS NOT NULL AND x.submitted_at IS NOT NULL GROUP BY 1, 2
"""

COMMENTERS_BY_LANGUAGE_SQL = f"""
SELECT r.language, count(*) AS comments, count(DISTINCT c."user") AS commenters
FROM pr_review_comments c JOIN ({_LINKS_SQL}) l ON l.review_id = c.pull_request_review_id
JOIN pull_request p ON p.id = l.pr_id JOIN repository r ON r.id = p.repo_id
WHERE r.language IS NOT NULL GROUP BY r.language
"""

REVIEWER_LOAD_BY_WEEK_SQL = """
SELECT "user", date_trunc('week', timezone('UTC', submitted_at))::DATE AS week,
       count(DISTINCT pr_id) AS prs_reviewed, count(DISTINCT id) AS reviews
FROM pr_reviews
WHERE "user" IS NOT NULL AND submitted_at IS NOT NULL AND pr_id IN (SELECT id FROM pull_request)
GROUP BY 1, 2
"""

REVIEW_TURNAROUND_BY_LANGUAGE_SQL = f"""
WITH fr AS (SELECT pr_id, min(submitted_at) AS f FROM pr_reviews
            WHERE submitted_at IS NOT NULL GROUP BY pr_id),
t AS (SELECT r.language, epoch_us(fr.f) - epoch_us({_q.instant('p.created_at')}) AS us
      FROM pull_request p JOIN repository r ON r.id = p.repo_id
      LEFT JOIN fr ON fr.pr_id = p.id WHERE r.language IS NOT NULL)
SELECT language, count(*) AS prs, count(us) AS reviewed_prs,
       sum(us::HUGEINT)::DOUBLE / count(us) / 3600000000 AS avg_hours,
       quantile_cont(us / 3600000000, 0.5) AS median_hours,
       quantile_cont(us / 3600000000, 0.9) AS p90_hours
FROM t GROUP BY language ORDER BY language
"""

LANGUAGE_COMMENT_QUANTILES_SQL = """
WITH links AS (SELECT DISTINCT id, pr_id FROM pr_reviews),
per_pr AS (SELECT l.pr_id, count(*) AS n FROM pr_review_comments c
           JOIN links l ON l.id = c.pull_request_review_id GROUP BY l.pr_id),
t AS (SELECT r.language, per_pr.n FROM pull_request p
      JOIN per_pr ON per_pr.pr_id = p.id JOIN repository r ON r.id = p.repo_id
      WHERE r.language IS NOT NULL)
SELECT language, count(*) AS reviewed_prs, avg(n) AS avg_comments,
       quantile_cont(n, 0.5) AS median_comments, quantile_cont(n, 0.9) AS p90_comments,
       max(n) AS max_comments
FROM t GROUP BY language ORDER BY language
"""

FIRST_REVIEW_BY_REVIEWER_TYPE_SQL = f"""
WITH fr AS (SELECT pr_id, user_type, min(submitted_at) AS f FROM pr_reviews
            WHERE submitted_at IS NOT NULL AND user_type IS NOT NULL GROUP BY pr_id, user_type),
t AS (SELECT p.agent, fr.user_type,
             epoch_us(fr.f) - epoch_us({_q.instant('p.created_at')}) AS us
      FROM pull_request p JOIN fr ON fr.pr_id = p.id WHERE p.agent IS NOT NULL)
SELECT agent, user_type, count(*) AS prs,
       sum(us::HUGEINT)::DOUBLE / count(*) / 3600000000 AS avg_hours,
       quantile_cont(us / 3600000000, 0.5) AS median_hours,
       quantile_cont(us / 3600000000, 0.9) AS p90_hours
FROM t WHERE us IS NOT NULL GROUP BY agent, user_type ORDER BY agent, user_type
"""

REVIEW_ROUNDS_BY_LANGUAGE_SQL = f"""
WITH m AS (SELECT p.id, r.language, {_q.instant('p.merged_at')} AS merged
           FROM pull_request p JOIN repository r ON r.id = p.repo_id
           WHERE r.language IS NOT NULL),
mm AS (SELECT * FROM m WHERE merged IS NOT NULL),
rr AS (SELECT mm.id, count(DISTINCT rv.id) AS rounds FROM mm JOIN pr_reviews rv ON rv.pr_id = mm.id
       WHERE rv.state = 'CHANGES_REQUESTED' AND rv.submitted_at <= mm.merged GROUP BY mm.id),
t AS (SELECT mm.language, coalesce(rr.rounds, 0) AS n FROM mm LEFT JOIN rr ON rr.id = mm.id)
SELECT language, count(*) AS merged_prs, count(*) FILTER (WHERE n > 0) AS prs_with_changes,
       avg(n) AS avg_rounds, quantile_cont(n, 0.5) AS median_rounds, max(n) AS max_rounds
FROM t GROUP BY language ORDER BY language
"""
