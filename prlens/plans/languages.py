"""Language rankings: volume, merge rate, review depth and reviewers.

A pull request's language is its repository's main language. Each ranking
has one row per non-null language, ordered by the unrounded measure
descending and then by language; rates and means are published rounded half
to even to two places.

Plans aggregate before they join wherever the grain allows: pull requests are
first counted per repository and review comments per review, so the joins see
one row per repository or review instead of one per pull request or comment,
and a repository or review holding a large share of rows costs one partial
aggregate row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prlens.functions.numeric import ratio, round_measure
from prlens.functions.text import word_count
from prlens.operators.joins import review_pr_links
from prlens.operators.projections import fill_missing_counts

# Column holding the unrounded measure a ranking is ordered by.
SORT_COL = "_measure"


def merged_text(prs: DataFrame) -> F.Column:
    """Merged as the rankings define it: ``merged_at`` neither null nor ''."""
    return prs["merged_at"].isNotNull() & (prs["merged_at"] != "")


def known_languages(repos: DataFrame) -> DataFrame:
    """``(repo_id, language)`` for repositories with a non-null language."""
    return (repos.where(F.col("language").isNotNull())
            .select(F.col("id").alias("repo_id"), "language"))


def published(ranked: DataFrame, key: str = "language") -> DataFrame:
    """Order a ranking by its unrounded measure, then drop that column."""
    return ranked.orderBy(F.desc_nulls_last(SORT_COL), F.asc(key)).drop(SORT_COL)


# --- volume and merge rate -------------------------------------------------

def language_totals(prs: DataFrame, repos: DataFrame) -> DataFrame:
    """``(language, prs, merged)`` over pull requests with a known language."""
    per_repo = prs.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count_if(merged_text(prs)).alias("merged"),
    )
    return (per_repo.join(known_languages(repos), "repo_id")
            .groupBy("language")
            .agg(F.sum("prs").alias("prs"), F.sum("merged").alias("merged")))


def language_pr_counts_ranked(prs: DataFrame, repos: DataFrame) -> DataFrame:
    totals = language_totals(prs, repos)
    return totals.select("language", F.col("prs").alias("pr_count"),
                         F.col("prs").cast("double").alias(SORT_COL))


def language_pr_counts(prs: DataFrame, repos: DataFrame) -> DataFrame:
    """Pull requests per repository language, most first.

    Pull requests of unknown repositories or of repositories without a
    language are not counted. Every stored row counts, repeats included.
    """
    return published(language_pr_counts_ranked(prs, repos))


def language_merge_rate_ranked(prs: DataFrame, repos: DataFrame) -> DataFrame:
    totals = language_totals(prs, repos)
    pct = ratio(F.col("merged"), F.col("prs"), 100.0)
    return totals.select("language", round_measure(pct).alias("merge_pct"), pct.alias(SORT_COL))


def language_merge_rate(prs: DataFrame, repos: DataFrame) -> DataFrame:
    """Percentage of pull requests merged, per language; 0.0 when none merged."""
    return published(language_merge_rate_ranked(prs, repos))


def repository_language_frequencies(repos: DataFrame, all_repos: DataFrame) -> DataFrame:
    """Repositories per language in the full list and in the curated list."""
    full = (all_repos.where(F.col("language").isNotNull())
            .groupBy("language").agg(F.count(F.lit(1)).alias("full_repos")))
    curated = (repos.where(F.col("language").isNotNull())
               .groupBy("language").agg(F.count(F.lit(1)).alias("curated_repos")))
    return (full.join(curated, "language", "left")
            .select("language", "full_repos",
                    F.coalesce("curated_repos", F.lit(0)).cast("long").alias("curated_repos"))
            .orderBy(F.desc("full_repos"), F.asc("language")))


def language_curated_share(prs: DataFrame, repos: DataFrame,
                           all_prs: DataFrame, all_repos: DataFrame) -> DataFrame:
    """Share of each language's full pull-request population that is curated."""
    full = language_totals(all_prs, all_repos).select(
        "language", F.col("prs").alias("full_count"))
    curated = language_totals(prs, repos).select(
        "language", F.col("prs").alias("curated_count"))
    joined = full.join(curated, "language", "left").withColumn(
        "curated_count", F.coalesce("curated_count", F.lit(0)).cast("long"))
    return joined.select("language", "full_count", "curated_count",
                         ratio(F.col("curated_count"), F.col("full_count")).alias("share"))


# --- review depth ----------------------------------------------------------

def pr_comment_totals(reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """``(pr_id, num_comments, words, bodies)`` per pull request id.

    A comment links to every review row with its review id, so a review stored
    twice counts its comments twice. ``words`` sums the word counts of
    non-null bodies and ``bodies`` counts them, so pooled means stay exact.
    """
    per_review = comments.groupBy("pull_request_review_id").agg(
        F.count(F.lit(1)).alias("num_comments"),
        F.sum(word_count("body")).alias("words"),
        F.count("body").alias("bodies"),
    )
    links = review_pr_links(reviews)
    return (links.join(per_review, links["review_id"] == per_review["pull_request_review_id"])
            .groupBy("pr_id")
            .agg(F.sum("num_comments").alias("num_comments"),
                 F.sum("words").alias("words"),
                 F.sum("bodies").alias("bodies")))


def _pr_languages(prs: DataFrame, repos: DataFrame) -> DataFrame:
    """``(pr_id, language)`` for pull requests with a known language."""
    return (prs.select(F.col("id").alias("pr_id"), "repo_id")
            .join(known_languages(repos), "repo_id")
            .select("pr_id", "language"))


def review_depth_by_language(prs: DataFrame, repos: DataFrame, reviews: DataFrame,
                             comments: DataFrame) -> DataFrame:
    """``(language, reviewed_prs, comment_sum, words, bodies)`` per language."""
    totals = pr_comment_totals(reviews, comments)
    return (_pr_languages(prs, repos).join(totals, "pr_id")
            .groupBy("language")
            .agg(F.count(F.lit(1)).alias("reviewed_prs"),
                 F.sum("num_comments").alias("comment_sum"),
                 F.sum("words").alias("words"),
                 F.sum("bodies").alias("bodies")))


def language_avg_comments_ranked(depth: DataFrame) -> DataFrame:
    mean = ratio(F.col("comment_sum"), F.col("reviewed_prs"))
    return depth.select("language", round_measure(mean).alias("avg_comments"), mean.alias(SORT_COL))


def language_avg_comment_words_ranked(depth: DataFrame) -> DataFrame:
    mean = ratio(F.col("words"), F.col("bodies"))
    return (depth.where(F.col("bodies") > 0)
            .select("language", round_measure(mean).alias("avg_words"), mean.alias(SORT_COL)))


def language_avg_comments(prs: DataFrame, repos: DataFrame, reviews: DataFrame,
                          comments: DataFrame) -> DataFrame:
    """Mean review comments per commented pull request, per language."""
    return published(language_avg_comments_ranked(
        review_depth_by_language(prs, repos, reviews, comments)))


def language_avg_comment_words(prs: DataFrame, repos: DataFrame, reviews: DataFrame,
                               comments: DataFrame) -> DataFrame:
    """Mean words per review comment, pooled over comments, per language."""
    return published(language_avg_comment_words_ranked(
        review_depth_by_language(prs, repos, reviews, comments)))


def review_depth_report(prs: DataFrame, repos: DataFrame, reviews: DataFrame,
                        comments: DataFrame) -> DataFrame:
    """Both review-depth measures per language from one pass over the inputs."""
    depth = review_depth_by_language(prs, repos, reviews, comments)
    mean_comments = ratio(F.col("comment_sum"), F.col("reviewed_prs"))
    mean_words = ratio(F.col("words"), F.col("bodies"))
    return depth.select(
        "language",
        round_measure(mean_comments).alias("avg_comments"),
        F.when(F.col("bodies") > 0, round_measure(mean_words)).alias("avg_words"),
    )


# --- reviewers -------------------------------------------------------------

def pr_commenters(reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct ``(pr_id, user)`` pairs of review commenters; null is a value."""
    pairs = comments.select(F.col("pull_request_review_id").alias("review_id"), "user").distinct()
    links = review_pr_links(reviews, distinct=True)
    return links.join(pairs, "review_id").select("pr_id", "user").distinct()


def pr_reviewer_counts(prs: DataFrame, reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct review commenters per pull request, two ways.

    ``num_reviewers`` counts every distinct login with null as one value; the
    author is compared by numeric id, which never equals a login, so nobody is
    removed. ``num_reviewers_excl_author`` ignores null logins and the
    author's own login. Pull requests without comments get 0.
    """
    pr = prs.select(F.col("id").alias("pr_id"), F.col("user").alias("_author"))
    users = pr_commenters(reviews, comments)
    counted = (pr.join(users, "pr_id")
               .groupBy("pr_id")
               .agg(F.count(F.lit(1)).alias("num_reviewers"),
                    F.count_if(F.col("user").isNotNull()
                               & ~F.col("user").eqNullSafe(F.col("_author")))
                    .alias("num_reviewers_excl_author")))
    filled = fill_missing_counts(pr.join(counted, "pr_id", "left"),
                                 "num_reviewers", "num_reviewers_excl_author")
    return filled.select("pr_id", "num_reviewers", "num_reviewers_excl_author")


def _reviewer_ranking(prs: DataFrame, repos: DataFrame, reviews: DataFrame,
                      comments: DataFrame, column: str) -> DataFrame:
    # Only commented pull requests with a language matter, so no zero-filling join.
    authors = (prs.select(F.col("id").alias("pr_id"), F.col("user").alias("_author"), "repo_id")
               .join(known_languages(repos), "repo_id"))
    counts = (authors.join(pr_commenters(reviews, comments), "pr_id")
              .groupBy("pr_id", "language")
              .agg(F.count(F.lit(1)).alias("num_reviewers"),
                   F.count_if(F.col("user").isNotNull()
                              & ~F.col("user").eqNullSafe(F.col("_author")))
                   .alias("num_reviewers_excl_author"))
              .where(F.col(column) > 0))
    per_lang = counts.groupBy("language").agg(F.avg(column).alias("m"))
    return per_lang.select("language", round_measure(F.col("m")).alias("avg_reviewers"),
                           F.col("m").alias(SORT_COL))


def language_avg_reviewers_ranked(prs, repos, reviews, comments) -> DataFrame:
    return _reviewer_ranking(prs, repos, reviews, comments, "num_reviewers")


def language_avg_reviewers(prs: DataFrame, repos: DataFrame, reviews: DataFrame,
                           comments: DataFrame) -> DataFrame:
    """Mean distinct review commenters per commented pull request, per language."""
    return published(language_avg_reviewers_ranked(prs, repos, reviews, comments))


def language_avg_reviewers_excl_author(prs: DataFrame, repos: DataFrame, reviews: DataFrame,
                                       comments: DataFrame) -> DataFrame:
    """As ``language_avg_reviewers`` without deleted accounts and the author."""
    return published(_reviewer_ranking(prs, repos, reviews, comments,
                                       "num_reviewers_excl_author"))


# --- top five of each ranking ----------------------------------------------

def language_rankings_top5(prs: DataFrame, repos: DataFrame, reviews: DataFrame,
                           comments: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` languages of each of the five published rankings."""
    depth = review_depth_by_language(prs, repos, reviews, comments)
    rankings = {
        "pr_count": (language_pr_counts_ranked(prs, repos), "pr_count"),
        "merge_pct": (language_merge_rate_ranked(prs, repos), "merge_pct"),
        "avg_comments": (language_avg_comments_ranked(depth), "avg_comments"),
        "avg_words": (language_avg_comment_words_ranked(depth), "avg_words"),
        "avg_reviewers": (language_avg_reviewers_ranked(prs, repos, reviews, comments),
                          "avg_reviewers"),
    }
    parts = []
    for measure, (ranked, column) in rankings.items():
        order = [F.desc_nulls_last(SORT_COL), F.asc("language")]
        top = ranked.orderBy(*order).limit(k)
        parts.append(top.select(
            F.lit(measure).alias("measure"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "language",
            F.col(column).cast("double").alias("value"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- how far the rankings can be trusted -----------------------------------

def language_ranking_confidence(prs: DataFrame, repos: DataFrame, reviews: DataFrame,
                                comments: DataFrame) -> DataFrame:
    """Every ranking's measure per language with a 95% confidence interval.

    Pull requests of one repository resemble each other, so the spread comes
    from leaving out one repository at a time (jackknife). A language that
    rests on a single repository has no interval.
    """
    reviewers = pr_commenters(reviews, comments).groupBy("pr_id").agg(F.count(F.lit(1)).alias("reviewers"))
    depth = pr_comment_totals(reviews, comments).join(reviewers, "pr_id")
    reviewed = (prs.select(F.col("id").alias("pr_id"), "repo_id").join(depth, "pr_id").groupBy("repo_id")
                .agg(F.count(F.lit(1)).alias("reviewed"), F.count_if(F.col("bodies") > 0).alias("worded"),
                     *[F.sum(c).alias(c) for c in ("num_comments", "words", "bodies", "reviewers")]))
    volume = prs.groupBy("repo_id").agg(F.count(F.lit(1)).alias("prs"), (100 * F.count_if(merged_text(prs))).alias("merged"))
    # Each measure is a quotient of sums over repositories.
    measures = {"merge_pct": ("prs", "merged", "prs"), "avg_comments": ("reviewed", "num_comments", "reviewed"),
                "avg_words": ("worded", "words", "bodies"), "avg_reviewers": ("reviewed", "reviewers", "reviewed")}
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(n).alias("prs"), F.col(top).alias("top"), F.col(base).alias("base"))
                     for m, (n, top, base) in measures.items()])
    per_repo = (volume.join(reviewed, "repo_id", "left").join(known_languages(repos), "repo_id")
                .select("language", F.explode(rows).alias("m")).select("language", "m.*").where("base > 0"))
    key = ["measure", "language"]
    totals = per_repo.groupBy(*key).agg(F.sum("prs").alias("prs"), F.count(F.lit(1)).alias("repos"),
                                        F.sum("top").alias("_top"), F.sum("base").alias("_base"))
    without = ratio(F.col("_top") - F.col("top"), F.col("_base") - F.col("base"))
    error = F.sqrt((F.col("repos") - 1) * F.col("_spread"))
    spread = (per_repo.drop("prs").join(totals, key).groupBy(*key, "prs", "repos", ratio(F.col("_top"), F.col("_base")).alias("value"))
              .agg(F.var_pop(without).alias("_spread")).withColumn("_error", F.when(F.col("repos") > 1, 1.96 * error)))
    return spread.select(*key, "prs", "repos", "value", (F.col("value") - F.col("_error")).alias("low"), (F.col("value") + F.col("_error")).alias("high"))


# --- reference SQL (DuckDB) ------------------------------------------------
# Independent statements of the same results over tables registered under
# their own names; the tests compare each ranking with them.

_WORDS_SQL = (r"len(regexp_extract_all({col}, '[^\x09-\x0D\x1C-\x20\x85\xA0\x{{1680}}"
              r"\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+'))")

LANGUAGE_PR_COUNTS_SQL = """
SELECT r.language, count(*) AS pr_count
FROM pull_request p JOIN repository r ON r.id = p.repo_id
WHERE r.language IS NOT NULL
GROUP BY r.language
ORDER BY pr_count DESC, r.language
"""

LANGUAGE_PR_COUNTS_FULL_SQL = """
SELECT r.language, count(*) AS pr_count
FROM all_pull_request p JOIN all_repository r ON r.id = p.repo_id
WHERE r.language IS NOT NULL
GROUP BY r.language
ORDER BY pr_count DESC, r.language
"""

LANGUAGE_MERGE_RATE_SQL = """
WITH t AS (
  SELECT r.language,
         count(*) FILTER (WHERE p.merged_at IS NOT NULL AND p.merged_at <> '')::DOUBLE
           / count(*) * 100 AS pct
  FROM pull_request p JOIN repository r ON r.id = p.repo_id
  WHERE r.language IS NOT NULL
  GROUP BY r.language)
SELECT language, round_even(pct * 100, 0) / 100 AS merge_pct
FROM t ORDER BY pct DESC, language
"""

LANGUAGE_AVG_COMMENTS_SQL = """
WITH per_pr AS (
  SELECT rv.pr_id, count(*) AS n
  FROM pr_review_comments c JOIN pr_reviews rv ON rv.id = c.pull_request_review_id
  GROUP BY rv.pr_id),
t AS (
  SELECT r.language, avg(per_pr.n) AS m
  FROM pull_request p
  JOIN per_pr ON per_pr.pr_id = p.id
  JOIN repository r ON r.id = p.repo_id
  WHERE r.language IS NOT NULL
  GROUP BY r.language)
SELECT language, round_even(m * 100, 0) / 100 AS avg_comments FROM t ORDER BY m DESC, language
"""

LANGUAGE_AVG_COMMENT_WORDS_SQL = """
WITH w AS (
  SELECT rv.pr_id, """ + _WORDS_SQL.format(col="c.body") + """ AS words
  FROM pr_review_comments c JOIN pr_reviews rv ON rv.id = c.pull_request_review_id),
t AS (
  SELECT r.language, avg(w.words) AS m
  FROM w JOIN pull_request p ON p.id = w.pr_id JOIN repository r ON r.id = p.repo_id
  WHERE r.language IS NOT NULL AND w.words IS NOT NULL
  GROUP BY r.language)
SELECT language, round_even(m * 100, 0) / 100 AS avg_words FROM t ORDER BY m DESC, language
"""

PR_REVIEWER_COUNTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT rv.pr_id, c."user" AS login
  FROM pr_review_comments c JOIN pr_reviews rv ON rv.id = c.pull_request_review_id),
counted AS (
  SELECT p.id AS pr_id,
         count(pairs.pr_id) AS num_reviewers,
         count(pairs.login) FILTER (WHERE pairs.login IS DISTINCT FROM p."user")
           AS num_reviewers_excl_author
  FROM pull_request p LEFT JOIN pairs ON pairs.pr_id = p.id
  GROUP BY p.id)
SELECT pr_id, num_reviewers, num_reviewers_excl_author FROM counted
"""

_REVIEWER_RANKING_SQL = """
WITH counts AS ({counts}),
t AS (
  SELECT r.language, avg(c.{column}) AS m
  FROM pull_request p JOIN counts c ON c.pr_id = p.id JOIN repository r ON r.id = p.repo_id
  WHERE r.language IS NOT NULL AND c.{column} > 0
  GROUP BY r.language)
SELECT language, round_even(m * 100, 0) / 100 AS avg_reviewers FROM t ORDER BY m DESC, language
"""

LANGUAGE_AVG_REVIEWERS_SQL = _REVIEWER_RANKING_SQL.format(
    counts=PR_REVIEWER_COUNTS_SQL, column="num_reviewers")

LANGUAGE_AVG_REVIEWERS_EXCL_AUTHOR_SQL = _REVIEWER_RANKING_SQL.format(
    counts=PR_REVIEWER_COUNTS_SQL, column="num_reviewers_excl_author")

REVIEW_DEPTH_REPORT_SQL = f"""
WITH a AS ({LANGUAGE_AVG_COMMENTS_SQL}), b AS ({LANGUAGE_AVG_COMMENT_WORDS_SQL})
SELECT coalesce(a.language, b.language) AS language, a.avg_comments, b.avg_words
FROM a FULL OUTER JOIN b ON a.language = b.language
"""

LANGUAGE_CURATED_SHARE_SQL = f"""
WITH f AS ({LANGUAGE_PR_COUNTS_FULL_SQL}), c AS ({LANGUAGE_PR_COUNTS_SQL})
SELECT f.language, f.pr_count AS full_count, coalesce(c.pr_count, 0) AS curated_count,
       coalesce(c.pr_count, 0)::DOUBLE / f.pr_count AS share
FROM f LEFT JOIN c ON c.language = f.language
"""

REPOSITORY_LANGUAGE_FREQUENCIES_SQL = """
WITH f AS (SELECT language, count(*) AS n FROM all_repository WHERE language IS NOT NULL GROUP BY 1),
     c AS (SELECT language, count(*) AS n FROM repository WHERE language IS NOT NULL GROUP BY 1)
SELECT f.language, f.n AS full_repos, coalesce(c.n, 0) AS curated_repos
FROM f LEFT JOIN c ON c.language = f.language
ORDER BY full_repos DESC, f.language
"""

LANGUAGE_RANKINGS_TOP5_SQL = "\nUNION ALL\n".join(
    f"SELECT '{measure}' AS measure, (row_number() OVER ())::INTEGER AS rank, language, "
    f"{column}::DOUBLE AS value FROM (SELECT * FROM ({sql}) LIMIT 5)"
    for measure, column, sql in (
        ("pr_count", "pr_count", LANGUAGE_PR_COUNTS_SQL),
        ("merge_pct", "merge_pct", LANGUAGE_MERGE_RATE_SQL),
        ("avg_comments", "avg_comments", LANGUAGE_AVG_COMMENTS_SQL),
        ("avg_words", "avg_words", LANGUAGE_AVG_COMMENT_WORDS_SQL),
        ("avg_reviewers", "avg_reviewers", LANGUAGE_AVG_REVIEWERS_SQL),
    ))

LANGUAGE_RANKING_CONFIDENCE_SQL = f"""
WITH c AS (
  SELECT rv.pr_id, count(*) AS comments, count(DISTINCT coalesce('u' || c."user", '')) AS reviewers,
         sum({_WORDS_SQL.format(col='c.body')}) AS words, count(c.body) AS bodies
  FROM pr_review_comments c JOIN pr_reviews rv ON rv.id = c.pull_request_review_id GROUP BY rv.pr_id),
p AS (SELECT r.language, p.repo_id, coalesce(p.merged_at, '') <> '' AS merged, c.*
      FROM pull_request p JOIN repository r ON r.id = p.repo_id LEFT JOIN c ON c.pr_id = p.id WHERE r.language IS NOT NULL),
m AS (SELECT 'merge_pct' AS measure, language, repo_id, 100 * merged::INT AS top, 1 AS base FROM p
      UNION ALL SELECT 'avg_comments', language, repo_id, comments, 1 FROM p WHERE comments > 0
      UNION ALL SELECT 'avg_words', language, repo_id, words, bodies FROM p WHERE bodies > 0
      UNION ALL SELECT 'avg_reviewers', language, repo_id, reviewers, 1 FROM p WHERE comments > 0),
v AS (SELECT i.measure, i.language, i.repo_id, sum(m.top) / sum(m.base) AS v
      FROM (SELECT DISTINCT measure, language, repo_id FROM m) i JOIN m USING (measure, language) WHERE m.repo_id <> i.repo_id GROUP BY ALL),
e AS (SELECT measure, language, 1.96 * sqrt((count(*) - 1) * var_pop(v)) AS e FROM v GROUP BY ALL)
SELECT measure, language, count(*) AS prs, count(DISTINCT repo_id) AS repos, sum(top) / sum(base) AS value,
       sum(top) / sum(base) - any_value(e) AS low, sum(top) / sum(base) + any_value(e) AS high
FROM m LEFT JOIN e USING (measure, language) GROUP BY measure, language
"""
