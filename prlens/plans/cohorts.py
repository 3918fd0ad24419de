"""Refactoring-phrase cohorts: tagging pull requests and comparing cohorts.

A text carries a category of the lexicon when one of the category's phrases
is a case-insensitive substring of it. Four fields are searched: the pull
request's title and body, its commit messages and its discussion comments.

Two grains are offered:

* commit-detail grain (``sar_tagged_rows``, ``sar_agent_summary``): one member
  per stored commit-detail row, with the discussion comment attached by the
  comment's own id (this grain's defined matching, kept for comparability);
* pull-request grain (``pr_sar_flags`` and the ``*_per_pr`` analyses): one
  member per pull request, with all its commit messages and the discussion
  comments attached by ``pr_id``.

Every text is tagged in its own table before joining, so only booleans cross
the joins; commit-detail rows are reduced per pull request (one hot pull
request may hold a tenth of all rows) with partial aggregation first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.functions.lexicon import DEFAULT_LEXICON, Lexicon, all_phrases, phrase_hits
from prlens.functions.numeric import ratio
from prlens.functions.time import MICROS_PER_DAY, elapsed_days, instant, mean_days, utc_month
from prlens.operators.aggregates import flag_counts
from prlens.operators.projections import fill_missing_counts
from prlens.operators.ranking import sort_by_keys
from prlens.operators.tagging import (any_of, combine_flags, flag_name, spread, tag_field,
                                      tag_field_any, tag_fields)
from prlens.plans.common import pr_facts
from prlens.plans.languages import known_languages, pr_comment_totals

FIELDS = ("title", "body", "comment", "commit")
ROW_LOCATIONS = {
    "title": "sar_in_pr_title",
    "body": "sar_in_pr_body",
    "comment": "sar_in_pr_comment",
    "commit": "sar_in_pr_commit",
}
PR_LOCATIONS = {f: f"in_{f}" for f in FIELDS}


def summary_columns(lexicon: Lexicon = DEFAULT_LEXICON) -> list[str]:
    return ["agent", "is_sar", "total_requests", "total_merged", "average_merge_time",
            *lexicon, *ROW_LOCATIONS.values(), "merge_rate"]


def _tagged_prs(prs: DataFrame, lexicon: Lexicon, *text: str) -> DataFrame:
    """Pull-request facts with title and body flags (and optional stored columns)."""
    facts = pr_facts(prs, *dict.fromkeys(("title", "body", *text)))
    keep = [c for c in facts.columns if c not in ("title", "body", *text)] + list(text)
    return tag_fields(facts, {"title": "title", "body": "body"}, keep, lexicon)


# --- commit-detail grain -----------------------------------------------------

def sar_tagged_rows(details: DataFrame, prs: DataFrame, comments: DataFrame,
                    lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Every commit-detail row with its pull request, comment and flags.

    The discussion comment is the one whose own ``id`` equals the row's
    ``pr_id`` (this grain's defined matching). ``merge_time`` is the signed merge delay in
    days, null unless both instants parse.
    """
    rows = tag_field(details, "message", "commit", ["pr_id", "sha", "message"], lexicon)
    pr = _tagged_prs(prs, lexicon, "title", "body").withColumnRenamed("pr_id", "_pr_id")
    com = tag_field(comments, "body", "comment",
                    [F.col("id").alias("_comment_id"), F.col("body").alias("comment_body")],
                    lexicon)
    # Pull requests and comments meet first, so the details, of which a few
    # pull requests hold many, take part in one join that Spark can split.
    about = pr.join(com, pr["_pr_id"] == com["_comment_id"], "full").withColumn("_about", F.coalesce("_pr_id", "_comment_id"))
    joined = rows.join(about, rows["pr_id"] == about["_about"], "left")
    return joined.select(
        "pr_id", "sha", "message", "title", "body", "agent", "comment_body",
        *combine_flags(FIELDS, lexicon, ROW_LOCATIONS),
        elapsed_days(F.col("created"), F.col("merged")).alias("merge_time"),
    )


def sar_agent_summary(details: DataFrame, prs: DataFrame, comments: DataFrame,
                      lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Per agent and cohort, totals over commit-detail rows.

    Same numbers as aggregating ``sar_tagged_rows``, but commit-detail rows
    are first counted per ``(pr_id, message flags)`` so the joins carry one
    row per pull request and flag pattern, weighted by its row count.
    """
    msg_flags = [flag_name("commit", c) for c in lexicon]
    rows = (tag_field(details, "message", "commit", ["pr_id"], lexicon)
            .groupBy("pr_id", *msg_flags).agg(F.count(F.lit(1)).alias("_rows")))
    pr = _tagged_prs(prs, lexicon).withColumnRenamed("pr_id", "_pr_id")
    com = tag_field(comments, "body", "comment", [F.col("id").alias("_comment_id")], lexicon)
    joined = (rows.join(pr, rows["pr_id"] == pr["_pr_id"], "left")
              .join(com, rows["pr_id"] == com["_comment_id"], "left")
              .where(F.col("agent").isNotNull()))
    flagged = joined.select("agent", "_rows", "is_merged", "merge_micros",
                            *combine_flags(FIELDS, lexicon, ROW_LOCATIONS))
    weight = F.col("_rows")
    merged_rows = F.sum(F.when(F.col("is_merged"), weight).otherwise(F.lit(0)))
    timed = F.col("is_merged") & F.col("merge_micros").isNotNull()
    micros_sum = F.sum(F.when(timed, F.col("merge_micros").cast("decimal(38,0)") * weight))
    timed_rows = F.sum(F.when(timed, weight))
    agg = flagged.groupBy("agent", "is_sar").agg(
        F.sum(weight).cast("long").alias("total_requests"),
        F.nullif(merged_rows, F.lit(0)).cast("long").alias("total_merged"),
        (micros_sum.cast("double") / timed_rows / float(MICROS_PER_DAY)).alias("average_merge_time"),
        *flag_counts([*lexicon, *ROW_LOCATIONS.values()], weight),
    )
    return (agg.withColumn("merge_rate", ratio(F.col("total_merged"), F.col("total_requests")))
            .select(*summary_columns(lexicon))
            .transform(lambda df: sort_by_keys(df, ["agent", "is_sar"])))


def comment_join_key_comparison(details: DataFrame, comments: DataFrame) -> DataFrame:
    """How many commit-detail rows find a discussion comment, by join key.

    ``comment_id`` matches a row's ``pr_id`` against the comment's own id (the
    commit-detail grain's matching); ``comment_pr_id`` against the comment's ``pr_id``.
    """
    # Detail rows are counted per pull request first (partially, before the
    # shuffle), so a pull request holding a large share of the rows joins as
    # one row.
    keys = details.groupBy("pr_id").agg(F.count(F.lit(1)).alias("row"))

    def matches(method: str, comment_key: str) -> DataFrame:
        targets = comments.select(F.col(comment_key).alias("pr_id")).distinct()
        rows = keys.join(targets, "pr_id", "left_semi").select(
            F.lit(method).alias("method"), "pr_id", F.lit(None).cast("long").alias("comment_id"),
            "row")
        hit = comments.join(keys.select("pr_id"), comments[comment_key] == keys["pr_id"], "left_semi")
        found = hit.select(F.lit(method).alias("method"), F.lit(None).cast("long").alias("pr_id"),
                           F.col("id").alias("comment_id"), F.lit(0).cast("long").alias("row"))
        return rows.unionByName(found)

    # Matched detail rows and matched comments of both methods meet in one aggregate.
    both = matches("comment_id", "id").unionByName(matches("comment_pr_id", "pr_id"))
    counted = both.groupBy("method").agg(
        F.sum("row").cast("long").alias("detail_rows_matched"),
        F.count_distinct("pr_id").alias("prs_matched"),
        F.count_distinct("comment_id").alias("comments_matched"))
    methods = details.sparkSession.createDataFrame([("comment_id",), ("comment_pr_id",)], "method string")
    return fill_missing_counts(methods.join(counted, "method", "left"),
                               "detail_rows_matched", "prs_matched", "comments_matched")


# --- pull-request grain -------------------------------------------------------

def pr_flag_frame(prs: DataFrame, details: DataFrame, comments: DataFrame,
                  lexicon: Lexicon = DEFAULT_LEXICON, sar_name: str = "is_sar",
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per pull-request row: facts, ``extra`` stored columns, category and location flags.

    Commit messages and discussion comments (by ``pr_id``) are reduced to one
    row of ``bool_or`` flags per pull request before joining.
    """
    pr = _tagged_prs(prs, lexicon, *extra)
    commit = tag_field_any(details, "message", "commit", "pr_id", lexicon)
    comment = tag_field_any(comments, "body", "comment", "pr_id", lexicon)
    joined = pr.join(commit, "pr_id", "left").join(comment, "pr_id", "left")
    facts = [c for c in pr_facts(prs).columns]
    return joined.select(*facts, *extra, *combine_flags(FIELDS, lexicon, PR_LOCATIONS, sar_name))


def pr_sar_flags(prs: DataFrame, details: DataFrame, comments: DataFrame,
                 lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Per pull request: which categories and locations carry phrases."""
    frame = pr_flag_frame(prs, details, comments, lexicon)
    return frame.select("pr_id", "agent", "is_sar", *lexicon, *PR_LOCATIONS.values())


def sar_agent_summary_per_pr(prs: DataFrame, details: DataFrame, comments: DataFrame,
                             lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """The cohort summary with pull requests as members.

    Every pull request with an agent counts once, with or without commit
    details; discussion comments attach by ``pr_id``. A cohort without merges
    has ``total_merged`` 0 and ``merge_rate`` 0.
    """
    frame = pr_flag_frame(prs, details, comments, lexicon).where(F.col("agent").isNotNull())
    locations = [F.count_if(F.col(PR_LOCATIONS[f])).alias(ROW_LOCATIONS[f]) for f in FIELDS]
    merged_micros = F.when(F.col("is_merged"), F.col("merge_micros"))
    agg = frame.groupBy("agent", "is_sar").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("is_merged")).alias("total_merged"),
        mean_days(merged_micros).alias("average_merge_time"),
        *flag_counts(list(lexicon)),
        *locations,
    )
    return (agg.withColumn("merge_rate", ratio(F.col("total_merged"), F.col("total_requests")))
            .select(*summary_columns(lexicon))
            .transform(lambda df: sort_by_keys(df, ["agent", "is_sar"])))


def first_reviews(reviews: DataFrame) -> DataFrame:
    """``(pr_id, first_review)``: earliest non-null submission per pull request."""
    submitted = instant(reviews, "submitted_at")
    return (reviews.select("pr_id", submitted.alias("submitted"))
            .where(F.col("submitted").isNotNull())
            .groupBy("pr_id").agg(F.min("submitted").alias("first_review")))


def sar_time_to_first_review(prs: DataFrame, details: DataFrame, comments: DataFrame,
                             reviews: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Mean days from creation to first review per agent and cohort."""
    frame = (pr_flag_frame(prs, details, comments, lexicon)
             .where(F.col("agent").isNotNull())
             .select("pr_id", "agent", "is_sar", "created"))
    delay = (F.unix_micros("first_review") - F.unix_micros("created"))
    return (frame.join(first_reviews(reviews), "pr_id")
            .groupBy("agent", "is_sar")
            .agg(F.count(F.lit(1)).alias("reviewed_prs"),
                 mean_days(delay).alias("avg_days_to_first_review"))
            .transform(lambda df: sort_by_keys(df, ["agent", "is_sar"])))


def sar_share_by_language(prs: DataFrame, repos: DataFrame, details: DataFrame,
                          comments: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Share of pull requests carrying phrases, and merge rates, per language."""
    frame = pr_flag_frame(prs, details, comments, lexicon).join(known_languages(repos), "repo_id")
    sar = F.col("is_sar")
    agg = frame.groupBy("language").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count_if(sar).alias("sar_prs"),
        F.count_if(sar & F.col("is_merged")).alias("_sar_merged"),
        F.count_if(~sar & F.col("is_merged")).alias("_other_merged"),
    )
    return agg.select(
        "language", "prs", "sar_prs",
        ratio(F.col("sar_prs"), F.col("prs")).alias("sar_share"),
        ratio(F.col("_sar_merged"), F.col("sar_prs"), 100.0).alias("sar_merge_pct"),
        ratio(F.col("_other_merged"), F.col("prs") - F.col("sar_prs"), 100.0).alias("other_merge_pct"),
    )


def sar_merge_days_by_language(prs: DataFrame, repos: DataFrame, details: DataFrame,
                               comments: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Merge time of phrase-carrying pull requests against the rest, per language.

    Per repository language and cohort (pull-request grain, as
    ``pr_sar_flags``): pull requests, merges, merge rate, and the mean, exact
    median and sample standard deviation of signed merge days over merged
    pull requests whose instants both parse.
    """
    from prlens.operators.aggregates import group_quantiles

    frame = (pr_flag_frame(prs, details, comments, lexicon)
             .join(known_languages(repos), "repo_id")
             .select("pr_id", "language", "is_sar", "is_merged",
                     F.when(F.col("is_merged"), F.col("merge_micros")).alias("micros"))
             .checkpoint())
    days = F.col("micros") / float(MICROS_PER_DAY)
    agg = frame.groupBy("language", "is_sar").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count_if("is_merged").alias("merged_prs"),
        mean_days(F.col("micros")).alias("avg_merge_days"),
        F.stddev_samp(days).alias("stddev_merge_days"))
    medians = group_quantiles(frame.withColumn("days", days), ["language", "is_sar"], "days",
                              [0.5], ["median_merge_days"], tiebreak="pr_id")
    return (agg.join(medians, ["language", "is_sar"], "left")
            .select("language", "is_sar", "prs", "merged_prs",
                    ratio(F.col("merged_prs"), F.col("prs")).alias("merge_rate"),
                    "avg_merge_days", "median_merge_days", "stddev_merge_days")
            .transform(lambda df: sort_by_keys(df, ["language", "is_sar"])))


def sar_category_cooccurrence(prs: DataFrame, details: DataFrame, comments: DataFrame,
                              lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """How often two phrase categories meet in the same pull request, per agent.

    Pull-request grain, as ``pr_sar_flags``. Per agent and unordered pair of
    lexicon categories (``category_a`` before ``category_b`` by name): pull
    requests carrying each category, carrying both, and the Jaccard index
    ``prs_both / (prs_a + prs_b - prs_both)``, null when neither occurs. All
    pairs come from one aggregate per agent, so the pull requests are scanned
    once whatever the number of categories.
    """
    from itertools import combinations

    names = sorted(lexicon)
    if len(names) < 2:
        raise ValueError("a co-occurrence needs at least two categories")
    pairs = list(combinations(range(len(names)), 2))
    frame = pr_flag_frame(prs, details, comments, lexicon).where(F.col("agent").isNotNull())
    singles = [F.count_if(F.col(c)).alias(f"_n{j}") for j, c in enumerate(names)]
    both = [F.count_if(F.col(names[a]) & F.col(names[b])).alias(f"_b{i}")
            for i, (a, b) in enumerate(pairs)]
    per_agent = frame.groupBy("agent").agg(*singles, *both)
    rows = F.array(*[F.struct(F.lit(names[a]).alias("category_a"), F.lit(names[b]).alias("category_b"),
                              F.col(f"_n{a}").alias("prs_a"), F.col(f"_n{b}").alias("prs_b"),
                              F.col(f"_b{i}").alias("prs_both"))
                     for i, (a, b) in enumerate(pairs)])
    out = per_agent.select("agent", F.explode(rows).alias("_p")).select("agent", "_p.*")
    union = F.col("prs_a") + F.col("prs_b") - F.col("prs_both")
    return (out.withColumn("jaccard", ratio(F.col("prs_both"), union))
            .orderBy("agent", "category_a", "category_b"))


def sar_category_monthly_trend(prs: DataFrame, details: DataFrame, comments: DataFrame,
                               lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Pull requests carrying each phrase category, per agent and UTC month of creation.

    Pull-request grain, as ``pr_sar_flags``. One row per agent, month and
    lexicon category (zeros kept): the month's pull requests of the agent,
    those carrying the category, and their share. One aggregate per agent and
    month counts every category.
    """
    from prlens.functions.text import sql_string

    frame = pr_flag_frame(prs, details, comments, lexicon).where(
        F.col("agent").isNotNull() & F.col("created").isNotNull())
    names = list(lexicon)
    per_month = (frame.groupBy("agent", utc_month(F.col("created")).alias("month"))
                 .agg(F.count(F.lit(1)).alias("prs"),
                      *[F.count_if(F.col(c)).alias(f"_c{j}") for j, c in enumerate(names)]))
    stack = ", ".join(f"{sql_string(c)}, `_c{j}`" for j, c in enumerate(names))
    long = per_month.selectExpr("agent", "month", "prs",
                                f"stack({len(names)}, {stack}) as (category, category_prs)")
    return (long.select("agent", "month", "category", "prs",
                        F.col("category_prs").cast("long").alias("category_prs"),
                        ratio(F.col("category_prs"), F.col("prs")).alias("share"))
            .orderBy("agent", "month", "category"))


def sar_monthly_trend(prs: DataFrame, details: DataFrame, comments: DataFrame,
                      lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """New pull requests and phrase-carrying ones per agent and UTC month."""
    frame = pr_flag_frame(prs, details, comments, lexicon).where(
        F.col("agent").isNotNull() & F.col("created").isNotNull())
    return (frame.groupBy("agent", utc_month(F.col("created")).alias("month"))
            .agg(F.count(F.lit(1)).alias("prs"),
                 F.count_if("is_sar").alias("sar_prs"),
                 F.count_if("is_merged").alias("merged"))
            .orderBy("agent", "month"))


def sar_cohort_review_depth(prs: DataFrame, details: DataFrame, comments: DataFrame,
                            reviews: DataFrame, review_comments: DataFrame,
                            lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Review comments and reviewers per pull request, by agent and cohort.

    Comment counts multiply through repeated review rows; reviewers are the
    distinct non-null commenter logins other than the pull request's author.
    Means are over pull requests with at least one review comment.
    """
    from prlens.plans.languages import pr_reviewer_counts

    frame = (pr_flag_frame(prs, details, comments, lexicon)
             .where(F.col("agent").isNotNull()).select("pr_id", "agent", "is_sar"))
    counts = pr_comment_totals(reviews, review_comments).select("pr_id", "num_comments")
    reviewers = pr_reviewer_counts(prs, reviews, review_comments).select(
        "pr_id", F.col("num_reviewers_excl_author").alias("reviewers"))
    joined = frame.join(counts, "pr_id", "left").join(reviewers, "pr_id", "left")
    reviewed = F.coalesce(F.col("num_comments"), F.lit(0)) > 0
    return (joined.groupBy("agent", "is_sar")
            .agg(F.count(F.lit(1)).alias("prs"),
                 F.count_if(reviewed).alias("reviewed_prs"),
                 F.avg(F.when(reviewed, F.col("num_comments"))).alias("avg_comments"),
                 F.avg(F.when(reviewed, F.coalesce("reviewers", F.lit(0)))).alias("avg_reviewers"))
            .transform(lambda df: sort_by_keys(df, ["agent", "is_sar"])))


# Example caller lexicon: performance and documentation wording.
EXAMPLE_CUSTOM_LEXICON = {"perf": ["faster", "Slow path"], "docs": ["readme", "Typo"]}


def sar_custom_lexicon_summary(prs: DataFrame, details: DataFrame, comments: DataFrame,
                               lexicon: Lexicon) -> DataFrame:
    """The per-pull-request cohort summary under a caller's lexicon."""
    frame = (pr_flag_frame(prs, details, comments, lexicon, sar_name="is_match")
             .where(F.col("agent").isNotNull()))
    return (frame.groupBy("agent", "is_match")
            .agg(F.count(F.lit(1)).alias("prs"),
                 F.count_if("is_merged").alias("merged"),
                 *flag_counts(list(lexicon)))
            .orderBy("agent", "is_match"))


# --- phrase and commit level -------------------------------------------------

def sar_phrase_frequencies(prs: DataFrame, details: DataFrame, comments: DataFrame,
                           lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Rows of each field containing each phrase (all phrases, zeros kept).

    Each table is scanned once: one pass computes a count per phrase for every
    text column, and the single-row results are unpivoted.
    """
    phrases = all_phrases(lexicon)
    category_of = {p: c for c, ps in lexicon.items() for p in ps}

    from prlens.functions.text import sql_string

    def counts(df: DataFrame, fields: dict[str, str]) -> DataFrame:
        """One pass over ``df``: per text column and phrase, rows containing it."""
        hits = df.select(*[phrase_hits(c, phrases).alias(f"_h{j}") for j, c in enumerate(fields)])
        cells = [(j, i) for j in range(len(fields)) for i in range(len(phrases))]
        wide = hits.selectExpr(*[f"count_if(_h{j}[{i}]) AS _{j}_{i}" for j, i in cells])
        names = list(fields.values())
        stack = ", ".join(f"{i}, {sql_string(names[j])}, `_{j}_{i}`" for j, i in cells)
        return wide.selectExpr(f"stack({len(cells)}, {stack}) as (idx, field, texts)")

    long = (counts(prs, {"title": "title", "body": "body"})
            .unionByName(counts(details, {"message": "message"}))
            .unionByName(counts(comments, {"body": "comment"})))
    phrase_arr = F.array(*[F.lit(p) for p in phrases])
    category_arr = F.array(*[F.lit(category_of[p]) for p in phrases])
    return long.select(
        F.element_at(phrase_arr, F.col("idx") + 1).alias("phrase"),
        F.element_at(category_arr, F.col("idx") + 1).alias("category"),
        "field",
        F.col("texts").cast("long").alias("texts"),
    )


def sar_phrase_by_agent(prs: DataFrame, details: DataFrame, comments: DataFrame,
                        lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Per agent and phrase: pull requests carrying it anywhere, and their share.

    A pull request carries a phrase when its title, body, any commit message
    or any discussion comment (by ``pr_id``) contains it. Commit messages and
    comments are reduced to one row of per-phrase flags per pull request
    before joining; every agent gets every phrase, zeros included.
    """
    from prlens.functions.text import sql_string

    phrases = all_phrases(lexicon)
    category_of = {p: c for c, ps in lexicon.items() for p in ps}
    names = [f"_p{i}" for i in range(len(phrases))]

    # The per-phrase columns are written as SQL text: one expression per
    # column instead of a chain of column calls for each of them.
    def flags(df: DataFrame, key: str, text: str, prefix: str) -> DataFrame:
        hits = spread(df).select(key, phrase_hits(text, phrases).alias("_h"))
        return hits.selectExpr(key, *[f"_h[{i}] AS {prefix}{n}" for i, n in enumerate(names)])

    def any_per_pr(tagged: DataFrame, prefix: str) -> DataFrame:
        return tagged.groupBy("pr_id").agg(*[F.expr(f"bool_or({prefix}{n}) AS {prefix}{n}")
                                             for n in names])

    # Title and body are searched in the same pass over the pull requests.
    pr = spread(prs.where(F.col("agent").isNotNull())
                .select(F.col("id").alias("pr_id"), "agent", "title", "body"))
    hits = pr.select("pr_id", "agent", phrase_hits("title", phrases).alias("_t"),
                     phrase_hits("body", phrases).alias("_b"))
    own = hits.selectExpr("pr_id", "agent",
                          *[f"_t[{i}] AS t{n}" for i, n in enumerate(names)],
                          *[f"_b[{i}] AS b{n}" for i, n in enumerate(names)])
    commit = any_per_pr(flags(details, "pr_id", "message", "m"), "m")
    comment = any_per_pr(flags(comments, "pr_id", "body", "c"), "c")
    joined = own.join(commit, "pr_id", "left").join(comment, "pr_id", "left")
    carried = [" OR ".join(f"coalesce({x}{n}, false)" for x in "tbmc") + f" AS {n}" for n in names]
    wide = (joined.selectExpr("agent", *carried).groupBy("agent")
            .agg(F.count(F.lit(1)).alias("_prs"), *[F.expr(f"count_if({n}) AS {n}") for n in names]))
    stack = ", ".join(f"{sql_string(p)}, {sql_string(category_of[p])}, `{n}`"
                      for p, n in zip(phrases, names))
    long = wide.selectExpr("agent", "_prs",
                           f"stack({len(names)}, {stack}) as (phrase, category, prs)")
    return long.select(
        "agent", "phrase", "category",
        F.col("prs").cast("long").alias("prs"),
        ratio(F.col("prs"), F.col("_prs")).alias("share"),
    )


def commit_message_categories(details: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Categories found in each commit's message, one row per ``(sha, pr_id)``.

    Flags are computed per stored row and OR-ed per commit, so no message
    text crosses the shuffle.
    """
    tagged = tag_field(details, "message", "commit", ["sha", "pr_id"], lexicon)
    return tagged.groupBy("sha", "pr_id").agg(
        F.count(F.lit(1)).alias("files"),
        *[F.bool_or(flag_name("commit", c)).alias(c) for c in lexicon],
    )


# --- reference SQL (DuckDB) ------------------------------------------------
# Independent statements of the same results; phrase tests are spelled out
# from the lexicon, one ``contains`` per phrase on folded text.

_ISO_SQL = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"


def _instant_sql(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, '{_ISO_SQL}') THEN try_cast({col} AS TIMESTAMPTZ) END)"


def _has_sql(col: str, phrases) -> str:
    folded = f"lower(translate({col}, 'İıſK', 'iisk'))"
    tests = " OR ".join(f"contains({folded}, '{p.lower()}')" for p in phrases)
    return f"coalesce(({tests}), false)"


def _field_flags_sql(col: str, field: str, lexicon: Lexicon) -> str:
    return ", ".join(f"{_has_sql(col, ps)} AS {field}_{c}" for c, ps in lexicon.items())


def _combine_sql(lexicon: Lexicon, locations: dict, sar_name: str = "is_sar") -> str:
    fields = ("title", "body", "comment", "commit")
    def flag(f, c):
        return f"coalesce({f}_{c}, false)"
    sar = " OR ".join(flag(f, c) for f in fields for c in lexicon)
    cats = ", ".join("(" + " OR ".join(flag(f, c) for f in fields) + f") AS {c}" for c in lexicon)
    locs = ", ".join("(" + " OR ".join(flag(f, c) for c in lexicon) + f") AS {locations[f]}"
                     for f in fields)
    return f"({sar}) AS {sar_name}, {cats}, {locs}"


def _tagged_rows_sql(lexicon: Lexicon = DEFAULT_LEXICON) -> str:
    return f"""
WITH j AS (
  SELECT d.pr_id, d.sha, d.message, p.title, p.body, p.agent, c.body AS comment_body,
         p.merged_at, p.created_at
  FROM pr_commit_details d
  LEFT JOIN pull_request p ON p.id = d.pr_id
  LEFT JOIN pr_comments c ON c.id = d.pr_id),
f AS (
  SELECT *, {_field_flags_sql('message', 'commit', lexicon)},
         {_field_flags_sql('title', 'title', lexicon)},
         {_field_flags_sql('body', 'body', lexicon)},
         {_field_flags_sql('comment_body', 'comment', lexicon)}
  FROM j)
SELECT pr_id, sha, message, title, body, agent, comment_body,
       {_combine_sql(lexicon, ROW_LOCATIONS)},
       (epoch_us({_instant_sql('merged_at')}) - epoch_us({_instant_sql('created_at')}))
         / 86400000000 AS merge_time,
       {_instant_sql('merged_at')} IS NOT NULL AS _merged
FROM f
"""


SAR_TAGGED_ROWS_SQL = (
    "SELECT * EXCLUDE (_merged) FROM (" + _tagged_rows_sql() + ")"
)

_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (WHERE {c}) AS {c}" for c in [*DEFAULT_LEXICON, *ROW_LOCATIONS.values()])

SAR_AGENT_SUMMARY_SQL = f"""
WITH t AS ({_tagged_rows_sql()})
SELECT agent, is_sar, count(*) AS total_requests,
       nullif(count(*) FILTER (WHERE _merged), 0) AS total_merged,
       avg(merge_time) FILTER (WHERE _merged) AS average_merge_time,
       {_COUNTS_SQL},
       nullif(count(*) FILTER (WHERE _merged), 0)::DOUBLE / count(*) AS merge_rate
FROM t WHERE agent IS NOT NULL
GROUP BY agent, is_sar ORDER BY agent, is_sar
"""


def _pr_frame_sql(lexicon: Lexicon = DEFAULT_LEXICON, sar_name: str = "is_sar") -> str:
    any_cols = ", ".join(f"bool_or({{f}}_{c}) AS {{f}}_{c}" for c in lexicon)
    return f"""
WITH pr AS (
  SELECT id AS pr_id, agent, "user", repo_id,
         {_instant_sql('created_at')} AS created,
         {_instant_sql('merged_at')} AS merged,
         {_field_flags_sql('title', 'title', lexicon)},
         {_field_flags_sql('body', 'body', lexicon)}
  FROM pull_request),
cm AS (
  SELECT pr_id, {any_cols.format(f='commit')}
  FROM (SELECT pr_id, {_field_flags_sql('message', 'commit', lexicon)} FROM pr_commit_details)
  GROUP BY pr_id),
cc AS (
  SELECT pr_id, {any_cols.format(f='comment')}
  FROM (SELECT pr_id, {_field_flags_sql('body', 'comment', lexicon)} FROM pr_comments)
  GROUP BY pr_id)
SELECT pr.pr_id, pr.agent, pr."user", pr.repo_id, pr.created, pr.merged,
       pr.merged IS NOT NULL AS is_merged,
       epoch_us(pr.merged) - epoch_us(pr.created) AS merge_micros,
       {_combine_sql(lexicon, PR_LOCATIONS, sar_name)}
FROM pr
LEFT JOIN cm ON cm.pr_id = pr.pr_id
LEFT JOIN cc ON cc.pr_id = pr.pr_id
"""


PR_SAR_FLAGS_SQL = f"""
SELECT pr_id, agent, is_sar, {', '.join(DEFAULT_LEXICON)}, {', '.join(PR_LOCATIONS.values())}
FROM ({_pr_frame_sql()})
"""

_PR_COUNTS_SQL = ", ".join(
    [f"count(*) FILTER (WHERE {c}) AS {c}" for c in DEFAULT_LEXICON]
    + [f"count(*) FILTER (WHERE {PR_LOCATIONS[f]}) AS {ROW_LOCATIONS[f]}" for f in FIELDS])

SAR_AGENT_SUMMARY_PER_PR_SQL = f"""
WITH t AS ({_pr_frame_sql()})
SELECT agent, is_sar, count(*) AS total_requests,
       count(*) FILTER (WHERE is_merged) AS total_merged,
       avg(merge_micros / 86400000000) FILTER (WHERE is_merged) AS average_merge_time,
       {_PR_COUNTS_SQL},
       (count(*) FILTER (WHERE is_merged))::DOUBLE / count(*) AS merge_rate
FROM t WHERE agent IS NOT NULL
GROUP BY agent, is_sar ORDER BY agent, is_sar
"""

SAR_TIME_TO_FIRST_REVIEW_SQL = f"""
WITH t AS ({_pr_frame_sql()}),
fr AS (SELECT pr_id, min(submitted_at) AS first_review FROM pr_reviews
       WHERE submitted_at IS NOT NULL GROUP BY pr_id)
SELECT agent, is_sar, count(*) AS reviewed_prs,
       avg((epoch_us(fr.first_review) - epoch_us(t.created)) / 86400000000)
         AS avg_days_to_first_review
FROM t JOIN fr ON fr.pr_id = t.pr_id
WHERE agent IS NOT NULL
GROUP BY agent, is_sar ORDER BY agent, is_sar
"""

SAR_SHARE_BY_LANGUAGE_SQL = f"""
WITH t AS ({_pr_frame_sql()})
SELECT r.language, count(*) AS prs, count(*) FILTER (WHERE is_sar) AS sar_prs,
       (count(*) FILTER (WHERE is_sar))::DOUBLE / count(*) AS sar_share,
       100 * (count(*) FILTER (WHERE is_sar AND is_merged))::DOUBLE
         / nullif(count(*) FILTER (WHERE is_sar), 0) AS sar_merge_pct,
       100 * (count(*) FILTER (WHERE NOT is_sar AND is_merged))::DOUBLE
         / nullif(count(*) FILTER (WHERE NOT is_sar), 0) AS other_merge_pct
FROM t JOIN repository r ON r.id = t.repo_id
WHERE r.language IS NOT NULL
GROUP BY r.language
"""

SAR_MERGE_DAYS_BY_LANGUAGE_SQL = f"""
WITH t AS ({_pr_frame_sql()}),
j AS (SELECT r.language, t.is_sar, t.is_merged,
             CASE WHEN t.is_merged THEN t.merge_micros END AS us
      FROM t JOIN repository r ON r.id = t.repo_id WHERE r.language IS NOT NULL)
SELECT language, is_sar, count(*) AS prs, count(*) FILTER (WHERE is_merged) AS merged_prs,
       (count(*) FILTER (WHERE is_merged))::DOUBLE / count(*) AS merge_rate,
       sum(us::HUGEINT)::DOUBLE / count(us) / 86400000000 AS avg_merge_days,
       quantile_cont(us / 86400000000, 0.5) AS median_merge_days,
       stddev_samp(us / 86400000000) AS stddev_merge_days
FROM j GROUP BY language, is_sar ORDER BY language, is_sar
"""

def _cooccurrence_sql(lexicon: Lexicon = DEFAULT_LEXICON) -> str:
    from itertools import combinations

    parts = [f"""SELECT agent, '{a}' AS category_a, '{b}' AS category_b,
       count(*) FILTER (WHERE {a}) AS prs_a, count(*) FILTER (WHERE {b}) AS prs_b,
       count(*) FILTER (WHERE {a} AND {b}) AS prs_both
FROM t WHERE agent IS NOT NULL GROUP BY agent"""
             for a, b in combinations(sorted(lexicon), 2)]
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH t AS ({_pr_frame_sql(lexicon)})
SELECT *, prs_both::DOUBLE / nullif(prs_a + prs_b - prs_both, 0) AS jaccard
FROM ({union})
ORDER BY agent, category_a, category_b
"""


SAR_CATEGORY_COOCCURRENCE_SQL = _cooccurrence_sql()

def _category_monthly_sql(lexicon: Lexicon = DEFAULT_LEXICON) -> str:
    parts = [f"""SELECT agent, month, '{c}' AS category, count(*) AS prs,
       count(*) FILTER (WHERE {c}) AS category_prs
FROM t GROUP BY agent, month""" for c in lexicon]
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH t AS (SELECT *, date_trunc('month', timezone('UTC', created))::DATE AS month
           FROM ({_pr_frame_sql(lexicon)}) WHERE agent IS NOT NULL AND created IS NOT NULL)
SELECT *, category_prs::DOUBLE / prs AS share FROM ({union})
ORDER BY agent, month, category
"""


SAR_CATEGORY_MONTHLY_TREND_SQL = _category_monthly_sql()

SAR_MONTHLY_TREND_SQL = f"""
WITH t AS ({_pr_frame_sql()})
SELECT agent, date_trunc('month', timezone('UTC', created))::DATE AS month,
       count(*) AS prs, count(*) FILTER (WHERE is_sar) AS sar_prs,
       count(*) FILTER (WHERE is_merged) AS merged
FROM t WHERE agent IS NOT NULL AND created IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

SAR_COHORT_REVIEW_DEPTH_SQL = f"""
WITH t AS ({_pr_frame_sql()}),
links AS (
  SELECT rv.pr_id, c."user" AS login
  FROM pr_review_comments c JOIN pr_reviews rv ON rv.id = c.pull_request_review_id),
per_pr AS (
  SELECT t.pr_id, t.agent, t.is_sar, count(links.pr_id) AS n,
         count(DISTINCT links.login) FILTER (WHERE links.login IS DISTINCT FROM t."user") AS reviewers
  FROM t LEFT JOIN links ON links.pr_id = t.pr_id
  WHERE t.agent IS NOT NULL
  GROUP BY t.pr_id, t.agent, t.is_sar)
SELECT agent, is_sar, count(*) AS prs, count(*) FILTER (WHERE n > 0) AS reviewed_prs,
       avg(n) FILTER (WHERE n > 0) AS avg_comments,
       avg(reviewers) FILTER (WHERE n > 0) AS avg_reviewers
FROM per_pr GROUP BY agent, is_sar ORDER BY agent, is_sar
"""

SAR_CUSTOM_LEXICON_SUMMARY_SQL = f"""
WITH t AS ({_pr_frame_sql(EXAMPLE_CUSTOM_LEXICON, 'is_match')})
SELECT agent, is_match, count(*) AS prs, count(*) FILTER (WHERE is_merged) AS merged,
       {', '.join(f'count(*) FILTER (WHERE {c}) AS {c}' for c in EXAMPLE_CUSTOM_LEXICON)}
FROM t WHERE agent IS NOT NULL
GROUP BY agent, is_match ORDER BY agent, is_match
"""

_LEXICON_VALUES_SQL = ", ".join(
    f"({i}, '{p}', '{c}')" for i, (c, p) in enumerate(
        (c, p) for c, ps in DEFAULT_LEXICON.items() for p in ps))

SAR_PHRASE_FREQUENCIES_SQL = f"""
WITH lexicon(idx, phrase, category) AS (VALUES {_LEXICON_VALUES_SQL}),
fields(field) AS (VALUES ('title'), ('body'), ('message'), ('comment')),
texts AS (
  SELECT 'title' AS field, lower(translate(title, 'İıſK', 'iisk')) AS t FROM pull_request
  UNION ALL SELECT 'body', lower(translate(body, 'İıſK', 'iisk')) FROM pull_request
  UNION ALL SELECT 'message', lower(translate(message, 'İıſK', 'iisk')) FROM pr_commit_details
  UNION ALL SELECT 'comment', lower(translate(body, 'İıſK', 'iisk')) FROM pr_comments),
hits AS (
  SELECT l.idx, x.field, count(*) AS n
  FROM lexicon l JOIN texts x ON contains(x.t, lower(l.phrase))
  GROUP BY l.idx, x.field)
SELECT l.phrase, l.category, f.field, coalesce(h.n, 0) AS texts
FROM lexicon l JOIN fields f ON true
LEFT JOIN hits h ON h.idx = l.idx AND h.field = f.field
"""

COMMIT_MESSAGE_CATEGORIES_SQL = f"""
SELECT sha, pr_id, count(*) AS files,
       {', '.join(f'bool_or({_has_sql("message", ps)}) AS {c}' for c, ps in DEFAULT_LEXICON.items())}
FROM pr_commit_details GROUP BY sha, pr_id
"""

COMMENT_JOIN_KEY_COMPARISON_SQL = """
SELECT 'comment_id' AS method, count(*) AS detail_rows_matched,
       count(DISTINCT d.pr_id) AS prs_matched,
       (SELECT count(DISTINCT c.id) FROM pr_comments c
         WHERE c.id IN (SELECT pr_id FROM pr_commit_details)) AS comments_matched
FROM pr_commit_details d WHERE d.pr_id IN (SELECT id FROM pr_comments)
UNION ALL
SELECT 'comment_pr_id', count(*), count(DISTINCT d.pr_id),
       (SELECT count(DISTINCT c.id) FROM pr_comments c
         WHERE c.pr_id IN (SELECT pr_id FROM pr_commit_details))
FROM pr_commit_details d WHERE d.pr_id IN (SELECT pr_id FROM pr_comments)
"""

SAR_PHRASE_BY_AGENT_SQL = f"""
WITH lexicon(idx, phrase, category) AS (VALUES {_LEXICON_VALUES_SQL}),
texts AS (
  SELECT id AS pr_id, lower(translate(title, 'İıſK', 'iisk')) AS t FROM pull_request
  UNION ALL SELECT id, lower(translate(body, 'İıſK', 'iisk')) FROM pull_request
  UNION ALL SELECT pr_id, lower(translate(message, 'İıſK', 'iisk')) FROM pr_commit_details
  UNION ALL SELECT pr_id, lower(translate(body, 'İıſK', 'iisk')) FROM pr_comments),
hits AS (SELECT DISTINCT x.pr_id, l.idx FROM texts x JOIN lexicon l ON contains(x.t, lower(l.phrase))),
prs AS (SELECT id, agent FROM pull_request WHERE agent IS NOT NULL),
tot AS (SELECT agent, count(*) AS n FROM prs GROUP BY agent),
carried AS (SELECT p.agent, h.idx, count(*) AS c FROM hits h JOIN prs p ON p.id = h.pr_id GROUP BY 1, 2)
SELECT tot.agent, l.phrase, l.category, coalesce(c.c, 0) AS prs, coalesce(c.c, 0)::DOUBLE / tot.n AS share
FROM tot JOIN lexicon l ON true
LEFT JOIN carried c ON c.agent = tot.agent AND c.idx = l.idx
"""
