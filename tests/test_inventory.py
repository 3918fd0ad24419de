"""The straightforward compositions of the building blocks agree with the plans.

Each test spells an analysis the direct way (join first, then measure, as a
single-machine script would) with the public operators, and checks it
against the optimized plan on the same tables.
"""

import pytest
from pyspark.sql import functions as F

from prlens import jobs
from prlens.functions.numeric import ratio, round_measure
from prlens.functions.text import word_count
from prlens.functions.time import elapsed_days, instant
from prlens.operators import aggregates as G
from prlens.operators import joins as J
from prlens.operators import projections as P
from prlens.operators import ranking as O
from prlens.operators import tagging as T
from prlens.plans import cohorts
from tests.conftest import data_root
from tests.oracle import assert_rows_match


def load(spark, root, *names):
    return [spark.read.parquet(f"{root}/{n}.parquet") for n in names]


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_rate_by_alignment(spark, scale):
    root = data_root(scale)
    prs, repos = load(spark, root, "pull_request", "repository")
    with_lang = J.attach_language(prs, repos)
    totals = G.group_sizes(with_lang, ["language"], "prs")
    merged_text = with_lang.where(F.col("merged_at").isNotNull() & (F.col("merged_at") != ""))
    merged = G.group_sizes(merged_text, ["language"], "merged")
    aligned = J.align_counts(totals, merged, "language", "merged")
    pct = ratio(F.col("merged"), F.col("prs"), 100.0)
    direct = O.sort_by_measure(aligned.withColumn("_m", pct), "_m", "language").select(
        "language", round_measure(pct).alias("merge_pct"))
    assert_rows_match(rows(direct), rows(jobs.language_merge_rate(spark, root)), ordered=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_review_depth_by_direct_joins(spark, scale):
    root = data_root(scale)
    prs, repos, reviews, comments = load(spark, root, "pull_request", "repository", "pr_reviews",
                                         "pr_review_comments")
    linked = J.link_comments_to_prs(comments, reviews)
    counts = G.group_sizes(linked, ["pr_id"], "num_comments")
    with_counts = P.fill_missing_counts(J.attach_comment_counts(J.attach_language(prs, repos), counts),
                                        "num_comments")
    reviewed = P.filter_reviewed(with_counts, "num_comments")
    means = G.group_means(reviewed, ["language"], "num_comments", "m")
    direct = O.sort_by_measure(means, "m", "language").select(
        "language", round_measure(F.col("m")).alias("avg_comments"))
    assert_rows_match(rows(direct), rows(jobs.language_avg_comments(spark, root)), ordered=True)

    pr_lang = J.attach_language(prs, repos).select(F.col("id").alias("pr_id"), "language")
    worded = J.attach_comment_language(linked.withColumn("w", word_count("body")), pr_lang)
    words = G.group_means(worded, ["language"], "w", "m")
    direct_words = O.sort_by_measure(words.where(F.col("m").isNotNull()), "m", "language").select(
        "language", round_measure(F.col("m")).alias("avg_words"))
    assert_rows_match(rows(direct_words), rows(jobs.language_avg_comment_words(spark, root)), ordered=True)

    per_pr = G.reviewers_per_pr(prs, linked)
    want = jobs.pr_reviewer_counts(spark, root).select("pr_id", "num_reviewers")
    assert_rows_match(rows(per_pr), rows(want))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cohort_summary_by_tagging_after_joins(spark, scale):
    root = data_root(scale)
    details, prs, comments = load(spark, root, "pr_commit_details", "pull_request", "pr_comments")
    rows_ = J.attach_discussion(J.attach_pr_to_commits(details, prs), comments, comment_key="id")
    fields = ["message", "title", "body", "comment_body"]
    tagged = T.flag_any_category(T.flag_categories(rows_, fields), fields)
    tagged = T.flag_locations(tagged, ["title", "body", "comment_body", "message"],
                              names={"title": "sar_in_pr_title", "body": "sar_in_pr_body",
                                     "comment_body": "sar_in_pr_comment", "message": "sar_in_pr_commit"})
    tagged = tagged.withColumn("merge_time", elapsed_days(instant(tagged, "created_at"),
                                                          instant(tagged, "merged_at")))
    keys = ["agent", "is_sar"]
    flags = ["bug", "internal", "external", "functional", "smell",
             "sar_in_pr_title", "sar_in_pr_body", "sar_in_pr_comment", "sar_in_pr_commit"]
    merged = P.filter_merged(tagged)
    summary = J.combine_summaries(
        G.group_sizes(tagged, keys, "total_requests"),
        [G.merged_counts(tagged, keys), G.group_means(merged, keys, "merge_time", "average_merge_time"),
         G.flag_totals(tagged, keys, flags)], keys)
    direct = O.sort_by_keys(summary.withColumn(
        "merge_rate", ratio(F.col("total_merged"), F.col("total_requests"))), keys)
    want = jobs.sar_agent_summary(spark, root)
    assert_rows_match(rows(direct.select(*want.columns)), rows(want), ordered=True)


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", 3)], "id bigint, body string, n bigint")
    assert P.project_columns(df, ["id"], {"one": F.lit(1)}).columns == ["id", "one"]
    assert P.affix_columns(df, prefix="comment_", only=["id", "body"]).columns == ["comment_id", "comment_body", "n"]
    assert [r.n for r in P.fill_missing_counts(df, "n").orderBy("id").collect()] == [0, 3]
    assert [r.id for r in P.filter_reviewed(P.fill_missing_counts(df, "n"), "n").collect()] == [2]
