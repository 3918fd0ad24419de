"""Hand-made tables with answers worked out by hand.

The rows are invented for the test; each pins one behaviour: null keys and
orphans vanish, repeated detail rows count twice, the author is not removed
by login/id comparison, a null commenter counts as one reviewer, phrases
match inside words and across case but not across a line break, and word
counts treat no-break space and tab as separators.
"""

import math

import pytest

from prlens.plans import cohorts, languages

REPOS = [(1, "Go"), (2, "Python"), (3, "Rust"), (4, None), (5, "Zig")]
PRS = [
    (101, 1, 1, "alpha", "Handle empty input", None, "2025-01-01T00:00:00Z", "2025-01-02T12:00:00Z", "ann"),
    (102, 1, 2, "alpha", "Add flag", "plain", "2025-01-01T00:00:00Z", "2025-01-01T06:00:00Z", "bob"),
    (103, 1, 1, "alpha", "Tidy", "REMOVE DUPLICATE CODE for better readability", "2025-01-03T00:00:00Z", None, "ann"),
    (104, 2, 3, "beta", "Bump version", "", "2025-01-04T00:00:00Z", "2025-01-07T00:00:00Z", "cy"),
    (105, 3, 2, "beta", "New modules", "get rid\nof", "2025-01-05T00:00:00Z", None, "bob"),
    (106, 4, 1, "beta", "Minor", "fixes", "2025-01-06T00:00:00Z", "2025-01-07T00:00:00Z", "ann"),
    (107, 9, 3, None, "Minor fixes", None, "2025-01-07T00:00:00Z", None, "cy"),
]
REVIEWS = [(11, 101, "2025-01-01T12:00:00Z"), (12, 101, "2025-01-02T00:00:00Z"),
           (13, 102, "2025-01-01T03:00:00Z"), (14, 104, "2025-01-06T00:00:00Z"),
           (15, 105, "2025-01-06T00:00:00Z"), (16, 106, "2025-01-06T06:00:00Z")]
REVIEW_COMMENTS = [(11, "bob", "looks good to me now"), (11, "ann", "  fixed  it "), (12, "bob", None),
                   (13, "cy", ""), (14, None, "a b\tc"), (14, "ann", "ok"), (99, "bob", "orphan"),
                   (16, "bob", "no language")]
DETAILS = [(101, "init"), (101, "init"), (102, "Decoupling io"), (102, "typo"), (103, None),
           (104, "bump"), (105, "add error handler"), (107, "x"), (999, "Get rid of it")]
COMMENTS = [(900, "more efficient now", 104), (103, "UI changes", 101)]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "repos": spark.createDataFrame(REPOS, "id bigint, language string"),
        "prs": spark.createDataFrame(PRS, "id bigint, repo_id bigint, user_id bigint, agent string, "
                                          "title string, body string, created_at string, "
                                          "merged_at string, user string"),
        "reviews": spark.createDataFrame(REVIEWS, "id bigint, pr_id bigint, submitted_at string"),
        "review_comments": spark.createDataFrame(
            REVIEW_COMMENTS, "pull_request_review_id bigint, user string, body string"),
        "details": spark.createDataFrame(DETAILS, "pr_id bigint, message string"),
        "comments": spark.createDataFrame(COMMENTS, "id bigint, body string, pr_id bigint"),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def close(actual, expected):
    assert len(actual) == len(expected), (actual, expected)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(y, float) and x is not None:
                assert math.isclose(x, y, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)


def test_language_rankings(tables):
    t = tables
    review_args = (t["prs"], t["repos"], t["reviews"], t["review_comments"])
    close(rows(languages.language_pr_counts(t["prs"], t["repos"])), [("Go", 3), ("Python", 1), ("Rust", 1)])
    close(rows(languages.language_merge_rate(t["prs"], t["repos"])),
          [("Python", 100.0), ("Go", 66.67), ("Rust", 0.0)])
    close(rows(languages.language_avg_comments(*review_args)), [("Go", 2.0), ("Python", 2.0)])
    close(rows(languages.language_avg_comment_words(*review_args)), [("Go", 2.33), ("Python", 2.0)])
    close(rows(languages.language_avg_reviewers(*review_args)), [("Python", 2.0), ("Go", 1.5)])
    close(rows(languages.language_avg_reviewers_excl_author(*review_args)), [("Go", 1.0), ("Python", 1.0)])


def test_commit_detail_cohorts(tables):
    t = tables
    got = rows(cohorts.sar_agent_summary(t["details"], t["prs"], t["comments"]))
    close(got, [
        ("alpha", False, 1, 1, 0.25, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1.0),
        ("alpha", True, 4, 3, 1.083333, 2, 1, 1, 1, 1, 2, 1, 1, 1, 0.75),
        ("beta", False, 1, 1, 3.0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1.0),
        ("beta", True, 1, None, None, 1, 0, 0, 1, 0, 1, 0, 0, 1, None),
    ])


def test_pull_request_cohorts(tables):
    t = tables
    close(rows(cohorts.sar_agent_summary_per_pr(t["prs"], t["details"], t["comments"])), [
        ("alpha", True, 3, 2, 0.875, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0.666667),
        ("beta", False, 1, 1, 1.0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1.0),
        ("beta", True, 2, 1, 3.0, 1, 0, 1, 1, 0, 1, 0, 1, 1, 0.5),
    ])
    close(rows(cohorts.sar_time_to_first_review(t["prs"], t["details"], t["comments"], t["reviews"])),
          [("alpha", True, 2, 0.3125), ("beta", False, 1, 0.25), ("beta", True, 2, 1.5)])


def test_rounding_is_half_even_on_the_scaled_double(spark):
    from pyspark.sql import functions as F

    from prlens.functions.numeric import round_measure

    df = spark.createDataFrame([(0.125,), (0.625,), (0.575,), (1.225,)], "x double")
    got = [r[0] for r in df.select(round_measure(F.col("x"))).collect()]
    assert got == [0.12, 0.62, 0.57, 1.23]
