import pytest

from prlens import jobs
from prlens.plans import cohorts as C
from tests.conftest import data_root
from tests.oracle import compare_with_sql

CASES = [
    ("sar_tagged_rows", C.SAR_TAGGED_ROWS_SQL, False),
    ("sar_agent_summary", C.SAR_AGENT_SUMMARY_SQL, True),
    ("sar_agent_summary_per_pr", C.SAR_AGENT_SUMMARY_PER_PR_SQL, True),
    ("sar_time_to_first_review", C.SAR_TIME_TO_FIRST_REVIEW_SQL, True),
    ("pr_sar_flags", C.PR_SAR_FLAGS_SQL, False),
    ("sar_share_by_language", C.SAR_SHARE_BY_LANGUAGE_SQL, False),
    ("sar_merge_days_by_language", C.SAR_MERGE_DAYS_BY_LANGUAGE_SQL, True),
    ("sar_category_cooccurrence", C.SAR_CATEGORY_COOCCURRENCE_SQL, True),
    ("sar_category_monthly_trend", C.SAR_CATEGORY_MONTHLY_TREND_SQL, True),
    ("sar_monthly_trend", C.SAR_MONTHLY_TREND_SQL, True),
    ("sar_cohort_review_depth", C.SAR_COHORT_REVIEW_DEPTH_SQL, True),
    ("sar_custom_lexicon_summary", C.SAR_CUSTOM_LEXICON_SUMMARY_SQL, True),
    ("sar_phrase_frequencies", C.SAR_PHRASE_FREQUENCIES_SQL, False),
    ("commit_message_categories", C.COMMIT_MESSAGE_CATEGORIES_SQL, False),
    ("comment_join_key_comparison", C.COMMENT_JOIN_KEY_COMPARISON_SQL, False),
    ("sar_phrase_by_agent", C.SAR_PHRASE_BY_AGENT_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql, ordered):
    root = data_root(scale)
    compare_with_sql(getattr(jobs, name)(spark, root), root, sql, ordered)


def test_summary_laws(spark):
    rows = jobs.sar_agent_summary(spark, data_root("sf0.01")).collect()
    for r in rows:
        assert r.total_merged is None or r.total_merged <= r.total_requests
        flags = [r.bug, r.internal, r.external, r.functional, r.smell,
                 r.sar_in_pr_title, r.sar_in_pr_body, r.sar_in_pr_comment, r.sar_in_pr_commit]
        assert all(f <= r.total_requests for f in flags)
        if not r.is_sar:
            assert all(f == 0 for f in flags)


def test_flag_laws(spark):
    for r in jobs.pr_sar_flags(spark, data_root("odd")).collect():
        cats = r.bug or r.internal or r.external or r.functional or r.smell
        locs = r.in_title or r.in_body or r.in_comment or r.in_commit
        assert r.is_sar == cats == locs


def test_category_cooccurrence_on_hand_built_rows(spark):
    # Made-up pull requests, commit messages and comments for this test.
    prs = spark.createDataFrame(
        [(1, "a", "u1", 11, 100, "Speed up the parser", None, "2025-01-01T00:00:00Z", None),
         (2, "a", "u1", 11, 100, "Tidy", "removed dead CODE", "2025-01-01T00:00:00Z", None),
         (3, "a", "u2", 12, 100, "Other", "dead\ncode", "2025-01-01T00:00:00Z", None),
         (4, "b", "u3", 13, 100, "Nothing here", "", "2025-01-01T00:00:00Z", None),
         (5, None, "u4", 14, 100, "speed up dead code", None, "2025-01-01T00:00:00Z", None)],
        "id long, agent string, user string, user_id long, repo_id long, title string, "
        "body string, created_at string, merged_at string")
    details = spark.createDataFrame([(2, "speed up loop"), (3, None), (9, "dead code")],
                                    "pr_id long, message string")
    comments = spark.createDataFrame([(3, "SPEED UP please")], "pr_id long, body string")
    lexicon = {"speed": ["speed up"], "cleanup": ["dead code"]}
    rows = [tuple(r) for r in C.sar_category_cooccurrence(prs, details, comments, lexicon).collect()]
    # PR 1: speed; PR 2: both; PR 3: speed only (the body's break is a near miss).
    assert rows == [("a", "cleanup", "speed", 1, 3, 1, 1 / 3),
                    ("b", "cleanup", "speed", 0, 0, 0, None)]
