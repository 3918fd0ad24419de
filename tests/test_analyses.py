import pytest

from prlens import jobs
from prlens.plans import activity as A
from prlens.plans import churn as C
from prlens.plans import quality as Q
from prlens.plans import reviews as R
from prlens.plans import threads as T
from tests.conftest import data_root
from tests.oracle import compare_with_sql

CASES = [
    ("review_comment_prs", R.REVIEW_COMMENT_PRS_SQL, False),
    ("review_comment_language", R.REVIEW_COMMENT_LANGUAGE_SQL, False),
    ("pr_comment_counts", R.PR_COMMENT_COUNTS_SQL, False),
    ("comment_word_counts", R.COMMENT_WORD_COUNTS_SQL, False),
    ("first_review_latency_by_agent", R.FIRST_REVIEW_LATENCY_BY_AGENT_SQL, True),
    ("review_state_counts", R.REVIEW_STATE_COUNTS_SQL, True),
    ("self_review_rate_by_agent", R.SELF_REVIEW_RATE_BY_AGENT_SQL, True),
    ("top_reviewers", R.TOP_REVIEWERS_SQL, True),
    ("reviewer_load_by_week", R.REVIEWER_LOAD_BY_WEEK_SQL, False),
    ("review_turnaround_by_language", R.REVIEW_TURNAROUND_BY_LANGUAGE_SQL, True),
    ("language_comment_quantiles", R.LANGUAGE_COMMENT_QUANTILES_SQL, True),
    ("first_review_by_reviewer_type", R.FIRST_REVIEW_BY_REVIEWER_TYPE_SQL, True),
    ("review_rounds_by_language", R.REVIEW_ROUNDS_BY_LANGUAGE_SQL, True),
    ("merge_days_by_size_band", C.MERGE_DAYS_BY_SIZE_BAND_SQL, True),
    ("changes_requested_before_merge", R.CHANGES_REQUESTED_BEFORE_MERGE_SQL, True),
    ("approval_to_merge_hours", R.APPROVAL_TO_MERGE_HOURS_SQL, True),
    ("commented_file_extensions", R.COMMENTED_FILE_EXTENSIONS_SQL, True),
    ("comment_words_bot_vs_human", R.COMMENT_WORDS_BOT_VS_HUMAN_SQL, True),
    ("language_review_coverage", R.LANGUAGE_REVIEW_COVERAGE_SQL, False),
    ("bot_review_share_by_month", R.BOT_REVIEW_SHARE_BY_MONTH_SQL, False),
    ("bot_review_share_by_language", R.BOT_REVIEW_SHARE_BY_LANGUAGE_SQL, False),
    ("pr_language", A.PR_LANGUAGE_SQL, False),
    ("pr_merge_times", A.PR_MERGE_TIMES_SQL, False),
    ("agent_merge_stats", A.AGENT_MERGE_STATS_SQL, True),
    ("author_pr_summary", A.AUTHOR_PR_SUMMARY_SQL, False),
    ("monthly_pr_volume", A.MONTHLY_PR_VOLUME_SQL, True),
    ("weekly_merge_rate_by_agent", A.WEEKLY_MERGE_RATE_BY_AGENT_SQL, True),
    ("open_pr_backlog_daily", A.OPEN_PR_BACKLOG_DAILY_SQL, True),
    ("pr_discussion_activity", A.PR_DISCUSSION_ACTIVITY_SQL, False),
    ("agent_language_matrix", A.AGENT_LANGUAGE_MATRIX_SQL, False),
    ("agent_language_rollup", A.AGENT_LANGUAGE_ROLLUP_SQL, False),
    ("license_merge_rate", A.LICENSE_MERGE_RATE_SQL, False),
    ("stars_band_merge_rate", A.STARS_BAND_MERGE_RATE_SQL, False),
    ("language_merge_days", A.LANGUAGE_MERGE_DAYS_SQL, True),
    ("pr_churn", C.PR_CHURN_SQL, False),
    ("commit_detail_sizes", C.COMMIT_DETAIL_SIZES_SQL, False),
    ("churn_bucket_merge_rate", C.CHURN_BUCKET_MERGE_RATE_SQL, False),
    ("largest_prs", C.LARGEST_PRS_SQL, True),
    ("extension_mix_by_language", C.EXTENSION_MIX_BY_LANGUAGE_SQL, False),
    ("commit_message_words_by_agent", C.COMMIT_MESSAGE_WORDS_BY_AGENT_SQL, True),
    ("top_repositories_by_prs", C.TOP_REPOSITORIES_BY_PRS_SQL, True),
    ("duplicate_row_report", Q.DUPLICATE_ROW_REPORT_SQL, False),
    ("orphan_reference_report", Q.ORPHAN_REFERENCE_REPORT_SQL, False),
    ("pull_request_quarantine", Q.PULL_REQUEST_QUARANTINE_SQL, False),
    ("curated_consistency_check", Q.CURATED_CONSISTENCY_CHECK_SQL, False),
    ("pr_latest_snapshot", Q.PR_LATEST_SNAPSHOT_SQL, False),
    ("review_thread_depth", T.REVIEW_THREAD_DEPTH_SQL, False),
    ("review_thread_sizes_by_language", T.REVIEW_THREAD_SIZES_BY_LANGUAGE_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql, ordered):
    root = data_root(scale)
    compare_with_sql(getattr(jobs, name)(spark, root), root, sql, ordered)
