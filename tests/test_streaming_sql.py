import pytest

from prlens import jobs
from prlens.plans import languages as L
from prlens.plans import suite
from prlens.streaming import jobs as S
from tests.conftest import data_root
from tests.oracle import compare_with_sql

CASES = [
    ("stream_commit_detail_tagging", S.STREAM_COMMIT_DETAIL_TAGGING_SQL),
    ("stream_first_review", S.STREAM_FIRST_REVIEW_SQL),
    ("stream_hourly_comment_volume", S.STREAM_HOURLY_COMMENT_VOLUME_SQL),
    ("stream_pr_snapshot_upsert", S.STREAM_PR_SNAPSHOT_UPSERT_SQL),
    ("stream_review_comments_by_language", S.STREAM_REVIEW_COMMENTS_BY_LANGUAGE_SQL),
    ("stream_sar_agent_summary", S.STREAM_SAR_AGENT_SUMMARY_SQL),
    ("language_rankings_top5", L.LANGUAGE_RANKINGS_TOP5_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_results_match_reference_sql(spark, scale, name, sql):
    root = data_root(scale)
    compare_with_sql(getattr(jobs, name)(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_suite(spark, scale, scratch):
    root = data_root(scale)
    compare_with_sql(jobs.report_suite_run(spark, root, scratch), root, suite.REPORT_SUITE_RUN_SQL)
