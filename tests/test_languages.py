import pytest

from prlens import jobs
from prlens.plans import languages as L
from tests.conftest import data_root
from tests.oracle import compare_with_sql

CASES = [
    ("language_pr_counts", L.LANGUAGE_PR_COUNTS_SQL, True),
    ("language_pr_counts_full", L.LANGUAGE_PR_COUNTS_FULL_SQL, True),
    ("language_merge_rate", L.LANGUAGE_MERGE_RATE_SQL, True),
    ("language_avg_comments", L.LANGUAGE_AVG_COMMENTS_SQL, True),
    ("language_avg_comment_words", L.LANGUAGE_AVG_COMMENT_WORDS_SQL, True),
    ("language_avg_reviewers", L.LANGUAGE_AVG_REVIEWERS_SQL, True),
    ("language_avg_reviewers_excl_author", L.LANGUAGE_AVG_REVIEWERS_EXCL_AUTHOR_SQL, True),
    ("pr_reviewer_counts", L.PR_REVIEWER_COUNTS_SQL, False),
    ("review_depth_report", L.REVIEW_DEPTH_REPORT_SQL, False),
    ("language_curated_share", L.LANGUAGE_CURATED_SHARE_SQL, False),
    ("repository_language_frequencies", L.REPOSITORY_LANGUAGE_FREQUENCIES_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql, ordered):
    root = data_root(scale)
    compare_with_sql(getattr(jobs, name)(spark, root), root, sql, ordered)


def test_rankings_top5_follow_rankings(spark):
    root = data_root("sf0.01")
    top = jobs.language_rankings_top5(spark, root).collect()
    by_measure = {}
    for row in top:
        by_measure.setdefault(row.measure, []).append(row)
    assert set(by_measure) == {"pr_count", "merge_pct", "avg_comments", "avg_words", "avg_reviewers"}
    full = jobs.language_pr_counts(spark, root).collect()
    assert [(r.language, float(r.pr_count)) for r in full[:5]] == [
        (r.language, r.value) for r in sorted(by_measure["pr_count"], key=lambda r: r.rank)]
    for rows in by_measure.values():
        values = [r.value for r in sorted(rows, key=lambda r: r.rank)]
        assert values == sorted(values, reverse=True)
        assert len(rows) <= 5


def test_reviewer_laws(spark):
    root = data_root("sf0.01")
    for row in jobs.language_avg_reviewers(spark, root).collect():
        assert row.avg_reviewers >= 1
    for row in jobs.language_avg_comments(spark, root).collect():
        assert row.avg_comments >= 1
    for row in jobs.language_merge_rate(spark, root).collect():
        assert 0 <= row.merge_pct <= 100
