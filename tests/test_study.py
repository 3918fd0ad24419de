"""The wide table, merge chances, waiting times and the merge model."""

import numpy as np
import pytest

from prlens import jobs
from prlens.plans import study
from tests.conftest import data_root
from tests.oracle import compare_with_sql, duck

CASES = [
    ("pr_study_table", study.PR_STUDY_TABLE_SQL),
    ("merge_chance_by_age", study.MERGE_CHANCE_BY_AGE_SQL),
    ("sar_time_comparison", study.SAR_TIME_COMPARISON_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    root = data_root(scale)
    compare_with_sql(getattr(jobs, name)(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_odds_are_the_minimum_over_single_cases(spark, scale):
    root = data_root(scale)
    got = {(r.factor, r.level): r for r in jobs.merge_odds_model(spark, root).collect()}
    cases = duck(root).execute(f"""
        SELECT language, agent, CASE WHEN lines = 0 THEN '0' WHEN lines < 10 THEN '1-9' WHEN lines < 100 THEN '10-99'
               WHEN lines < 1000 THEN '100-999' WHEN lines < 10000 THEN '1000-9999' ELSE '10000+' END, is_sar, merged
        FROM ({study.PR_STUDY_TABLE_SQL}) WHERE agent IS NOT NULL AND language IS NOT NULL""").fetchall()
    terms = [[("language", r[0]), ("agent", r[1]), ("size", r[2])] + [("sar", "true")] * r[3] for r in cases]
    y = np.array([r[4] for r in cases], float)
    assert set(got) == {t for row in terms for t in row}
    weighed = np.array([sum(np.log(got[t].odds_ratio) for t in row) for row in terms])
    low, high = -50.0, 50.0  # the intercept makes the expected merges equal the real ones
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if (1 / (1 + np.exp(-weighed - middle))).sum() < y.sum() else (low, middle)
    miss = y - 1 / (1 + np.exp(-weighed - low))
    for term, row in got.items():
        has = np.array([term in t for t in terms])
        assert (row.prs, row.merged) == (has.sum(), y[has].sum())
        assert np.log(row.odds_ratio) == pytest.approx(miss[has].sum(), abs=1e-7)


def test_no_merges_no_odds(spark):
    """Made-up pull requests, none of them merged."""
    prs = spark.createDataFrame([(1, "a", "u", 1, 5, "2024-01-01T00:00:00Z", None, "t", "b")],
                                "id long, agent string, user string, user_id long, repo_id long, created_at string, merged_at string, title string, body string")
    repos = spark.createDataFrame([(5, "Go")], "id long, language string")
    details = spark.createDataFrame([], "pr_id long, message string, sha string, filename string, additions long, deletions long")
    comments = spark.createDataFrame([], "id long, pr_id long, body string")
    assert study.merge_odds_model(prs, repos, details, comments).collect() == []
