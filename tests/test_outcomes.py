"""Attempts at tasks, backlog, staying with an agent, review bots and ranking confidence."""

from datetime import date, datetime

import pytest

from prlens import jobs
from prlens.plans import languages, outcomes
from tests.conftest import data_root
from tests.oracle import compare_with_sql

CASES = [
    ("language_ranking_confidence", languages.LANGUAGE_RANKING_CONFIDENCE_SQL),
    ("pr_task_attempts", outcomes.PR_TASK_ATTEMPTS_SQL),
    ("merge_rate_by_repository_backlog", outcomes.MERGE_RATE_BY_REPOSITORY_BACKLOG_SQL),
    ("agent_repository_retention", outcomes.AGENT_REPOSITORY_RETENTION_SQL),
    ("review_bot_agreement", outcomes.REVIEW_BOT_AGREEMENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    root = data_root(scale)
    compare_with_sql(getattr(jobs, name)(spark, root), root, sql)


def crawl(spark, *rows):
    """Made-up pull requests: (id, repo_id, agent, title, created, merged), times as month-day of 2025."""
    def at(day):
        return day and f"2025-{day}T00:00:00Z"
    return spark.createDataFrame([(i, r, a, t, at(c), at(m), None, "2025-06-30T00:00:00Z") for i, r, a, t, c, m in rows],
                                 "id long, repo_id long, agent string, title string, created_at string, merged_at string, closed_at string, updated_at string")


def test_retries_form_a_task_until_one_is_merged(spark):
    prs = crawl(spark, (9, 1, "a", "Fix login page", "01-01", None), (2, 1, "b", "page  LOGIN fix", "01-02", "01-03"),
                (3, 1, "a", "fix the login page", "01-02", None), (4, 1, "a", "Fix login page", "01-05", None),
                (5, 2, "a", "Fix login page", "01-05", None), (6, 1, "a", " ", "01-06", None), (7, 1, "a", " ", "01-07", None),
                (8, 1, "a", "Fix login page", None, None), (1, 1, "a", "Fix login", "01-01", None))
    found = {r.pr_id: (r.task_id, r.attempt, r.attempts, r.task_merged) for r in outcomes.pr_task_attempts(prs).collect()}
    # 4 follows 3, which was never merged; 1 comes before 9 on the same day.
    assert found == {1: (1, 1, 6, True), 9: (1, 2, 6, True), 2: (1, 3, 6, True), 3: (1, 4, 6, True), 4: (1, 5, 6, True), 8: (1, 6, 6, True),
                     5: (5, 1, 1, False), 6: (6, 1, 1, False), 7: (7, 1, 1, False)}


def test_waiting_ends_with_the_merge(spark):
    prs = crawl(spark, (1, 1, "a", "", "01-01", "01-03"), (2, 1, "a", "", "01-03", "02-03"), (3, 1, "a", "", "01-04", "01-01"),
                (4, 1, None, "", "01-04", None), (5, 1, "a", "", "06-29", None))
    found = {r.band: (r.prs, r.merged, r.merge_rate, r.usual_rate) for r in outcomes.merge_rate_by_repository_backlog(prs).collect()}
    assert found == {"0": (2, 1, 0.5, 0.5), "1-9": (2, 1, 0.5, 0.5)}


def test_repositories_stay_or_switch(spark):
    prs = crawl(spark, (1, 1, "a", "", "01-31", None), (2, 1, "b", "", "03-01", None), (3, 2, "a", "", "01-01", None), (4, 2, "a", "", "03-05", None), (5, 2, "b", "", "03-06", None))
    found = sorted(tuple(r) for r in outcomes.agent_repository_retention(prs).collect())
    assert found == [("a", date(2025, 1, 1), 0, 2, 2, 0, 1.0), ("a", date(2025, 1, 1), 1, 2, 0, 0, 0.0),
                     ("a", date(2025, 1, 1), 2, 2, 1, 1, 0.5), ("b", date(2025, 3, 1), 0, 2, 2, 0, 1.0)]


def test_bots_are_held_against_people(spark):
    prs = crawl(spark, (1, 1, "a", "", "01-01", "01-02"), (2, 1, "a", "", "01-01", None), (3, 1, "a", "", "01-01", None)).selectExpr("*", "7L AS user_id")
    noon, later = datetime(2025, 1, 1, 12), datetime(2025, 1, 1, 13)
    reviews = spark.createDataFrame([
        (1, 50, "Bot", "CHANGES_REQUESTED", noon), (1, 50, "Bot", "APPROVED", later), (1, 60, "User", "APPROVED", noon),
        (2, 50, "Bot", "APPROVED", noon), (2, 50, "Bot", "CHANGES_REQUESTED", noon), (2, 60, "User", "APPROVED", noon), (2, 61, "User", "CHANGES_REQUESTED", noon),
        (3, 50, "Bot", "APPROVED", noon), (3, 7, "User", "APPROVED", noon), (3, 51, "Bot", "COMMENTED", noon)],
        "pr_id long, user_id long, user_type string, state string, submitted_at timestamp")
    assert [tuple(r) for r in outcomes.review_bot_agreement(prs, reviews).collect()] == [(50, 2, 1, 1, 0, 2, 1, 1, 1.0, 0.5)]
