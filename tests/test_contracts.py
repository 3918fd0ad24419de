"""Invented rows with answers worked out by hand."""

from datetime import date, datetime, timezone

import pytest

from prlens.functions.time import instant
from prlens.operators.aggregates import row_fingerprint
from prlens.plans import activity, cohorts, reviews

PR = "id long, agent string, user string, user_id long, repo_id long, created_at string, merged_at string, updated_at timestamp, title string, body string"


@pytest.fixture
def los_angeles(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def pull_requests(spark, *rows):
    """Rows of (id, agent, repo_id)."""
    return spark.createDataFrame([(i, a, "u", 1, r, "2025-01-01T00:00:00Z", None, datetime(2025, 1, 2), "t", "b") for i, a, r in rows], PR)


def test_times_without_a_zone_are_utc(los_angeles):
    texts = los_angeles.createDataFrame([("2025-03-01T10:00:00",), ("2025-03-01 10:00:00Z",), ("2025-03-01T12:00:00+02:00",)], "t string")
    want = int(datetime(2025, 3, 1, 10, tzinfo=timezone.utc).timestamp())
    assert [r[0] for r in texts.select(instant(texts, "t").cast("long")).collect()] == [want] * 3
    wall = los_angeles.sql("SELECT timestamp_ntz'2025-03-01 10:00:00' AS t")
    assert wall.select(instant(wall, "t").cast("long")).first()[0] == want


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_rows_a_microsecond_apart_differ(spark, kind):
    rows = spark.sql(f"SELECT {kind}'2025-03-01 10:00:00.000001' AS t UNION ALL SELECT {kind}'2025-03-01 10:00:00.000002'")
    assert rows.select(row_fingerprint(rows)).distinct().count() == 2


def test_bot_share_counts_repeated_reviews_once(spark):
    prs = pull_requests(spark, (1, "a", 1), (2, None, 1), (3, "b", 1))
    at = lambda month, day: datetime(2025, month, day)
    rows = [(10, 1, "Bot", at(1, 31)), (10, 1, "Bot", at(1, 31)), (11, 1, "User", at(1, 1)), (12, 1, None, at(2, 1)), (13, 1, "bot", at(2, 2)),
            (14, 1, "Bot", None), (15, 2, "Bot", at(1, 1)), (16, 9, "Bot", at(1, 1)), (17, 3, "Bot", at(3, 1))]
    found = reviews.bot_review_share_by_month(prs, spark.createDataFrame(rows, "id long, pr_id long, user_type string, submitted_at timestamp"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", date(2025, 1, 1), 2, 1, 0.5), ("a", date(2025, 2, 1), 2, 0, 0.0), ("b", date(2025, 3, 1), 1, 1, 1.0)]


def test_matrix_fails_on_an_agent_without_a_column(spark):
    repos = spark.createDataFrame([(1, "Go"), (2, None)], "id long, language string")
    prs = pull_requests(spark, (1, "Kestrel", 1), (2, "marlin", 1), (3, "marlin", 1), (4, "marlin", 2), (5, None, 1))
    row = activity.agent_language_matrix(prs, repos).collect()
    assert [r.asDict() for r in row] == [{"language": "Go", "kestrel": 1, "marlin": 2, "brightpatch": 0, "otterly": 0, "sable": 0, "total": 3}]
    with pytest.raises(Exception, match="no column for agent newcomer"):
        activity.agent_language_matrix(prs.union(pull_requests(spark, (6, "newcomer", 1))), repos).collect()


def test_snapshot_counts_read_no_texts(spark, scratch):
    pull_requests(spark, (1, "a", 1)).write.parquet(f"{scratch}/prs")
    prs = spark.read.parquet(f"{scratch}/prs")
    repos = spark.createDataFrame([(1, 5)], "id long, stars long")
    for frame in (activity.monthly_pr_volume(prs), activity.approx_merge_days_quantiles(prs), activity.stars_band_merge_rate(prs, repos)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        schema = plan.split("ReadSchema: ")[1].splitlines()[0]
        assert "title" not in schema and "body" not in schema


def test_tagged_rows_join_details_once(spark):
    details = spark.createDataFrame([(1, "s1", "refactor"), (1, "s1", "refactor"), (2, "s2", None), (3, "s3", "x"), (None, "s4", "y")], "pr_id long, sha string, message string")
    comments = spark.createDataFrame([(1, 7, "hello"), (3, 1, "only a comment")], "id long, pr_id long, body string")
    found = cohorts.sar_tagged_rows(details, pull_requests(spark, (1, "a", 1), (2, "b", 1)), comments)
    assert sorted((r.sha, r.agent or "", r.comment_body or "") for r in found.collect()) == [
        ("s1", "a", "hello"), ("s1", "a", "hello"), ("s2", "b", ""), ("s3", "", "only a comment"), ("s4", "", "")]
