import os

import pytest
from pyspark.sql import functions as F

from prlens import jobs
from prlens.plans import languages, quality
from prlens.sources.reports import write_ranking
from prlens.sources.tables import MissingColumnsError, read_tables
from tests.conftest import data_root


def test_ranking_report_round_trip(spark, scratch):
    root = data_root("sf0.01")
    ranking = jobs.language_merge_rate(spark, root)
    path = os.path.join(scratch, "merge_rate")
    write_ranking(ranking, "language", "merge_pct", path)
    lines = [r.value for r in spark.read.text(path).collect()]
    expected = ranking.collect()
    assert lines[0] == "language"
    assert len(lines) == len(expected) + 1
    width = max(len(r.language) for r in expected)
    for line, row in zip(lines[1:], expected):
        name, value = line[:width + 4].rstrip(), line[width + 4:].strip()
        assert name == row.language and float(value) == row.merge_pct
    assert len({len(line) for line in lines[1:]}) == 1
    # Rewriting replaces the report whole.
    write_ranking(ranking, "language", "merge_pct", path)
    assert [r.value for r in spark.read.text(path).collect()] == lines


def test_report_suite_writes_every_report(spark, scratch):
    out = jobs.report_suite_run(spark, data_root("sf0.01"), scratch).collect()
    assert len(out) == 7
    for row in out:
        assert os.path.exists(os.path.join(scratch, row.report, "_SUCCESS"))
    summary = spark.read.option("header", True).csv(os.path.join(scratch, "sar_agent_summary"))
    assert summary.count() == next(r.rows for r in out if r.report == "sar_agent_summary")


def test_missing_columns_fail_before_work(spark, scratch):
    root = data_root("sf0.01")
    prs = spark.read.parquet(f"{root}/pull_request.parquet").drop("user", "agent")
    prs.write.parquet(os.path.join(scratch, "pull_request.parquet"))
    with pytest.raises(MissingColumnsError) as err:
        read_tables(spark, scratch, {"pull_request": ("id", "user", "agent")})
    assert err.value.missing == {"pull_request": ["user", "agent"]}
    tables = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in quality.REQUIRED_COLUMNS}
    tables["pull_request"] = prs
    report = {(r.table_name, r.column_name): (r.present, r.type_ok)
              for r in quality.required_column_check(spark, tables).collect()}
    assert len(report) == 33
    assert report[("pull_request", "user")] == (False, False)
    assert report[("pull_request", "id")] == (True, True)


def test_quarantine_split_is_complete(spark, scratch):
    root = data_root("odd")
    prs = spark.read.parquet(f"{root}/pull_request.parquet")
    repos = spark.read.parquet(f"{root}/repository.parquet")
    quality.write_quarantine(prs, repos, f"{scratch}/clean", f"{scratch}/bad")
    clean = spark.read.parquet(f"{scratch}/clean")
    bad_ids = spark.read.parquet(f"{scratch}/bad").select("pr_id").distinct()
    assert clean.count() + bad_ids.count() == prs.count()
    assert clean.join(bad_ids, clean["id"] == bad_ids["pr_id"]).count() == 0


def test_approximate_commenters_within_bound(spark):
    root = data_root("sf0.1")
    approx = {r.language: r.approx_commenters
              for r in jobs.approx_distinct_reviewers_by_language(spark, root).collect()}
    exact = {r.language: r.commenters
             for r in jobs.stream_review_comments_by_language(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for language, n in exact.items():
        assert abs(approx[language] - n) <= max(1, 0.05 * n), language


def test_approximate_quantiles_within_rank_error(spark):
    root = data_root("sf0.01")
    got = jobs.approx_merge_days_quantiles(spark, root).collect()
    facts = (jobs.pr_latest_snapshot(spark, root)
             .select("agent", F.try_to_timestamp("created_at").alias("c"),
                     F.try_to_timestamp("merged_at").alias("m"))
             .where(F.col("agent").isNotNull() & F.col("m").isNotNull()))
    per_agent = {}
    for r in facts.collect():
        per_agent.setdefault(r.agent, []).append((r.m - r.c).total_seconds() / 86400)
    for row in got:
        values = sorted(per_agent[row.agent])
        assert row.merged == len(values)
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days)):
            ranks = [i for i, x in enumerate(values) if abs(x - v) < 1e-9]
            target = q * len(values)
            assert ranks and min(abs(i + 1 - target) for i in ranks) <= 0.01 * len(values) + 1


def test_single_ranking_and_review_depth_reports(spark, scratch):
    root = data_root("sf0.01")
    top = jobs.write_language_ranking(spark, root, "language_avg_reviewers", f"{scratch}/r").collect()
    full = jobs.language_avg_reviewers(spark, root).collect()
    assert top == full[:5]
    assert len(spark.read.text(f"{scratch}/r").collect()) == len(full) + 1
    comments, words = jobs.write_review_depth_reports(spark, root, scratch)
    assert comments.collect() == jobs.language_avg_comments(spark, root).collect()[:5]
    assert words.collect() == jobs.language_avg_comment_words(spark, root).collect()[:5]
    assert os.path.exists(f"{scratch}/language_avg_comment_words/_SUCCESS")


def test_cohort_summary_file_round_trip(spark, scratch):
    root = data_root("sf0.01")
    path = f"{scratch}/summary"
    expected = jobs.sar_agent_summary(spark, root)
    written = jobs.write_sar_agent_summary(spark, root, path)
    assert written.collect() == expected.collect()
    back = spark.read.schema(expected.schema).option("header", True).csv(path)
    assert back.columns == expected.columns
    assert sorted(back.collect()) == sorted(expected.collect())
    jobs.write_sar_agent_summary(spark, root, path, fmt="parquet")
    assert sorted(spark.read.parquet(path).collect()) == sorted(expected.collect())


def test_snapshot_merges_are_idempotent(spark, scratch):
    root = data_root("odd")
    target = f"{scratch}/latest"
    first = jobs.merge_latest_snapshots(spark, root, target)
    second = jobs.merge_latest_snapshots(spark, root, target)
    want = sorted(tuple(r) for r in jobs.pr_latest_snapshot(spark, root).collect())
    assert sorted(tuple(r) for r in first.collect()) == want
    assert sorted(tuple(r) for r in second.collect()) == want


def test_published_queries_leave_their_reports(spark, scratch):
    root = data_root("sf0.01")
    spark.conf.set("spark.prlens.output.root", scratch)
    try:
        for name in [*jobs.RANKING_VALUES][:6]:
            ranking = getattr(jobs, f"publish_{name}")(spark, root).collect()
            lines = [r.value for r in spark.read.text(f"{scratch}/{name}").collect()]
            assert len(lines) == len(ranking) + 1 and any(x.startswith(ranking[0].language) for x in lines)
        assert jobs.publish_review_depth_report(spark, root).count() > 0
        assert spark.read.text(f"{scratch}/review_depth_report/language_avg_comments").count() > 1
        summary = jobs.publish_sar_agent_summary(spark, root)
        assert spark.read.option("header", True).csv(f"{scratch}/sar_agent_summary").count() == summary.count()
        bad = jobs.publish_pull_request_quarantine(spark, root)
        assert sorted(bad.collect()) == sorted(jobs.pull_request_quarantine(spark, root).collect())
        total = spark.read.parquet(f"{root}/pull_request.parquet").count()
        assert spark.read.parquet(f"{scratch}/pull_request_quarantine/clean").count() == total - bad.select("pr_id").distinct().count()
        for _ in range(2):
            latest = jobs.publish_pr_latest_snapshot(spark, root)
        assert latest.count() == spark.read.parquet(f"{root}/all_pull_request.parquet").select("id").distinct().count()
    finally:
        spark.conf.unset("spark.prlens.output.root")
