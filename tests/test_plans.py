"""Physical-plan checks: what a query must not do at scale."""

import inspect

import pytest

from prlens import jobs
from prlens.operators.snapshot import latest_rows
from tests.conftest import data_root

# Queries run on a single-machine cluster here, but their plans are the plans
# a large cluster would run.
CHECKED = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "prlens.jobs" and not name.startswith(("_", "stream_", "report_suite", "write_"))
    and name != "merge_latest_snapshots")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_evaluation_or_pairwise_joins(spark, name):
    df = getattr(jobs, name)(spark, data_root("sf0.01"))
    df.write.format("noop").mode("overwrite").save()
    plan = plan_text(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_cohort_summary_joins_carry_no_text(spark):
    spark.catalog.clearCache()  # a summary published before would stand in for the plan
    df = jobs.sar_agent_summary(spark, data_root("sf0.01"))
    analyzed = df._jdf.queryExecution().optimizedPlan()
    joins = []

    def visit(node):
        if node.nodeName() == "Join":
            joins.append(node)
        children = node.children()
        for i in range(children.size()):
            visit(children.apply(i))

    visit(analyzed)
    assert joins
    for join in joins:
        names = [a.name() for a in _seq(join.output())]
        assert not {"title", "body", "message", "comment_body"} & set(names), names


def _seq(seq):
    return [seq.apply(i) for i in range(seq.size())]


def test_scans_read_only_needed_columns(spark):
    df = jobs.language_pr_counts(spark, data_root("sf0.01"))
    plan = plan_text(df)
    assert "body" not in plan and "title" not in plan


@pytest.fixture
def no_broadcast(spark):
    """Plan as on a large cluster: no broadcast joins, no runtime re-planning."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_thread_round_shuffles_only_replies(spark, no_broadcast):
    from pyspark.sql import functions as F

    from prlens.operators.threads import _compose

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.createDataFrame(
        [(i, i - 1 if i % 4 else i, 1 if i % 4 else 0, i % 4 == 0, False) for i in range(40)],
        "v long, to long, len long, done boolean, broken boolean")
    settled = rows.where(F.col("done")).repartition(parts, "v").checkpoint()
    moving = rows.where(~F.col("done")).repartition(parts, "v").checkpoint()
    plan = plan_text(_compose(moving, settled))
    # One exchange: the replies, by the comment they point at.
    assert plan.count("Exchange") == 1


def test_pagerank_round_leaves_edges_in_place(spark, no_broadcast):
    from pyspark.sql import functions as F

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = (spark.createDataFrame([(i, (i * 7) % 30, 0.5) for i in range(30)], "src long, dst long, w double")
             .repartition(parts, "src").checkpoint())
    state = (spark.createDataFrame([(i, 1 / 30) for i in range(30)], "v long, score double")
             .repartition(parts, "v").checkpoint())
    received = (edges.join(state.select(F.col("v").alias("src"), "score"), "src")
                .groupBy("dst").agg(F.sum(F.col("score") * F.col("w")).alias("_in")))
    plan = plan_text(state.join(received, state["v"] == received["dst"], "left"))
    # Only the per-target sums shuffle; edges and state stay in place.
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("name", ["sar_merge_days_by_language", "review_turnaround_by_language",
                                  "first_review_by_reviewer_type", "review_rounds_by_language",
                                  "language_comment_quantiles", "merge_days_by_size_band"])
def test_quantiles_and_counts_share_one_computed_input(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_root("sf0.01")))
    assert "Scan ExistingRDD" in plan and "FileScan" not in plan


def test_texts_of_single_snapshots_stay_in_place(spark, scratch):
    """Made-up crawl: ids 1 and null come twice, once as an exact copy."""
    rows = [(1, "2025-01-01T00:00:00Z", "old"), (1, "2025-01-02T00:00:00Z", "new"), (2, "2025-01-01T00:00:00Z", None),
            (None, None, "a"), (None, None, "a"), (3, "not a time", "b")]
    spark.createDataFrame(rows, "id long, updated_at string, body string").write.parquet(f"{scratch}/crawl")
    found = latest_rows(spark.read.parquet(f"{scratch}/crawl"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [rows[1], rows[2], rows[3], rows[5]]))
    plan = plan_text(found).split("Initial Plan")[0].splitlines()
    join = next(i for i, line in enumerate(plan) if "LeftAnti" in line)
    # The texts come straight from the scan to the join.
    assert "BroadcastHashJoin" in plan[join]
    assert "Exchange" not in "".join(plan[join + 1:next(i for i in range(join, len(plan)) if "FileScan" in plan[i])])
