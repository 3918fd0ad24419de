"""Streams fed in two appends, stopped and resumed from their checkpoints.

Each table is copied in stored order into a folder that receives the first
half, then the second; the stream runs to the end of what is there, stops,
and resumes from its checkpoint. The final result must equal the batch
answer over the whole table: nothing lost, nothing counted twice.
"""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from prlens import jobs
from prlens.operators.snapshot import latest_snapshot
from prlens.sources.versioned import KeyedTable
from prlens.streaming import jobs as S
from tests.conftest import data_root
from tests.oracle import assert_rows_match

SOURCE = "sf0.01"


def stage(spark, name, dest_root, halves=2):
    """Yield once per append of the next slice of ``name`` (stored order)."""
    src = spark.read.parquet(f"{data_root(SOURCE)}/{name}.parquet").coalesce(1)
    numbered = src.withColumn("_pos", F.monotonically_increasing_id())
    total = numbered.count()
    bounds = [total * i // halves for i in range(halves + 1)]
    target = f"{dest_root}/{name}.parquet"
    for lo, hi in zip(bounds, bounds[1:]):
        part = numbered.where((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos")
        part.coalesce(2).write.mode("append").parquet(target)
        yield


def rows(df):
    return [tuple(r) for r in df.collect()]


PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@pytest.fixture(params=["default", "rocksdb"])
def state_store(spark, request):
    """Run a stateful stream with the in-memory or the RocksDB state store."""
    before = spark.conf.get(PROVIDER, None)
    if request.param == "rocksdb":
        spark.conf.set(PROVIDER, ROCKSDB)
    yield request.param
    if before is None:
        spark.conf.unset(PROVIDER)
    else:
        spark.conf.set(PROVIDER, before)


def test_tagging_appends_each_row_once(spark, scratch):
    base = os.path.join(scratch, "in")
    for _ in stage(spark, "pr_commit_details", base):
        stream = S.table_stream(spark, base, "pr_commit_details", max_files_per_trigger=1)
        S.stream_commit_detail_tagging(stream, f"{scratch}/out", f"{scratch}/ck")
    # A run with no new input changes nothing.
    S.stream_commit_detail_tagging(S.table_stream(spark, base, "pr_commit_details"),
                                   f"{scratch}/out", f"{scratch}/ck")
    details = spark.read.parquet(f"{data_root(SOURCE)}/pr_commit_details.parquet")
    assert_rows_match(rows(spark.read.parquet(f"{scratch}/out")), rows(S.tag_commit_details(details)))


def test_snapshot_upsert_matches_latest_snapshot(spark, scratch):
    base = os.path.join(scratch, "in")
    for _ in stage(spark, "all_pull_request", base, halves=3):
        S.stream_pr_snapshot_upsert(S.table_stream(spark, base, "all_pull_request"),
                                    f"{scratch}/table", f"{scratch}/ck")
    raw = spark.read.parquet(f"{data_root(SOURCE)}/all_pull_request.parquet")
    got = S.snapshot_table(raw, f"{scratch}/table").read()
    assert_rows_match(rows(got), rows(latest_snapshot(raw).select(*S.SNAPSHOT_COLUMNS)))


def test_first_review_with_late_rows(spark, scratch, state_store):
    base = os.path.join(scratch, "in")
    prs = spark.read.parquet(f"{data_root(SOURCE)}/pull_request.parquet")
    for _ in stage(spark, "pr_reviews", base):
        S.stream_first_review(S.table_stream(spark, base, "pr_reviews"), prs,
                              f"{scratch}/table", f"{scratch}/ck")
    got = S.first_review_result(S.first_review_table(spark, f"{scratch}/table").read())
    assert_rows_match(rows(got), rows(jobs.stream_first_review(spark, data_root(SOURCE))))


def test_comments_by_language_resumes(spark, scratch, state_store):
    base = os.path.join(scratch, "in")
    root = data_root(SOURCE)
    prs, repos = spark.read.parquet(f"{root}/pull_request.parquet"), spark.read.parquet(f"{root}/repository.parquet")
    reviews = spark.read.parquet(f"{root}/pr_reviews.parquet")
    for _ in stage(spark, "pr_review_comments", base):
        S.stream_review_comments_by_language(S.table_stream(spark, base, "pr_review_comments"),
                                             reviews, prs, repos, f"{scratch}/table", f"{scratch}/ck")
    got = S.commenters_by_language(S.commenter_table(spark, f"{scratch}/table").read())
    assert_rows_match(rows(got), rows(jobs.stream_review_comments_by_language(spark, root)))


def test_hours_are_emitted_once(spark, scratch, state_store):
    base, sink, checkpoint = (os.path.join(scratch, d) for d in ("in", "hours", "ck"))
    emitted = set()
    for _ in stage(spark, "pr_comments", base, halves=3):
        S.stream_hourly_comment_volume(S.table_stream(spark, base, "pr_comments"), sink, checkpoint)
        final = S.hourly_volume(spark, sink, checkpoint, ended=False).collect()
        # What was emitted before the stop stays as it was.
        assert emitted <= set(final)
        emitted = set(final)
        got = S.hourly_volume(spark, sink, checkpoint).collect()
        assert len({r.window_start for r in got}) == len(got) and emitted <= set(got)
        assert sum(r.comments for r in got) == spark.read.parquet(f"{base}/pr_comments.parquet").count()
    assert_rows_match(got, rows(jobs.stream_hourly_comment_volume(spark, data_root(SOURCE))))
    stored = spark.read.parquet(sink)
    assert stored.select("window_start", "user").distinct().count() == stored.count()
    newest = max(r.window_start for r in got)
    assert emitted and all(newest + timedelta(hours=1) - r.window_end >= timedelta(days=14) for r in emitted)
    still_open = {r.window_start for r in got} - {r.window_start for r in emitted}
    assert still_open and all(newest - hour <= timedelta(days=14) for hour in still_open)


def folders(path):
    return sorted(d for d in os.listdir(path) if d.startswith("v="))


def test_small_batch_on_a_large_table_writes_only_its_rows(spark, scratch):
    def numbers(start, stop, value):
        return spark.range(start, stop).select("id", F.lit(value).alias("value"))

    table = KeyedTable(spark, scratch, numbers(0, 1, "a").schema, ["id"])
    assert table.read().count() == 0
    table.change(numbers(0, 1000, "a"), 0)
    table.change(numbers(998, 1003, "b"), 1)
    assert [r.rows for r in table.versions()] == [1000, 5]
    current = {r.id: r.value for r in table.read().collect()}
    assert current == {i: "b" if i >= 998 else "a" for i in range(1003)}

    def fail(_):
        raise RuntimeError("lost")

    # A batch that broke off changes nothing; its replays count once.
    with pytest.raises(Exception, match="lost"):
        table.change(numbers(0, 9, "c").select(F.udf(fail, "long")("id").alias("id"), "value"), 2)
    assert {r.id: r.value for r in table.read().collect()} == current
    for _ in range(2):
        KeyedTable(spark, scratch, table.schema, ["id"]).change(numbers(0, 9, "c"), 2)
        assert {r.id: r.value for r in table.read().collect()} == current | dict.fromkeys(range(9), "c")

    # Changes that outgrow the table are merged into it, and the run drops what it wrote before.
    for version in range(3, 6):
        table.change(numbers(0, 1500, str(version)), version)
    assert {r.value for r in table.read().collect()} == {"5"} and table.read().count() == 1500
    assert [r.rows for r in table.parts()] == [1500]
    assert len(folders(scratch)) < 10


def test_streamed_summary_equals_batch_summary(spark, scratch, state_store):
    base = os.path.join(scratch, "in")
    root = data_root(SOURCE)
    prs, comments = spark.read.parquet(f"{root}/pull_request.parquet"), spark.read.parquet(f"{root}/pr_comments.parquet")
    for _ in stage(spark, "pr_commit_details", base):
        S.stream_sar_agent_summary(S.table_stream(spark, base, "pr_commit_details"), prs, comments,
                                   f"{scratch}/table", f"{scratch}/ck")
    batch = jobs.sar_agent_summary(spark, root)
    got = KeyedTable(spark, f"{scratch}/table", batch.schema).read()
    assert_rows_match(rows(got), rows(batch))


def test_versions_do_not_pile_up(spark, scratch):
    base = os.path.join(scratch, "in")
    raw = spark.read.parquet(f"{data_root(SOURCE)}/all_pull_request.parquet")
    raw.repartition(8).write.parquet(f"{base}/all_pull_request.parquet")
    S.stream_pr_snapshot_upsert(S.table_stream(spark, base, "all_pull_request", max_files_per_trigger=1),
                                f"{scratch}/table", f"{scratch}/ck")
    table = S.snapshot_table(raw, f"{scratch}/table")
    assert len(table.parts()) < 8 and len(folders(f"{scratch}/table")) < 12
    assert_rows_match(rows(table.read()), rows(latest_snapshot(raw).select(*S.SNAPSHOT_COLUMNS)))


def test_held_static_side_is_read_from_cache(spark, scratch):
    root = data_root(SOURCE)
    static = S.hold(spark.read.parquet(f"{root}/pull_request.parquet")
                    .select(F.col("id").alias("pr_id"), "agent"))
    stream = S.table_stream(spark, root, "pr_reviews").join(static, "pr_id")
    query = (stream.writeStream.foreachBatch(lambda batch, _: batch.count())
             .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    try:
        query.awaitTermination()
        plan = query._jsq.streamingQuery().lastExecution().executedPlan().toString()
        assert "InMemoryTableScan" in plan
    finally:
        static.unpersist()
