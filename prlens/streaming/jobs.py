"""Structured Streaming jobs over tables that arrive as files.

Each job reads one table as a file stream, joins static lookup tables where
needed, and keeps its progress in a checkpoint folder so that a restart
neither loses nor repeats input. Sinks are either the Parquet file sink
(exactly-once appends) or a keyed table to which each micro-batch adds its
changes (see ``prlens.sources.versioned``).

``run`` processes everything available and stops (``availableNow``); pass a
``processingTime`` trigger to keep a job running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prlens.functions.lexicon import DEFAULT_LEXICON, Lexicon, category_flags
from prlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, instant
from prlens.operators.snapshot import latest_snapshot
from prlens.operators.tagging import any_of, combine_flags, tag_field
from prlens.sources.versioned import KeyedTable
from prlens.sources.tables import table_path


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of files) as a stream."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A one-alternative glob lets the file source take a single file or a folder.
    head, _, tail = path.rpartition("/")
    return reader.parquet(f"{head}/{{{tail}}}")


def run(writer, trigger: dict | None = None, held: Sequence[DataFrame] = ()) -> None:
    """Start a configured ``DataStreamWriter`` and wait until it stops.

    ``held`` are static sides of the stream's joins, persisted by the caller
    so each micro-batch reuses them instead of recomputing them; they are
    released when the query stops.
    """
    try:
        query = writer.trigger(**(trigger or {"availableNow": True})).start()
        query.awaitTermination()
    finally:
        for df in held:
            df.unpersist()


def hold(df: DataFrame) -> DataFrame:
    """Keep a static join side for the life of a stream (memory, spilling to disk).

    A lost executor's share is recomputed from the side's own short lineage.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# --- tagging commit details as they arrive ------------------------------------

def tag_commit_details(details: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """``sha, pr_id, filename``, one flag per category of the message, and ``any_flag``."""
    flags = category_flags(F.col("message"), lexicon)
    return details.select("sha", "pr_id", "filename",
                          *[flags[c].alias(c) for c in lexicon],
                          any_of([flags[c] for c in lexicon]).alias("any_flag"))


def stream_commit_detail_tagging(details: DataFrame, sink: str, checkpoint: str,
                                 trigger: dict | None = None) -> None:
    """Append tagged commit-detail rows to a Parquet folder, exactly once."""
    writer = (tag_commit_details(details).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    run(writer, trigger)


# --- latest pull-request snapshots ------------------------------------------------

SNAPSHOT_COLUMNS = ("id", "state", "updated_at", "closed_at", "merged_at", "agent", "repo_id")


def snapshot_table(crawl: DataFrame, path: str, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> KeyedTable:
    """The table of latest pull-request snapshots: per id the row with the greatest ``updated_at``."""
    return KeyedTable(crawl.sparkSession, path, crawl.select(*columns).schema, ["id"], "updated_at")


def stream_pr_snapshot_upsert(raw: DataFrame, table: str, checkpoint: str,
                              trigger: dict | None = None) -> None:
    """Keep ``table`` holding the latest row per pull request id.

    Each micro-batch adds its own latest rows; reading keeps per id the one
    with the greatest ``updated_at``. The choice does not depend on arrival
    order, and replaying a batch changes nothing.
    """
    target = snapshot_table(raw, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        target.change(latest_snapshot(batch.select(*SNAPSHOT_COLUMNS)), batch_id)

    writer = (raw.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    run(writer, trigger)


# --- first review per pull request ------------------------------------------------

FIRST_REVIEW_SCHEMA = T.StructType([
    T.StructField("pr_id", T.LongType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("first_review", T.TimestampType()),
    T.StructField("reviews", T.LongType()),
])


def first_review_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, FIRST_REVIEW_SCHEMA, ["pr_id"])


def stream_first_review(reviews: DataFrame, prs: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None) -> None:
    """Per curated pull request: earliest submission and distinct reviews seen.

    Reviews join the static pull requests, repeats of a review id are dropped
    (streaming deduplication state), and a streaming aggregate keeps the
    minimum submission per pull request, so a late row lowers it. Each
    micro-batch adds the rows it updated to the table.
    """
    pr = hold(prs.select(F.col("id").alias("pr_id"), instant(prs, "created_at").alias("created")))
    submitted = instant(reviews, "submitted_at")
    stream = (reviews.select("pr_id", "id", submitted.alias("submitted"))
              .join(pr, "pr_id")
              .dropDuplicates(["id"])
              .groupBy("pr_id", "created")
              .agg(F.min("submitted").alias("first_review"), F.count(F.lit(1)).alias("reviews")))

    writer = (stream.writeStream.foreachBatch(first_review_table(reviews.sparkSession, table).change)
              .option("checkpointLocation", checkpoint).outputMode("update"))
    run(writer, trigger, held=[pr])


def first_review_result(table_df: DataFrame) -> DataFrame:
    """The published first-review table in its reporting shape."""
    hours = (F.unix_micros("first_review") - F.unix_micros("created")) / float(MICROS_PER_HOUR)
    return (table_df.where(F.col("first_review").isNotNull())
            .select("pr_id", "first_review", "reviews", hours.alias("hours_to_first")))


# --- review comments per language ----------------------------------------------

COMMENTER_SCHEMA = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("comments", T.LongType()),
])


def commenter_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, COMMENTER_SCHEMA, ["language", "user"])


def stream_review_comments_by_language(comments: DataFrame, reviews: DataFrame, prs: DataFrame,
                                       repos: DataFrame, table: str, checkpoint: str,
                                       trigger: dict | None = None) -> None:
    """Keep comment counts per ``(language, commenter)`` current.

    Comments resolve to a language through static lookups; a streaming
    aggregate counts them per language and login, and each micro-batch adds
    the counts it changed. Per-language totals and distinct commenters
    are read from that table (``commenters_by_language``).
    """
    links = reviews.select(F.col("id").alias("review_id"), "pr_id").distinct()
    langs = (prs.select(F.col("id").alias("pr_id"), "repo_id")
             .join(repos.where(F.col("language").isNotNull())
                   .select(F.col("id").alias("repo_id"), "language"), "repo_id")
             .select("pr_id", "language"))
    lookup = hold(links.join(langs, "pr_id").select("review_id", "language"))
    stream = (comments.select(F.col("pull_request_review_id").alias("review_id"), "user")
              .join(lookup, "review_id")
              .groupBy("language", "user").agg(F.count(F.lit(1)).alias("comments")))

    writer = (stream.writeStream.foreachBatch(commenter_table(comments.sparkSession, table).change)
              .option("checkpointLocation", checkpoint).outputMode("update"))
    run(writer, trigger, held=[lookup])


def commenters_by_language(table_df: DataFrame) -> DataFrame:
    return table_df.groupBy("language").agg(F.sum("comments").cast("long").alias("comments"),
                                            F.count("user").alias("commenters"))


# --- hourly discussion volume with late rows ----------------------------------------

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("user", T.StringType()),
    T.StructField("comments", T.LongType()),
    T.StructField("bot_comments", T.LongType()),
])
LATENESS_HOURS = 14 * 24


def stream_hourly_comment_volume(comments: DataFrame, sink: str, checkpoint: str,
                                 lateness_hours: int = LATENESS_HOURS,
                                 trigger: dict | None = None) -> None:
    """Append discussion-comment counts per ``(hour, login)`` of event time to a Parquet folder.

    An hour is emitted once, with all its logins, when Spark's watermark says
    that its lateness allowance has passed. Until then its counts are in the
    stream's state, from which ``hourly_volume`` reads them.
    """
    posted = instant(comments, "created_at")
    counts = (comments.select(posted.alias("posted"), "user", "user_type")
              .withWatermark("posted", f"{lateness_hours} hours")
              .groupBy(F.window("posted", "1 hour").alias("hour"), "user")
              .agg(F.count(F.lit(1)).alias("comments"),
                   F.count_if(F.col("user_type") == "Bot").alias("bot_comments"))
              .select(F.col("hour.start").alias("window_start"), "user", "comments", "bot_comments"))
    writer = (counts.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    run(writer, trigger)


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Counts per ``(hour, login)`` that the stopped stream still holds, read from its state."""
    state = spark.read.format("statestore").load(checkpoint)
    # The state names counters after their function, so they are taken by position.
    held = F.col("value").cast("struct<comments:long,bot_comments:long>")
    return state.select(F.col("key.window.start").alias("window_start"), F.col("key.user").alias("user"),
                        held["comments"].alias("comments"), held["bot_comments"].alias("bot_comments"))


def hourly_volume(spark: SparkSession, sink: str, checkpoint: str, ended: bool = True) -> DataFrame:
    """Comments, bot comments and distinct commenters per hour.

    While the input goes on (``ended`` false), only emitted hours are given: those
    are final. At the end of input the hours that are still open follow. No hour is
    in both: what a broken-off batch emitted before its state was saved counts as emitted.
    """
    counts = spark.read.schema(HOURLY_SCHEMA).parquet(sink)
    if ended:
        counts = counts.unionByName(open_hours(spark, checkpoint).join(counts.select("window_start").distinct(), "window_start", "left_anti"))
    return (counts.groupBy("window_start")
            .agg(F.sum("comments").cast("long").alias("comments"),
                 F.sum("bot_comments").cast("long").alias("bot_comments"),
                 F.count("user").alias("commenters"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "comments", "bot_comments", "commenters"))


# --- cohort summary kept current ------------------------------------------------------

def stream_sar_agent_summary(details: DataFrame, prs: DataFrame, comments: DataFrame,
                             table: str, checkpoint: str, lexicon: Lexicon = DEFAULT_LEXICON,
                             trigger: dict | None = None) -> None:
    """The commit-detail cohort summary, rewritten after each micro-batch.

    Pull requests and discussion comments are static, tagged once and held
    for the life of the query; each arriving commit-detail row is tagged and
    joined to them, and a streaming aggregate keeps per ``(agent, is_sar)``
    totals (a handful of groups) that are published whole each batch.
    """
    from prlens.plans.cohorts import FIELDS, ROW_LOCATIONS, _tagged_prs, summary_columns
    from prlens.operators.aggregates import flag_counts
    from prlens.functions.numeric import ratio

    rows = tag_field(details, "message", "commit", ["pr_id"], lexicon)
    pr = hold(_tagged_prs(prs, lexicon).withColumnRenamed("pr_id", "_pr_id"))
    com = hold(tag_field(comments, "body", "comment", [F.col("id").alias("_comment_id")], lexicon))
    joined = (rows.join(pr, rows["pr_id"] == pr["_pr_id"], "left")
              .join(com, rows["pr_id"] == com["_comment_id"], "left")
              .where(F.col("agent").isNotNull()))
    flagged = joined.select("agent", "is_merged", "merge_micros",
                            *combine_flags(FIELDS, lexicon, ROW_LOCATIONS))
    timed = F.col("is_merged") & F.col("merge_micros").isNotNull()
    totals = flagged.groupBy("agent", "is_sar").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if("is_merged").alias("_merged"),
        F.sum(F.when(timed, F.col("merge_micros").cast("decimal(38,0)"))).alias("_micros"),
        F.count_if(timed).alias("_timed"),
        *flag_counts([*lexicon, *ROW_LOCATIONS.values()]),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        summary = (batch
                   .withColumn("total_merged", F.nullif(F.col("_merged"), F.lit(0)))
                   .withColumn("average_merge_time",
                               F.col("_micros").cast("double") / F.nullif(F.col("_timed"), F.lit(0))
                               / float(MICROS_PER_DAY))
                   .withColumn("merge_rate", ratio(F.col("total_merged"), F.col("total_requests")))
                   .select(*summary_columns(lexicon)))
        nonlocal target
        target = target or KeyedTable(summary.sparkSession, table, summary.schema)
        target.replace(summary, batch_id)

    target: KeyedTable | None = None

    writer = (totals.writeStream.foreachBatch(publish)
              .option("checkpointLocation", checkpoint).outputMode("complete"))
    run(writer, trigger, held=[pr, com])


__all__ = [
    "table_stream", "run", "hold", "tag_commit_details", "stream_commit_detail_tagging",
    "snapshot_table", "stream_pr_snapshot_upsert",
    "first_review_table", "stream_first_review", "first_review_result",
    "commenter_table", "stream_review_comments_by_language", "commenters_by_language",
    "stream_hourly_comment_volume", "open_hours", "hourly_volume", "stream_sar_agent_summary",
]


# --- reference SQL (DuckDB) ------------------------------------------------
# What each stream's published table holds once the whole input has arrived.

def _reference_sql():
    from prlens.plans import duckdb_sql as q
    from prlens.plans.cohorts import SAR_AGENT_SUMMARY_SQL
    from prlens.plans.reviews import COMMENTERS_BY_LANGUAGE_SQL

    tagging = f"""
SELECT sha, pr_id, filename,
       {", ".join(f"{q.has_phrase('message', ps)} AS {c}" for c, ps in DEFAULT_LEXICON.items())},
       {q.has_phrase('message', [p for ps in DEFAULT_LEXICON.values() for p in ps])} AS any_flag
FROM pr_commit_details
"""
    first_review = f"""
WITH r AS (SELECT DISTINCT id, pr_id, submitted_at FROM pr_reviews
           WHERE pr_id IN (SELECT id FROM pull_request)),
g AS (SELECT pr_id, min(submitted_at) AS first_review, count(DISTINCT id) AS reviews FROM r GROUP BY pr_id)
SELECT g.pr_id, g.first_review, g.reviews,
       {q.hours(q.instant('p.created_at'), 'g.first_review')} AS hours_to_first
FROM g JOIN pull_request p ON p.id = g.pr_id WHERE g.first_review IS NOT NULL
"""
    hourly = """
WITH h AS (SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS window_start, "user", user_type
           FROM pr_comments)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS comments,
       count(*) FILTER (WHERE user_type = 'Bot') AS bot_comments, count(DISTINCT "user") AS commenters
FROM h GROUP BY window_start
"""
    snapshot = f"""
SELECT id, state, updated_at, closed_at, merged_at, agent, repo_id FROM ({q.LATEST_SNAPSHOT})
"""
    return tagging, first_review, hourly, snapshot, COMMENTERS_BY_LANGUAGE_SQL, SAR_AGENT_SUMMARY_SQL


(STREAM_COMMIT_DETAIL_TAGGING_SQL, STREAM_FIRST_REVIEW_SQL, STREAM_HOURLY_COMMENT_VOLUME_SQL,
 STREAM_PR_SNAPSHOT_UPSERT_SQL, STREAM_REVIEW_COMMENTS_BY_LANGUAGE_SQL,
 STREAM_SAR_AGENT_SUMMARY_SQL) = _reference_sql()
