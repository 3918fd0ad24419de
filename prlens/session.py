"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: runtime re-planning (AQE) so joins switch to
# broadcast only when the measured side is small, skew-join splitting for hot
# pull requests and review bots, and UTC so calendar buckets are stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The analyses build wide projections (a test per phrase and field); not
    # recording the Python call site of every column call keeps building
    # their plans cheap. Errors still name the failing expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state (latest snapshot per pull request, per-review dedup
    # keys) grows with the data: keep it in RocksDB off the JVM heap, with
    # changelog checkpoints so each micro-batch uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "prlens",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` so one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut lineage there and streaming jobs keep their progress
    there. The setting must name storage every executor can reach; the library
    never falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/prlens/{purpose}/{uuid.uuid4().hex}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


class Rounds:
    """Storage for the states of an iteration: each is written before the next round reads it.

    This cuts the lineage, so a lost executor costs one round at most. Only the two newest
    states are kept.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.root = scratch_path(spark, purpose)
        self.kept: list[str] = []
        self.number = 0

    def keep(self, state: DataFrame) -> DataFrame:
        path = f"{self.root}/round={self.number:06d}"
        state.write.parquet(path)
        self.number += 1
        self.kept.append(path)
        if len(self.kept) > 2:
            delete_folder(state.sparkSession, self.kept.pop(0))
        return state.sparkSession.read.schema(state.schema).parquet(path)
