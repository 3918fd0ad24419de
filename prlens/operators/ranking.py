"""Ordering, top-k and rank numbering.

``top_k`` numbers a cut of at most ``k`` rows in one ordered window.
``global_row_number`` numbers arbitrarily many rows without moving them to a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Descending on the measure (nulls last), ties broken by the key."""
    return df.orderBy(F.desc_nulls_last(measure), F.asc(key))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based rank column.

    ``limit`` after ``orderBy`` plans as a distributed take-ordered: each task
    keeps its own top ``k`` and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    window = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(window)).orderBy(rank_col)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order`` without gathering them in one task.

    Rows are range-partitioned on the order and sorted within each
    partition; the position inside the partition is read from the low bits
    of ``monotonically_increasing_id`` and fixed by a checkpoint. Each row is
    then shifted by the row counts of the partitions before it; only one
    count per partition meets in a single place, so no second shuffle of the
    rows is needed.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(
                  F.col("_pid").cast("long"), 33))
              .checkpoint())
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_pos") + F.col("_offset") + 1).cast("long"))
            .drop("_pid", "_pos", "_offset"))


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending order on the group keys (false before true for booleans)."""
    return df.orderBy(*[F.asc(k) for k in keys])
