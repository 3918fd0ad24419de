"""Latest snapshot per key from a crawl holding several versions of a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.functions.time import instant


def latest_snapshot(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the stored row with the greatest ``version`` instant.

    Implemented as a hash aggregate taking the maximum of a struct led by the
    parsed version, so each key's candidates are reduced map-side before the
    shuffle. Exact repeats collapse; among different rows tied on the version
    the rest of the struct breaks the tie, so the choice is deterministic.
    Columns keep their stored values, names and order.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(instant(df, version).alias("_v"), *[F.col(c) for c in others])
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c)
                         for c in df.columns])


def latest_rows(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """``latest_snapshot`` for tables with long texts and few repeated keys.

    Only rows whose key occurs again are packed, sorted and compared. The
    others pass as they are read, and don't move at all while the list of
    repeated keys is small enough for Spark to send it to every task.
    """
    again = df.groupBy(F.col(key).alias("_again")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_again")
    repeated = df[key].eqNullSafe(again["_again"])
    return df.join(again, repeated, "left_anti").unionByName(latest_snapshot(df.join(again, repeated, "left_semi"), key, version))
