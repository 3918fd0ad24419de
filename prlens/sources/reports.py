"""Writing results: fixed-width ranking reports and summary files.

A ranking report is a text file with a header line naming the key column,
then one line per row in ranking order: the key left-aligned, the value
right-aligned, as a fixed-width two-column table. Writes go through Spark's
commit protocol, so a report folder holds a complete file (with
``_SUCCESS``) or nothing a reader should trust; rerunning overwrites it
whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ranking_lines(ranking: DataFrame, key: str, value: str, decimals: int | None = 2) -> DataFrame:
    """``(line_no, line)`` of the fixed-width report of an ordered ranking.

    ``ranking`` is a published ranking: one row per key, bounded by the
    number of keys (languages), already in output order. Line 0 is the
    header. Integral values print as integers, others with ``decimals``.
    """
    is_integral = isinstance(ranking.schema[value].dataType,
                             (T.LongType, T.IntegerType, T.ShortType))
    text = (F.format_string("%d", F.col(value)) if is_integral or decimals is None
            else F.format_string(f"%.{decimals}f", F.col(value)))
    numbered = ranking.select(
        F.col(key).cast("string").alias("_k"),
        F.coalesce(text, F.lit("NaN")).alias("_v"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    whole = Window.partitionBy()
    sized = numbered.select(
        "_k", "_v", "_pos",
        F.greatest(F.max(F.length("_k")).over(whole), F.lit(len(key))).alias("_kw"),
        F.max(F.length("_v")).over(whole).alias("_vw"),
    )
    body = sized.select(
        F.row_number().over(Window.orderBy("_pos")).alias("line_no"),
        F.concat(F.rpad("_k", F.col("_kw") + 4, " "), F.lpad("_v", F.col("_vw"), " ")).alias("line"),
    )
    header = ranking.sparkSession.createDataFrame([(0, key)], "line_no int, line string")
    return header.unionByName(body.select(F.col("line_no").cast("int"), "line"))


def write_ranking(ranking: DataFrame, key: str, value: str, path: str,
                  decimals: int | None = 2) -> None:
    """Overwrite ``path`` with the fixed-width text report of a ranking."""
    (ranking_lines(ranking, key, value, decimals)
     .orderBy("line_no").coalesce(1).select("line")
     .write.mode("overwrite").text(path))


def write_summary(summary: DataFrame, path: str, fmt: str = "csv") -> None:
    """Overwrite ``path`` with a multi-column summary (CSV with header, or Parquet)."""
    writer = summary.coalesce(1).write.mode("overwrite") if fmt == "csv" else summary.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
