"""Grouped measures shared by the analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_frequencies(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-null value, most frequent first."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc(column)))


def flag_counts(flags: Sequence[str], weight: Column | None = None) -> list[Column]:
    """One count per boolean column: rows (or summed weights) where it is true."""
    if weight is None:
        return [F.count_if(F.col(f)).alias(f) for f in flags]
    return [F.sum(F.when(F.col(f), weight).otherwise(F.lit(0))).cast("long").alias(f) for f in flags]


def distinct_count_with_null(column: str) -> Column:
    """Distinct values of a column where null counts as one value."""
    return F.count_distinct(F.struct(F.col(column)))


def row_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """SHA-256 of a row's values (nulls distinguished), for exact-repeat detection.

    Deduplicating on the key columns plus this fingerprint shuffles a few
    dozen bytes per row instead of whole rows with their diff and body text;
    two different rows collide with probability about 2^-128.
    """
    names = list(columns) if columns is not None else df.columns
    exact = {"timestamp": F.unix_micros, "timestamp_ntz": lambda c: c.cast("string")}  # JSON keeps milliseconds only
    values = [exact.get(df.schema[c].dataType.typeName(), lambda c: c)(F.col(c)).alias(c) for c in names]
    return F.sha2(F.to_json(F.struct(*values)), 256)


def _keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose group keys are all non-null (null keys form no group)."""
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df


def group_sizes(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per group, null bodies included; null keys dropped."""
    return _keyed(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def merged_counts(df: DataFrame, keys: Sequence[str], merged_col: str = "merged_at",
                  name: str = "total_merged") -> DataFrame:
    """Merged rows per group; groups without a merge are absent."""
    from prlens.operators.projections import filter_merged

    return group_sizes(filter_merged(df, merged_col), keys, name)


def group_means(df: DataFrame, keys: Sequence[str], column: str, name: str = "mean") -> DataFrame:
    """Mean of a column per group, skipping nulls; null keys dropped."""
    return _keyed(df, keys).groupBy(*keys).agg(F.avg(column).alias(name))


def flag_totals(df: DataFrame, keys: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """Per group, the number of rows where each boolean column is true."""
    return _keyed(df, keys).groupBy(*keys).agg(*flag_counts(flags))


def reviewers_per_pr(prs: DataFrame, comments: DataFrame, pr_key: str = "id") -> DataFrame:
    """``(pr_id, num_reviewers)``: distinct commenters per pull request, 0 when none.

    ``comments`` carry ``pr_id`` and ``user``; a null login counts as one
    value. The author is compared by numeric id against logins, which never
    match, so nobody is removed.
    """
    counted = (comments.where(F.col("pr_id").isNotNull())
               .groupBy("pr_id").agg(distinct_count_with_null("user").alias("num_reviewers")))
    pr = prs.select(F.col(pr_key).alias("pr_id"))
    return (pr.join(counted, "pr_id", "left")
            .select("pr_id", F.coalesce("num_reviewers", F.lit(0)).cast("long").alias("num_reviewers")))


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str], tiebreak: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, one column per probability.

    A quantile at probability ``p`` of a group's ``n`` non-null values,
    sorted, lies at 0-based position ``h = (n - 1) * p`` and is interpolated
    linearly between the values at ``floor(h)`` and ``ceil(h)``. Groups
    without a non-null value are absent.

    No group is gathered in one task: all values are numbered in one global
    order ``(keys, value, tiebreak)`` by range partitioning, each group's
    first number and size are aggregated, and only the two order statistics
    each quantile needs are fetched back by their (unique) number. ``tiebreak``
    names a column that keeps a group whose values are all equal from
    landing in a single range partition. ``df`` is read right away: checkpoint
    it first if the caller aggregates it as well, so it is computed once.
    """
    from prlens.operators.ranking import global_row_number

    extra = [tiebreak] if tiebreak else []
    values = df.where(F.col(value).isNotNull()).select(*keys, value, *extra)
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value).asc()] + \
        [F.col(c).asc_nulls_first() for c in extra]
    numbered = global_row_number(values, order, "_r")
    bounds = numbered.groupBy(*keys).agg(F.min("_r").alias("_s"), F.count(F.lit(1)).alias("_n"))
    wanted = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1).cast("double") * float(p)
        wanted.append(F.struct(F.lit(i).alias("_q"), F.lit("lo").alias("_end"),
                               (F.col("_s") + F.floor(h)).cast("long").alias("_r")))
        wanted.append(F.struct(F.lit(i).alias("_q"), F.lit("hi").alias("_end"),
                               (F.col("_s") + F.ceil(h)).cast("long").alias("_r")))
    targets = bounds.select(*keys, "_n", F.explode(F.array(*wanted)).alias("_t")).select(
        *keys, "_n", "_t._q", "_t._end", "_t._r")
    fetched = targets.join(numbered.select("_r", F.col(value).alias("_v")), "_r")
    picks = []
    for i in range(len(probs)):
        for end in ("lo", "hi"):
            picks.append(F.max(F.when((F.col("_q") == i) & (F.col("_end") == end), F.col("_v")))
                         .alias(f"_{end}{i}"))
    picked = fetched.groupBy(*keys).agg(F.max("_n").alias("_n"), *picks)
    out = []
    for i, (p, name) in enumerate(zip(probs, names)):
        h = (F.col("_n") - 1).cast("double") * float(p)
        lo, hi = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double")
        out.append((lo + (h - F.floor(h)) * (hi - lo)).alias(name))
    return picked.select(*keys, *out)
