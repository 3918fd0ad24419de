"""Projections and filters: choosing, deriving, renaming and keeping rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prlens.functions.time import instant


def project_columns(df: DataFrame, keep: Iterable[str],
                    derived: Mapping[str, Column] | None = None) -> DataFrame:
    """Keep the named columns and add constant or computed ones."""
    extra = [expr.alias(name) for name, expr in (derived or {}).items()]
    return df.select(*keep, *extra)


def affix_columns(df: DataFrame, prefix: str = "", suffix: str = "",
                  only: Iterable[str] | None = None) -> DataFrame:
    """Rename columns (all, or those in ``only``) with a prefix and/or suffix.

    Used before a join so that columns both sides carry (``id``, ``body``)
    stay distinguishable.
    """
    chosen = set(df.columns if only is None else only)
    return df.withColumnsRenamed({c: f"{prefix}{c}{suffix}" for c in df.columns if c in chosen})


def filter_merged(df: DataFrame, column: str = "merged_at") -> DataFrame:
    """Rows whose merge instant is set and parses."""
    return df.where(instant(df, column).isNotNull())


def filter_reviewed(df: DataFrame, count_col: str) -> DataFrame:
    """Rows with a positive count."""
    return df.where(F.col(count_col) > 0)


def fill_missing_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Null counts (from outer joins) become integer 0."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in columns})
