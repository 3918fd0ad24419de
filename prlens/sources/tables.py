"""Reading the dataset's Parquet tables with column checks.

Every analysis reads named tables under one dataset root
(``<root>/<name>.parquet``). Before any work starts the columns an analysis
needs are checked: Spark resolves some missing names silently (``user``
becomes the current OS user), so a missing column must fail loudly instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_NAMES = (
    "pull_request",
    "repository",
    "all_pull_request",
    "all_repository",
    "pr_reviews",
    "pr_review_comments",
    "pr_commit_details",
    "pr_comments",
)

_PR_COLUMNS = ("id", "repo_id", "user_id", "user", "agent", "title", "body",
               "created_at", "merged_at")
_REPO_COLUMNS = ("id", "language")

# Columns the core analyses read, per table, in the order they are checked.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "pull_request": _PR_COLUMNS,
    "all_pull_request": _PR_COLUMNS,
    "repository": _REPO_COLUMNS,
    "all_repository": _REPO_COLUMNS,
    "pr_reviews": ("id", "pr_id", "submitted_at"),
    "pr_review_comments": ("pull_request_review_id", "user", "body"),
    "pr_commit_details": ("pr_id", "message"),
    "pr_comments": ("id", "pr_id", "body"),
}

_TEXT_COLUMNS = {"user", "agent", "title", "body", "message", "language"}
_INSTANT_COLUMNS = {"created_at", "merged_at", "submitted_at"}


class MissingColumnsError(ValueError):
    """Raised when input tables lack columns an analysis reads."""

    def __init__(self, missing: dict[str, list[str]]):
        self.missing = missing
        listing = "; ".join(f"{t}: {', '.join(cols)}" for t, cols in missing.items())
        super().__init__(f"missing required columns: {listing}")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def expected_type_ok(column: str, data_type: T.DataType) -> bool:
    """Whether a required column has a usable type.

    Identifiers are integers, text columns strings, instants either ISO text
    or timestamps.
    """
    if column in _INSTANT_COLUMNS:
        return isinstance(data_type, (T.StringType, T.TimestampType, T.TimestampNTZType))
    if column in _TEXT_COLUMNS:
        return isinstance(data_type, T.StringType)
    if column == "id" or column.endswith("_id"):
        return isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    return True


def missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    present = set(df.columns)
    return [c for c in columns if c not in present]


def check_columns(tables: dict[str, DataFrame], required: dict[str, Iterable[str]]) -> None:
    """Raise ``MissingColumnsError`` listing every absent column of every table."""
    missing = {}
    for name, columns in required.items():
        gaps = missing_columns(tables[name], columns)
        if gaps:
            missing[name] = gaps
    if missing:
        raise MissingColumnsError(missing)


def scan_table(spark: SparkSession, root: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and check that ``columns`` exist.

    The full schema is kept; Catalyst prunes unread columns at the scan.
    """
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        check_columns({name: df}, {name: list(columns)})
    return df


def read_tables(spark: SparkSession, root: str,
                needs: dict[str, Iterable[str]]) -> dict[str, DataFrame]:
    """Read several tables and check all their columns before returning.

    ``needs`` maps table name to the columns the caller reads; the check
    covers every table first so one error lists every gap.
    """
    tables = {name: spark.read.parquet(table_path(root, name)) for name in needs}
    check_columns(tables, needs)
    return tables
