"""Instant parsing, durations and UTC calendar buckets.

Pull-request instants are stored as ISO-8601 text ending in ``Z``; review and
comment instants are timestamps. Calendar buckets are computed from epoch
microseconds so they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ZONE = r"(Z|[+-]\d{2}:?\d{2})$"

# An ISO-8601 date-time with seconds, optional fraction and optional offset.
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; null, empty or malformed text gives null.

    Text without an offset is UTC, whatever the session's time zone is.
    """
    zoned = F.when(text.rlike(_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(zoned))


def instant(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as a zoned timestamp, whatever it is stored as."""
    data_type = df.schema[name].dataType
    column = df[name]
    if isinstance(data_type, T.StringType):
        return parse_instant(column)
    if isinstance(data_type, T.TimestampNTZType):
        # Wall-clock values are taken to be UTC.
        return F.from_utc_timestamp(column.cast("timestamp"), F.current_timezone())
    return column


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def elapsed_days(start: Column, end: Column) -> Column:
    """Signed fractional days from ``start`` to ``end``; null if either is null."""
    return (epoch_micros(end) - epoch_micros(start)) / float(MICROS_PER_DAY)


def elapsed_hours(start: Column, end: Column) -> Column:
    """Signed fractional hours from ``start`` to ``end``."""
    return (epoch_micros(end) - epoch_micros(start)) / float(MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_week(ts: Column) -> Column:
    """Monday of the UTC week holding an instant."""
    return F.trunc(utc_date(ts), "week")


def mean_days(micros: Column) -> Column:
    """Mean of integer microsecond durations, in days, summed exactly.

    Summing as DECIMAL(38,0) makes the result independent of partitioning
    and summation order.
    """
    total = F.sum(micros.cast("decimal(38,0)"))
    return (total.cast("double") / F.count(micros)) / float(MICROS_PER_DAY)
