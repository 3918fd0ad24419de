"""Ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(part: Column, whole: Column, scale: float = 1.0) -> Column:
    """``part / whole * scale`` as a double; null when ``whole`` is 0 or null."""
    value = F.try_divide(part.cast("double"), whole.cast("double"))
    return value * F.lit(float(scale)) if scale != 1.0 else value


def round_measure(value: Column, places: int = 2) -> Column:
    """Scale, round half to even, scale back (the usual report rounding).

    ``rint(x * 100) / 100`` reproduces NumPy-style rounding of the scaled
    double; ``round`` and ``bround`` on the decimal value differ from it.
    """
    factor = float(10 ** places)
    return F.rint(value * F.lit(factor)) / F.lit(factor)
