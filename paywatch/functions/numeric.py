"""Ratio and rounding helpers that agree across engines and partitionings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(num: Column, den: Column, places: int = 4) -> Column:
    """``num / den`` for integer counts, rounded half up to ``places`` decimals.

    Uses integer arithmetic, ``floor((2*10^p*num + den) / (2*den)) / 10^p``, so the
    result never depends on binary floating-point rounding of the quotient.
    Null when ``den`` is zero or null.
    """
    scale = 10 ** places
    exact = F.floor((num.cast("long") * (2 * scale) + den) / (den * 2)) / F.lit(float(scale))
    return F.when(den != 0, exact).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_where(predicate: Column) -> Column:
    """Rows where ``predicate`` is true; null counts as false."""
    return F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("long")
