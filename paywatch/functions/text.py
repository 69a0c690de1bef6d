"""Text formatting for evidence lines, prompts and reports, and tolerant comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed4(x: Column) -> Column:
    """Round half up and show exactly four decimals; ``NULL`` for null."""
    return F.coalesce(F.round(x, 4).cast("decimal(38,4)").cast("string"), F.lit("NULL"))


def null_label(x: Column) -> Column:
    return F.coalesce(x.cast("string"), F.lit("NULL"))


def slice_label(*cols: Column | str) -> Column:
    """Join dimension values with ' / ', writing null parts as ``NULL``."""
    parts = [null_label(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.concat_ws(" / ", *parts)


def reads(name: str, value: str) -> Column:
    """Whether a column holds ``value``, whatever its case and surrounding spaces; false for null."""
    return F.coalesce(F.lower(F.trim(F.col(name))) == value, F.lit(False))
