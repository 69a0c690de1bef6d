"""Time helpers computed from epoch microseconds, so results are UTC whatever the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
UTC = dt.timezone.utc


def _floor_div(micros: Column, unit: int) -> Column:
    # Exact: the numerator is a multiple of unit and below 2**53 for any realistic time.
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("long")


def time_bucket(ts: Column | str, seconds: int = 300) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def truncate_hour(ts: Column | str) -> Column:
    """``date_trunc('hour', ts)`` in UTC."""
    return time_bucket(ts, 3600)


def utc_hour(ts: Column | str) -> Column:
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.pmod(_floor_div(micros, 3600 * MICROS_PER_SECOND), F.lit(24)).cast("int")


def utc_minute(ts: Column | str) -> Column:
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.pmod(_floor_div(micros, 60 * MICROS_PER_SECOND), F.lit(60)).cast("int")


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return _floor_div(micros, MICROS_PER_DAY).cast("int")


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(utc_day_number(ts))


def shift_seconds(ts: Column | str, seconds: int | Column) -> Column:
    """Add a whole number of seconds (may be negative) to a timestamp."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    delta = seconds * MICROS_PER_SECOND if isinstance(seconds, int) else seconds.cast("long") * MICROS_PER_SECOND
    return F.timestamp_micros(micros + delta)


def to_utc(value) -> dt.datetime:
    """Interpret a bound given as text, date or datetime as a UTC instant."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).strip().replace("T", " ")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def align_up(value, seconds: int = 300) -> dt.datetime:
    """The first multiple of ``seconds`` since the epoch at or after a UTC bound."""
    instant = to_utc(value)
    micros = int((instant - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))
    width = seconds * MICROS_PER_SECOND
    aligned = -((-micros) // width) * width
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=aligned)


def ts_lit(value) -> Column:
    """A timestamp literal for a UTC bound."""
    return F.lit(to_utc(value))


def day_before_window(as_of, start_hour: int = 10, end_hour: int = 11) -> tuple[dt.datetime, dt.datetime]:
    """``[as_of - 1 day + start_hour, as_of - 1 day + end_hour)`` for a UTC date ``as_of``."""
    day = to_utc(as_of).replace(hour=0, minute=0, second=0, microsecond=0) - dt.timedelta(days=1)
    return day + dt.timedelta(hours=start_hour), day + dt.timedelta(hours=end_hour)


def in_window(ts: Column | str, start, end) -> Column:
    """Half-open ``start <= ts < end``; bounds are literals or columns."""
    c = F.col(ts) if isinstance(ts, str) else ts
    lo = start if isinstance(start, Column) else ts_lit(start)
    hi = end if isinstance(end, Column) else ts_lit(end)
    return (c >= lo) & (c < hi)


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Render a timestamp as UTC text, ``yyyy-MM-dd HH:mm`` or ``yyyy-MM-dd HH:mm:ss``, whatever the session zone.

    Built from the UTC date and the time of day in epoch arithmetic, so the
    text never shifts with ``spark.sql.session.timeZone``.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    parts = [utc_date(col).cast("string"), F.lit(" "), F.lpad(utc_hour(col).cast("string"), 2, "0"), F.lit(":"),
             F.lpad(utc_minute(col).cast("string"), 2, "0")]
    if pattern == "yyyy-MM-dd HH:mm:ss":
        second = F.pmod(_floor_div(micros, MICROS_PER_SECOND), F.lit(60))
        parts += [F.lit(":"), F.lpad(second.cast("string"), 2, "0")]
    elif pattern != "yyyy-MM-dd HH:mm":
        raise ValueError(f"unsupported pattern {pattern!r}")
    return F.when(col.isNotNull(), F.concat(*parts))
