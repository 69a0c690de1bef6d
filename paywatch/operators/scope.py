"""Bucket scopes: expand windows into the five-minute buckets they cover.

Joining facts to incidents or saved requests by a time range would plan as a
nested loop. Instead each window is expanded into its bucket starts (and, for
comparisons, the same buckets on earlier days), and facts are equi-joined on
the bucket. The scope is small (windows x buckets) and is broadcast only after
its row count is checked; above the limit the join falls back to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.functions.time import shift_seconds, time_bucket, utc_date
from paywatch.session import materialize

# Scopes up to this many rows are broadcast (about 50 bytes a row, so at most ~100 MB).
BROADCAST_MAX_ROWS = 2_000_000

CURRENT = "B"
EARLIER = "C"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows; otherwise leave it to a shuffle join.

    Counts ``df``, so pass a small, materialized (or cheaply recomputed) frame.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def _grid_sequence(first: F.Column, last: F.Column, width: int) -> F.Column:
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(int(width)))
    return F.when(first <= last, F.sequence(first, last, step)).otherwise(F.array().cast("array<timestamp>"))


def window_buckets(windows: DataFrame, key: str, width: int = 300, align: str = "start") -> DataFrame:
    """``key, bucket_5m`` for each window ``[window_start, window_end)``.

    ``align='start'`` gives buckets whose start lies in the window (for cube
    rows judged on their start); ``align='overlap'`` gives every bucket that
    overlaps it (for raw rows, which are then filtered on their exact time).
    """
    start, end = F.col("window_start"), F.col("window_end")
    last = time_bucket(F.timestamp_micros(F.unix_micros(end) - 1), width)
    if align == "start":
        floor_start = time_bucket(start, width)
        first = F.when(floor_start == start, start).otherwise(shift_seconds(floor_start, width))
    elif align == "overlap":
        first = time_bucket(start, width)
    else:
        raise ValueError(f"align must be 'start' or 'overlap', not {align!r}")
    return (windows.select(key, "window_start", "window_end",
                           F.explode(_grid_sequence(first, last, width)).alias("bucket_5m")))


def present_buckets(windows: DataFrame, key: str, facts: DataFrame, ts: str = "event_ts", width: int = 300,
                    align: str = "start") -> DataFrame:
    """Like :func:`window_buckets`, but only with buckets that hold rows of ``facts``.

    For windows of any length: they are cut to the dates of the facts, joined
    by date to the buckets that exist, and compared exactly there. The result
    is bounded by the buckets of the data, not by the length of a window.
    """
    buckets = materialize(facts.where(F.col(ts).isNotNull()).select(time_bucket(ts, width).alias("bucket_5m")).distinct()
                          .withColumn("day", utc_date("bucket_5m")), "present")
    days = buckets.agg(F.min("day"), F.max("day")).first()
    if days is None or days[0] is None:
        return windows.select(key, "window_start", "window_end", F.col("window_start").alias("bucket_5m")).where(F.lit(False))
    first = F.greatest(utc_date("window_start"), F.lit(days[0]))
    last = F.least(utc_date("window_end"), F.lit(days[1]))
    # A window's first bucket can begin the day before it.
    dated = windows.where(first <= F.date_add(last, 1)).select(
        key, "window_start", "window_end", F.explode(F.sequence(F.date_sub(first, 1), F.greatest(first, last))).alias("day"))
    begun = (F.col("bucket_5m") >= F.col("window_start") if align == "start"
             else shift_seconds("bucket_5m", int(width)) > F.col("window_start"))
    return (dated.join(buckets, "day").where(begun & (F.col("bucket_5m") < F.col("window_end")))
            .select(key, "window_start", "window_end", "bucket_5m"))


def comparison_scope(windows: DataFrame, key: str, days: int = 7, width: int = 300) -> DataFrame:
    """``key, bucket_5m, phase``: the window's buckets (phase B) and the same buckets 1..days days earlier (C).

    Earlier buckets are a set: a bucket reached by two shifts appears once.
    """
    current = window_buckets(windows, key, width).select(key, "bucket_5m", F.lit(CURRENT).alias("phase"))
    shifted = (current.select(key, "bucket_5m", F.explode(F.sequence(F.lit(1), F.lit(int(days)))).alias("k"))
               .select(key, shift_seconds("bucket_5m", F.col("k") * F.lit(-86_400)).alias("bucket_5m"))
               .distinct()
               .select(key, "bucket_5m", F.lit(EARLIER).alias("phase")))
    return current.unionByName(shifted)


def scope_stats(scope: DataFrame, width: int = 300):
    """Row count, earliest bucket start and latest bucket end of a scope, in one job.

    The bounds become a range filter at the scan; the count decides the broadcast.
    """
    row = scope.agg(F.count(F.lit(1)).alias("n"), F.min(F.unix_micros("bucket_5m")).alias("lo"),
                    F.max(F.unix_micros("bucket_5m")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return 0, None, None
    # As numbers: a time without zone would be read in the zone of the machine that plans the query.
    return row["n"], F.timestamp_micros(F.lit(row["lo"])), F.timestamp_micros(F.lit(row["hi"] + width * 1_000_000))


def broadcast_if_small(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast for a frame already known to hold ``rows`` rows."""
    return F.broadcast(df) if rows <= max_rows else df


def facts_in_scope(facts: DataFrame, scope: DataFrame, ts: str = "event_ts", width: int = 300,
                   exact: bool = True) -> DataFrame:
    """Join raw rows to a bucket scope on the bucket of ``ts``.

    The scope is broadcast after a size check and its time bounds are pushed
    to the scan as a range filter. With ``exact`` the rows are then kept only
    when ``window_start <= ts < window_end`` (the scope must carry both bounds).
    """
    rows, lo, hi = scope_stats(scope, width)
    if lo is None:
        narrowed = facts.where(F.lit(False))
    else:
        narrowed = facts.where((F.col(ts) >= lo) & (F.col(ts) < hi))
    joined = narrowed.withColumn("bucket_5m", time_bucket(ts, width)).join(broadcast_if_small(scope, rows), "bucket_5m")
    if exact:
        joined = joined.where((F.col(ts) >= F.col("window_start")) & (F.col(ts) < F.col("window_end")))
    return joined
