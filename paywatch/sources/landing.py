"""Typed reads of the landing tables, and the clean / quarantine split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paywatch.schemas import LANDING_SCHEMAS


class SchemaMismatch(ValueError):
    """Input columns or types differ from the declared schema."""


def check_schema(df: DataFrame, declared: T.StructType, name: str = "input") -> DataFrame:
    """Fail unless ``df`` has exactly the declared column names and types; never coerce.

    Returns ``df`` with its columns in declared order.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in declared.fields}
    if have != want:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        wrong = sorted(c for c in set(want) & set(have) if want[c] != have[c])
        raise SchemaMismatch(
            f"{name}: schema differs from the declared one "
            f"(missing={missing}, unexpected={extra}, wrong types={wrong})")
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_landing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` and enforce its declared schema."""
    declared = LANDING_SCHEMAS[name]
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return check_schema(df, declared, name)


def quarantine_reason() -> F.Column:
    """Why a row cannot be loaded: a missing event time wins over a missing user."""
    return (F.when(F.col("event_ts").isNull(), F.lit("missing_event_ts"))
            .when(F.col("user_id").isNull(), F.lit("missing_user_id")))


def loadable() -> F.Column:
    return F.col("event_ts").isNotNull() & F.col("user_id").isNotNull()


def clean_rows(raw: DataFrame, key: str, columns=None) -> DataFrame:
    """Rows with event time and user, one per ``key``.

    Repeated deliveries are identical copies, so dropping repeated rows
    leaves one per key. The rows are cut to the key and ``columns`` (all
    columns when omitted) and made distinct: a hash aggregation whose
    map-side step already drops copies that share a task, which filters can
    pass and which reads only the named columns. (Deduplicating on the key
    alone plans a sort-based aggregate over every row.)
    """
    rows = raw.where(loadable())
    if columns is None:
        return rows.distinct()
    wanted = [key, *[c for c in dict.fromkeys(columns) if c != key]]
    return rows.select(*wanted).distinct()


def quarantine_rows(raw: DataFrame, key: str) -> DataFrame:
    """Rows that cannot be loaded, one per ``key``, with the reason."""
    return (raw.where(~loadable())
            .select(key, quarantine_reason().alias("reason"), "event_ts", "user_id", "received_ts")
            .distinct())


def clean_payments(raw: DataFrame, columns=None) -> DataFrame:
    return clean_rows(raw, "attempt_id", columns)


def clean_game_events(raw: DataFrame, columns=None) -> DataFrame:
    return clean_rows(raw, "event_id", columns)


def loadable_rows(raw: DataFrame) -> DataFrame:
    """Rows with event time and user, copies kept.

    Enough for distinct-user counts: copies repeat the same user and time, so
    they never change a distinct count, and the deduplication shuffle is saved.
    """
    return raw.where(loadable())
