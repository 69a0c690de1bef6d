"""What players do after a failed payment: chains of retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.time import time_bucket
from paywatch.operators.kpi import is_success

#: Payments of one player are ordered within spans of this many seconds first.
SPAN = 3600


def retry_chains(payments: DataFrame, gap_seconds: int = 900, span: int = SPAN) -> DataFrame:
    """Return one row for each chain of retries in clean ``payments``.

    A chain starts with a failed payment and takes in the player's next ones
    while each comes at most ``gap_seconds`` after the one before it, up to the
    first success. ``outcome`` is ``recovered`` if there is one, else
    ``given_up``. A failure without a retry is a chain of one.

    A player's payments fall into runs that end with a success or a long gap,
    and a chain is the part of a run from its first failure on. Runs are first
    cut within hours, so one account with a large share of all payments spreads
    over many tasks. Only an hour's first and last run can go on in another
    hour; these few are then joined in order.
    """
    hour = time_bucket("event_ts", span)
    place = F.struct("event_ts", "attempt_id")
    rows = payments.select("user_id", hour.alias("span"), place.alias("place"), "provider", "error_code", is_success().alias("paid"),
                           (F.col("payment_status") == "fail").alias("failed"))
    gap = lambda later, earlier: F.unix_micros(later) - F.unix_micros(earlier) > gap_seconds * 1_000_000

    in_span = Window.partitionBy("user_id", "span").orderBy("place")
    before = F.lag(F.struct("place", "paid")).over(in_span)
    breaks = before.isNull() | F.coalesce(before["paid"], F.lit(False)) | gap(F.col("place.event_ts"), before["place"]["event_ts"])
    runs = rows.withColumn("run", F.sum(breaks.cast("int")).over(in_span))
    # What comes before a run's first failure belongs to no chain, but may go on a chain of the hour before.
    since_failure = F.max(F.coalesce("failed", F.lit(False))).over(
        Window.partitionBy("user_id", "span", "run").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = runs.withColumn("chained", since_failure).groupBy("user_id", "span", "run").agg(
        F.min("place").alias("begins"), F.max("place").alias("ends"),
        F.max_by("paid", "place").alias("paid"), F.max_by("provider", "place").alias("last_provider"),
        F.min(F.when(F.col("chained"), F.struct("place", "error_code"))).alias("first"),
        F.count("*").alias("n_all"), F.count_if("chained").alias("n"),
        F.collect_set("provider").alias("all_providers"), F.collect_set(F.when(F.col("chained"), F.col("provider"))).alias("providers"))
    of_span = Window.partitionBy("user_id", "span")
    runs = runs.withColumn("edge", (F.col("run") == 1) | (F.col("run") == F.max("run").over(of_span)))

    of_user = Window.partitionBy("user_id").orderBy("begins")
    last = F.lag(F.struct("ends", "paid", "span")).over(of_user)
    new = (last.isNull() | F.coalesce(last["paid"], F.lit(False)) | (last["span"] == F.col("span"))
           | gap(F.col("begins.event_ts"), last["ends"]["event_ts"]))
    edges = runs.where("edge").withColumn("chain", F.sum(new.cast("int")).over(of_user))
    # Once a run of the chain has failed, all of what follows counts.
    failed_before = F.coalesce(F.max(F.col("first").isNotNull()).over(
        Window.partitionBy("user_id", "chain").orderBy("begins").rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    edges = edges.withColumn("late", failed_before).groupBy("user_id", "chain").agg(
        F.max("ends").alias("ends"), F.max_by("paid", "begins").alias("paid"), F.max_by("last_provider", "begins").alias("last_provider"),
        F.min("first").alias("first"), F.sum(F.when(F.col("late"), F.col("n_all")).otherwise(F.col("n"))).alias("n"),
        F.array_distinct(F.flatten(F.collect_list(F.when(F.col("late"), F.col("all_providers")).otherwise(F.col("providers"))))).alias("providers"))
    columns = ("user_id", "first", "ends", "paid", "last_provider", "n", "providers")
    chains = runs.where("not edge").select(*columns).unionByName(edges.select(*columns)).where("first is not null")
    paid = F.coalesce("paid", F.lit(False))
    return chains.select(
        F.col("first.place.attempt_id").alias("first_attempt_id"), "user_id", F.col("first.place.event_ts").alias("started"),
        F.col("ends.event_ts").alias("ended"), F.col("n").alias("attempts"), F.size("providers").cast("long").alias("providers"),
        "first.error_code", F.when(paid, "recovered").otherwise("given_up").alias("outcome"), F.when(paid, F.col("last_provider")).alias("paid_provider"))
