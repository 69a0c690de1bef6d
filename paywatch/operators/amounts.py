"""Changes in the spread of purchase amounts, as after a wrong price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.time import utc_date


def amount_shift(payments: DataFrame, lookback: int = 7, least: float = 0.05, strictness: float = 1.95) -> DataFrame:
    """Compare each day's purchase amounts with those of the ``lookback`` days before, per currency.

    ``payments`` are clean. Only successful ones with an amount and a currency
    count, and only days with some both on the day and before it have a row.
    ``shift`` is the largest gap between the two cumulative distributions
    (Kolmogorov-Smirnov), so it sees a change of shape with an equal mean. The
    day is flagged above ``least`` and above what two samples of that size
    differ by through chance, scaled by ``strictness``.

    Payments are first counted per day, currency and amount. What follows works
    on these counts: their number depends on the prices in use, not on traffic.
    """
    sold = payments.where((F.col("payment_status") == "success") & F.col("amount").isNotNull() & F.col("currency").isNotNull())
    counts = sold.groupBy(utc_date("event_ts").alias("sold_on"), "currency", "amount").agg(F.count("*").alias("sold"))

    # Each count is the day's own on its day, and an earlier one on the days after.
    spread = counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lookback))))
    amounts = spread.groupBy(F.date_add("sold_on", F.col("age")).alias("day"), "currency", "amount").agg(
        F.sum(F.when(F.col("age") == 0, F.col("sold")).otherwise(0)).alias("now"),
        F.sum(F.when(F.col("age") > 0, F.col("sold")).otherwise(0)).alias("before"))
    whole = Window.partitionBy("day", "currency")
    up_to = whole.orderBy("amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = amounts.select("day", "currency", "amount", F.sum("now").over(up_to).alias("now"), F.sum("before").over(up_to).alias("before"),
                            F.sum("now").over(whole).alias("n"), F.sum("before").over(whole).alias("m")).where("n > 0 and m > 0")

    def median(running: str, total: str):
        reached = lambda place: F.min(F.when(F.col(running) >= place, F.col("amount")))
        return (reached(F.floor((F.col(total) + 1) / 2)) + reached(F.floor(F.col(total) / 2) + 1)) / 2

    days = ranked.groupBy("day", "currency").agg(
        F.first("n").alias("purchases"), F.first("m").alias("earlier_purchases"),
        median("now", "n").alias("median_amount"), median("before", "m").alias("earlier_median"),
        F.max(F.abs(F.col("now") / F.col("n") - F.col("before") / F.col("m"))).alias("shift"))
    by_chance = F.sqrt(1 / F.col("purchases") + 1 / F.col("earlier_purchases"))
    return days.withColumn("is_shifted", F.col("shift") > F.greatest(F.lit(least), strictness * by_chance))
