"""Bounded batches for functions that run in Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Texts, and bytes of them, that a Python worker receives at once.
BATCH_ROWS = 1000
BATCH_BYTES = "8m"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in small batches, whatever their length.

    Spark's default of 10,000 rows suits numbers; as many texts, with what is
    made from them, can take up an executor's memory. The setting holds for the
    session from now on.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
