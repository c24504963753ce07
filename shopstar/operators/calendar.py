"""Date and time spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def earliest(df: DataFrame, col: str, name: str = "earliest") -> DataFrame:
    """A one-row frame holding the minimum non-null value of ``col`` (null if there is none)."""
    return df.agg(F.min(col).alias(name))


def date_spine(bounds: DataFrame, start: Column, end: Column, name: str = "date_id") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, for each row of ``bounds``.

    A start later than the end gives no rows (``sequence`` would count backwards).
    """
    days = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))
    return bounds.select(F.explode(days).alias(name))


def time_spine(spark: SparkSession, start: dt.datetime, end: dt.datetime, step_seconds: int = 1) -> DataFrame:
    """One row per step from ``start`` (inclusive) to ``end`` (exclusive), with hour, minute and second.

    The rows come from ``spark.range``, so they are generated on executors in parallel.
    """
    first = int((start - dt.datetime(1970, 1, 1)).total_seconds())
    last = int((end - dt.datetime(1970, 1, 1)).total_seconds())
    seconds = spark.range(first, last, step_seconds).select(F.col("id").alias("epoch"))
    ts = F.timestamp_seconds("epoch").cast("timestamp_ntz")
    day_seconds = F.col("epoch") % 86400
    return seconds.select(
        ts.alias("time_id"),
        (day_seconds / 3600).cast("int").alias("hour"),
        ((day_seconds % 3600) / 60).cast("int").alias("minute"),
        (day_seconds % 60).cast("int").alias("second"),
    )
