"""Streams whose result must not depend on how their input arrives."""

import random

from pyspark.sql import functions as F

from shopstar.plans import jobs
from shopstar.sinks.keyed import KeyedTable
from tests.conftest import rows


def tracked(spark, folder):
    """One row per order, from the batch cleaners."""
    orders = jobs.clean_order_headers(spark, folder).groupBy("order_id").agg(
        F.min("transaction_date").alias("order_date"), F.min("estimated_arrival_in_days").alias("promised_days"))
    merchants = jobs.clean_assignments(spark, folder).groupBy("order_id").agg(F.count_distinct("merchant_id").alias("merchants"))
    delays = jobs.clean_delays(spark, folder).groupBy("order_id").agg(F.max("delay_in_days").alias("delay_days"))
    return orders.join(merchants, "order_id", "full").join(delays, "order_id", "full").where("order_id IS NOT NULL").select(
        "order_id", "order_date", "promised_days", F.coalesce("merchants", F.lit(0)).alias("merchants"), "delay_days",
        F.expr("delay_days > promised_days").alias("is_late"))


def test_a_stopped_merge_is_repeated_without_loss(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), "k", lambda grouped: grouped.agg(F.max("v").alias("v")), buckets=3)
    table.merge(spark.createDataFrame([(k, 1) for k in range(9)], "k int, v int"))
    batch = spark.createDataFrame([(1, 5), (1, 7), (2, 0), (10, 3), (None, 4)], "k int, v int")
    with monkeypatch.context() as stopped:
        stopped.setattr(type(table.index), "replace", lambda *_: 1 // 0)
        try:
            table.merge(batch)
        except ZeroDivisionError:
            pass
    assert rows(table.read()) == [(k, 1) for k in range(9)]
    for _ in range(2):
        table.merge(batch)
    assert rows(table.read()) == sorted([(k, 7 if k == 1 else 1) for k in range(9)] + [(10, 3), (None, 4)], key=repr)
