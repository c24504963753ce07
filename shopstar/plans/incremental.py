"""The product-sale fact loaded as order exports arrive.

A load is all order headers of one date range. A ledger holds one row per finished load with the range of keys it
was given, so later loads go on from there and a load that is asked for again adds nothing. All waiting loads are
built by one pass over the lines and numbered in their order. Their rows are written first and count once the
ledger's next version names their folder: a job that stops before that leaves no trace in the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators.positions import with_positions
from shopstar.plans import cleaning
from shopstar.plans.warehouse import FACT_COLUMNS, TABLE_SCHEMAS, Warehouse, fact_lines
from shopstar.sinks.versions import VersionedTable
from shopstar.sinks.warehouse import conform_to

LOAD_NAME_LENGTH = 28  # "order_data_" and a date range
LEDGER = "load_name string, rows_added bigint, units_added bigint, first_id bigint, last_id bigint, place string"


def load_name() -> F.Column:
    return F.substring("source_file", 1, LOAD_NAME_LENGTH)


def _ledger(spark: SparkSession, out_dir: str) -> tuple[VersionedTable, DataFrame]:
    table = VersionedTable(spark, f"{out_dir.rstrip('/')}/ledger")
    entries = table.read()
    return table, spark.createDataFrame([], LEDGER) if entries is None else entries


def load_fact(wh: Warehouse, out_dir: str, names: Collection[str] | None = None) -> DataFrame:
    """Load the waiting exports, or those of them in ``names``, in ascending order; return the ledger without folders.

    Order headers may hold only the new exports. All other tables must be complete for the orders in them.
    """
    spark = wh.spark
    table, ledger = _ledger(spark, out_dir)
    found = {r.name for r in wh.raw.order_headers.select(load_name().alias("name")).distinct().collect()}
    done = {r.load_name for r in ledger.select("load_name").collect()}
    waiting = sorted(n for n in found - done if n is not None and (names is None or n in names))
    if waiting:
        last = ledger.agg(F.max("last_id")).first()[0] or 0
        headers = wh.raw.order_headers.where(load_name().isin(waiting))
        orders = cleaning.clean_order_headers(headers, keep_source=True).withColumn("load_name", load_name())
        rows = fact_lines(wh.order_lines, wh.products, orders, wh.campaign_orders, wh.assignments, wh.merchant_keys, wh.staff_keys,
                          keep=["load_name"])
        numbered = with_positions(rows, [F.col(c).asc_nulls_first() for c in ("load_name", *FACT_COLUMNS)],
                                  "product_sale_id", start=last + 1)
        place = f"{out_dir.rstrip('/')}/rows/{uuid.uuid4().hex}"
        conform_to(numbered, f"load_name string, {TABLE_SCHEMAS['product_sale_fact']}").write.parquet(place)
        added = spark.read.parquet(place).groupBy("load_name").agg(
            F.count(F.lit(1)).alias("rows_added"), F.sum("quantity").alias("units_added"),
            F.min("product_sale_id").alias("first_id"), F.max("product_sale_id").alias("last_id"))
        entries = spark.createDataFrame([(n,) for n in waiting], "load_name string").join(added, "load_name", "left").select(
            "load_name", F.coalesce("rows_added", F.lit(0)).alias("rows_added"), F.coalesce("units_added", F.lit(0)).alias("units_added"),
            "first_id", "last_id", F.lit(place).alias("place"))
        ledger = table.replace(ledger.unionByName(entries).coalesce(1))
    return ledger.drop("place")


def loaded_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact's rows of all finished loads, each with its ``load_name``."""
    _, ledger = _ledger(spark, out_dir)
    places = [r.place for r in ledger.select("place").distinct().collect()]
    schema = f"load_name string, {TABLE_SCHEMAS['product_sale_fact']}"
    return spark.read.schema(schema).parquet(*places) if places else spark.createDataFrame([], schema)
