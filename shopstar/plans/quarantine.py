"""Raw rows that the cleaners drop, each with the first step that drops it.

The steps here mirror those of ``plans.cleaning`` but mark rows instead of removing them, so every raw row passes
once and has one fate. Departments get back their own IDs as they wrote them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar import functions as fn
from shopstar.functions.ids import LINE_PRODUCT_PATTERN, ORDER_USER_PATTERN
from shopstar.operators.dedupe import flag_first
from shopstar.plans import cleaning
from shopstar.plans.cleaning import ORDINAL, PAGE_ORDER, PAIR_KEYS
from shopstar.sources.tables import RawExports

SCHEMA = "table_name string, row_key string, reason string"


def _repeated(rows: DataFrame, keys: Sequence[str], order: Sequence[str], reason: str, descending: bool = False) -> DataFrame:
    """Mark rows that lose to another one of equal ``keys``; rows marked before neither win nor lose."""
    kept = F.col("reason").isNull()
    flagged = flag_first(rows.withColumn("_kept", kept), ["_kept", *keys], order, "_first", descending)
    return flagged.withColumn("reason", F.when(F.col("_kept") & ~F.col("_first"), F.lit(reason)).otherwise(F.col("reason"))).drop(
        "_kept", "_first")


def _failing(rows: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark rows that meet ``condition`` and weren't marked before."""
    return rows.withColumn("reason", F.when(F.col("reason").isNull() & condition, F.lit(reason)).otherwise(F.col("reason")))


def _keyed(raw: DataFrame, row_key: str, *columns: Column | str) -> DataFrame:
    return raw.select(F.col(row_key).alias("row_key"), *columns, F.lit(None).cast("string").alias("reason"))


def _unlike(column: Column, pattern: str) -> Column:
    return ~F.coalesce(column.rlike(pattern), F.lit(False))


def _people(raw: DataFrame) -> DataFrame:
    return _repeated(_keyed(raw, "user_id", fn.user_id(F.col("user_id")).alias("key"), ORDINAL), ["key"], [ORDINAL], "repeated_user")


def _products(raw: DataFrame) -> DataFrame:
    types = F.upper(fn.remap(F.col("product_type"), cleaning.PRODUCT_TYPE_TYPOS, cleaning.PRODUCT_TYPE_REASSIGNED,
                             cleaning.PRODUCT_TYPE_MERGED))
    rows = _keyed(raw, "product_id", fn.catalog_product_id(F.col("product_id")).alias("key"), types.alias("type"), ORDINAL)
    latest = _repeated(rows, ["key"], [ORDINAL], "older_listing", descending=True)
    return _failing(latest, F.col("type").isin(*cleaning.EXCLUDED_PRODUCT_TYPES), "others_type")


def _parties(rows: DataFrame, key: str) -> DataFrame:
    return _repeated(_repeated(_keyed(rows, key, "name", *PAGE_ORDER), ["row_key"], PAGE_ORDER, "repeated_id"),
                     ["name"], PAGE_ORDER, "repeated_name")


def _delays(rows: DataFrame) -> DataFrame:
    return _repeated(_keyed(rows, "order_id", fn.integer_text(F.col("delay_in_days")).alias("days")),
                     ["row_key", "days"], ["days"], "repeated_row")


def _orders(raw: DataFrame) -> DataFrame:
    columns = [c for c in cleaning.ORDER_RAW_COLUMNS if c != "order_id"]
    once = _repeated(_keyed(raw, "order_id", "source_file", *columns), ["source_file", "row_key", *columns], ["row_key"], "repeated_row")
    missing = F.col("row_key").isNull() | F.col("user_id").isNull() | F.col("transaction_date").isNull()
    return _failing(_failing(once, missing, "missing_value"), _unlike(fn.order_user_id(F.col("user_id")), ORDER_USER_PATTERN), "bad_user")


def _unpaired_products(products: DataFrame, prices: DataFrame) -> DataFrame:
    return _failing(_keyed(products.join(prices, PAIR_KEYS, "left_anti"), "order_id"), F.lit(True), "unpaired")


def _prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    names = products.select(*PAIR_KEYS, "product_name", "product_id", F.lit(True).alias("_paired"))
    both = prices.select(*PAIR_KEYS, "order_id", "price", "quantity").join(names, PAIR_KEYS, "left")
    lines = cleaning.standardized_line_items(both.where("_paired"))
    known = _failing(_keyed(lines.withColumn("raw_order", F.col("order_id")), "raw_order", *cleaning.LINE_COLUMNS),
                     _unlike(F.col("product_id"), LINE_PRODUCT_PATTERN), "bad_product")
    once = _repeated(known, cleaning.LINE_COLUMNS, ["row_key"], "repeated_row")
    return once.select("row_key", "reason").unionByName(
        _failing(_keyed(both.where("_paired IS NULL"), "order_id"), F.lit(True), "unpaired"))


def rejected_raw_rows(raw: RawExports) -> DataFrame:
    """One row (table_name, row_key, reason) for every raw row that its cleaner drops.

    Of rows that collapse as equal, all but one are listed. So each table's raw rows are as many as its cleaned rows
    plus the ones here; prices are held against the cleaned lines, and names of products only against the prices.
    """
    pages = raw.html_exports
    marked = {
        "campaign_list": _repeated(_keyed(raw.campaign_list, "campaign_id", "campaign_name", ORDINAL),
                                   ["campaign_name"], [ORDINAL], "repeated_name"),
        "campaign_orders": _repeated(_keyed(raw.campaign_orders, "order_id", ORDINAL), ["row_key"], [ORDINAL], "repeated_order"),
        "product_catalog": _products(raw.product_catalog),
        "user_profiles": _people(raw.user_profiles),
        "user_cards": _people(raw.user_cards),
        "user_jobs": _people(raw.user_jobs),
        "merchants": _parties(cleaning.merchant_rows(pages), "merchant_id"),
        "staff": _parties(cleaning.staff_rows(pages), "staff_id"),
        "delays": _delays(cleaning.delay_rows(pages)),
        "order_headers": _orders(raw.order_headers),
        "line_products": _unpaired_products(raw.line_products, raw.line_prices),
        "line_prices": _prices(raw.line_products, raw.line_prices),
    }
    return reduce(DataFrame.unionByName, [
        rows.where(F.col("reason").isNotNull()).select(F.lit(name).alias("table_name"), "row_key", "reason")
        for name, rows in marked.items()])
