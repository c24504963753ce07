"""Access to the raw export tables of one folder.

Every raw table is one Parquet dataset named ``<table>.parquet``; scans are lazy,
so filters and column selections downstream are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "campaign_list", "campaign_orders", "product_catalog", "user_profiles", "user_cards",
    "user_jobs", "order_headers", "order_assignments", "line_products", "line_prices",
    "html_exports",
)


class RawExports:
    """Lazy handles on the raw export tables stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
