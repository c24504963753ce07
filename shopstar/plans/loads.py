"""Load jobs: write each dimension and the fact into typed warehouse tables.

Every load replaces the table's rows by default, so a rerun leaves one copy; some also
write a headed CSV backup of exactly the loaded rows. The fact's load also reports its row
count and which columns hold nulls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopstar.operators.quality import null_flags
from shopstar.plans.warehouse import TABLE_SCHEMAS, Warehouse
from shopstar.sinks.files import write_csv
from shopstar.sinks.warehouse import load

# Tables whose load also writes a CSV backup.
BACKED_UP = {"campaign_dimension", "merchant_dimension", "order_dimension", "date_dimension",
             "order_value_fact", "product_sale_fact"}

LOAD_ORDER = ["product_dimension", "campaign_dimension", "merchant_dimension", "staff_dimension",
              "user_dimension", "order_dimension", "date_dimension", "product_sale_fact"]


@dataclass(frozen=True)
class WarehouseTarget:
    """Where loads go: a catalog database at ``location`` and folders for CSV backups and reports."""

    database: str
    location: str | None = None
    backup_folder: str | None = None
    report_folder: str | None = None
    mode: str = "replace"

    def backup_path(self, table: str) -> str | None:
        if self.backup_folder and table in BACKED_UP:
            return f"{self.backup_folder.rstrip('/')}/{table}"
        return None


def load_table(spark: SparkSession, wh: Warehouse, table: str, target: WarehouseTarget, label: str = "") -> DataFrame:
    """Build ``table`` from the warehouse plans and load it into ``target``; ``label`` names the state of its inputs."""
    loaded = load(wh.table(table), spark, target.database, table, TABLE_SCHEMAS[table], mode=target.mode,
                  backup_path=target.backup_path(table), location=target.location, label=label)
    if target.report_folder and table == "product_sale_fact":
        write_csv(null_flags(loaded), f"{target.report_folder.rstrip('/')}/{table}")
    return loaded
