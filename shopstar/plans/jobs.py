"""Query entry points: each takes a Spark session and a folder of raw exports and returns a DataFrame.

These are the functions a scheduler or notebook calls. Queries that write (loads, exports,
round trips, streams) put their files in a fresh folder under the session's shared
checkpoint folder unless given an explicit output folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.plans import analytics, buyers, cleaning, identity, incremental, new_products, quarantine, refresh, reports
from shopstar.plans.departments import run_cleaning
from shopstar.plans.loads import WarehouseTarget, load_table
from shopstar.plans.warehouse import DEFAULT_AS_OF, Warehouse, product_dimension
from shopstar.session import scratch_path
from shopstar.sinks.files import write_csv
from shopstar.sinks.warehouse import database_for, load
from shopstar.sources.html import html_table_cells, pages_without_table
from shopstar.sources.tables import RawExports


def warehouse(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> Warehouse:
    return Warehouse(RawExports(spark, raw_dir), as_of)


def _target(spark: SparkSession, out_dir: str | None) -> WarehouseTarget:
    root = out_dir or scratch_path(spark, "warehouse")
    database = database_for(root)
    return WarehouseTarget(database=database, location=f"{root}/tables", backup_folder=f"{root}/backups",
                           report_folder=f"{root}/reports")


# ---- cleaners -------------------------------------------------------------------------------

def _clean(name: str):
    def run(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
        return run_cleaning(warehouse(spark, raw_dir), name, out_dir or scratch_path(spark, "cleaning"))
    run.__name__ = run.__qualname__ = f"clean_{name}"
    run.__doc__ = f"Clean {name.replace('_', ' ')}, write them with their department's reports and return them."
    return run


clean_campaigns = _clean("campaigns")
clean_campaign_orders = _clean("campaign_orders")
clean_products = _clean("products")
clean_user_cards = _clean("user_cards")
clean_user_profiles = _clean("user_profiles")
clean_user_jobs = _clean("user_jobs")
clean_assignments = _clean("assignments")
clean_merchants = _clean("merchants")
clean_staff = _clean("staff")
clean_delays = _clean("delays")
clean_order_headers = _clean("orders")
clean_line_items = _clean("line_items")


def html_table_rows(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cells of every page's table; pages without one are listed in a report."""
    pages = RawExports(spark, raw_dir).html_exports
    write_csv(pages_without_table(pages), f"{out_dir or scratch_path(spark, 'html')}/reports/pages_without_table")
    return html_table_cells(pages)


def country_standardization(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawExports(spark, raw_dir)
    return cleaning.country_standardization(raw.html_exports, raw.user_profiles)


# ---- loads ----------------------------------------------------------------------------------

def _load(table: str):
    def run(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
        return load_table(spark, warehouse(spark, raw_dir), table, _target(spark, out_dir))
    run.__name__ = f"load_{table}"
    run.__doc__ = f"Build and load {table.replace('_', ' ')} into a typed warehouse table; return the table."
    return run


load_product_dimension = _load("product_dimension")
load_campaign_dimension = _load("campaign_dimension")
load_merchant_dimension = _load("merchant_dimension")
load_staff_dimension = _load("staff_dimension")
load_user_dimension = _load("user_dimension")
load_order_dimension = _load("order_dimension")
load_date_dimension = _load("date_dimension")
load_order_value_fact = _load("order_value_fact")
load_product_history = _load("product_history")
load_product_sale_fact = _load("product_sale_fact")


def incremental_fact_load(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every order export that isn't in the fact yet; one row per load with its rows, units and keys."""
    return incremental.load_fact(warehouse(spark, raw_dir), out_dir or scratch_path(spark, "incremental"))


def load_new_products(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load catalogue and announced products into one table, with missing types learned from names.

    A report counts how many types come back if they are held back.
    """
    root = out_dir or scratch_path(spark, "new-products")
    target = _target(spark, root)
    catalogue = product_dimension(clean_products(spark, raw_dir, f"{root}/cleaning"))
    announced = new_products.announced_products(RawExports(spark, raw_dir).table("new_products"))
    write_csv(new_products.found_again(announced), f"{target.report_folder}/new_products")
    return load(new_products.with_new_products(catalogue, announced), spark, target.database, "new_products",
                new_products.SCHEMA, location=target.location)


# ---- analytics ------------------------------------------------------------------------------

def units_by_type_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.units_by_type_month(warehouse(spark, raw_dir))


def revenue_by_type_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.revenue_by_type_month(warehouse(spark, raw_dir))


def top_products_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_products_by_month(warehouse(spark, raw_dir))


def campaign_uptake(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.campaign_uptake(warehouse(spark, raw_dir))


def merchant_monthly_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.merchant_monthly_activity(warehouse(spark, raw_dir))


def delay_by_merchant(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.delay_by_merchant(warehouse(spark, raw_dir))


def holiday_weekend_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.holiday_weekend_units(warehouse(spark, raw_dir))


def customer_rfm(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.customer_rfm(warehouse(spark, raw_dir))


def monthly_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.monthly_cohort_retention(warehouse(spark, raw_dir))


def basket_product_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.basket_product_pairs(warehouse(spark, raw_dir))


def order_sla_breaches(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.order_sla_breaches(warehouse(spark, raw_dir))


def campaign_discount_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.campaign_discount_value(warehouse(spark, raw_dir))


def staff_workload_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.staff_workload_by_month(warehouse(spark, raw_dir))


def sales_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.sales_rollup(warehouse(spark, raw_dir))


def customer_segment_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.customer_segment_sales(warehouse(spark, raw_dir))


def overcounted_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.overcounted_orders(warehouse(spark, raw_dir))


def customer_360(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.customer_360(warehouse(spark, raw_dir))


def sales_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.sales_alerts(warehouse(spark, raw_dir))


def campaign_lift(spark: SparkSession, raw_dir: str) -> DataFrame:
    return buyers.campaign_lift(warehouse(spark, raw_dir))


def product_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return buyers.product_recommendations(warehouse(spark, raw_dir))


def shareable_orders(spark: SparkSession, raw_dir: str, secret: str | None = None) -> DataFrame:
    """Orders for outside analysts; ``secret`` keeps the pseudonyms of several deliveries the same."""
    return buyers.shareable_orders(warehouse(spark, raw_dir), secret)


# ---- reports ----------------------------------------------------------------------------------

def duplicate_key_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.duplicate_key_report(RawExports(spark, raw_dir))


def null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.raw_null_profile(RawExports(spark, raw_dir))


def fact_null_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.fact_null_flags(warehouse(spark, raw_dir))


def order_cleaning_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.order_cleaning_audit(RawExports(spark, raw_dir))


def earliest_order_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.earliest_order_date(warehouse(spark, raw_dir))


def late_export_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.late_export_rows(RawExports(spark, raw_dir))


def primary_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.primary_key_violations(warehouse(spark, raw_dir))


def not_null_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.not_null_violations(warehouse(spark, raw_dir))


def domain_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.domain_violations(warehouse(spark, raw_dir))


def foreign_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.foreign_key_violations(warehouse(spark, raw_dir))


def fact_surrogate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.fact_surrogate_keys(warehouse(spark, raw_dir))


def user_split_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.user_split_report(warehouse(spark, raw_dir))


def order_conflict_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.order_conflict_report(warehouse(spark, raw_dir))


def dropped_lines_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.dropped_lines_report(warehouse(spark, raw_dir))


def line_pair_alignment(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.line_pair_alignment(RawExports(spark, raw_dir))


def rejected_raw_rows(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw rows that the cleaners drop to a quarantine table, with the reason, and return it."""
    target = _target(spark, out_dir)
    return load(quarantine.rejected_raw_rows(RawExports(spark, raw_dir)), spark, target.database, "rejected_raw_rows",
                quarantine.SCHEMA, location=target.location)


def user_identity_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return identity.user_identity_clusters(wh.user_profiles, wh.user_cards)


def approx_buyers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_buyers_by_month(warehouse(spark, raw_dir))


def approx_quantity_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_quantity_quantiles(warehouse(spark, raw_dir))


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_top_products(warehouse(spark, raw_dir))


def fact_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The product-sale fact without loading it (the plan a load would write)."""
    return warehouse(spark, raw_dir).product_sale_fact



def warehouse_refresh(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    return refresh.warehouse_refresh(spark, raw_dir, out_dir)
