"""Exports of cleaned tables: CSV round trips and paged HTML tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators import frames
from shopstar.plans import cleaning
from shopstar.session import scratch_path
from shopstar.sinks.files import write_csv
from shopstar.sinks.html import html_pages, write_html_pages
from shopstar.sources.files import read_csv
from shopstar.sources.tables import RawExports


def row_text(df: DataFrame) -> F.Column:
    """A row as JSON text of its string values, nulls kept as JSON null, in column order."""
    return F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns]),
                     {"ignoreNullFields": "false"})


def csv_round_trip(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table as headed CSV under ``folder`` and read it back as text rows.

    Returns (table_name, row_text) of the rows read back; see ``row_text``.
    """
    parts = []
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_csv(df, path)
        back = read_csv(spark, path)
        parts.append(back.select(F.lit(name).alias("table_name"), row_text(back).alias("row_text")))
    return frames.union_all(parts)


def cleaned_csv_round_trip(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    raw = RawExports(spark, raw_dir)
    folder = out_dir or scratch_path(spark, "csv-round-trip")
    tables = {"clean_campaigns": cleaning.clean_campaigns(raw.campaign_list),
              "clean_user_profiles": cleaning.clean_user_profiles(raw.user_profiles)}
    return csv_round_trip(spark, tables, folder)


def merchant_html_pages(pages: DataFrame, rows_per_page: int = 400) -> DataFrame:
    """Cleaned merchants as numbered HTML pages in creation-time order, then original order."""
    merchants = cleaning.clean_merchants(pages, sort=False)
    order = [F.col("creation_date").asc_nulls_last(), *[F.col(c).asc() for c in cleaning.PAGE_ORDER]]
    return html_pages(merchants, order, rows_per_page, title="merchant export",
                      columns=cleaning.MERCHANT_COLUMNS)


def export_merchant_html_pages(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                               rows_per_page: int = 400) -> DataFrame:
    raw = RawExports(spark, raw_dir)
    folder = out_dir or scratch_path(spark, "merchant-pages")
    pages = merchant_html_pages(raw.html_exports, rows_per_page)
    write_html_pages(pages, folder)
    return pages
