"""Manifest-driven ingestion: pick the reader by file extension and report skipped files.

A manifest is a small table of (path, table_name). Every supported format is read into
the same record shape (path, row_number, cells map) so one cleaner can take rows of any
format; files with an unknown extension, and pickles that are not trusted, are reported
instead of read. The manifest is file metadata (one row per file), listed on the driver the
way Spark lists files for any scan; the rows themselves are read and decoded on executors.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.sources.files import read_csv, read_json_columns, read_json_records
from shopstar.sources.html import html_table_records
from shopstar.sources.pickles import read_pickles
from shopstar.sources.tables import RawExports
from shopstar.sources.workbooks import read_xlsx

SUPPORTED = ("csv", "parquet", "json", "html", "xlsx", "pkl")


def _as_records(df: DataFrame) -> DataFrame:
    cells = F.create_map(*[x for c in df.columns if c not in ("_path", "_row")
                           for x in (F.lit(c), F.col(f"`{c}`").cast("string"))])
    return df.select(F.col("_path").alias("path"), F.col("_row").cast("bigint").alias("row_number"), cells.alias("cells"))


def with_row_ordinal(df: DataFrame) -> DataFrame:
    """Add ``_path`` and ``_row``, each row's file and its position there from 0.

    For CSV and JSON files read with ``multiLine``. Those are never split, so a file's rows have consecutive
    IDs; its first one is subtracted.
    """
    placed = df.withColumns({"_path": F.col("_metadata.file_path"), "_id": F.monotonically_increasing_id()})
    starts = placed.groupBy("_path").agg(F.min("_id").alias("_start"))
    return placed.join(starts, "_path").withColumn("_row", F.col("_id") - F.col("_start")).drop("_id", "_start")


def _layout(spark: SparkSession, fmt: str, path: str) -> str:
    """What sets a file apart from others of its format and table: a CSV file's header, a JSON document's first sign."""
    if fmt not in ("csv", "json"):
        return ""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        if fmt == "csv":
            return reader.readLine() or ""
        while (sign := reader.read()) >= 0:
            if not chr(sign).isspace() and sign != 0xFEFF:
                return chr(sign)
        return ""
    finally:
        stream.close()


def read_records(spark: SparkSession, fmt: str, paths: list[str], trusted_digests: list[str] | None = None,
                 layout: str = "") -> DataFrame:
    """Records (path, row_number, cells) of files in one format and ``layout`` that hold rows of one table.

    Tabs in a CSV header mean that the file is separated by them. Parquet files may lack columns that others have.
    """
    if fmt == "csv":
        return _as_records(with_row_ordinal(read_csv(spark, paths, sep="\t" if "\t" in layout else ",")))
    if fmt == "parquet":
        files = spark.read.option("mergeSchema", "true").parquet(*paths)
        return _as_records(files.withColumns({"_path": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}))
    if fmt == "json" and layout == "{":
        return _as_records(read_json_columns(spark, paths).withColumnsRenamed({"_file": "_path", "_index": "_row"}))
    if fmt == "json":
        return _as_records(with_row_ordinal(read_json_records(spark, paths)))
    if fmt == "xlsx":
        return read_xlsx(spark, paths)
    if fmt == "pkl":
        return read_pickles(spark, paths, trusted_digests=trusted_digests).where(F.col("status") == "read").drop(
            "status")
    if fmt == "html":
        pages = spark.read.text(paths, wholetext=True).select(
            F.col("_metadata.file_path").alias("path"), F.col("value").alias("html"))
        return _html_records(pages)
    raise ValueError(f"unsupported format {fmt!r}")


def _html_records(pages: DataFrame) -> DataFrame:
    keyed = pages.select(F.col("path").alias("dataset"), "html", F.lit(0).cast("bigint").alias("page_id"),
                         F.lit(1).alias("page_no"))
    records = html_table_records(keyed)
    return records.select(F.col("dataset").alias("path"), "row_number", "cells")


def extension(path: Column) -> Column:
    return F.lower(F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1))


def ingest(spark: SparkSession, manifest: DataFrame, trusted_digests: Iterable[str] | None = None
           ) -> tuple[DataFrame, DataFrame]:
    """Read every file of ``manifest`` by its extension, with one scan per table, format and header.

    Returns (records, skipped): records are (table_name, path, source_file, row_number, cells);
    skipped lists (path, table_name, reason) for files with an unsupported extension or that
    were refused. A file listed twice for a table is read once.
    """
    listed = manifest.select("path", "table_name", extension(F.col("path")).alias("fmt")).distinct()
    trusted = list(trusted_digests) if trusted_digests is not None else None
    files: dict[tuple[str, str | None, str], list[str]] = {}
    for path, table, fmt in sorted(map(tuple, listed.collect()), key=str):
        files.setdefault((fmt, table, _layout(spark, fmt, path)), []).append(path)
    records = [spark.createDataFrame([], "path string, row_number bigint, cells map<string, string>, table_name string")]
    skipped = [listed.where(~F.col("fmt").isin(*SUPPORTED)).select(
        "path", "table_name", F.lit("unsupported extension").alias("reason"))]
    if trusted is None:
        skipped.append(listed.where(F.col("fmt") == "pkl").select(
            "path", "table_name", F.lit("no trusted digests").alias("reason")))
    for (fmt, table, layout), paths in files.items():
        if fmt not in SUPPORTED or (fmt == "pkl" and trusted is None):
            continue
        name = F.lit(table).cast("string").alias("table_name")
        records.append(read_records(spark, fmt, paths, trusted, layout).select("*", name))
        if fmt == "pkl":
            refused = read_pickles(spark, paths, trusted_digests=trusted).where(F.col("status") == "refused")
            skipped.append(refused.select("path", name, F.lit("untrusted pickle").alias("reason")))
    source_file = F.substring_index("path", "/", -1).alias("source_file")
    return (reduce(DataFrame.unionByName, records).select("table_name", "path", source_file, "row_number", "cells"),
            reduce(DataFrame.unionByName, skipped))


# Columns of the raw tables that come from the cells of a file, text unless typed. Their position there is unnamed_0.
CELL_COLUMNS = {
    "campaign_list": "campaign_id, campaign_name, campaign_description, discount",
    "campaign_orders": "order_id, campaign_id, transaction_date, estimated_arrival, availed",
    "product_catalog": "product_id, product_name, product_type, price double",
    "user_profiles": "user_id, name, creation_date, birthdate, street, state, city, country, gender, user_type, device_address",
    "user_cards": "user_id, name, credit_card_number, issuing_bank",
    "user_jobs": "user_id, name, job_title, job_level",
    "order_headers": "order_id, user_id, estimated_arrival, transaction_date",
    "order_assignments": "order_id, merchant_id, staff_id",
    "line_products": "order_id, product_name, product_id",
    "line_prices": "order_id, price, quantity",
}
PAGE_TABLES = ("merchants", "staff", "delays")


def raw_rows(records: DataFrame, table: str) -> DataFrame:
    """Records of ``table`` in the shape of that raw table, ready for its cleaner.

    The two files of a line-item pair are known by the last number in their names.
    """
    columns = [c.split() for c in CELL_COLUMNS[table].split(", ")]
    pair = F.regexp_extract("source_file", r"([0-9]+)[^0-9]*$", 1).try_cast("bigint").alias("pair_id")
    return records.where(F.col("table_name") == table).select(
        "source_file", pair, F.col("row_number").alias("unnamed_0"),
        *[F.col("cells").getItem(name).try_cast(kind[0] if kind else "string").alias(name) for name, *kind in columns])


class ManifestExports(RawExports):
    """The raw tables read from the files of a manifest, so that every cleaner and load can work on them.

    ``table_name`` in the manifest is the raw table's name, or that of the dataset for HTML pages of merchants, staff and
    delays. ``skipped`` lists the files that weren't read, with the reason.
    """

    def __init__(self, spark: SparkSession, manifest: DataFrame, trusted_digests: Iterable[str] | None = None):
        self.spark, self.manifest = spark, manifest
        paged = F.col("table_name").isin(*PAGE_TABLES) & (extension(F.col("path")) == "html")
        self.paged = manifest.where(paged).distinct()
        self.records, self.skipped = ingest(spark, manifest.where(~F.coalesce(paged, F.lit(False))), trusted_digests)

    def table(self, name: str) -> DataFrame:
        return self._pages() if name == "html_exports" else raw_rows(self.records, name)

    def _pages(self) -> DataFrame:
        found = self.spark.createDataFrame([], "page_id bigint, dataset string, page_no int, html string")
        files: dict[str, list[str]] = {}
        for path, dataset in self.paged.select("path", "table_name").collect():
            files.setdefault(dataset, []).append(path)
        number = F.regexp_extract("_metadata.file_name", r"([0-9]+)[^0-9]*$", 1).try_cast("int")
        for dataset, paths in files.items():
            found = found.unionByName(self.spark.read.text(paths, wholetext=True).select(
                F.xxhash64("_metadata.file_path").alias("page_id"), F.lit(dataset).alias("dataset"),
                F.coalesce(number, F.lit(1)).alias("page_no"), F.col("value").alias("html")))
        return found
