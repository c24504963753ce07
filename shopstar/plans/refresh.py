"""The warehouse refresh: every cleaner, then every load, as one restartable job.

Each cleaner writes its output with a ``_SUCCESS`` marker under the job's folder, kept apart for
each state of the raw exports, and each loaded table is labelled with the state that it holds. A
rerun over unchanged exports skips finished steps and reads their output back, so a job stopped
by a lost driver resumes at the first unfinished step; after a change of exports, back to an
earlier state too, every table that holds another state is loaded again. Loads read the written
cleaned tables, which also cuts the lineage of the fact's plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators import frames
from shopstar.plans import cleaning
from shopstar.plans.loads import LOAD_ORDER, WarehouseTarget, load_table
from shopstar.plans.warehouse import DEFAULT_AS_OF, Warehouse
from shopstar.session import scratch_path
from shopstar.sinks.versions import VersionedTable
from shopstar.sinks.warehouse import database_for, loaded_state
from shopstar.sources.tables import RAW_TABLES, RawExports
from shopstar.streaming.sources import exists

# Cleaned tables in dependency order, with the column each is written per file by.
CLEANED_TABLES = [
    ("campaigns", None), ("campaign_orders", None), ("products", None), ("user_cards", None),
    ("user_profiles", None), ("user_jobs", None), ("assignments", None), ("merchants", None),
    ("staff", None), ("delays", None), ("orders", "source_file"), ("line_items", "pair_id"),
]


def inputs_key(spark: SparkSession, raw_dir: str, as_of: dt.date) -> str:
    """A name for one state of the raw exports: it changes with any file's path, size or time, and with ``as_of``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{raw_dir.rstrip('/')}/{name}.parquet" for name in RAW_TABLES])
    count, key = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{as_of:%Y%m%d}-{count}-{key & 0xFFFFFFFFFFFFFFFF:016x}"


def _write_cleaned(wh: Warehouse, name: str, partition: str | None, path: str) -> None:
    if name == "orders":
        df = cleaning.clean_order_headers(wh.raw.order_headers, keep_source=True)
    else:
        df = wh.table(name)
    writer = df.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def _read_cleaned(spark: SparkSession, wh: Warehouse, name: str, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    if name == "orders":
        return df.select("order_id", "user_id", "transaction_date", "estimated_arrival_in_days")
    if name == "line_items":
        return df.select(*cleaning.LINE_COLUMNS)
    return df


def warehouse_refresh(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run all cleaners and loads; return (step, table_name, rows, status) per step."""
    root = (out_dir or scratch_path(spark, "refresh")).rstrip("/")
    wh = Warehouse(RawExports(spark, raw_dir), as_of)
    run = inputs_key(spark, raw_dir, as_of)
    statuses: list[tuple[str, str, str, str]] = []
    for name, partition in CLEANED_TABLES:
        path = f"{root}/cleaned/{run}/{name}"
        status = "skipped" if exists(spark, f"{path}/_SUCCESS") else "done"
        if status == "done":
            _write_cleaned(wh, name, partition, path)
        wh.__dict__[name] = _read_cleaned(spark, wh, name, path)
        statuses.append(("clean", name, path, status))
    database = database_for(root)
    target = WarehouseTarget(database=database, location=f"{root}/tables", backup_folder=f"{root}/backups")
    for table in LOAD_ORDER:
        status = "skipped" if loaded_state(spark, table, target.location) == run else "done"
        if status == "done":
            load_table(spark, wh, table, target, run)
        statuses.append(("load", table, VersionedTable(spark, f"{root}/tables/{table}").current().path, status))
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(step).alias("step"), F.lit(name).alias("table_name"), F.col("rows").cast("bigint"),
        F.lit(status).alias("status")) for step, name, path, status in statuses]
    return frames.union_all(parts)
