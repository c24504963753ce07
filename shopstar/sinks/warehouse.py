"""Warehouse loads: typed catalog tables, replace or append, with optional CSV backups.

Tables are Parquet tables in a Spark catalog database. ``ensure_table`` creates the
database and a table with its declared column types if absent; ``load`` writes rows in
declared order, casting each column, so the declared types survive a replace. A replace
writes a new version of the table and then points the catalog to it, so the earlier rows
stay readable until the new ones are complete.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from shopstar.sinks.files import write_csv
from shopstar.sinks.versions import VersionedTable


def _columns(schema_ddl: str) -> list[tuple[str, str]]:
    struct = _parse_datatype_string(schema_ddl)
    return [(f.name, f.dataType.simpleString()) for f in struct.fields]


def database_for(folder: str) -> str:
    """A database name for the warehouse under ``folder``; different folders never share one."""
    path = folder.rstrip("/")
    readable = re.sub(r"[^0-9a-z]", "_", path.rsplit("/", 1)[-1].lower())[-40:]
    return f"shopstar_{readable}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def _versions(spark: SparkSession, database: str, table: str, location: str | None) -> VersionedTable:
    """The table's versions under ``location``, by default the database's own folder."""
    folder = location or spark.catalog.getDatabase(database).locationUri
    return VersionedTable(spark, f"{folder.rstrip('/')}/{table}")


def ensure_table(spark: SparkSession, database: str, table: str, schema_ddl: str,
                 location: str | None = None) -> str:
    """Create ``database`` and ``database.table`` with the declared types if they do not exist.

    ``location`` is a folder holding one sub-folder per table. The table shows the newest complete version there,
    also in a new catalog. Raises ``ValueError`` if the table exists elsewhere, so one job's load can't replace the
    rows of another's warehouse.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    cols = ", ".join(f"`{n}` {t}" for n, t in _columns(schema_ddl))
    name = f"`{database}`.`{table}`"
    versions = _versions(spark, database, table, location)
    newest = versions.current()
    wanted = newest.path if newest else f"{versions.folder}/none"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{wanted}'")
    found = next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r.col_name == "Location")
    plain = lambda path: re.sub(r"^file:/*", "/", path)
    if plain(found).rsplit("/", 1)[0] != plain(versions.folder):
        raise ValueError(f"{name} exists at {found}, not in {versions.folder}")
    if plain(found) != plain(wanted):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{wanted}'")
    return name


def loaded_state(spark: SparkSession, table: str, location: str) -> str | None:
    """The label that the table's current rows were loaded with, None if it has none."""
    newest = VersionedTable(spark, f"{location.rstrip('/')}/{table}").current()
    return newest.label if newest else None


def conform_to(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in _columns(schema_ddl)])


def load(df: DataFrame, spark: SparkSession, database: str, table: str, schema_ddl: str,
         mode: str = "replace", backup_path: str | None = None, location: str | None = None, label: str = "") -> DataFrame:
    """Load rows into a warehouse table and return the table.

    ``mode='replace'`` makes them the table's only rows, so a rerun leaves one copy; ``'append'`` adds them to
    those that it has. Either way a stopped load leaves the table as it was. ``label`` names the state of the
    inputs, for ``loaded_state``. ``backup_path`` writes a headed CSV copy of the rows read back from the table, so
    the backup holds exactly its rows without recomputing the plan.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown load mode {mode!r}")
    name = ensure_table(spark, database, table, schema_ddl, location)
    rows = conform_to(df, schema_ddl)
    if mode == "append":
        rows = spark.table(name).unionByName(rows)
    _versions(spark, database, table, location).replace(rows, label)
    loaded = spark.table(ensure_table(spark, database, table, schema_ddl, location))
    if backup_path:
        write_csv(loaded, backup_path)
    return loaded


def load_jdbc(df: DataFrame, url: str, table: str, schema_ddl: str, mode: str = "replace",
              properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Load rows into a database over JDBC from the executors, creating typed columns."""
    conform_to(df, schema_ddl).write.jdbc(
        url, table, mode="overwrite" if mode == "replace" else "append",
        properties={"batchsize": str(batch_size), "createTableColumnTypes": schema_ddl, **(properties or {})})
