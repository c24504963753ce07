"""Spark session settings and shared scratch locations.

Jobs never invent machine-local folders on a cluster: lineage cuts and scratch
output go under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shopstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with UTC time, adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set on the context if needed.

    The folder comes from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting. Only a local-mode session without either
    gets a fresh temporary folder, since there the driver and executors share a disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="shopstar-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/shopstar-{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps then neither repeat its work nor lose it with an executor. Spark deletes the shuffle files
    of a finished step when the driver collects garbage, so that is asked for here: disks then hold the
    files of one step at a time.
    """
    return Scratch(df.sparkSession).keep(df, name)


class Scratch:
    """Staged tables of one job, which ``clear`` deletes once a later table holds all that is needed."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: list[str] = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(self.spark, name)
        df.write.parquet(path)
        self.made.append(path)
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Delete the folders that this object wrote."""
        for path in self.made:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self.made.clear()


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``shopstar`` package importable by Python workers of this session.

    Queries that decode files in Python tasks (workbooks, pickles) call this first. The
    package is zipped once per session on the driver and distributed with ``addPyFile``,
    as ``--py-files`` would; clusters with the package installed lose nothing by it.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import os
    import zipfile

    import shopstar

    package_dir = os.path.dirname(os.path.abspath(shopstar.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="shopstar-pyfiles-"), "shopstar.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
