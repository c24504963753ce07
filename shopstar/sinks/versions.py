"""Parquet tables whose rows are replaced in one step.

A table is a folder with one sub-folder per version. A new version is written beside the ones before it and
counts from the moment that Spark leaves its ``_SUCCESS`` marker there, so a job that stops half-way changes
nothing and readers keep the files they opened. Earlier versions stay until their owner removes them. One job
at a time may write a table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Version:
    """A complete version: its number, the label it was given and the folder of its files."""

    number: int
    label: str
    path: str


class VersionedTable:
    """The versions under ``folder``; ``label`` can name the state of the inputs that a version was made from."""

    NAME = re.compile(r"version-(\d{9})(?:-([\w.-]+))?")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _listed(self) -> list[tuple[Version, bool]]:
        """All versions and whether each is complete, oldest first."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.folder)
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(root):
            return []
        names = [status.getPath().getName() for status in files.listStatus(root)]
        found = [(self.NAME.fullmatch(name), f"{self.folder}/{name}") for name in names]
        return sorted(((Version(int(m[1]), m[2] or "", path), files.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")))
                       for m, path in found if m), key=lambda v: v[0].number)

    def current(self) -> Version | None:
        """The newest complete version, None if there is none."""
        return max((version for version, complete in self._listed() if complete), key=lambda v: v.number, default=None)

    def read(self) -> DataFrame | None:
        version = self.current()
        return self.spark.read.parquet(version.path) if version else None

    def replace(self, rows: DataFrame, label: str = "", parts: str | None = None) -> DataFrame:
        """Make ``rows``, which may come from the table itself, its only rows and return them as stored.

        ``parts`` names a column whose values each get a folder of their own.
        """
        number = max((version.number for version, _ in self._listed()), default=0) + 1
        path = f"{self.folder}/version-{number:09d}" + (f"-{label}" if label else "")
        if not self.NAME.fullmatch(path.rsplit("/", 1)[1]):
            raise ValueError(f"a label takes letters, digits, dots, dashes and underscores, not {label!r}")
        (rows.write.partitionBy(parts) if parts else rows.write).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
