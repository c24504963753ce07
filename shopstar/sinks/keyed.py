"""Tables with one row per key that many small batches update.

Rows are dealt to buckets by a hash of their key. A batch rewrites only the buckets that its keys fall into, into
a folder of its own, and then takes effect in one step: an index of the buckets' folders gets a new version. A
stop at any point leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.sinks.versions import VersionedTable

BUCKETS = 64


class KeyedTable:
    """A table under ``folder`` in which ``combine`` reduces all rows of a ``key`` to one.

    ``combine`` takes grouped rows and returns one row per group in the same columns. If order, grouping and
    repeats don't change what it returns (as with minima and sets), batches may arrive in any order and more than
    once. ``buckets`` is fixed by the first batch and should keep a bucket to some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, combine: Callable, buckets: int = BUCKETS):
        self.spark, self.folder, self.key, self.combine, self.buckets = spark, folder.rstrip("/"), key, combine, buckets
        self.index = VersionedTable(spark, f"{self.folder}/index")

    def _places(self) -> dict[int, str]:
        index = self.index.read()
        return {r.bucket: r.place for r in index.collect()} if index else {}

    def merge(self, rows: DataFrame) -> None:
        """Combine ``rows`` with those that the table has for the same keys."""
        rows = rows.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")).persist()
        touched = {r.bucket for r in rows.select("bucket").distinct().collect()}
        if touched:
            places = self._places()
            known = [f"{places[b]}/bucket={b}" for b in sorted(touched & set(places))]
            both = rows
            if known:
                stored = self.spark.read.schema(rows.drop("bucket").schema).parquet(*known)
                both = rows.unionByName(stored.withColumn(
                    "bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")))
            place = f"{self.folder}/rows/{uuid.uuid4().hex}"
            # Rows of a bucket meet in one task, which groups them by key and writes one file.
            merged = self.combine(both.repartition("bucket").groupBy("bucket", self.key))
            merged.write.partitionBy("bucket").parquet(place)
            places |= {b: place for b in touched}
            self.index.replace(self.spark.createDataFrame(sorted(places.items()), "bucket int, place string").coalesce(1))
        rows.unpersist()

    def read(self) -> DataFrame | None:
        """The table's rows, None before the first batch."""
        places = self._places()
        if not places:
            return None
        return self.spark.read.parquet(*[f"{place}/bucket={b}" for b, place in sorted(places.items())])
