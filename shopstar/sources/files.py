"""File sources: CSV (comma or tab separated), Parquet and JSON exports, and the base of binary ones.

Text formats are read as strings and parsed later with ``try_cast``, so one malformed
value never aborts a read and the schema never depends on inference.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tokens that pandas-style readers treat as missing in CSV text.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

_EMPTY_SENTINEL = "\ue000"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, paths: str | Sequence[str], sep: str = ",", null_tokens: Sequence[str] = (),
             keep_empty: bool = True) -> DataFrame:
    """Headed CSV as strings. ``null_tokens`` (for example ``NULL_TOKENS``) become null.

    With ``keep_empty`` a quoted empty field stays empty text while an unquoted empty field is null,
    which is how ``write_csv`` tells the two apart.
    """
    options = dict(CSV_READ_OPTIONS, sep=sep)
    if keep_empty:
        # A quoted empty field is read as a private-use sentinel, then turned back into ''.
        options.update(nullValue="", emptyValue=_EMPTY_SENTINEL)
    df = spark.read.options(**options).csv(list(paths) if not isinstance(paths, str) else paths)
    cols = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        if keep_empty:
            col = F.when(col == _EMPTY_SENTINEL, F.lit("")).otherwise(col)
        if null_tokens:
            col = F.when(col.isin(list(null_tokens)), F.lit(None).cast("string")).otherwise(col)
        cols.append(col.alias(c))
    return df.select(*cols)


def read_tsv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Tab-separated text with doubled quotes, despite a ``.csv`` name (the campaign list)."""
    return read_csv(spark, paths, sep="\t")


def read_parquet(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.parquet(*([paths] if isinstance(paths, str) else list(paths)))


def read_json_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One JSON document per file holding an array of records, all values as text."""
    df = spark.read.option("multiLine", "true").option("primitivesAsString", "true").json(
        paths if isinstance(paths, str) else list(paths))
    return df


def read_json_columns(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One JSON document per file shaped ``{column: {index: value}}``.

    Each document is parsed on the executor as a map of maps, exploded to
    (file, index, column, value) cells and pivoted back to one row per index.
    """
    docs = spark.read.text(paths if isinstance(paths, str) else list(paths), wholetext=True)
    docs = docs.select(F.col("_metadata.file_path").alias("_file"),
                       F.from_json("value", "map<string, map<string, string>>").alias("doc"))
    cells = (docs.select("_file", F.explode("doc").alias("column", "values"))
             .select("_file", "column", F.explode("values").alias("_index", "value")))
    wide = cells.groupBy("_file", "_index").pivot("column").agg(F.first("value"))
    return wide.withColumn("_index", F.col("_index").try_cast("bigint"))


def read_binary(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(path, content) of whole files, dealt evenly over tasks.

    Scans pack small files together by their bytes, but unpacking and decoding them takes far longer than reading.
    """
    files = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    return files.select("path", "content").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


ROWS_PER_BATCH = 5000


def record_batches(path: str, names: Sequence[str], rows: Iterable[Sequence[str | None]]) -> Iterator[pa.RecordBatch]:
    """(path, row_number, cells) of one decoded file, at most ``ROWS_PER_BATCH`` rows at a time.

    Cells that a row lacks are null. Of columns that share a name the last one counts.
    """
    places = {name: i for i, name in enumerate(names)}
    rows, first = iter(rows), 0
    while part := list(islice(rows, ROWS_PER_BATCH)):
        values = [row[i] if i < len(row) else None for row in part for i in places.values()]
        cells = pa.MapArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * len(places),
                                        pa.array(list(places) * len(part), pa.string()), pa.array(values, pa.string()))
        yield pa.RecordBatch.from_arrays([pa.array([path] * len(part)), pa.array(range(first, first + len(part)), pa.int64()), cells],
                                         names=["path", "row_number", "cells"])
        first += len(part)
