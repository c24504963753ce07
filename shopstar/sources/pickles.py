"""Pickled frame ingestion, refusing files that are not trusted.

Unpickling runs code chosen by whoever wrote the file, so a file is unpickled only if the
SHA-256 digest of its bytes is in the caller's trusted set (or ``trust_all`` is given for a
folder the caller controls). Refused files give one row with status ``refused`` and no cells.
Decoding runs on executors, one file after the other; a task holds one unpickled frame at a time.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopstar.session import ship_package
from shopstar.sources.files import read_binary, record_batches

PICKLE_SCHEMA = "path string, row_number bigint, cells map<string, string>, status string"


def _text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    return str(value)


def _decoder(trusted: frozenset[str] | None):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                data = content.as_py()
                if trusted is not None and hashlib.sha256(data).hexdigest() not in trusted:
                    yield pa.RecordBatch.from_pydict({
                        "path": [path.as_py()], "row_number": pa.nulls(1, pa.int64()),
                        "cells": pa.nulls(1, pa.map_(pa.string(), pa.string())), "status": ["refused"]})
                    continue
                loaded = pickle.loads(data)
                frame = loaded if isinstance(loaded, pd.DataFrame) else pd.DataFrame(loaded)
                rows = ([_text(v) for v in row] for row in frame.itertuples(index=False, name=None))
                for records in record_batches(path.as_py(), [str(c) for c in frame.columns], rows):
                    yield records.append_column("status", pa.array(["read"] * records.num_rows))
    return decode


def read_pickles(spark: SparkSession, paths: str | Sequence[str], trusted_digests: Iterable[str] | None = None,
                 trust_all: bool = False) -> DataFrame:
    """(path, row_number, cells, status) for pickled frames whose digest is trusted.

    Without ``trusted_digests`` and without ``trust_all`` the call is refused outright.
    """
    if trusted_digests is None and not trust_all:
        raise PermissionError("refusing to unpickle files without trusted digests or trust_all=True")
    trusted = None if trust_all else frozenset(trusted_digests)
    ship_package(spark)
    return read_binary(spark, paths).mapInArrow(_decoder(trusted), PICKLE_SCHEMA)
