"""Arrow text columns as flat byte arrays, and vectorised hashes over them.

Python tasks receive texts in Arrow batches. These helpers look at a batch as one UTF-8 byte
array with row offsets, so hashing all words or windows of thousands of texts takes a few numpy
calls. Batches are cut into pieces of a few megabytes, which bounds a task's memory; a text is
never split between pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PIECE_BYTES = 2_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int, direction: str = "up") -> np.ndarray:
    """The first ``n`` powers modulo 2**64 of the hash base, or of its inverse for ``down``."""
    if len(_POWERS[direction]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), _BASE if direction == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _POWERS[direction] = np.multiply.accumulate(steps)
    return _POWERS[direction][:n]


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets (rows + 1); null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = PIECE_BYTES, rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of at most ``rows`` rows whose texts hold about ``size`` bytes together."""
    for batch in batches:
        _, offsets = flat(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            stop = min(max(stop, start + 1), start + rows, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hashes; ``span_hashes`` turns two of them into the hash of a span."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(len(data)), out=out[1:])
    return out


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end), equal for equal bytes wherever they stand."""
    return mix((running[ends] - running[starts]) * powers(len(running), "down")[starts]
               + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and byte start of every word, and the number of words before each row (rows + 1).

    Words are runs of bytes other than ASCII white space; ``lower`` folds A-Z first.
    """
    solid = np.concatenate([[False], ~_SPACE[data], [False]])
    begins, stops = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[1:-1][inner]
    stops[inner - 1] = solid[1:-1][inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hashes(prefix_hashes(_LOWER[data] if lower else data), starts, ends)
    return hashes, starts, np.searchsorted(starts, offsets)


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit integers that Spark holds."""
    return x.view(np.int64)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list column with ``counts`` of the ``values`` in each row."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` followed by ``columns``, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def texts_of(docs: DataFrame, keys: DataFrame, buckets: int = 1 << 20) -> DataFrame:
    """The rows of ``docs`` that ``keys`` names by doc_id and text_key, with the other columns of ``keys``.

    Few documents are usually asked for, and only theirs should be shuffled. So documents first pass a
    filter of the keys' hash buckets, which is broadcast: at most ``buckets`` numbers, whatever the input.
    """
    bucket = F.pmod(F.xxhash64("text_key"), F.lit(buckets)).cast("int")
    wanted = keys.select(bucket.alias("_bucket")).distinct()
    keys = keys.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    return (docs.withColumn("_bucket", bucket).join(F.broadcast(wanted), "_bucket", "left_semi").drop("_bucket")
            .join(keys, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))).drop("_id", "_key"))
