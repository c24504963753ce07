"""Deterministic deduplication by file order.

File order is an explicit ordinal column, never the physical row order. ``row_number() = 1``
over a key lets Spark run a partial group limit before the shuffle, so a hot key is cut
down on the map side instead of being sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_last() if descending else col.asc_nulls_first())
    return out


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per key in ``order``; null keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=False))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the last row per key in ``order``; null keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=True))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def flag_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str,
               descending: bool = False, shares: int = 32) -> DataFrame:
    """Add ``name``: true for exactly one row per key, the first in ``order`` (the last if ``descending``), else false.

    Unlike ``keep_first`` this keeps all rows, so a key that many of them share can't shrink before the shuffle. Its
    rows are therefore dealt to several tasks, and only each task's first row takes part in a second comparison.
    """
    order = _order(order, descending)
    dealt = df.withColumn("_share", F.pmod(F.monotonically_increasing_id(), F.lit(shares)).cast("int"))
    local = F.row_number().over(Window.partitionBy(*keys, "_share").orderBy(*order))
    dealt = dealt.withColumn("_share", F.when(local == 1, F.lit(-1)).otherwise(F.col("_share")))
    among = F.row_number().over(Window.partitionBy(*keys, "_share").orderBy(*order))
    return dealt.withColumn(name, (F.col("_share") == -1) & (among == 1)).drop("_share")


def dedupe_cascade(df: DataFrame, key_sets: Sequence[Sequence[str]], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per key set, one key set after another among the survivors."""
    for keys in key_sets:
        df = keep_first(df, keys, order)
    return df


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Collapse rows equal in ``cols`` (all columns by default) to one."""
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()
