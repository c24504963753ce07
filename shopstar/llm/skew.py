"""A join on a key that a large part of all rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 2000


def join_by_key(rows: DataFrame, keys: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which has one row for each value of ``key``.

    ``count`` is the column of ``keys`` that tells how many ``rows`` have the value. Values held by more
    than one row in HOT_KEYS, so fewer than HOT_KEYS of them, are broadcast and their rows stay where they
    are. All others are shuffled, where each makes up a small part of a task.
    """
    total = rows.count()
    hot = F.col(count) * HOT_KEYS > total
    common = F.broadcast(keys.where(hot))
    return rows.join(common, key).unionByName(
        rows.join(common.select(key), key, "left_anti").join(keys.where(~hot), key))
