"""Equi-join operators with explicit null handling.

Spark's ``=`` never matches nulls, while the exports' merges treat null keys as equal;
merges therefore take ``null_safe`` and use ``<=>`` on nullable keys. Join strategy is
left to adaptive execution: a side is broadcast only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``, otherwise the join stays a sort-merge join and
skewed partitions are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zip_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on a position key such as (file pair, row index); rows without a partner vanish."""
    return left.join(right, list(keys), "inner")


def outer_merge(frames: Sequence[DataFrame], keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Full outer joins on ``keys``; key columns take whichever side is present."""
    out = frames[0]
    for other in frames[1:]:
        a, b = out.alias("_a"), other.alias("_b")
        if null_safe:
            cond = [F.col(f"_a.{k}").eqNullSafe(F.col(f"_b.{k}")) for k in keys]
        else:
            cond = [F.col(f"_a.{k}") == F.col(f"_b.{k}") for k in keys]
        joined = a.join(b, cond, "full")
        cols = [F.coalesce(F.col(f"_a.{k}"), F.col(f"_b.{k}")).alias(k) for k in keys]
        cols += [F.col(f"_a.{c}") for c in out.columns if c not in keys]
        cols += [F.col(f"_b.{c}") for c in other.columns if c not in keys and c not in out.columns]
        out = joined.select(*cols)
    return out


def keep_known(df: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Keep rows whose ``key`` exists in ``dim``; a semi join never multiplies rows."""
    dim_key = dim_key or key
    known = dim.select(F.col(dim_key).alias("_known_key")).where(F.col("_known_key").isNotNull())
    return df.join(known, df[key] == known["_known_key"], "left_semi")


def keep_known_bounded(df: DataFrame, dim: DataFrame, key: str, pattern: str) -> DataFrame:
    """Semi join against a dimension whose matching keys fit a fixed pattern.

    Only dimension keys matching ``pattern`` can meet rows that were filtered by the
    same pattern, so the broadcast side is bounded by the pattern's key space
    (for ``P`` plus five digits, 100,000 keys), not by the data.
    """
    known = (dim.select(F.col(key).alias("_known_key"))
             .where(F.col("_known_key").rlike(pattern)).distinct())
    return df.join(F.broadcast(known), df[key] == known["_known_key"], "left_semi")


def lookup(df: DataFrame, other: DataFrame, keys: Sequence[str], columns: Sequence[str],
           null_safe_keys: Sequence[str] = ()) -> DataFrame:
    """Left join ``other`` on ``keys`` and attach ``columns``; repeated matches multiply rows."""
    b = other.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *columns)
    cond = [df[k].eqNullSafe(b[f"_r_{k}"]) if k in null_safe_keys else df[k] == b[f"_r_{k}"] for k in keys]
    return df.join(b, cond, "left").drop(*[f"_r_{k}" for k in keys])
