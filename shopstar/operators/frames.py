"""Column-level DataFrame operators: projections, renames, filters and unions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INDEX_COLUMN = re.compile(r"^(unnamed|_c[0-9]+$)", re.IGNORECASE)


def drop_first_column(df: DataFrame) -> DataFrame:
    """Drop column 0, whatever its name."""
    return df.drop(df.columns[0])


def drop_index_columns(df: DataFrame, ordinal: str | None = None) -> DataFrame:
    """Drop index columns left by an earlier export (``unnamed...`` or Spark's ``_c<n>``).

    ``ordinal`` names a column to keep even if it looks like an index, because
    file order is still needed downstream.
    """
    return df.drop(*[c for c in df.columns if _INDEX_COLUMN.match(c) and c != ordinal])


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def normalize_headers(df: DataFrame, lower: bool = True, underscores: bool = True) -> DataFrame:
    """Strip header names, optionally lower-case them and turn spaces into underscores."""
    names = []
    for name in df.columns:
        n = name.strip()
        if lower:
            n = n.lower()
        if underscores:
            n = re.sub(r"\s+", "_", n)
        names.append(n)
    return df.toDF(*names)


def prefix_columns(df: DataFrame, prefix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Prefix every column not in ``keep`` and not already prefixed."""
    keep = set(keep)
    return df.select(*[F.col(c) if c in keep or c.startswith(prefix) else F.col(c).alias(prefix + c)
                       for c in df.columns])


def require(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    return df.dropna(how="any", subset=list(cols))


def keep_matching(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Keep rows whose ``col`` matches ``pattern``; null fails."""
    return df.where(F.coalesce(F.col(col).rlike(pattern), F.lit(False)))


def exclude(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Remove rows whose ``col`` is one of ``values``; nulls stay."""
    c = F.col(col)
    return df.where(c.isNull() | ~c.isin(list(values)))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the named columns by their defaults."""
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in defaults.items() if k in df.columns})


def apply_rules(df: DataFrame, rules: Mapping[str, "callable"]) -> DataFrame:
    """Apply a table's column rules to whichever of their columns exist."""
    present = {c: fn(F.col(c)) for c, fn in rules.items() if c in df.columns}
    return df.withColumns(present) if present else df


def conform(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; values that do not parse become null."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in df.columns})


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate by column name, keeping duplicates; missing columns become null."""
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def with_columns_in_order(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Project exactly the given named expressions, in order."""
    return df.select(*[expr.alias(name) for name, expr in columns.items()])
