"""Data-quality reports returned as tables: duplicates, nulls and key constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_rows(df: DataFrame, keys: Sequence[str], size_col: str = "group_size") -> DataFrame:
    """Every row of each group of two or more rows sharing ``keys``; nulls count as equal.

    Group sizes are counted with a partial aggregation, then joined back, so a hot key
    never has to be gathered in one window partition.
    """
    sizes = (df.groupBy(*[F.col(k).alias(f"_dup_{k}") for k in keys]).agg(F.count(F.lit(1)).alias(size_col))
             .where(F.col(size_col) > 1))
    cond = [df[k].eqNullSafe(sizes[f"_dup_{k}"]) for k in keys]
    return df.join(sizes, cond, "inner").drop(*[f"_dup_{k}" for k in keys])


def null_profile(df: DataFrame, table_name: str, only_nonzero: bool = False) -> DataFrame:
    """Null count per column in one pass: (table_name, column_name, nulls, rows)."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                      for i, c in enumerate(df.columns)])
    out = (wide.select(F.lit(table_name).alias("table_name"), F.inline(pairs), F.col("rows"))
           .select("table_name", "column_name", F.col("nulls").cast("bigint"), F.col("rows").cast("bigint")))
    return out.where(F.col("nulls") > 0) if only_nonzero else out


def null_flags(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Row count and a has-nulls flag per column: (column_name, has_nulls, rows)."""
    cols = [c for c in df.columns if c not in set(exclude)]
    aggs = [F.bool_or(F.col(c).isNull()).alias(f"f{i}") for i, c in enumerate(cols)]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"f{i}"), F.lit(False)).alias("has_nulls"))
                      for i, c in enumerate(cols)])
    return wide.select(F.inline(pairs), F.col("rows").cast("bigint"))


def check_primary_key(df: DataFrame, key: str, dimension: str) -> DataFrame:
    """Key values that are null or repeated: (dimension, key_value, occurrences)."""
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    return (counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
            .select(F.lit(dimension).alias("dimension"), "key_value", F.col("occurrences").cast("bigint")))


def check_not_null(df: DataFrame, table_name: str, required: Sequence[str], row_key: Column) -> DataFrame:
    """One row per (row, required column) whose value is null: (table_name, row_key, column_name)."""
    failed = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull())
    return (df.select(row_key.cast("string").alias("row_key"), failed.alias("_failed"))
            .where(F.size("_failed") > 0)
            .select(F.lit(table_name).alias("table_name"), "row_key", F.explode("_failed").alias("column_name")))


def check_domain(df: DataFrame, table_name: str, max_lengths: Mapping[str, int],
                 decimals: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """Values longer than their declared length or outside their decimal precision.

    Returns (table_name, column_name, value, rows); nulls pass.
    """
    checks = []
    for c, n in max_lengths.items():
        checks.append(F.when(F.length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"),
                                                               F.col(c).cast("string").alias("value"))))
    for c, (precision, scale) in (decimals or {}).items():
        fits = F.col(c).try_cast(f"decimal({precision},{scale})").isNotNull()
        checks.append(F.when(F.col(c).isNotNull() & ~fits,
                             F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(F.explode(found).alias("_v"))
            .groupBy(F.col("_v.column_name").alias("column_name"), F.col("_v.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "value", F.col("rows").cast("bigint")))


def check_foreign_keys(fact: DataFrame, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact keys missing from their dimension: (key_name, value, fact_rows); null keys pass.

    All keys are counted in one pass over the fact, so the anti join sees one row per key and value.
    """
    keys = F.array(*[F.struct(F.lit(key).alias("key_name"), F.col(key).cast("string").alias("value")) for key, _, _ in references])
    values = (fact.select(F.inline(keys)).where(F.col("value").isNotNull()).groupBy("key_name", "value")
              .agg(F.count(F.lit(1)).cast("bigint").alias("fact_rows")))
    known = reduce(DataFrame.unionByName, [
        dim.select(F.lit(key).alias("key_name"), F.col(dim_key).cast("string").alias("value")) for key, dim, dim_key in references])
    return values.join(known, ["key_name", "value"], "left_anti")
