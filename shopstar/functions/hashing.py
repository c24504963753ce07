"""Hashing of sensitive values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_SHA256 = r"^[0-9a-f]{64}$"


def hash_card(c: Column) -> Column:
    """Lower-case hex SHA-256 of the value's UTF-8 text as stored; null stays null.

    The hash is unsalted, as the warehouse expects it; it is not anonymisation.
    """
    return F.sha2(c.cast("string"), 256)


def require_hashed(c: Column) -> Column:
    """Pass a hashed column through, failing the job on any value that is not a SHA-256 hex digest."""
    return F.when(c.isNull() | c.rlike(HEX_SHA256), c).otherwise(
        F.raise_error(F.lit("refusing to write an unhashed card number")).cast("string"))
