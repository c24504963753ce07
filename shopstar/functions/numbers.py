"""Parsing of amounts, quantities, day counts and flags typed by people."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstar.functions.text import strip

# A plain decimal such as 12, 12., 12.5 or .5 (no sign, no exponent).
UNSIGNED_DECIMAL = r"^([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# A number as Python's float() reads it, without the nan/inf spellings.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Veltkamp splitting constant 2**27 + 1, used for an error-free product.
_SPLIT = 134217729.0


def percentage(c: Column) -> Column:
    """Keep ASCII digits and dots and divide by 100.

    Nothing left, or null, gives 0.0; text that is not one decimal (``1.2.3``) gives null.
    The sign is lost: ``-5%`` gives 0.05.
    """
    kept = F.regexp_replace(c, r"[^0-9.]", "")
    return (F.when(c.isNull() | (kept == ""), F.lit(0.0))
            .when(kept.rlike(UNSIGNED_DECIMAL), F.try_divide(kept.try_cast("double"), F.lit(100.0)))
            .otherwise(F.lit(None).cast("double")))


def quantity(c: Column) -> Column:
    """Keep ASCII digits and read them as an integer (``2.5kg`` gives 25); none or null gives 0."""
    return F.coalesce(F.regexp_replace(c, r"[^0-9]", "").try_cast("int"), F.lit(0))


def days_from_suffix(c: Column) -> Column:
    """Delete the literal ``days``, strip and read a whole number; the sign is kept.

    ``-3 days`` gives -3; ``1day``, ``tbd`` and ``2.5days`` give null.
    """
    s = strip(F.replace(c, F.lit("days"), F.lit("")))
    value = s.try_cast("double")
    whole = s.rlike(NUMBER) & (value == F.floor(value)) & (F.abs(value) < 2147483648.0)
    return F.when(whole, value.cast("int")).otherwise(F.lit(None).cast("int"))


def days_from_digits(c: Column) -> Column:
    """Keep ASCII digits and read them as an integer (``3-5days`` gives 35); none gives null."""
    return F.regexp_replace(c, r"[^0-9]", "").try_cast("int")


def round_price(c: Column) -> Column:
    """Two decimals: scale by 100, round half to even, unscale."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def _cents_half_even(x: Column) -> Column:
    """The exact binary value of ``x`` in cents, rounded half to even, as a long.

    ``x * 100`` in floating point may land exactly on a half while the exact product
    does not; Dekker's error-free product recovers the sign of the rounding error.
    """
    p = x * F.lit(100.0)
    big = x * F.lit(_SPLIT)
    high = big - (big - x)
    low = x - high
    error = (high * F.lit(100.0) - p) + low * F.lit(100.0)
    floor = F.floor(p)
    at_half = (p - floor) == F.lit(0.5)
    even_floor = F.when(floor % 2 == 0, floor).otherwise(floor + 1)
    return (F.when(at_half & (error > 0), floor + 1)
            .when(at_half & (error < 0), floor)
            .when(at_half, even_floor)
            .otherwise(F.rint(p).cast("long")))


def two_decimals_text(x: Column) -> Column:
    """Format a double with exactly two decimals, rounding its exact value half to even; infinite values give null."""
    cents = _cents_half_even(x)
    whole = F.abs(cents)
    text = F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")),
                    F.floor(whole / 100).cast("string"), F.lit("."),
                    F.lpad((whole % 100).cast("string"), 2, "0"))
    # Beyond 2**53 cents there are no fractional digits to round.
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("string")) \
            .when(F.abs(x) >= F.lit(9.0e13), F.format_string("%.2f", x)) \
            .otherwise(text)


def price_value(c: Column) -> Column:
    """Strip and read a number as a double; unreadable (``$12.50``, ``1,299.00``, ``N/A``) or null gives null."""
    s = strip(c)
    return F.when(s.rlike(NUMBER), s.try_cast("double"))


def price_text(c: Column) -> Column:
    """Strip and read a number; unreadable (``$12.50``, ``1,299.00``, ``N/A``) or null gives null.

    Readable values become text with exactly two decimals (``12.4999`` gives ``12.50``).
    On large frames, select ``price_value`` into a column first and format that column with
    ``two_decimals_text``: the rounding refers to the value many times, and a staged column
    is parsed once instead of once per reference.
    """
    return two_decimals_text(price_value(c))


def availed_flag(c: Column) -> Column:
    """``1``, ``1.0``, ``true`` are true; ``0``, ``0.0``, ``false`` are false; anything else null."""
    t = F.lower(strip(c))
    return (F.when(t.isin("1", "1.0", "true"), F.lit(True))
            .when(t.isin("0", "0.0", "false"), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def integer_text(c: Column) -> Column:
    """Integer text, surrounding whitespace ignored; unreadable gives null."""
    s = strip(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))
