"""Identifier standardisation for products, users, merchants, staff and campaigns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstar.functions.text import strip

_MAX_LEN = 2147483647

# Patterns of well-formed identifiers after cleaning.
LINE_PRODUCT_PATTERN = r"^P[0-9]{5}\z"
ORDER_USER_PATTERN = r"^U[0-9]{5}\z"


def catalog_product_id(c: Column) -> Column:
    """Delete spaces and hyphens, upper-case, then replace the first seven characters by ``P``.

    ``product-00042`` gives ``P00042``; an already short ``P00042`` gives ``P``.
    """
    return F.concat(F.lit("P"), F.substring(F.upper(F.translate(c, " -", "")), 8, _MAX_LEN))


def line_product_id(c: Column) -> Column:
    """Strip, upper-case and turn every ``PRODUCT`` into ``P``."""
    return F.replace(F.upper(strip(c)), F.lit("PRODUCT"), F.lit("P"))


def user_id(c: Column) -> Column:
    """Delete spaces and hyphens, upper-case; leading ``USER`` becomes ``U``, else ``U`` is prefixed unless present."""
    s = F.upper(F.translate(c, " -", ""))
    return (F.when(s.startswith("USER"), F.concat(F.lit("U"), F.substring(s, 5, _MAX_LEN)))
            .when(s.startswith("U"), s)
            .otherwise(F.concat(F.lit("U"), s)))


def order_user_id(c: Column) -> Column:
    """Strip, upper-case and turn every ``USER`` into ``U``; hyphens stay."""
    return F.replace(F.upper(strip(c)), F.lit("USER"), F.lit("U"))


def merchant_id(c: Column) -> Column:
    """``MERCHANT`` followed by digits becomes ``M`` and the digits; case-sensitive, anywhere."""
    return F.regexp_replace(c, r"MERCHANT([0-9]+)", "M$1")


def staff_id(c: Column) -> Column:
    """``STAFF`` followed by digits becomes ``S`` and the digits; case-sensitive, anywhere."""
    return F.regexp_replace(c, r"STAFF([0-9]+)", "S$1")


def campaign_id(c: Column) -> Column:
    """Every case-sensitive ``CAMPAIGN`` becomes ``C``."""
    return F.replace(c, F.lit("CAMPAIGN"), F.lit("C"))
