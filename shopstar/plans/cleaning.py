"""Cleaners: one lazy plan per raw export, from raw DataFrame to cleaned DataFrame.

Step order changes results (some steps are not idempotent), so each cleaner keeps its
order exactly. File order is the ``unnamed_0`` ordinal (per file where a table has several),
or (page_no, row_number) for HTML pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar import functions as fn
from shopstar.functions.ids import LINE_PRODUCT_PATTERN, ORDER_USER_PATTERN
from shopstar.operators import dedupe, frames, quality
from shopstar.sources.html import dataset_rows

ORDINAL = "unnamed_0"

# Raw product types mapped in three ordered, case-sensitive passes before upper-casing.
PRODUCT_TYPE_TYPOS = {"toolss": "TOOLS", "cosmetic": "COSMETICS"}
PRODUCT_TYPE_REASSIGNED = {"BALLOON": "TOYS AND ENTERTAINMENT", "BOW TIE": "ACCESSORY",
                           "JEWELRY": "ACCESSORY", "WASHING MACHINE": "APPLIANCES"}
PRODUCT_TYPE_MERGED = {"TECHNOLOGY": "ELECTRONICS AND TECHNOLOGY",
                       "STATIONARY": "STATIONARY AND SCHOOL SUPPLIES"}
EXCLUDED_PRODUCT_TYPES = ("OTHERS",)
UNKNOWN_PRODUCT_TYPE = "Unknown"
MISSING_JOB_LEVEL = "N/A"

MERCHANT_COLUMNS = ["merchant_id", "name", "creation_date", "street", "state", "city", "country",
                    "contact_number"]
STAFF_COLUMNS = ["staff_id", "name", "job_level", "creation_date", "street", "state", "city", "country",
                 "contact_number"]
DELAY_COLUMNS = ["order_id", "delay in days"]


# ---- marketing -----------------------------------------------------------------------------

def clean_campaigns(raw: DataFrame) -> DataFrame:
    """First row per raw campaign name, then standard IDs, sentence-case names, unquoted
    descriptions and the discount as a fraction."""
    first = dedupe.keep_first(raw, ["campaign_name"], [ORDINAL])
    return first.select(
        fn.campaign_id(F.col("campaign_id")).alias("campaign_id"),
        fn.sentence_case(F.col("campaign_name")).alias("campaign_name"),
        fn.strip_quotes(F.col("campaign_description")).alias("campaign_description"),
        fn.percentage(F.col("discount")).alias("discount"),
    )


def campaign_reports(raw: DataFrame) -> dict[str, DataFrame]:
    data = frames.drop_index_columns(raw, ordinal=ORDINAL)
    return {"duplicate_names": quality.duplicate_rows(data, ["campaign_name"]),
            "nulls": quality.null_profile(data.drop(ORDINAL), "campaign_list")}


def clean_campaign_orders(raw: DataFrame) -> DataFrame:
    """Standard campaign IDs, parsed dates, arrival days from digits and the availed flag,
    then the first row per order in file order."""
    cleaned = raw.select(
        F.col(ORDINAL),
        F.col("order_id"),
        fn.campaign_id(F.col("campaign_id")).alias("campaign_id"),
        fn.iso_date(F.col("transaction_date")).alias("transaction_date"),
        fn.days_from_digits(F.col("estimated_arrival")).alias("estimated_arrival_in_days"),
        fn.availed_flag(F.col("availed")).alias("availed"),
    )
    return dedupe.keep_first(cleaned, ["order_id"], [ORDINAL]).drop(ORDINAL)


def campaign_order_reports(raw: DataFrame) -> dict[str, DataFrame]:
    data = raw
    return {"duplicate_orders": quality.duplicate_rows(data, ["order_id"]),
            "nulls": quality.null_profile(data.drop(ORDINAL), "campaign_orders")}


# ---- business -----------------------------------------------------------------------------

def standard_listings(raw: DataFrame) -> DataFrame:
    """Every listing with its standard product ID, upper-case name and mapped upper-case type, in file order."""
    return raw.select(
        F.col(ORDINAL),
        fn.catalog_product_id(F.col("product_id")).alias("product_id"),
        fn.product_name(F.col("product_name")).alias("product_name"),
        F.upper(fn.remap(F.col("product_type"), PRODUCT_TYPE_TYPOS, PRODUCT_TYPE_REASSIGNED,
                         PRODUCT_TYPE_MERGED)).alias("product_type"),
        F.col("price"),
    )


def catalog_listings(raw: DataFrame) -> DataFrame:
    """The last listing per cleaned product ID with upper-case mapped types, before any exclusion."""
    return dedupe.keep_last(standard_listings(raw), ["product_id"], [ORDINAL]).drop(ORDINAL)


def labelled_products(listings: DataFrame, *keep: str) -> DataFrame:
    """Listings with readable types and prices rounded to cents; ``keep`` names columns that go along."""
    return listings.select(
        *keep, "product_id", "product_name",
        fn.category_label(F.coalesce(F.col("product_type"), F.lit(UNKNOWN_PRODUCT_TYPE))).alias("product_type"),
        fn.round_price(F.col("price").cast("double")).alias("price"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Standard IDs, upper-case names, mapped types, last listing per product, OTHERS removed,
    prices rounded to cents."""
    return labelled_products(frames.exclude(catalog_listings(raw), "product_type", EXCLUDED_PRODUCT_TYPES))


# ---- customer management ------------------------------------------------------------------

def clean_user_cards(raw: DataFrame) -> DataFrame:
    """Standard user IDs and names, upper-case banks, hashed card numbers, first row per user."""
    cleaned = raw.select(
        F.col(ORDINAL),
        fn.user_id(F.col("user_id")).alias("user_id"),
        fn.person_name(F.col("name")).alias("name"),
        fn.require_hashed(fn.hash_card(F.col("credit_card_number"))).alias("credit_card_number"),
        F.upper(F.col("issuing_bank")).alias("issuing_bank"),
    )
    return dedupe.keep_first(cleaned, ["user_id"], [ORDINAL]).drop(ORDINAL)


def clean_user_profiles(raw: DataFrame) -> DataFrame:
    """Standard IDs and names, ISO timestamps or a marker, upper-case country, title-case street,
    first row per user."""
    cleaned = raw.select(
        F.col(ORDINAL),
        fn.user_id(F.col("user_id")).alias("user_id"),
        fn.person_name(F.col("name")).alias("name"),
        fn.iso_timestamp(F.col("creation_date"), on_error="marker").alias("creation_date"),
        fn.iso_timestamp(F.col("birthdate"), on_error="marker").alias("birthdate"),
        fn.title_case(F.col("street")).alias("street"),
        F.col("state"), F.col("city"),
        F.upper(F.col("country")).alias("country"),
        F.col("gender"), F.col("device_address"), F.col("user_type"),
    )
    return dedupe.keep_first(cleaned, ["user_id"], [ORDINAL]).drop(ORDINAL)


def clean_user_jobs(raw: DataFrame) -> DataFrame:
    """Standard IDs and names, a missing job level as N/A, first row per user."""
    cleaned = raw.select(
        F.col(ORDINAL),
        fn.user_id(F.col("user_id")).alias("user_id"),
        fn.person_name(F.col("name")).alias("name"),
        F.col("job_title"),
        F.coalesce(F.col("job_level"), F.lit(MISSING_JOB_LEVEL)).alias("job_level"),
    )
    return dedupe.keep_first(cleaned, ["user_id"], [ORDINAL]).drop(ORDINAL)


# ---- enterprise -----------------------------------------------------------------------------

def clean_assignments(raw: DataFrame) -> DataFrame:
    """Standard merchant and staff prefixes on every assignment row; repeats stay."""
    return raw.select(
        F.col("order_id"),
        fn.merchant_id(F.col("merchant_id")).alias("merchant_id"),
        fn.staff_id(F.col("staff_id")).alias("staff_id"),
    )


def assignment_reports(raw: DataFrame) -> dict[str, DataFrame]:
    return {"duplicate_orders": quality.duplicate_rows(raw, ["order_id"]),
            "nulls": quality.null_profile(raw, "order_assignments")}


def merchant_rows(pages: DataFrame) -> DataFrame:
    return dataset_rows(pages, "merchants", MERCHANT_COLUMNS)


def staff_rows(pages: DataFrame) -> DataFrame:
    return dataset_rows(pages, "staff", STAFF_COLUMNS)


def delay_rows(pages: DataFrame) -> DataFrame:
    return dataset_rows(pages, "delays", DELAY_COLUMNS)


PAGE_ORDER = ["page_no", "row_number", "page_id"]


def _clean_party(rows: DataFrame, id_col: str, id_fn, extra: dict, sort: bool = True) -> DataFrame:
    survivors = dedupe.dedupe_cascade(rows, [[id_col], ["name"]], PAGE_ORDER)
    cols = {
        id_col: id_fn(F.col(id_col)),
        "name": F.col("name"),
        **extra,
        "creation_date": fn.iso_timestamp(F.col("creation_date"), on_error="raise"),
        "street": fn.street(F.col("street")),
        "state": F.col("state"),
        "city": F.col("city"),
        "country": fn.country(F.col("country")),
        "contact_number": fn.phone(F.col("contact_number")),
    }
    out = survivors.select(*[v.alias(k) for k, v in cols.items()], *PAGE_ORDER)
    if not sort:
        return out
    return out.orderBy(F.col("creation_date").asc_nulls_last(), *PAGE_ORDER).drop(*PAGE_ORDER)


def clean_merchants(pages: DataFrame, sort: bool = True) -> DataFrame:
    """First row per raw merchant ID, then per raw name; standard IDs, streets, countries,
    phones and timestamps; sorted by creation time, nulls last.

    With ``sort=False`` the rows are not sorted and keep their page order columns
    (page_no, row_number, page_id) so a later step can order them without a second sort.
    """
    return _clean_party(merchant_rows(pages), "merchant_id", fn.merchant_id, {}, sort)


def clean_staff(pages: DataFrame, sort: bool = True) -> DataFrame:
    """As merchants, plus job levels with a capitalised first word."""
    return _clean_party(staff_rows(pages), "staff_id", fn.staff_id,
                        {"job_level": fn.first_word_capital(F.col("job_level"))}, sort)


def party_reports(rows: DataFrame, id_col: str, table: str) -> dict[str, DataFrame]:
    data = rows.drop("page_id", "page_no", "row_number")
    return {f"duplicate_{id_col}": quality.duplicate_rows(rows, [id_col]),
            "duplicate_name": quality.duplicate_rows(rows, ["name"]),
            "nulls": quality.null_profile(data, table, only_nonzero=True)}


def clean_delays(pages: DataFrame) -> DataFrame:
    """Delay rows from the delay pages, read as integers; rows equal in both columns collapse."""
    rows = delay_rows(pages)
    return rows.select("order_id", fn.integer_text(F.col("delay_in_days")).alias("delay_in_days")).dropDuplicates()


def country_standardization(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every raw country spelling in merchant, staff and user rows with its standard name and row count."""
    raw = (merchant_rows(pages).select("country")
           .unionByName(staff_rows(pages).select("country"))
           .unionByName(profiles.select("country")))
    counts = raw.where(F.col("country").isNotNull()).groupBy(F.col("country").alias("raw_country")).agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_country", fn.country(F.col("raw_country")).alias("standardized"),
                         F.col("rows").cast("bigint"))


# ---- operations -----------------------------------------------------------------------------

ORDER_RAW_COLUMNS = ["order_id", "user_id", "estimated_arrival", "transaction_date"]


def order_steps(raw: DataFrame) -> dict[str, DataFrame]:
    """The intermediate frames of the order cleaner, keyed by step name, all keeping ``source_file``."""
    collapsed = raw.dropDuplicates(["source_file", *ORDER_RAW_COLUMNS])
    required = frames.require(collapsed, ["order_id", "user_id", "transaction_date"])
    standard = required.withColumn("user_id", fn.order_user_id(F.col("user_id")))
    valid = frames.keep_matching(standard, "user_id", ORDER_USER_PATTERN)
    return {"raw": raw, "after_repeats": collapsed, "after_required": required, "after_user_pattern": valid}


def clean_order_headers(raw: DataFrame, keep_source: bool = False) -> DataFrame:
    """Repeats within a file dropped, incomplete rows dropped, standard and valid user IDs,
    parsed dates (bad ones become null and stay) and arrival days."""
    valid = order_steps(raw)["after_user_pattern"]
    cols = [F.col("order_id"), F.col("user_id"),
            fn.iso_date(F.col("transaction_date")).alias("transaction_date"),
            fn.days_from_suffix(F.col("estimated_arrival")).alias("estimated_arrival_in_days")]
    if keep_source:
        cols.insert(0, F.col("source_file"))
    return valid.select(*cols)


PAIR_KEYS = ["pair_id", ORDINAL]
LINE_COLUMNS = ["pair_id", "order_id", "product_name", "product_id", "price", "quantity"]


def zipped_line_items(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Rows of both halves with equal (pair_id, unnamed_0); the order ID comes from the price side."""
    left = products.select(*PAIR_KEYS, "product_name", "product_id")
    right = prices.select(*PAIR_KEYS, "order_id", "price", "quantity")
    return left.join(right, PAIR_KEYS, "inner")


def standardized_line_items(zipped: DataFrame) -> DataFrame:
    """Cleaned columns of zipped lines, before the product-ID filter and the repeat collapse."""
    return _with_readable_values(zipped.withColumn("product_id", fn.line_product_id(F.col("product_id"))))


def _with_readable_values(lines: DataFrame) -> DataFrame:
    """Lines with cleaned names, prices and quantities.

    The price is parsed in its own projection and formatted in the next, so the parse
    runs once per row rather than once per use inside the rounding arithmetic.
    """
    parsed = lines.select(
        "pair_id", ORDINAL, "order_id",
        fn.title_case(F.col("product_name")).alias("product_name"), "product_id",
        fn.price_value(F.col("price")).alias("_price_value"),
        fn.quantity(F.col("quantity")).alias("quantity"),
    )
    return parsed.select("pair_id", ORDINAL, "order_id", "product_name", "product_id",
                         fn.two_decimals_text(F.col("_price_value")).alias("price"), "quantity")


def clean_line_items(products: DataFrame, prices: DataFrame, by_order: bool = False, priced: bool = False) -> DataFrame:
    """Zip each file pair by row position, clean IDs, names, quantities and prices, keep valid
    product IDs and collapse equal rows within each pair.

    Lines are dealt out before their texts are cleaned, by keys that equal lines share, so the costly part is spread
    evenly and the collapse needs no shuffle of its own. ``by_order`` leaves out lines without an order and deals the
    others by order alone, which also serves joins on the order. ``priced`` leaves out lines without a readable price.
    A null test on the cleaned price would do the same, but Spark moves it to the scan, where it formats every price
    and parses it again for each step of the rounding.
    """
    if priced:
        prices = prices.where(F.abs(fn.price_value(F.col("price"))) < float("inf"))
    zipped = zipped_line_items(products, prices).withColumn("product_id", fn.line_product_id(F.col("product_id")))
    valid = frames.keep_matching(zipped, "product_id", LINE_PRODUCT_PATTERN)
    if by_order:
        dealt = valid.where(F.col("order_id").isNotNull()).repartition("order_id")
    else:
        dealt = valid.repartition("pair_id", "order_id", "product_id")
    return _with_readable_values(dealt).select(*LINE_COLUMNS).dropDuplicates(LINE_COLUMNS)


# DuckDB SQL over the raw tables stating what some cleaners return.

CLEAN_ASSIGNMENTS_SQL = """
SELECT order_id,
       regexp_replace(merchant_id, 'MERCHANT([0-9]+)', 'M\\1', 'g') AS merchant_id,
       regexp_replace(staff_id, 'STAFF([0-9]+)', 'S\\1', 'g') AS staff_id
FROM order_assignments
"""

CLEAN_CAMPAIGN_ORDERS_SQL = """
WITH c AS (
  SELECT unnamed_0, order_id, replace(campaign_id, 'CAMPAIGN', 'C') AS campaign_id,
         coalesce(try_strptime(transaction_date, '%Y-%m-%d'), try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(transaction_date, '%Y-%m-%dT%H:%M:%S'),
                  try_strptime(transaction_date, '%m/%d/%Y'))::DATE AS transaction_date,
         try_cast(nullif(regexp_replace(estimated_arrival, '[^0-9]', '', 'g'), '') AS INTEGER)
           AS estimated_arrival_in_days,
         CASE WHEN lower(trim(availed)) IN ('1', '1.0', 'true') THEN true
              WHEN lower(trim(availed)) IN ('0', '0.0', 'false') THEN false END AS availed,
         row_number() OVER (PARTITION BY order_id ORDER BY unnamed_0) AS rn
  FROM campaign_orders
)
SELECT order_id, campaign_id, transaction_date, estimated_arrival_in_days, availed FROM c WHERE rn = 1
"""
