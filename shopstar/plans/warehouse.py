"""Dimensional model: seven dimensions around the product-sale fact.

``Warehouse`` wires the cleaners to the raw exports of one folder and exposes every
cleaned table, dimension and the fact as lazy DataFrames. Nothing is collected; each
property builds a plan that Spark optimises as a whole.

Scale notes. The fact joins lines, orders, campaign transactions and assignments all on
``order_id``, so the growing line side is hash-partitioned once and every later join reuses
that partitioning. The campaign lookup matches on (order_id, date) but is written as a join on
``order_id`` plus a date test, which is equivalent because cleaned campaign transactions hold one
row per order. The product semi join broadcasts product keys of the form P plus five digits, a
key space of at most 100,000 values. Every other join strategy is chosen by adaptive execution from
measured sizes, with skewed partitions split (one merchant serves about 8% of orders).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar import functions as fn
from shopstar.functions.ids import LINE_PRODUCT_PATTERN
from shopstar.operators import frames, joins
from shopstar.operators.calendar import date_spine, earliest
from shopstar.operators.positions import with_positions
from shopstar.plans import cleaning
from shopstar.sources.tables import RawExports

DEFAULT_AS_OF = dt.date(2024, 1, 1)
CALENDAR_DAYS_AHEAD = 1825

# Unknown-member keys used when a fact row has no campaign, merchant or staff.
UNKNOWN_CAMPAIGN = "C00000"
UNKNOWN_MERCHANT = "M00000"
UNKNOWN_STAFF = "S0000000"

FACT_COLUMNS = ["order_id", "product_id", "user_id", "date_id", "campaign_id", "merchant_id", "staff_id",
                "quantity"]

# Declared column types of every warehouse table, in column order.
TABLE_SCHEMAS = {
    "product_dimension": "product_id string, product_name string, product_type string, "
                         "product_price decimal(10,2)",
    "campaign_dimension": "campaign_id string, campaign_name string, campaign_description string, "
                          "campaign_discount decimal(5,2)",
    "merchant_dimension": "merchant_id string, merchant_name string, merchant_creation_date timestamp_ntz, "
                          "merchant_street string, merchant_state string, merchant_city string, "
                          "merchant_country string, merchant_contact_number string",
    "staff_dimension": "staff_id string, staff_name string, staff_job_level string, "
                       "staff_creation_date timestamp_ntz, staff_street string, staff_state string, "
                       "staff_city string, staff_country string, staff_contact_number string",
    "user_dimension": "user_id string, user_name string, user_job_title string, user_job_level string, "
                      "user_credit_card_number string, user_issuing_bank string, user_street string, "
                      "user_state string, user_city string, user_country string, "
                      "user_birthdate timestamp_ntz, user_gender string, user_device_address string, "
                      "user_creation_date timestamp_ntz, user_type string",
    "order_dimension": "order_id string, order_estimated_arrival_in_days int, "
                       "order_is_discount_availed boolean, order_delay_in_days int",
    "date_dimension": "date_id date, date_year int, date_quarter int, date_month int, date_month_name string, "
                      "date_day_in_month int, date_day_name string, date_is_weekend boolean, "
                      "date_is_holiday boolean, date_holiday_name string",
    "order_value_fact": "order_id string, user_id string, order_date date, lines bigint, units bigint, "
                        "unpriced_lines bigint, gross_value double, discount_rate double, discount_value double, "
                        "net_value double",
    "product_history": "product_id string, version int, product_name string, product_type string, "
                       "product_price decimal(10,2), changed array<string>, is_current boolean",
    "product_sale_fact": "product_sale_id bigint, order_id string, product_id string, user_id string, "
                         "date_id date, campaign_id string, merchant_id string, staff_id string, quantity int",
}


def product_dimension(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "product_type",
                           F.col("price").try_cast("decimal(10,2)").alias("product_price"))


def product_history(catalog: DataFrame) -> DataFrame:
    """Every listing of a product that differs from the one before it, as a numbered version.

    ``changed`` names the columns that differ from the version before. A value that comes back makes a new version.
    """
    tracked = ["product_name", "product_price", "product_type"]  # in text order, as ``changed`` lists them
    listings = cleaning.labelled_products(cleaning.standard_listings(catalog), cleaning.ORDINAL).where(
        F.col("product_id").rlike(LINE_PRODUCT_PATTERN)).withColumn("product_price", F.col("price").try_cast("decimal(10,2)"))
    per_product = Window.partitionBy("product_id")
    in_order = per_product.orderBy(cleaning.ORDINAL)
    before = F.lag(F.struct(*tracked)).over(in_order)
    compared = listings.withColumn("before", before).withColumn("changed", F.array_compact(F.array(*[
        F.when(F.col("before").isNotNull() & ~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in tracked])))
    versions = compared.where(F.col("before").isNull() | (F.size("changed") > 0))
    return versions.select(
        "product_id", F.row_number().over(in_order).alias("version"), "product_name", "product_type", "product_price", "changed",
        F.col(cleaning.ORDINAL).eqNullSafe(F.max(cleaning.ORDINAL).over(per_product)).alias("is_current"))


def campaign_dimension(campaigns: DataFrame) -> DataFrame:
    discount = F.round(F.col("discount"), 2).try_cast("decimal(5,2)")
    return campaigns.select("campaign_id", "campaign_name", "campaign_description",
                            discount.alias("campaign_discount"))


def _party_dimension(cleaned: DataFrame, prefix: str, key: str) -> DataFrame:
    typed = cleaned.withColumns({
        "creation_date": fn.parse_timestamp(F.col("creation_date")),
        "country": fn.blank_to_null(F.col("country")),
    })
    return frames.prefix_columns(typed, prefix, keep=[key])


def merchant_dimension(merchants: DataFrame) -> DataFrame:
    return _party_dimension(merchants, "merchant_", "merchant_id")


def staff_dimension(staff: DataFrame) -> DataFrame:
    return _party_dimension(staff, "staff_", "staff_id")


USER_COLUMNS = ["user_id", "user_name", "user_job_title", "user_job_level", "user_credit_card_number",
                "user_issuing_bank", "user_street", "user_state", "user_city", "user_country", "user_birthdate",
                "user_gender", "user_device_address", "user_creation_date", "user_type"]


def user_dimension(profiles: DataFrame, cards: DataFrame, jobs: DataFrame) -> DataFrame:
    """Full outer merge on (user_id, name), nulls matching nulls; one row per distinct pair."""
    merged = joins.outer_merge([profiles, cards, jobs], ["user_id", "name"], null_safe=True)
    merged = merged.withColumns({
        "birthdate": fn.marker_to_timestamp(F.col("birthdate")),
        "creation_date": fn.marker_to_timestamp(F.col("creation_date")),
        "job_level": F.when(F.col("job_level") == cleaning.MISSING_JOB_LEVEL, F.lit(None).cast("string"))
                      .otherwise(F.col("job_level")),
    })
    renamed = frames.prefix_columns(merged.withColumnRenamed("name", "user_name"), "user_", keep=["user_type"])
    return renamed.select(*USER_COLUMNS)


def order_dimension(orders: DataFrame, campaign_orders: DataFrame, delays: DataFrame) -> DataFrame:
    """Orders, campaign transactions and delays merged; disagreeing sources give several rows."""
    first = joins.outer_merge(
        [orders.select("order_id", "estimated_arrival_in_days", "transaction_date"),
         campaign_orders.select("order_id", "estimated_arrival_in_days", "transaction_date", "availed")],
        ["order_id", "estimated_arrival_in_days", "transaction_date"], null_safe=True)
    merged = joins.outer_merge([first, delays.select("order_id", "delay_in_days")], ["order_id"], null_safe=False)
    return merged.select(
        "order_id",
        F.col("estimated_arrival_in_days").alias("order_estimated_arrival_in_days"),
        F.coalesce(F.col("availed"), F.lit(False)).alias("order_is_discount_availed"),
        F.coalesce(F.col("delay_in_days"), F.lit(0)).alias("order_delay_in_days"),
    )


def date_dimension(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   holidays: dict[str, str] | None = None) -> DataFrame:
    """One row per day from the earliest order date to ``as_of`` plus 1,825 days, inclusive."""
    start = earliest(orders, "transaction_date", "start")
    end = F.date_add(F.lit(as_of), CALENDAR_DAYS_AHEAD)
    days = date_spine(start, F.col("start"), end)
    attrs = fn.calendar_attributes(F.col("date_id"), holidays)
    return days.select("date_id", *[v.alias(k) for k, v in attrs.items()])


def fact_lines(lines: DataFrame, products: DataFrame, orders: DataFrame, campaign_orders: DataFrame,
               assignments: DataFrame, merchants: DataFrame, staff: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The fact rows without their surrogate key; ``keep`` names columns of ``orders`` that go along."""
    known_lines = joins.keep_known_bounded(lines, products, "product_id", LINE_PRODUCT_PATTERN)
    known_assignments = joins.keep_known(joins.keep_known(assignments, merchants, "merchant_id"),
                                         staff, "staff_id")
    with_orders = known_lines.select("order_id", "product_id", "quantity").join(
        orders.select("order_id", "user_id", F.col("transaction_date").alias("date_id"), *keep), "order_id", "inner")
    campaigns = campaign_orders.select("order_id", F.col("transaction_date").alias("_campaign_date"),
                                       F.col("campaign_id").alias("_campaign_id"))
    with_campaign = with_orders.join(campaigns, "order_id", "left").select(
        "order_id", "product_id", "user_id", "date_id", "quantity", *keep,
        F.when(F.col("date_id").eqNullSafe(F.col("_campaign_date")), F.col("_campaign_id")).alias("campaign_id"))
    with_parties = with_campaign.join(known_assignments.select("order_id", "merchant_id", "staff_id"),
                                      "order_id", "left")
    filled = frames.fill_defaults(with_parties, {"campaign_id": UNKNOWN_CAMPAIGN,
                                                 "merchant_id": UNKNOWN_MERCHANT,
                                                 "staff_id": UNKNOWN_STAFF})
    return filled.select(*keep, *FACT_COLUMNS)


def order_value_fact(orders: DataFrame, lines: DataFrame, products: DataFrame, campaign_orders: DataFrame,
                     campaign_list: DataFrame) -> DataFrame:
    """One row per order with what was bought, its value and the discount that a campaign granted.

    Buyer and date come from the order's earliest header. Lines without a price count as lines and units but not as
    value. The rate is that of the campaign's first listing, 0 without an availed discount.
    """
    first = orders.groupBy("order_id").agg(F.min(F.struct(
        F.col("transaction_date").isNull().alias("undated"), "transaction_date", "user_id")).alias("first"))
    value = F.col("price").try_cast("double") * F.col("quantity")
    known = joins.keep_known_bounded(lines, products, "product_id", LINE_PRODUCT_PATTERN).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.count_if(F.col("price").isNull()).alias("unpriced_lines"),
        F.sum(value).alias("gross_value"))
    rates = campaign_list.groupBy("campaign_id").agg(F.min_by("discount", cleaning.ORDINAL).alias("discount_rate"))
    granted = campaign_orders.where("availed").join(rates, "campaign_id").select("order_id", "discount_rate")
    filled = frames.fill_defaults(first.join(known, "order_id", "left").join(granted, "order_id", "left"), {
        "lines": 0, "units": 0, "unpriced_lines": 0, "gross_value": 0.0, "discount_rate": 0.0})
    discount = F.col("gross_value") * F.col("discount_rate")
    return filled.select("order_id", F.col("first.user_id").alias("user_id"), F.col("first.transaction_date").alias("order_date"),
                         "lines", "units", "unpriced_lines", "gross_value", "discount_rate", discount.alias("discount_value"),
                         (F.col("gross_value") - discount).alias("net_value"))


def with_surrogate_key(fact: DataFrame, start: int = 1, name: str = "product_sale_id") -> DataFrame:
    """Dense sequential key over the fact sorted by all its columns ascending, nulls first."""
    order = [F.col(c).asc_nulls_first() for c in FACT_COLUMNS]
    keyed = with_positions(fact, order, name=name, start=start)
    return keyed.select(name, *FACT_COLUMNS)


class Warehouse:
    """Every cleaned table, dimension and the fact, built lazily from one folder of raw exports."""

    def __init__(self, raw: RawExports, as_of: dt.date = DEFAULT_AS_OF):
        self.raw = raw
        self.spark = raw.spark
        self.as_of = as_of

    # cleaned tables
    @cached_property
    def campaigns(self) -> DataFrame:
        return cleaning.clean_campaigns(self.raw.campaign_list)

    @cached_property
    def campaign_orders(self) -> DataFrame:
        return cleaning.clean_campaign_orders(self.raw.campaign_orders)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw.product_catalog)

    @cached_property
    def user_cards(self) -> DataFrame:
        return cleaning.clean_user_cards(self.raw.user_cards)

    @cached_property
    def user_profiles(self) -> DataFrame:
        return cleaning.clean_user_profiles(self.raw.user_profiles)

    @cached_property
    def user_jobs(self) -> DataFrame:
        return cleaning.clean_user_jobs(self.raw.user_jobs)

    @cached_property
    def assignments(self) -> DataFrame:
        return cleaning.clean_assignments(self.raw.order_assignments)

    @cached_property
    def merchants(self) -> DataFrame:
        return cleaning.clean_merchants(self.raw.html_exports)

    @cached_property
    def staff(self) -> DataFrame:
        return cleaning.clean_staff(self.raw.html_exports)

    @cached_property
    def merchant_keys(self) -> DataFrame:
        """Cleaned merchant IDs, without the export sort the cleaned table carries."""
        return cleaning.clean_merchants(self.raw.html_exports, sort=False).select("merchant_id")

    @cached_property
    def staff_keys(self) -> DataFrame:
        return cleaning.clean_staff(self.raw.html_exports, sort=False).select("staff_id")

    @cached_property
    def delays(self) -> DataFrame:
        return cleaning.clean_delays(self.raw.html_exports)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_order_headers(self.raw.order_headers)

    @cached_property
    def line_items(self) -> DataFrame:
        return cleaning.clean_line_items(self.raw.line_products, self.raw.line_prices)

    @cached_property
    def order_lines(self) -> DataFrame:
        """The line items that name an order, dealt by order for the joins of the fact."""
        if "line_items" in self.__dict__:
            return self.line_items
        return cleaning.clean_line_items(self.raw.line_products, self.raw.line_prices, by_order=True)

    @cached_property
    def priced_lines(self) -> DataFrame:
        """The line items that name an order and have a readable price, dealt by order."""
        if {"line_items", "order_lines"} & self.__dict__.keys():
            return self.order_lines.where(F.col("price").isNotNull())
        return cleaning.clean_line_items(self.raw.line_products, self.raw.line_prices, by_order=True, priced=True)

    # dimensions and fact
    @cached_property
    def product_dimension(self) -> DataFrame:
        return product_dimension(self.products)

    @cached_property
    def product_history(self) -> DataFrame:
        return product_history(self.raw.product_catalog)

    @cached_property
    def campaign_dimension(self) -> DataFrame:
        return campaign_dimension(self.campaigns)

    @cached_property
    def merchant_dimension(self) -> DataFrame:
        return merchant_dimension(self.merchants)

    @cached_property
    def staff_dimension(self) -> DataFrame:
        return staff_dimension(self.staff)

    @cached_property
    def user_dimension(self) -> DataFrame:
        return user_dimension(self.user_profiles, self.user_cards, self.user_jobs)

    @cached_property
    def order_dimension(self) -> DataFrame:
        return order_dimension(self.orders, self.campaign_orders, self.delays)

    @cached_property
    def date_dimension(self) -> DataFrame:
        return date_dimension(self.orders, self.as_of)

    @cached_property
    def fact_lines(self) -> DataFrame:
        return fact_lines(self.order_lines, self.products, self.orders, self.campaign_orders,
                          self.assignments, self.merchant_keys, self.staff_keys)

    @cached_property
    def order_value_fact(self) -> DataFrame:
        listed = self.raw.campaign_list.groupBy("campaign_name").agg(F.min(cleaning.ORDINAL).alias(cleaning.ORDINAL))
        rates = self.raw.campaign_list.join(listed.select(cleaning.ORDINAL), cleaning.ORDINAL, "left_semi").select(
            cleaning.ORDINAL, fn.campaign_id(F.col("campaign_id")).alias("campaign_id"), fn.percentage(F.col("discount")).alias("discount"))
        return order_value_fact(self.orders, self.order_lines, self.products, self.campaign_orders, rates)

    @cached_property
    def product_sale_fact(self) -> DataFrame:
        return with_surrogate_key(self.fact_lines)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
