"""Analytical queries over the warehouse: sales by type and month, rankings, campaigns,
merchants, calendar effects, customer scores, cohorts and product pairs.

All of them aggregate with partial (map-side) aggregation first. Rankings per month use
``row_number`` windows that Spark cuts down with a group limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.ids import LINE_PRODUCT_PATTERN, campaign_id
from shopstar.functions.numbers import percentage
from shopstar.functions.text import strip
from shopstar.operators import joins
from shopstar.plans.cleaning import MISSING_JOB_LEVEL
from shopstar.plans.warehouse import DEFAULT_AS_OF, UNKNOWN_MERCHANT, UNKNOWN_STAFF, Warehouse


def _dated_fact(wh: Warehouse) -> DataFrame:
    fact = wh.fact_lines
    return fact.where(F.col("date_id").isNotNull())


def units_by_type_month(wh: Warehouse) -> DataFrame:
    """Units, lines and distinct orders per (year, month, product type) of the fact."""
    fact = _dated_fact(wh).join(wh.product_dimension.select("product_id", "product_type"), "product_id")
    return (fact.groupBy(F.year("date_id").alias("year"), F.month("date_id").alias("month"), "product_type")
            .agg(F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "product_type", "units", "lines",
                    "orders"))


def revenue_by_type_month(wh: Warehouse) -> DataFrame:
    """Revenue (price times quantity, rounded at the end) and lines per (year, month, type)."""
    lines = joins.keep_known_bounded(wh.priced_lines, wh.products, "product_id", LINE_PRODUCT_PATTERN)
    dated = lines.join(wh.orders.select("order_id", "transaction_date"), "order_id").where(
        F.col("transaction_date").isNotNull())
    typed = dated.join(wh.products.select("product_id", "product_type"), "product_id")
    return (typed.groupBy(F.year("transaction_date").cast("int").alias("year"),
                          F.month("transaction_date").cast("int").alias("month"), "product_type")
            .agg(line_value().alias("revenue"), F.count(F.lit(1)).alias("lines"))
            .select("year", "month", "product_type", "revenue", "lines"))


def line_value() -> Column:
    """The summed price times quantity of lines: exact to the cent, but for prices too large for a decimal."""
    exact = F.col("price").try_cast("decimal(20,2)")
    huge = F.when(exact.isNull(), F.col("price").try_cast("double") * F.col("quantity"))
    return F.coalesce(F.sum(exact * F.col("quantity")).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(huge), F.lit(0.0))


def top_products_by_month(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` products with most units per month; ties by product ID; rank 1 is the most."""
    monthly = (_dated_fact(wh).groupBy(F.year("date_id").cast("int").alias("year"),
                                       F.month("date_id").cast("int").alias("month"), "product_id")
               .agg(F.sum("quantity").cast("bigint").alias("units")))
    w = Window.partitionBy("year", "month").orderBy(F.col("units").desc(), F.col("product_id").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "month", F.col("rank").cast("int"), "product_id", "units")


def campaign_uptake(wh: Warehouse) -> DataFrame:
    """Orders per campaign, availed and unknown counts, uptake rate and whether the campaign is listed."""
    counts = wh.campaign_orders.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("availed")).alias("availed"),
        F.count_if(F.col("availed").isNull()).alias("unknown"))
    listed = wh.campaigns.select(F.col("campaign_id").alias("_listed")).distinct()
    joined = counts.join(listed, counts["campaign_id"].eqNullSafe(listed["_listed"]), "left")
    known = F.col("orders") - F.col("unknown")
    return joined.select(
        "campaign_id", F.col("orders").cast("bigint"), F.col("availed").cast("bigint"),
        F.col("unknown").cast("bigint"),
        F.when(known == 0, F.lit(None).cast("double")).otherwise(F.col("availed") / known).alias("rate"),
        F.col("_listed").isNotNull().alias("in_dimension"))


def merchant_monthly_activity(wh: Warehouse) -> DataFrame:
    """Distinct orders and units per merchant and month; the unknown merchant is included."""
    return (_dated_fact(wh).groupBy("merchant_id", F.year("date_id").cast("int").alias("year"),
                                    F.month("date_id").cast("int").alias("month"))
            .agg(F.count_distinct("order_id").alias("orders"), F.sum("quantity").cast("bigint").alias("units")))


def delay_by_merchant(wh: Warehouse) -> DataFrame:
    """Average and maximum delivery delay and the late share per merchant over fact orders."""
    pairs = wh.fact_lines.select("order_id", "merchant_id").distinct()
    joined = pairs.join(wh.order_dimension.select("order_id", "order_delay_in_days"), "order_id")
    delay = F.col("order_delay_in_days")
    return joined.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(delay).cast("double").alias("avg_delay"),
        F.max(delay).cast("int").alias("max_delay"),
        (F.count_if(delay > 0) / F.count(F.lit(1))).cast("double").alias("late_share"))


def holiday_weekend_units(wh: Warehouse) -> DataFrame:
    """Sales days, units, orders and units per day for holidays, weekends and working days."""
    days = wh.date_dimension.select("date_id", F.col("date_is_holiday").alias("is_holiday"),
                                    F.col("date_is_weekend").alias("is_weekend"))
    joined = wh.fact_lines.join(days, "date_id")
    return (joined.groupBy("is_holiday", "is_weekend")
            .agg(F.count_distinct("date_id").alias("days"), F.sum("quantity").cast("bigint").alias("units"),
                 F.count_distinct("order_id").alias("orders"))
            .withColumn("units_per_day", (F.col("units") / F.col("days")).cast("double")))


def customer_rfm(wh: Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and volume per buying user with 1-5 quintile scores (5 best).

    The cleaners let through user IDs of five digits only. So there are at most 100,000 users, whatever the number of
    orders, and one task can rank them.
    """
    users = _dated_fact(wh).groupBy("user_id").agg(
        F.max("date_id").alias("last_order"), F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"))
    score = lambda metric: F.ntile(5).over(Window.orderBy(metric, "user_id"))
    return users.select("user_id", "last_order", F.datediff(F.lit(as_of), F.col("last_order")).cast("int").alias("recency_days"),
                        "orders", "units", score("last_order").alias("r_score"), score("orders").alias("f_score"),
                        score("units").alias("m_score"))


def monthly_cohort_retention(wh: Warehouse) -> DataFrame:
    """Users by month of first purchase and how many of them buy in each later month."""
    active = (wh.orders.where(F.col("transaction_date").isNotNull())
              .select("user_id", F.trunc("transaction_date", "month").alias("month")).distinct())
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohorts, "user_id")
    months_after = F.months_between("month", "cohort_month").cast("int")
    counts = joined.groupBy("cohort_month", months_after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", F.col("active_users").cast("bigint"), F.col("cohort_size").cast("bigint"))


def basket_product_pairs(wh: Warehouse, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support and lift.

    A pair can reach ``min_orders`` only if both products do, so baskets are first cut to
    products bought in at least ``min_orders`` orders; the pair join then runs over those
    baskets only. Adaptive skew handling splits the join of very large baskets across tasks.
    """
    baskets = wh.fact_lines.select("order_id", "product_id").distinct()
    # A scalar subquery: evaluated once as its own job, then used as a constant.
    total = baskets.select(F.count_distinct("order_id")).scalar()
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders_with"))
    frequent = support.where(F.col("orders_with") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
             .where(F.col("together") >= min_orders))
    sa = frequent.select(F.col("product_id").alias("product_a"), F.col("orders_with").alias("_with_a"))
    sb = frequent.select(F.col("product_id").alias("product_b"), F.col("orders_with").alias("_with_b"))
    scored = pairs.join(sa, "product_a").join(sb, "product_b").withColumn("total_orders", total)
    return scored.select(
        "product_a", "product_b", F.col("together").cast("bigint"),
        (F.col("together") / F.col("total_orders")).cast("double").alias("support"),
        (F.col("together") * F.col("total_orders") / (F.col("_with_a") * F.col("_with_b"))).cast("double")
        .alias("lift"))


def order_parties(wh: Warehouse) -> DataFrame:
    """The distinct (order_id, merchant_id, staff_id) assignments whose merchant and staff member are known."""
    known = joins.keep_known(joins.keep_known(wh.assignments, wh.merchant_keys, "merchant_id"), wh.staff_keys, "staff_id")
    return known.select("order_id", "merchant_id", "staff_id").distinct()


def order_sla_breaches(wh: Warehouse) -> DataFrame:
    """Orders with a recorded delay, and those delayed longer than promised, per merchant and month.

    A breach is a delay in days above the order's promised arrival in days. An order without a known merchant
    counts for the unknown one, an order with several for each.
    """
    promised = wh.orders.where("transaction_date IS NOT NULL AND estimated_arrival_in_days IS NOT NULL").select(
        "order_id", F.trunc("transaction_date", "month").alias("month"),
        F.col("estimated_arrival_in_days").cast("long").alias("promise"))
    excess = (promised.join(wh.delays.where("delay_in_days IS NOT NULL"), "order_id")
              .groupBy("order_id", "month").agg(F.max(F.col("delay_in_days") - F.col("promise")).alias("excess")))
    merchants = order_parties(wh).select("order_id", "merchant_id").distinct()
    return (excess.join(merchants, "order_id", "left")
            .groupBy(F.coalesce("merchant_id", F.lit(UNKNOWN_MERCHANT)).alias("merchant_id"),
                     F.year("month").alias("year"), F.month("month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("excess") > 0).alias("breaches"),
                 F.max(F.when(F.col("excess") > 0, F.col("excess"))).alias("worst_excess_days")))


def campaign_discount_value(wh: Warehouse) -> DataFrame:
    """What each campaign's discount is worth over the orders that availed it, at the prices of their lines."""
    availed = wh.campaign_orders.where("availed").select("order_id", "campaign_id")
    priced = joins.keep_known_bounded(wh.priced_lines, wh.products, "product_id", LINE_PRODUCT_PATTERN)
    gross = priced.groupBy("order_id").agg(line_value().alias("gross"))
    listed = (wh.raw.campaign_list.groupBy("campaign_name").agg(F.min_by(F.struct("*"), "unnamed_0").alias("c")).select(
        campaign_id(F.col("c.campaign_id")).alias("campaign_id"), percentage(F.col("c.discount")).alias("discount"),
        "c.unnamed_0").where("campaign_id IS NOT NULL")
        .groupBy("campaign_id").agg(F.min_by("discount", "unnamed_0").alias("discount_rate")))
    totals = availed.join(gross, "order_id", "left").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("gross"), F.lit(0.0)).alias("gross_value"))
    return totals.join(listed, "campaign_id", "left").select(
        "campaign_id", "orders", "gross_value", "discount_rate",
        (F.col("gross_value") * F.col("discount_rate")).alias("discount_value"))


def staff_workload_by_month(wh: Warehouse) -> DataFrame:
    """Distinct orders and the units on their lines per staff member and month.

    An order without known staff counts for the unknown member, an order with several in full for each.
    """
    months = wh.orders.where("transaction_date IS NOT NULL").select(
        "order_id", F.trunc("transaction_date", "month").alias("month")).distinct()
    lines = joins.keep_known_bounded(wh.line_items, wh.products, "product_id", LINE_PRODUCT_PATTERN)
    units = lines.groupBy("order_id").agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    staff = order_parties(wh).select("order_id", "staff_id").distinct()
    return (months.join(units, "order_id", "left").join(staff, "order_id", "left")
            .groupBy(F.coalesce("staff_id", F.lit(UNKNOWN_STAFF)).alias("staff_id"),
                     F.year("month").alias("year"), F.month("month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("units"), F.lit(0)).alias("units")))


TIME_LEVELS = [(), ("year",), ("year", "quarter"), ("year", "quarter", "month")]
UNKNOWN_COUNTRY = "Unknown"


def sales_rollup(wh: Warehouse) -> DataFrame:
    """Lines, orders and units of the dated fact at all levels of time, product type and merchant country.

    There is one row per group of each of the sixteen levels, with nulls in the columns that a level sums over. All that
    was sold with an order is gathered in one row, which tells for each level in which groups the order counts. So only
    sums for groups are shuffled again. Lines and units are added up from the finest level.
    """
    types = wh.products.select("product_id", "product_type")
    countries = wh.merchant_dimension.groupBy("merchant_id").agg(F.min("merchant_country").alias("merchant_country"))
    rows = (_dated_fact(wh).join(types, "product_id").join(countries, "merchant_id", "left")
            .select("order_id", F.year("date_id").alias("year"), F.quarter("date_id").alias("quarter"), F.month("date_id").alias("month"),
                    "product_type", F.coalesce("merchant_country", F.lit(UNKNOWN_COUNTRY)).alias("merchant_country"), "quantity"))
    columns = ["year", "quarter", "month", "product_type", "merchant_country"]
    levels = [{*time, *product, *country} for time in TIME_LEVELS for product in ((), ("product_type",))
              for country in ((), ("merchant_country",))]
    finest = len(levels) - 1

    def group(row, i: int, **sums: Column) -> Column:
        return F.struct(F.lit(i).alias("level"), *[
            (row[c] if c in levels[i] else F.lit(None)).cast("string" if c in columns[3:] else "int").alias(c) for c in columns],
            *[value.cast("long").alias(name) for name, value in sums.items()])

    def groups_above(i: int) -> Column:
        return F.array_distinct(F.transform("sold", lambda r: group(r, i, lines=none, units=none)))

    none = F.lit(0)
    sold = rows.groupBy("order_id", *columns).agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    orders = sold.groupBy("order_id").agg(F.collect_list(F.struct(*columns, "lines", "units")).alias("sold"))
    own_groups = F.transform("sold", lambda r: group(r, finest, lines=r["lines"], units=r["units"]))
    groups = orders.select(F.inline(F.concat(own_groups, *[groups_above(i) for i in range(finest)]))).groupBy("level", *columns).agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"))
    row = {c: F.col(c) for c in columns}
    own = group(row, finest, lines=F.col("lines"), orders=F.col("orders"), units=F.col("units"))
    above = [group(row, i, lines=F.col("lines"), orders=none, units=F.col("units")) for i in range(finest)]
    itself = F.struct("level", *columns, "lines", "orders", "units")
    return (groups.select(F.inline(F.when(F.col("level") == finest, F.array(own, *above)).otherwise(F.array(itself))))
            .groupBy("level", *columns).agg(*[F.sum(c).alias(c) for c in ("lines", "orders", "units")]).drop("level"))


def _segment(column: str) -> Column:
    """A buyer attribute without regard to case; empty text and the marker for a missing value are null."""
    value = F.upper(strip(F.col(column)))
    return F.when(~value.isin("", MISSING_JOB_LEVEL), value)


def customer_segment_sales(wh: Warehouse) -> DataFrame:
    """Buyers, orders, units, revenue and its share for every value of six buyer attributes.

    A priced line of a known product counts for every user that its order names. Sales are summed per order
    and user first; each such row then counts once for all six attributes, in the place where its order is.
    """
    attributes = ["country", "gender", "user_type", "job_title", "job_level", "issuing_bank"]
    sold = joins.keep_known_bounded(wh.priced_lines, wh.products, "product_id", LINE_PRODUCT_PATTERN)
    orders = sold.groupBy("order_id").agg(F.sum("quantity").alias("units"), line_value().alias("revenue"))
    sales = orders.join(wh.orders.select("order_id", "user_id").distinct(), "order_id")
    people = wh.user_profiles.select("user_id", "country", "gender", "user_type")
    for more in (wh.user_jobs.select("user_id", "job_title", "job_level"), wh.user_cards.select("user_id", "issuing_bank")):
        people = people.join(more, "user_id", "full")
    segments = F.array(*[F.struct(F.lit(a).alias("attribute"), _segment(a).alias("segment")) for a in attributes])
    unpivoted = sales.join(people, "user_id", "left").select("order_id", "user_id", "units", "revenue", F.inline(segments))
    per_order = unpivoted.repartition("order_id").groupBy("order_id", "attribute", "segment").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    totals = per_order.groupBy("attribute", "segment").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    buyers = (sales.select("user_id").distinct().join(people, "user_id", "left").select("user_id", F.inline(segments))
              .groupBy(F.col("attribute").alias("_attribute"), F.col("segment").alias("_segment")).agg(F.count(F.lit(1)).alias("buyers")))
    all_revenue = F.sum("revenue").over(Window.partitionBy("attribute"))  # over one row per segment
    return totals.join(buyers, (F.col("attribute") == F.col("_attribute")) & F.col("segment").eqNullSafe(F.col("_segment"))).select(
        "attribute", "segment", "buyers", "orders", "units", "revenue",
        F.when(all_revenue != 0, F.col("revenue") / all_revenue).alias("revenue_share"))


def known_lines(wh: Warehouse) -> DataFrame:
    """The line items of known products that name an order."""
    return joins.keep_known_bounded(wh.order_lines, wh.products, "product_id", LINE_PRODUCT_PATTERN)


def overcounted_orders(wh: Warehouse) -> DataFrame:
    """Orders whose lines the fact holds more than once, with the repeated headers and assignments that cause it.

    The fact has every line once per header row and known assignment of its order, so its rows follow from these
    counts and needn't be built.
    """
    lines = known_lines(wh).groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("line_units"))
    headers = wh.orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("header_rows"))
    assigned = joins.keep_known(joins.keep_known(wh.assignments, wh.merchant_keys, "merchant_id"), wh.staff_keys, "staff_id")
    assignments = assigned.groupBy("order_id").agg(F.count(F.lit(1)).alias("assignment_rows"))
    times = F.col("header_rows") * F.greatest("assignment_rows", F.lit(1))
    return (lines.join(headers, "order_id").join(assignments, "order_id", "left").fillna(0, ["assignment_rows"]).where(times > 1)
            .select("order_id", "lines", (F.col("lines") * times).alias("fact_rows"), "header_rows", "assignment_rows", "line_units",
                    (F.col("line_units") * times).alias("fact_units")))


def customer_360(wh: Warehouse) -> DataFrame:
    """One row per customer: person, orders, units, revenue, favourite product type, discounts and late deliveries.

    An order placed under two user IDs counts for both.
    """
    own = wh.orders.groupBy("user_id", "order_id").agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))
    availed = wh.campaign_orders.where("availed").select("order_id", F.lit(True).alias("discounted"))
    late = wh.delays.where("delay_in_days > 0").select("order_id", F.lit(True).alias("late")).distinct()
    placed = own.join(availed, "order_id", "left").join(late, "order_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("first").alias("first_order"), F.max("last").alias("last_order"),
        F.count("discounted").alias("discounted_orders"), F.count("late").alias("late_orders"))
    sold = (known_lines(wh).join(wh.products.select("product_id", "product_type"), "product_id")
            .groupBy("order_id", "product_type").agg(F.sum("quantity").alias("units"), line_value().alias("revenue")))
    bought = (own.join(sold, "order_id").groupBy("user_id", "product_type").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
              .groupBy("user_id").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
                                      F.min(F.struct(-F.col("units"), "product_type"))["product_type"].alias("favourite_type")))
    people = wh.user_profiles.select("user_id", "name", "country", "user_type").join(
        wh.user_cards.select("user_id", F.col("name").alias("card_name")), "user_id", "full").join(
        wh.user_jobs.select("user_id", F.col("name").alias("job_name"), "job_title"), "user_id", "full")
    customers = people.join(placed, "user_id", "full").join(bought, "user_id", "left").where(F.col("user_id").isNotNull())
    return customers.fillna(0, ["orders", "units", "revenue", "discounted_orders", "late_orders"]).select(
        "user_id", F.coalesce("name", "card_name", "job_name").alias("user_name"), "country", "user_type", "job_title", "orders",
        "first_order", "last_order", "units", "revenue", "favourite_type", "discounted_orders", "late_orders")


ALERT_DAYS = 28


def sales_alerts(wh: Warehouse, sigmas: float = 3.0) -> DataFrame:
    """Days on which a product type's units lie far outside those of the four weeks before.

    Sums per type and day are small whatever the number of lines; days without sales count as zero.
    """
    daily = (_dated_fact(wh).join(wh.products.select("product_id", "product_type"), "product_id")
             .groupBy("product_type", F.col("date_id").alias("day")).agg(F.sum("quantity").alias("units")))
    over_all = Window.partitionBy()  # over one row per type
    spans = daily.groupBy("product_type").agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        "product_type", F.min("first").over(over_all).alias("first"), F.max("last").over(over_all).alias("last"))
    days = spans.select("product_type", "first", F.explode(F.sequence("first", "last")).alias("day"))
    before = Window.partitionBy("product_type").orderBy("day").rowsBetween(-ALERT_DAYS, -1)
    filled = days.join(daily, ["product_type", "day"], "left").fillna(0, ["units"]).select(
        "product_type", "day", "units", F.avg("units").over(before).alias("expected"), F.stddev_samp("units").over(before).alias("spread"),
        (F.datediff("day", "first") >= ALERT_DAYS).alias("judged"))
    deviation = (F.col("units") - F.col("expected")) / F.col("spread")
    return filled.where("judged AND spread > 0").where(F.abs(F.col("units") - F.col("expected")) > sigmas * F.col("spread")).select(
        "product_type", "day", "units", "expected", "spread", deviation.alias("deviation"))
