"""Queries about single buyers: what campaigns change in them, what to offer them, and their orders without their names.

Buyers and products have IDs of five digits, so there are at most 100,000 of each, whatever the number of orders.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.dates import marker_to_timestamp
from shopstar.functions.ids import LINE_PRODUCT_PATTERN
from shopstar.functions.text import blank_to_null, strip
from shopstar.operators import joins
from shopstar.plans.analytics import known_lines, line_value
from shopstar.plans.warehouse import Warehouse
from shopstar.session import staged


def campaign_lift(wh: Warehouse, days: int = 30) -> DataFrame:
    """Other orders and revenue of a campaign's buyers in the ``days`` before and after it first reached them.

    A campaign reaches a buyer with every order under both. Buyers whose days before or after aren't all covered by the
    orders are left out. An order under several dates counts once before and once after at most: at its
    first date there. Buyers meet their orders by spans of ``days``, so one with very many orders is spread out.
    """
    placed = wh.orders.where("transaction_date IS NOT NULL").select("user_id", "order_id", F.col("transaction_date").alias("day")).distinct()
    reached = wh.campaign_orders.where("campaign_id IS NOT NULL").select("order_id", "campaign_id")
    dated = placed.join(reached, "order_id", "left")
    covered = placed.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    starts = (dated.where("campaign_id IS NOT NULL").groupBy("campaign_id", "user_id").agg(F.min("day").alias("start"))
              .where((F.date_sub("start", days) >= covered.select("first").scalar()) & (F.date_add("start", days) <= covered.select("last").scalar())))
    span = lambda day: F.floor(F.unix_date(day) / days)
    revenue = joins.keep_known_bounded(wh.priced_lines, wh.products, "product_id", LINE_PRODUCT_PATTERN).groupBy("order_id").agg(line_value().alias("revenue"))
    earlier = F.lag("day").over(Window.partitionBy("user_id", "order_id").orderBy("day"))
    daily = (dated.withColumn("earlier", earlier).join(revenue, "order_id", "left")
             .groupBy("user_id", "day", "earlier", F.col("campaign_id").alias("own_campaign"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")).withColumn("span", span("day")))
    windows = starts.withColumn("span", F.explode(F.sequence(span(F.date_sub("start", days)), span(F.date_add("start", days)))))

    def within(first: Column, last: Column) -> Column:
        return F.col("day").between(first, last) & (F.col("earlier").isNull() | (F.col("earlier") < first))

    sides = {"before": within(F.date_sub("start", days), F.date_sub("start", 1)),
             "after": within(F.date_add("start", 1), F.date_add("start", days))}
    sums = (windows.join(daily, ["user_id", "span"]).where(~F.col("own_campaign").eqNullSafe(F.col("campaign_id")))
            .groupBy("campaign_id").agg(*[F.sum(F.when(inside, F.col(what))).alias(f"{what}_{side}")
                                          for what in ("orders", "revenue") for side, inside in sides.items()]))
    buyers = starts.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("buyers"))
    totals = buyers.join(sums, "campaign_id", "left").fillna(0)
    return totals.select("campaign_id", "buyers", "orders_before", "orders_after", "revenue_before", "revenue_after",
                         F.when(F.col("revenue_before") != 0, F.col("revenue_after") / F.col("revenue_before")).alias("lift"))


def product_recommendations(wh: Warehouse, k: int = 10, neighbours: int = 20) -> DataFrame:
    """The ``k`` products that go best with what a buyer bought, without those that they bought.

    Two products are as similar as the orders with both are frequent among the orders with either. Each purchase votes
    for its ``neighbours`` most similar products. Pairs are counted per order before they are shuffled, and
    an order holds a product once, however often it lists it.
    """
    bought = staged(wh.fact_lines.select("order_id", "user_id", "product_id").distinct(), "purchases")
    baskets = bought.select("order_id", "product_id").distinct()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    together = (baskets.join(baskets.withColumnRenamed("product_id", "other"), "order_id").where("product_id < other")
                .groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("both")))
    similar = (together.join(orders, "product_id").join(orders.select(F.col("product_id").alias("other"), F.col("orders").alias("other_orders")), "other")
               .select("product_id", "other", (F.col("both") / (F.col("orders") + F.col("other_orders") - F.col("both"))).alias("similarity")))
    both_ways = similar.unionByName(similar.select(F.col("other").alias("product_id"), F.col("product_id").alias("other"), "similarity"))
    nearest = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other")
    voters = both_ways.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours).drop("place")
    purchases = bought.select("user_id", "product_id").distinct()
    candidates = (purchases.join(voters, "product_id").groupBy("user_id", F.col("other").alias("product_id"))
                  .agg(F.count(F.lit(1)).alias("votes"), F.max("similarity").alias("similarity"))
                  .join(purchases, ["user_id", "product_id"], "left_anti"))
    best = Window.partitionBy("user_id").orderBy(F.desc("votes"), F.desc("similarity"), "product_id")
    return candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "user_id", "rank", "product_id", "votes", "similarity")


TRAITS = ["country", "birth_decade", "gender"]


def shareable_traits(customers: DataFrame, at_least: int) -> DataFrame:
    """Each combination of traits with what of it ``at_least`` customers share, as ``shared_<trait>``.

    Combinations that stay too rare without gender, then birth decade, then country are left out. All of this works on
    counts per combination, of which there are few, however many customers.
    """
    shared = [f"shared_{trait}" for trait in TRAITS]
    crowd = F.sum("customers").over(Window.partitionBy(*shared))
    groups = customers.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("customers")).withColumns(
        {name: F.col(trait) for name, trait in zip(shared, TRAITS, strict=True)})
    for name in reversed(shared):
        groups = groups.withColumn("crowd", crowd).withColumn(name, F.when(F.col("crowd") >= at_least, F.col(name)))
    return groups.withColumn("crowd", crowd).where(F.col("crowd") >= at_least).drop("crowd", "customers")


def _pseudonym(secret: str):
    """A keyed digest; as Python code, it keeps the secret out of query plans and their logs."""
    @F.pandas_udf("string")
    def pseudonym(names: pd.Series) -> pd.Series:
        return names.map(lambda name: hmac.new(secret.encode(), name.encode(), hashlib.sha256).hexdigest())
    return pseudonym


def shareable_orders(wh: Warehouse, secret: str | None = None, at_least: int = 10) -> DataFrame:
    """Orders with pseudonyms for customers, and only such traits as ``at_least`` customers have in common.

    The same ``secret`` gives the same pseudonyms. Without one, each call takes a new one, so that its pseudonyms can't
    be matched with those of another. Customers who would still stand out are left out with their orders.
    """
    text = lambda c: blank_to_null(F.upper(strip(F.col(c))))
    born = F.year(marker_to_timestamp(F.col("birthdate")))
    traits = wh.user_profiles.select("user_id", text("country").alias("country"), text("gender").alias("gender"),
                                     (F.floor(born / 10) * 10).cast("int").alias("birth_decade"))
    customers = wh.orders.select("user_id").distinct().join(traits, "user_id", "left")
    groups = shareable_traits(customers, at_least)
    same = [customers[trait].eqNullSafe(groups[trait]) for trait in TRAITS]
    shared = customers.join(groups, same).select(
        "user_id", _pseudonym(secret or secrets.token_hex(32))("user_id").alias("customer"),
        *[F.col(f"shared_{trait}").alias(trait) for trait in TRAITS])
    units = known_lines(wh).groupBy("order_id").agg(F.sum("quantity").alias("units"))
    placed = wh.orders.groupBy("order_id", "user_id").agg(F.trunc(F.min("transaction_date"), "month").alias("order_month"))
    return placed.join(units, "order_id", "left").join(shared, "user_id").select(
        "customer", "order_month", *TRAITS, F.coalesce("units", F.lit(0)).cast("long").alias("units"))
