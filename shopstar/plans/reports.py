"""Data-quality, lineage and constraint reports over raw exports and the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar import functions as fn
from shopstar.functions.ids import LINE_PRODUCT_PATTERN, ORDER_USER_PATTERN
from shopstar.operators import frames, joins, quality
from shopstar.plans import cleaning
from shopstar.plans.warehouse import FACT_COLUMNS, Warehouse, with_surrogate_key
from shopstar.sources.tables import RAW_TABLES, RawExports


def _ref_text(*cols: str) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def duplicate_key_report(raw: RawExports) -> DataFrame:
    """Every raw row in a group of two or more rows sharing a checked key; nothing is changed."""
    pages = raw.html_exports
    merchants = cleaning.merchant_rows(pages)
    staff = cleaning.staff_rows(pages)
    page_ref = F.concat(F.col("page_id").cast("string"), F.lit(":"), F.col("row_number").cast("string"))
    checks = [
        ("campaign_list.campaign_name", raw.campaign_list, "campaign_name", F.col("unnamed_0").cast("string")),
        ("campaign_orders.order_id", raw.campaign_orders, "order_id", F.col("unnamed_0").cast("string")),
        ("order_assignments.order_id", raw.order_assignments, "order_id",
         _ref_text("source_file", "order_id", "merchant_id", "staff_id")),
        ("merchants.merchant_id", merchants, "merchant_id", page_ref),
        ("merchants.name", merchants, "name", page_ref),
        ("staff.staff_id", staff, "staff_id", page_ref),
        ("staff.name", staff, "name", page_ref),
    ]
    parts = []
    for check, df, key, ref in checks:
        dup = quality.duplicate_rows(df.select(F.col(key), ref.alias("row_ref")), [key])
        parts.append(dup.select(F.lit(check).alias("check"), F.col(key).cast("string").alias("key_value"),
                                "row_ref", F.col("group_size").cast("bigint")))
    return frames.union_all(parts)


def raw_null_profile(raw: RawExports) -> DataFrame:
    """Null counts of every column of every raw export, zero counts included."""
    parts = [quality.null_profile(raw.table(t), t) for t in RAW_TABLES]
    return frames.union_all(parts)


def order_cleaning_audit(raw: RawExports) -> DataFrame:
    """Order rows remaining and removed after each cleaning step, per source file, in one pass.

    Raw rows are first grouped by file and content (the repeat collapse); each group then
    knows whether it passes the required-column and user-pattern steps.
    """
    groups = raw.order_headers.groupBy("source_file", *cleaning.ORDER_RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"))
    required = F.col("order_id").isNotNull() & F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull()
    valid = required & F.coalesce(fn.order_user_id(F.col("user_id")).rlike(ORDER_USER_PATTERN), F.lit(False))
    per_file = groups.groupBy("source_file").agg(
        F.sum("_n").alias("raw"), F.count(F.lit(1)).alias("after_repeats"),
        F.count_if(required).alias("after_required"), F.count_if(valid).alias("after_user_pattern"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("_dups"))
    zero = F.lit(0).cast("bigint")

    def step(name: str, rows: Column, removed: Column, duplicates: Column) -> Column:
        return F.struct(F.lit(name).alias("step"), rows.cast("bigint").alias("rows"),
                        removed.cast("bigint").alias("removed"), duplicates.cast("bigint").alias("duplicate_rows"))

    steps = F.array(
        step("raw", F.col("raw"), zero, zero),
        step("after_repeats", F.col("after_repeats"), F.col("raw") - F.col("after_repeats"), F.col("_dups")),
        step("after_required", F.col("after_required"), F.col("after_repeats") - F.col("after_required"), zero),
        step("after_user_pattern", F.col("after_user_pattern"),
             F.col("after_required") - F.col("after_user_pattern"), zero),
    )
    return per_file.select("source_file", F.inline(steps)).select(
        "source_file", "step", F.col("rows").cast("bigint"), F.col("removed").cast("bigint"),
        F.col("duplicate_rows").cast("bigint"))


def earliest_order_date(wh: Warehouse) -> DataFrame:
    return wh.orders.agg(F.min("transaction_date").alias("earliest"))


def late_export_rows(raw: RawExports) -> DataFrame:
    """Raw order rows whose parsed date lies outside the date range in their file name."""
    name = r"order_data_([0-9]{8})-([0-9]{8})"
    start = F.try_to_date(F.regexp_extract("source_file", name, 1), "yyyyMMdd")
    end = F.try_to_date(F.regexp_extract("source_file", name, 2), "yyyyMMdd")
    rows = raw.order_headers.select("source_file", "unnamed_0", "order_id",
                                    fn.iso_date(F.col("transaction_date")).alias("transaction_date"),
                                    start.alias("range_start"), end.alias("range_end"))
    d = F.col("transaction_date")
    outside = (F.when(d < F.col("range_start"), F.datediff(d, F.col("range_start")))
               .when(d >= F.col("range_end"), F.datediff(d, F.col("range_end")) + 1))
    return (rows.where(d.isNotNull()).withColumn("days_outside", outside.cast("int"))
            .where(F.col("days_outside").isNotNull()))


def _pair_sides(raw: RawExports) -> DataFrame:
    products = raw.line_products.select("pair_id", "unnamed_0", F.col("order_id").alias("_product_order"),
                                        "product_name", "product_id", F.lit(True).alias("_on_product"))
    prices = raw.line_prices.select("pair_id", "unnamed_0", "order_id", "price", "quantity",
                                    F.lit(True).alias("_on_price"))
    return products.join(prices, ["pair_id", "unnamed_0"], "full")


def line_pair_alignment(raw: RawExports) -> DataFrame:
    """Row counts per side, matched positions and order-ID mismatches per line-item file pair."""
    sides = _pair_sides(raw)
    both = F.col("_on_product").isNotNull() & F.col("_on_price").isNotNull()
    mismatch = both & ~F.col("_product_order").eqNullSafe(F.col("order_id"))
    return sides.groupBy("pair_id").agg(
        F.count("_on_product").alias("product_rows"), F.count("_on_price").alias("price_rows"),
        F.count_if(both).alias("matched"), F.count_if(mismatch).alias("order_mismatch"))


def dropped_lines_report(wh: Warehouse) -> DataFrame:
    """Line items lost on the way to the fact, at their first failing test, per file pair."""
    sides = _pair_sides(wh.raw)
    unpaired = sides.where(F.col("_on_product").isNull() | F.col("_on_price").isNull()).groupBy("pair_id").agg(
        F.count(F.lit(1)).alias("lines")).withColumn("reason", F.lit("unpaired"))
    zipped = sides.where(F.col("_on_product").isNotNull() & F.col("_on_price").isNotNull())
    lines = cleaning.standardized_line_items(zipped)
    good_id = F.coalesce(F.col("product_id").rlike(LINE_PRODUCT_PATTERN), F.lit(False))
    bad = lines.where(~good_id).groupBy("pair_id").agg(F.count(F.lit(1)).alias("lines")).withColumn(
        "reason", F.lit("bad_product_id"))
    groups = lines.where(good_id).groupBy(*cleaning.LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    repeats = groups.groupBy("pair_id").agg(F.sum(F.col("_n") - 1).alias("lines")).withColumn(
        "reason", F.lit("repeat"))
    known_products = (wh.products.select(F.col("product_id").alias("_pid"))
                      .where(F.col("_pid").rlike(LINE_PRODUCT_PATTERN)).distinct())
    known_orders = wh.orders.select(F.col("order_id").alias("_oid")).distinct()
    flagged = (groups.join(F.broadcast(known_products), groups["product_id"] == known_products["_pid"], "left")
               .join(known_orders, F.col("order_id") == known_orders["_oid"], "left"))
    unknown_product = flagged.where(F.col("_pid").isNull()).groupBy("pair_id").agg(
        F.count(F.lit(1)).alias("lines")).withColumn("reason", F.lit("unknown_product"))
    unknown_order = flagged.where(F.col("_pid").isNotNull() & F.col("_oid").isNull()).groupBy("pair_id").agg(
        F.count(F.lit(1)).alias("lines")).withColumn("reason", F.lit("unknown_order"))
    out = unpaired
    for part in (bad, repeats, unknown_product, unknown_order):
        out = out.unionByName(part)
    return out.where(F.col("lines") > 0).select("pair_id", "reason", F.col("lines").cast("bigint"))


def fact_null_flags(wh: Warehouse) -> DataFrame:
    """Per fact column (the generated key excluded): whether any value is null, and the row count."""
    return quality.null_flags(wh.fact_lines.select(*FACT_COLUMNS))


def fact_surrogate_keys(wh: Warehouse, start: int = 1) -> DataFrame:
    return with_surrogate_key(wh.fact_lines, start=start)


DECLARED_KEYS = [("campaign_dimension", "campaign_id"), ("product_dimension", "product_id"),
                 ("staff_dimension", "staff_id"), ("merchant_dimension", "merchant_id"),
                 ("user_dimension", "user_id")]


def primary_key_violations(wh: Warehouse) -> DataFrame:
    parts = [quality.check_primary_key(wh.table(t), k, t) for t, k in DECLARED_KEYS]
    return frames.union_all(parts)


def not_null_violations(wh: Warehouse) -> DataFrame:
    """Rows whose required columns are null, per dimension and the fact."""
    user_required = [c for c in wh.user_dimension.columns if c != "user_job_level"]
    checks = [
        ("campaign_dimension", wh.campaign_dimension, None, F.col("campaign_id")),
        ("product_dimension", wh.product_dimension, None, F.col("product_id")),
        ("staff_dimension", wh.staff_dimension, None, F.col("staff_id")),
        ("user_dimension", wh.user_dimension, user_required, _ref_text("user_id", "user_name")),
    ]
    if not wh.fact_lines.where("quantity IS NULL").isEmpty():  # only then do the fact's rows need numbers
        checks.append(("product_sale_fact", wh.product_sale_fact, ["quantity"], F.col("product_sale_id")))
    parts = [quality.check_not_null(df, t, required or df.columns, key) for t, df, required, key in checks]
    return frames.union_all(parts)


DOMAIN_LIMITS = {
    "campaign_dimension": {"campaign_id": 7, "campaign_name": 100},
    "product_dimension": {"product_id": 7, "product_name": 100, "product_type": 50},
    "staff_dimension": {"staff_id": 9, "staff_name": 100, "staff_street": 100, "staff_country": 100,
                        "staff_state": 50, "staff_city": 50, "staff_job_level": 20, "staff_contact_number": 15},
    "merchant_dimension": {"merchant_id": 255, "merchant_name": 255, "merchant_street": 255,
                           "merchant_state": 255, "merchant_city": 255, "merchant_country": 255,
                           "merchant_contact_number": 50},
    "user_dimension": {"user_id": 10, "user_gender": 10, "user_name": 100, "user_street": 100,
                       "user_country": 100, "user_job_title": 50, "user_job_level": 50, "user_issuing_bank": 50,
                       "user_state": 50, "user_city": 50, "user_credit_card_number": 64,
                       "user_device_address": 17, "user_type": 20},
}


def domain_violations(wh: Warehouse) -> DataFrame:
    """Values longer than their declared length, or amounts outside their declared precision."""
    # Amounts are checked before the decimal cast, as the loads would round them.
    campaign = wh.campaigns.select("campaign_id", "campaign_name",
                                   F.round("discount", 2).alias("campaign_discount"))
    product = wh.products.select("product_id", "product_name", "product_type", F.col("price").alias("product_price"))
    amounts = {
        "campaign_dimension": (campaign, {"campaign_discount": (5, 2)}),
        "product_dimension": (product, {"product_price": (10, 2)}),
        "staff_dimension": (wh.staff_dimension, {}),
        "merchant_dimension": (wh.merchant_dimension, {}),
        "user_dimension": (wh.user_dimension, {}),
    }
    parts = [quality.check_domain(df, t, DOMAIN_LIMITS[t], decimals) for t, (df, decimals) in amounts.items()]
    return frames.union_all(parts)


def foreign_key_violations(wh: Warehouse) -> DataFrame:
    """Fact keys without a row in their dimension; unknown-member keys count as missing."""
    refs = [("product_id", wh.product_dimension, "product_id"), ("user_id", wh.user_dimension, "user_id"),
            ("date_id", wh.date_dimension, "date_id"), ("order_id", wh.order_dimension, "order_id"),
            ("campaign_id", wh.campaign_dimension, "campaign_id"),
            ("merchant_id", wh.merchant_dimension, "merchant_id"), ("staff_id", wh.staff_dimension, "staff_id")]
    return quality.check_foreign_keys(wh.fact_lines, refs)


def user_split_report(wh: Warehouse) -> DataFrame:
    """Users the user dimension splits into several rows, with their names and sources."""
    dim = wh.user_dimension.where(F.col("user_id").isNotNull())
    split = dim.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"),
                                       F.array_sort(F.collect_set("user_name")).alias("names")).where(
        F.col("rows") > 1)
    out = split
    for flag, source in (("in_profiles", wh.user_profiles), ("in_cards", wh.user_cards),
                         ("in_jobs", wh.user_jobs)):
        ids = source.select(F.col("user_id").alias(f"_{flag}")).where(F.col(f"_{flag}").isNotNull()).distinct()
        out = out.join(ids, out["user_id"] == ids[f"_{flag}"], "left").withColumn(
            flag, F.col(f"_{flag}").isNotNull()).drop(f"_{flag}")
    return out.select("user_id", F.col("rows").cast("bigint"), "names", "in_profiles", "in_cards", "in_jobs")


def order_conflict_report(wh: Warehouse) -> DataFrame:
    """Orders with several order-dimension rows and the distinct values they disagree on."""
    return (wh.order_dimension.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("order_estimated_arrival_in_days")).alias("arrival_values"),
        F.array_sort(F.collect_set("order_delay_in_days")).alias("delay_values"),
        F.array_sort(F.collect_set("order_is_discount_availed")).alias("availed_values"))
        .where(F.col("rows") > 1)
        .select("order_id", F.col("rows").cast("bigint"), "arrival_values", "delay_values", "availed_values"))


def approx_buyers_by_month(wh: Warehouse, rsd: float = 0.008) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month (2% at 95% confidence needs rsd <= 0.01)."""
    dated = wh.orders.where(F.col("transaction_date").isNotNull())
    return dated.groupBy(F.year("transaction_date").cast("int").alias("year"),
                         F.month("transaction_date").cast("int").alias("month")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("buyers"))


def approx_quantity_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of quantity per product type (rank error 1/accuracy)."""
    lines = joins.keep_known_bounded(wh.line_items, wh.products, "product_id", LINE_PRODUCT_PATTERN)
    typed = lines.join(wh.products.select("product_id", "product_type"), "product_id")
    q = F.percentile_approx("quantity", [0.5, 0.9], accuracy)
    return typed.groupBy("product_type").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "product_type", F.col("lines").cast("bigint"), F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"))


def approx_top_products(wh: Warehouse, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all fact lines.

    Product keys are at most 100,000 values, so exact counts with map-side partial
    aggregation are as cheap as a sketch and meet any error bound.
    """
    counts = wh.fact_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    counted = counts.withColumn("total", F.sum("lines").over(Window.partitionBy()))  # over one row per product
    return counted.where(F.col("lines") >= F.col("total") * share).select("product_id", F.col("lines").cast("bigint"))


# DuckDB SQL over the raw tables stating what some of these reports return.

LINE_PAIR_ALIGNMENT_SQL = """
SELECT coalesce(p.pair_id, q.pair_id) AS pair_id,
       count(p.unnamed_0) AS product_rows,
       count(q.unnamed_0) AS price_rows,
       count(*) FILTER (WHERE p.unnamed_0 IS NOT NULL AND q.unnamed_0 IS NOT NULL) AS matched,
       count(*) FILTER (WHERE p.unnamed_0 IS NOT NULL AND q.unnamed_0 IS NOT NULL
                        AND p.order_id IS DISTINCT FROM q.order_id) AS order_mismatch
FROM line_products p FULL JOIN line_prices q ON p.pair_id = q.pair_id AND p.unnamed_0 = q.unnamed_0
GROUP BY 1
"""

ORDER_CLEANING_AUDIT_SQL = """
WITH g AS (
  SELECT source_file, order_id, user_id, estimated_arrival, transaction_date, count(*) AS n
  FROM order_headers GROUP BY ALL
), f AS (
  SELECT source_file, sum(n) AS raw, count(*) AS after_repeats,
         count(*) FILTER (WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND transaction_date IS NOT NULL)
           AS after_required,
         count(*) FILTER (WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND transaction_date IS NOT NULL
           AND regexp_matches(replace(upper(trim(user_id)), 'USER', 'U'), '^U[0-9]{5}$')) AS after_user_pattern,
         coalesce(sum(n) FILTER (WHERE n > 1), 0) AS dups
  FROM g GROUP BY 1
)
SELECT source_file, 'raw' AS step, raw::BIGINT AS rows, 0::BIGINT AS removed, 0::BIGINT AS duplicate_rows FROM f
UNION ALL SELECT source_file, 'after_repeats', after_repeats, (raw - after_repeats)::BIGINT, dups::BIGINT FROM f
UNION ALL SELECT source_file, 'after_required', after_required, (after_repeats - after_required)::BIGINT, 0 FROM f
UNION ALL SELECT source_file, 'after_user_pattern', after_user_pattern,
                 (after_required - after_user_pattern)::BIGINT, 0 FROM f
"""

_PARSED_DATE_SQL = """coalesce(
    try_strptime(transaction_date, '%Y-%m-%d'), try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S'),
    try_strptime(transaction_date, '%Y-%m-%dT%H:%M:%S'), try_strptime(transaction_date, '%m/%d/%Y'))::DATE"""

LATE_EXPORT_ROWS_SQL = f"""
WITH r AS (
  SELECT source_file, unnamed_0, order_id, {_PARSED_DATE_SQL} AS transaction_date,
         strptime(regexp_extract(source_file, 'order_data_([0-9]{{8}})-([0-9]{{8}})', 1), '%Y%m%d')::DATE
           AS range_start,
         strptime(regexp_extract(source_file, 'order_data_([0-9]{{8}})-([0-9]{{8}})', 2), '%Y%m%d')::DATE
           AS range_end
  FROM order_headers
)
SELECT source_file, unnamed_0, order_id, transaction_date, range_start, range_end,
       (CASE WHEN transaction_date < range_start THEN transaction_date - range_start
             ELSE transaction_date - range_end + 1 END)::INTEGER AS days_outside
FROM r
WHERE transaction_date IS NOT NULL AND (transaction_date < range_start OR transaction_date >= range_end)
"""

EARLIEST_ORDER_DATE_SQL = f"""
WITH d AS (SELECT DISTINCT source_file, order_id, user_id, estimated_arrival, transaction_date FROM order_headers)
SELECT min({_PARSED_DATE_SQL}) AS earliest
FROM d
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND transaction_date IS NOT NULL
  AND regexp_matches(replace(upper(trim(user_id)), 'USER', 'U'), '^U[0-9]{{5}}$')
"""
