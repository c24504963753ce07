"""Whole queries over the sample tables: SQL oracles, exact laws and brute-force checks."""

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopstar.plans import exports, jobs
from shopstar.plans.oracles import oracle_queries
from shopstar.plans.warehouse import Warehouse
from shopstar.sources.html import html_table_cells
from shopstar.sources.tables import RAW_TABLES, RawExports
from tests.conftest import odd_dir, rows, sf_dir


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    return value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_sql(spark, name, folder):
    path = odd_dir() if folder == "odd" else sf_dir(folder)
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}/{table}.parquet'")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(oracle_queries()[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, path).collect()), key=repr)
    assert got == want


def test_fact_surrogate_keys_are_dense_and_follow_the_sort(spark):
    keyed = jobs.fact_surrogate_keys(spark, sf_dir("sf0.001")).collect()
    ids = sorted(r.product_sale_id for r in keyed)
    assert ids == list(range(1, len(keyed) + 1))
    key = [tuple(r)[1:] for r in sorted(keyed, key=lambda r: r.product_sale_id)]

    def sortable(row):
        return tuple((v is not None, v if v is not None else "") for v in row)
    assert key == sorted(key, key=sortable)


def test_merchant_pages_decode_back_to_the_cleaned_rows(spark):
    raw = RawExports(spark, odd_dir())
    pages = exports.merchant_html_pages(raw.html_exports, rows_per_page=7)
    as_pages = pages.select(F.col("page").cast("long").alias("page_id"), F.lit("merchants").alias("dataset"),
                            F.col("page").alias("page_no"), "html")
    cells = html_table_cells(as_pages).groupBy("row_number").agg(F.map_from_entries(
        F.collect_list(F.struct("column_name", "value"))).alias("m"))
    from shopstar.plans.cleaning import MERCHANT_COLUMNS, clean_merchants
    decoded = [tuple(r.m.get(c) for c in MERCHANT_COLUMNS) for r in cells.orderBy("row_number").collect()]
    expected = [tuple(r) for r in clean_merchants(raw.html_exports).collect()]
    # Empty text and null are both written as an empty cell, and an empty cell decodes to null.
    expected = [tuple(None if v == "" else v for v in r) for r in expected]
    assert decoded == expected
    assert [r.rows for r in pages.orderBy("page").collect()][:-1] == [7] * (pages.count() - 1)


def test_csv_round_trip_is_exact(spark, tmp_path):
    raw = RawExports(spark, odd_dir())
    from shopstar.plans import cleaning
    tables = {"clean_campaigns": cleaning.clean_campaigns(raw.campaign_list),
              "clean_user_profiles": cleaning.clean_user_profiles(raw.user_profiles)}
    back = exports.csv_round_trip(spark, tables, str(tmp_path / "csv"))
    original = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"), exports.row_text(df).alias("row_text"))
        original = part if original is None else original.unionByName(part)
    assert rows(back) == rows(original)


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_identity_clusters_match_union_find(spark):
    folder = odd_dir()
    wh = Warehouse(RawExports(spark, folder))
    from shopstar.plans.identity import identity_edges
    nodes, edges = identity_edges(wh.user_profiles, wh.user_cards)
    node_list = [r.user_id for r in nodes.collect()]
    by_value = {}
    for r in edges.collect():
        by_value.setdefault(r.value, []).append(r.user_id)
    links = [(members[0], m) for members in by_value.values() for m in members[1:]]
    expected = _components(links, node_list)
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in jobs.user_identity_clusters(spark, folder).collect()}
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {n: (expected[n], sizes[expected[n]]) for n in node_list}


def test_rfm_scores_match_window_ntile(spark):
    folder = sf_dir("sf0.001")
    got = jobs.customer_rfm(spark, folder)
    check = got.select(
        "user_id", "r_score", "f_score", "m_score",
        F.ntile(5).over(Window.orderBy("last_order", "user_id")).alias("r"),
        F.ntile(5).over(Window.orderBy("orders", "user_id")).alias("f"),
        F.ntile(5).over(Window.orderBy("units", "user_id")).alias("m"))
    assert check.where("r_score != r OR f_score != f OR m_score != m").count() == 0
    assert all(r.recency_days == (dt.date(2024, 1, 1) - r.last_order).days for r in got.collect())


def test_approximations_stay_within_their_bounds(spark):
    folder = sf_dir("sf0.01")
    wh = Warehouse(RawExports(spark, folder))
    exact = {(r.year, r.month): r.n for r in wh.orders.where(F.col("transaction_date").isNotNull()).groupBy(
        F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")).agg(
        F.count_distinct("user_id").alias("n")).collect()}
    approx = {(r.year, r.month): r.buyers for r in jobs.approx_buyers_by_month(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.02 * exact[k] + 1 for k in exact)
    fact = wh.fact_lines
    total = fact.count()
    counts = {r.product_id: r.n for r in fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    top = {r.product_id: r.lines for r in jobs.approx_top_products(spark, folder).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(top)
    assert all(counts[p] >= 0.009 * total and abs(top[p] - counts[p]) <= 0.001 * total for p in top)


def test_quantiles_are_within_rank_tolerance(spark):
    folder = sf_dir("sf0.01")
    got = {r.product_type: r for r in jobs.approx_quantity_quantiles(spark, folder).collect()}
    wh = Warehouse(RawExports(spark, folder))
    from shopstar.functions.ids import LINE_PRODUCT_PATTERN
    from shopstar.operators.joins import keep_known_bounded
    lines = keep_known_bounded(wh.line_items, wh.products, "product_id", LINE_PRODUCT_PATTERN).join(
        wh.products.select("product_id", "product_type"), "product_id")
    groups = {}
    for r in lines.select("product_type", "quantity").collect():
        groups.setdefault(r.product_type, []).append(r.quantity)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].lines == n
        for q, value in ((0.5, got[key].p50), (0.9, got[key].p90)):
            lo = sum(v < value for v in values)
            hi = sum(v <= value for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("name", [
    "units_by_type_month", "revenue_by_type_month", "top_products_by_month", "campaign_uptake",
    "merchant_monthly_activity", "delay_by_merchant", "holiday_weekend_units", "monthly_cohort_retention",
    "basket_product_pairs", "html_table_rows", "country_standardization", "duplicate_key_report", "null_profile",
    "fact_null_flags", "primary_key_violations", "not_null_violations", "domain_violations",
    "foreign_key_violations", "user_split_report", "order_conflict_report", "dropped_lines_report",
])
def test_queries_run_on_odd_rows(spark, name):
    df = getattr(jobs, name)(spark, odd_dir())
    assert df.count() >= 0


def test_dropped_lines_account_for_every_line(spark):
    folder = odd_dir()
    wh = Warehouse(RawExports(spark, folder))
    dropped = sum(r.lines for r in jobs.dropped_lines_report(spark, folder).collect())
    products = spark.read.parquet(f"{folder}/line_products.parquet").count()
    prices = spark.read.parquet(f"{folder}/line_prices.parquet").count()
    pairs = wh.line_items.join(wh.products.select("product_id").distinct(), "product_id", "left_semi")
    kept = pairs.join(wh.orders.select("order_id").distinct(), "order_id", "left_semi").count()
    matched = jobs.line_pair_alignment(spark, folder).agg(F.sum("matched")).collect()[0][0]
    assert dropped + kept + matched == products + prices


def test_loads_replace_rows_on_rerun(spark, tmp_path):
    out = str(tmp_path / "wh")
    first = jobs.load_campaign_dimension(spark, sf_dir("sf0.001"), out).count()
    again = jobs.load_campaign_dimension(spark, sf_dir("sf0.001"), out)
    assert again.count() == first
    assert dict(again.dtypes)["campaign_discount"] == "decimal(5,2)"
    backup = spark.read.option("header", "true").csv(f"{out}/backups/campaign_dimension")
    assert backup.count() == first


def test_refresh_resumes_finished_steps(spark, tmp_path):
    out = str(tmp_path / "refresh")
    first = {(r.step, r.table_name): (r.rows, r.status) for r in jobs.warehouse_refresh(spark, sf_dir("sf0.001"),
                                                                                          out).collect()}
    second = {(r.step, r.table_name): (r.rows, r.status) for r in jobs.warehouse_refresh(spark, sf_dir("sf0.001"),
                                                                                           out).collect()}
    assert {k: v[0] for k, v in first.items()} == {k: v[0] for k, v in second.items()}
    assert {v[1] for v in first.values()} == {"done"} and {v[1] for v in second.values()} == {"skipped"}
    assert not math.isnan(first[("load", "product_sale_fact")][0])
