"""Loads that arrive in parts, tables that change in one step, and reports over the fact."""

import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopstar.operators import quality
from shopstar.plans import analytics, incremental, jobs, refresh
from shopstar.plans.warehouse import FACT_COLUMNS, Warehouse
from shopstar.sinks.versions import VersionedTable
from shopstar.sinks.warehouse import load
from shopstar.sources.tables import RawExports
from tests.conftest import odd_dir, rows, sf_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(spark, request):
    """A warehouse whose cleaned tables and fact are computed once."""
    wh = Warehouse(RawExports(spark, odd_dir() if request.param == "odd" else sf_dir(request.param)))
    for name in ("fact_lines", "orders", "line_items", "products", "user_profiles", "user_jobs", "user_cards", "campaign_orders", "merchant_dimension"):
        wh.__dict__[name] = getattr(wh, name).cache()
    return wh


# ---- versions ----------------------------------------------------------------------------------

def test_a_stopped_replace_leaves_the_earlier_rows(spark, tmp_path):
    where = {"spark": spark, "database": "versions_test", "table": "numbers", "schema_ddl": "x int", "location": str(tmp_path)}
    assert load(spark.range(3).toDF("x"), **where).count() == 3
    fails = F.udf(lambda x: 1 // (x - 7), "int")
    with pytest.raises(Exception, match="ZeroDivisionError"):
        load(spark.range(5, 9).select(fails("id").alias("x")), **where)
    assert rows(spark.table("versions_test.numbers")) == [(0,), (1,), (2,)]
    assert load(spark.table("versions_test.numbers").where("x > 0"), **where).count() == 2
    assert rows(load(spark.range(1).toDF("x"), mode="append", **where)) == [(0,), (1,), (2,)]


def test_a_new_catalog_finds_the_newest_complete_version(spark, tmp_path):
    where = {"spark": spark, "database": "versions_test", "table": "found", "schema_ddl": "x int", "location": str(tmp_path)}
    load(spark.range(3).toDF("x"), **where)
    load(spark.range(4).toDF("x"), **where)
    (tmp_path / "found" / "version-000000003").mkdir()  # as a stopped job leaves it
    spark.sql("DROP TABLE versions_test.found")
    assert load(spark.range(0).toDF("x"), mode="append", **where).count() == 4
    assert VersionedTable(spark, f"{tmp_path}/found").current().number == 4


def test_refresh_follows_exports_back_to_an_earlier_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "LOAD_ORDER", ["campaign_dimension"])
    monkeypatch.setattr(refresh, "CLEANED_TABLES", [("campaigns", None)])
    found = []
    for folder in (sf_dir("sf0.001"), sf_dir("sf0.01"), sf_dir("sf0.001"), sf_dir("sf0.001")):
        steps = refresh.warehouse_refresh(spark, folder, str(tmp_path)).collect()
        found.append([(r.rows, r.status) for r in steps if r.step == "load"][0])
        assert found[-1][0] == jobs.clean_campaigns(spark, folder).count()
    assert [status for _, status in found] == ["done", "done", "done", "skipped"]


# ---- incremental fact ---------------------------------------------------------------------------

def test_loads_one_by_one_equal_the_whole_fact(spark, shop, tmp_path, monkeypatch):
    out, names = str(tmp_path), sorted({r[0] for r in shop.raw.order_headers.select(incremental.load_name()).distinct().collect()})
    first = incremental.load_fact(shop, out, names[:1]).collect()
    kept = rows(incremental.loaded_fact(spark, out))
    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTable, "replace", lambda *_: 1 // 0)
        with pytest.raises(ZeroDivisionError):  # after the rows are written, before they count
            incremental.load_fact(shop, out, names[1:2])
    assert rows(incremental.loaded_fact(spark, out)) == kept
    incremental.load_fact(shop, out, names[:2])
    ledger = sorted(incremental.load_fact(shop, out).collect())
    assert sorted(incremental.load_fact(shop, out).collect()) == ledger and first[0] in ledger

    fact = incremental.loaded_fact(spark, out)
    assert set(kept) <= set(rows(fact))
    assert rows(fact.select(*FACT_COLUMNS)) == rows(shop.fact_lines)
    assert sorted(r.product_sale_id for r in fact.collect()) == list(range(1, fact.count() + 1))
    own = {n: [r for r in fact.collect() if r.load_name == n] for n in names}
    assert [tuple(r) for r in ledger] == [(n, len(x), sum(r.quantity or 0 for r in x), min((r.product_sale_id for r in x), default=None),
                                           max((r.product_sale_id for r in x), default=None)) for n, x in own.items()]


# ---- quarantine ---------------------------------------------------------------------------------

def test_every_raw_row_is_cleaned_or_quarantined(spark, shop):
    folder = shop.raw.folder
    listed = Counter(r.table_name for r in jobs.rejected_raw_rows(spark, folder).collect())
    pages = {r.dataset: r.n for r in jobs.html_table_rows(spark, folder).groupBy("dataset").agg(
        F.count_distinct("page_id", "row_number").alias("n")).collect()}
    cleaned = {"campaign_list": "campaigns", "campaign_orders": "campaign_orders", "product_catalog": "products", "user_profiles": "user_profiles",
               "user_cards": "user_cards", "user_jobs": "user_jobs", "merchants": "merchants", "staff": "staff", "delays": "delays",
               "order_headers": "orders", "line_prices": "line_items"}
    for table, name in cleaned.items():
        raw = pages.get(table) if table in ("merchants", "staff", "delays") else shop.raw.table(table).count()
        assert (table, getattr(shop, name).count() + listed[table]) == (table, raw or 0)


def test_rejected_rows_name_the_first_failing_step(spark, tmp_path):
    # People, products and orders made up for this test.
    headers = [("f1", 0, "O1", "USER00001", "3days", "2021-01-01"), ("f1", 1, "O1", "USER00001", "3days", "2021-01-01"),
               ("f2", 0, "O1", "USER00001", "3days", "2021-01-01"), ("f2", 1, None, "nobody", None, "2021-01-01"),
               ("f2", 2, "O3", "nobody", None, "2021-01-01")]
    tables = {
        "campaign_list": ([(0, "CAMPAIGN00001", "sale"), (1, "CAMPAIGN00002", "sale"), (2, "CAMPAIGN00003", None)], "unnamed_0 long, campaign_id string, campaign_name string"),
        "campaign_orders": ([(0, "O1"), (1, "O1"), (2, None), (3, None)], "unnamed_0 long, order_id string"),
        "product_catalog": ([(0, "PRODUCT00001", "others"), (1, "PRODUCT00001", "OTHERS"), (2, "PRODUCT00002", "toolss")],
                            "unnamed_0 long, product_id string, product_type string"),
        "user_profiles": ([(0, "USER00001"), (1, "U00001")], "unnamed_0 long, user_id string"),
        "user_cards": ([], "unnamed_0 long, user_id string"), "user_jobs": ([], "unnamed_0 long, user_id string"),
        "order_headers": (headers, "source_file string, unnamed_0 long, order_id string, user_id string, estimated_arrival string, transaction_date string"),
        "line_products": ([(1, 0, "pen", "PRODUCT00001"), (1, 1, "pen", "PRODUCT00001"), (1, 2, "pen", "broken"), (2, 0, "cup", "P2")],
                          "pair_id long, unnamed_0 long, product_name string, product_id string"),
        "line_prices": ([(1, 0, "O1", "2", "1"), (1, 1, "O1", "2.00", "1"), (1, 2, "O1", "2", "1"), (1, 3, "O9", "2", "1")],
                        "pair_id long, unnamed_0 long, order_id string, price string, quantity string"),
        "html_exports": ([], "page_id long, dataset string, page_no int, html string"),
    }
    for name, (data, schema) in tables.items():
        df = spark.createDataFrame(data, schema)
        (df.withColumn("order_id", F.lit("O7")) if name == "line_products" else df).write.parquet(f"{tmp_path}/{name}.parquet")
    got = Counter(tuple(r) for r in jobs.rejected_raw_rows(spark, str(tmp_path)).collect())
    assert got == Counter([
        ("campaign_list", "CAMPAIGN00002", "repeated_name"), ("campaign_orders", "O1", "repeated_order"),
        ("campaign_orders", None, "repeated_order"), ("product_catalog", "PRODUCT00001", "older_listing"),
        ("product_catalog", "PRODUCT00001", "others_type"), ("user_profiles", "U00001", "repeated_user"),
        ("order_headers", "O1", "repeated_row"), ("order_headers", None, "missing_value"), ("order_headers", "O3", "bad_user"),
        ("line_products", "O7", "unpaired"), ("line_prices", "O1", "repeated_row"), ("line_prices", "O1", "bad_product"),
        ("line_prices", "O9", "unpaired")])


# ---- reports over the fact ----------------------------------------------------------------------

def test_rollup_counts_orders_afresh_at_each_level(shop):
    types = {r.product_id: r.product_type for r in shop.products.collect()}
    countries = {r.merchant_id: r.c for r in shop.merchant_dimension.groupBy("merchant_id").agg(F.min("merchant_country").alias("c")).collect()}
    want = defaultdict(lambda: [0, set(), 0])
    for r in shop.fact_lines.where("date_id IS NOT NULL").collect():
        times = [(None,) * 3, (r.date_id.year, None, None), (r.date_id.year, (r.date_id.month + 2) // 3, None),
                 (r.date_id.year, (r.date_id.month + 2) // 3, r.date_id.month)]
        for level, time in enumerate(times):
            for product in (None, types[r.product_id]):
                for country in (None, countries.get(r.merchant_id) or "Unknown"):
                    group = want[(*time, product, country, level)]
                    group[0] += 1
                    group[1].add(r.order_id)
                    group[2] += r.quantity or 0
    assert rows(analytics.sales_rollup(shop)) == sorted(((*k[:5], n, len(o), u) for k, (n, o, u) in want.items()), key=repr)


def test_segments_share_all_sales(shop):
    known = {r.product_id for r in shop.products.collect()}
    users = defaultdict(set)
    for r in shop.orders.collect():
        users[r.order_id].add(r.user_id)
    people = defaultdict(dict)
    for table in (shop.user_profiles, shop.user_jobs, shop.user_cards):
        for r in table.collect():
            people[r.user_id] |= r.asDict()
    want = defaultdict(lambda: [set(), set(), 0, 0.0])
    for r in shop.line_items.where("price IS NOT NULL").collect():
        for user in users[r.order_id] if r.product_id in known and r.order_id is not None else ():
            for attribute in ("country", "gender", "user_type", "job_title", "job_level", "issuing_bank"):
                value = (people[user].get(attribute) or "").strip().upper()
                group = want[attribute, None if value in ("", "N/A") else value]
                group[0].add(user)
                group[1].add(r.order_id)
                group[2] += r.quantity or 0
                group[3] += float(r.price) * (r.quantity or 0)
    got = {(r.attribute, r.segment): r for r in analytics.customer_segment_sales(shop).collect()}
    assert {k: (r.buyers, r.orders, r.units) for k, r in got.items()} == {k: (len(b), len(o), u) for k, (b, o, u, _) in want.items()}
    total = sum(v[3] for k, v in want.items() if k[0] == "gender")
    for key, r in got.items():
        assert r.revenue == pytest.approx(want[key][3]) and r.revenue_share == pytest.approx(want[key][3] / total)


def test_order_values_follow_first_header_and_first_listing(spark):
    table = spark.createDataFrame
    import datetime as dt

    from shopstar.plans.warehouse import order_value_fact

    day = dt.date(2021, 5, 3)
    got = order_value_fact(
        table([("O1", "U2", day), ("O1", "U1", day), ("O1", "U0", None), ("O2", "U3", None), ("O3", "U4", day)],
              "order_id string, user_id string, transaction_date date"),
        table([("O1", "P00001", "2.50", 2), ("O1", "P00001", None, 5), ("O1", "P00009", "9.00", 1), ("O3", "P00001", None, 1)],
              "order_id string, product_id string, price string, quantity int"),
        table([("P00001",)], "product_id string"),
        table([("O1", "C1", True), ("O2", "C1", False), ("O3", "C9", True)], "order_id string, campaign_id string, availed boolean"),
        table([(1, "C1", 0.5), (0, "C1", 0.1)], "unnamed_0 long, campaign_id string, discount double"))
    assert rows(got) == [("O1", "U1", day, 2, 7, 1, 5.0, 0.1, 0.5, 4.5), ("O2", "U3", None, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
                         ("O3", "U4", day, 1, 1, 1, 0.0, 0.0, 0.0, 0.0)]


def test_foreign_keys_are_counted_per_missing_value(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), (None, 3)], "name string, number int")
    names, numbers = spark.createDataFrame([("b",), (None,)], "name string"), spark.createDataFrame([(2,), (3,)], "n int")
    assert rows(quality.check_foreign_keys(fact, [("name", names, "name"), ("number", numbers, "n")])) == [("name", "a", 2), ("number", "1", 1)]


def test_overcounted_orders_follow_from_the_fact(shop):
    known = {r.product_id for r in shop.products.collect()}
    lines, fact = defaultdict(list), defaultdict(list)
    for r in shop.line_items.collect():
        if r.product_id in known:
            lines[r.order_id].append(r.quantity or 0)
    for r in shop.fact_lines.collect():
        fact[r.order_id].append(r.quantity or 0)
    want = sorted((o, len(lines[o]), len(f), sum(lines[o]), sum(f)) for o, f in fact.items() if len(f) > len(lines[o]))
    got = analytics.overcounted_orders(shop).collect()
    assert sorted((r.order_id, r.lines, r.fact_rows, r.line_units or 0, r.fact_units or 0) for r in got) == want
    assert all(r.fact_rows == r.lines * r.header_rows * max(r.assignment_rows, 1) for r in got)


def test_customers_have_their_own_orders_and_favourites(shop):
    types = {r.product_id: r.product_type for r in shop.products.collect()}
    orders, sold = defaultdict(set), defaultdict(list)
    for r in shop.orders.collect():
        orders[r.user_id].add(r.order_id)
    for r in shop.line_items.where("order_id IS NOT NULL").collect():
        if r.product_id in types:
            sold[r.order_id].append(r)
    availed = {r.order_id for r in shop.campaign_orders.where("availed").collect()}
    late = {r.order_id for r in shop.delays.where("delay_in_days > 0").collect()}
    got = {r.user_id: r for r in analytics.customer_360(shop).collect()}
    people = {r.user_id for t in (shop.user_profiles, shop.user_cards, shop.user_jobs, shop.orders) for r in t.collect()} - {None}
    assert got.keys() == people
    for user, r in got.items():
        lines, units = [line for o in orders[user] for line in sold[o]], Counter()
        for line in lines:
            units[types[line.product_id]] += line.quantity or 0
        assert (r.orders, r.units, r.discounted_orders, r.late_orders) == (
            len(orders[user]), sum(units.values()), len(orders[user] & availed), len(orders[user] & late))
        assert r.revenue == pytest.approx(sum(float(x.price) * (x.quantity or 0) for x in lines if x.price is not None))
        assert r.favourite_type == min(units, key=lambda t: (-units[t], t), default=None)


def test_alerts_compare_a_day_with_the_four_weeks_before(spark):
    import datetime as dt
    from types import SimpleNamespace

    start = dt.date(2021, 1, 1)
    day = lambda i: start + dt.timedelta(days=i)
    sales = [(day(i), "P1", 10 + i % 2) for i in range(60) if i not in (40, 55)] + [(day(40), "P1", 30), (day(1), "P2", 5), (day(59), "P2", 1)]
    shop = SimpleNamespace(fact_lines=spark.createDataFrame(sales, "date_id date, product_id string, quantity int"),
                           products=spark.createDataFrame([("P1", "Toys"), ("P2", "Tools")], "product_id string, product_type string"))
    units = Counter()
    for date, product, n in sales:
        units["Toys" if product == "P1" else "Tools", date] += n
    want = {}
    for kind in ("Toys", "Tools"):
        series = [units[kind, day(i)] for i in range(60)]
        for i in range(28, 60):
            mean, spread = statistics.mean(series[i - 28 : i]), statistics.stdev(series[i - 28 : i])
            if spread and abs(series[i] - mean) > 3 * spread:
                want[kind, day(i)] = (series[i], pytest.approx(mean), pytest.approx(spread), pytest.approx((series[i] - mean) / spread))
    got = {(r.product_type, r.day): tuple(r)[2:] for r in analytics.sales_alerts(shop).collect()}
    assert ("Toys", day(40)) in got and got == want


def test_a_price_that_comes_back_is_a_new_version(spark):
    from shopstar.plans.warehouse import product_history

    # Listings made up for this test.
    listings = [(0, "PRODUCT00001", "Pen", "toolss", 1.0), (1, "PRODUCT00001", "PEN", "TOOLS", 1.001), (3, "PRODUCT00001", "Pen", "tools", 2.0),
                (2, "PRODUCT00001", "Ink", None, 1.0), (4, "PRODUCT00001", "Pen", "others", 2.0), (5, "broken", "Pen", "tools", 1.0)]
    got = product_history(spark.createDataFrame(
        listings, "unnamed_0 long, product_id string, product_name string, product_type string, price double")).orderBy("version").collect()
    assert [(r.version, r.product_name, r.product_type, float(r.product_price), r.changed, r.is_current) for r in got] == [
        (1, "PEN", "Tools", 1.0, [], False), (2, "INK", "Unknown", 1.0, ["product_name", "product_type"], False),
        (3, "PEN", "Tools", 2.0, ["product_name", "product_price", "product_type"], False), (4, "PEN", "Others", 2.0, ["product_type"], True)]


def test_current_versions_are_the_product_dimension(shop):
    current = jobs.load_product_history(shop.spark, shop.raw.folder).where("is_current AND product_type != 'Others'")
    from shopstar.functions.ids import LINE_PRODUCT_PATTERN
    columns = ["product_id", "product_name", "product_type", "product_price"]
    assert rows(current.select(*columns)) == rows(shop.product_dimension.where(F.col("product_id").rlike(LINE_PRODUCT_PATTERN)).select(*columns))


# ---- cleaning jobs ------------------------------------------------------------------------------

def test_cleaning_jobs_write_their_table_and_reports(spark, tmp_path):
    folder, out = odd_dir(), str(tmp_path)
    raw, report = RawExports(spark, folder), lambda name: spark.read.option("header", True).csv(f"{out}/reports/{name}")
    for job, table in (("clean_campaigns", "campaigns"), ("clean_user_cards", "user_cards"), ("clean_delays", "delays")):
        assert rows(getattr(jobs, job)(spark, folder, out)) == rows(getattr(Warehouse(raw), table))
        assert VersionedTable(spark, f"{out}/cleaned/{table}").read().count() == getattr(Warehouse(raw), table).count()
    names = Counter(r.campaign_name for r in raw.campaign_list.collect())
    assert report("campaigns/duplicate_names").count() == sum(n for n in names.values() if n > 1)
    assert {r.column_name for r in report("campaigns/nulls").collect()} == set(raw.campaign_list.columns) - {"unnamed_0"}

    orders = jobs.clean_order_headers(spark, folder, out)
    stored = VersionedTable(spark, f"{out}/cleaned/orders").current().path
    written = {p.name for p in (tmp_path / stored.split(f"{tmp_path}/")[1]).glob("source_file=*")}
    assert len(written) == raw.order_headers.select("source_file").distinct().count() and orders.columns[0] == "order_id"
    assert {r.step for r in report("orders/steps").collect()} >= {"after_user_pattern"}

    merchants = jobs.clean_merchants(spark, folder, out)
    pages = "".join(p.read_text() for p in (tmp_path / "pages" / "merchants").glob("page=*/*.txt"))
    assert pages.count("<tr>") - pages.count("<thead>") == merchants.count() > 0
    jobs.html_table_rows(spark, folder, out)
    assert report("pages_without_table").columns == ["page_id", "dataset", "page_no"]
