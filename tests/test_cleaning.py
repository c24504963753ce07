"""Cleaners and warehouse builders on small rows made for each rule, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from shopstar.plans import cleaning, warehouse
from tests.conftest import rows


def test_clean_campaigns_keeps_first_raw_name_and_parses_discounts(spark):
    raw = spark.createDataFrame([
        (0, "CAMPAIGN00001", "summer sale i guess", '"Bright." - ann', "10%%"),
        (1, "CAMPAIGN00002", "summer sale i guess", "dup name", "5%"),
        (2, None, None, None, None),
        (3, "CAMPAIGN00003", None, "second null name", "1.2.3"),
        (4, "CAMPAIGN00001", "WINTER", "same id, other name", "-5%"),
    ], "unnamed_0 long, campaign_id string, campaign_name string, campaign_description string, discount string")
    out = rows(cleaning.clean_campaigns(raw))
    assert out == sorted([
        ("C00001", "Summer sale I guess", "Bright. - ann", 0.1),
        (None, None, None, 0.0),
        ("C00001", "Winter", "same id, other name", 0.05),
    ], key=repr)


def test_clean_products_last_listing_wins_and_others_vanish(spark):
    raw = spark.createDataFrame([
        (0, "PRODUCT00001", " lamp ", "toolss", 1.005),
        (1, "product-00001", "lamp", "OTHERS", 2.0),
        (2, "PRODUCT00002", "bow", "BOW TIE", 0.125),
        (3, "PRODUCT00003", "box", None, None),
        (4, "PRODUCT00004", "tv", "TECHNOLOGY", 3.0),
    ], "unnamed_0 long, product_id string, product_name string, product_type string, price double")
    out = rows(cleaning.clean_products(raw))
    assert out == sorted([
        ("P00002", "BOW", "Accessory", 0.12),
        ("P00003", "BOX", "Unknown", None),
        ("P00004", "TV", "Electronics and Technology", 3.0),
    ], key=repr)


def test_clean_user_cards_hashes_and_keeps_first_per_cleaned_id(spark):
    import hashlib
    # Card numbers below are made up for the test.
    raw = spark.createDataFrame([
        (0, "user-00001", " mary-ann o'neil ", "1111-2222-3333-4444", "sunmark bank "),
        (1, "USER00001", "Mary Ann", "5555666677778888", "other"),
        (2, None, "nobody", None, None),
    ], "unnamed_0 long, user_id string, name string, credit_card_number string, issuing_bank string")
    out = rows(cleaning.clean_user_cards(raw))
    digest = hashlib.sha256(b"1111-2222-3333-4444").hexdigest()
    assert out == sorted([("U00001", "Mary- Ann O'Neil", digest, "SUNMARK BANK "),
                          (None, "Nobody", None, None)], key=repr)


def test_clean_order_headers_steps(spark):
    raw = spark.createDataFrame([
        ("a.csv", 0, "O1", " user00001 ", "3days", "2021-02-03"),
        ("a.csv", 1, "O1", " user00001 ", "3days", "2021-02-03"),
        ("b.csv", 0, "O1", " user00001 ", "3days", "2021-02-03"),
        ("a.csv", 2, "O2", "USER-00002", "1day", "2021-02-03"),
        ("a.csv", 3, "O3", "U00003", "-3 days", "2021-02-30"),
        ("a.csv", 4, None, "U00004", "3days", "2021-02-03"),
        ("a.csv", 5, "O5", "U00005", None, None),
    ], "source_file string, unnamed_0 long, order_id string, user_id string, estimated_arrival string, "
       "transaction_date string")
    out = rows(cleaning.clean_order_headers(raw))
    assert out == sorted([("O1", "U00001", dt.date(2021, 2, 3), 3), ("O1", "U00001", dt.date(2021, 2, 3), 3),
                          ("O3", "U00003", None, -3)], key=repr)


def test_clean_line_items_zips_pairs_and_collapses_repeats_within_a_pair(spark):
    products = spark.createDataFrame([
        (1, 0, "x", "eco lamp", "PRODUCT00001"), (1, 1, "x", "eco lamp", "PRODUCT00001"),
        (2, 0, "x", "eco lamp", "PRODUCT00001"), (1, 2, "x", "bad", "PRODUCT42"), (1, 3, "x", "surplus", "P00009"),
    ], "pair_id long, unnamed_0 long, order_id string, product_name string, product_id string")
    prices = spark.createDataFrame([
        (1, 0, "O1", "12.5", "2pcs"), (1, 1, "O1", "12.5", "2pcs"), (2, 0, "O1", "12.5", "2pcs"),
        (1, 2, "O1", "$1", "many"),
    ], "pair_id long, unnamed_0 long, order_id string, price string, quantity string")
    out = rows(cleaning.clean_line_items(products, prices))
    assert out == [(1, "O1", "Eco Lamp", "P00001", "12.50", 2), (2, "O1", "Eco Lamp", "P00001", "12.50", 2)]


def test_html_records_decode_entities_and_nulls(spark):
    html = ("<html><table><thead><tr><th></th><th>order_id</th><th>delay in days</th></tr></thead><tbody>"
            "<tr><th>0</th><td>A&amp;lt;1</td><td> 3 </td></tr><tr><th>1</th><td>NaN</td><td></td></tr>"
            "</tbody></table><table><tbody><tr><td>ignored</td></tr></tbody></table></html>")
    pages = spark.createDataFrame([(1, "delays", 1, html), (2, "delays", 2, "<html>no table</html>")],
                                  "page_id long, dataset string, page_no int, html string")
    from shopstar.sources.html import html_table_cells, pages_without_table
    cells = rows(html_table_cells(pages).select("row_number", "column_name", "value"))
    assert cells == sorted([(0, "order_id", "A&lt;1"), (0, "delay in days", " 3 "), (1, "order_id", None),
                            (1, "delay in days", None)], key=repr)
    assert rows(cleaning.clean_delays(pages)) == sorted([("A&lt;1", 3), (None, None)], key=repr)
    assert [r.page_id for r in pages_without_table(pages).collect()] == [2]


def test_fact_defaults_unknown_members(spark):
    lines = spark.createDataFrame([(1, "O1", "Lamp", "P00001", "1.00", 2)],
                                  "pair_id long, order_id string, product_name string, product_id string, "
                                  "price string, quantity int")
    products = spark.createDataFrame([("P00001", "LAMP", "Tools", 1.0)],
                                     "product_id string, product_name string, product_type string, price double")
    orders = spark.createDataFrame([("O1", "U00001", dt.date(2021, 1, 1), 3)],
                                   "order_id string, user_id string, transaction_date date, "
                                   "estimated_arrival_in_days int")
    campaign_orders = spark.createDataFrame([("O1", "C00001", dt.date(2021, 1, 2), 3, True)],
                                            "order_id string, campaign_id string, transaction_date date, "
                                            "estimated_arrival_in_days int, availed boolean")
    assignments = spark.createDataFrame([("O1", "M00001", "S0000009")], "order_id string, merchant_id string, "
                                                                       "staff_id string")
    merchants = spark.createDataFrame([("M00001",)], "merchant_id string")
    staff = spark.createDataFrame([("S0000001",)], "staff_id string")
    fact = warehouse.fact_lines(lines, products, orders, campaign_orders, assignments, merchants, staff)
    assert rows(fact) == [("O1", "P00001", "U00001", dt.date(2021, 1, 1), "C00000", "M00000", "S0000000", 2)]


def test_date_dimension_range_names_and_holidays(spark):
    orders = spark.createDataFrame([(dt.date(2023, 12, 24),), (None,)], "transaction_date date")
    # The calendar ends 1,825 days after as_of; an end before the first order gives no days.
    dim = warehouse.date_dimension(orders, as_of=dt.date(2018, 1, 1))
    assert dim.count() == 0
    dim = warehouse.date_dimension(orders, as_of=dt.date(2023, 12, 26))
    got = {r.date_id: r for r in dim.collect()}
    assert len(got) == 3 + 1825
    christmas = got[dt.date(2023, 12, 25)]
    assert (christmas.date_month_name, christmas.date_day_name, christmas.date_is_weekend,
            christmas.date_is_holiday, christmas.date_holiday_name) == ("December", "Monday", False, True,
                                                                       "Christmas Day")
    assert got[dt.date(2023, 12, 24)].date_is_weekend and got[dt.date(2023, 12, 24)].date_holiday_name is None
    assert dim.where(F.col("date_is_holiday")).count() >= 9 * 5
