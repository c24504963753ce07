"""Order and campaign analytics on cleaned rows made up for these tests."""

import datetime as dt
from types import SimpleNamespace

import pytest

from shopstar.plans import analytics, buyers
from shopstar.plans.warehouse import Warehouse
from shopstar.sources.tables import RawExports
from tests.conftest import odd_dir, rows


@pytest.fixture(scope="module")
def shop(spark):
    """Three orders: one with two known staff members and a repeated header, one with none, one without a date."""
    def table(data, schema):
        return spark.createDataFrame(data, schema)

    lines = table([("O1", "P00001", "2.50", 2), ("O1", "P00001", None, 5), ("O1", "P00009", "9.00", 1),
                   ("O2", "P00001", "1" + "0" * 30 + ".00", 1)],
                  "order_id string, product_id string, price string, quantity int")
    may, june = dt.date(2021, 5, 3), dt.date(2021, 6, 1)
    return SimpleNamespace(
        orders=table([("O1", may, 3), ("O1", may, 3), ("O2", june, 5), ("O3", None, 1)],
                     "order_id string, transaction_date date, estimated_arrival_in_days int"),
        delays=table([("O1", 7), ("O1", 4), ("O2", 5), ("O3", 9), ("O4", 9), ("O2", None)],
                     "order_id string, delay_in_days int"),
        assignments=table([("O1", "M00001", "S0000001"), ("O1", "M00001", "S0000002"), ("O1", "M00001", "S0000001"),
                           ("O2", "M99999", "S0000001")], "order_id string, merchant_id string, staff_id string"),
        merchant_keys=table([("M00001",)], "merchant_id string"),
        staff_keys=table([("S0000001",), ("S0000002",)], "staff_id string"),
        products=table([("P00001",)], "product_id string"),
        line_items=lines, priced_lines=lines.where("price IS NOT NULL"),
        campaign_orders=table([("O1", "C00001", True), ("O9", "C00001", True), ("O2", "C00002", False),
                               ("O2", None, True)], "order_id string, campaign_id string, availed boolean"),
        raw=SimpleNamespace(campaign_list=table(
            [(0, "CAMPAIGN00001", "a", "10%"), (1, "CAMPAIGN00001", "b", "50%"), (2, None, "c", "1%")],
            "unnamed_0 long, campaign_id string, campaign_name string, discount string")))


def test_breaches_are_delays_beyond_the_promise(shop):
    assert rows(analytics.order_sla_breaches(shop)) == [("M00000", 2021, 6, 1, 0, None), ("M00001", 2021, 5, 1, 1, 4)]


def test_workload_counts_each_order_once_per_staff_member(shop):
    assert rows(analytics.staff_workload_by_month(shop)) == [
        ("S0000000", 2021, 6, 1, 1), ("S0000001", 2021, 5, 1, 7), ("S0000002", 2021, 5, 1, 7)]


def test_discount_value_uses_the_first_listed_rate(shop):
    assert rows(analytics.campaign_discount_value(shop)) == [("C00001", 2, 5.0, 0.1, 0.5), (None, 1, 1e30, None, None)]


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lines_without_a_price_are_left_out_before_prices_are_formatted(spark):
    raw = RawExports(spark, odd_dir())
    for query in (analytics.revenue_by_type_month, analytics.customer_segment_sales, analytics.campaign_discount_value, buyers.campaign_lift):
        filters = [line for line in plan_of(query(Warehouse(raw))).splitlines() if "Filter" in line]
        assert filters and not [line for line in filters if "134217729" in line]  # a constant of the rounding
    wh = Warehouse(raw)
    assert rows(wh.priced_lines) == rows(wh.line_items.where("price IS NOT NULL AND order_id IS NOT NULL"))


def test_the_rollup_does_not_group_by_order_for_each_level(spark):
    plan = plan_of(analytics.sales_rollup(Warehouse(RawExports(spark, odd_dir())))).splitlines()
    last = max(i for i, line in enumerate(plan) if "Generate inline" in line and "level" in line)
    assert not [line for line in plan[:last] if "Aggregate [order_id" in line]
