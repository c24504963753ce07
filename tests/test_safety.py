"""Long identity chains, warehouses that share a folder name, and refreshes after new exports."""

import pytest
from pyspark.sql import functions as F

from shopstar.functions.dates import _US_DATE
from shopstar.operators.components import connected_components
from shopstar.plans import identity
from shopstar.plans.refresh import inputs_key
from shopstar.sinks.warehouse import database_for, ensure_table


def test_a_chain_of_ten_thousand_nodes_is_one_component(spark):
    chain = spark.range(10_000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    pair = spark.createDataFrame([(20_001, 20_000), (5, 5), (None, 3)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(chain.unionByName(pair)).collect()}
    assert len(roots) == 10_003 and {roots[i] for i in range(10_001)} == {0} and roots[20_001] == 20_000


def test_users_in_a_chain_of_shared_devices_and_cards_are_one_cluster(spark):
    users = [(f"U{i:05d}", f"device {i // 2}") for i in range(300)] + [("U99999", None)]
    cards = [(f"U{i:05d}", f"card {(i + 1) // 2}") for i in range(300)]
    got = identity.user_identity_clusters(spark.createDataFrame(users, "user_id string, device_address string"),
                                          spark.createDataFrame(cards, "user_id string, credit_card_number string"))
    assert {(r.cluster_id, r.cluster_size) for r in got.collect()} == {("U00000", 300), ("U99999", 1)}


def test_warehouses_of_equal_folder_names_stay_apart(spark, tmp_path):
    one, two = f"{tmp_path}/a/wh", f"{tmp_path}/b/wh"
    assert database_for(one) != database_for(two) and database_for(one) == database_for(one + "/")
    ensure_table(spark, database_for(one), "t", "x int", one)
    ensure_table(spark, database_for(one), "t", "x int", one)
    with pytest.raises(ValueError, match="exists at"):
        ensure_table(spark, database_for(one), "t", "x int", two)


def test_refresh_markers_follow_the_raw_exports(spark, tmp_path, monkeypatch):
    import datetime as dt

    from shopstar.plans import refresh

    monkeypatch.setattr(refresh, "RAW_TABLES", ("orders",))
    day = dt.date(2024, 1, 1)
    spark.range(3).write.parquet(f"{tmp_path}/orders.parquet")
    before = inputs_key(spark, str(tmp_path), day)
    assert before == inputs_key(spark, f"{tmp_path}/", day) != inputs_key(spark, str(tmp_path), dt.date(2024, 1, 2))
    spark.range(4).write.mode("append").parquet(f"{tmp_path}/orders.parquet")
    assert inputs_key(spark, str(tmp_path), day) != before


def test_dates_with_a_trailing_newline_do_not_match(spark):
    got = spark.createDataFrame([("01/02/2023",), ("01/02/2023\n",)], "d string").select(F.col("d").rlike(_US_DATE)).collect()
    assert [r[0] for r in got] == [True, False]
