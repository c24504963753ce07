"""DataFrame operators: results must not depend on partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopstar.operators import dedupe, joins, quality
from shopstar.operators.positions import with_positions
from tests.conftest import rows


def test_keep_first_and_last_follow_the_ordinal_under_any_partitioning(spark):
    data = [(k % 7 if k % 11 else None, k, f"v{k}") for k in range(300)]
    df = spark.createDataFrame(data, "key int, ordinal int, value string")
    for parts in (1, 5, 13):
        shuffled = df.repartition(parts)
        first = rows(dedupe.keep_first(shuffled, ["key"], ["ordinal"]))
        last = rows(dedupe.keep_last(shuffled, ["key"], ["ordinal"]))
        expect_first, expect_last = {}, {}
        for key, ordinal, value in data:
            expect_first.setdefault(key, (key, ordinal, value))
            expect_last[key] = (key, ordinal, value)
        assert first == sorted(expect_first.values(), key=repr)
        assert last == sorted(expect_last.values(), key=repr)


def test_dedupe_cascade_removes_entities_sharing_a_name(spark):
    df = spark.createDataFrame([(1, "a", 0), (1, "b", 1), (2, "b", 2), (3, "a", 3)], "id int, name string, o int")
    out = dedupe.dedupe_cascade(df, [["id"], ["name"]], ["o"])
    assert rows(out.select("id", "name")) == [(1, "a"), (2, "b")]


def test_zip_join_drops_surplus_rows(spark):
    products = spark.createDataFrame([(1, 0, "x"), (1, 1, "y"), (1, 2, "z")], "pair_id long, unnamed_0 long, p string")
    prices = spark.createDataFrame([(1, 0, "o0"), (1, 1, "o1")], "pair_id long, unnamed_0 long, order_id string")
    out = joins.zip_join(products, prices, ["pair_id", "unnamed_0"])
    assert rows(out.select("p", "order_id")) == [("x", "o0"), ("y", "o1")]


def test_outer_merge_matches_null_keys_and_splits_disagreeing_names(spark):
    a = spark.createDataFrame([("U1", "Ann", "x"), ("U2", None, "y")], "user_id string, name string, a string")
    b = spark.createDataFrame([("U1", "Anne", "p"), ("U2", None, "q")], "user_id string, name string, b string")
    out = rows(joins.outer_merge([a, b], ["user_id", "name"]))
    assert out == sorted([("U1", "Ann", "x", None), ("U1", "Anne", None, "p"), ("U2", None, "y", "q")], key=repr)


def test_duplicate_rows_reports_every_member_with_nulls_equal(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5)], "k string, r int")
    out = rows(quality.duplicate_rows(df, ["k"]))
    assert out == sorted([("a", 1, 2), ("a", 2, 2), (None, 3, 2), (None, 4, 2)], key=repr)


def test_null_profile_counts_nulls_not_empty_text(spark):
    df = spark.createDataFrame([("", None), (None, 1), ("x", 2)], "s string, n int")
    out = rows(quality.null_profile(df, "t"))
    assert out == [("t", "n", 1, 3), ("t", "s", 1, 3)]


def test_positions_are_dense_and_follow_the_order(spark):
    data = [(i % 17, f"k{i:04d}") for i in range(1000)]
    df = spark.createDataFrame(data, "g int, k string").repartition(9)
    out = with_positions(df, [F.col("g").asc(), F.col("k").asc()], name="pos", start=1).collect()
    got = sorted((r.pos, r.g, r.k) for r in out)
    expect = [(i + 1, g, k) for i, (g, k) in enumerate(sorted(data))]
    assert got == expect


def test_check_foreign_keys_counts_missing_values(spark):
    fact = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    dim = spark.createDataFrame([("a",)], "k string")
    assert rows(quality.check_foreign_keys(fact, [("k", dim, "k")])) == [("k", "b", 2)]


def test_check_domain_flags_long_text_and_precision(spark):
    df = spark.createDataFrame([("abcdefgh", 1234567.891), ("abc", 12.5), (None, None)], "s string, d double")
    out = rows(quality.check_domain(df, "t", {"s": 7}, {"d": (5, 2)}))
    assert out == sorted([("t", "s", "abcdefgh", 1), ("t", "d", "1234567.891", 1)], key=repr)
