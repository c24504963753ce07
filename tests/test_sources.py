"""Readers and small frame helpers on files written by the tests."""

import datetime as dt
import json
import shutil

from pyspark.sql import functions as F

from shopstar.operators import frames
from shopstar.operators.calendar import time_spine
from shopstar.sources.files import NULL_TOKENS, read_csv, read_json_columns, read_json_records, read_tsv
from shopstar.plans.warehouse import Warehouse
from shopstar.sinks.files import write_csv
from shopstar.sources.html import html_table_records
from shopstar.sources.manifest import CELL_COLUMNS, ManifestExports, ingest, raw_rows
from shopstar.sources.tables import RawExports
from tests.conftest import odd_dir, rows


def test_json_column_orientation_is_pivoted_back_to_rows(spark, tmp_path):
    doc = {"user_id": {"0": "USER00001", "1": "user-00002"}, "name": {"0": "ann", "1": None}}
    (tmp_path / "users.json").write_text(json.dumps(doc))
    df = read_json_columns(spark, str(tmp_path / "users.json"))
    got = sorted((r["_index"], r["user_id"], r["name"]) for r in df.collect())
    assert got == [(0, "USER00001", "ann"), (1, "user-00002", None)]


def test_json_records_are_read_as_text(spark, tmp_path):
    (tmp_path / "orders.json").write_text(json.dumps([{"order_id": "O1", "days": 3}, {"order_id": None, "days": None}]))
    df = read_json_records(spark, str(tmp_path / "orders.json"))
    assert rows(df.select("order_id", "days")) == sorted([("O1", "3"), (None, None)], key=repr)


def test_tab_separated_text_with_doubled_quotes(spark, tmp_path):
    (tmp_path / "campaigns.csv").write_text('\tcampaign_id\tcampaign_description\n'
                                            '0\tCAMPAIGN00001\t"""Bright."" - ann"\n')
    df = read_tsv(spark, str(tmp_path / "campaigns.csv"))
    assert df.columns == ["_c0", "campaign_id", "campaign_description"]
    assert df.collect()[0]["campaign_description"] == '"Bright." - ann'


def test_csv_null_tokens_become_null(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\nN/A,x\nnan,\n")
    df = read_csv(spark, str(tmp_path / "t.csv"), null_tokens=NULL_TOKENS)
    assert rows(df) == sorted([(None, "x"), (None, None)], key=repr)


def test_time_spine_has_one_row_per_step(spark):
    df = time_spine(spark, dt.datetime(2024, 1, 1, 23, 59, 58), dt.datetime(2024, 1, 2, 0, 0, 1))
    got = [(r.hour, r.minute, r.second) for r in df.orderBy("time_id").collect()]
    assert got == [(23, 59, 58), (23, 59, 59), (0, 0, 0)]


def test_header_helpers(spark):
    df = spark.createDataFrame([(0, "a", "b")], "`Unnamed: 0` long, ` Order ID ` string, `delay in days` string")
    cleaned = frames.normalize_headers(frames.drop_index_columns(df))
    assert cleaned.columns == ["order_id", "delay_in_days"]
    prefixed = frames.prefix_columns(cleaned, "order_", keep=[])
    assert prefixed.columns == ["order_id", "order_delay_in_days"]
    assert frames.drop_first_column(df).columns == [" Order ID ", "delay in days"]
    kept = frames.keep_matching(spark.createDataFrame([("U00001",), ("U1",), (None,)], "u string"), "u",
                                r"^U[0-9]{5}$")
    assert [r.u for r in kept.collect()] == ["U00001"]
    filled = frames.fill_defaults(spark.createDataFrame([(None,)], "c string"), {"c": "C00000"})
    assert filled.select(F.col("c")).first()[0] == "C00000"


def test_manifest_keeps_tables_and_equal_file_names_apart(spark, tmp_path):
    # Files and the unsupported note are made up for this test.
    files = {"x/rows.csv": "order_id,user_id\nO1,U1\nO2,U2\n", "y/rows.csv": "order_id,user_id\nO3,U3\n",
             "z/rows.csv": "product_id,product_name\nP1,Lamp\n", "x/notes.txt": "hello",
             "x/rows.json": json.dumps([{"order_id": "O4"}, {"order_id": "O5"}])}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    listed = [(str(tmp_path / n), "products" if n.startswith("z") else "orders") for n in files]
    records, skipped = ingest(spark, spark.createDataFrame(listed + listed[:1], "path string, table_name string"))
    got = sorted((r.table_name, r.row_number, tuple(sorted(r.cells.items()))) for r in records.collect())
    order = lambda row, n: ("orders", row, (("order_id", f"O{n}"), ("user_id", f"U{n}")))
    assert got == sorted([order(0, 1), order(1, 2), order(0, 3), ("orders", 0, (("order_id", "O4"),)),
                          ("orders", 1, (("order_id", "O5"),)),
                          ("products", 0, (("product_id", "P1"), ("product_name", "Lamp")))])
    assert [(r.path, r.reason) for r in skipped.collect()] == [(str(tmp_path / "x/notes.txt"), "unsupported extension")]


def test_files_of_one_table_may_differ_in_header_separator_and_shape(spark, tmp_path):
    files = {"a.csv": "order_id,user_id\nO1,U1\n", "b.csv": "user_id\torder_id\tnote\nU2\tO2\tx\n",
             "c.json": json.dumps({"order_id": {"0": "O3"}, "user_id": {"0": "U3"}}), "d.json": json.dumps([{"order_id": "O4", "user_id": "U4"}])}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    records, _ = ingest(spark, spark.createDataFrame([(str(tmp_path / n), "order_headers") for n in files], "path string, table_name string"))
    got = raw_rows(records, "order_headers").select("source_file", "unnamed_0", "order_id", "user_id")
    assert rows(got) == [(name, 0, f"O{i}", f"U{i}") for i, name in enumerate(files, 1)]


def test_a_manifest_of_all_tables_reaches_all_cleaners(spark, tmp_path):
    raw, listed = RawExports(spark, odd_dir()), []
    for table in CELL_COLUMNS:
        source = raw.table(table)
        split = next((c for c in ("source_file", "pair_id") if c in source.columns), None)
        for i, value in enumerate([r[0] for r in source.select(split).distinct().collect()] if split else [None]):
            part = source.where(F.col(split) == value) if split else source
            ordered = part.coalesce(1).sortWithinPartitions("unnamed_0") if "unnamed_0" in part.columns else part.coalesce(1)
            write_csv(ordered.drop("source_file", "pair_id", "unnamed_0"), f"{tmp_path}/{table}-{i}")
            name = tmp_path / f"{table}_{value if split == 'pair_id' else i}.csv"
            shutil.copy(next((tmp_path / f"{table}-{i}").glob("*.csv")), name)
            listed.append((str(name), table))
    for page in raw.html_exports.where(F.col("dataset").isin("merchants", "staff", "delays")).collect():
        name = tmp_path / f"{page.dataset}_{page.page_id:05}_{page.page_no}.html"
        name.write_text(page.html)
        listed.append((str(name), page.dataset))
    got = Warehouse(ManifestExports(spark, spark.createDataFrame(listed, "path string, table_name string")))
    for name in ("campaigns", "campaign_orders", "products", "user_cards", "user_profiles", "user_jobs", "assignments", "merchants", "staff",
                 "delays", "orders"):
        assert rows(getattr(got, name)) == rows(getattr(Warehouse(raw), name)), name
    for half in ("line_products", "line_prices"):
        assert rows(got.raw.table(half).groupBy("pair_id").count()) == rows(raw.table(half).groupBy("pair_id").count())


def test_pages_of_one_file_are_parsed_by_several_tasks(spark):
    page = "<table><thead><tr><th></th><th>name</th></tr></thead><tbody><tr><th>0</th><td>ann</td></tr></tbody></table>"
    pages = spark.range(40).select(F.col("id").alias("page_id"), F.lit("staff").alias("dataset"), F.lit(1).alias("page_no"),
                                   F.when(F.col("id") > 0, page).otherwise("<p>no table</p>").alias("html")).coalesce(1)
    found = html_table_records(pages).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.page_id, r.row_number, r.cells["name"]) for r in found) == [(i, 0, "ann") for i in range(1, 40)]
    assert len({r.task for r in found}) > 1
