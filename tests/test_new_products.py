"""The table of catalogue and announced products."""

from shopstar.plans import jobs, new_products
from tests.conftest import odd_dir, sf_dir

SCHEMA = "product_id string, product_name string, product_type string, product_price decimal(10,2)"


def test_missing_types_are_learned_from_names(spark):
    catalogue = spark.createDataFrame([("P1", "OLD HAMMER", "Books", None), (None, "NO ID", "Books", None)], SCHEMA)
    filed = [(f"P1{i}", f"{word} {noun}", kind, None) for i, (word, noun, kind) in enumerate(
        (word, noun, kind) for word in ("RED", "BIG", "ECO") for noun, kind in (("HAMMER", "Tools"), ("BALL", "Sports"), ("SOFA", "Others")))]
    extra = [("P1", "HAMMER", "Tools", None), (None, "BALL", "Sports", None), ("P5", "TINY HAMMER", "Unknown", None),
             ("P6", "TINY BALL", "Others", None), ("P7", None, "Unknown", None), ("P8", "BALL", "Tools", None), ("P9", None, "Sports", None)]
    table = new_products.with_new_products(catalogue, spark.createDataFrame(filed + extra, SCHEMA)).collect()
    found = {r.product_id: (r.product_type, r.is_new, r.type_predicted) for r in table}
    assert len(table) == len(found) == 2 + 9 + 5
    assert found["P1"] == found[None] == ("Books", False, False)
    assert found["P5"] == ("Tools", True, True) and found["P6"] == ("Sports", True, True)
    assert found["P7"] == ("Unknown", True, False)
    assert found["P8"] == ("Tools", True, False) and found["P9"] == ("Sports", True, False)
    assert found["P12"][0] in ("Tools", "Sports") and found["P12"][2]


def test_without_any_type_to_learn_from_types_are_unknown(spark):
    catalogue = spark.createDataFrame([], SCHEMA)
    announced = spark.createDataFrame([("P1", "HAMMER", "Others", None), ("P2", "BALL", "Unknown", None)], SCHEMA)
    assert [tuple(r)[2:] for r in new_products.with_new_products(catalogue, announced).collect()] == [("Unknown", None, True, False)] * 2
    assert tuple(new_products.found_again(announced).first()) == (0, 0)


def test_one_known_type_is_the_only_guess(spark):
    announced = spark.createDataFrame([("P1", "HAMMER", "Tools", None), ("P2", "BALL", "Unknown", None)], SCHEMA)
    found = {r.product_id: r.product_type for r in new_products.with_new_products(spark.createDataFrame([], SCHEMA), announced).collect()}
    assert found == {"P1": "Tools", "P2": "Tools"}


def test_load_reports_types_found_again_and_replaces_rows(spark, tmp_path):
    out = str(tmp_path / "new")
    first = jobs.load_new_products(spark, odd_dir(), out).count()
    table = jobs.load_new_products(spark, sf_dir("sf0.1"), out)
    assert table.count() != first and table.count() == table.select("product_id").distinct().count()
    report = spark.read.option("header", "true").csv(f"{out}/reports/new_products").first()
    assert int(report["held_back"]) > 100 and int(report["found_again"]) >= 0.75 * int(report["held_back"])
