"""The corpus pipeline on documents made up for this test, with columns whose names its stages use themselves."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(500)}" for _ in range(n))


def test_pipeline_keeps_one_of_each_good_document(spark, tmp_path):
    good = [prose(i, 80) + "\n" + prose(-i, 60) for i in range(120)]
    junk = ["BUY!! NOW!! " * (20 + i % 7) + str(i) for i in range(120)]
    near = [good[i].replace(good[i].split()[5], "changed", 1) for i in range(5)]
    leak = prose(999, 20)
    texts = [*good, *junk, *near, prose(500, 40) + " " + leak, None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS).withColumns({c: F.lit(7.0) for c in ("quality_score", "_id", "_key", "_text_key", "n_lines", "row")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120), 0) for i in range(240) if i % 2], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    folder, left = str(tmp_path), docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns
        assert left.where("quality_score != 7 OR _id != 7").isEmpty()
    got = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in got}
    assert kept >= set(range(5, 120)) and not kept & set(range(120, 240)) and 245 not in kept
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in got)
