"""The corpus pipeline: from raw documents to token IDs of clean, distinct, unleaked text.

Each stage takes the documents that the one before it kept, and all but the last return the columns of
the documents table. ``run`` writes every stage's result to the shared scratch folder, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm import jobs, leaks, lines, near, quality, tokens
from shopstar.session import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained classifier doesn't reject; without usable labels it rejects none."""
    given = {c: f"given {c}" for c in docs.columns if c.endswith("_score")}  # scores that the documents came with stay theirs
    scored = quality.classify_quality(docs.withColumnsRenamed(given), jobs.table(spark, sf_dir, "labels"))
    return scored.where("quality_score IS NULL OR quality_score >= 0.5").select(
        *(F.col(f"`{given.get(c, c)}`").alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line holds; those with nothing else go."""
    left = lines.drop_duplicate_lines(docs).where(r"n_dropped = 0 OR text RLIKE '\\S'")
    n_chars = F.when(F.col("n_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars).select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose five-word shingles are at least 80 percent similar."""
    return near.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return leaks.drop_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token IDs, and whether they decode to exactly its text."""
    coded = tokens.encode_and_decode(docs, jobs.rank_file())
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
