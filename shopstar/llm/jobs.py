"""Corpus queries: each takes a Spark session and a folder of text tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopstar.llm import leaks, lines, near, pages, quality, repeats, search, secrets, simhash, tokens

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The multilingual rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ID with the text view's, the metadata view's and the combined quality."""
    scored = quality.classify_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", "text_score", "metadata_score", "quality_score",
                         (scored["quality_score"] >= 0.5).alias("keep"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    return search.nearest_by_inner_product(table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token IDs and decoded bytes."""
    return tokens.token_digests(table(spark, folder, "documents"), rank_file())


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.page_texts(table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item."""
    return leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, as spans and digests."""
    return secrets.secret_digests(table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier one."""
    return lines.drop_duplicate_lines(table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_dropped")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 200 bytes that occur more than once are removed."""
    return repeats.repeat_digests(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 percent similar."""
    return near.near_duplicates(table(spark, folder, "documents"), width=4, percent=85).drop("text_key", "root")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.near_copies(table(spark, folder, "documents"))
