"""Benchmark passages in documents, found by spaced seeds that tolerate replaced words.

A seed is a hash of some words of a short window: a fixed mask says which, so a replaced word at an
ignored position doesn't hide the match. Seeds of all documents are joined with those of the benchmark.
Around each hit the document and the item are compared word by word at that alignment, and a passage
counts as leaked where enough of a stretch of words agrees. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word positions that count, within windows of SPAN words. Each position belongs to one mask, so a single replaced word
#: leaves a seed in every window, and two replaced words leave one in every stretch of WINDOW.
MASKS = ((0, 1, 2, 5, 7), (3, 4, 6, 8))
SPAN = 9
#: Shorter items than SPAN match as a whole. Below this many words they say too little to show a leak.
SHORTEST = 5
#: A leak is a stretch of WINDOW aligned words, or a whole shorter item, of which AGREE in WINDOW are equal.
WINDOW, AGREE = 13, 11
#: Up to this many seeds (about 50 MB) the benchmark is sent to every executor; beyond, both sides are shuffled.
BROADCAST_SEEDS = 2_000_000


def word_list(text: str) -> Column:
    """Hashes of the lower-case runs of letters and digits."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(df: DataFrame, *keys: str, shapes: list[tuple[tuple[int, ...], int]]) -> DataFrame:
    """(keys, at, seed): a seed of ``words`` at every window, for each shape, which is a mask and the window's length."""

    def masked(mask: tuple[int, ...], span: int) -> Column:
        last = F.size("words") - span
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(i.alias("at"), F.xxhash64(
            F.lit(16 * span + mask[0]), *(F.get(F.col("words"), i + at) for at in mask)).alias("seed"))))

    none = F.array().cast("array<struct<at:int,seed:bigint>>")
    return df.select(*keys, F.inline(F.concat(*[F.coalesce(masked(*shape), none) for shape in shapes])))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds a passage of.

    Returns doc_id, text_key, item_id, ``matched_words`` (equal words at the best alignment) and
    ``item_words``. text_key, a hash of the text, tells documents of one ID apart. Rows without an ID
    are compared too and return a null one. Null texts count as empty; repeated rows give one row.
    Items of fewer than SPAN words match only word for word, and those of fewer than SHORTEST match nothing.
    """
    documents = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    words = F.array_remove(word_list("text"), F.xxhash64(F.lit("")))  # splitting leaves an empty word behind a full stop
    items = benchmark.select("item_id", words.alias("words")).distinct()
    long = [(mask, SPAN) for mask in MASKS]
    sizes = items.select(F.size("words").alias("n")).where(F.col("n").between(SHORTEST, SPAN - 1)).distinct()
    brief = [(tuple(range(r.n)), r.n) for r in sizes.orderBy("n").collect()]  # four lengths at most
    seeds = _seeds(items, "item_id", shapes=long)
    for shape in brief:
        seeds = seeds.unionByName(_seeds(items.where(F.size("words") == shape[1]), "item_id", shapes=[shape]))
    seeds = seeds.select("seed", "item_id", F.col("at").alias("item_at"))
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    texts = documents.select("doc_id", "text_key", word_list("text").alias("words"))
    hits = (_seeds(texts, "doc_id", "text_key", shapes=long + brief).join(seeds, "seed")
            .select("doc_id", "text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
            .distinct())
    found = hits.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("item_id", "shift")).alias("hits"))
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "hits")
    aligned = (documents.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
               .select("doc_id", "text_key", word_list("text").alias("doc_words"), F.explode("hits").alias("hit"))
               .select("doc_id", "text_key", "doc_words", "hit.*")
               .join(items.withColumnRenamed("words", "item_words"), "item_id"))
    first = F.greatest(F.lit(0), -F.col("shift"))
    equal = F.transform(
        F.slice("item_words", first + 1, F.greatest(F.lit(0), F.least(
            F.size("item_words") - first, F.size("doc_words") - F.col("shift") - first))),
        lambda w, i: (w == F.get(F.col("doc_words"), F.col("shift") + first + i)).cast("int"))
    window = F.least(F.lit(WINDOW), F.size("item_words"))

    def total(flags: Column) -> Column:
        return F.aggregate(flags, F.lit(0), lambda a, b: a + b)

    stretches = F.when(F.size("equal") >= window, F.sequence(F.lit(1), F.size("equal") - window + 1)).otherwise(
        F.array().cast("array<int>"))
    leaked = F.exists(stretches, lambda i: total(F.slice("equal", i, window)) * WINDOW >= AGREE * window)
    return (aligned.withColumn("equal", equal).where(leaked)
            .groupBy("doc_id", "text_key", "item_id")
            .agg(F.max(total(F.col("equal"))).alias("matched_words"), F.max(F.size("item_words")).alias("item_words")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_id"]) & (F.xxhash64(docs["text"]) == leaks["_key"]), "left_anti")
