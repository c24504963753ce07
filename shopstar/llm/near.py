"""Near-duplicate documents by the Jaccard similarity of their word shingles, complete and without all pairs.

Two sets can only be similar if they share an element among the first few in a common order, rare ones
first (the prefix filter). Documents whose sets are equal form one group from the start. For every
prefix element the smallest set becomes the hub of all that share it, so any similar pair meets at a
hub. Prefixes are a little longer than that takes, so similar sets share several elements; sets that share
fewer with all others leave. Hubs then compare parity sketches, which are a small part of a set's size and never rule out a
similar pair; sets without a possible partner leave. The rest are intersected exactly, and only a spanning
forest of the links found goes on, never all pairs. Large hubs are compared in blocks by separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.llm.batches import flat, lists, mix, pieces, signed, texts_of, words
from shopstar.operators.components import connected_components
from shopstar.session import Scratch, ship_package

BUCKETS = 1 << 18
BLOCK = 1000
#: Similar sets must share one more of their first elements for every so many elements.
SHARE = 50
COLUMNS = 4096


def shingles(batch: pa.RecordBatch, width: int, often: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Hash and row of every run of ``width`` words; a shorter text is one run of all its words.

    With ``often``, a third array says how frequent each shingle must be taken for, from its words' own
    frequency or, above all of those, from its own.
    """
    data, offsets = flat(batch.column("text"))
    hashes, _, before = words(data, offsets)
    counts = np.diff(before)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64))
    runs = np.maximum(0, counts - width + 1)
    rows = np.repeat(np.arange(batch.num_rows), runs)
    starts = np.arange(len(rows)) + np.repeat(before[:-1] - (np.cumsum(runs) - runs), runs)
    total = np.zeros(len(rows), np.uint64)
    for i in range(width):
        total += hashes[starts + i] * factors[i]
    short = np.flatnonzero((counts > 0) & (counts < width))
    brief = np.zeros(len(short), np.uint64)
    for i in range(width - 1):
        has = counts[short] > i
        brief[has] += hashes[before[short[has]] + i] * factors[i]
    brief += counts[short].astype(np.uint64)
    found, rows = np.concatenate([mix(total), mix(brief)]), np.concatenate([rows, short])
    if often is None:
        return found, rows
    of_words = often[0][hashes & np.uint64(BUCKETS - 1)]
    level = often[1][found & np.uint64(BUCKETS - 1)] * np.int16(64 * width)
    for i in range(width):
        level[: len(starts)] += of_words[starts + i]
    return found, rows, level


def shingle_sets(batch: pa.RecordBatch, width: int, often: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row in a common order, rare ones first, and how many each row has."""
    hashes, rows, *level = shingles(batch, width, often)
    order = np.lexsort((hashes, *level, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.bincount(rows[new], minlength=batch.num_rows)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return running[ends] - running[ends - counts]


def set_ids(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One hash per set, whatever the order of its elements."""
    return signed(mix(_sums(values, counts) ^ mix(_sums(mix(values), counts))))


def frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Levels of frequency over all documents for the hash buckets of words and of shingles.

    Level 0 is for buckets that don't stand out; each further one means twice as many. Levels only order
    elements, so counting by bucket changes no result. At most 2 * BUCKETS rows come back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in pieces(batches):
            for i, hashes in enumerate((words(*flat(batch.column("text")))[0], shingles(batch, width)[0])):
                total[i] += np.bincount(hashes & np.uint64(BUCKETS - 1), minlength=BUCKETS)
        kind, bucket = np.nonzero(total > 4 * total.mean(1, keepdims=True) + 8)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(bucket), pa.array(total[kind, bucket])],
                                         names=["kind", "bucket", "n"])

    found = (docs.select("text").mapInArrow(run, "kind long, bucket long, n long")
             .groupBy("kind", "bucket").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros((2, BUCKETS), np.int16)
    table[found["kind"].to_numpy(), found["bucket"].to_numpy()] = np.log2(found["n"].to_numpy().astype(float))
    return table


def parity_sketches(values: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """For each set, one bit per hash value modulo the sketch's size, flipped by every element.

    Sizes are powers of two of at least twice the elements. Bits that differ between two sketches are at
    most as many as elements that only one of the sets has.
    """
    out, end = [], np.cumsum(counts)
    for start, stop in zip(end - counts, end, strict=True):
        bits = 1 << max(6, int(2 * (stop - start) - 1).bit_length())
        odd = np.bincount((values[start:stop] & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        out.append(np.packbits(odd.astype(np.uint8), bitorder="little").tobytes())
    return out


def promising(sketches: list[bytes], counts: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar to another one here, going by sizes and sketches."""
    width = np.array([len(x) for x in sketches])
    found = np.zeros(len(sketches), bool)
    for size in np.unique(width):  # similar sets have sketches of one size, or one twice as large
        near = np.flatnonzero((width == size) | (width == 2 * size))
        rows = [np.frombuffer(sketches[i], np.uint8) for i in near]
        bits = np.unpackbits(np.array([x if len(x) == size else x[:size] ^ x[size:] for x in rows]), axis=1).astype(np.float32)
        ones, n = bits.sum(1), counts[near]
        differ = ones[:, None] + ones[None, :] - 2 * (bits @ bits.T)
        able = differ * (100 + percent) <= (n[:, None] + n[None, :]) * (100 - percent)
        able &= 100 * np.minimum(n[:, None], n[None, :]) >= percent * np.maximum(n[:, None], n[None, :])
        np.fill_diagonal(able, False)
        found[near[able.any(1)]] = True
    return found


def deal(members: DataFrame) -> DataFrame:
    """Add i and j, the blocks of a hub that a task compares; a row of a large hub goes to every pair with its block."""
    large = members.groupBy("hub").count().where(F.col("count") > BLOCK).select(
        "hub", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    return (members.join(large, "hub", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("own", "other", "blocks"))


def least_shared(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of their first elements two similar sets share at least, if the smaller one has ``n`` elements."""
    return np.minimum(1 + n // SHARE, (percent * n + 99) // 100)


def of_similar_size(dealt: DataFrame, percent: int) -> DataFrame:
    """The rows of ``dealt`` whose n_shingles allows them to be similar to another set that the same task compares."""
    by_size = Window.partitionBy("hub", "i", "j").orderBy("n_shingles")
    n = F.col("n_shingles")
    return (dealt.withColumns({"less": F.lag(n).over(by_size), "more": F.lead(n).over(by_size)})
            .where((100 * F.col("less") >= percent * n) | (100 * n >= percent * F.col("more"))).drop("less", "more"))


def needed_hubs(stars: DataFrame) -> DataFrame:
    """``stars`` without the hubs whose sets all meet at one smaller hub, too."""
    least = stars.groupBy("set_id").agg(F.min("hub").alias("least"))
    needed = (stars.join(least, "set_id").groupBy("hub").agg(F.min("least").alias("a"), F.max("least").alias("b"))
              .where("a < b OR a = hub").select("hub"))
    return stars.join(needed, "hub", "left_semi")


def forest(ids: np.ndarray, values: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (root, member) that connect the same sets as all pairs of at least ``percent`` similarity do."""
    n = len(ids)
    tokens, column = np.unique(values, return_inverse=True)
    rows = np.repeat(np.arange(n), counts)
    shared = np.bincount(column, minlength=len(tokens)) > 1
    place = np.cumsum(shared) - 1
    rows, column = rows[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    both = np.zeros((n, n), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((n, min(COLUMNS, int(shared.sum()) - start)), np.float32)
        block[rows[a:b], column[a:b] - start] = 1
        both += block @ block.T
    linked = 100 * both.astype(np.int64) >= percent * (counts[:, None] + counts[None, :] - both.astype(np.int64))
    np.fill_diagonal(linked, True)
    root = np.arange(n)
    while True:
        new = np.where(linked, root[None, :], n).min(1)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(n))
    return ids[root[moved]], ids[moved]


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, text_key, n_shingles, component_id and root for every row of ``docs``.

    Words are runs of characters other than ASCII white space, A-Z in lower case. A document is the set
    of its distinct shingles of ``width`` words, or of all its words as one if it has fewer. Documents
    link when 100 * intersection >= percent * union; component_id is the smallest doc_id that links
    lead to. Null, empty and blank texts have no shingles and are their own component. Rows of equal
    doc_id are told apart by text_key, a hash of their text. Components whose IDs are missing or shared
    with others are told apart by root, which all documents with shingles have.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    often = spark.sparkContext.broadcast(frequencies(docs, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values, counts = shingle_sets(batch, width, often.value)
            size = np.where(counts > 0, counts - (percent * counts + 99) // 100 + least_shared(counts, percent), 0)
            place = np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = signed(values[place < np.repeat(size, counts)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(counts), pa.array(set_ids(values, counts)),
                 lists(first, size), pa.array(parity_sketches(values, counts), pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "set_id", "prefix", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scratch = Scratch(spark)
    signed_docs = scratch.keep(docs.mapInArrow(
        sign, f"doc_id {kind}, text_key long, n_shingles long, set_id long, prefix array<long>, sketch binary"), "shingles")
    index = signed_docs.select("set_id", F.explode("prefix").alias("token")).repartition("token")  # for both uses
    hubs = index.groupBy("token").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub < last")
    stars = scratch.keep(index.join(hubs.drop("last"), "token").groupBy("set_id", "hub").agg(F.count("*").alias("shared")), "stars")

    def sift(table: pa.Table) -> pa.Table:
        able = promising(table["sketch"].to_pylist(), table["n_shingles"].to_numpy(), percent)
        return table.select(["hub", "set_id"]).filter(pa.array(able))

    # Sketches and texts are large. So only sets that share enough with others and meet one of like size send theirs.
    smallest = F.expr(f"(n_shingles * {percent} + 99) div 100")  # the smallest set that may be similar
    enough = F.least(1 + F.floor(smallest / SHARE), F.floor((percent * smallest + 99) / 100))
    sizes = (signed_docs.groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"))
             .join(stars.groupBy("set_id").agg(F.sum("shared").alias("shared")), "set_id")
             .where(F.col("shared") >= enough).drop("shared"))
    dealt = scratch.keep(of_similar_size(deal(stars.drop("shared")).join(sizes, "set_id"), percent), "sized-stars")
    sketches = signed_docs.select("set_id", "sketch").join(dealt.select("set_id").distinct(), "set_id", "left_semi").groupBy(
        "set_id").agg(F.first("sketch").alias("sketch"))
    stars = scratch.keep(dealt.join(sketches, "set_id").groupBy("hub", "i", "j").applyInArrow(sift, "hub long, set_id long")
                         .distinct(), "possible-stars")

    # One document stands for each set; its text, which is smaller than its shingles, goes to every hub of the set.
    known = scratch.keep(
        deal(needed_hubs(stars)).groupBy("set_id").agg(F.collect_list(F.struct("hub", "i", "j")).alias("tasks"))
        .join(signed_docs.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("d")), "set_id")
        .select("set_id", "tasks", "d.*"), "known")
    dealt = texts_of(docs, known).select("set_id", "text", F.inline("tasks"))

    def compare(table: pa.Table) -> pa.Table:
        values, counts = zip(*(shingle_sets(batch, width) for batch in pieces(table.select(["text"]).to_batches())), strict=True)
        root, member = forest(table["set_id"].to_numpy(), np.concatenate(values), np.concatenate(counts), percent)
        return pa.table({"a": root, "b": member})

    links = dealt.groupBy("hub", "i", "j").applyInArrow(compare, "a long, b long")
    roots = connected_components(links)
    grouped = signed_docs.drop("prefix", "sketch").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    least = grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(least, "root", "left")
            .select("doc_id", "text_key", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "root"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the row of smallest doc_id stays.

    Rows that repeat a kept document's ID and text are dropped with the other copies. Documents without
    words are no copies of each other and stay.
    """
    found = near_duplicates(docs, width, percent)
    kept = (found.where("n_shingles > 0").groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("k"))
            .select(F.col("k.doc_id").alias("_id"), F.col("k.text_key").alias("_key"))
            .unionByName(found.where("n_shingles = 0").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
                         .distinct()))
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    return (keyed.join(kept, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")))
            .dropDuplicates(["id", "key"]).select("row.*"))
