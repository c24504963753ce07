"""Duplicate lines across documents, found by deletion neighbourhoods, the earliest one kept.

Lines are lists of words in lower case, and two are duplicates when at most one word is replaced, added
or left out. A line's neighbourhood is itself and every variant with one word deleted; near lines share
a variant. One edit can't touch both ends of a line, so lines are first matched by equal hashes of
either end, and only those that meet another line there emit their variants. Each variant's key holds
the shared end, the remaining words and which position was deleted; equal keys therefore prove an edit
distance of at most one, up to hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.batches import flat, lists, mix, pieces, signed, texts_of, words
from shopstar.session import Scratch, ship_package, staged

#: Shorter lines are duplicates only when all their words agree: with one word changed they'd say something else.
FUZZY_WORDS = 8
BUCKETS = 1 << 20
#: Lines that share an end are compared in one task up to so many other words.
KEY_WORDS = 500_000
#: What tells a line's place in the corpus, in the order that makes one line earlier than another.
PLACE = ["doc_id", "text_key", "line"]


def _fold(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Order-sensitive hashes of runs of word hashes."""
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    terms = mix(hashes[np.repeat(starts, counts) + place] + (place + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return mix(running[ends] - running[ends - counts] + counts.astype(np.uint64))


def line_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Row, line number, words and hash of every line with words; then word hashes and each line's first word."""
    data, offsets = flat(batch.column("text"))
    breaks = np.flatnonzero(data == 10) + 1
    edges = np.unique(np.concatenate([breaks, offsets]))
    hashes, _, before = words(data, edges)
    counts = np.diff(before)
    row = np.searchsorted(offsets, edges[:-1], "right") - 1
    number = np.searchsorted(breaks, edges[:-1], "right") - np.searchsorted(breaks, offsets[row], "right")
    full = np.flatnonzero(counts > 0)
    return row[full], number[full], counts[full], _fold(hashes, before[full], counts[full]), hashes, before[full]


def line_ends(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(line, hash of one end, the other words' hashes, their number) for lines of FUZZY_WORDS or more.

    An end has the largest power of two of words up to half the line. A line whose length is a power of two
    also gives ends of half that size, which lines one word shorter have.
    """
    line = np.flatnonzero(counts >= FUZZY_WORDS)
    size = (1 << (np.floor(np.log2(np.maximum(1, counts[line]))).astype(np.int64) - 1))
    exact = counts[line] == 2 * size
    line, size = np.concatenate([line, line[exact]]), np.concatenate([size, size[exact] // 2])
    first, last = starts[line], starts[line] + counts[line] - size
    key = np.concatenate([_fold(hashes, first, size), ~_fold(hashes, last, size)])
    rest, begin = np.tile(counts[line] - size, 2), np.concatenate([first + size, first])
    place = np.arange(rest.sum()) - np.repeat(np.cumsum(rest) - rest, rest)
    return np.tile(line, 2), key, hashes[np.repeat(begin, rest) + place], rest


def variants(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Variant, role and row: role 0 for a word replaced at one position, 1 for a whole line, 2 for one word less.

    Rows ascend within each role.
    """
    column = batch.column("rest")
    counts = np.diff(column.offsets.to_numpy()).astype(np.int64)
    parts = column.flatten().to_numpy().view(np.uint64)
    key = batch.column("key").to_numpy().view(np.uint64)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(parts)) - np.repeat(np.cumsum(counts) - counts, counts)

    def value(shift: int) -> np.ndarray:
        return mix(mix(parts + np.uint64(1)) ^ (place + shift).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    here, moved = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(value(s), dtype=np.uint64)]) for s in (1, 0))
    begin, end, i = (np.cumsum(counts) - counts)[row], np.cumsum(counts)[row], np.arange(len(parts))
    less = (here[i] - here[begin]) + (moved[end] - moved[i + 1]) + key[row]
    all_words = here[np.cumsum(counts)] - here[np.cumsum(counts) - counts] + key
    return (np.concatenate([mix(mix(less) + place.astype(np.uint64) + np.uint64(1)), mix(all_words), mix(less)]),
            np.repeat([0, 1, 2], [len(parts), len(counts), len(parts)]), np.concatenate([row, np.arange(len(counts)), row]))


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(variant, role, line_hash, place of the line) for every variant."""
    for whole in batches:
        for at in range(0, whole.num_rows, 5000):
            batch = whole.slice(at, 5000)
            variant, role, row = variants(batch)
            line = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(variant)), pa.array(role.astype(np.int32)),
                 *(batch.column(c).take(line) for c in ("line_hash", *PLACE))], names=["variant", "role", "line_hash", *PLACE])


def whole_keys(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Batches that come by key, cut anew so that no key is split and only a single key has more than ``size`` words."""
    left: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        joined = pa.concat_batches([*left, batch])
        key = joined.column("key").to_numpy()
        begins = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1])  # the last key may go on in the next batch
        words_before = joined.column("rest").offsets.to_numpy().astype(np.int64)[begins]
        at = 0
        while at < len(begins) - 1:
            stop = max(at + 1, int(np.searchsorted(words_before, words_before[at] + size, "right")) - 1)
            yield joined.slice(begins[at], begins[stop] - begins[at])
            at = stop
        left = [joined.slice(begins[-1])]
    yield from left


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of lines near an earlier one; rows come by key, then place, and a key's rows all come here."""
    for batch in whole_keys(batches, KEY_WORDS):
        variant, role, row = variants(batch)
        values, group = np.unique(variant, return_inverse=True)
        first = np.full((3, len(values)), batch.num_rows)
        for r in range(3):
            own = np.flatnonzero(role == r)[::-1]
            first[r, group[own]] = row[own]  # of equal places the last one written stays, which is the smallest row
        later = np.unique(row[first[np.array([0, 2, 1])[role], group] < row])
        yield pa.RecordBatch.from_arrays([batch.column("line_hash").take(pa.array(later))], names=["line_hash"])


def near_lines(near: DataFrame, scratch: Scratch) -> DataFrame:
    """(line_hash): the lines that have an earlier one within one word, among lines that share a key.

    ``near`` has key, rest, line_hash and the line's place. Variants are many times the lines, so they are made and
    compared where the lines of a key lie. Only keys with more than KEY_WORDS words have theirs shuffled, to spread them
    over tasks.
    """
    large = scratch.keep(near.groupBy("key").agg(F.sum(F.size("rest")).alias("n")).where(F.col("n") > KEY_WORDS).select("key"),
                         "large-keys")
    some = not large.isEmpty()
    usual = near.join(F.broadcast(large), "key", "left_anti") if some else near
    found = (usual.repartition("key").dropDuplicates(["key", *PLACE]).sortWithinPartitions("key", *PLACE)
             .mapInArrow(_later, "line_hash long"))
    if some:
        at = ", ".join(f"{c} {near.schema[c].dataType.simpleString()}" for c in PLACE)
        spread = (near.join(F.broadcast(large), "key", "left_semi")
                  .mapInArrow(_spread, f"variant long, role int, line_hash long, {at}")
                  .select("variant", "role", "line_hash", F.struct(*PLACE).alias("first")))
        of = lambda role: F.min(F.when(F.col("role") == role, F.col("first")))
        earliest = (spread.groupBy("variant")
                    .agg(of(0).alias("replaced"), of(1).alias("whole"), of(2).alias("less"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1 AND (replaced IS NOT NULL OR (whole IS NOT NULL AND less IS NOT NULL))").drop("n"))
        partner = (F.when(F.col("role") == 0, F.col("replaced")).when(F.col("role") == 1, F.col("less"))
                   .otherwise(F.col("whole")))
        found = found.unionByName(spread.join(earliest, "variant").where(partner < F.col("first")).select("line_hash"))
    return found.distinct()


def duplicate_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, lines): the lines of each document, numbered from 0, that repeat an earlier one.

    ``docs`` has doc_id, text_key and text. Earlier means a smaller doc_id, then text_key, then line.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            row, number, counts, line_hash, hashes, starts = line_hashes(batch)
            line, key, _, _ = line_ends(hashes, starts, counts)
            order = np.argsort(line, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), batch.column("text_key").take(pa.array(row)), pa.array(number),
                 pa.array(signed(line_hash)), lists(signed(key[order]), np.bincount(line, minlength=len(row)))],
                names=["doc_id", "text_key", "line", "line_hash", "ends"])

    scratch = Scratch(docs.sparkSession)
    lines = scratch.keep(docs.mapInArrow(
        read, f"doc_id {kind}, text_key long, line long, line_hash long, ends array<long>"), "lines")
    place = F.struct(*PLACE)
    first = scratch.keep(lines.groupBy("line_hash").agg(F.min(place).alias("first"), F.first("ends").alias("ends")), "first")
    ends = first.select("first.*", F.explode("ends").alias("key")).repartition("key")  # for both uses
    met = ends.groupBy("key").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b").select("key")
    wanted = scratch.keep(ends.join(met, "key").groupBy("doc_id", "text_key")
                          .agg(F.collect_set("line").alias("wanted"), F.collect_set("key").alias("keys")), "wanted")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            row, number, counts, line_hash, hashes, starts = line_hashes(batch)
            column = batch.column("wanted")
            asked = np.repeat(np.arange(batch.num_rows), np.diff(column.offsets.to_numpy())) << 40 | column.flatten().to_numpy()
            chosen = np.flatnonzero(np.isin(row << 40 | number, asked))
            line, key, rest, sizes = line_ends(hashes, starts[chosen], counts[chosen])
            shared = np.isin(signed(key), batch.column("keys").flatten().to_numpy())
            rest, line, key, sizes = rest[np.repeat(shared, sizes)], chosen[line[shared]], key[shared], sizes[shared]
            of_row = pa.array(row[line])
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(key)), lists(signed(rest), sizes), pa.array(signed(line_hash[line])),
                 batch.column("doc_id").take(of_row), batch.column("text_key").take(of_row), pa.array(number[line])],
                names=["key", "rest", "line_hash", *PLACE])

    near = scratch.keep(texts_of(docs, wanted).mapInArrow(
        spell, f"key long, rest array<long>, line_hash long, doc_id {kind}, text_key long, line long"), "near")
    near_copies = scratch.keep(near_lines(near, scratch), "near-copies")
    judged = first.select("line_hash", "first").join(near_copies.withColumn("near", F.lit(True)), "line_hash", "left")
    repeats = lines.drop("ends").join(judged, "line_hash").where(F.col("near") | (place > F.col("first")))
    found = staged(repeats.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines")), "repeated-lines")
    scratch.clear()
    return found


def drop_duplicate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that repeat an earlier line of any document; adds ``n_lines`` and ``n_dropped``.

    Two lines repeat each other if they have the same words, or, from FUZZY_WORDS words on, if at most one word is
    replaced, added or left out. A line goes also where the earlier line itself goes, so of a chain of such lines the
    first stays. Lines end at line feeds. Lines without words stay. A null text stays null; a text all of whose lines
    go becomes empty. A row that repeats another's ID and text counts as the same document and is given
    the same result. Columns named n_lines or n_dropped are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_lines", "n_dropped")
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    dropped = duplicate_lines(keyed.select("row.doc_id", "text_key", "row.text")).withColumnsRenamed(
        {"doc_id": "id", "text_key": "key", "lines": "dropped"})
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("dropped", i.cast("long")))
    # Only texts that may lose lines are shuffled; the others are told by hash buckets, at most BUCKETS numbers.
    bucket = lambda key: F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")
    touched = F.broadcast(dropped.select(bucket("key")).distinct())
    keyed = keyed.withColumn("bucket", bucket("text_key"))
    losing = keyed.join(touched, "bucket", "left_semi")
    whole = keyed.join(touched, "bucket", "left_anti")
    return (losing.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
            .unionByName(whole, allowMissingColumns=True)
            .select(*(F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text")
                      if c == "text" else F.col("row")[c].alias(c) for c in docs.columns),
                    F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))
