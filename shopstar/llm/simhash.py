"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are cut into blocks. Two of them that differ in at most ``distance`` bits are equal in all
blocks but ``distance``, so they meet under a key made of the other blocks. There are enough blocks for keys to
have more values than there are fingerprints, which keeps groups small at every size of the input. Each
distinct fingerprint takes part once, however many documents have it. Within a group all members are compared,
and only links that connect the close ones go on. A group too large for that meets again by variants: two
fingerprints at distance four or less have one in the middle, at most two bits from both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopstar.llm.batches import extended, flat, pieces
from shopstar.llm.skew import join_by_key
from shopstar.llm.wordspans import join_words, word_spans
from shopstar.operators.components import connected_components
from shopstar.session import Scratch, ship_package

GROUP = 1000
BITS = 64


def fingerprints(data: np.ndarray, offsets: np.ndarray, width: int, seed: int) -> np.ndarray:
    """The SimHash of each row: a bit is set if it is in over half of the hashes of the row's shingles."""
    starts, ends, before = word_spans(data, offsets)
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    joined, _ = join_words(lower, starts, ends, before)
    counts = np.diff(before)
    rows = np.repeat(np.arange(len(counts)), counts)
    last = np.zeros(len(starts), np.int64)
    last[before[1:][counts > 0] - 1] = 1
    stops = np.cumsum(ends - starts + 1 - last)  # of each word and the space after it
    begins = np.concatenate([[0], stops[:-1]])
    shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    first = np.arange(len(starts)) - before[rows] < shingles[rows]
    first = np.flatnonzero(first)
    final = np.minimum(first + width, before[rows[first] + 1]) - 1
    text = joined.tobytes()
    hashes = np.fromiter((xxh64_intdigest(text[a:b], seed) for a, b in
                          zip(begins[first].tolist(), (stops[final] - 1 + last[final]).tolist(), strict=True)), np.uint64, len(first))
    result = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(shingles)
    if len(filled):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[filled], axis=0, dtype=np.int64)
        majority = np.packbits(2 * ones > shingles[filled, None], axis=1, bitorder="little")
        result[filled] = majority.view(np.uint64).ravel()
    return result


def add_fingerprints(docs: DataFrame, width: int = 4, seed: int = 42, text: str = "text") -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash as a long, to every row of ``docs``.

    Shingles are ``width`` consecutive words, A-Z in lower case, joined by spaces, repeats included; a shorter text
    is one shingle. Words are runs of characters other than ASCII white space. A null, empty or blank text has
    fingerprint zero. A column named fingerprint is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, size=500_000):
            found = fingerprints(*flat(batch.column(text)), width, seed).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(run, extended(docs, "fingerprint long"))


def block_keys(fingerprint: Column, distance: int, blocks: int) -> Column:
    """An array with the fingerprint's bits in every choice of all blocks but ``distance``, and the choice's mask."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(blocks), blocks - distance)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    return F.transform(F.array(*[F.lit(m).cast("long") for m in signed]),
                       lambda m: F.struct(m.alias("mask"), fingerprint.bitwiseAND(m).alias("bits")))


def block_count(fingerprints: int, distance: int) -> int:
    """The fewest blocks whose keys have four times as many values as there are ``fingerprints``."""
    blocks = distance + 1
    while BITS * (blocks - distance) // blocks < min(fingerprints.bit_length() + 2, BITS // 2):
        blocks += 1
    return blocks


def close_links(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (root, member) that connect the same fingerprints as all close pairs within the groups do.

    ``group`` numbers the group of each fingerprint and ascends.
    """
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at, step = np.arange(len(group)), 1
    while True:
        at = at[at + step < len(group)]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        close = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        left.append(close)
        right.append(close + step)
        step += 1
    a, b = np.concatenate(left), np.concatenate(right)
    root = np.arange(len(group))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(group)))
    return prints[root[moved]], prints[moved]


def variants(fingerprint: Column, mask: Column, bits: int) -> Column:
    """The fingerprint, and every other one that differs from it in up to ``bits`` bits outside ``mask``."""
    free = F.filter(F.array(*[F.lit(1 << i if i < BITS - 1 else -(1 << i)).cast("long") for i in range(BITS)]),
                    lambda b: mask.bitwiseAND(b) == 0)
    found = F.array(F.lit(0).cast("long"))
    for _ in range(bits):
        found = F.array_distinct(F.flatten(F.transform(found, lambda v: F.concat(
            F.array(v), F.transform(free, lambda b: v.bitwiseOR(b))))))
    return F.transform(found, lambda v: fingerprint.bitwiseXOR(v))


def close_fingerprints(prints: DataFrame, distance: int = 4, group: int = GROUP) -> DataFrame:
    """(a, b): links between fingerprints at ``distance`` or fewer bits, enough to connect all that such pairs connect.

    ``prints`` has one column ``fingerprint`` without repeats. ``distance`` is even. Groups of more than ``group`` members
    are linked through variants.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("members")
            sizes = np.diff(column.offsets.to_numpy())
            prints = column.flatten().to_numpy().view(np.uint64)
            found = close_links(np.repeat(np.arange(len(sizes)), sizes), prints, distance)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], names=["a", "b"])

    keys = prints.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), distance, block_count(prints.count(), distance))).alias("key"))
    scratch = Scratch(prints.sparkSession)
    sizes = scratch.keep(keys.groupBy("key").count().where("count > 1"), "shared-keys")
    small = (keys.join(sizes.where(F.col("count") <= group), "key").groupBy("key")
             .agg(F.collect_list("fingerprint").alias("members")).select("members").mapInArrow(compare, "a long, b long"))
    crowded = keys.join(sizes.where(F.col("count") > group), "key").select(
        "fingerprint", F.explode(variants(F.col("fingerprint"), F.col("key.mask"), distance // 2)).alias("middle"))
    stars = crowded.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a < b").select("middle", "a")
    return small.unionByName(crowded.join(stars, "middle").where("fingerprint != a").select("a", F.col("fingerprint").alias("b")))


def near_copies(docs: DataFrame, distance: int = 4, width: int = 4, seed: int = 42) -> DataFrame:
    """doc_id, fingerprint and component_id for every row of ``docs``.

    ``fingerprint`` is the SimHash as 16 hex digits. Documents link if their fingerprints differ in at most ``distance``
    bits; texts without words link like any other. ``component_id`` is the smallest doc_id that links lead to, null
    only if all IDs there are null. Repeated rows are kept, and no rows give no rows.
    """
    scratch = Scratch(docs.sparkSession)
    signed = scratch.keep(add_fingerprints(docs.select("doc_id", "text"), width, seed).drop("text"), "fingerprints")
    prints = scratch.keep(signed.groupBy("fingerprint").agg(F.count("*").alias("rows"), F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(prints.select("fingerprint"), distance))
    prints = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    least = prints.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("prints"))
    classes = scratch.keep(join_by_key(prints, least, "root", "prints").select("fingerprint", "rows", "component_id"), "classes")
    return join_by_key(signed, classes, "fingerprint", "rows").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
