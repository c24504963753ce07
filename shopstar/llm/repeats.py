"""Removal of byte strings that occur more than once, by depth-limited radix passes over suffixes.

A suffix matters only through its first LENGTH bytes, its window. Passes sort windows into ever
finer groups, most significant digit first, and drop whatever is alone:

1. by the window's lowest-hashed string of GRAM bytes. Neighbouring windows mostly share it, so a whole
   run of them moves as one row, and equal windows always meet;
2. by all bytes that the run's windows cover. Runs equal here are repeated whole;
3. for runs that differ from another in their group: STEP windows at a time, by the bytes they share and
   then by the few bytes on either side;
4. window by window, where only those sides differ.

Groups left after the last pass are exactly the repeated windows. Digits are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.batches import flat, pieces, prefix_hashes, signed, span_hashes, texts_of
from shopstar.session import Scratch, ship_package

LENGTH = 200
GRAM = 40
STEP = 16
CORE = LENGTH - STEP + 1


def lowest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the lowest value, leftmost if tied, in every run of ``width`` values."""
    n = len(values)
    bits = np.uint64(max(1, n).bit_length())
    blocks = -(-n // width)
    keys = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    keys[:n] = values >> bits << bits | np.arange(n, dtype=np.uint64)
    table = keys.reshape(blocks, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[: n - width + 1], ahead[width - 1 : n]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of windows with one lowest gram: row, first window's start, windows, the gram's place in the first
    window, gram hash, and hash of all bytes."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (*[np.int64] * 4, np.uint64, np.uint64))
    running = prefix_hashes(data)
    grams = span_hashes(running, np.arange(len(data) - gram + 1), np.arange(gram, len(data) + 1))
    lowest = lowest_in_window(grams, length - gram + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(lowest)]
    inside = np.arange(len(lowest)) + length <= offsets[row + 1]
    change = np.ones(len(lowest) + 1, bool)
    change[1:-1] = (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(change)
    first, after = edges[:-1][inside[edges[:-1]]], edges[1:][inside[edges[:-1]]]
    return (row[first], first - offsets[row[first]], after - first, lowest[first] - first, grams[lowest[first]],
            span_hashes(running, first, after - 1 + length))


def split_runs(starts: np.ndarray, windows: np.ndarray, leads: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut runs where the gram's place in the window is a multiple of STEP, so equal windows stay in like parts.

    Returns for each part: its run, first window's start, core's start (CORE bytes that all STEP windows of
    a full part share), and the bytes before the core that the first and the last window hold.
    """
    low, high = (leads - windows + 1) // STEP, leads // STEP
    count = high - low + 1
    run = np.repeat(np.arange(len(starts)), count)
    base = (high[run] - (np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count))) * STEP
    most = np.minimum(leads[run], base + STEP - 1)
    least = np.maximum((leads - windows + 1)[run], base)
    gram = (starts + leads)[run]
    return run, gram - most, gram - base, most - base, least - base


def find_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, windows): runs of windows that also occur elsewhere, in any or the same text."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            row, start, windows, lead, gram, span = window_runs(*flat(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), batch.column("text_key").take(pa.array(row)),
                 pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int16)), pa.array(lead.astype(np.int16)),
                 pa.array(signed(gram)), pa.array(signed(span))],
                names=["doc_id", "text_key", "start", "windows", "lead", "gram", "span"])

    place = ["doc_id", "text_key", "start", "windows"]
    scratch, result = Scratch(docs.sparkSession), Scratch(docs.sparkSession)
    found = scratch.keep(docs.mapInArrow(runs, f"doc_id {kind}, text_key long, start int, windows short, lead short, "
                                         "gram long, span long"), "window-runs")
    shared = found.groupBy("gram").count().where("count > 1").select("gram")
    found = scratch.keep(found.join(shared, "gram", "left_semi"), "shared-runs")
    spans = scratch.keep(found.groupBy("gram", "span").agg(F.count("*").alias("n"), F.min(F.struct(*place, "lead")).alias("one")),
                   "spans")
    whole = result.keep(found.join(spans.where("n > 1").select("gram", "span"), ["gram", "span"], "left_semi").select(*place),
                        "repeated-runs")

    # One run stands for each group of equal ones where others share its gram but not all its bytes.
    mixed = spans.groupBy("gram").count().where("count > 1").select("gram")
    parts = (spans.join(mixed, "gram", "left_semi").select("one.*", (F.col("n") == 1).alias("alone"))
             .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "windows", "lead", "alone")).alias("runs")))  # a text has no more runs than bytes
    texts = texts_of(docs, scratch.keep(parts, "parts"))

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, offsets = flat(batch.column("text"))
            inner = batch.column("runs").flatten()
            start, windows, lead = (inner.field(i).to_numpy().astype(np.int64) for i in range(3))
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("runs").offsets.to_numpy()))
            run, first, core, before, least = split_runs(start + offsets[row], windows, lead)
            cores = span_hashes(prefix_hashes(data), core, core + CORE)
            text = data.tobytes()
            left = [text[c - n : c] for c, n in zip(core.tolist(), before.tolist(), strict=True)]
            right = [text[c + CORE : c + LENGTH - n] for c, n in zip(core.tolist(), least.tolist(), strict=True)]
            take = pa.array(row[run])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(take), batch.column("text_key").take(take),
                 pa.array((first - offsets[row[run]]).astype(np.int32)), inner.field(3).take(pa.array(run)),
                 pa.array(signed(cores)), pa.array(left, pa.binary()), pa.array(right, pa.binary())],
                names=["doc_id", "text_key", "start", "alone", "core", "left", "right"])

    each = scratch.keep(texts.mapInArrow(steps, f"doc_id {kind}, text_key long, start int, alone boolean, core long, "
                                          "left binary, right binary"), "steps")
    sides = ["core", "left", "right"]
    equal = scratch.keep(each.groupBy(*sides).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "start")).alias("one"),
                                            F.bool_or("alone").alias("alone")), "equal-steps")
    # A part's windows: as many as the bytes of both sides leave room for.
    size = (F.octet_length("left") + F.octet_length("right") - STEP + 2).alias("windows")
    like = result.keep(each.where("alone").join(equal.where("n > 1").select(*sides), sides, "left_semi").select(
        "doc_id", "text_key", "start", size), "repeated-steps")
    unlike = equal.groupBy("core").count().where("count > 1").select("core")
    before = F.octet_length("left") - F.col("i")
    single = (equal.join(unlike, "core", "left_semi").withColumn("windows", size)
              .select("*", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("i"))
              .select("one.doc_id", "one.text_key", (F.col("one.start") + F.col("i")).alias("start"),
                      (F.col("alone") & (F.col("n") == 1)).alias("alone"),
                      F.xxhash64("core", before, F.substring("left", F.col("i") + 1, before),
                                 F.substring("right", F.lit(1), F.lit(STEP - 1) - before)).alias("hash")))
    again = single.groupBy("hash").count().where("count > 1").select("hash")
    rest = single.where("alone").join(again, "hash", "left_semi").select("doc_id", "text_key", "start", F.lit(1).alias("windows"))
    rest = result.keep(rest, "repeated-windows")
    scratch.clear()
    return whole.unionByName(like).unionByName(rest)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, ``removed`` (array of start and end) and ``kept`` (binary) for every row of ``docs``.

    Texts are UTF-8 bytes. A byte goes if a string of LENGTH bytes that covers it also starts anywhere
    else, in another text or the same one; overlaps count. Texts are judged as they came in, so every
    copy loses its repeated bytes, the first one too. Null texts count as empty.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = find_repeats(docs).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    runs = runs.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    joined = docs.join(runs, docs["doc_id"].eqNullSafe(runs["_id"]) & (docs["text_key"] == runs["_key"]), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in pieces(batches):
            data, offsets = flat(batch.column("text"))
            column = batch.column("runs").fill_null([])
            inner, per_row = column.flatten(), np.diff(column.offsets.to_numpy())
            begins = inner.field(0).to_numpy().astype(np.int64) + np.repeat(offsets[:-1], per_row)
            ends = begins + inner.field(1).to_numpy() - 1 + LENGTH
            depth = np.bincount(begins, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            kept, removed = [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                marks = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
                removed.append([{"start": s, "end": e} for s, e in marks.reshape(-1, 2).tolist()])
                kept.append(data[a:b][~gone[a:b]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, spans), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"])

    return joined.select("doc_id", "text", "runs").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes, removed spans and a digest of what is kept."""
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
