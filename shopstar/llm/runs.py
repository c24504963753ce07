"""Periodic runs: stretches of a text in which the same words come round again and again.

Words q places apart that are equal form a diagonal of lag q. Going through a text, each earlier occurrence of
a word extends the diagonal of its lag, and a diagonal that ends is a run if it is long enough. Frequent words
would keep very many diagonals alive, so a word is taken together with those after it: for lags from g/2 to g, an
occurrence is one of g words, g being a power of two. Within a run of smallest period q, the nearest earlier
occurrence of g >= q words is always q places back (two such periods in one stretch would have a smaller common
one). One lag per word and power of two therefore finds every run, and time grows with n log n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.batches import extended, flat, pieces
from shopstar.llm.wordspans import join_words, word_numbers, word_spans
from shopstar.session import ship_package

LEAST_WORDS = 6
LEAST_PERIODS = 4


def find_runs(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in ``words``, by start, then period.

    ``words`` are numbers that stand for words and ``rows`` the ascending text of each; runs stay within a text.
    A run can't be extended to either side, and has at least LEAST_WORDS words and LEAST_PERIODS periods.
    """
    found = [np.zeros((3, 0), np.int64)]
    place, size = np.arange(len(words)), 1
    gram = words + rows * (int(words.max(initial=0)) + 1)  # the words from a place on, and their text
    while len(place):
        order = np.argsort(gram, kind="stable")
        again = gram[order][1:] == gram[order][:-1]
        lag = np.zeros(len(place), np.int64)
        lag[order[1:][again]] = np.diff(place[order])[again]
        here = np.flatnonzero((2 * lag > size) & (lag <= size))
        at, lags = place[here], lag[here]
        first = np.ones(len(at), bool)
        first[1:] = (np.diff(at) != 1) | (np.diff(lags) != 0)
        begin, last = np.flatnonzero(first), np.flatnonzero(np.append(first[1:], True)[: len(at)])
        period = lags[begin]
        length = at[last] - at[begin] + size + period
        long_enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([at[begin] - period, length, period])[:, long_enough])

        # Twice as many words can only recur where both halves do.
        recurs = np.zeros(len(place), bool)
        recurs[order[1:][again]] = recurs[order[:-1][again]] = True
        place, gram = place[recurs], gram[recurs]
        half = np.searchsorted(place, place + size)
        both = half < len(place)
        both[both] = place[half[both]] == place[both] + size
        both[both] = rows[place[both]] == rows[place[both] + size]
        _, gram = np.unique(gram, return_inverse=True)
        place, gram = place[both], gram[both] * (int(gram.max(initial=0)) + 1) + gram[half[both]]
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row of ``docs``.

    Words are runs of characters other than ASCII white space, numbered from 0. ``runs`` lists start, length and
    smallest period of every stretch with at least six words and four periods that no neighbouring word
    continues. ``collapsed`` holds the words joined by single spaces, each run reduced to its first period. A null,
    empty or blank text has no runs and an empty ``collapsed``. Columns of those two names are replaced; repeated
    rows get repeated results. A text is never cut: one task holds it whole.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("runs", "collapsed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            data, offsets = flat(batch.column(text))
            starts, ends, before = word_spans(data, offsets)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(before))
            start, length, period = find_runs(word_numbers(data, starts, ends), rows)
            change = np.zeros(len(rows) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            joined, places = join_words(data, starts, ends, before, np.cumsum(change[:-1]) == 0)
            spans = pa.StructArray.from_arrays([pa.array(start - before[rows[start]]), pa.array(length), pa.array(period)],
                                               names=["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, before), pa.int32()), spans)
            collapsed = pa.Array.from_buffers(pa.large_string(), batch.num_rows, [None, pa.py_buffer(places), pa.py_buffer(joined)])
            yield pa.RecordBatch.from_arrays([*batch.columns, runs, collapsed.cast(pa.string())],
                                             names=[*batch.schema.names, "runs", "collapsed"])

    return docs.mapInArrow(run, extended(docs, "runs array<struct<start:long,length:long,period:long>>, collapsed string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts as longest, then the one of smaller period; without runs its columns are null.
    """
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return (collapse_runs(docs.select("doc_id", "text")).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("(1000 * longest.length) DIV -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
