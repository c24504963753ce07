"""Periodic runs against a search over all starts and periods, on texts made up for these tests."""

import random

import pytest

from shopstar.llm import runs


def brute_force(words):
    """Every stretch that keeps its smallest period, has six words and four periods, and can't be extended."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                part = words[start:end]
                if not any(all(part[i] == part[i - p] for i in range(p, len(part))) for p in range(1, period)):
                    found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found)


def collapsed(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def loop(rng, letters):
    period = [rng.choice(letters) for _ in range(rng.randint(1, 9))]
    return (period * 9)[: rng.randint(1, 8 * len(period))]


def test_runs_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [sum((loop(rng, "ab" if i % 2 else "abcdefg") for _ in range(rng.randint(1, 6))), []) for i in range(400)]
    texts += [["x"] * n for n in range(8)] + [["a", "b", "a", "a"] * 40, ["x"] * 500, list("abcdefgh") * 30 + ["é"] * 9]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    for row in runs.collapse_runs(docs).collect():
        want = brute_force(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == want, texts[row.doc_id]
        assert row.collapsed == collapsed(texts[row.doc_id], want)


@pytest.mark.parametrize("text, want, left", [
    (None, [], ""), ("", [], ""), (" \n\t ", [], ""), ("  two \n words ", [], "two words"),
    ("a b a b\na b a b a b  a b end", [(0, 6, 1)], "a b end"),
])
def test_white_space_and_missing_texts(spark, text, want, left):
    rows = [(1, text, "x"), (1, text, "x")]
    got = runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert [([tuple(r) for r in g.runs], g.collapsed) for g in got] == [(want, left)] * 2


def test_long_uniform_text_takes_one_run(spark):
    docs = spark.createDataFrame([(1, "same " * 300_000)], "doc_id long, text string")
    row = runs.run_digests(docs).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, 300_000, 1, 300_000_000)


def test_no_rows_have_no_runs(spark):
    assert runs.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
