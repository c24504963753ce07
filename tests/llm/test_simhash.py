"""SimHash fingerprints and their groups against plain Python, on texts made up for these tests."""

import random
import re

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopstar.llm import simhash


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values, distance=4):
    """The smallest position that links between ``values`` lead to, for each of them."""
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j in range(i):
                if (a ^ values[j]).bit_count() <= distance:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(2)
    words = [f"Word{i}" for i in range(60)]
    base = [rng.choices(words, k=300) for _ in range(12)]
    texts = [" ".join("changed" if rng.random() < 0.004 * (i % 4) else w for w in rng.choice(base)) for i in range(120)]
    texts += [None, "", " \n", "two words", "TWO\twords", "É one É two three", texts[0]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, "nobody's own text")]
    got = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    prints = [fingerprint(t) for _, t in rows]
    want = [(i, f"{p:016x}", rows[r][0]) for (i, _), p, r in zip(rows, prints, components(prints), strict=True)]
    assert sorted((tuple(r) for r in got), key=repr) == sorted(want, key=repr)
    assert 20 < len({r.component_id for r in got}) < 110


def test_groups_of_any_size_link_the_same_fingerprints(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (300, 5), dtype=np.uint64))
    values = sorted({int(np.bitwise_xor.reduce(f[: i % 6], initial=centres[i % 5])) for i, f in enumerate(flips)})
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    want = components(values)
    for group in (1000, 3):
        links = simhash.close_fingerprints(spark.createDataFrame(signed, "fingerprint long"), group=group).distinct().collect()
        place = {v[0]: i for i, v in enumerate(signed)}
        root = list(range(len(values)))
        for _ in range(30):
            for a, b in links:
                a, b = place[a], place[b]
                root[a] = root[b] = min(root[a], root[b])
        assert root == want


def test_hashes_are_those_of_the_engine(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("one two three four")).alias("h")).first()
    docs = spark.createDataFrame([(1, "One two\nthree four")], "doc_id long, text string")
    assert simhash.add_fingerprints(docs).first().fingerprint == row.h


def test_more_fingerprints_get_longer_keys():
    assert [simhash.block_count(n, 4) for n in (1, 50_000, 250_000, 15_000_000)] == [5, 6, 6, 7]


def test_no_rows_have_no_copies(spark):
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
