"""The Merkle manifest against a tree built row by row in plain Python, on rows made up for these tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shopstar.llm import merkle

DOCS = "doc_id long, source string, lang string, n_chars long, text string, received_text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of ``nodes`` and, for each, its siblings before and after it on every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, groups = [], []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for i in range(len(run)):
                for leaf in members[start + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append(digest(*run))
            groups.append(sum(members[start : start + 3], []))
        nodes, members = above, groups
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r[:5])))
        parts.append((own, *tree([leaf_of(*r[:5]) for r in own])))
    root, upper = tree([p[1] for p in parts])
    result = []
    for (own, subroot, paths), rest in zip(parts, upper, strict=True):
        for row, path in zip(own, paths, strict=True):
            folded = leaf_of(*row[:4], row[5])
            for before, after in path + rest:
                folded = digest(before, folded, after)
            result.append((row[0], leaf_of(*row[:5]), subroot, root, digest(*(a + b for a, b in path + rest)), folded, folded == root))
    return sorted(result, key=repr)


def document(i, source, text="same\ntext", received=None):
    return (i, source, "en", 9, text, text if received is None else received)


@pytest.mark.parametrize("rows", [
    [document(1, "only")],
    [document(i, "a") for i in range(3)],
    [document(i, f"s{i:03}") for i in range(30)],
    [document(i, "hot", received="cut" if i % 2 else None) for i in range(900)] + [document(i, "é" if i % 3 else None) for i in range(-10, 0)]
    + [(None, "hot", None, None, None, None), (None, None, None, None, "", "")] + [document(5, "hot")] * 2 + [document(5, "hot", "other")],
], ids=["one row", "one source", "one row a source", "hot source, nulls and repeated rows"])
def test_manifest_equals_plain_tree(spark, rows):
    got = merkle.check_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected(rows)


def test_other_columns_stay_whatever_their_names(spark):
    leaves = spark.range(40).select("id", (F.col("id") % 2).alias("tree"), F.lit("x").alias("row"), F.lit("old").alias("root"),
                                    F.lit(1).alias("count"), merkle.leaf_digest("id").alias("leaf"))
    proven = merkle.prove(leaves, "tree", "id")
    assert proven.columns == ["id", "tree", "row", "count", "leaf", "subroot", "root", "proof"]
    assert proven.where(merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 40


def test_no_rows_have_no_proofs(spark):
    assert merkle.check_copies(spark.createDataFrame([], DOCS)).collect() == []
