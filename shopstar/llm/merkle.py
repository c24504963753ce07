"""Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs.

Every row is a leaf. The leaves of each part (a source, say) form a tree in which up to three consecutive
nodes share a parent, and the parts' roots form a tree of the same kind on top. Trees are built six
levels at a time, from groups of at most 729 nodes. A row's proof lists the siblings on the way to the
root. It is found by pointer jumping: every node starts with its own siblings and a pointer to its
parent. Each self-join then appends what the node at the pointer knows and takes over that node's
pointer, so distances double and a tree of any size needs few joins. Leaves, by far the most nodes, wait
until their parents know the whole way, and so jump once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm.skew import join_by_key
from shopstar.operators.positions import with_positions
from shopstar.session import Scratch, ship_package

FAN = 3
LEVELS = 6
TOP = -1
BROADCAST_NODES = 50_000
NODE = "tree long, level int, place long"
WAY = "array<struct<before:binary,after:binary>>"


def leaf_digest(*columns: Column | str) -> Column:
    """Hex SHA-256 of the values, each as its UTF-8 byte count, a colon and itself; ``-`` stands for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all siblings in a proof, from the leaf's level to the root's and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each group's nodes with their siblings, then the one node that stands above all of the group."""
    for batch in batches:
        found = []
        for group in batch.to_pylist():
            tree, level, count = group["tree"], group["level"], group["count"]
            first, digests = group["nodes"][0]["place"], [n["digest"] for n in group["nodes"]]
            for _ in range(LEVELS):
                if count == 1:
                    break
                parents = []
                for start in range(0, len(digests), FAN):
                    run = digests[start : start + FAN]
                    parents.append(sha256("".join(run).encode()).hexdigest())
                    found += [(tree, level, first + start + i, count, None, "".join(run[:i]), "".join(run[i + 1 :]))
                              for i in range(len(run))]
                digests, first, level, count = parents, first // FAN, level + 1, -(-count // FAN)
            found.append((tree, level, first, count, digests[0], None, None))
        names = ["tree", "level", "place", "count", "digest", "before", "after"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        columns = list(zip(*found, strict=True)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _grow(leaves: DataFrame, largest: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trees over ``leaves`` (tree, place, count, digest), and each tree's root; ``largest`` is the highest count."""
    layer, level, known = leaves.withColumn("level", F.lit(0)), 0, None
    while True:
        groups = layer.groupBy("tree", "level", "count", F.floor(F.col("place") / FAN**LEVELS).alias("group")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes"))  # at most 729 nodes
        found = scratch.keep(groups.drop("group").mapInArrow(
            _climb, f"{NODE}, count long, digest string, before string, after string"), "tree-nodes")
        below, above = found.where("digest IS NULL").drop("digest"), found.where("digest IS NOT NULL").drop("before", "after")
        known, done = (below, above.where("count = 1")) if known is None else (
            known.unionByName(below), done.unionByName(above.where("count = 1")))
        largest, level = -(-largest // FAN**LEVELS), level + LEVELS
        if largest <= 1:
            return known, done.select("tree", F.col("level").alias("height"), F.col("digest").alias("subroot"))
        layer = above.where("count > 1")


def _step(before: Column | str, after: Column | str) -> Column:
    """Siblings before and after a node, as bytes: half the size of their hex digits."""
    return F.struct(F.unhex(before).alias("before"), F.unhex(after).alias("after"))


def _node(tree: Column | str, level: Column | str, place: Column | str) -> Column:
    return F.struct(*[F.col(c).alias(n) if isinstance(c, str) else c.alias(n)
                      for c, n in ((tree, "tree"), (level, "level"), (place, "place"))])


def prove(leaves: DataFrame, part: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add subroot, root and proof to every row of ``leaves``, whose column ``leaf`` holds the rows' digests.

    Leaves ascend by ``order`` within a ``part``, and parts by their own value, both with null first and text
    in byte order; rows of equal order follow their digests, so repeated rows change places without effect.
    ``subroot`` is the digest of the row's part and ``root`` that of the dataset. ``proof`` is an array with
    one entry per level, from the leaf upwards: the digests of the siblings before and after the node, each
    joined to one string. A part of one row has that row's leaf as its subroot. Columns of ``leaves`` that
    have one of the three names are replaced. No rows give no rows.
    """
    spark = leaves.sparkSession
    ship_package(spark)
    scratch, work = Scratch(spark), Scratch(spark)  # for what the result reads, and for steps on the way
    leaves = leaves.drop("subroot", "root", "proof")
    rows = work.keep(leaves.select(
        F.struct(F.col(part).alias("value")).alias("part"), F.col(order).alias("sort"), F.col(leaf).alias("digest"),
        F.monotonically_increasing_id().alias("tie"), F.struct("*").alias("row")), "leaves")
    placed = with_positions(rows, [F.col(c).asc_nulls_first() for c in ("part.value", "sort", "digest", "tie")])
    parts = placed.groupBy("part").agg(F.min("position").alias("start"), F.count("*").alias("count"))
    parts = work.keep(with_positions(parts, [F.col("start").asc()], "tree"), "parts")
    n_parts, largest = parts.agg(F.count("*"), F.max("count")).first()
    if not n_parts:
        return leaves.selectExpr("*", "'' AS subroot", "'' AS root", "CAST(NULL AS array<struct<before:string,after:string>>) AS proof")
    placed = scratch.keep(join_by_key(placed, parts, "part", "count").select(
        "tree", (F.col("position") - F.col("start")).alias("place"), "count", "digest", "row"), "placed-leaves")

    inner, subroots = _grow(placed.drop("row"), largest, work)
    subroots = work.keep(subroots.join(parts.select("tree", "count"), "tree"), "subroots")
    upper, top = _grow(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                                       F.lit(n_parts).alias("count"), F.col("subroot").alias("digest")), n_parts, work)
    height, root = top.select("height", "subroot").first()
    summit = _node(F.lit(TOP).cast("long"), F.lit(height), F.lit(0).cast("long"))

    # A part's root is a leaf of the upper tree, so the last pointer within a part leads there.
    parent = F.when((F.col("count") <= FAN) & (F.col("tree") != TOP), _node(F.lit(TOP).cast("long"), F.lit(0), F.col("tree"))).otherwise(
        _node("tree", F.col("level") + 1, F.floor(F.col("place") / FAN)))
    nodes = (inner.where("level > 0").unionByName(upper).select(
        _node("tree", "level", "place").alias("node"), F.array(_step("before", "after")).alias("way"), parent.alias("up"))
        .unionByName(spark.range(1).select(summit.alias("node"), F.array().cast(WAY).alias("way"), summit.alias("up"))))
    above = _jump(nodes, summit, work).where("node.level = 1 OR node.tree = -1 AND node.level = 0").select(
        F.col("node").alias("up"), "way", F.when(F.col("node.tree") == TOP, F.col("node.place")).otherwise(F.col("node.tree")).alias("tree"))
    above = scratch.keep(join_by_key(above, subroots, "tree", "count").select("up", "way", "subroot"), "parents")
    work.clear()

    # Leaves come last: each run of them takes over what their parent knows.
    runs = placed.withColumn("level", F.lit(0)).groupBy(parent.alias("up")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "count", "row"))).alias("run"))  # at most three
    hexed = lambda digests: F.lower(F.hex(digests))
    proof = F.transform(F.when(F.col("leaf.count") == 1, F.col("way")).otherwise(F.concat(F.array(_step(
        F.array_join(F.slice("run.digest", F.lit(1), F.col("at")), ""),
        F.array_join(F.slice("run.digest", F.col("at") + 2, F.lit(FAN)), ""))), "way")),
        lambda step: F.struct(hexed(step["before"]).alias("before"), hexed(step["after"]).alias("after")))
    return runs.join(above, "up").select("run", "way", "subroot", F.posexplode("run").alias("at", "leaf")).select(
        "leaf.row.*", "subroot", F.lit(root).alias("root"), proof.alias("proof"))


def _jump(nodes: DataFrame, summit: Column, scratch: Scratch) -> DataFrame:
    """``nodes`` whose ``way`` leads to the summit: those next to the leaves, and all of the upper tree."""
    distance = 1
    while True:
        nodes = scratch.keep(nodes, "jumps")
        waiting = F.col("up") != summit
        if nodes.where(waiting).isEmpty():
            return nodes
        ahead = nodes.select(F.col("node").alias("up"), F.col("way").alias("more"), F.col("up").alias("next"))
        if ahead.count() <= BROADCAST_NODES // distance:  # ways grow with the distance
            ahead = F.broadcast(ahead)
        distance *= 2
        # Within a part, only nodes at whole multiples of the new distance are pointed to again.
        asked = nodes.where((F.col("node.tree") == TOP) | ((F.col("node.level") - 1) % distance == 0))
        nodes = asked.where(~waiting).unionByName(
            asked.where(waiting).join(ahead, "up").select("node", F.concat("way", "more").alias("way"), F.col("next").alias("up")))


def check_copies(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Whether each document's text, as received, still belongs to the dataset whose manifest is built from ``docs``.

    The manifest covers doc_id, source, lang, n_chars and text, one tree per source in order of doc_id.
    ``received`` is the column with the text to be checked against it. ``folded_root`` is what that text and the
    manifest's proof lead to; ``verified`` tells whether this is the dataset's root. Nulls count as values of
    their own, and equal rows get equal results.
    """
    leaves = docs.select("doc_id", "source", leaf_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                         leaf_digest("doc_id", "source", "lang", "n_chars", received).alias("received_leaf"))
    proven = prove(leaves, "source", "doc_id").withColumn("folded_root", fold(F.col("received_leaf"), F.col("proof")))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
