"""Exact top-k search by inner product over vectors processed from the longest to the shortest.

All vectors are turned into the basis of the corpus's singular vectors, which gathers most of an
inner product in its first coordinates. Candidates are packed into blocks of descending length.
For a block, the partial sum over the leading coordinates plus the product of the remaining lengths
bounds every score (Cauchy-Schwarz); pairs whose bound is below a score that k candidates already
reach are dropped, and a whole block is dropped when even the product of full lengths is. What is
left is scored exactly in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.session import ship_package

BLOCK = 4096
QUERY_BLOCK = 1024
LEADING = 16


def quantised(vectors: DataFrame, id_column: str, vector: str, scale: int = 256) -> DataFrame:
    """``id`` and ``v``, with v each component times ``scale``, rounded down to a whole number.

    Rows whose ID or vector is null, or whose vector is empty or holds a null, NaN or infinite
    component, are left out. Repeated rows count once.
    """
    x = F.col(vector).cast("array<double>")
    odd = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (vectors.where(F.col(id_column).isNotNull() & (F.size(x) > 0) & ~F.coalesce(odd, F.lit(True)))
            .select(F.col(id_column).cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * scale)).alias("v"))
            .distinct())


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one integer matrix; shorter ones end in zeros."""
    values, sizes = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The corpus's right singular vectors, strongest first, from its summed outer products."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column("v"), width).astype(float)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total))], names=["i", "row"])

    rows = (vectors.select("v").mapInArrow(moments, "i long, row array<double>")
            .select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).collect())
    square = np.zeros((width, width))
    for i, j, x in rows:
        square[i, j] = x
    return np.ascontiguousarray(np.linalg.eigh(square)[1][:, ::-1])


def _best(scores: np.ndarray, ids: np.ndarray, k: int, repeated: bool = False) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids; where ids are ``repeated``, each has only its best one."""
    if repeated:
        order = np.lexsort((ids, -scores))
        return order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
        return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def search_block(queries: tuple, block: tuple, rotation: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query row, candidate ids, scores) of up to k candidates a query, best first, above its floor."""
    (query_ids, q, floors), (ids, x) = queries, block
    lead = min(LEADING, x.shape[1])
    rx, rq = x @ rotation, q @ rotation
    rest_x, rest_q = (np.sqrt((r[:, lead:] ** 2).sum(1)) for r in (rx, rq))
    long_x, long_q = (np.sqrt((r**2).sum(1)) for r in (rx, rq))
    slack = 1 + 1e-9 * long_q * long_x.max()
    repeated = len(np.unique(ids)) < len(ids)
    live = np.flatnonzero(long_q * long_x.max() + slack >= floors)
    for part in np.array_split(live, max(1, len(live) // 128)):
        bounds = rq[part, :lead] @ rx[:, :lead].T + np.outer(rest_q[part], rest_x) + slack[part, None]
        for row, able in zip(part, bounds >= floors[part, None], strict=True):
            able = np.flatnonzero(able & (ids != query_ids[row]))
            scores = x[able] @ q[row]
            good = scores >= floors[row]
            able, scores = able[good], scores[good]
            top = _best(scores, ids[able], k, repeated)
            if len(top):
                yield row, ids[able[top]], scores[top]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates of highest inner product for every query: query_id, rank from 1, vec_id, score.

    Both inputs hold ``id`` and ``v`` as ``quantised`` gives them. A query isn't its own candidate;
    ties go to the smaller ID; fewer candidates than k are all returned. An ID with several different
    vectors scores by its best pair. Scores are exact while they fit 64 bits. Queries and candidates
    meet block by block: each block of queries passes over all blocks of vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    length = F.aggregate("v", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    width = vectors.agg(F.max(F.size("v"))).first()[0]
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rotation = _rotation(vectors, width)
    # The longest vectors give every query a first floor: k candidates score at least that much.
    longest = vectors.orderBy(length.desc(), "id").limit(BLOCK).select("id", "v").toArrow().combine_chunks()
    first = (longest["id"].to_numpy(), _matrix(longest["v"].combine_chunks(), width))

    def pack(size: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, size):
                    part = batch.slice(at, size)
                    ids, x = part["id"].to_numpy(), _matrix(part["v"], width)
                    floors = np.full(len(ids), -np.inf)
                    if size == QUERY_BLOCK:
                        for row, _, scores in search_block((ids, x, floors), first, rotation, k):
                            floors[row] = scores[-1] if len(scores) == k else -np.inf
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([y.tobytes()], pa.binary()) for y in (ids, x, floors)], names=["ids", "x", "floors"])
        return run

    packed = "ids binary, x binary, floors binary"
    blocks = (vectors.repartitionByRange(F.struct((-length).alias("length"), "id")).sortWithinPartitions(-length)
              .mapInArrow(pack(BLOCK), packed).select("ids", "x"))
    asked = queries.mapInArrow(pack(QUERY_BLOCK), packed).select(
        F.col("ids").alias("query_ids"), F.col("x").alias("q"), "floors")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lambda value, kind: np.frombuffer(value, kind)
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = read(row["ids"], np.int64), read(row["query_ids"], np.int64)
                found = [*search_block((query_ids, read(row["q"], np.int64).reshape(-1, width), read(row["floors"], float)),
                                       (ids, read(row["x"], np.int64).reshape(-1, width)), rotation, k)]
                if found:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(query_ids[[f[0] for f in found]], [len(f[1]) for f in found])),
                        pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
                        names=["query_id", "vec_id", "score"])

    # Every block of queries has to see every block of vectors; a block holds thousands of rows.
    pairs = blocks.join(asked, how="cross").repartition(spark.sparkContext.defaultParallelism)
    found = pairs.mapInArrow(score, "query_id long, vec_id long, score long")
    scored = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    return (scored.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"),
                    (-F.col("hit.s")).alias("score")))


def nearest_by_inner_product(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """Top-k search for the vectors whose ID is divisible by ``every``, against all vectors."""
    vectors = quantised(embeddings, "vec_id", "embedding")
    return top_inner_products(vectors, vectors.where(F.col("id") % every == 0), k)
