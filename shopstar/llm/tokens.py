"""Byte-level BPE encoding of whole texts and decoding back to their bytes.

The tiktoken library encodes with a local rank file. Long texts are cut first where the split
pattern can't match across: between a letter and an ASCII space. The pieces' token lists then
join to exactly the list of the whole text. Text without such a place, such as megabytes of one
letter, is split by the same pattern and each match merged with a heap, since the library's own
merge takes quadratic time there.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.batches import PIECE_BYTES, extended, pieces
from shopstar.session import ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 100_000
LONG_RUN = re.compile(r"\S{2000}|\s{2000}")
SAFE_CUT = re.compile(r"(?<=[A-Za-z])(?= )")


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes texts to token ids as ``encode_ordinary`` would, and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import regex
        import tiktoken

        self.ranks = ranks
        self.encoding = tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(pattern)
        by_id = {rank: token for token, rank in ranks.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id, default=-1) + 1)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= CHUNK_CHARS and not LONG_RUN.search(text):
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        found, start = [], 0
        while start < len(text):
            cut = SAFE_CUT.search(text, start + CHUNK_CHARS)
            stop = cut.start() if cut else len(text)
            part = text[start:stop]
            if LONG_RUN.search(part):
                found.append(np.array([t for m in self.pattern.finditer(part) for t in self._match(m[0])], np.uint32))
            else:
                found.append(self.encoding.encode_to_numpy(part, disallowed_special=()))
            start = stop
        return np.concatenate(found) if found else np.zeros(0, np.uint32)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The raw bytes of all ``ids`` in a row, and how many bytes stand before each id (ids + 1)."""
        sizes = self.sizes[ids]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return self.bytes[np.repeat(self.begins[ids] - before[:-1], sizes) + np.arange(before[-1])], before

    def _match(self, piece: str) -> list[int]:
        if len(piece) < 500:
            return self.encoding.encode_ordinary(piece)
        return self.merge(piece.encode("utf-8", "surrogatepass"))

    def merge(self, piece: bytes) -> list[int]:
        """Byte-pair merging by lowest rank, then leftmost, in n log n steps."""
        n, ranks = len(piece), self.ranks
        if piece in ranks:
            return [ranks[piece]]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        end = list(range(1, n + 1))
        waiting = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
        heapq.heapify(waiting)
        alive = [True] * n

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (rank := ranks.get(piece[i : end[after[i]]])) is not None:
                heapq.heappush(waiting, (rank, i, end[after[i]]))

        while waiting:
            _, i, stop = heapq.heappop(waiting)
            if not alive[i] or after[i] >= n or end[after[i]] != stop:
                continue
            gone = after[i]
            alive[gone], end[i], after[i] = False, stop, after[gone]
            if after[gone] < n:
                before[after[gone]] = i
            offer(i)
            offer(before[i])
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : end[i]]])
            i = after[i]
        return out


def encode_and_decode(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array<int>) and ``decoded`` (binary) to every row of ``docs``.

    A null text counts as empty: no ids and no bytes. Rows are independent, so repeated rows
    give repeated results. Columns of those two names are replaced. ``rank_file`` is a local
    path that every machine can read.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("token_ids", "decoded")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(ranks.value)
        for batch in pieces(batches, text, PIECE_BYTES):
            ids = [codec.encode(t or "") for t in batch.column(text).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
            tokens = np.concatenate(ids).astype(np.int32)
            data, before = codec.decode(tokens)
            decoded = pa.Array.from_buffers(pa.binary(), len(ids), [
                None, pa.py_buffer(before[offsets].astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens)), decoded],
                names=[*batch.schema.names, "token_ids", "decoded"])

    return docs.mapInArrow(run, extended(docs, "token_ids array<int>, decoded binary"))


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the decoded bytes."""
    coded = encode_and_decode(docs.select("doc_id", "text"), rank_file)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
