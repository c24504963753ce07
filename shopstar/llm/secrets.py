"""Secrets in texts: known shapes, and strings that a compressor can't explain from their surroundings.

Three kinds are found by shape alone: ``assign`` (a value assigned to a name such as password),
``access`` (access key IDs) and ``hex`` (long hexadecimal runs). ``novel`` spans come from a
compression test: a long string near a sensitive word is measured by the bytes it adds to a
zstandard frame primed with common identifiers and the text around it. Identifiers, paths and words
seen nearby cost a few bytes; random keys cost nearly their own entropy and are reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.batches import extended, pieces
from shopstar.session import ship_package

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Candidates are all unbroken strings of 16 or more characters that start within 40 characters of a sensitive word.
SENSITIVE_WORDS = ("password", "passwd", "passphrase", "secret", "token", "apikey", "api_key", "api-key", "api key",
                   "private key", "private_key", "credential", "bearer", "auth", "signature")
SENSITIVE = re.compile("|".join(SENSITIVE_WORDS), re.IGNORECASE | re.ASCII)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
REACH = 40
CONTEXT_CHARS = 400
#: Bytes added per character, from which a string counts as random; English identifiers stay under 0.5.
NOVELTY = 0.6
#: Letters, each with those that often follow it in words. A compressor can't tell a long word that it never saw from
#: random letters, but most pairs in words are among these, and few in random letters.
FOLLOWERS = (
    "abcdgilmnprstu baeilsu cacehiklortu daeiosu eacdefglmnpqrstvx faefio gaeinr haeio iabcdefglmnoprstvz "
    "ke ladeilostuy mabeimopu nacdefgiostuv ocdlmnoprstuvw paeiloprt qu racdeimnorstuy sacehiopstu "
    "taehilorstuy uabceilmnprst vaei wai xp yp ze"
)
COMMON_PAIRS = {group[0] + letter for group in FOLLOWERS.split() for letter in group[1:]}
IDENTIFIERS = (
    "password passwd secret token api_key apikey access_key private_key public_key client_secret credentials "
    "Authorization: Bearer Basic auth signature username user_id session_id request response config default "
    "https://www.example.com/index.html http://localhost:8080/api/v1/ import from return function class const "
    "static public void string integer boolean true false null none self this def var let new license version "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 2020-01-01 2021 2022 2023 2024 10.0.0.1 "
).encode()


def added_bytes(candidate: str, around: str) -> int:
    """Compressed bytes that ``candidate`` adds to an empty frame primed with ``around`` and common identifiers."""
    import zstandard

    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode("utf-8", "replace"),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    squeeze = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_checksum=False,
                                       write_dict_id=False)
    return len(squeeze.compress(candidate.encode())) - len(squeeze.compress(b""))


def made_of_words(candidate: str) -> bool:
    """Whether a string has no digits and at least two thirds of its letter pairs are common in words."""
    pairs = [a + b for a, b in pairwise(candidate.lower()) if a.isalpha() and b.isalpha()]
    return not re.search("[0-9]", candidate) and 3 * sum(pair in COMMON_PAIRS for pair in pairs) >= 2 * len(pairs)


def find_secrets(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, added bytes per character) of every secret, by start and then by kind."""
    lower = text.lower()
    sensitive = any(word in lower for word in SENSITIVE_WORDS)  # most texts have none, and this test is fast
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if sensitive else []
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known, novel = sorted((start, end) for _, start, end in spans), {}
    ends = list(accumulate((end for _, end in known), max))  # so the last known span that starts before a place tells enough
    done = 0
    for word in SENSITIVE.finditer(text) if sensitive else ():
        at, reach = max(word.end(), done), word.end() + REACH
        while (m := CANDIDATE.search(text, at, reach + 16)) and m.start() <= reach:
            start, at = CANDIDATE.match(text, m.start()).span()
            before = bisect_left(known, (at,))
            if not before or ends[before - 1] <= start:
                novel[start] = ("novel", start, at)
            done = at
    found = []
    for kind, start, end in [*spans, *novel.values()]:
        around = text[max(0, start - CONTEXT_CHARS) : start] + text[end : end + CONTEXT_CHARS]
        share = added_bytes(text[start:end], around) / (end - start)
        if kind != "novel" or (share >= NOVELTY and not made_of_words(text[start:end])):
            found.append((kind, start, end, share))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of kind, start, end and novelty for every secret in the whole text.

    Offsets count code points and exclude the end. Null and empty texts get an empty array.
    Rows are independent; a column already named ``secrets`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("secrets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            rows = [find_secrets(t or "") for t in batch.column(text).to_pylist()]
            flat = [x for row in rows for x in row]
            kind, start, end, share = zip(*flat, strict=True) if flat else ((), (), (), ())
            spans = pa.StructArray.from_arrays(
                [pa.array(kind, pa.string()), pa.array(start, pa.int64()), pa.array(end, pa.int64()),
                 pa.array(share, pa.float64())], names=["kind", "start", "end", "novelty"])
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(row) for row in rows])]), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, spans)],
                                             names=[*batch.schema.names, "secrets"])

    return docs.mapInArrow(run, extended(
        docs, "secrets array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document: secrets of each known shape, a digest of those, and all spans as text."""
    found = scan_secrets(docs.select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
