"""Conversations as one training text each, checked by a grammar round trip.

Every turn is marked by its role::

    user        [INST] text [/INST]
    assistant   text</s>
    any other   [ROLE name]text[/ROLE]      (name percent-encoded)

A deterministic parser reads the rendered text back. Where the recovered turns differ from the
source, because a text holds something that reads as a mark, those texts are escaped: each control
string gets a backslash after its first character, ``[INST]`` becoming ``[\\INST]``, and one that
already holds backslashes gets one more. Parsing takes one backslash away again, so every text
comes back exactly. The check repeats until source and recovered turns are identical.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.session import ship_package

CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/?ROLE\b|/?s>)")
OPENING = re.compile(r"\[INST\] |\[ROLE ([^\]\n]*)\]")
Turn = tuple[str, str]


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """The mark before a turn's text, the text, and the mark after it."""
    if role == "user":
        return "[INST] ", text, " [/INST]"
    if role == "assistant":
        return "", text, "</s>"
    return f"[ROLE {quote(role, safe='')}]", text, "[/ROLE]"


def parse(formatted: str) -> tuple[list[Turn], list[tuple[int, int]]]:
    """The turns of a formatted text and the [start, end) spans that hold assistant texts.

    Raises ``ValueError`` where a turn has no end mark.
    """
    turns, spans, at = [], [], 0
    while at < len(formatted):
        mark = OPENING.match(formatted, at)
        begin = mark.end() if mark else at
        role = "assistant" if not mark else "user" if mark[1] is None else unquote(mark[1])
        close = "</s>" if not mark else " [/INST]" if mark[1] is None else "[/ROLE]"
        end = formatted.index(close, begin)
        turns.append((role, unescape(formatted[begin:end])))
        if not mark:
            spans.append((begin, end))
        at = end + len(close)
    return turns, spans


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Render ``turns`` and return the text with its loss spans, escaping only where it must."""
    parts = [render_turn(*turn) for turn in turns]
    for i, (before, text, after) in enumerate(parts):
        while not _reads_back(before + text + after, turns[i]):
            text = escape(turns[i][1])
            parts[i] = (before, text, after)
    formatted = "".join(map("".join, parts))
    recovered, spans = parse(formatted)
    if recovered != turns:
        raise ValueError("the formatted conversation doesn't read back as its turns")
    return formatted, spans


def _reads_back(rendered: str, turn: Turn) -> bool:
    try:
        return parse(rendered)[0] == [turn]
    except ValueError:
        return False


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its ``formatted`` text and ``loss_spans``, the assistants' texts in it.

    ``turns`` has conv_id, turn, role and text; further columns are ignored. Rows are ordered by
    turn, ties by role and text, and repeated rows stay repeated turns. Null roles and texts count
    as empty; rows whose conv_id is null form one conversation of that ID. Spans count code points
    and exclude their end. A conversation has to fit a task, as its text has to fit a row.
    """
    ship_package(turns.sparkSession)
    empty = F.lit("")
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in row]) for row in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), pa.array([text for text, _ in done], pa.string()),
                pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in done],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["conv_id", "formatted", "loss_spans"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"conv_id {kind}, formatted string, loss_spans array<struct<start: bigint, end: bigint>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations: ``turns`` as recovered and ``loss_text``, all text under the mask."""
    ship_package(formatted.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts, spans = batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()
            turns = [[{"role": role, "text": text} for role, text in parse(t)[0]] for t in texts]
            loss = ["".join(unescape(t[s["start"] : s["end"]]) for s in of) for t, of in zip(texts, spans, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("formatted"), pa.array(turns, kind), pa.array(loss, pa.string())],
                names=["conv_id", "formatted", "turns", "loss_text"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        run, f"conv_id {kind}, formatted string, turns array<struct<role: string, text: string>>, loss_text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what their texts give back, one row per conversation."""
    back = read_back(format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
