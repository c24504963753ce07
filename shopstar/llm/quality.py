"""Document quality by co-training: a text view and a page-metadata view teach each other.

A document is good if it is neither junk nor toxic. The text view sees which characters follow which,
how often words repeat, and how telling words begin. The metadata view sees language, source, length
and layout, but no text. Both start from labelled documents. In each
round, either view labels the unlabelled documents it is surest of for the other view, which then
learns from them too. At last each view's score is calibrated on labelled rows that it never learned
from, and the calibrated scores add up to one probability for every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.llm.batches import extended, flat, mix, pieces
from shopstar.llm.wordspans import spans
from shopstar.session import ship_package, staged

#: Characters by what they are: letters by case, digits, spaces and line ends together, every other sign alone.
PAIR_BITS = 10
METADATA = 4 + 32 + 9
#: Words count by their first bytes, which their inflected forms share, in hash buckets; the most telling ones are learned.
BEGINNING, WORD_BITS, TELLING = 7, 15, 1024
#: One labelled row in so many is left for the calibration.
HELD_OUT = 5
_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_SPACES = np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]).astype(np.uint8)
_LETTERS = np.where((_LOWER >= 97) & (_LOWER <= 122) | (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 128), _LOWER, 32).astype(np.uint8)
_GROUPS = (_BYTES % 26 + 6).astype(np.uint8)
_GROUPS[97:123], _GROUPS[65:91], _GROUPS[48:58], _GROUPS[128:], _GROUPS[32], _GROUPS[10] = range(6)


def _mapped(data: np.ndarray, table: np.ndarray, more: bytes = b"") -> np.ndarray:
    """What ``table`` holds for each byte, then ``more``; several times faster than indexing the table."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()) + more, np.uint8)


def _histograms(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """How often each number below ``size`` stands in each row's stretch of ``values``."""
    counts = np.empty((len(starts), size), np.int64)
    for row, (start, end) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
        counts[row] = np.bincount(values[start:end], minlength=size)
    return counts


def _repeated_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words each row has, and how many of them equal the word before, A-Z in lower case."""
    starts, ends, before = spans(_mapped(data, _SPACES) == 0, offsets)
    n, size, lower = np.diff(before), ends - starts, _mapped(data, _LOWER)
    first, last = lower[starts], lower[ends - 1]
    alike = (size[1:] == size[:-1]) & (first[1:] == first[:-1]) & (last[1:] == last[:-1])
    borders = before[(before > 0) & (before < len(starts))]
    alike[borders - 1] = False
    pair = np.flatnonzero(alike)  # only these are compared byte by byte
    if len(pair):
        places = np.cumsum(size[pair]) - size[pair]
        left = np.repeat(starts[pair] - places, size[pair]) + np.arange(size[pair].sum())
        right = left + np.repeat(starts[pair + 1] - starts[pair], size[pair])
        pair = pair[~np.logical_or.reduceat(lower[left] != lower[right], places)]
    return n, np.diff(np.searchsorted(pair, before))


def text_view(batch: pa.RecordBatch) -> np.ndarray:
    """Frequencies of pairs of character groups, and how varied the words are; one row per text."""
    data, offsets = flat(batch.column("text"))
    group = _mapped(data, _GROUPS).astype(np.uint16)
    counts = _histograms(group[:-1] << 5 | group[1:], offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - 1), 1 << PAIR_BITS)
    n, same = _repeated_words(data, offsets)
    return np.hstack([np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True))),
                      (same / np.maximum(1, n))[:, None], (n < 5)[:, None]]).astype(np.float32)


def word_beginnings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash bucket of the beginning of every run of letters and digits, A-Z in lower case."""
    data, offsets = flat(batch.column("text"))
    data = _mapped(data, _LETTERS, b" " * 8)
    starts, ends, before = spans(data[:-8] != 32, offsets)
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)[starts].view(">u8")[:, 0].astype(np.uint64)
    rest = (8 * (8 - np.minimum(ends - starts, BEGINNING))).astype(np.uint64)  # bits of what follows the beginning
    code = eight >> rest << rest >> np.uint64(8 * (8 - BEGINNING))
    return np.repeat(np.arange(batch.num_rows), np.diff(before)), (mix(code) >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def word_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The distinct hash buckets of each row's words, two bytes each."""
    rows, bucket = word_beginnings(batch)
    both = np.unique(rows << WORD_BITS | bucket)
    ends = np.searchsorted(both >> WORD_BITS, np.arange(1, batch.num_rows))
    return np.split((both & (1 << WORD_BITS) - 1).astype(np.uint16), ends)


def telling_words(bucket: np.ndarray, of: np.ndarray, label: np.ndarray) -> np.ndarray:
    """A weight for each hash bucket, 0 for all but those that tell good texts from bad ones best.

    ``bucket`` are the words of all rows, ``of`` their rows; rows whose ``label`` is neither 1 nor 0 don't count.
    """
    n = np.array([[(label == value).sum()] for value in (0, 1)])
    count = np.array([np.bincount(bucket[label[of] == value], minlength=1 << WORD_BITS) for value in (0, 1)])
    share = (count + 0.5) / (n + 1)
    apart = np.abs(share[1] - share[0]) / np.sqrt((share * (1 - share) / np.maximum(1, n)).sum(0))
    best = np.argsort(-apart, kind="stable")[:TELLING]
    weights = np.zeros(1 << WORD_BITS, np.float32)
    weights[best] = np.sqrt(np.abs(np.log(share[1, best] / share[0, best]))) / 3  # in proportion to the other columns
    return weights


def word_columns(rows: np.ndarray, bucket: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """One column for each telling word, with its weight in the rows that hold it."""
    column = np.cumsum(weights > 0) - 1
    used = weights[bucket] > 0
    found = np.zeros((n, int((weights > 0).sum())), np.float32)
    found[rows[used], column[bucket[used]]] = weights[bucket[used]]
    return found


def metadata_view(batch: pa.RecordBatch) -> np.ndarray:
    """Language and source as hashed indicators, length, and the layout of lines and letter cases."""
    data, offsets = flat(batch.column("text"))
    out = np.zeros((batch.num_rows, METADATA), np.float32)
    for column, start, size in (("lang", 0, 4), ("source", 4, 32)):
        for row, value in enumerate(batch.column(column).to_pylist()):
            if value is not None:
                out[row, start + sum(str(value).encode()) % size] = 1
    size = np.diff(offsets)
    counts = _histograms(data, offsets[:-1], offsets[1:], 256)
    share = lambda which: counts[:, which].sum(1) / np.maximum(1, size)
    upper, other = share(slice(65, 91)), share([i for i in range(33, 48) if chr(i) not in ",."])
    spaces, lines, digits, bars = share([32]), share([10]), share(slice(48, 58)), share([124])
    out[:, 36:] = np.column_stack([
        np.log1p(size) / 10, np.sqrt(upper), upper > 0.3, np.sqrt(other), other > 0.05,
        spaces, np.sqrt(lines), np.sqrt(digits), np.sqrt(bars)])
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, decay: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights of a logistic regression, the last for the constant, by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weight = weight / weight.sum()
    step = 4 / float((weight * np.einsum("ij,ij->i", x, x)).sum() + decay)
    w = v = np.zeros(x.shape[1])
    for t in range(steps):
        miss = weight * (1 / (1 + np.exp(-(x @ v.astype(x.dtype)))) - y)
        gradient = miss.astype(x.dtype) @ x + decay * v
        before, w = w, v - step * gradient
        v = w + t / (t + 3) * (w - before)
    return w


def _score(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1].astype(x.dtype) + w[-1], -30, 30).astype(float)


@dataclass
class QualityModel:
    """Weights of both views and the calibration that turns their scores into one log-odds."""

    text: np.ndarray
    metadata: np.ndarray
    blend: np.ndarray
    words: np.ndarray | None = None

    def text_with_words(self, batch: pa.RecordBatch) -> np.ndarray:
        """The text view with a column for each telling word."""
        return np.hstack([text_view(batch), word_columns(*word_beginnings(batch), self.words, batch.num_rows)])

    def score(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text score, metadata score and combined probability of good quality."""
        a, b = _score(text, self.text), _score(metadata, self.metadata)
        odds = _score(np.column_stack([a, b]), self.blend)
        return 1 / (1 + np.exp(-a)), 1 / (1 + np.exp(-b)), 1 / (1 + np.exp(-odds))


Taught = tuple[np.ndarray, np.ndarray]  # one view of some documents, and the labels that the other view gave them


def co_train(text: np.ndarray, metadata: np.ndarray, label: np.ndarray, words: np.ndarray,
             surest: Callable[[QualityModel, int], tuple[Taught, Taught]], rounds: int = 3) -> QualityModel:
    """Fit both views to rows labelled 1 or 0, all but every fifth, which only the calibration learns from.

    In each round ``surest`` takes the views so far. For each view it returns documents that the other view is sure of,
    and these teach it together with the labelled rows, at half their weight.
    """
    held = np.arange(len(label)) % HELD_OUT == 0
    views = (text, metadata)
    taught = tuple((x[:0], label[:0]) for x in views)
    for turn in range(rounds + 1):
        weights = []
        for x, (more, says) in zip(views, taught, strict=True):
            y = np.concatenate([label[~held], says])
            trust = np.concatenate([np.ones((~held).sum()), np.full(len(says), 0.5)])
            balance = np.where(y == 1, 1 / max(1, (y == 1).sum()), 1 / max(1, (y == 0).sum()))
            weights.append(fit_logistic(np.vstack([x[~held], more]), y, balance * trust))
        model = QualityModel(*weights, np.zeros(3), words)
        if turn < rounds:
            taught = surest(model, turn)
    scores = np.column_stack([_score(x[held], w) for x, w in zip(views, weights, strict=True)])
    model.blend = fit_logistic(scores, label[held], np.ones(held.sum()), decay=1e-3, steps=2000)
    return model


def _matrix(rows: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), np.float32).reshape(rows.num_rows, -1)


def _texts_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents of the few IDs in ``chosen``; of several with one ID, the first by text, language and source."""
    parts = ["text", "lang", "source"]
    of = docs.select("doc_id", *parts).join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
    return of.groupBy("doc_id").agg(F.min(F.struct(*parts)).alias("first")).select("doc_id", "first.*").join(F.broadcast(chosen), "doc_id")


def classify_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 5000, passed_on: int = 500, sure: float = 0.95) -> DataFrame:
    """Add ``text_score``, ``metadata_score`` and ``quality_score``, probabilities of good quality, to ``docs``.

    ``docs`` has doc_id, text, lang and source; ``labels`` has doc_id, quality and, if known, toxic, each 1
    or 0. A document is good if its quality is 1 and it isn't toxic, and bad if either is known to fail. The model
    learns from at most ``max_rows`` labelled documents, chosen by a hash of their ID. In each round both views judge
    all unlabelled documents; of those that a view is at least ``sure`` about, up to ``passed_on`` of each class, spread
    evenly by a hash, teach the other view. Then every document is scored on its whole text. Null texts count
    as empty, and null languages and sources as unknown. Labels that are null, or contradict each other, are left
    out. With labels of one class or none there is nothing to learn, and all scores are null.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("text_score", "metadata_score", "quality_score")

    def agreed(column: str) -> Column:
        value = F.when(F.col(column).isin(0, 1), F.col(column))
        return F.when(F.min(value) == F.max(value), F.min(value))

    good = agreed("quality") == 1
    if "toxic" in labels.columns:
        good &= agreed("toxic") == 0
    clear = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(good.cast("int").alias("label")).where("label IS NOT NULL")

    def labelled_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, rows=500):
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), *(pa.array([row.tobytes() for row in view(batch)], pa.binary())
                                          for view in (text_view, metadata_view, word_sets))],
                names=["label", "text", "metadata", "words"])

    known_ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().join(clear, "doc_id")
    rows = _texts_of(docs, known_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)).select(
        "text", "lang", "source", "label").mapInArrow(labelled_views, "label int, text binary, metadata binary, words binary").toArrow()
    label = rows["label"].to_numpy()
    if len({*label.tolist()}) < 2:
        empty = F.lit(None).cast("double")
        return docs.withColumns({"text_score": empty, "metadata_score": empty, "quality_score": empty})
    text, metadata = _matrix(rows, "text"), _matrix(rows, "metadata")
    order = np.lexsort((*metadata[:, 36:39].T, *text[:, -2:].T, label))  # the same rows give the same model
    sets = rows["words"].to_pylist()
    of = np.repeat(np.arange(len(label)), [len(x) // 2 for x in sets])
    bucket = np.frombuffer(b"".join(sets), np.uint16).astype(np.int64)
    learned = label.copy()
    learned[order[::HELD_OUT]] = -1
    telling = telling_words(bucket, of, learned)
    text = np.hstack([text, word_columns(of, bucket, telling, len(label))])[order]
    del rows, sets, of, bucket  # the driver needs the room to learn

    def surest(model: QualityModel, turn: int) -> tuple[Taught, Taught]:
        """For the text view what the metadata view is sure of, and the other way round."""
        limit = np.log(sure / (1 - sure))

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, rows=500):
                odds = np.column_stack([_score(metadata_view(batch), model.metadata), _score(model.text_with_words(batch), model.text)])
                row, pupil = np.nonzero(np.abs(odds) >= limit)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(pupil.astype(np.int32)), pa.array((odds[row, pupil] > 0).astype(np.int32))],
                    names=["doc_id", "pupil", "says"])

        def both_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, rows=500):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("pupil"), batch.column("says"), *(pa.array([row.tobytes() for row in x], pa.binary())
                                                                    for x in (model.text_with_words(batch), metadata_view(batch)))],
                    names=["pupil", "says", "text", "metadata"])

        judged = docs.select("doc_id", "text", "lang", "source").where("doc_id IS NOT NULL").mapInArrow(
            judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, pupil int, says int")
        spread = Window.partitionBy("pupil", "says").orderBy(F.xxhash64("doc_id", F.lit(turn)), "doc_id")
        chosen = (judged.join(clear, "doc_id", "left_anti").withColumn("place", F.row_number().over(spread))
                  .where(F.col("place") <= passed_on).groupBy("doc_id", "pupil").agg(F.min("says").alias("says")))
        found = _texts_of(docs, staged(chosen, "sure-labels")).select("text", "lang", "source", "pupil", "says").mapInArrow(
            both_views, "pupil int, says int, text binary, metadata binary").toArrow()
        taught = []
        for pupil, name in enumerate(("text", "metadata")):
            mine = found.filter(pa.array(found["pupil"].to_numpy() == pupil))
            x = _matrix(mine, name) if mine.num_rows else np.zeros((0, (text, metadata)[pupil].shape[1]), np.float32)
            says = mine["says"].to_numpy()
            same = np.lexsort((*x[:, -9:].T, x.sum(1), says))
            taught.append((x[same], says[same]))
        return tuple(taught)

    model = co_train(text, metadata[order], label[order], telling, surest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, rows=500):
            scores = model.score(model.text_with_words(batch), metadata_view(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(s.astype(float)) for s in scores)],
                                             names=[*batch.schema.names, "text_score", "metadata_score", "quality_score"])

    return docs.mapInArrow(run, extended(docs, "text_score double, metadata_score double, quality_score double"))
