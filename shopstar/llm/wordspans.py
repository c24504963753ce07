"""Words of a batch of texts as exact numbers and byte spans, and texts rebuilt from chosen words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SOLID = np.ones(256, bool)
_SOLID[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def spans(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``solid`` bytes, and how many runs stand before each row (rows + 1).

    No run crosses the border of two rows.
    """
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(solid))]
    begins[inner] = solid[inner]
    stops[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and how many words stand before each row (rows + 1).

    Words are runs of bytes other than ASCII white space; none crosses the border of two rows.
    """
    return spans(_SOLID[data], offsets)


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number per word, the same for the same bytes and for no others."""
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = data[np.repeat(starts - places[:-1], ends - starts) + np.arange(places[-1])]
    column = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(letters)])
    return column.dictionary_encode().indices.to_numpy()


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray,
               kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each row's ``kept`` words (all, if None) joined by single spaces, and row offsets (rows + 1)."""
    rows = np.repeat(np.arange(len(before) - 1), np.diff(before))
    if kept is not None:
        starts, ends, rows = starts[kept], ends[kept], rows[kept]
    spaced = np.zeros(len(rows), np.int64)  # a space follows all words but a row's last
    spaced[:-1] = rows[1:] == rows[:-1]
    places = np.concatenate([[0], np.cumsum(ends - starts + spaced)])
    source = np.repeat(starts - places[:-1], ends - starts + spaced) + np.arange(places[-1])
    joined = data[np.minimum(source, max(len(data) - 1, 0))]
    joined[places[1:][spaced > 0] - 1] = 0x20
    return joined, places[np.searchsorted(rows, np.arange(len(before)))]
