"""Word hashes of text columns, computed with numpy over whole Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Each word becomes one 64-bit hash
that depends on its bytes alone, so equal words meet across tasks and runs.
Texts of any length are hashed in bounded pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PIECE = 1 << 19  # bytes hashed at a time: the working arrays then stay in the processor's cache
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Every ASCII character but letters and digits parts words too.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_BASE, _PIECE)
_INVERSES = _powers(_INVERSE, _PIECE)
_letters = np.arange(256)
EXACT = mix((_letters + 1).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
_letters[65:91] += 32
ANY_CASE = EXACT[_letters]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and where each text starts in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, column: int, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in slices of at most so many bytes of text, or of one row."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, min(stop, batch.num_rows) - at)
        at = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in ``data``, and the index of each text's first word."""
    inside = ~gaps[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.ones(len(data), dtype=bool)
    after[:-1] = ~before[1:] | ~inside[1:]
    ends = np.flatnonzero(inside & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _long_word(data: np.ndarray, codes: np.ndarray) -> int:
    total = 0
    for at in range(0, len(data), _PIECE):
        piece = data[at : at + _PIECE]
        part = int(np.sum(codes[piece] * _POWERS[: len(piece)], dtype=np.uint64))
        total = (total + part * pow(_BASE, at, 1 << 64)) % (1 << 64)
    return total


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = ANY_CASE) -> np.ndarray:
    """One hash per span, from its bytes alone; ``codes`` gives equal numbers to bytes that count as equal."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = int(np.searchsorted(ends, base + _PIECE, side="right"))
        if stop <= at:
            out[at] = _long_word(data[base : ends[at]], codes)
            at += 1
            continue
        piece = data[base : ends[stop - 1]]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(codes[piece] * _POWERS[: len(piece)], out=sums[1:])
        left, right = starts[at:stop] - base, ends[at:stop] - base
        out[at:stop] = (sums[right] - sums[left]) * _INVERSES[left]
        at = stop
    return mix(out)


def word_hashes(texts: pa.Array, gaps: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts in order, and the index of each text's first word."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets, gaps)
    return span_hashes(data, starts, ends), firsts


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; the i-th starts at word i."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += words[k : k + n]
    return mix(out)
