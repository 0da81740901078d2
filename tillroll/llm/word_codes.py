"""Distinct words of text columns, told apart by their bytes."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from tillroll.llm.words import WHITE_SPACE, text_bytes, word_spans

SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32  # A-Z


def codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The number of each value, and the distinct values by number."""
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def word_codes(
    texts: pa.Array, gaps: np.ndarray = WHITE_SPACE, letters: np.ndarray = SAME
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The number of each word in order, the distinct words by number, and the index of each text's first word.

    ``gaps`` marks the bytes that part words; ``letters`` gives equal bytes to letters that count as equal.
    """
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets, gaps)
    # words and the gaps between them alternate, so one string array over the same bytes holds both
    edges = np.append(np.stack([starts, ends], axis=1).ravel(), ends[-1:])
    spans = pa.Array.from_buffers(
        pa.large_string(), max(0, len(edges) - 1), [None, pa.py_buffer(edges), pa.py_buffer(letters[data])]
    )
    numbers, distinct = codes(spans)
    return numbers[::2], distinct, firsts


def word_digests(distinct: pa.Array) -> np.ndarray:
    """A cryptographic 64-bit digest of each word."""
    digests = b"".join(hashlib.blake2b(word.as_buffer(), digest_size=8).digest() for word in distinct)
    return np.frombuffer(digests, dtype=np.uint64)
