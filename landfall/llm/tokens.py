"""Words of whole Arrow batches as numpy arrays of 64-bit keys.

Texts are read as UTF-8 bytes and words end at the six ASCII white-space characters, so
a batch is split without a Python object per word.  A word's key is a polynomial hash of
its bytes modulo 2^64, mixed; different words of one corpus practically never share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Working arrays take some 60 bytes for each byte of text in hand.
CHUNK_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
# Everything in ASCII but letters and digits; bytes of other characters stay in words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Everything in ASCII but letters.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``range_keys`` takes the key of any range of bytes."""
    terms = _CODE[data] * _power("up", len(data) + 1)[:len(data)]
    return np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])


def range_keys(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Keys of the bytes from each start to its end; equal bytes have equal keys."""
    return mixed((sums[end] - sums[start]) * _power("down", len(sums))[:len(sums)][start])


class Words(NamedTuple):
    """Words of some texts in order: ``doc`` is the text's place in the batch."""

    first: int
    n_docs: int
    data: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices (first text, offsets, bytes) of a text column; a longer text is a slice of its own."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def tail_starts(data: np.ndarray, start: np.ndarray, end: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """Where a run of ``tails`` bytes that ends a word begins, for words with an ASCII letter or digit before it."""
    body = np.maximum.accumulate(np.where(tails[data], 0, np.arange(1, len(data) + 1)))
    cut = body[end - 1]
    cut = cut[(cut > start) & (cut < end)]
    return cut[(data[cut - 1] < 128) & ~NOT_ALPHANUMERIC[data[cut - 1]]]


def words(column: pa.Array, separators: np.ndarray = SPACE, chunk_bytes: int = CHUNK_BYTES,
          tails: np.ndarray | None = None) -> Iterator[Words]:
    """The words of every text of a column, with A-Z lower-cased.

    With ``tails``, a run of such bytes at a word's end is a word of its own.
    """
    for first, offsets, data in text_chunks(column, chunk_bytes):
        data = _LOWER[data]
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~separators[data]
        # A text's first byte starts a word even where the text before ends in one.
        edges = np.diff(inside)
        heads = offsets[1:-1]
        heads = heads[(heads > 0) & (heads < len(data))]
        cut = np.unique(heads[(inside[heads] == 1) & (inside[heads + 1] == 1)])
        start = np.sort(np.concatenate([np.flatnonzero(edges == 1), cut]))
        end = np.sort(np.concatenate([np.flatnonzero(edges == -1), cut]))
        if tails is not None and len(start):
            cut = tail_starts(data, start, end, tails)
            start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
        key = range_keys(prefix_sums(data), start, end)
        doc = np.searchsorted(offsets, start, "right") - 1
        yield Words(first, len(offsets) - 1, data, doc, start, end, key)
