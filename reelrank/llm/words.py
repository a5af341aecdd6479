"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop over words.

A word is a run of bytes that are no separators. Every word of a batch gets a
polynomial hash from one running sum over the bytes, so the cost is a few
passes over the bytes whatever the number of words. Separators are ASCII, so
words of UTF-8 text never end inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

#: Separators are white space: space and the control characters 9 to 13.
SPACED = np.ones(256, bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False

#: Separators are all ASCII characters but digits and letters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[128:] = True
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("A") : ord("Z") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            _powers[k] = np.full(max(n, min(CHUNK_BYTES, 1 << n.bit_length())), base, np.uint64)
            _powers[k][0] = 1
            np.multiply.accumulate(_powers[k], out=_powers[k])
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offset of each row in them; null rows are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """``hashes`` of all words in order; row r has those from ``rows[r]`` to ``rows[r + 1]``; byte ranges; hashes of first bytes."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stems: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    @property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)


def hash_words(texts: pa.Array, is_word: np.ndarray = SPACED, fold_case: bool = True, stem: int = 0) -> Words:
    """Hash each word of each row, and its first ``stem`` bytes if asked; ``fold_case`` treats A-Z as a-z."""
    data, offsets = text_bytes(texts)
    n = len(data)
    inside = np.zeros(n + 1, np.int8)
    inside[:n] = is_word[data]
    before = np.zeros(n + 1, np.int8)
    before[1:] = inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < n)]
    before[edges] = 0
    starts = np.flatnonzero(inside > before)
    after = inside[1:].copy()
    after[edges - 1] = 0
    ends = np.flatnonzero(inside[:-1] > after) + 1
    powers, inverse = _powers_to(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTE)[data] * powers[:n], out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * inverse[starts])
    stems = mixed((total[np.minimum(ends, starts + stem)] - total[starts]) * inverse[starts]) if stem else None
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, stems)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the index of the first word of each."""
    first = np.flatnonzero(np.arange(len(words.hashes)) + width <= np.repeat(words.rows[1:], words.counts))
    return runs(words.hashes, first, width), first


def runs(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` values from each index in ``first``."""
    total = np.full(len(first), width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[first + k]
    return mixed(total)
