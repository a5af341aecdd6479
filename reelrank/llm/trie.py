"""An n-gram trie in Elias-Fano coded levels that can be mapped from memory.

Contexts, of one word or more, and words are kept as hashes. The successors of a
context lie together, in increasing order, between two monotone pointers.
"""

from __future__ import annotations

import mmap

import numpy as np

SUCCESSOR_BITS = 28
STEP = 0.1


def quantised(counts: np.ndarray) -> np.ndarray:
    """Logarithms of counts in steps of ``STEP`` as codes from 1 to 255; the log probability but for the total."""
    return np.minimum(1 + np.rint(np.log(counts) / STEP), 255).astype(np.uint8)


def restored(codes: np.ndarray) -> np.ndarray:
    """The counts that codes stand for; code 0 is an n-gram not in the trie."""
    return np.where(codes > 0, np.exp((codes.astype(np.float64) - 1) * STEP), 0.0)


class MonotoneList:
    """Elias-Fano code of sorted unsigned numbers: lower bits plainly, upper bits as steps in a bit string.

    Each number is a one in the steps, each increase of the upper bits a zero. Per 64 steps, the
    numbers of zeros and ones before them are kept, so any zero or one is found without unpacking.
    """

    def __init__(self, low: np.ndarray, steps: np.ndarray, size: int, low_bits: int):
        self.low, self.steps, self.size, self.low_bits = low, steps, size, low_bits
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(steps), dtype=np.int64)])[:-1]
        self.before = (64 * np.arange(len(steps)) - ones).astype(np.uint32), ones.astype(np.uint32)

    @classmethod
    def of(cls, values: np.ndarray) -> MonotoneList:
        values = values.astype(np.uint64)
        size = len(values)
        low_bits = max(0, (int(values[-1]) // size).bit_length() - 1) if size else 0
        width = -(-low_bits // 8)
        lower = values & np.uint64((1 << low_bits) - 1)
        low = np.ascontiguousarray(lower.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
        high = (values >> np.uint64(low_bits)).astype(np.int64)
        steps = np.zeros(-(-(int(high[-1]) + size + 1) // 64) * 64 if size else 0, np.uint8)
        steps[high + np.arange(size)] = 1
        return cls(low, np.packbits(steps, bitorder="little").view("<u8"), size, low_bits)

    def _place(self, bit: int, rank: np.ndarray) -> np.ndarray:
        """Where in the steps the zero or one with each rank is, counted from 0."""
        before = self.before[bit]
        word = np.searchsorted(before, rank.astype(np.uint32), "right") - 1
        left = rank.astype(np.uint64) - before[word]
        rest = self.steps[word] if bit else ~self.steps[word]
        place = word.astype(np.uint64) << np.uint64(6)
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(rest & np.uint64((1 << half) - 1))
            beyond = left >= count
            left -= count * beyond
            skip = beyond * np.uint64(half)
            place += skip
            rest >>= skip
        return place.astype(np.int64)

    def _lower(self, at: np.ndarray) -> np.ndarray:
        value = np.zeros(len(at), np.uint64)
        for k in range(self.low.shape[1]):
            value |= self.low[at, k].astype(np.uint64) << np.uint64(8 * k)
        return value

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self._place(1, at) - at).astype(np.uint64) << np.uint64(self.low_bits) | self._lower(at)

    def _smaller(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have upper bits below ``high``."""
        zeros = 64 * len(self.steps) - self.size
        count = np.where(high > zeros, self.size, 0)
        inside = np.flatnonzero((high > 0) & (high <= zeros))
        count[inside] = self._place(0, high[inside] - 1) - (high[inside] - 1)
        return count

    def find(self, wanted: np.ndarray, low: np.ndarray | int = 0, high: np.ndarray | None = None) -> np.ndarray:
        """Index of each wanted number from low to high (exclusive), or -1: only numbers with its upper bits are compared."""
        found = np.full(len(wanted), -1)
        if not self.size:
            return found
        upper = np.minimum(wanted >> np.uint64(self.low_bits), np.uint64(1 << 40)).astype(np.int64)
        lower = wanted & np.uint64((1 << self.low_bits) - 1)
        start, end = np.maximum(self._smaller(upper), low), self._smaller(upper + 1)
        end = end if high is None else np.minimum(end, high)
        open_ = np.flatnonzero(start < end)
        while len(open_):
            middle = (start[open_] + end[open_]) // 2
            value = self._lower(middle)
            less, same = value < lower[open_], value == lower[open_]
            found[open_[same]] = middle[same]
            start[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
            open_ = open_[(start[open_] < end[open_]) & ~same]
        return found


class NgramTrie:
    """Contexts, pointers to their successors, successors and one-byte probabilities."""

    def __init__(self, contexts: MonotoneList, pointers: MonotoneList, successors: MonotoneList, codes: np.ndarray):
        self.contexts, self.pointers, self.successors, self.codes = contexts, pointers, successors, codes

    @classmethod
    def build(cls, contexts: np.ndarray, successors: np.ndarray, counts: np.ndarray) -> NgramTrie:
        """From one row per occurrence record: context hash, successor (its upper bits) and count; equal pairs add up."""
        held = counts > 0
        contexts, successors, counts = contexts[held], successors[held], counts[held]
        names, rank = np.unique(contexts, return_inverse=True)
        keys, where = np.unique((rank.astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | successors, return_inverse=True)
        totals = np.bincount(where, counts, len(keys))
        pointers = np.searchsorted(keys >> np.uint64(SUCCESSOR_BITS), np.arange(len(names) + 1))
        return cls(*map(MonotoneList.of, (names, pointers, keys)), quantised(totals))

    def mapped(self) -> NgramTrie:
        """The same trie with all levels in one memory map, outside the Python heap."""
        old = self.contexts, self.pointers, self.successors
        parts = [*(x.steps for x in old), *(x.low for x in old), self.codes]
        space, at, moved = mmap.mmap(-1, max(1, sum(x.nbytes for x in parts))), 0, []
        for part in parts:
            space[at : at + part.nbytes] = part.tobytes()
            moved.append(np.frombuffer(space, part.dtype, part.size, at).reshape(part.shape) if part.nbytes else part)
            at += part.nbytes
        return NgramTrie(*(MonotoneList(low, steps, x.size, x.low_bits) for steps, low, x in zip(moved[:3], moved[3:6], old)), moved[6])

    def find(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Code of each pair, 0 if the trie lacks it: the context, then its successors between its pointers."""
        codes = np.zeros(len(contexts), np.uint8)
        if not self.contexts.size:
            return codes
        names, each = np.unique(contexts, return_inverse=True)
        rank = self.contexts.find(names)
        known = np.maximum(rank, 0)
        start, end = (self.pointers[x].astype(np.int64)[each] for x in (known, known + 1))
        rows = np.flatnonzero(rank[each] >= 0)
        wanted = (rank[each[rows]].astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | successors[rows]
        at = self.successors.find(wanted, start[rows], end[rows])
        codes[rows[at >= 0]] = self.codes[at[at >= 0]]
        return codes
