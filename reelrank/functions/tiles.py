"""Best columns per row of score matrices that are computed one tile at a time.

All-pairs searches deal their rows into large blocks, so that each row is sent to few
tasks, and compute a pair of blocks in tiles, so that memory stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from reelrank.functions.ranking import RANK_DECIMALS

TILE = 2048
MAX_BLOCK = 65_536
MARGIN = 2 * 10.0**-RANK_DECIMALS  # scores this close can be equal after rounding


def block_count(n_rows: int, block_size: int | None = None, blocks: int = 16) -> int:
    """Number of blocks for ``n_rows``: about ``blocks``, of ``TILE`` to ``MAX_BLOCK`` rows each, unless a size is given."""
    size = block_size or min(MAX_BLOCK, max(TILE, math.ceil(n_rows / blocks)))
    return max(1, math.ceil(n_rows / size))


def tiles(n: int) -> Iterator[slice]:
    return (slice(lo, min(lo + TILE, n)) for lo in range(0, n, TILE))


def nth_best_at_least(scores: np.ndarray, n: int) -> np.ndarray:
    """A lower bound of each row's ``n``-th highest score: the ``n``-th highest of the maxima of groups of columns."""
    size = max(1, scores.shape[1] // (4 * n))
    groups = scores.shape[1] // size
    if groups < n:
        return np.full(len(scores), -np.inf)
    maxima = scores[:, : groups * size].reshape(len(scores), size, groups).max(axis=1)
    return np.partition(maxima, groups - n, axis=1)[:, groups - n]


def first_per_row(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """Positions of each row's ``n`` best entries, by rounded score, then by smaller id; ``n`` may differ by row."""
    order = np.lexsort((ids, -np.round(scores, RANK_DECIMALS), rows))
    ordered = rows[order]
    place = np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
    return order[place < (n if np.isscalar(n) else n[ordered])]


class BestPerRow:
    """Collects the ``n`` best columns of each row over tiles; ``n`` may be an array with a number for each row.

    Only scores above ``above`` count.
    """

    def __init__(self, n_rows: int, n: int | np.ndarray, above: float = -np.inf):
        self.n, self.most = n, int(np.max(n, initial=1))
        self.floor = np.full(n_rows, above)
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, rows: slice, ids: np.ndarray, scores: np.ndarray) -> None:
        floor = np.maximum(self.floor[rows], nth_best_at_least(scores, self.most) - MARGIN)
        self.floor[rows] = floor
        r, c = np.nonzero(scores > floor[:, None])
        found = r + rows.start, ids[c], scores[r, c]
        keep = first_per_row(*found, self.n)
        self.parts.append(tuple(x[keep] for x in found))

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row numbers, column ids and scores."""
        if not self.parts:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        found = tuple(np.concatenate(x) for x in zip(*self.parts))
        keep = first_per_row(*found, self.n)
        return tuple(x[keep] for x in found)
