"""Cosine similarity between film documents, and each film's nearest films.

Exact all-pairs similarity is a sparse matrix product whose cost is the sum of
squared document frequencies: frequent terms (a genre, a country, a language)
make a term self-join explode into rows that must then be shuffled and summed.
Instead, each item's terms and weights become one row, items are hashed into a
few large blocks, which are saved once, and every pair of blocks meets in a task
without another copy of them (see ``functions.blocks``). A task multiplies its two blocks in NumPy tile by tile (terms
that many items share as a dense matrix product, the others by expanding pairs of
rows in bounded chunks) and emits either every positive pair or only each item's
local top n. Only those winners are shuffled; the final per-item top n over all
blocks is exact because every block applies the same total order (similarity
rounded to 9 decimals descending, then neighbour id ascending).

Items that share no term have similarity 0. When an item has fewer than n
positive neighbours, the list is padded with zero-similarity items by the same
order, which means the smallest other ids: it is enough to offer every item
the n + 1 smallest ids of the catalogue at similarity 0 (a fixed, tiny
broadcast), then keep the best entry per pair.

Two searches do less than the all-pairs product. Chosen films meet all others in the
same kind of blocks, which is exact. ``approx_similar_items`` looks for candidates among each film's
heaviest terms, then computes exact similarities for the best of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.blocks import block_of, meet, saved_blocks
from reelrank.functions.ranking import RANK_DECIMALS, rank_key, top_n_per_group
from reelrank.functions.tiles import BestPerRow, block_count, tiles

DEFAULT_NEIGHBOURS = 10
PAIR_CHUNK = 4_000_000
DENSE_SHARE = 0.005  # of the pairs of two blocks, those that must share a term to make it a dense column
MOST_DENSE_TERMS = 512

PAIR_SCHEMA = "item_id long, neighbor_id long, similarity double"


class _Block:
    """Item ids in ascending order with their sparse vectors, read from Arrow batches."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).sort_by("item_id").combine_chunks()
        terms, weights = (table[c].combine_chunks() for c in ("terms", "weights"))
        self.ids = table["item_id"].to_numpy()
        self.row = np.repeat(np.arange(len(self.ids)), terms.value_lengths().to_numpy())
        self.term, self.weight = terms.flatten().to_numpy(), weights.flatten().to_numpy()


def _common_terms(a: _Block, b: _Block) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], list[np.ndarray]]:
    """Both blocks' vectors over the terms they share: rare terms as (row, term, weight), frequent ones as dense columns.

    A frequent term costs less as a column of a matrix product than as pairs of rows.
    """
    terms, code = np.unique(np.concatenate([a.term, b.term]), return_inverse=True)
    codes = code[: len(a.term)], code[len(a.term) :]
    meetings = np.prod([np.bincount(c, minlength=len(terms)).astype(np.float64) for c in codes], axis=0)
    frequent = np.argsort(-meetings, kind="stable")[:MOST_DENSE_TERMS]
    frequent = frequent[meetings[frequent] > DENSE_SHARE * len(a.ids) * len(b.ids)]
    column = np.full(len(terms), -1)
    column[frequent] = np.arange(len(frequent))
    rare = (meetings > 0) & (column < 0)
    number = np.cumsum(rare) - 1
    sparse, dense = [], []
    for block, c in zip((a, b), codes):
        matrix = np.zeros((len(block.ids), len(frequent)))
        often, seldom = column[c] >= 0, rare[c]
        matrix[block.row[often], column[c[often]]] = block.weight[often]
        dense.append(matrix)
        sparse.append((block.row[seldom], number[c[seldom]], block.weight[seldom]))
    return sparse, dense


def _by_term(entries: tuple[np.ndarray, np.ndarray, np.ndarray], rows: slice, n_terms: int) -> tuple[np.ndarray, ...]:
    """The entries of some rows ordered by term, and where each term starts."""
    lo, hi = np.searchsorted(entries[0], (rows.start, rows.stop))
    row, term, weight = (x[lo:hi] for x in entries)
    order = np.argsort(term, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=n_terms))])
    return row[order] - rows.start, weight[order], starts


def _add_rare_terms(sims: np.ndarray, entries: tuple[np.ndarray, ...], others: tuple[np.ndarray, ...]) -> None:
    """Add the products of entries that share a term, at most about ``PAIR_CHUNK`` at a time."""
    row, term, weight = entries
    other_row, other_weight, starts = others
    count = starts[term + 1] - starts[term]
    total, flat, lo = np.cumsum(count), sims.reshape(-1), 0
    while lo < len(count):
        hi = max(lo + 1, int(np.searchsorted(total, (total[lo - 1] if lo else 0) + PAIR_CHUNK, "right")))
        c = count[lo:hi]
        mine = np.repeat(np.arange(lo, hi), c)
        theirs = np.arange(len(mine)) + np.repeat(starts[term[lo:hi]] - (np.cumsum(c) - c), c)
        np.add.at(flat, row[mine] * sims.shape[1] + other_row[theirs], weight[mine] * other_weight[theirs])
        lo = hi


def _similarity_tiles(a: _Block, b: _Block) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Similarities of two blocks, tile by tile; of a block with itself, each unordered pair of tiles once."""
    (sparse_a, sparse_b), (dense_a, dense_b) = _common_terms(a, b)
    n_terms = int(max(sparse_a[1].max(initial=-1), sparse_b[1].max(initial=-1))) + 1
    columns = [(cols, _by_term(sparse_b, cols, n_terms)) for cols in tiles(len(b.ids))]
    for rows in tiles(len(a.ids)):
        lo, hi = np.searchsorted(sparse_a[0], (rows.start, rows.stop))
        entries = sparse_a[0][lo:hi] - rows.start, sparse_a[1][lo:hi], sparse_a[2][lo:hi]
        for cols, others in columns:
            if a is b and cols.start < rows.start:
                continue
            sims = dense_a[rows] @ dense_b[cols].T
            _add_rare_terms(sims, entries, others)
            if a is b and cols == rows:
                np.fill_diagonal(sims, 0.0)
            yield rows, cols, sims


def _pairs(item: np.ndarray, neighbor: np.ndarray, sims: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(item), pa.array(neighbor), pa.array(sims)], names=["item_id", "neighbor_id", "similarity"])


def _pair_kernel(n: int | None, seeded: bool = False):
    """Function for one pair of blocks; ``n=None`` emits every positive pair.

    With ``seeded``, the first block holds copies of some items, and only these get
    neighbours.
    """

    def run(left: pa.Table, right: pa.Table | None) -> Iterator[pa.RecordBatch]:
        a = _Block(left.to_batches())
        b = a if right is None else _Block(right.to_batches())
        if n is None:
            for rows, cols, sims in _similarity_tiles(a, b):
                r, c = np.nonzero(np.round(sims, RANK_DECIMALS) > 0)
                left_ids, right_ids, found = a.ids[rows][r], b.ids[cols][c], sims[r, c]
                yield _pairs(left_ids, right_ids, found)
                if not (a is b and rows == cols):
                    yield _pairs(right_ids, left_ids, found)
            return
        smallest = 0.5 * 10.0**-RANK_DECIMALS  # rounds to 0
        best_a = BestPerRow(len(a.ids), n, above=smallest)
        if seeded:
            for rows, cols, sims in _similarity_tiles(a, b):
                _, r, c = np.intersect1d(a.ids[rows], b.ids[cols], assume_unique=True, return_indices=True)
                sims[r, c] = 0.0
                best_a.add(rows, b.ids[cols], sims)
            row, neighbor, found = best_a.result()
            yield _pairs(a.ids[row], neighbor, found)
            return
        best_b = best_a if a is b else BestPerRow(len(b.ids), n, above=smallest)
        for rows, cols, sims in _similarity_tiles(a, b):
            best_a.add(rows, b.ids[cols], sims)
            if not (a is b and rows == cols):
                best_b.add(cols, a.ids[rows], np.ascontiguousarray(sims.T))
        for block, best in ((a, best_a),) if a is b else ((a, best_a), (b, best_b)):
            row, neighbor, sims = best.result()
            yield _pairs(block.ids[row], neighbor, sims)

    return run


def term_vectors(weights: DataFrame) -> DataFrame:
    """``(item_id, terms, weights)``: each item's terms as 64-bit hashes, with their weights."""
    vectors = weights.groupBy("item_id").agg(F.collect_list(F.struct(F.xxhash64("term").alias("t"), "weight")).alias("v"))
    return vectors.select("item_id", F.col("v.t").alias("terms"), F.col("v.weight").alias("weights"))


def _blocked(weights: DataFrame, n: int | None, block_size: int | None, n_items: int | None = None) -> DataFrame:
    if n_items is None:
        n_items = weights.select("item_id").distinct().count()
    n_blocks = block_count(n_items, block_size, blocks=8)
    blocks = saved_blocks(term_vectors(weights), block_of("item_id", n_blocks))
    return meet(blocks, blocks, _pair_kernel(n), PAIR_SCHEMA)


def item_similarity(weights: DataFrame, block_size: int | None = None) -> DataFrame:
    """Every ordered pair of different items with cosine > 0 (after rounding to 9 decimals)."""
    return _blocked(weights, None, block_size)


def smallest_ids(items: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest distinct item ids: a bounded table offered to every item at similarity 0."""
    return items.select("item_id").distinct().orderBy("item_id").limit(n)


def similar_items(
    weights: DataFrame,
    items: DataFrame,
    n: int = DEFAULT_NEIGHBOURS,
    block_size: int | None = None,
    n_items: int | None = None,
) -> DataFrame:
    """The ``n`` nearest other items of every item in ``items``, zero-similarity padding included.

    ``weights`` are the TF-IDF rows; ``items`` lists every item with a document
    (possibly empty); ``n_items``, if known, sizes the blocks without a count.
    Output: ``item_id, rank, neighbor_id, similarity``.
    """
    return _padded_top(_blocked(weights, n, block_size, n_items), items.select("item_id").distinct(), items, n)


def similar_to_seeds(weights: DataFrame, items: DataFrame, seeds: DataFrame, n: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """The rows of ``similar_items`` for the distinct ``item_id`` values of ``seeds`` only.

    Blocks of seeds meet blocks of all items, so the work grows with the seeds times
    the items. Seeds that aren't in ``items`` give no rows.
    """
    chosen = items.select("item_id").join(seeds.select("item_id").distinct(), "item_id", "left_semi").distinct()
    n_seed_blocks, n_blocks = (block_count(df.count(), blocks=8) for df in (chosen, items))
    vectors = term_vectors(weights)
    asked = saved_blocks(vectors.join(chosen, "item_id", "left_semi"), block_of("item_id", n_seed_blocks))
    others = saved_blocks(vectors, block_of("item_id", n_blocks))
    found = meet(asked, others, _pair_kernel(n, seeded=True), PAIR_SCHEMA)
    return _padded_top(found, chosen, items, n)


def _padded_top(found: DataFrame, chosen: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """The ``n`` best neighbours of each chosen item, after adding the smallest ids at similarity 0."""
    pad = chosen.crossJoin(
        F.broadcast(smallest_ids(items, n + 1).select(F.col("item_id").alias("neighbor_id")))
    ).select("item_id", "neighbor_id", F.lit(0.0).alias("similarity"))
    nearest = top_n_per_group(found, ["item_id"], n, [rank_key("similarity").desc(), F.col("neighbor_id").asc()]).drop("rank")
    candidates = (
        nearest.unionByName(pad)
        .filter(F.col("item_id") != F.col("neighbor_id"))
        .groupBy("item_id", "neighbor_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    ranked = top_n_per_group(
        candidates, ["item_id"], n, [rank_key("similarity").desc(), F.col("neighbor_id").asc()]
    )
    return ranked.select("item_id", F.col("rank").cast("int"), "neighbor_id", "similarity")


def heaviest_terms(weights: DataFrame, coverage: float) -> DataFrame:
    """Each item's heaviest terms, as many as hold ``coverage`` of its squared weight."""
    before = Window.partitionBy("item_id").orderBy(F.col("weight").desc(), "term").rowsBetween(Window.unboundedPreceding, -1)
    squares = F.coalesce(F.sum(F.col("weight") * F.col("weight")).over(before), F.lit(0.0))
    return weights.select("item_id", "term", "weight", squares.alias("_before")).where(F.col("_before") < coverage).drop("_before")


def _exact_cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cosine of each row's two documents, given as lists of term codes and weights."""
    for batch in batches:
        sides = []
        for side in "ab":
            terms, weights = batch.column(f"terms_{side}"), batch.column(f"weights_{side}")
            sides.append((np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy()), terms.flatten().to_numpy(), weights.flatten().to_numpy()))
        row, term, weight = (np.concatenate(x) for x in zip(*sides))
        order = np.lexsort((term, row))
        row, term, weight = row[order], term[order], weight[order]
        same = np.flatnonzero((row[1:] == row[:-1]) & (term[1:] == term[:-1]))  # a term occurs once in either document
        found = np.bincount(row[same], weight[same] * weight[same + 1], batch.num_rows)
        yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(found)], names=["a", "b", "similarity"])


def approx_similar_items(weights: DataFrame, n: int = DEFAULT_NEIGHBOURS, coverage: float = 0.94, candidates: int = 40) -> DataFrame:
    """About the ``n`` nearest other items of every item, with exact similarities.

    Items that share some of their heaviest terms (``coverage`` of the squared
    weight) are candidates; the ``candidates`` with most in common there are
    compared exactly. On film documents about 95 % of the true nearest are found
    for about a sixth of the work of all pairs; higher values find more. No
    term's items are cut off. Items that share no heavy term aren't listed, so
    lists can be short. ``weights`` should be a saved table.
    """
    heavy = heaviest_terms(weights, coverage)
    common = _blocked(heavy, candidates, None).select(F.col("item_id").alias("a"), F.col("neighbor_id").alias("b"), F.col("similarity").alias("part"))
    best = top_n_per_group(common, ["a"], candidates, [rank_key("part").desc(), F.col("b").asc()])
    pairs = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    vectors = term_vectors(weights)
    side = lambda x: vectors.select(F.col("item_id").alias(x), F.col("terms").alias(f"terms_{x}"), F.col("weights").alias(f"weights_{x}"))
    exact = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_exact_cosines, "a long, b long, similarity double")
    both = exact.select(F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("neighbor_id"), "similarity"), F.struct(F.col("b").alias("item_id"), F.col("a").alias("neighbor_id"), "similarity"))).alias("p"))
    ranked = top_n_per_group(both.select("p.*"), ["item_id"], n, [rank_key("similarity").desc(), F.col("neighbor_id").asc()])
    return ranked.select("item_id", F.col("rank").cast("int"), "neighbor_id", "similarity")
