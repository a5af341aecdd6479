"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Documents that could be similar meet on their rarest shingles. An R-tree over
count vectors (how many of a document's shingles fall into each hash group)
bounds the overlap of whole boxes of documents by summed coordinate minima and
by what is left of each set from the shared shingle on. Only the pairs that
survive are compared shingle by shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.components import components
from reelrank.llm.storage import bit_filter, passes, saved
from reelrank.llm.words import SPACED, chunks, hash_words, runs, shingles

WIDTH = 5
GROUPS = 256
CENTRES = 8
SKETCH_BITS = 18
LEAF = 16
BLOCK = 1000


def similar(overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes a and b with this overlap have a Jaccard similarity of at least 3/4."""
    return 7 * overlap >= 3 * (a + b)


def behind(size):
    """How many shingles of a set of this size follow its rare ones, of which similar sets share at least one."""
    return (3 * size + 3) // 4 - 1


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct hashes of all runs of five words of each text; a shorter text is one run."""
    words = hash_words(texts, SPACED)
    values, first = shingles(words, WIDTH)
    edges = np.searchsorted(first, words.rows)
    sets = [np.unique(values[a:b]) for a, b in zip(edges, edges[1:])]
    for r in np.flatnonzero((words.counts > 0) & (words.counts < WIDTH)):
        sets[r] = runs(words.hashes, words.rows[r : r + 1], int(words.counts[r]))
    return sets


def node_of(shingled: np.ndarray) -> int:
    """A name for a set: texts with equal sets are one node."""
    return int.from_bytes(hashlib.blake2b(shingled.tobytes(), digest_size=8).digest(), "little", signed=True)


def groups_of(shingled: np.ndarray) -> np.ndarray:
    """The count vector: how many shingles fall into each hash group."""
    return np.bincount((shingled % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def packed(counts: np.ndarray) -> bytes:
    """A count vector in as few bytes as its largest count and an entropy code allow."""
    return zstandard.ZstdCompressor(level=1).compress(counts.astype(np.min_scalar_type(int(counts.max()))).tobytes())


def unpacked(vectors: list[bytes]) -> np.ndarray:
    """Packed count vectors as rows of a matrix."""
    unpack = zstandard.ZstdDecompressor().decompress
    whole = [unpack(x) for x in vectors]
    return np.stack([np.frombuffer(x, f"u{len(x) // GROUPS}") for x in whole]).astype(np.int32)


def close_pairs(points: np.ndarray, sizes: np.ndarray, left: np.ndarray, sharing: np.ndarray, parts: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Pairs of points of different parts that could be similar and have no rarer shingle in common.

    ``left`` counts a set's shingles from the one that all points share on, in
    order of rarity, and ``sharing`` its rare shingles that any other set has too.
    ``sides`` are 0, or 1 and 2 where only pairs across the two are looked for.

    Builds an R-tree bottom up over points in order of side, part and size, then
    descends into pairs of boxes from the root. A pair of boxes goes when all its
    points are of one part, or when what is left, the rare shingles in company or
    the minima of the upper corners don't reach the overlap that the smallest
    sizes need.
    """
    order = np.lexsort((sizes, parts, sides))
    across = sides.max() > 0
    columns = (points, sizes, sizes, left, sharing, parts, parts, sides, sides)
    bounds = (np.maximum, np.minimum, np.maximum, np.maximum, np.maximum, np.minimum, np.maximum, np.minimum, np.maximum)
    levels = [tuple(x[order] for x in columns)]
    while len(levels[-1][0]) > 1:
        at = np.arange(0, len(levels[-1][0]), LEAF)
        levels.append(tuple(bound.reduceat(x, at) for bound, x in zip(bounds, levels[-1])))
    a = b = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        top, low, high, rest, company, first, last, side, other = levels[depth]
        kept = []
        for some in np.array_split(np.arange(len(a)), len(a) // 100_000 + 1):
            x, y = a[some], b[some]
            fits = (x <= y) & ~((first[x] == last[x]) & (first[y] == last[y]) & (first[x] == first[y]))
            if across:
                fits &= np.minimum(side[x], side[y]) < np.maximum(other[x], other[y])
            x, y = x[fits], y[fits]
            common = np.minimum(company[x], company[y]) + behind(np.maximum(high[x], high[y]))
            fits = similar(np.minimum(np.minimum(rest[x], rest[y]), common), low[x], low[y])
            x, y = x[fits], y[fits]
            near = similar(np.minimum(top[x], top[y]).sum(axis=1), low[x], low[y])
            kept.append((x[near], y[near]))
        a, b = (np.concatenate(side) for side in zip(*kept))
        if depth:
            below = len(levels[depth - 1][0])
            child = np.arange(LEAF)
            a, b = (x.ravel() for x in np.broadcast_arrays((a[:, None] * LEAF + child)[:, :, None], (b[:, None] * LEAF + child)[:, None, :]))
            inside = (a < below) & (b < below)
            a, b = a[inside], b[inside]
    return np.stack([order[a], order[b]], axis=1)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Size of each document's shingle set and the smallest id that it is linked to, over any number of links.

    Returns id, n_shingles and component_id, one row per input row. Two texts are
    linked at a Jaccard similarity of 0.75 or more. Null, empty and blank texts
    have no shingles and stay alone. Sets are named by 64-bit hashes.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(F.col(id_column)).alias("at"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in chunks(batches):
            values, _ = shingles(hash_words(batch.column("text"), SPACED), WIDTH)
            counts += np.bincount((values >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=1 << SKETCH_BITS)
        held = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": pa.array(held), "n": pa.array(counts[held])})

    # How common shingles are, by hash bucket: a table of fixed size that puts widespread passages last.
    common = np.zeros(1 << SKETCH_BITS, np.uint64)
    totals = texts.select("text").mapInArrow(sketch, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    common[totals["bucket"].to_numpy(np.int64)] = np.argsort(np.argsort(totals["n"].to_numpy(), kind="stable"), kind="stable").astype(np.uint64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = shingle_sets(batch.column("text"))
            yield pa.record_batch({
                "id": batch.column("id"), "at": batch.column("at"), "node": pa.array([node_of(x) for x in sets], pa.int64()),
                "n": pa.array([len(x) for x in sets], pa.int64()), "counts": pa.array([packed(groups_of(x)) for x in sets], pa.binary()),
            })

    kind = texts.schema["id"].dataType.simpleString()
    described = saved(texts.mapInArrow(describe, f"id {kind}, at long, node long, n long, counts binary"), "shingled")

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()  # equal sets of one task post once
        for batch in chunks(batches):
            tokens, nodes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
            for shingled in shingle_sets(batch.column("text")):
                if len(shingled) and (node := node_of(shingled)) not in known:
                    known.add(node)
                    rarity = common[(shingled >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                    needed = len(shingled) - behind(len(shingled))
                    tokens.append(shingled[np.argsort(rarity, kind="stable")[:needed]])
                    nodes.append(np.full(needed, node))
                    places.append(np.arange(needed, dtype=np.int32))
            yield pa.record_batch({"token": pa.array(np.concatenate(tokens).view(np.int64)), "node": pa.array(np.concatenate(nodes)), "place": pa.array(np.concatenate(places))})

    alike = Window.partitionBy("token")
    postings = texts.select("text").mapInArrow(post, "token long, node long, place int")
    met = postings.withColumn("low", F.min("node").over(alike)).withColumn("high", F.max("node").over(alike))
    meetings = saved(met.where("low < high").select("token", "node", "place").distinct(), "meetings")
    # Shingles on which the same documents meet are looked at once, at the rarest, and count as often as they are.
    company = meetings.groupBy("token").agg(F.bit_xor(F.xxhash64("node")).alias("all"), F.count("*").alias("size"), F.min("node").alias("low"), F.min("place").alias("place"))
    once = company.groupBy("all", "size", "low").agg(F.min_by("token", "place").alias("token"), F.count("*").alias("times")).select("token", "times", "size")
    shared = saved(meetings.join(once, "token"), "shared-shingles")
    first = described.groupBy("node").agg(F.min("at").alias("at"))
    vectors = described.groupBy("node").agg(F.min(F.struct("n", "counts")).alias("v")).select("node", "v.*")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of nodes that are similar, compared shingle by shingle."""
        named = pairs
        for side in "ab":
            named = named.join(first.select(F.col("node").alias(side), F.col("at").alias(f"at_{side}")), side)
        named = saved(named, "pairs")
        wanted = bit_filter(named.select(F.col("at_a").alias("at")).union(named.select("at_b")), "at")

        def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                batch = batch.filter(pa.array(passes(wanted, batch.column("at").to_numpy().view(np.uint64))))
                sets = shingle_sets(batch.column("text")) if batch.num_rows else []
                yield pa.record_batch({"at": batch.column("at"), "node": pa.array([node_of(x) for x in sets], pa.int64()), "shingles": pa.array([x.tobytes() for x in sets], pa.binary())})

        sets = texts.select("at", "text").mapInArrow(collect, "at long, node long, shingles binary")
        side = lambda x: sets.select(F.col("at").alias(f"at_{x}"), F.col("node").alias(x), F.col("shingles").alias(f"set_{x}"))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = []
                for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                    x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                    kept.append(bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))))
                yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(kept, pa.bool_()))

        return saved(named.join(side("a"), ["at_a", "a"]).join(side("b"), ["at_b", "b"]).select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long"), "links")

    # Large groups of near copies first grow together: every node is compared with the few centres it meets most often.
    # A copy with many changes has rare shingles of its own, so the text that the others come from shares the most of them.
    sharing = shared.groupBy("node").agg(F.sum("times").alias("sharing"))
    central = alike.orderBy(F.desc("sharing"), "node")
    centres = shared.join(sharing, "node").withColumn("rank", F.row_number().over(central)).where(F.col("rank") <= CENTRES).select("token", F.col("node").alias("b"))
    often = shared.join(centres, "token").where("node != b").groupBy(F.col("node").alias("a"), "b").agg(F.sum("times").alias("times"))
    ranked = often.withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("times"), "b"))).where(F.col("rank") <= CENTRES).drop("rank")
    for side in "ab":
        ranked = ranked.join(vectors.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("counts").alias(f"counts_{side}")), side)

    # Any shingles that a pair shares besides ``times`` lie behind the rare ones of one of them, so the rest of its set bounds them.
    rest = F.ceil(F.greatest("n_a", "n_b") * 0.75) - 1
    ranked = ranked.where(7 * (F.col("times") + rest) >= 3 * (F.col("n_a") + F.col("n_b")))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (batch.column(f"n_{x}").to_numpy() for x in "ab")
                overlap = np.minimum(*(unpacked(batch.column(f"counts_{x}").to_pylist()) for x in "ab")).sum(axis=1)
                yield batch.select(["a", "b"]).filter(pa.array(similar(overlap, a, b)))

    spokes = linked(ranked.select("a", "b", "n_a", "n_b", "counts_a", "counts_b").mapInArrow(bound, "a long, b long"))
    parts = components(spokes)

    # Then the R-tree finds all pairs that share a rare shingle and lie in different parts.
    known = vectors.select("node", "n").join(sharing, "node").join(parts, "node", "left").select("node", "n", "sharing", F.coalesce("root", "node").alias("part"))
    placed = saved(shared.join(known, "node").select("token", "size", "node", "part", "n", (F.col("n") - F.col("place")).alias("left"), "sharing"), "placed")
    points = blocks(placed).join(vectors.select("node", "counts"), "node")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_block(batches):
            nodes, *traits = (group.column(x).to_numpy() for x in ("node", "n", "left", "sharing", "part", "side"))
            found = close_pairs(unpacked(group.column("counts").to_pylist()), *traits)
            for some in np.array_split(found, len(found) // 100_000 + 1):
                a, b = nodes[some[:, 0]], nodes[some[:, 1]]
                yield pa.record_batch({"a": pa.array(np.maximum(a, b)), "b": pa.array(np.minimum(a, b))})

    candidates = points.repartition("block").sortWithinPartitions("block").mapInArrow(search, "a long, b long").distinct()
    links = spokes.union(linked(candidates))

    named = described.groupBy("node").agg(F.min("id").alias("id")).join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = named.groupBy("root").agg(F.min("id").alias("component_id"))
    member = saved(named.select("node", "root").join(lowest, "root").select("node", "component_id"), "members")
    result = described.select("id", "n", "node").join(member, "node")
    return result.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def blocks(placed: DataFrame) -> DataFrame:
    """The rows of each meeting that could find a partner there, by ``block``: what one search takes at once.

    A meeting of up to ``BLOCK`` rows is one block. Larger ones are dealt into cells
    by size and part, and each pair of cells that could hold a similar pair is a
    block of its own with two sides, so no task has to take a whole meeting.
    """
    fits = lambda left, a, b: 7 * F.col(left) >= 3 * (F.col(a) + F.col(b))
    extent = (F.min("n").alias("low"), F.max("left").alias("most"))
    meeting = placed.groupBy("token").agg(*extent, F.min("part").alias("one"), F.max("part").alias("other")).where("one < other")
    able = placed.join(meeting, "token").where(fits("left", "n", "low") & fits("most", "n", "low")).drop("low", "most", "one", "other")
    columns = ["node", "part", "n", "left", "sharing"]
    small = able.where(F.col("size") <= BLOCK).select(F.xxhash64("token").alias("block"), F.lit(0).alias("side"), *columns)

    # Sizes of similar sets differ by a third at most, so they are in the same band or in adjoining ones.
    large = able.where(F.col("size") > BLOCK).withColumn("band", F.floor(F.log("n") / F.log(F.lit(4 / 3))))
    held = large.groupBy("token", "band", "part").agg(F.count("*").alias("rows")).withColumn("owner", F.when(F.col("rows") > BLOCK, F.col("part")).otherwise(0))
    rows = held.groupBy("token", "band", "owner").agg(F.sum("rows").alias("rows"))
    owned = held.select("token", "band", "part", "owner").join(rows, ["token", "band", "owner"])
    cell = F.xxhash64("token", "band", "owner", F.pmod(F.xxhash64("node"), F.ceil(F.col("rows") / BLOCK)))
    dealt = large.join(owned, ["token", "band", "part"]).withColumn("cell", cell)
    cells = dealt.groupBy("token", "band", "owner", "cell").agg(*extent)
    a, b = (cells.select("token", *(F.col(x).alias(f"{x}_{side}") for x in ("band", "owner", "cell", "low", "most"))) for side in "ab")
    near = (F.abs(F.col("band_a") - F.col("band_b")) <= 1) & ((F.col("owner_a") != F.col("owner_b")) | (F.col("owner_a") == 0))
    pairs = a.join(b, "token").where((F.col("cell_a") <= F.col("cell_b")) & near & fits("most_a", "low_a", "low_b") & fits("most_b", "low_a", "low_b"))
    block = F.xxhash64("cell_a", "cell_b").alias("block")
    sides = pairs.select(block, F.when(F.col("cell_a") < F.col("cell_b"), 1).otherwise(0).alias("side"), F.col("cell_a").alias("cell"), F.col("low_b").alias("low"), F.col("most_b").alias("most"))
    sides = sides.union(pairs.where("cell_a < cell_b").select(block, F.lit(2), "cell_b", "low_a", "most_a"))
    return small.union(dealt.join(sides, "cell").where(fits("left", "n", "low") & fits("most", "n", "low")).select("block", "side", *columns))


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole groups of equal ``block`` from sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        names = batch.column("block").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(names)) + 1).tolist(), len(names)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if held and held[0].column("block")[0].as_py() != names[start]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.concat_batches(held)
