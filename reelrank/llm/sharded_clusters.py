"""Lloyd's clustering with both vectors and centroids cut into blocks of dimensions.

Vectors are stored column-wise: a row holds one block of dimensions of some
hundred vectors. A task that reads a block needs only that block's slice of the
centroids, so neither a vector nor a centroid is ever whole anywhere. Partial
distances of the blocks are added by chunk, and each block moves its own slice.
All arithmetic is exact, on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import saved

CHUNK = 4096
COLUMNS = "chunk long, block int, values binary, size long"


def small(values: np.ndarray) -> np.ndarray:
    """The same integers in the narrowest type that holds them all."""
    if not values.size:
        return values.astype(np.int8)
    return values.astype(np.promote_types(np.min_scalar_type(values.min()), np.min_scalar_type(values.max())))


def packed(values: np.ndarray) -> bytes:
    """A type character and the bytes of the narrowest integers."""
    values = small(values)
    return values.dtype.char.encode() + values.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.dtype(chr(data[0])), offset=1).astype(np.int64)


def usable(vectors: DataFrame, dimensions: int, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """(id, point): vectors of the right length without null or non-finite components, as floor(scale * x)."""
    x = F.col(vector_column)
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    whole = vectors.where((F.size(x) == dimensions) & F.forall(x, finite))
    return whole.select(F.col(id_column).alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("point"))


def stored_columns(points: DataFrame, dimensions: int, width: int) -> DataFrame:
    """Cut points into chunks of rows and blocks of ``width`` dimensions, saved block by block; the ids go with block 0."""
    kind = points.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                n, edges = part.num_rows, range(0, dimensions, width)
                values = part.column("point").flatten().to_numpy().reshape(n, dimensions)
                ids = part.column("id")
                ids = pa.ListArray.from_arrays(pa.array([0, *[n] * len(edges)], pa.int32()), pa.concat_arrays([ids]))
                yield pa.record_batch({
                    "chunk": pa.array([chunk] * len(edges), pa.int64()), "block": pa.array(range(len(edges)), pa.int32()),
                    "values": pa.array([packed(values[:, k : k + width]) for k in edges], pa.binary()), "size": pa.array([n] * len(edges), pa.int64()), "ids": ids,
                })
                chunk += 1

    return saved(points.mapInArrow(cut, f"{COLUMNS}, ids array<{kind}>"), "columns")


def first_centroids(points: DataFrame, k: int, seed: int, width: int) -> DataFrame:
    """Slices (block, cluster, slice) of the ``k`` points whose ids, after the seed, have the smallest SHA-256."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = points.where("id is not null").select(order.alias("order"), "point").orderBy("order", "point").limit(k)
    numbered = chosen.agg(F.array_sort(F.collect_list(F.struct("order", "point"))).alias("all")).select(F.posexplode("all").alias("cluster", "one"))  # k rows
    blocks = F.sequence(F.lit(0), F.floor((F.size("one.point") - 1) / width).cast("int"))
    return numbered.select("cluster", "one.point", F.explode(blocks).alias("block")).select("block", "cluster", F.slice("point", F.col("block") * width + 1, width).alias("slice"))


def nearest(columns: DataFrame, slices: DataFrame) -> DataFrame:
    """(chunk, clusters, distances): the nearest centroid of each point of a chunk and its squared distance, both packed."""
    gathered = slices.groupBy("block").agg(F.transform(F.array_sort(F.collect_list(F.struct("cluster", "slice"))), lambda x: x["slice"]).alias("slices"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for values, slices, n in zip(batch.column("values"), batch.column("slices"), batch.column("size").to_pylist()):
                points, centres = unpacked(values.as_py()).reshape(n, -1), slices.values.flatten().to_numpy().reshape(len(slices), -1)
                parts.append(packed(np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)))
            yield pa.record_batch([batch.column("chunk"), batch.column("size"), pa.array(parts, pa.binary())], names=["chunk", "size", "partial"])

    def choose(group: pa.Table) -> pa.Table:
        n, total = group.column("size")[0].as_py(), 0
        for partial in group.column("partial"):
            total = total + unpacked(partial.as_py())
        total = total.reshape(n, -1)
        found = total.argmin(axis=1)  # the first of equals
        return pa.table({"chunk": group.column("chunk")[:1], "clusters": pa.array([packed(found)], pa.binary()), "distances": pa.array([packed(total[np.arange(n), found])], pa.binary())})

    partial = columns.select("block", "chunk", "values", "size").join(gathered, "block").select("chunk", "values", "size", "slices")
    return partial.mapInArrow(measure, "chunk long, size long, partial binary").groupBy("chunk").applyInArrow(choose, "chunk long, clusters binary, distances binary")


def moved(columns: DataFrame, slices: DataFrame, found: DataFrame) -> DataFrame:
    """Each block's slices after moving every centroid to the floor of its points' mean; those without points stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for block, values, clusters in zip(*(batch.column(x).to_pylist() for x in ("block", "values", "clusters"))):
                cluster = unpacked(clusters)
                points, size = unpacked(values).reshape(len(cluster), -1), int(cluster.max()) + 1
                counts, sums = np.bincount(cluster, minlength=size), np.zeros((size, points.shape[1]), np.int64)
                np.add.at(sums, cluster, points)
                old = totals.get(block)
                if old is not None:
                    short, long = sorted(((counts, sums), old), key=lambda x: len(x[0]))
                    counts, sums = long[0].copy(), long[1].copy()
                    counts[: len(short[0])] += short[0]
                    sums[: len(short[0])] += short[1]
                totals[block] = counts, sums
        rows = [(block, c, int(counts[c]), sums[c].tolist()) for block, (counts, sums) in totals.items() for c in np.flatnonzero(counts).tolist()]
        yield pa.RecordBatch.from_pylist([dict(zip(("block", "cluster", "n", "sums"), r)) for r in rows], pa.schema([("block", pa.int32()), ("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    sums = columns.select("chunk", "block", "values").join(found.select("chunk", "clusters"), "chunk").select("block", "values", "clusters").mapInArrow(add, "block int, cluster int, n long, sums array<long>")
    cells = sums.select("block", "cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("block", "cluster", "at").agg(F.sum("n").alias("n"), F.sum("part").alias("total"))
    means = cells.withColumn("mean", F.expr("(total - pmod(total, n)) div n")).groupBy("block", "cluster").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "mean"))), lambda x: x["mean"]).alias("mean"))
    return slices.join(means, ["block", "cluster"], "left").select("block", "cluster", F.coalesce("mean", "slice").alias("slice"))


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, width: int = 32, scale: int = 64, seed: int = 1, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Assign every usable vector to one of ``k`` clusters after ``rounds`` rounds of moving their centroids.

    Components count as floor(``scale`` * x); distances are squared and must fit
    64 bits, so components should stay below about 2**28 / ``scale``. Equal
    distances go to the cluster with the smaller number. Returns id, cluster,
    distance, cluster_inertia and inertia (distances summed over the cluster and
    over all) and centroid_sha256 (of the final components in decimal, joined by
    commas). Vectors of another length or with null, infinite or undefined
    components are left out; repeated rows each count; fewer than ``k`` vectors
    give fewer clusters, none an empty result. A null id is clustered but is no
    first centroid.
    """
    points = usable(vectors, dimensions, scale, id_column, vector_column)
    kind = points.schema["id"].dataType.simpleString()
    columns, slices = stored_columns(points, dimensions, width), saved(first_centroids(points, k, seed, width), "centroids")
    for _ in range(rounds):
        slices = saved(moved(columns, slices, nearest(columns, slices)), "centroids")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, clusters, distances in zip(batch.column("ids"), batch.column("clusters").to_pylist(), batch.column("distances").to_pylist()):
                yield pa.record_batch([ids.values, pa.array(unpacked(clusters), pa.int32()), pa.array(unpacked(distances))], names=["id", "cluster", "distance"])

    placed = columns.where("block = 0").select("chunk", "ids").join(nearest(columns, slices), "chunk").select("ids", "clusters", "distances")
    placed = saved(placed.mapInArrow(spread, f"id {kind}, cluster int, distance long"), "clusters")
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    whole = slices.groupBy("cluster").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("block", "slice"))), lambda x: x["slice"])).alias("centroid"))
    digests = whole.select("cluster", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    summary = F.broadcast(inertia.crossJoin(total).join(digests, "cluster"))  # one row a cluster
    return placed.join(summary, "cluster").select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
