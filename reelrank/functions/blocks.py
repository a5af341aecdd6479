"""Large blocks of rows that all meet each other without being copied in a shuffle.

Rows are dealt into blocks once. Each block is saved as one row that holds its Arrow
table, and a Cartesian product brings every pair of blocks to a task, which reads
both where they are saved. So what is written grows with the rows alone, however
many blocks there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank import session

_SCHEMA = "rows binary, block int"


def block_of(id_column: str, n_blocks: int) -> Column:
    """The block, from 0 to ``n_blocks - 1``, that an id is dealt to."""
    return F.pmod(F.xxhash64(id_column), F.lit(n_blocks)).cast("int")


def saved_blocks(rows: DataFrame, block: Column) -> DataFrame:
    """``(rows, block)``: the rows of each block as one Arrow stream, in a file of its own in a new shared folder."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, writer, number = pa.BufferOutputStream(), None, None
        for batch in batches:
            number = batch.column("block")[0] if number is None and batch.num_rows else number
            batch = batch.drop_columns(["block"])
            writer = writer or pa.ipc.new_stream(sink, batch.schema)
            writer.write_batch(batch)
        if number is not None:
            writer.close()
            yield pa.record_batch([pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([number.as_py()], pa.int32())], names=["rows", "block"])

    path = session.run_folder(rows.sparkSession, "blocks")
    packed = rows.withColumn("block", block).groupBy("block").applyInArrow(pack, schema=_SCHEMA)
    packed.write.partitionBy("block").parquet(path)
    return rows.sparkSession.read.schema(_SCHEMA).parquet(path)


def meet(left: DataFrame, right: DataFrame, kernel: Callable[[pa.Table, pa.Table | None], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Rows that ``kernel`` makes of every pair of a left and a right block.

    Blocks that meet themselves (``left is right``) come once per unordered pair,
    and a block alone with itself has ``None`` as its partner.
    """
    same = left is right
    a, b = (df.select(F.col("rows").alias(side), F.col("block").alias(f"block_{side}")) for df, side in ((left, "a"), (right, "b")))
    pairs = a.join(b.hint("shuffle_replicate_nl"), F.col("block_a") <= F.col("block_b") if same else F.lit(True))
    alone = F.col("block_a") == F.col("block_b") if same else F.lit(False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column("a"), batch.column("b")):
                yield from kernel(_table(x), _table(y) if y.is_valid else None)

    return pairs.select("a", F.when(~alone, F.col("b")).alias("b")).mapInArrow(run, schema)


def _table(cell: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(cell.as_buffer()).read_all()
