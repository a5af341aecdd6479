"""Tables written once into the shared work folder, which cuts lineage and survives lost executors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import run_folder


def saved(table: DataFrame, job: str) -> DataFrame:
    """Write ``table`` as Parquet into a new shared folder and return it as read from there."""
    spark = table.sparkSession
    path = run_folder(spark, job)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def folder_table(spark, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one Parquet file or folder per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


FILTER_BITS = 22


def bit_filter(table: DataFrame, column: str) -> np.ndarray:
    """One bit per value of the upper ``FILTER_BITS`` bits of a column of 64-bit hashes: a filter of fixed size.

    Rows that pass may still be missing from the table, so an exact join follows.
    """
    place = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {64 - FILTER_BITS}) & 31 as int))")
    bits = np.zeros(1 << FILTER_BITS, bool)
    for row in table.groupBy(F.shiftright(place, 5).alias("group")).agg(F.bit_or(bit).alias("bits")).collect():  # at most 2**17 rows
        bits[32 * row["group"] : 32 * row["group"] + 32] = [row["bits"] >> k & 1 for k in range(32)]
    return bits


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit hashes pass the filter."""
    return bits[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]


def may_hold(bits: np.ndarray, hashed: Column) -> Column:
    """Whether a 64-bit hash passes the filter, as an expression that needs no Python on the executors."""
    groups = np.packbits(bits.reshape(-1, 32), axis=1, bitorder="little").view("<u4").ravel()
    table = F.split(F.lit(",".join(map(str, groups.tolist()))), ",").cast("array<bigint>")  # folded into one constant
    place = F.shiftrightunsigned(hashed, 64 - FILTER_BITS)
    return F.getbit(F.get(table, F.shiftright(place, 5).cast("int")), place.bitwiseAND(F.lit(31)).cast("int")) == 1


def may_be_among(chosen: DataFrame) -> Column:
    """Whether the column ``id`` of another table may be an ``id`` of ``chosen``; both have the same type."""
    bits = bit_filter(chosen.select(F.xxhash64("id").alias("hash")), "hash")
    return F.col("id").isNotNull() & may_hold(bits, F.xxhash64("id"))


def texts_of(documents: DataFrame, chosen: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The columns of ``chosen``, whose ``id`` names documents, with the ``text`` of each; null texts are empty.

    However many ids there are, they needn't fit one machine: Spark joins both tables,
    and a filter of fixed size keeps most other texts from being moved for it.
    """
    chosen = chosen.withColumn("id", F.col("id").cast(documents.schema[id_column].dataType))
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.where(may_be_among(chosen)).join(chosen, "id")
