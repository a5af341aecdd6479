"""Loading the raw tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file (or folder) read with its declared
schema, so a scan reads only the columns and row groups a plan asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(schemas.RAW[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table_in_file_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table with ``file_order``: its position in the stored files.

    The position is (file path, row index within the file), exposed as one
    sortable struct. It is exact and deterministic, so "first in file order"
    needs no collection to the driver and no global sort.
    """
    df = spark.read.schema(schemas.RAW[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.withColumn(
        "file_order",
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


class RawTables:
    """The six raw sources of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def in_file_order(self, name: str) -> DataFrame:
        return read_table_in_file_order(self.spark, self.folder, name)
