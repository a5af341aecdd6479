"""Readers and writers for the raw file formats the data arrives in.

Every reader passes a declared schema (nothing is inferred) and fails on a
missing path. The formats:

* double-colon text, one record per line, no header and no quoting
  (``id::title (year)::genre|genre`` and ``user::item::rating::epoch``);
* indented JSON arrays of nested records, one array per file, any number of
  files in a folder;
* column-oriented JSON ``{column: {row_key: value}}``;
* one JSON object keyed by an id, one value per key.

A JSON array file is parsed by one task (the format cannot be split), so large
inputs should arrive as many files; ``ingest`` converts each source once into
Parquet so later jobs read a splittable, column-pruned format.

Writes go to a temporary sibling folder and are renamed into place, so a
target folder is either absent or complete: ``write_if_absent`` can treat any
existing target (even an empty one) as done, and a rerun after a stop redoes
only what is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import schemas

TEXT_SEPARATOR = "::"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path`` (any Hadoop file system)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless ``path`` exists."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)


def read_double_colon(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """Headerless ``::``-separated lines with a declared schema; an empty field is NULL."""
    require_path(spark, path)
    return (
        spark.read.schema(schema)
        .option("sep", TEXT_SEPARATOR)
        .option("quote", "")
        .option("escape", "")
        .option("header", "false")
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_items(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Catalogue lines ``item_id::title_year::genre_text``."""
    return read_double_colon(spark, path, schemas.MOVIE_CATALOGUE, encoding)


def read_ratings(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Rating lines ``user_id::item_id::rating::ts``."""
    return read_double_colon(spark, path, schemas.RATING_LOG, encoding)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON arrays of objects (one per file, indented or not) as one row per element."""
    require_path(spark, path)
    return spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)


def read_json_columns(spark: SparkSession, path: str, columns: dict[str, T.DataType]) -> DataFrame:
    """A column-oriented document ``{column: {row_key: value}}`` as rows keyed by ``row_key``.

    Each column map is exploded into ``(row_key, value)`` rows and the columns
    are joined on the row key, so no map is searched key by key; a row key
    missing from one column gives NULL there.
    """
    require_path(spark, path)
    doc_schema = T.StructType([T.StructField(c, T.MapType(T.StringType(), t)) for c, t in columns.items()])
    doc = spark.read.schema(doc_schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    out = None
    for c in columns:
        part = doc.select(F.explode(F.col(c)).alias("_key", c)).select(
            F.col("_key").cast("bigint").alias("row_key"), c
        )
        out = part if out is None else out.join(part, "row_key", "full_outer")
    return out


def read_json_keyed(spark: SparkSession, path: str, value_schema: T.StructType, key: str = "key") -> DataFrame:
    """One JSON object keyed by id as one row per key: ``key`` and the value's fields."""
    require_path(spark, path)
    text = spark.read.option("wholetext", "true").text(path)
    parsed = text.select(F.explode(F.from_json("value", T.MapType(T.StringType(), value_schema))).alias(key, "_v"))
    return parsed.select(key, *[F.col(f"_v.{f.name}").alias(f.name) for f in value_schema.fields])


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` atomically: into a temporary sibling, then renamed into place.

    Raises ``FileExistsError`` if ``path`` appears meanwhile; the temporary
    folder this call made is then removed.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}._staging-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if fmt == "parquet":
        writer.parquet(staging)
    elif fmt == "json":
        writer.json(staging)
    else:
        raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'json'")
    src, fs = _hadoop_path(spark, staging)
    dst, _ = _hadoop_path(spark, path)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(dst) or not fs.rename(src, dst):
        fs.delete(src, True)
        raise FileExistsError(path)


def write_if_absent(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Save ``df`` unless something already exists at ``path``; return whether it wrote."""
    if path_exists(df.sparkSession, path):
        return False
    try:
        write_table(df, path, fmt)
    except FileExistsError:
        return False
    return True


def read_saved(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a table written by ``write_table``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path) if fmt == "parquet" else reader.json(path)
