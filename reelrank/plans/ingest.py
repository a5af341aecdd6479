"""Converting the raw sources once into Parquet tables, resumably.

Each source is read with its declared schema from its raw form and written to
its own table with an atomic rename, so an output table is either absent or
complete. A rerun after a stop skips every table already present and writes
only the missing ones; a missing input path is an error.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.sources import files


def read_raw_source(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one raw source in its arrival format with its declared schema."""
    if name == "movie_catalogue":
        return files.read_items(spark, path)
    if name == "rating_log":
        return files.read_ratings(spark, path)
    if name == "external_lists":
        return files.read_json_keyed(spark, path, schemas.EXTERNAL_LIST_VALUE, key="seed_key").select(
            *schemas.EXTERNAL_LISTS.fieldNames()
        )
    if name in ("movie_attributes", "movie_credits", "title_search_pages"):
        return files.read_json_records(spark, path, schemas.RAW[name])
    raise ValueError(f"unknown source {name!r}")


def ingest_sources(spark: SparkSession, sources: Mapping[str, str], out_dir: str) -> DataFrame:
    """Write every source of ``sources`` (name to raw path) to ``out_dir/<name>`` unless present.

    Returns one row per source: ``source`` and ``n_rows`` of its written table.
    """
    for name, path in sources.items():
        files.require_path(spark, path)
    for name, path in sources.items():
        target = f"{out_dir}/{name}"
        if not files.path_exists(spark, target):
            files.write_if_absent(read_raw_source(spark, name, path), target)
    out = None
    for name in sources:
        n = files.read_saved(spark, f"{out_dir}/{name}").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        part = n.select(F.lit(name).alias("source"), "n_rows")
        out = part if out is None else out.unionByName(part)
    return out
