"""Enrichment: id mapping, nested metadata and credits, and the joins between them.

Two id spaces meet here. The catalogue uses ``item_id``; the metadata service
uses its own ``id`` and links to the catalogue only through the text
``imdb_id``. The id map is not forced one-to-one: an item may have two metadata
ids and the reverse.

"First record per id" uses the position in the stored file and a
``min_by`` aggregate, which combines partially on each map task: a metadata id
fetched many times never gathers all its copies into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_search_results(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``results``; empty pages give no rows."""
    return pages.select(F.inline("results"))


def build_id_map(attributes: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct ``(meta_id, item_id)`` pairs for catalogue items present in ``items``.

    ``imdb_id`` loses every ``tt``; what remains must be ASCII digits and is read
    as an integer. NULL, empty and malformed ids drop.
    """
    digits = F.replace(F.col("imdb_id"), F.lit("tt"), F.lit(""))
    mapped = (
        attributes.filter(F.col("imdb_id").isNotNull() & (F.col("imdb_id") != ""))
        .select(F.col("id").alias("meta_id"), digits.alias("digits"))
        .filter(F.col("digits").rlike(r"^[0-9]+\z"))
        .select("meta_id", F.col("digits").try_cast("bigint").alias("item_id"))
        .filter(F.col("item_id").isNotNull())
        .distinct()
    )
    return mapped.join(items.select("item_id").distinct(), "item_id", "left_semi").select("meta_id", "item_id")


def first_per_key(df: DataFrame, key: str, order_col: str = "file_order") -> DataFrame:
    """Keep the row with the smallest ``order_col`` for each ``key``; drops ``order_col``."""
    cols = [c for c in df.columns if c not in (key, order_col)]
    first = df.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(order_col)).alias("_first"))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in cols])


def names_of(list_col: str, keep=None) -> F.Column:
    """Element names of an array of structs, in stored order, NULL names out, NULL list as []."""
    names = F.filter(F.col(list_col), keep) if keep is not None else F.col(list_col)
    names = F.transform(names, lambda x: x["name"])
    return F.coalesce(F.filter(names, lambda n: n.isNotNull()), F.array().cast("array<string>"))


def project_attributes(first_records: DataFrame, id_map: DataFrame) -> DataFrame:
    """Mapped records with the nine attribute columns; company and country names as lists."""
    mapped = first_records.join(id_map.select(F.col("meta_id").alias("id")).distinct(), "id", "left_semi")
    return mapped.select(
        "id",
        "title",
        "runtime",
        "original_language",
        "popularity",
        "budget",
        names_of("production_companies").alias("production_companies"),
        names_of("production_countries").alias("production_countries"),
        "overview",
    )


def _known_for(dept: str):
    return lambda p: p["known_for_department"] == F.lit(dept)


def extract_credits(credits: DataFrame, id_map: DataFrame, source: str = "crew") -> DataFrame:
    """Cast names and the names of people known for directing and for writing.

    ``credits`` carries ``file_order``; the first record per mapped id is used.
    ``source="crew"`` takes directors and writers from the crew; ``"cast"`` takes
    them from the cast and adds ``actors_popularity`` aligned with ``actors``.
    Order and repeats are kept; the person's job on the film is not used.
    """
    mapped = credits.join(id_map.select(F.col("meta_id").alias("id")).distinct(), "id", "left_semi")
    first = first_per_key(mapped.select("id", "cast", "crew", "file_order"), "id")
    people = "crew" if source == "crew" else "cast"
    out = first.select(
        "id",
        names_of("cast").alias("actors"),
        names_of(people, _known_for("Directing")).alias("directors"),
        names_of(people, _known_for("Writing")).alias("writers"),
        F.coalesce(
            F.transform(F.filter(F.col("cast"), lambda p: p["name"].isNotNull()), lambda p: p["popularity"]),
            F.array().cast("array<double>"),
        ).alias("actors_popularity"),
    )
    if source == "crew":
        return out.drop("actors_popularity")
    return out.select("id", "actors", "actors_popularity", "directors", "writers")


def join_metadata(attributes: DataFrame, credits: DataFrame) -> DataFrame:
    """Inner join of projected attributes and extracted credits on the metadata id."""
    return attributes.join(credits, "id", "inner")


def rekey_metadata(metadata: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace the metadata id by the catalogue id, one row per map pair."""
    rest = [c for c in metadata.columns if c != "id"]
    pairs = id_map.select(F.col("meta_id").alias("id"), "item_id")
    return metadata.join(pairs, "id", "inner").select("item_id", *rest)


def build_interactions(ratings: DataFrame, id_map: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """User-item rating triples keyed by metadata id, with the rating columns ``keep`` names.

    NULL ratings and unmapped items drop; an item with two metadata ids doubles
    its ratings. The rating side is the large one and is probed against the map,
    whose keys are few per item.
    """
    return (
        ratings.filter(F.col("rating").isNotNull())
        .join(id_map, "item_id", "inner")
        .select("user_id", F.col("meta_id").alias("item_id"), "rating", *keep)
    )


def build_item_features(items: DataFrame, id_map: DataFrame, metadata: DataFrame) -> DataFrame:
    """Catalogue genres and year attached to merged metadata, keyed by metadata id."""
    meta_cols = [c for c in metadata.columns if c != "id"]
    return (
        items.select("item_id", "genres", "release_year")
        .join(id_map, "item_id", "inner")
        .join(metadata.withColumnRenamed("id", "meta_id"), "meta_id", "inner")
        .select(F.col("meta_id").alias("item_id"), "genres", "release_year", *meta_cols)
    )


def flatten_external_lists(lists: DataFrame) -> DataFrame:
    """One row per element of each external list, with its 1-based position."""
    return lists.select(
        F.col("seed_key").try_cast("bigint").alias("seed_id"), F.posexplode("results").alias("pos", "r")
    ).select(
        "seed_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("r.id").alias("id"),
        F.col("r.title").alias("title"),
        F.col("r.release_date").alias("release_date"),
    )
