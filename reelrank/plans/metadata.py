"""Queries that map, merge and re-key the film metadata.

The merge job saves its three derived tables (id map, merged metadata keyed by
metadata id, metadata re-keyed to catalogue ids) each only if its target is
absent, and every later step reads the saved table back: a rerun after a stop
writes only what is missing and builds on exactly what was saved before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import session
from reelrank.operators import analytics, enrichment
from reelrank.plans.catalogue import CLEANING_STEPS_SQL
from reelrank.plans.study import Study
from reelrank.sources import files


def flatten_search_results(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.flatten_search_results(Study(spark, folder).raw.title_search_pages)


def flatten_external_lists(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.flatten_external_lists(Study(spark, folder).raw.external_lists)


def first_record_per_id(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).first_attributes


def _saved(df: DataFrame, target: str) -> DataFrame:
    files.write_if_absent(df, target)
    return files.read_saved(df.sparkSession, target, df.schema)


def build_id_map(spark: SparkSession, folder: str) -> DataFrame:
    """The id map, saved to the shared work folder unless already there."""
    return _saved(Study(spark, folder).mapped_ids, f"{session.run_folder(spark, 'id_map')}/id_map")


def project_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).attributes


def extract_credits(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).credits("crew")


def extract_credits_from_cast(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).credits("cast")


def join_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Merged metadata keyed by metadata id, saved unless already there."""
    return _saved(Study(spark, folder).metadata, f"{session.run_folder(spark, 'metadata')}/metadata")


def rekey_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Merged metadata keyed by catalogue id, saved unless already there."""
    return _saved(Study(spark, folder).rekeyed_metadata, f"{session.run_folder(spark, 'rekeyed')}/rekeyed_metadata")


def build_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).interactions


def build_item_features(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).features


def find_by_title(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return analytics.find_by_title(enrichment.flatten_search_results(s.raw.title_search_pages), s.clean_items)


def missing_requests(study: Study) -> DataFrame:
    """``request, key``: what the outside film service was never asked for.

    Titles of cleaned films without a metadata id, records of films that its lists
    name, and credits and similar-film lists of mapped films. What was fetched and
    came back empty isn't missing.
    """
    raw, mapped = study.raw, study.id_map.select(F.col("meta_id").alias("id")).distinct()
    titles = study.clean_items.join(study.id_map, "item_id", "left_anti").where("title is not null").select(F.col("title").alias("key"))
    named = [table.select(F.explode("results").alias("r")).select(F.col("r.id").alias("id")) for table in (raw.title_search_pages, raw.external_lists)]
    records = named[0].unionByName(named[1]).where("id is not null").join(raw.movie_attributes.select("id"), "id", "left_anti")
    credits = mapped.join(raw.movie_credits.select("id"), "id", "left_anti")
    similar = mapped.join(raw.external_lists.select(F.col("seed_key").try_cast("bigint").alias("id")), "id", "left_anti")
    parts = {"title": titles, "record": records, "credits": credits, "similar": similar}
    keyed = [rows.select(F.lit(request).alias("request"), F.col(rows.columns[0]).cast("string").alias("key")) for request, rows in parts.items()]
    return reduce(DataFrame.unionByName, keyed).distinct()


def metadata_fetch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return missing_requests(Study(spark, folder))


def merge_metadata(study: Study, out_dir: str) -> DataFrame:
    """Run the merge into ``out_dir``; each table is written only if absent. Returns the re-keyed rows."""
    spark = study.spark
    id_map = _saved(study.mapped_ids, f"{out_dir}/id_map")
    attributes = enrichment.project_attributes(study.first_attributes, id_map)
    credits = enrichment.extract_credits(study.raw.in_file_order("movie_credits"), id_map)
    merged = _saved(enrichment.join_metadata(attributes, credits), f"{out_dir}/metadata")
    rekeyed = _saved(enrichment.rekey_metadata(merged, id_map), f"{out_dir}/rekeyed_metadata")
    return files.read_saved(spark, f"{out_dir}/rekeyed_metadata", rekeyed.schema)


def metadata_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """From raw metadata to catalogue-keyed merged metadata, saved under the shared work folder."""
    return merge_metadata(Study(spark, folder), session.run_folder(spark, "metadata_merge"))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

METADATA_STEPS_SQL = CLEANING_STEPS_SQL + r"""
, id_map AS (
    SELECT DISTINCT id AS meta_id, TRY_CAST(replace(imdb_id, 'tt', '') AS BIGINT) AS item_id
    FROM movie_attributes
    WHERE imdb_id IS NOT NULL AND imdb_id <> '' AND regexp_full_match(replace(imdb_id, 'tt', ''), '[0-9]+')
        AND TRY_CAST(replace(imdb_id, 'tt', '') AS BIGINT) IN (SELECT item_id FROM clean_items)
), attr_pos AS (
    SELECT *, row_number() OVER () AS pos FROM movie_attributes
), first_attr AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn FROM attr_pos) WHERE rn = 1
), attributes AS (
    SELECT id, title, runtime, original_language, popularity, budget,
        coalesce(list_filter(list_transform(production_companies, lambda x: x.name), lambda n: n IS NOT NULL), []::VARCHAR[]) AS production_companies,
        coalesce(list_filter(list_transform(production_countries, lambda x: x.name), lambda n: n IS NOT NULL), []::VARCHAR[]) AS production_countries,
        overview
    FROM first_attr WHERE id IN (SELECT meta_id FROM id_map)
), cred_pos AS (
    SELECT *, row_number() OVER () AS pos FROM movie_credits
), first_cred AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn FROM cred_pos
        WHERE id IN (SELECT meta_id FROM id_map)) WHERE rn = 1
), credits AS (
    SELECT id,
        coalesce(list_filter(list_transform("cast", lambda p: p.name), lambda n: n IS NOT NULL), []::VARCHAR[]) AS actors,
        coalesce(list_transform(list_filter(crew, lambda p: p.known_for_department = 'Directing' AND p.name IS NOT NULL), lambda p: p.name), []::VARCHAR[]) AS directors,
        coalesce(list_transform(list_filter(crew, lambda p: p.known_for_department = 'Writing' AND p.name IS NOT NULL), lambda p: p.name), []::VARCHAR[]) AS writers
    FROM first_cred
), metadata AS (
    SELECT a.*, c.actors, c.directors, c.writers FROM attributes a JOIN credits c ON a.id = c.id
), features AS (
    SELECT m.meta_id AS item_id, i.genres, i.release_year, md.title, md.runtime, md.original_language, md.popularity,
        md.budget, md.production_companies, md.production_countries, md.overview, md.actors, md.directors, md.writers
    FROM clean_items i JOIN id_map m ON m.item_id = i.item_id JOIN metadata md ON md.id = m.meta_id
), interactions AS (
    SELECT r.user_id, m.meta_id AS item_id, r.rating FROM clean_ratings r JOIN id_map m ON m.item_id = r.item_id
    WHERE r.rating IS NOT NULL
), titles AS (
    SELECT item_id, min(title) AS title FROM features GROUP BY item_id
)
"""

METADATA_FETCH_WORKLIST_SQL = METADATA_STEPS_SQL + """
SELECT DISTINCT 'title' AS request, title AS key FROM clean_items WHERE item_id NOT IN (SELECT item_id FROM id_map)
UNION ALL SELECT DISTINCT 'record', CAST(id AS VARCHAR) FROM (
    SELECT unnest(results).id AS id FROM title_search_pages UNION ALL SELECT unnest(results).id FROM external_lists)
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM movie_attributes)
UNION ALL SELECT DISTINCT 'credits', CAST(meta_id AS VARCHAR) FROM id_map WHERE meta_id NOT IN (SELECT id FROM movie_credits)
UNION ALL SELECT DISTINCT 'similar', CAST(meta_id AS VARCHAR) FROM id_map WHERE meta_id NOT IN (SELECT CAST(seed_key AS BIGINT) FROM external_lists)
"""

FLATTEN_SEARCH_RESULTS_SQL = """
SELECT r.id, r.title, r.release_date, r.popularity, r.vote_average, r.adult
FROM (SELECT unnest(results) AS r FROM title_search_pages)
"""

FLATTEN_EXTERNAL_LISTS_SQL = """
SELECT CAST(seed_key AS BIGINT) AS seed_id, CAST(position AS INTEGER) AS position, r.id, r.title, r.release_date
FROM (SELECT seed_key, unnest(range(1, len(results) + 1)) AS position, unnest(results) AS r FROM external_lists)
"""

FIRST_RECORD_PER_ID_SQL = """
SELECT * EXCLUDE (pos, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM movie_attributes)) WHERE rn = 1
"""

BUILD_ID_MAP_SQL = METADATA_STEPS_SQL + "SELECT meta_id, item_id FROM id_map"

PROJECT_ATTRIBUTES_SQL = METADATA_STEPS_SQL + "SELECT * FROM attributes"

EXTRACT_CREDITS_SQL = METADATA_STEPS_SQL + "SELECT * FROM credits"

EXTRACT_CREDITS_FROM_CAST_SQL = METADATA_STEPS_SQL + """
SELECT id,
    coalesce(list_filter(list_transform("cast", lambda p: p.name), lambda n: n IS NOT NULL), []::VARCHAR[]) AS actors,
    coalesce(list_transform(list_filter("cast", lambda p: p.name IS NOT NULL), lambda p: p.popularity), []::DOUBLE[]) AS actors_popularity,
    coalesce(list_transform(list_filter("cast", lambda p: p.known_for_department = 'Directing' AND p.name IS NOT NULL), lambda p: p.name), []::VARCHAR[]) AS directors,
    coalesce(list_transform(list_filter("cast", lambda p: p.known_for_department = 'Writing' AND p.name IS NOT NULL), lambda p: p.name), []::VARCHAR[]) AS writers
FROM first_cred
"""

JOIN_METADATA_SQL = METADATA_STEPS_SQL + "SELECT * FROM metadata"

REKEY_METADATA_SQL = METADATA_STEPS_SQL + """
SELECT m.item_id, md.* EXCLUDE (id) FROM metadata md JOIN id_map m ON m.meta_id = md.id
"""

METADATA_MERGE_JOB_SQL = REKEY_METADATA_SQL

BUILD_INTERACTIONS_SQL = METADATA_STEPS_SQL + "SELECT * FROM interactions"

BUILD_ITEM_FEATURES_SQL = METADATA_STEPS_SQL + "SELECT * FROM features"

FIND_BY_TITLE_SQL = CLEANING_STEPS_SQL + """
SELECT DISTINCT r.title, r.id FROM (SELECT unnest(results) AS r FROM title_search_pages)
WHERE r.title IN (SELECT title FROM clean_items)
"""
