"""Audit of the raw tables: bad rows are counted by problem and set aside with all their problems."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import session
from reelrank.operators import audit, cleaning
from reelrank.plans.study import Study
from reelrank.sources import files

NAMES = {
    "movie_catalogue": ("repeated_row", "no_genre", "no_year"),
    "rating_log": ("repeated_row", "no_rating", "off_scale", "unknown_item"),
    "movie_attributes": ("repeated_id", "no_link"),
    "movie_credits": ("repeated_id", "unknown_film"),
}


def tagged_sources(study: Study) -> dict[str, DataFrame]:
    """Every row of the four raw tables with its problems."""
    raw = study.raw
    catalogue = cleaning.parse_title_year(audit.numbered_copies(raw.movie_catalogue))
    items = study.cut(raw.movie_catalogue.select("item_id").distinct(), "catalogue_ids")
    films = study.cut(raw.movie_attributes.select("id").distinct(), "film_ids")
    ratings = audit.marked_known(audit.numbered_copies(raw.rating_log), "item_id", items)
    attributes = audit.marked_first(raw.in_file_order("movie_attributes"), "id", "file_order")
    credits = audit.marked_known(audit.marked_first(raw.in_file_order("movie_credits"), "id", "file_order"), "id", films)
    repeated = F.col("copy") > 1
    linked = F.coalesce(F.replace("imdb_id", F.lit("tt"), F.lit("")).rlike(r"\A[0-9]+\z"), F.lit(False))
    checks = {
        "movie_catalogue": (catalogue, (repeated, F.col("genre_text").isNull(), F.col("release_year").isNull())),
        "rating_log": (ratings, (repeated, F.col("rating").isNull(), ~F.col("rating").between(1, 10), ~F.col("is_known"))),
        "movie_attributes": (attributes, (~F.col("is_first"), ~linked)),
        "movie_credits": (credits, (~F.col("is_first"), ~F.col("is_known"))),
    }
    return {name: audit.with_problems(rows, dict(zip(NAMES[name], found)), getattr(raw, name).columns) for name, (rows, found) in checks.items()}


def audit_raw_data(study: Study, out_dir: str) -> DataFrame:
    """Save ``quarantine/<source>`` and ``accepted/<source>`` under ``out_dir`` and return the counts by problem.

    A bad row is quarantined once with all its problems; together the two tables
    equal the source. Tables that exist already are kept. Every source and problem
    is reported, with 0 rows if there are none and no share if the source is empty.
    """
    counts = []
    for source, tagged in tagged_sources(study).items():
        tagged = study.cut(tagged, f"tagged_{source}")
        files.write_if_absent(tagged.where(F.size(audit.PROBLEMS) > 0), f"{out_dir}/quarantine/{source}")
        files.write_if_absent(tagged.where(F.size(audit.PROBLEMS) == 0).drop(audit.PROBLEMS), f"{out_dir}/accepted/{source}")
        counts.append(audit.problem_counts(tagged, source, NAMES[source]))
    return reduce(DataFrame.unionByName, counts)


def raw_data_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit_raw_data(Study(spark, folder), session.run_folder(spark, "audit"))


#: The same counts in plain SQL over the raw tables.
RAW_DATA_AUDIT_SQL = r"""
WITH counts AS (
    SELECT 'movie_catalogue' AS source, 'repeated_row' AS problem, (SELECT count(*) FROM movie_catalogue) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_catalogue)) AS n
    UNION ALL SELECT 'movie_catalogue', 'no_genre', count(*) FROM movie_catalogue WHERE genre_text IS NULL
    UNION ALL SELECT 'movie_catalogue', 'no_year', count(*) FROM movie_catalogue WHERE NOT regexp_matches(title_year, '\s\([0-9]+\)')
    UNION ALL SELECT 'rating_log', 'repeated_row', (SELECT count(*) FROM rating_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rating_log))
    UNION ALL SELECT 'rating_log', 'no_rating', count(*) FROM rating_log WHERE rating IS NULL
    UNION ALL SELECT 'rating_log', 'off_scale', count(*) FROM rating_log WHERE rating < 1 OR rating > 10
    UNION ALL SELECT 'rating_log', 'unknown_item', count(*) FROM rating_log WHERE item_id NOT IN (SELECT item_id FROM movie_catalogue)
    UNION ALL SELECT 'movie_attributes', 'repeated_id', count(*) - count(DISTINCT id) FROM movie_attributes
    UNION ALL SELECT 'movie_attributes', 'no_link', count(*) FROM movie_attributes WHERE NOT regexp_full_match(replace(coalesce(imdb_id, ''), 'tt', ''), '[0-9]+')
    UNION ALL SELECT 'movie_credits', 'repeated_id', count(*) - count(DISTINCT id) FROM movie_credits
    UNION ALL SELECT 'movie_credits', 'unknown_film', count(*) FROM movie_credits WHERE id NOT IN (SELECT id FROM movie_attributes)
), totals AS (
    SELECT 'movie_catalogue' AS source, count(*) AS total FROM movie_catalogue UNION ALL SELECT 'rating_log', count(*) FROM rating_log
    UNION ALL SELECT 'movie_attributes', count(*) FROM movie_attributes UNION ALL SELECT 'movie_credits', count(*) FROM movie_credits
)
SELECT source, problem, n AS n_rows, CASE WHEN total > 0 THEN n / total END AS share FROM counts JOIN totals USING (source)
"""
