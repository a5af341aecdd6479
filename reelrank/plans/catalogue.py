"""Queries over the catalogue and the rating log: cleaning stages and descriptive analytics.

Each function takes a session and the folder holding the raw Parquet tables and
returns the query's DataFrame. The ``*_SQL`` constants state the same results
in plain SQL over the raw tables (as views named after them); the tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from reelrank import schemas, session
from reelrank.functions.ranking import rank_key, top_n
from reelrank.operators import analytics, popularity
from reelrank.plans.study import Study
from reelrank.sources import files


def dedup_catalogue_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows without exact repeats."""
    return Study(spark, folder).distinct_catalogue


def split_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalogue rows with their genre lists; rows without genres drop."""
    return Study(spark, folder).split_catalogue.select("item_id", "title_year", "genres")


def drop_rare_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose every genre occurs at least 20 times over all rows' lists."""
    return Study(spark, folder).common_genre_catalogue.select("item_id", "title_year", "genres")


def parse_title_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with the title split into name and release year."""
    return Study(spark, folder).parsed_catalogue


def filter_release_years(spark: SparkSession, folder: str) -> DataFrame:
    """Rows released from 2014 to 2017."""
    return Study(spark, folder).year_catalogue


def ratings_of_known_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows whose item survived the catalogue filters."""
    return Study(spark, folder).known_ratings


def keep_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows of users with at least 20 rows after the item filter."""
    return Study(spark, folder).clean_ratings


def keep_rated_items(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered catalogue rows that kept at least one rating."""
    return Study(spark, folder).clean_items


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    target = f"{session.run_folder(spark, job)}/{job}"
    files.write_table(df, target)
    return files.read_saved(spark, target, df.schema)


def clean_items(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned catalogue, written to the shared work folder and read back."""
    return _written(spark, Study(spark, folder).clean_items, "clean_items")


def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned rating log, written to the shared work folder and read back."""
    return _written(spark, Study(spark, folder).clean_ratings, "clean_ratings")


def funnel(study: Study) -> DataFrame:
    """Rows and users kept by each cleaning stage; the rating log is counted in one scan."""
    ratings = analytics.user_stage_counts(study.user_activity, study.min_user_ratings, ("raw", "ratings_of_known_items", "keep_active_users"))
    items = analytics.stage_counts([
        ("items", 1, "raw", study.raw.movie_catalogue),
        ("items", 2, "dedup_catalogue_rows", study.distinct_catalogue),
        ("items", 3, "split_genres", study.split_catalogue),
        ("items", 4, "drop_rare_genres", study.common_genre_catalogue),
        ("items", 5, "filter_release_years", study.year_catalogue),
        ("items", 6, "keep_rated_items", study.clean_items),
    ])
    return analytics.with_shares(items.unionByName(ratings))


def retention_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel(Study(spark, folder))


def genre_distribution(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return analytics.genre_distribution(s.clean_items).select(
        "genre", F.col("n").cast("bigint"), F.col("rank").cast("int")
    )


def genre_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.genre_indicators(Study(spark, folder).clean_items)


def genre_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.genre_correlation(Study(spark, folder).clean_items)


def items_per_year(spark: SparkSession, folder: str) -> DataFrame:
    out = analytics.items_per_year(Study(spark, folder).parsed_catalogue)
    return out.select(F.col("release_year").cast("int"), F.col("n_items").cast("bigint"))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return analytics.rating_distribution(s.clean_items, s.clean_ratings)


def top_perfect_titles(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return analytics.top_perfect_titles(s.clean_items, s.clean_ratings)


def ratings_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).ratings_per_user.select("user_id", F.col("n_ratings").cast("bigint"))


def user_activity_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.user_activity_stats(Study(spark, folder).ratings_per_user)


def activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.activity_histogram(Study(spark, folder).ratings_per_user, 20)


def activity_histogram_zoomed(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.activity_histogram(Study(spark, folder).ratings_per_user, 20, upper=200)


def approx_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of ratings per user from a mergeable sketch (rank error well under 1%)."""
    return analytics.approx_count_quantiles(Study(spark, folder).ratings_per_user)


def rating_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    out = analytics.rating_time_parts(Study(spark, folder).clean_ratings)
    return out.select(
        "user_id",
        "item_id",
        "rating",
        "rated_at",
        "rating_date",
        F.col("rating_month").cast("int"),
        F.col("rating_year").cast("int"),
        "time_of_day",
    )


def daily_ratings(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return analytics.daily_ratings(s.clean_items, s.clean_ratings, s.first_year, s.last_year).select(
        F.col("release_year").cast("int"), "rating_date", "n_ratings"
    )


def rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return analytics.rating_drift(s.clean_items, s.clean_ratings).withColumn("release_year", F.col("release_year").cast("int"))


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row, non-NULL and distinct counts of every scalar column of the six raw tables."""
    raw = Study(spark, folder).raw
    return analytics.profile_tables({name: getattr(raw, name) for name in RAW_TABLES})


def approx_profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """As ``profile_tables``, with HyperLogLog++ distinct counts (1% relative standard deviation)."""
    raw = Study(spark, folder).raw
    return analytics.profile_tables({name: getattr(raw, name) for name in RAW_TABLES}, approx_rsd=0.01)


RAW_TABLES = ("movie_catalogue", "rating_log", "movie_attributes", "movie_credits", "title_search_pages", "external_lists")


def top_items_after_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """The ten catalogue items with the highest ``sum / (count + 20)`` over all cleaned ratings, with titles."""
    s = Study(spark, folder)
    rated = s.clean_ratings.filter(F.col("rating").isNotNull())
    scores = popularity.popularity_scores(rated, popularity.DEFAULT_SHRINKAGE)
    top = top_n(scores, 10, [rank_key("score").desc(), F.col("item_id").asc()])
    titles = s.clean_items.groupBy("item_id").agg(F.min("title").alias("title"))
    return top.join(titles, "item_id", "left").select(
        F.col("rank").cast("int"), "item_id", "score", F.col("n_ratings").cast("bigint"), "title"
    )


def describe(study: Study, out_dir: str) -> DataFrame:
    """The whole descriptive analysis of one data folder, saved under ``out_dir``.

    Cleans once (the cleaned items and ratings are written first and every
    result is computed from the saved copies), writes every chart's data as its
    own table and returns the retention funnel.
    """
    spark = study.spark
    files.write_if_absent(study.clean_items, f"{out_dir}/clean_items")
    files.write_if_absent(study.clean_ratings, f"{out_dir}/clean_ratings")
    items = files.read_saved(spark, f"{out_dir}/clean_items", study.clean_items.schema)
    ratings = files.read_saved(spark, f"{out_dir}/clean_ratings", study.clean_ratings.schema)
    per_user = analytics.ratings_per_user(ratings)
    results = {
        "genre_distribution": analytics.genre_distribution(items),
        "genre_correlation": analytics.genre_correlation(items),
        "items_per_year": analytics.items_per_year(study.parsed_catalogue),
        "rating_distribution": analytics.rating_distribution(items, ratings),
        "top_perfect_titles": analytics.top_perfect_titles(items, ratings),
        "user_activity_stats": analytics.user_activity_stats(per_user),
        "activity_histogram": analytics.activity_histogram(per_user, 20),
        "activity_histogram_zoomed": analytics.activity_histogram(per_user, 20, upper=200),
        "daily_ratings": analytics.daily_ratings(items, ratings, study.first_year, study.last_year),
    }
    for name, df in results.items():
        files.write_if_absent(df, f"{out_dir}/{name}")
    kept = funnel(study)
    files.write_if_absent(kept, f"{out_dir}/retention_funnel")
    return files.read_saved(spark, f"{out_dir}/retention_funnel", kept.schema)


def descriptive_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    return describe(Study(spark, folder), session.run_folder(spark, "descriptive_analysis"))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

PROFILE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows, "
    f"count(\"{field.name}\") AS n_non_null, count(DISTINCT \"{field.name}\") AS n_distinct FROM {table}"
    for table in RAW_TABLES
    for field in schemas.RAW[table].fields
    if not isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType))
)

CLEANING_STEPS_SQL = r"""
WITH dedup AS (
    SELECT DISTINCT item_id, title_year, genre_text FROM movie_catalogue
), split AS (
    SELECT item_id, title_year, genre_text, string_split(genre_text, '|') AS genres
    FROM dedup WHERE genre_text IS NOT NULL
), genre_counts AS (
    SELECT g AS genre, count(*) AS n FROM (SELECT unnest(genres) AS g FROM split) GROUP BY g
), doomed AS (
    SELECT DISTINCT s.item_id, s.title_year, s.genre_text
    FROM (SELECT item_id, title_year, genre_text, unnest(genres) AS g FROM split) s
    JOIN genre_counts c ON c.genre = s.g WHERE c.n < 20
), common AS (
    SELECT s.* FROM split s
    WHERE NOT EXISTS (SELECT 1 FROM doomed d WHERE d.item_id = s.item_id
        AND d.title_year = s.title_year AND d.genre_text = s.genre_text)
), parsed AS (
    SELECT item_id,
        CASE WHEN regexp_matches(title_year, '^(.*)\s+\(([0-9]+)\)')
             THEN regexp_extract(title_year, '^(.*)\s+\(([0-9]+)\)', 1) END AS title,
        CASE WHEN regexp_matches(title_year, '^(.*)\s+\(([0-9]+)\)')
             THEN TRY_CAST(regexp_extract(title_year, '^(.*)\s+\(([0-9]+)\)', 2) AS INTEGER) END AS release_year,
        genres
    FROM common
), years AS (
    SELECT * FROM parsed WHERE release_year BETWEEN 2014 AND 2017
), known AS (
    SELECT * FROM rating_log r WHERE r.item_id IN (SELECT item_id FROM years)
), clean_ratings AS (
    SELECT * FROM known WHERE user_id IN (SELECT user_id FROM known GROUP BY user_id HAVING count(*) >= 20)
), clean_items AS (
    SELECT * FROM years WHERE item_id IN (SELECT item_id FROM clean_ratings)
), per_user AS (
    SELECT user_id, count(rating) AS n_ratings FROM clean_ratings GROUP BY user_id
)
"""

CLEAN_ITEMS_SQL = CLEANING_STEPS_SQL + "SELECT item_id, title, release_year, genres FROM clean_items"

CLEAN_RATINGS_SQL = CLEANING_STEPS_SQL + "SELECT user_id, item_id, rating, ts FROM clean_ratings"

SPLIT_GENRES_SQL = CLEANING_STEPS_SQL + "SELECT item_id, title_year, genres FROM split"

DROP_RARE_GENRES_SQL = CLEANING_STEPS_SQL + "SELECT item_id, title_year, genres FROM common"

PARSE_TITLE_YEAR_SQL = CLEANING_STEPS_SQL + "SELECT item_id, title, release_year, genres FROM parsed"

FILTER_RELEASE_YEARS_SQL = CLEANING_STEPS_SQL + "SELECT item_id, title, release_year, genres FROM years"

RATINGS_OF_KNOWN_ITEMS_SQL = CLEANING_STEPS_SQL + "SELECT user_id, item_id, rating, ts FROM known"

DEDUP_CATALOGUE_ROWS_SQL = "SELECT DISTINCT item_id, title_year, genre_text FROM movie_catalogue"

RETENTION_FUNNEL_SQL = CLEANING_STEPS_SQL + """
, stages AS (
    SELECT 'items' AS entity, 1 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM movie_catalogue) AS n_rows, NULL::BIGINT AS n_users
    UNION ALL SELECT 'items', 2, 'dedup_catalogue_rows', (SELECT count(*) FROM dedup), NULL
    UNION ALL SELECT 'items', 3, 'split_genres', (SELECT count(*) FROM split), NULL
    UNION ALL SELECT 'items', 4, 'drop_rare_genres', (SELECT count(*) FROM common), NULL
    UNION ALL SELECT 'items', 5, 'filter_release_years', (SELECT count(*) FROM years), NULL
    UNION ALL SELECT 'items', 6, 'keep_rated_items', (SELECT count(*) FROM clean_items), NULL
    UNION ALL SELECT 'ratings', 1, 'raw', (SELECT count(*) FROM rating_log), (SELECT count(DISTINCT user_id) FROM rating_log)
    UNION ALL SELECT 'ratings', 2, 'ratings_of_known_items', (SELECT count(*) FROM known), (SELECT count(DISTINCT user_id) FROM known)
    UNION ALL SELECT 'ratings', 3, 'keep_active_users', (SELECT count(*) FROM clean_ratings), (SELECT count(DISTINCT user_id) FROM clean_ratings)
)
SELECT entity, CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(n_rows AS BIGINT) AS n_rows,
    CAST(n_users AS BIGINT) AS n_users,
    CAST(n_rows AS DOUBLE) / NULLIF(lag(n_rows) OVER (PARTITION BY entity ORDER BY stage_no), 0) AS share
FROM stages
"""

GENRE_DISTRIBUTION_SQL = CLEANING_STEPS_SQL + """
SELECT genre, n, CAST(row_number() OVER (ORDER BY n DESC, genre ASC) AS INTEGER) AS rank
FROM (SELECT g AS genre, count(*) AS n FROM (SELECT unnest(genres) AS g FROM clean_items) GROUP BY g)
"""

GENRE_INDICATORS_SQL = CLEANING_STEPS_SQL + """
, pairs AS (SELECT DISTINCT item_id, unnest(genres) AS genre FROM clean_items)
SELECT i.item_id, g.genre, CAST(CASE WHEN p.item_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS has_genre
FROM (SELECT DISTINCT item_id FROM clean_items) i
CROSS JOIN (SELECT DISTINCT genre FROM pairs) g
LEFT JOIN pairs p ON p.item_id = i.item_id AND p.genre = g.genre
"""

GENRE_CORRELATION_SQL = CLEANING_STEPS_SQL + """
, pairs AS (SELECT DISTINCT item_id, unnest(genres) AS genre FROM clean_items)
, total AS (SELECT CAST(count(DISTINCT item_id) AS DOUBLE) AS n FROM clean_items)
, per_genre AS (SELECT genre, CAST(count(*) AS DOUBLE) AS n FROM pairs GROUP BY genre)
, co AS (SELECT a.genre AS genre_a, b.genre AS genre_b, CAST(count(*) AS DOUBLE) AS n_ab
         FROM pairs a JOIN pairs b ON a.item_id = b.item_id GROUP BY 1, 2)
SELECT a.genre AS genre_a, b.genre AS genre_b,
    CASE WHEN a.n * (t.n - a.n) * b.n * (t.n - b.n) <> 0
         THEN (t.n * coalesce(co.n_ab, 0) - a.n * b.n) / sqrt(a.n * (t.n - a.n) * b.n * (t.n - b.n)) END AS correlation
FROM per_genre a CROSS JOIN per_genre b CROSS JOIN total t
LEFT JOIN co ON co.genre_a = a.genre AND co.genre_b = b.genre
"""

ITEMS_PER_YEAR_SQL = CLEANING_STEPS_SQL + """
SELECT release_year, count(*) AS n_items FROM parsed WHERE release_year IS NOT NULL GROUP BY release_year
"""

RATING_DISTRIBUTION_SQL = CLEANING_STEPS_SQL + """
SELECT rating, n, CAST(n AS DOUBLE) / sum(n) OVER () AS share FROM (
    SELECT r.rating, count(*) AS n FROM clean_ratings r JOIN clean_items i ON i.item_id = r.item_id
    WHERE r.rating IS NOT NULL GROUP BY r.rating)
"""

TOP_PERFECT_TITLES_SQL = CLEANING_STEPS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, title ASC) AS INTEGER) AS rank, title, n_ratings FROM (
    SELECT i.title, count(*) AS n_ratings FROM clean_ratings r JOIN clean_items i ON i.item_id = r.item_id
    WHERE r.rating = 10 GROUP BY i.title)
QUALIFY rank <= 10
"""

RATINGS_PER_USER_SQL = CLEANING_STEPS_SQL + "SELECT user_id, n_ratings FROM per_user"

USER_ACTIVITY_STATS_SQL = CLEANING_STEPS_SQL + """
SELECT CAST(avg(n_ratings) AS DOUBLE) AS mean_ratings,
    CAST(median(n_ratings) AS DOUBLE) AS median_ratings,
    (SELECT n_ratings FROM per_user GROUP BY n_ratings ORDER BY count(*) DESC, n_ratings ASC LIMIT 1) AS mode_ratings,
    max(n_ratings) AS max_ratings, min(n_ratings) AS min_ratings
FROM per_user
"""

ACTIVITY_HISTOGRAM_SQL = CLEANING_STEPS_SQL + """
, bounds AS (SELECT min(n_ratings) AS m, max(n_ratings) AS e FROM per_user)
, binned AS (
    SELECT floor((v - m) / 20) - CASE WHEN v > m AND v >= e AND (v - m) % 20 = 0 THEN 1 ELSE 0 END AS bin
    FROM (SELECT n_ratings AS v FROM per_user), bounds)
, last_bin AS (SELECT floor((e - m) / 20) - CASE WHEN e > m AND (e - m) % 20 = 0 THEN 1 ELSE 0 END AS b, m FROM bounds)
SELECT CAST(m + 20 * s.bin AS BIGINT) AS bin_start, CAST(m + 20 * s.bin + 20 AS BIGINT) AS bin_end,
    CAST((SELECT count(*) FROM binned WHERE binned.bin = s.bin) AS BIGINT) AS n_users
FROM last_bin, (SELECT unnest(range(0, CAST((SELECT b FROM last_bin) AS BIGINT) + 1)) AS bin) s
"""

ACTIVITY_HISTOGRAM_ZOOMED_SQL = CLEANING_STEPS_SQL + """
, bounds AS (SELECT min(n_ratings) AS m, 200 AS e FROM per_user)
, binned AS (
    SELECT floor((v - m) / 20) - CASE WHEN v > m AND v >= e AND (v - m) % 20 = 0 THEN 1 ELSE 0 END AS bin
    FROM (SELECT n_ratings AS v FROM per_user), bounds WHERE v <= e)
, last_bin AS (SELECT floor((e - m) / 20) - CASE WHEN e > m AND (e - m) % 20 = 0 THEN 1 ELSE 0 END AS b, m
    FROM bounds WHERE m <= e)
SELECT CAST(m + 20 * s.bin AS BIGINT) AS bin_start, CAST(m + 20 * s.bin + 20 AS BIGINT) AS bin_end,
    CAST((SELECT count(*) FROM binned WHERE binned.bin = s.bin) AS BIGINT) AS n_users
FROM last_bin, (SELECT unnest(range(0, CAST((SELECT b FROM last_bin) AS BIGINT) + 1)) AS bin) s
"""

RATING_TIME_PARTS_SQL = CLEANING_STEPS_SQL + """
SELECT user_id, item_id, rating, make_timestamp(ts * 1000000) AS rated_at,
    CAST(make_timestamp(ts * 1000000) AS DATE) AS rating_date,
    CAST(month(make_timestamp(ts * 1000000)) AS INTEGER) AS rating_month,
    CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS rating_year,
    strftime(make_timestamp(ts * 1000000), '%H:%M:%S') AS time_of_day
FROM clean_ratings
"""

DAILY_RATINGS_SQL = CLEANING_STEPS_SQL + """
SELECT i.release_year, CAST(make_timestamp(r.ts * 1000000) AS DATE) AS rating_date, count(*) AS n_ratings
FROM clean_ratings r JOIN clean_items i ON i.item_id = r.item_id
WHERE i.release_year BETWEEN 2014 AND 2017
GROUP BY 1, 2
"""

RATING_DRIFT_SQL = CLEANING_STEPS_SQL + """
SELECT i.release_year, CAST(date_trunc('month', make_timestamp(r.ts * 1000000)) AS DATE) AS rating_month,
    count(*) AS n_ratings, avg(r.rating) AS mean_rating
FROM clean_ratings r JOIN clean_items i ON i.item_id = r.item_id
WHERE r.rating IS NOT NULL
GROUP BY 1, 2
"""

TOP_ITEMS_AFTER_CLEANING_SQL = CLEANING_STEPS_SQL + """
, scores AS (
    SELECT item_id, CAST(sum(rating) AS DOUBLE) / (count(rating) + 20) AS score, count(rating) AS n_ratings
    FROM clean_ratings WHERE rating IS NOT NULL GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS rank, s.item_id, s.score,
    s.n_ratings, (SELECT min(title) FROM clean_items c WHERE c.item_id = s.item_id) AS title
FROM scores s
QUALIFY rank <= 10
"""

DESCRIPTIVE_ANALYSIS_JOB_SQL = RETENTION_FUNNEL_SQL
