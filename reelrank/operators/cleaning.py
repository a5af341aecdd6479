"""Cleaning the catalogue and the rating log.

The stages run once, in a fixed order: duplicates out, genres split, items with
a rare genre out, titles parsed, other years out; then ratings of surviving
items, users with enough of them, and finally items that kept a rating. Genre
counts are taken before the year filter and user counts after the item filter.
It is not an iterated k-core.

Membership tests are semi-joins on keys that were aggregated first, so a hot
item or user is never gathered into one task: the probe side can be split by
adaptive skew handling, and the build side holds one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_GENRE_COUNT = 20
MIN_USER_RATINGS = 20
FIRST_YEAR = 2014
LAST_YEAR = 2017

# any text (greedy), white space, then "(digits)": the last bracketed number
TITLE_YEAR_PATTERN = r"(?sU)^(.*)\s+\(([0-9]+)\)"


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal to another row in every column (NULL equals NULL)."""
    return df.distinct()


def split_genres(items: DataFrame, text_col: str = "genre_text", keep_text: bool = False) -> DataFrame:
    """Split pipe-separated genre text into an array; rows without genre text drop.

    Pieces are kept exactly: no trimming, empty pieces and repeats stay.
    ``keep_text`` keeps the source text as a row key for later anti-joins.
    """
    out = items.filter(F.col(text_col).isNotNull()).withColumn(
        "genres", F.split(F.col(text_col), r"\|", -1)
    )
    return out if keep_text else out.drop(text_col)


def drop_rare_genres(
    items: DataFrame, min_count: int = MIN_GENRE_COUNT, row_key: tuple[str, ...] = ("item_id", "title_year", "genre_text")
) -> DataFrame:
    """Drop every row that carries any genre occurring fewer than ``min_count`` times.

    A genre's count is its number of occurrences over all rows' lists. The rows
    to drop are found by exploding, joining the (small) rare-genre table and
    anti-joining on ``row_key``, which must identify a row.
    """
    if min_count <= 0:
        return items
    key = list(row_key)
    exploded = items.select(*key, F.explode("genres").alias("genre"))
    rare = exploded.groupBy("genre").count().filter(F.col("count") < min_count).select("genre")
    doomed = exploded.join(rare, "genre", "left_semi").select(*key).distinct()
    return items.join(doomed, key, "left_anti").select(*items.columns)


def parse_title_year(items: DataFrame, text_col: str = "title_year") -> DataFrame:
    """Split ``Title (YYYY)`` into ``title`` and ``release_year``.

    The year is the last bracketed number preceded by white space; the title is
    the text before the single white-space character in front of it. Without a
    match both are NULL.
    """
    src = F.col(text_col)
    matched = src.rlike(TITLE_YEAR_PATTERN)
    title = F.when(matched, F.regexp_extract(src, TITLE_YEAR_PATTERN, 1))
    year = F.when(matched, F.regexp_extract(src, TITLE_YEAR_PATTERN, 2).try_cast("int"))
    return items.withColumn("title", title).withColumn("release_year", year)


def filter_years(items: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Keep rows released in ``[first, last]``; NULL years drop."""
    return items.filter(F.col("release_year").between(first, last))


def ratings_of_known_items(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Keep rating rows whose item occurs among ``items``, each row once.

    The items are joined as they are: without an aggregation between shuffle and
    join, adaptive execution can split the ratings of a very popular item.
    """
    return ratings.join(items.select("item_id"), "item_id", "left_semi").select(*ratings.columns)


def active_users(ratings: DataFrame, min_ratings: int = MIN_USER_RATINGS) -> DataFrame:
    """Users with at least ``min_ratings`` rows (repeats and NULLs count)."""
    return ratings.groupBy("user_id").count().filter(F.col("count") >= min_ratings).select("user_id")


def keep_active_users(ratings: DataFrame, min_ratings: int = MIN_USER_RATINGS, active: DataFrame | None = None) -> DataFrame:
    """Keep all rows of users with at least ``min_ratings`` rows (repeats and NULLs count).

    ``active`` may give these users as a saved table: with no aggregation next to
    the join, adaptive execution can split the rows of a very active user.
    """
    active = active_users(ratings, min_ratings) if active is None else active
    return ratings.join(active, "user_id", "left_semi").select(*ratings.columns)


def keep_rated_items(items: DataFrame, ratings: DataFrame) -> DataFrame:
    """Keep item rows whose item has at least one surviving rating."""
    keys = ratings.select("item_id").distinct()
    return items.join(keys, "item_id", "left_semi").select(*items.columns)
