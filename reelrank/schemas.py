"""Declared schemas of the raw sources.

Every reader in the library passes one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

GENRE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

COMPANY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("origin_country", T.StringType()),
    ]
)

COUNTRY = T.StructType(
    [T.StructField("iso_3166_1", T.StringType()), T.StructField("name", T.StringType())]
)

CAST_MEMBER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("character", T.StringType()),
        T.StructField("known_for_department", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("order", T.IntegerType()),
    ]
)

CREW_MEMBER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("known_for_department", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
    ]
)

SEARCH_RESULT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("adult", T.BooleanType()),
    ]
)

LIST_RESULT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
    ]
)

MOVIE_CATALOGUE = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("title_year", T.StringType()),
        T.StructField("genre_text", T.StringType()),
    ]
)

RATING_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("ts", T.LongType()),
    ]
)

MOVIE_ATTRIBUTES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("imdb_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("runtime", T.IntegerType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("adult", T.BooleanType()),
        T.StructField("genres", T.ArrayType(GENRE)),
        T.StructField("production_companies", T.ArrayType(COMPANY)),
        T.StructField("production_countries", T.ArrayType(COUNTRY)),
    ]
)

MOVIE_CREDITS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("cast", T.ArrayType(CAST_MEMBER)),
        T.StructField("crew", T.ArrayType(CREW_MEMBER)),
    ]
)

TITLE_SEARCH_PAGES = T.StructType(
    [
        T.StructField("page", T.IntegerType()),
        T.StructField("total_pages", T.IntegerType()),
        T.StructField("total_results", T.LongType()),
        T.StructField("results", T.ArrayType(SEARCH_RESULT)),
    ]
)

EXTERNAL_LISTS = T.StructType(
    [
        T.StructField("seed_key", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("total_pages", T.IntegerType()),
        T.StructField("total_results", T.LongType()),
        T.StructField("results", T.ArrayType(LIST_RESULT)),
    ]
)

# A keyed external-list document maps each seed key to this value.
EXTERNAL_LIST_VALUE = T.StructType([f for f in EXTERNAL_LISTS.fields if f.name != "seed_key"])

RAW = {
    "movie_catalogue": MOVIE_CATALOGUE,
    "rating_log": RATING_LOG,
    "movie_attributes": MOVIE_ATTRIBUTES,
    "movie_credits": MOVIE_CREDITS,
    "title_search_pages": TITLE_SEARCH_PAGES,
    "external_lists": EXTERNAL_LISTS,
}
