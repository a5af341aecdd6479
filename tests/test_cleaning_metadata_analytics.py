"""Cleaning, metadata and analytics on small made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime
import tempfile

import pytest

from reelrank.operators import analytics, cleaning, enrichment
from reelrank.plans.metadata import merge_metadata
from reelrank.plans.study import Study
from reelrank.sources import files
from tests.conftest import data_dir

PEOPLE = "array<struct<name: string, known_for_department: string, popularity: double>>"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_equal_rows_drop_with_nulls(spark):
    items = spark.createDataFrame([(1, "A (2015)", None), (1, "A (2015)", None), (1, "A (2015)", "Drama")], "item_id long, title_year string, genre_text string")
    assert cleaning.dedup_rows(items).count() == 2


def test_genres_are_split_as_written(spark):
    items = spark.createDataFrame([(1, "A||A"), (2, None), (3, " B")], "item_id long, genre_text string")
    assert rows(cleaning.split_genres(items)) == [(1, ["A", "", "A"]), (3, [" B"])]


def test_a_genre_seen_19_times_is_rare(spark):
    """A occurs 20 times, B 19 times; the film with both goes, and the A films stay although 19 are left."""
    texts = ["A"] * 19 + ["A|B"] + ["B"] * 18
    items = spark.createDataFrame([(k, f"t{k}", t) for k, t in enumerate(texts)], "item_id long, title_year string, genre_text string")
    kept = cleaning.drop_rare_genres(cleaning.split_genres(items, keep_text=True))
    assert sorted(r["item_id"] for r in kept.collect()) == list(range(19))


@pytest.mark.parametrize(
    ("text", "title", "year"),
    [
        ("Name (2) (2015)", "Name (2)", 2015),
        ("No year", None, None),
        ("Café \"Q\" (2014)", "Café \"Q\"", 2014),
        ("Wide　(2015)", "Wide", 2015),
        ("Two  (2015)", "Two ", 2015),
        ("Closed(2015)", None, None),
        (None, None, None),
    ],
)
def test_title_and_year(spark, text, title, year):
    parsed = cleaning.parse_title_year(spark.createDataFrame([(text,)], "title_year string")).first()
    assert (parsed["title"], parsed["release_year"]) == (title, year)


def test_years_at_both_ends_stay(spark):
    items = spark.createDataFrame([(2013,), (2014,), (2017,), (2018,), (None,)], "release_year int")
    assert rows(cleaning.filter_years(items)) == [(2014,), (2017,)]


def test_users_need_20_ratings_of_known_items(spark):
    """User 1 has 20 ratings, user 2 has 19, and one of user 3's 20 is of an unknown film."""
    log = [(u, k, 5) for u, n in ((1, 20), (2, 19), (3, 19)) for k in range(n)] + [(3, 99, 5)]
    ratings = spark.createDataFrame(log, "user_id long, item_id long, rating int")
    items = spark.createDataFrame([(k,) for k in [*range(25), 3]], "item_id long")
    known = cleaning.ratings_of_known_items(ratings, items)
    assert known.count() == 58
    active = cleaning.keep_active_users(known)
    assert {r["user_id"] for r in active.collect()} == {1} and active.count() == 20
    assert cleaning.keep_rated_items(items, active).count() == 21


def test_id_map_and_interactions(spark):
    """Film 50 has two metadata ids, so its ratings double; malformed ids and unknown films drop."""
    found = [(1, "tt0000050"), (1, "tt0000050"), (2, "tt50"), (3, None), (4, ""), (5, "tt50\n"), (6, "nm50"), (7, "tt0000060")]
    attributes = spark.createDataFrame(found, "id long, imdb_id string")
    id_map = enrichment.build_id_map(attributes, spark.createDataFrame([(50,), (70,)], "item_id long"))
    assert rows(id_map, "meta_id", "item_id") == [(1, 50), (2, 50)]
    ratings = spark.createDataFrame([(8, 50, 9), (8, 50, None), (9, 70, 4)], "user_id long, item_id long, rating int")
    assert rows(enrichment.build_interactions(ratings, id_map)) == [(8, 1, 9), (8, 2, 9)]


def test_credits_of_the_first_record(spark):
    director, writer, nameless = ("X", "Directing", 1.0), ("Y", "Writing", 2.0), (None, "Directing", 3.0)
    records = [
        (1, None, [director, nameless, director, writer], 0), (1, [("late", "Acting", 1.0)], None, 1),
        (2, [("A", "Acting", 1.5), nameless, ("B", "Directing", None)], None, 2), (9, [("unmapped", "Acting", 1.0)], None, 3),
    ]
    credits = spark.createDataFrame(records, f"id long, cast {PEOPLE}, crew {PEOPLE}, file_order long")
    id_map = spark.createDataFrame([(1, 50), (2, 51), (2, 52)], "meta_id long, item_id long")
    by_crew = enrichment.extract_credits(credits, id_map)
    assert rows(by_crew, "id", "actors", "directors", "writers") == [(1, [], ["X", "X"], ["Y"]), (2, ["A", "B"], [], [])]
    by_cast = enrichment.extract_credits(credits, id_map, source="cast")
    assert rows(by_cast, "id", "actors", "actors_popularity", "directors", "writers") == [(1, [], [], [], []), (2, ["A", "B"], [1.5, None], ["B"], [])]


def test_external_lists_keep_their_order(spark):
    kind = "seed_key string, results array<struct<id: long, title: string, release_date: string>>"
    lists = spark.createDataFrame([("5", [(8, "T", "2015-01-01"), (7, None, None)]), ("6", [])], kind)
    assert rows(enrichment.flatten_external_lists(lists), "seed_id", "position", "id", "title") == [(5, 1, 8, "T"), (5, 2, 7, None)]


def test_merge_builds_on_what_was_saved_before(spark):
    """After a stop that left only the id map, the merge keeps it and writes the other tables from it."""
    study, place = Study(spark, data_dir("sf0.001")), tempfile.mkdtemp()
    item = study.rekeyed_metadata.orderBy("item_id").first()["item_id"]
    files.write_if_absent(study.id_map.where(f"item_id = {item}"), f"{place}/id_map")
    first = merge_metadata(study, place)
    assert {r["item_id"] for r in first.collect()} == {item}
    assert rows(merge_metadata(study, place), "item_id", "title") == rows(first, "item_id", "title")


@pytest.fixture(scope="module")
def catalogue(spark):
    """Film 1 has two rows, and films 2 and 3 share a title."""
    films = [(1, "One", 2014, ["A", "B"]), (1, "One", 2014, ["A"]), (2, "Same", 2015, ["B"]), (3, "Same", 2018, ["A"]), (4, "None", None, [])]
    return spark.createDataFrame(films, "item_id long, title string, release_year int, genres array<string>")


@pytest.fixture(scope="module")
def ratings(spark):
    log = [(1, 1, 9, 0), (1, 1, 10, 86_399), (2, 2, 10, 86_400), (2, 3, 10, 5), (2, 2, None, 86_401), (3, 99, 10, 0), (3, 4, None, 0)]
    return spark.createDataFrame(log, "user_id long, item_id long, rating int, ts long")


def test_ratings_count_once_per_film_row(catalogue, ratings):
    found = [tuple(r) for r in analytics.rating_distribution(catalogue, ratings).collect()]
    assert found == [(9, 2, pytest.approx(1 / 3)), (10, 4, pytest.approx(2 / 3))]  # in order of rating
    assert [tuple(r) for r in analytics.top_perfect_titles(catalogue, ratings).orderBy("rank").collect()] == [(1, "One", 2), (2, "Same", 2)]


def test_genre_counts_and_correlation(catalogue):
    assert rows(analytics.genre_distribution(catalogue)) == [("A", 3, 1), ("B", 2, 2)]
    assert rows(analytics.genre_indicators(catalogue).where("has_genre = 1"), "item_id", "genre") == [(1, "A"), (1, "B"), (2, "B"), (3, "A")]
    # Four films, two with A, two with B, one with both: no more than chance.
    got = {(r["genre_a"], r["genre_b"]): r["correlation"] for r in analytics.genre_correlation(catalogue).collect()}
    assert got == {("A", "A"): 1.0, ("B", "B"): 1.0, ("A", "B"): 0.0, ("B", "A"): 0.0}
    assert rows(analytics.items_per_year(catalogue)) == [(2014, 2), (2015, 1), (2018, 1)]


def test_activity_of_users(spark, ratings):
    assert rows(analytics.ratings_per_user(ratings)) == [(1, 2), (2, 2), (3, 1)]
    counts = spark.createDataFrame([(1,), (1,), (2,), (4,)], "n_ratings long")
    assert rows(analytics.user_activity_stats(counts)) == [(2.0, 1.5, 1, 4, 1)]
    edges = spark.createDataFrame([(1,), (1,), (2,), (3,), (5,)], "n_ratings long")
    assert rows(analytics.activity_histogram(edges, width=2)) == [(1, 3, 3), (3, 5, 2)]  # the last bin is closed
    assert analytics.activity_histogram(edges, width=2, upper=0).count() == 0


def test_days_and_times_are_utc(catalogue, ratings):
    first, second = datetime.date(1970, 1, 1), datetime.date(1970, 1, 2)
    assert rows(analytics.daily_ratings(catalogue, ratings), "release_year", "rating_date", "n_ratings") == [(2014, first, 4), (2015, second, 2)]
    times = analytics.rating_time_parts(ratings.where("user_id = 1"))
    assert rows(times, "rating_date", "rating_month", "rating_year", "time_of_day") == [(first, 1, 1970, "00:00:00"), (first, 1, 1970, "23:59:59")]


def test_funnel_shares(spark):
    numbers = lambda n: spark.range(n).withColumnRenamed("id", "user_id")
    got = analytics.retention_funnel([("ratings", 1, "raw", numbers(8)), ("ratings", 2, "clean", numbers(2)), ("items", 1, "raw", spark.range(0))])
    assert rows(got, "entity", "stage_no", "n_rows", "n_users", "share") == [("items", 1, 0, None, None), ("ratings", 1, 8, 8, None), ("ratings", 2, 2, 2, 0.25)]


def test_titles_with_fallbacks(spark, ratings):
    titles = spark.createDataFrame([(1, "One"), (2, "Two")], "item_id long, title string")
    history = analytics.user_history(ratings.where("rating is not null"), titles, limit=1)
    assert rows(history, "user_id", "item_id", "title") == [(1, 1, "One"), (2, 2, "Two"), (3, 99, "ID 99")]
    assert rows(analytics.attach_titles(spark.createDataFrame([(1,), (7,)], "item_id long"), titles), "item_id", "title") == [(1, "One"), (7, "Unknown ID (7)")]
    found = spark.createDataFrame([("One", 5), ("One", 5), ("one", 6)], "title string, id long")
    assert rows(analytics.find_by_title(found, titles)) == [("One", 5)]
