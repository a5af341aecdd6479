"""Searches for a few films, co-liked films, the raw data audit, current ratings and refreshed lists."""

from __future__ import annotations

import datetime
import math
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import analytics, audience, colikes, factors, similarity, text
from reelrank.plans import audit, features, metadata, refresh
from reelrank.plans.audience import saved_summaries
from reelrank.plans.study import Study
from reelrank.streaming import ratings as streams


def made_up_films(spark, n: int = 160):
    """Invented documents: a few frequent words, some names shared by small groups, and rare words."""
    rng = random.Random(4)
    docs = [(k, " ".join([rng.choice(["drama", "comedy", "war"]), "english", *(f"name{rng.randrange(40)}" for _ in range(6)), f"rare{k}"])) for k in range(n)]
    return spark.createDataFrame([*docs, (900, ""), (901, "lonelyword")], "item_id long, document string")


def rows(df) -> list[tuple]:
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect())


def test_seeds_get_their_rows_of_the_full_table(spark):
    docs = made_up_films(spark)
    weights = text.tfidf(docs)
    seeds = spark.createDataFrame([(3,), (3,), (900,), (901,), (77777,), (None,)], "item_id long")
    found = similarity.similar_to_seeds(weights, docs, seeds, 4)
    assert rows(found) == rows(similarity.similar_items(weights, docs, 4).where("item_id in (3, 900, 901)"))
    assert found.count() == 12


def test_approximate_neighbours_are_exact_pairs_and_mostly_the_nearest(spark):
    docs = made_up_films(spark)
    weights = text.tfidf(docs)
    exact = {(r["item_id"], r["neighbor_id"]): r["similarity"] for r in similarity.item_similarity(weights).collect()}
    found = similarity.approx_similar_items(weights, 5, candidates=20).collect()
    assert all(r["similarity"] == pytest.approx(exact[r["item_id"], r["neighbor_id"]], rel=1e-9) for r in found)
    nearest = {i: sorted((round(s, 9) for (a, _), s in exact.items() if a == i), reverse=True)[:5] for i in range(160)}
    assert sum(round(r["similarity"], 9) >= nearest[r["item_id"]][-1] for r in found) >= 0.9 * sum(map(len, nearest.values()))
    assert len({(r["item_id"], r["rank"]) for r in found}) == len({(r["item_id"], r["neighbor_id"]) for r in found}) == len(found)
    everything = similarity.approx_similar_items(weights, 5, coverage=2.0, candidates=200)
    assert rows(everything) == rows(similarity.similar_items(weights, docs, 5).where("similarity > 0"))


def test_external_overlap_keeps_seeds_with_empty_lists(spark):
    neighbours = spark.createDataFrame([(1, 1, 2, 0.5), (1, 2, 3, 0.4), (2, 1, 1, 0.5), (3, 1, 1, 0.4)], "item_id long, rank int, neighbor_id long, similarity double")
    titles = spark.createDataFrame([(1, "One"), (2, "Two (Part 2)"), (3, "Three")], "item_id long, title string")
    listed = lambda *names: [(k, name, None, None, None) for k, name in enumerate(names)]
    lists = [("1", 1, 1, 3, listed("Three (Restored)", "Two (Part 2)", None)), ("2", 1, 1, 0, []), ("3", 1, 1, 0, None), ("9", 1, 1, 1, listed("One"))]
    found = features.overlap_with_external(neighbours, titles, spark.createDataFrame(lists, schemas.EXTERNAL_LISTS))
    # "Two (Part 2)" is cut in the outside list but not in ours; film 9 has no neighbours
    assert {r["seed_id"]: (r["n_matches"], r["matches"]) for r in found.collect()} == {1: (1, ["Three"]), 2: (0, []), 3: (0, [])}


@pytest.mark.parametrize("part_size", [1000, 3])  # the second deals active users' likes into parts
def test_co_liked_films_equal_plain_counts(spark, part_size):
    rng = random.Random(8)
    ratings = [(u, i, rng.randint(5, 10)) for u in range(40) for i in range(25) if rng.random() < (0.9 if u < 3 or i == 7 else 0.2)]
    ratings += [(50, 90, 10), (51, 91, 7), (51, 92, 10), ratings[0]]
    liked = colikes.likes(spark.createDataFrame(ratings, "user_id long, item_id long, rating int"))
    fans = {}
    for u, i, r in ratings:
        if r > 7:
            fans.setdefault(i, set()).add(u)
    want = []
    for i in fans:
        scored = sorted((-round(len(fans[i] & fans[j]) / math.sqrt(len(fans[i]) * len(fans[j])), 9), j) for j in fans if j != i and fans[i] & fans[j])
        want += [(i, k, j, len(fans[i] & fans[j]), -s) for k, (s, j) in enumerate(scored[:4], 1)]
    assert rows(colikes.co_liked_items(liked, 4, part_size)) == sorted(want)


def raw_folder(spark, **tables) -> str:
    """A folder with the given rows for some raw tables, and the others empty."""
    folder = tempfile.mkdtemp(prefix="reelrank-test-")
    for name, schema in schemas.RAW.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def film(**values) -> tuple:
    return tuple(values.get(name) for name in schemas.MOVIE_ATTRIBUTES.names)


def test_audit_counts_and_separates_bad_rows(spark):
    # made-up bad rows of every kind
    catalogue = [(1, "A (2015)", "Drama"), (1, "A (2015)", "Drama"), (1, "A (2015)", "Drama"), (2, "No year", None), (3, "B (2016)", "War")]
    ratings = [(1, 1, 8, 5), (1, 1, 8, 5), (2, 1, None, 6), (2, 3, 11, 7), (2, 99, 0, 8), (3, 3, 10, 9)]
    films = [film(id=5, title="A", imdb_id="tt0000001"), film(id=5, title="A again", imdb_id=None), film(id=6, title="B", imdb_id=""), film(id=7, title="C", imdb_id="tt12x")]
    folder = raw_folder(spark, movie_catalogue=catalogue, rating_log=ratings, movie_attributes=films)
    out = tempfile.mkdtemp(prefix="reelrank-test-")
    got = {(r["source"], r["problem"]): (r["n_rows"], r["share"]) for r in audit.audit_raw_data(Study(spark, folder), out).collect()}
    assert got == {
        ("movie_catalogue", "repeated_row"): (2, 0.4), ("movie_catalogue", "no_genre"): (1, 0.2), ("movie_catalogue", "no_year"): (1, 0.2),
        ("rating_log", "repeated_row"): (1, 1 / 6), ("rating_log", "no_rating"): (1, 1 / 6), ("rating_log", "off_scale"): (2, 2 / 6), ("rating_log", "unknown_item"): (1, 1 / 6),
        ("movie_attributes", "repeated_id"): (1, 0.25), ("movie_attributes", "no_link"): (3, 0.75),
        ("movie_credits", "repeated_id"): (0, None), ("movie_credits", "unknown_film"): (0, None),
    }
    read = lambda part, source: spark.read.parquet(f"{out}/{part}/{source}")
    problems = {(r["user_id"], r["item_id"]): r["problems"] for r in read("quarantine", "rating_log").collect()}
    assert problems == {(1, 1): ["repeated_row"], (2, 1): ["no_rating"], (2, 3): ["off_scale"], (2, 99): ["off_scale", "unknown_item"]}
    assert {r["title"]: r["problems"] for r in read("quarantine", "movie_attributes").collect()} == {"A again": ["repeated_id", "no_link"], "B": ["no_link"], "C": ["no_link"]}
    together = read("quarantine", "rating_log").drop("problems").unionByName(read("accepted", "rating_log"))
    assert Counter(map(tuple, together.collect())) == Counter(ratings)


@pytest.mark.parametrize("seed", [1, 2])
def test_current_ratings_ignore_order_cuts_and_restarts(spark, monkeypatch, seed):
    """Made-up events in random order, in many small batches over several generations of the table and three runs."""
    monkeypatch.setattr(streams, "BATCHES_PER_GENERATION", 3)
    rng = random.Random(seed)
    events = [(rng.randrange(4), rng.randrange(5), rng.choice([None, *range(1, 11)]), 1_500_000_000 + rng.randrange(6) * 86_400) for _ in range(120)]
    want = {}
    for user, item, rating, ts in events:
        if rating is not None:
            want[user, item] = max(want.get((user, item), (0, 0)), (ts, rating))
    root = tempfile.mkdtemp(prefix="reelrank-test-")
    os.makedirs(f"{root}/in")
    for k in range(12):
        with open(f"{root}/in/{k:02d}.txt", "w") as file:
            file.writelines(f"{u}::{i}::{'' if r is None else r}::{ts}\n" for u, i, r, ts in events[k * 10 : k * 10 + 10])
        if k % 4 == 3:
            streams.maintain_current_ratings(spark, f"{root}/in", f"{root}/out", f"{root}/progress", files_per_batch=1)
    got = streams.current_ratings_table(spark, f"{root}/out").collect()
    assert {(r["user_id"], r["item_id"]): (r["ts"], r["rating"]) for r in got} == want and len(got) == len(want)
    assert len([x for _, folders, _ in os.walk(f"{root}/out") for x in folders if x.startswith("step=")]) <= 2 * 3


def test_refresh_replaces_only_the_lists_of_users_who_rated(spark):
    day = lambda d: int(datetime.datetime(2017, 12, d, tzinfo=datetime.timezone.utc).timestamp())
    before = [(u, i, 5 + (u + i) % 6, 0) for u in range(4) for i in range(12) if (u * 7 + i) % 3 == 0]
    ratings = spark.createDataFrame([*before, (1, 11, 9, day(1)), (2, 20, 9, day(1) - 1)], "user_id long, item_id long, rating int, ts long")
    model, out = factors.stand_in_model(ratings), tempfile.mkdtemp(prefix="reelrank-test-")
    old = rows(refresh.publish_lists(factors.recommend_unseen(model, ratings.where("ts = 0"), 5), out, run=0))
    new = rows(refresh.refresh_lists(ratings, model, out, refresh.LAST_RUN, run=1, k=5))
    assert {r[0] for r in new} == {1} and new == rows(factors.recommend_unseen(model, ratings, 5).where("user_id = 1"))
    assert not {r[2] for r in new} & {r[1] for r in [*before, (1, 11)] if r[0] == 1}
    assert rows(refresh.current_lists(spark, out)) == sorted([r for r in old if r[0] != 1] + new)
    again = refresh.refresh_lists(ratings.where("user_id = 3"), model, out, refresh.LAST_RUN, run=1, k=5)  # a finished run is kept
    assert rows(again) == new


def test_saved_model_is_fitted_once(spark):
    train = spark.createDataFrame([(u, i, 1 + (u * i) % 10) for u in range(6) for i in range(6)], "user_id long, item_id long, rating int")
    out = tempfile.mkdtemp(prefix="reelrank-test-")
    first = refresh.saved_model(train, out)
    second = refresh.saved_model(train.withColumn("rating", F.lit(1)), out)
    assert first.global_mean == second.global_mean and rows(first.users.select("id", "bias")) == rows(second.users.select("id", "bias"))


def test_audience_of_any_period_equals_plain_counts(spark):
    """Few enough users that the sketches are exact; made-up events with an empty week, and periods longer than the log."""
    rng, day = random.Random(3), 86_400
    events = [(rng.randrange(30), rng.randrange(9), None, 17_000 * day + d * day + rng.randrange(day)) for d in [*range(12), *range(19, 40)] for _ in range(rng.randrange(1, 5))]
    daily, spans = saved_summaries(spark.createDataFrame(events, schemas.RATING_LOG), tempfile.mkdtemp(prefix="reelrank-test-"), longest=64)
    first = datetime.date(1970, 1, 1) + datetime.timedelta(17_000)
    periods = [(first + datetime.timedelta(last), n) for last in range(40) for n in (1, 3, 7, 64)]
    got = {(r[0], r[1]): tuple(r[2:]) for r in audience.audience(daily, spans, spark.createDataFrame(periods, "last_date date, n_days int")).collect()}
    for last, n in periods:
        own = [(u, i) for u, i, _, ts in events if 0 <= (last - first).days - (ts // day - 17_000) < n]
        assert got[last, n] == (len(own), len({u for u, _ in own}), len({i for _, i in own}))
    nothing, _ = saved_summaries(spark.createDataFrame([], schemas.RATING_LOG), tempfile.mkdtemp(prefix="reelrank-test-"), longest=7)
    assert nothing.count() == 0


def test_worklist_names_only_what_was_never_fetched(spark):
    listed = lambda *ids: [(i, None, None, None, None) for i in ids]
    hits = lambda *ids: [(i, None, None, None, None, None) for i in ids]
    folder = raw_folder(
        spark, movie_attributes=[film(id=5, title="A", imdb_id="tt1"), film(id=6, title="B", imdb_id="tt2")], movie_credits=[(5, None, None)],
        title_search_pages=[(1, 1, 2, [*hits(5, 70, None), None]), (1, 1, 0, [])], external_lists=[("5", 1, 1, 0, []), ("70", 1, 1, 2, listed(71, 6))],
    )
    study = Study(spark, folder)
    study.clean_items = spark.createDataFrame([(1, "A", 2015, ["Drama"]), (2, "B", 2015, ["War"]), (3, "No record ", 2015, ["War"])], "item_id long, title string, release_year int, genres array<string>")
    assert rows(metadata.missing_requests(study)) == [("credits", "6"), ("record", "70"), ("record", "71"), ("similar", "6"), ("title", "No record ")]


def test_log_stages_from_one_count_per_user(spark):
    activity = spark.createDataFrame([(1, 30, 20), (2, 25, 19), (3, 4, 0)], "user_id long, n_rows long, n_known long")
    found = analytics.with_shares(analytics.user_stage_counts(activity, 20, ("raw", "known", "active"))).orderBy("stage_no").collect()
    assert [tuple(r)[2:] for r in found] == [("raw", 59, 3, None), ("known", 39, 2, 39 / 59), ("active", 20, 1, 20 / 39)]
    assert [tuple(r)[3:] for r in analytics.with_shares(analytics.user_stage_counts(activity.where("false"), 20, ("a", "b", "c"))).collect()] == [(0, 0, None)] * 3


def test_profile_counts_by_hand(spark):
    table = spark.createDataFrame([(1, "a", None), (1, "A", None), (2, None, None)], "x int, y string, z double")
    want = [("t", "x", 3, 3, 2), ("t", "y", 3, 2, 2), ("t", "z", 3, 0, 0)]
    assert rows(analytics.profile_table(table, "t")) == rows(analytics.profile_table(table, "t", 0.01)) == want
