"""Worked examples with hand-computed results for the core operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.functions import blocks, tiles
from reelrank.operators import content, evaluation, factors, popularity, similarity, text


def _train(spark):
    rows = [(1, 1, 10), (1, 2, 6), (2, 1, 8), (2, 3, 9), (3, 1, 9), (3, 2, 4), (3, 4, 10)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating int")


def _docs(spark):
    docs = [(1, "space drama nolan"), (2, "space war nolan"), (3, "drama music"), (4, "war drama drama"), (5, "comedy")]
    return spark.createDataFrame(docs, "item_id long, document string")


def _scores(df):
    return {r["item_id"]: round(r["score"], 6) for r in df.collect()}


def test_popularity_shrinkage(spark):
    train = _train(spark)
    assert _scores(popularity.popularity_scores(train, 0)) == {4: 10.0, 1: 9.0, 3: 9.0, 2: 5.0}
    assert _scores(popularity.popularity_scores(train, 20)) == {1: 1.173913, 4: 0.47619, 2: 0.454545, 3: 0.428571}
    summary = popularity.count_summary(popularity.item_totals(train)).first()
    assert (summary["mean"], summary["median"]) == (1.75, 1.5)


def test_popular_top_ties_by_id(spark):
    top = popularity.popular_top(popularity.popularity_scores(_train(spark), 0), 3).collect()
    assert [(r["rank"], r["item_id"]) for r in top] == [(1, 4), (2, 1), (3, 3)]


def test_tfidf_and_cosine(spark):
    w = text.tfidf(_docs(spark))
    doc4 = {r["term"]: round(r["weight"], 6) for r in w.filter("item_id = 4").collect()}
    assert doc4 == {"war": 0.515971, "drama": 0.856606}
    sims = {(r["item_id"], r["neighbor_id"]): round(r["similarity"], 6) for r in similarity.item_similarity(w).collect()}
    expected = {(1, 2): 0.704158, (1, 3): 0.281678, (1, 4): 0.433618, (2, 4): 0.297896, (3, 4): 0.476659}
    assert sims == {**expected, **{(b, a): v for (a, b), v in expected.items()}}


def test_similarity_blocks_agree(spark):
    """Any block size gives the same pairs: the kernel's block split is exact."""
    w = text.tfidf(_docs(spark))
    one = sorted((r[0], r[1], round(r[2], 9)) for r in similarity.item_similarity(w, block_size=100).collect())
    many = sorted((r[0], r[1], round(r[2], 9)) for r in similarity.item_similarity(w, block_size=1).collect())
    assert one == many


def test_neighbours_pad_with_zero_similarity(spark):
    docs = _docs(spark)
    near = similarity.similar_items(text.tfidf(docs), docs, 2).filter("item_id = 5").orderBy("rank").collect()
    assert [(r["neighbor_id"], r["similarity"]) for r in near] == [(1, 0.0), (2, 0.0)]


def _neighbours(spark):
    docs = _docs(spark)
    return similarity.similar_items(text.tfidf(docs), docs, 4)


def _lists(df):
    out = {}
    for r in df.orderBy("user_id", "rank").collect():
        out.setdefault(r["user_id"], []).append((r["item_id"], round(r["score"], 6)))
    return out


def test_content_recommender(spark):
    recs = _lists(content.recommend_content(_train(spark), _neighbours(spark), 2))
    assert recs == {1: [(4, 6.573765)], 2: [(4, 6.988233), (2, 6.230397)], 3: [(3, 7.0443)]}


def test_liked_content_recommender(spark):
    recs = _lists(content.recommend_content_liked(_train(spark), _neighbours(spark), 2))
    assert recs == {
        1: [(4, 0.433618), (3, 0.281678)],
        2: [(4, 0.455138), (2, 0.352079)],
        3: [(3, 0.379168), (5, 0.0)],
    }


def _ranked(spark, user_items):
    rows = [(1, r + 1, i, float(10 - r)) for r, i in enumerate(user_items)]
    return spark.createDataFrame(rows, "user_id long, rank int, item_id long, score double")


def test_mixed_hybrid(spark):
    nb = _neighbours(spark)
    a = content.recommend_mixed(_ranked(spark, [5, 4]), _ranked(spark, [4]), nb, 2)
    assert [r["item_id"] for r in a.orderBy("rank").collect()] == [4, 5]
    b = content.recommend_mixed(_ranked(spark, [3, 5]), _ranked(spark, [4]), nb, 2)
    assert [(r["item_id"], round(r["score"], 6)) for r in b.orderBy("rank").collect()] == [(3, 0.476659), (4, 0.476659)]


def test_cascade_keeps_best_ranked_seed(spark):
    out = content.recommend_cascade(_ranked(spark, [3, 2]), _neighbours(spark), 2)
    assert [(r["item_id"], round(r["score"], 6)) for r in out.orderBy("rank").collect()] == [(4, 0.476659), (1, 0.281678)]


def test_precision_both_denominators(spark):
    test = spark.createDataFrame(
        [(1, 4, 9), (1, 3, 5), (2, 2, 3), (3, 5, 8), (3, 3, 7), (4, 1, 9)], "user_id long, item_id long, rating int"
    )
    recs = spark.createDataFrame(
        [(1, 1, 4), (1, 2, 3), (2, 1, 4), (2, 2, 2), (3, 1, 3)], "user_id long, rank int, item_id long"
    )
    per_user = evaluation.user_precision(recs, evaluation.relevant_items(test), 2)
    got = {r["user_id"]: r["precision"] for r in per_user.collect()}
    assert got == {1: 0.5, 3: 1.0, 4: 0.0}
    summary = evaluation.precision_at_k(per_user, 2).first()
    assert summary["precision"] == 0.5
    assert summary["precision_over_k"] == pytest.approx(1 / 3)


def test_rmse_and_fcp(spark):
    rows = [(1, 1, 9, 8.0), (1, 2, 7, 6.0), (1, 3, 5, 7.0), (2, 1, 8, 7.0), (2, 2, 4, 5.0)]
    pred = spark.createDataFrame(rows, "user_id long, item_id long, rating int, estimate double")
    assert evaluation.rmse(pred).first()["rmse"] == pytest.approx(1.264911, abs=1e-6)
    f = evaluation.fcp(pred).first()
    assert (round(f["fcp"], 6), round(f["fcp_pooled"], 6)) == (0.6, 0.75)


def test_stand_in_estimates_clip(spark):
    train = spark.createDataFrame([(7, 7, 5), (1, 2, 5)], "user_id long, item_id long, rating int")
    model = factors.stand_in_model(train)
    pairs = spark.createDataFrame([(7, 7), (99, 7), (99, 98)], "user_id long, item_id long")
    est = {(r[0], r[1]): r["estimate"] for r in factors.predict(model, pairs).select("user_id", "item_id", "estimate").collect()}
    # id 7: bias (7 % 9 - 4) / 4 = 0.75; factors ((7 (j + 3)) % 17 - 8) / 8 for j = 0..3
    f = [((7 * (j + 3)) % 17 - 8) / 8 for j in range(4)]
    assert est[(7, 7)] == min(10.0, 5.5 + 1.5 + sum(x * x for x in f))
    assert est[(99, 7)] == 5.5 + 0.75
    assert est[(99, 98)] == 5.5


def test_recommend_unseen_excludes_history(spark):
    train = _train(spark)
    recs = factors.recommend_unseen(factors.stand_in_model(train), train, 5, block_size=1).collect()
    seen = {(r["user_id"], r["item_id"]) for r in train.collect()}
    assert recs and all((r["user_id"], r["item_id"]) not in seen for r in recs)
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_user.values())


def test_split_laws(spark):
    rows = [(u, i, (u * i) % 10 + 1) for u in range(1, 30) for i in range(1, u + 1)]
    inter = spark.createDataFrame(rows, "user_id long, item_id long, rating int")
    parts = evaluation.holdout_split(inter).collect()
    assert sorted((r[0], r[1], r[2]) for r in parts) == sorted(rows)
    per_user = {}
    for r in parts:
        per_user.setdefault(r["user_id"], []).append(r["part"])
    for u, p in per_user.items():
        n = len(p)
        assert p.count("test") == min(n - 1, (2 * n + 5) // 10)
        if "test" in p:
            assert "train" in p


def test_stop_words_leave_vocabulary_and_weights(spark):
    docs = _docs(spark)
    terms = {r["term"]: r["df"] for r in text.vocabulary(docs, ["drama", "nolan"]).collect()}
    assert terms == {"space": 2, "war": 2, "music": 1, "comedy": 1}
    weights = text.tfidf(docs, ["drama", "nolan"]).filter("item_id in (3, 4)").collect()
    assert {(r["item_id"], r["term"]): round(r["weight"], 6) for r in weights} == {(3, "music"): 1.0, (4, "war"): 1.0}


def test_chosen_users_get_the_same_lists(spark):
    train = _train(spark)
    model = factors.stand_in_model(train)
    everyone = factors.recommend_unseen(model, train, 2).collect()
    chosen = factors.recommend_unseen(model, train, 2, users=spark.createDataFrame([(2,), (99,)], "user_id long")).collect()
    assert sorted(chosen) == sorted(r for r in everyone if r["user_id"] == 2) and chosen


def test_wide_ids_are_fitted_and_returned(spark):
    wide = 2**40
    train = _train(spark).selectExpr(f"user_id + {wide} as user_id", f"item_id - {wide} as item_id", "rating")
    model = factors.fit_factors(train, rank=2, max_iter=2)
    users, items = model.users.collect(), model.items.collect()
    assert {r["id"] - wide for r in users} == {1, 2, 3} and {r["id"] + wide for r in items} == {1, 2, 3, 4}
    assert all(any(r["factors"]) for r in users + items)
    index = factors.index_ids(train.selectExpr("item_id as id"), buckets=2).collect()
    assert sorted(r["index"] for r in index) == [0, 1, 2, 3]


def test_large_blocks_send_each_item_to_few_tasks():
    assert [tiles.block_count(n) for n in (0, 2_000, 240_000, 1_000_000)] == [1, 1, 16, 16]


@pytest.mark.parametrize("n", [1, 7, 400])
def test_best_per_row_over_tiles_equals_sorting(n):
    rng = np.random.default_rng(n)
    scores = rng.integers(0, 50, (30, 900)) / 50  # many ties
    best = tiles.BestPerRow(30, n)
    for cols in (slice(0, 500), slice(500, 900)):
        best.add(slice(0, 30), np.arange(900)[cols], scores[:, cols])
    row, column, found = best.result()
    want = np.argsort(-scores, axis=1, kind="stable")[:, :n]
    assert row.tolist() == np.repeat(np.arange(30), n).tolist()
    assert column.tolist() == want.ravel().tolist()
    assert found.tolist() == scores[row, column].tolist()


def test_block_similarities_equal_a_dense_product(monkeypatch):
    """Two blocks of several tiles, with frequent terms as dense columns and rare ones as pairs."""
    monkeypatch.setattr(tiles, "TILE", 16)
    rng = np.random.default_rng(5)
    dense = rng.random((90, 300)) * (rng.random((90, 300)) < np.linspace(0.005, 0.6, 300))
    lists = [np.flatnonzero(row) for row in dense]
    columns = {"item_id": range(90), "terms": lists, "weights": [row[t] for row, t in zip(dense, lists)]}
    batch = pa.record_batch([pa.array(x) for x in columns.values()], names=list(columns))
    a, b = similarity._Block([batch.slice(0, 50)]), similarity._Block([batch.slice(50)])
    product = np.zeros((50, 40))
    for rows, cols, sims in similarity._similarity_tiles(a, b):
        product[rows, cols] = sims
    assert np.allclose(product, dense[:50] @ dense[50:].T, atol=1e-12)


def test_users_with_equal_profiles_share_one_ranking(spark):
    """Thirty users alike are scored as one profile, and each still gets the best items they have not rated."""
    train = spark.createDataFrame([(u * 153, i, 5) for u in range(1, 31) for i in range(1, 40) if (u + i) % 3], "user_id long, item_id long, rating int")
    model, scored = factors.stand_in_model(train), []
    lists = factors.recommend_unseen(model, train, 3, save=lambda df: scored.append(df) or df)
    assert scored[1].select("profile").distinct().count() == 1
    pairs = train.select("user_id").distinct().crossJoin(train.select("item_id").distinct()).join(train, ["user_id", "item_id"], "left_anti")
    want = {}
    for r in sorted(factors.predict(model, pairs).collect(), key=lambda r: (-r["estimate"], r["item_id"])):
        want.setdefault(r["user_id"], []).append((r["item_id"], round(r["estimate"], 6)))
    assert _lists(lists) == {u: found[:3] for u, found in want.items()}


def test_meeting_blocks_copies_no_rows(spark):
    """Every pair of blocks meets once, and no row is sent anywhere for it."""
    rows = spark.range(20).select("id", (F.col("id") % 5).cast("int").alias("place"))
    left = blocks.saved_blocks(rows.select("id"), blocks.block_of("id", 4))

    def count(a, b):
        yield pa.record_batch([pa.array([a.num_rows * (a.num_rows - 1) // 2 if b is None else a.num_rows * b.num_rows])], names=["n"])

    assert left.count() <= 4
    assert blocks.meet(left, left, count, "n long").groupBy().sum("n").first()[0] == 20 * 19 // 2
    right = blocks.saved_blocks(rows.where("id < 7").select("id"), blocks.block_of("id", 3))
    assert blocks.meet(left, right, lambda a, b: iter([pa.record_batch([pa.array([a.num_rows * b.num_rows])], names=["n"])]), "n long").groupBy().sum("n").first()[0] == 140


def test_similar_pairs_need_no_copies_of_the_items(spark):
    pairs = similarity.item_similarity(text.tfidf(_docs(spark)), block_size=1)
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_unseen_items_are_scored_without_copies_of_the_factors(spark):
    """One shuffle ranks the local winners; none deals users or items to block pairs."""
    train, saved = _train(spark), []
    factors.recommend_unseen(factors.stand_in_model(train), train, 2, block_size=1, save=lambda df: saved.append(df) or df)
    assert saved[1]._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
