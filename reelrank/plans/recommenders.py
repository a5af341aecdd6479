"""Queries of the recommender study: hold-out split, recommenders and their evaluation.

Every recommender answers for all training users at once. The lists that
several queries share (the split, the collaborative lists, the neighbour
tables) are saved by ``Study`` so each is computed once per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import session
from reelrank.functions.ranking import rank_key, top_n
from reelrank.operators import analytics, colikes, content, evaluation, factors, popularity
from reelrank.plans.metadata import METADATA_STEPS_SQL
from reelrank.plans.study import Study
from reelrank.sources import files

MODELS = ("popular", "collaborative", "content", "content_overview", "content_liked", "mixed", "cascade")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).split


def relevant_items(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).relevant


def popularity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).popularity.select(
        "item_id", F.col("n_ratings").cast("bigint"), F.col("sum_ratings").cast("bigint"), "score"
    )


def co_liked_films(spark: SparkSession, folder: str) -> DataFrame:
    """The ten films most often liked by the users who like each film."""
    return colikes.co_liked_items(Study(spark, folder).likes)


def recommend_popular(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).popular(5)


def user_precision(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return evaluation.user_precision(s.popular(5), s.relevant, 5)


def precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return evaluation.precision_at_k(evaluation.user_precision(s.popular(5), s.relevant, 5), 5)


def shrinkage_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return popularity.shrinkage_sweep(Study(spark, folder).train, 5)


def planted_precision_check(spark: SparkSession, folder: str) -> DataFrame:
    """Precision of the popularity top k against a test set holding every user's top popular item."""
    s = Study(spark, folder)
    best = top_n(s.popularity, 1, [rank_key("score").desc(), F.col("item_id").asc()]).select("item_id")
    planted = s.train_users.crossJoin(F.broadcast(best)).withColumn("rating", F.lit(10))
    relevant = evaluation.relevant_items(planted)
    out = None
    for k in (5, 10):
        p = evaluation.precision_at_k(evaluation.user_precision(s.popular(k), relevant, k), k).select(
            "k", "n_users", "precision"
        )
        out = p if out is None else out.unionByName(p)
    return out


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return factors.predict(s.stand_in, s.test).select("user_id", "item_id", "rating", "estimate")


def rmse_fixed_factors(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return evaluation.rmse(factors.predict(s.stand_in, s.test))


def fcp_fixed_factors(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return evaluation.fcp(factors.predict(s.stand_in, s.test))


def recommend_collaborative(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).collaborative(5)


def _fitted(s: Study) -> factors.FactorModel:
    model = factors.fit_factors(s.train, save=s.keep)
    return factors.FactorModel(model.global_mean, s.cut(model.users, "factor_users"), s.cut(model.items, "factor_items"))


def fit_factors(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted(Study(spark, folder)).as_table()


def recommend_factor_model(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return factors.recommend_unseen(_fitted(s), s.train, 5, save=s.keep)


def factor_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out RMSE and concordance of the fitted model, next to always predicting the training mean."""
    s = Study(spark, folder)
    model = _fitted(s)
    predicted = s.cut(factors.predict(model, s.test).select("user_id", "rating", "estimate"), "predicted")
    mean = s.train.agg(F.avg(F.col("rating").cast("double")).alias("_mu"))
    baseline = s.test.crossJoin(F.broadcast(mean)).agg(
        F.sqrt(F.avg(F.pow(F.col("_mu") - F.col("rating"), 2))).alias("baseline_rmse")
    )
    return (
        evaluation.rmse(predicted)
        .crossJoin(baseline)
        .crossJoin(evaluation.fcp(predicted))
        .select("n_predictions", "rmse", F.col("baseline_rmse").cast("double"), "fcp", "fcp_pooled")
    )


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return analytics.user_history(s.interactions, s.titles, 10)


def titled_popular(study: Study, k: int) -> DataFrame:
    """The ``k`` most popular items with titles, before the list is repeated for every user."""
    return analytics.attach_titles(popularity.popular_top(study.popularity, k), study.titles)


def attach_titles(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return popularity.for_every_user(titled_popular(s, 5), s.train_users).select("user_id", "rank", "item_id", "score", "title")


def compare(study: Study, lists_by_k: dict[int, dict[str, DataFrame]]) -> DataFrame:
    """Precision per (model, k) against the relevant hold-out items."""
    recs = {(model, k): df for k, lists in lists_by_k.items() for model, df in lists.items()}
    return evaluation.compare_models(recs, study.relevant).select(
        "model", F.col("k").cast("int"), F.col("n_users").cast("bigint"), F.col("precision").cast("double")
    )


def compare_recommenders(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return compare(s, {k: s.recommenders(k) for k in (5, 10)})


def coverage(study: Study, ks: tuple[int, ...] = (5, 10)) -> DataFrame:
    """Share of training items each recommender puts in at least one user's top k.

    A recommender with high precision but low coverage keeps proposing the same
    few items; this sits next to ``compare_recommenders`` to show that trade-off.
    """
    n_items = study.train.agg(F.count_distinct("item_id").alias("n_train_items"))
    out = None
    for k in ks:
        for model, recs in study.recommenders(k).items():
            part = recs.filter(F.col("rank") <= k).agg(F.count_distinct("item_id").alias("n_recommended_items")).select(
                F.lit(model).alias("model"), F.lit(k).cast("int").alias("k"), "n_recommended_items"
            )
            out = part if out is None else out.unionByName(part)
    return out.crossJoin(n_items).select(
        "model",
        "k",
        F.col("n_recommended_items").cast("bigint"),
        F.col("n_train_items").cast("bigint"),
        F.when(F.col("n_train_items") > 0, F.col("n_recommended_items") / F.col("n_train_items")).cast("double").alias("coverage"),
    )


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return coverage(Study(spark, folder))


def report(study: Study, k: int = 5) -> DataFrame:
    """History (top 5) and three recommenders' top k, with titles, for every training user."""
    users = study.train_users
    history = (
        analytics.user_history(study.interactions, study.titles, 10)
        .filter(F.col("rank") <= 5)
        .join(users, "user_id", "left_semi")
        .select("user_id", F.lit("history").alias("section"), "rank", "item_id", "title")
    )
    popular = popularity.for_every_user(titled_popular(study, k), users)
    parts = [history, popular.select("user_id", F.lit("popular").alias("section"), "rank", "item_id", "title")]
    for section, recs in (
        ("content", study.content(k)),
        ("content_liked", study.content_liked(k)),
    ):
        titled = analytics.attach_titles(recs.join(users, "user_id", "left_semi"), study.titles)
        parts.append(titled.select("user_id", F.lit(section).alias("section"), "rank", "item_id", "title"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("user_id", "section", F.col("rank").cast("int"), "item_id", "title")


def evaluate_recommenders(study: Study, out_dir: str, k: int = 5) -> DataFrame:
    """Fit every recommender on one split, save the comparison and case-study histories under ``out_dir``."""
    model = _fitted(study)
    cf = study.cut(factors.recommend_unseen(model, study.train, k, save=study.keep), "fitted_collaborative")
    lists = {
        "popular": study.popular(k),
        "collaborative": cf,
        "content": study.content(k),
        "content_overview": study.content(k, overview=True),
        "content_liked": study.content_liked(k),
        "mixed": content.recommend_mixed(cf, study.content(k), study.neighbors(False), k),
        "cascade": content.recommend_cascade(cf, study.neighbors(False), k),
    }
    table = compare(study, {k: lists})
    files.write_if_absent(table, f"{out_dir}/comparison")
    files.write_if_absent(analytics.user_history(study.interactions, study.titles, 10), f"{out_dir}/user_history")
    return files.read_saved(study.spark, f"{out_dir}/comparison", table.schema)


def recommender_evaluation_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate_recommenders(Study(spark, folder), session.run_folder(spark, "evaluation"))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

SPLIT_STEPS_SQL = METADATA_STEPS_SQL + """
, numbered AS (
    SELECT user_id, item_id, rating,
        row_number() OVER (PARTITION BY user_id ORDER BY md5('42:' || user_id || ':' || item_id), rating) AS pos,
        count(*) OVER (PARTITION BY user_id) AS n
    FROM interactions
), holdout AS (
    SELECT user_id, item_id, rating,
        CASE WHEN pos <= least(n - 1, (2 * n + 5) // 10) THEN 'test' ELSE 'train' END AS part
    FROM numbered
), train AS (SELECT user_id, item_id, rating FROM holdout WHERE part = 'train'
), test AS (SELECT user_id, item_id, rating FROM holdout WHERE part = 'test'
), relevant AS (SELECT DISTINCT user_id, item_id FROM test WHERE rating > 5
), pop AS (
    SELECT item_id, count(*) AS n_ratings, sum(rating) AS sum_ratings,
        CAST(sum(rating) AS DOUBLE) / (count(*) + 20) AS score
    FROM train GROUP BY item_id
), pop_top AS (
    SELECT item_id, score, row_number() OVER (ORDER BY round(score, 9) DESC, item_id) AS rank FROM pop
), popular AS (
    SELECT u.user_id, CAST(t.rank AS INTEGER) AS rank, t.item_id, t.score
    FROM (SELECT DISTINCT user_id FROM train) u CROSS JOIN (SELECT * FROM pop_top WHERE rank <= 5) t
), user_prec AS (
    SELECT r.user_id, r.n_relevant, coalesce(p.n_returned, 0) AS n_returned, coalesce(p.hits, 0) AS hits,
        CAST(coalesce(p.hits, 0) AS DOUBLE) / greatest(1, least(5, coalesce(p.n_returned, 0))) AS precision
    FROM (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY user_id) r
    LEFT JOIN (
        SELECT c.user_id, count(*) AS n_returned, count(v.item_id) AS hits
        FROM popular c LEFT JOIN relevant v ON v.user_id = c.user_id AND v.item_id = c.item_id
        WHERE c.rank <= 5 GROUP BY c.user_id) p ON p.user_id = r.user_id
), stand_in_users AS (
    SELECT DISTINCT user_id AS id FROM train
), stand_in_items AS (
    SELECT DISTINCT item_id AS id FROM train
), predicted AS (
    SELECT t.user_id, t.item_id, t.rating,
        least(10.0, greatest(1.0, 5.5
            + CASE WHEN u.id IS NULL THEN 0.0 ELSE (u.id % 9 - 4) / 4.0 END
            + CASE WHEN i.id IS NULL THEN 0.0 ELSE (i.id % 9 - 4) / 4.0 END
            + CASE WHEN u.id IS NULL OR i.id IS NULL THEN 0.0 ELSE
                ((u.id * 3) % 17 - 8) / 8.0 * ((i.id * 3) % 17 - 8) / 8.0
              + ((u.id * 4) % 17 - 8) / 8.0 * ((i.id * 4) % 17 - 8) / 8.0
              + ((u.id * 5) % 17 - 8) / 8.0 * ((i.id * 5) % 17 - 8) / 8.0
              + ((u.id * 6) % 17 - 8) / 8.0 * ((i.id * 6) % 17 - 8) / 8.0 END)) AS estimate
    FROM test t LEFT JOIN stand_in_users u ON u.id = t.user_id LEFT JOIN stand_in_items i ON i.id = t.item_id
)
"""

HOLDOUT_SPLIT_SQL = SPLIT_STEPS_SQL + "SELECT user_id, item_id, rating, part FROM holdout"

RELEVANT_ITEMS_SQL = SPLIT_STEPS_SQL + "SELECT user_id, item_id FROM relevant"

POPULARITY_SCORES_SQL = SPLIT_STEPS_SQL + "SELECT item_id, n_ratings, CAST(sum_ratings AS BIGINT) AS sum_ratings, score FROM pop"

RECOMMEND_POPULAR_SQL = SPLIT_STEPS_SQL + "SELECT user_id, rank, item_id, score FROM popular"

USER_PRECISION_SQL = SPLIT_STEPS_SQL + "SELECT user_id, n_relevant, n_returned, hits, precision FROM user_prec"

PRECISION_AT_K_SQL = SPLIT_STEPS_SQL + """
SELECT 5 AS k, count(*) AS n_users, coalesce(avg(precision), 0.0) AS precision,
    coalesce(avg(hits / 5.0), 0.0) AS precision_over_k FROM user_prec
"""

PREDICT_RATINGS_SQL = SPLIT_STEPS_SQL + "SELECT user_id, item_id, rating, estimate FROM predicted"

RMSE_FIXED_FACTORS_SQL = SPLIT_STEPS_SQL + """
SELECT count(*) AS n_predictions, sqrt(avg((estimate - rating) * (estimate - rating))) AS rmse FROM predicted
"""

FCP_FIXED_FACTORS_SQL = SPLIT_STEPS_SQL + """
, rows_ AS (SELECT *, row_number() OVER () AS rid FROM predicted)
, pair_counts AS (
    SELECT a.user_id,
        sum(CASE WHEN a.estimate > b.estimate AND a.rating > b.rating THEN 1 ELSE 0 END) AS nc,
        sum(CASE WHEN a.estimate >= b.estimate AND a.rating < b.rating THEN 1 ELSE 0 END) AS nd
    FROM rows_ a JOIN rows_ b ON a.user_id = b.user_id AND a.rid <> b.rid GROUP BY a.user_id)
, tot AS (
    SELECT coalesce(avg(CASE WHEN nc > 0 THEN nc END), 0.0) AS nc_mean,
        coalesce(avg(CASE WHEN nd > 0 THEN nd END), 0.0) AS nd_mean,
        CAST(coalesce(sum(nc), 0) AS DOUBLE) AS nc_sum, CAST(coalesce(sum(nd), 0) AS DOUBLE) AS nd_sum
    FROM pair_counts)
SELECT CASE WHEN nc_mean + nd_mean <> 0 THEN nc_mean / (nc_mean + nd_mean) END AS fcp,
    CASE WHEN nc_sum + nd_sum <> 0 THEN nc_sum / (nc_sum + nd_sum) END AS fcp_pooled
FROM tot
"""

SHRINKAGE_SWEEP_SQL = SPLIT_STEPS_SQL + """
, factors AS (
    SELECT '20' AS factor, 20.0 AS c_value
    UNION ALL SELECT '0', 0.0
    UNION ALL SELECT 'mean', (SELECT avg(n_ratings) FROM pop)
    UNION ALL SELECT 'median', (SELECT median(n_ratings) FROM pop))
SELECT factor, CAST(c_value AS DOUBLE) AS c_value, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
    SELECT f.factor, f.c_value, p.item_id, CAST(p.sum_ratings AS DOUBLE) / (p.n_ratings + f.c_value) AS score,
        row_number() OVER (PARTITION BY f.factor
            ORDER BY round(CAST(p.sum_ratings AS DOUBLE) / (p.n_ratings + f.c_value), 9) DESC, p.item_id) AS rank
    FROM pop p CROSS JOIN factors f)
WHERE rank <= 5
"""

PLANTED_PRECISION_CHECK_SQL = SPLIT_STEPS_SQL + """
, users AS (SELECT DISTINCT user_id FROM train)
, ks AS (SELECT 5 AS k UNION ALL SELECT 10)
SELECT k, (SELECT count(*) FROM users) AS n_users,
    CASE WHEN (SELECT count(*) FROM users) = 0 THEN 0.0
         ELSE 1.0 / least(k, (SELECT count(*) FROM pop)) END AS precision
FROM ks
"""

COLLABORATIVE_STEPS_SQL = """
, cand AS (
    SELECT u.id AS user_id, i.id AS item_id,
        least(10.0, greatest(1.0, 5.5 + (u.id % 9 - 4) / 4.0 + (i.id % 9 - 4) / 4.0
            + ((u.id * 3) % 17 - 8) / 8.0 * ((i.id * 3) % 17 - 8) / 8.0
            + ((u.id * 4) % 17 - 8) / 8.0 * ((i.id * 4) % 17 - 8) / 8.0
            + ((u.id * 5) % 17 - 8) / 8.0 * ((i.id * 5) % 17 - 8) / 8.0
            + ((u.id * 6) % 17 - 8) / 8.0 * ((i.id * 6) % 17 - 8) / 8.0)) AS score
    FROM stand_in_users u CROSS JOIN stand_in_items i
    WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.id AND t.item_id = i.id)
), collaborative AS (
    SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank FROM cand)
    WHERE rank <= 5
)
"""

RECOMMEND_COLLABORATIVE_SQL = SPLIT_STEPS_SQL + COLLABORATIVE_STEPS_SQL + "SELECT user_id, rank, item_id, score FROM collaborative"

USER_HISTORY_SQL = SPLIT_STEPS_SQL + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, rating, title FROM (
    SELECT x.user_id, x.item_id, x.rating, coalesce(t.title, 'ID ' || x.item_id) AS title,
        row_number() OVER (PARTITION BY x.user_id ORDER BY x.rating DESC, x.item_id) AS rank
    FROM interactions x LEFT JOIN titles t ON t.item_id = x.item_id)
WHERE rank <= 10
"""

ATTACH_TITLES_SQL = SPLIT_STEPS_SQL + """
SELECT p.user_id, p.rank, p.item_id, p.score, coalesce(t.title, 'Unknown ID (' || p.item_id || ')') AS title
FROM popular p LEFT JOIN titles t ON t.item_id = p.item_id
"""

CO_LIKED_FILMS_SQL = METADATA_STEPS_SQL + """
, liked AS (SELECT DISTINCT user_id, item_id FROM interactions WHERE rating > 7
), fans AS (SELECT item_id, count(*) AS n FROM liked GROUP BY 1
), both_liked AS (
    SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n_both
    FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
), scored AS (
    SELECT p.*, n_both / sqrt(CAST(x.n AS DOUBLE) * y.n) AS similarity
    FROM both_liked p JOIN fans x ON x.item_id = p.item_id JOIN fans y ON y.item_id = p.neighbor_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbor_id) AS rank FROM scored
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, neighbor_id, n_both, similarity FROM ranked WHERE rank <= 10
"""
