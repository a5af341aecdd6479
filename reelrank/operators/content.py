"""Content-based and hybrid recommenders over a neighbour table.

A neighbour table is ``(item_id, rank, neighbor_id, similarity)`` with ranks
1..n per item (see ``similarity.similar_items``); every recommender here takes
a rank prefix of it. All of them return ``(user_id, rank, item_id, score)``
for every user at once, ranked by score rounded to 9 decimals, then item id.

The training rows are joined to at most k neighbours per rated item, so the
fan-out is bounded by k; rows of a very popular item are spread by adaptive
skew handling (or a broadcast of the neighbour prefix when it is measured
small). Seen items leave through an anti-join on ``(user_id, item_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ranking import rank_key, top_n_per_group

CONTENT_SHRINKAGE = 0.2
LIKED_ABOVE = 7


def _prefix(neighbors: DataFrame, k: int) -> DataFrame:
    return neighbors.filter(F.col("rank") <= k).select(
        "item_id", F.col("neighbor_id").alias("candidate"), "similarity"
    )


def _rank_users(scored: DataFrame, k: int, score: str = "score") -> DataFrame:
    ranked = top_n_per_group(scored, ["user_id"], k, [rank_key(score).desc(), F.col("item_id").asc()])
    return ranked.select("user_id", F.col("rank").cast("int"), "item_id", F.col(score).cast("double").alias("score"))


def _seen(train: DataFrame) -> DataFrame:
    return train.select("user_id", "item_id").distinct()


def recommend_content(
    train: DataFrame, neighbors: DataFrame, k: int = 5, shrinkage: float = CONTENT_SHRINKAGE
) -> DataFrame:
    """Neighbours of each rated item, seen ones dropped, scored ``sum(sim * r) / (sum(sim) + C)``.

    Each training row contributes its item's first ``k`` neighbours; the user's
    seen items are removed afterwards, so a user may get fewer than ``k``.
    """
    pairs = train.select("user_id", "item_id", "rating").join(_prefix(neighbors, k), "item_id")
    pairs = pairs.select("user_id", F.col("candidate").alias("item_id"), "similarity", "rating")
    unseen = pairs.join(_seen(train), ["user_id", "item_id"], "left_anti")
    scored = unseen.groupBy("user_id", "item_id").agg(
        (F.sum(F.col("similarity") * F.col("rating")) / (F.sum("similarity") + F.lit(shrinkage))).alias("score")
    )
    return _rank_users(scored, k)


def recommend_content_liked(
    train: DataFrame, neighbors: DataFrame, k: int = 5, min_rating: int = LIKED_ABOVE
) -> DataFrame:
    """Neighbours (first ``2k``) of items rated above ``min_rating``, unseen only, scored by mean similarity."""
    seeds = train.filter(F.col("rating") > min_rating).select("user_id", "item_id")
    pairs = seeds.join(_prefix(neighbors, 2 * k), "item_id").select(
        "user_id", F.col("candidate").alias("item_id"), "similarity"
    )
    unseen = pairs.join(_seen(train), ["user_id", "item_id"], "left_anti")
    scored = unseen.groupBy("user_id", "item_id").agg(F.avg("similarity").alias("score"))
    return _rank_users(scored, k)


def recommend_mixed(cf_recs: DataFrame, cb_recs: DataFrame, neighbors: DataFrame, k: int = 5) -> DataFrame:
    """Union of two top-k lists: items on both first, then by similarity to their own nearest neighbour.

    Output adds ``in_both``. ``score`` is the similarity of the item to its
    rank-1 neighbour, 0 when it has none.
    """
    cf = cf_recs.filter(F.col("rank") <= k).select("user_id", "item_id", F.lit(1).alias("_cf"))
    cb = cb_recs.filter(F.col("rank") <= k).select("user_id", "item_id", F.lit(1).alias("_cb"))
    union = cf.join(cb, ["user_id", "item_id"], "full_outer").select(
        "user_id", "item_id", (F.col("_cf").isNotNull() & F.col("_cb").isNotNull()).alias("in_both")
    )
    nearest = neighbors.filter(F.col("rank") == 1).select("item_id", F.col("similarity").alias("_nn"))
    scored = union.join(nearest, "item_id", "left").withColumn("score", F.coalesce("_nn", F.lit(0.0)))
    ranked = top_n_per_group(
        scored,
        ["user_id"],
        k,
        [F.col("in_both").desc(), rank_key("score").desc(), F.col("item_id").asc()],
    )
    return ranked.select("user_id", F.col("rank").cast("int"), "item_id", F.col("score").cast("double"), "in_both")


def recommend_cascade(cf_recs: DataFrame, neighbors: DataFrame, k: int = 5) -> DataFrame:
    """Neighbours (first ``k``) of each user's top-k items; a candidate keeps its best-ranked seed's similarity."""
    seeds = cf_recs.filter(F.col("rank") <= k).select("user_id", "item_id", F.col("rank").alias("seed_rank"))
    reached = seeds.join(_prefix(neighbors, k), "item_id").select(
        "user_id", F.col("candidate").alias("item_id"), "seed_rank", "similarity"
    )
    kept = reached.groupBy("user_id", "item_id").agg(F.min_by("similarity", "seed_rank").alias("score"))
    return _rank_users(kept, k)
