"""Popularity recommender: shrunken rating sums.

``score = sum(rating) / (count + C)``. The shrinkage ``C`` pulls items with few
ratings towards zero (not towards the mean); it is a number, or the mean or
median of the per-item rating counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ranking import rank_key, top_n, top_n_per_group

DEFAULT_SHRINKAGE = 20.0


def item_totals(train: DataFrame) -> DataFrame:
    """Per item: rating rows ``n_ratings`` and their sum ``sum_ratings`` (partially aggregated)."""
    return train.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").cast("bigint").alias("sum_ratings")
    )


def count_summary(totals: DataFrame) -> DataFrame:
    """One row with the mean and the median of ``n_ratings`` over items.

    The median is taken from the frequency table of counts (mean of the two
    middle values for an even number of items), never from all values at once.
    """
    freq = totals.groupBy(F.col("n_ratings").alias("v")).agg(F.count(F.lit(1)).alias("f"))
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (
        freq.withColumn("cum", F.sum("f").over(w))
        .withColumn("start", F.col("cum") - F.col("f") + 1)
        .withColumn("N", F.sum("f").over(Window.partitionBy()))
    )
    lo = F.floor((F.col("N") + 1) / 2)
    hi = F.floor(F.col("N") / 2) + 1
    return cum.agg(
        (F.sum(F.col("v") * F.col("f")) / F.sum("f")).cast("double").alias("mean"),
        (
            (
                F.max(F.when((F.col("start") <= lo) & (F.col("cum") >= lo), F.col("v")))
                + F.max(F.when((F.col("start") <= hi) & (F.col("cum") >= hi), F.col("v")))
            )
            / 2
        ).cast("double").alias("median"),
    )


def popularity_scores(train: DataFrame, shrinkage: float | str = DEFAULT_SHRINKAGE) -> DataFrame:
    """``item_id, n_ratings, sum_ratings, score`` with ``score = sum / (n + C)``.

    ``shrinkage`` is a number or ``"mean"``/``"median"`` of per-item counts; the
    derived value is one broadcast row.
    """
    totals = item_totals(train)
    if isinstance(shrinkage, str):
        c = count_summary(totals).select(F.col(shrinkage).alias("_c"))
        scored = totals.join(F.broadcast(c), how="cross")
    else:
        scored = totals.withColumn("_c", F.lit(float(shrinkage)))
    score = F.col("sum_ratings") / (F.col("n_ratings") + F.col("_c"))
    return scored.select("item_id", "n_ratings", "sum_ratings", score.cast("double").alias("score"))


def popular_top(scores: DataFrame, k: int) -> DataFrame:
    """The global top ``k`` by rounded score, ties by item id: ``rank, item_id, score``."""
    return top_n(scores, k, [rank_key("score").desc(), F.col("item_id").asc()]).select(
        F.col("rank").cast("int"), "item_id", "score"
    )


def for_every_user(top: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of a top-k list, with all their columns, for each distinct user.

    The list has at most k rows, so broadcasting it next to the users is bounded
    whatever the data size.
    """
    return users.select("user_id").distinct().join(F.broadcast(top), how="cross").select("user_id", *top.columns)


def recommend_popular(scores: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """The same top ``k`` for every user; items the user rated stay in."""
    return for_every_user(popular_top(scores, k), users)


def shrinkage_sweep(train: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` items for shrinkage 20, 0, the mean and the median count, side by side."""
    totals = item_totals(train)
    summary = count_summary(totals)
    factors = summary.select(
        F.inline(
            F.array(
                F.struct(F.lit("20").alias("factor"), F.lit(20.0).alias("c_value")),
                F.struct(F.lit("0").alias("factor"), F.lit(0.0).alias("c_value")),
                F.struct(F.lit("mean").alias("factor"), F.col("mean").alias("c_value")),
                F.struct(F.lit("median").alias("factor"), F.col("median").alias("c_value")),
            )
        )
    )
    scored = totals.join(F.broadcast(factors), how="cross").withColumn(
        "score", (F.col("sum_ratings") / (F.col("n_ratings") + F.col("c_value"))).cast("double")
    )
    ranked = top_n_per_group(scored, ["factor"], k, [rank_key("score").desc(), F.col("item_id").asc()])
    return ranked.select("factor", "c_value", F.col("rank").cast("int"), "item_id", "score")
