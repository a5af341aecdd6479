"""Films liked by the same users: exact co-occurrence counts and cosine neighbours.

Pairs of likes are formed within each user, so a user with n likes makes n squared
pairs. The likes of very active users are dealt into parts of bounded size and each
pair of parts is joined on its own key, so no task holds more than one pair of parts
of a user, and Spark adds pair counts up before it shuffles them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ranking import rank_key, top_n_per_group

LIKED_ABOVE = 7
PART_SIZE = 1000


def likes(interactions: DataFrame, above: float = LIKED_ABOVE) -> DataFrame:
    """Distinct ``(user_id, item_id)`` with any rating above ``above``."""
    return interactions.filter(F.col("rating") > above).select("user_id", "item_id").distinct()


def pair_counts(liked: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """``(a, b, n_both)`` with a < b: how many users like both items of each pair that anyone likes.

    ``liked`` holds distinct pairs of user and item and should be a saved table, as it is read three times.
    """
    very_active = liked.groupBy("user_id").count().where(F.col("count") > part_size)
    parts = very_active.select("user_id", F.ceil(F.col("count") / part_size).cast("int").alias("parts"))
    dealt = liked.join(parts, "user_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("item_id"), F.col("parts")).cast("int"))
    # part x meets every part y >= x of the same user
    left = dealt.select("user_id", F.col("item_id").alias("x"), F.col("part").alias("px"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("py"))
    right = dealt.select("user_id", F.col("item_id").alias("y"), F.explode(F.sequence(F.lit(0), "part")).alias("px"), F.col("part").alias("py"))
    pairs = left.join(right, ["user_id", "px", "py"]).where("px < py or x < y")
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count(F.lit(1)).alias("n_both"))


def co_liked_items(liked: DataFrame, n: int = 10, part_size: int = PART_SIZE) -> DataFrame:
    """Per item, the ``n`` other items with the highest ``n_both / sqrt(n_i * n_j)``.

    Ties go to the smaller neighbour id; only items that share a user are listed.
    Output: ``item_id, rank, neighbor_id, n_both, similarity``.
    """
    fans = liked.groupBy("item_id").agg(F.count(F.lit(1)).alias("fans"))
    side = lambda x: fans.select(F.col("item_id").alias(x), F.col("fans").alias(f"fans_{x}"))
    scored = pair_counts(liked, part_size).join(side("a"), "a").join(side("b"), "b").withColumn(
        "similarity", F.col("n_both") / F.sqrt(F.col("fans_a").cast("double") * F.col("fans_b"))
    )
    directed = scored.select(F.explode(F.array(
        F.struct(F.col("a").alias("item_id"), F.col("b").alias("neighbor_id"), "n_both", "similarity"),
        F.struct(F.col("b").alias("item_id"), F.col("a").alias("neighbor_id"), "n_both", "similarity"),
    )).alias("p")).select("p.*")
    ranked = top_n_per_group(directed, ["item_id"], n, [rank_key("similarity").desc(), F.col("neighbor_id").asc()])
    return ranked.select("item_id", F.col("rank").cast("int"), "neighbor_id", "n_both", "similarity")
