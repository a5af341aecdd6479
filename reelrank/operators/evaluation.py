"""Hold-out splitting and evaluation: precision, RMSE and concordance.

The split is a seeded per-user hold-out ordered by an MD5 key, which is the same
in any engine and any partitioning. To keep a very active user from being
sorted in one task, each user's rows are first counted per bucket of the key's
leading hex digits; whole buckets before the cut are test, whole buckets after
it are training, and only the one bucket that straddles the cut is ranked row
by row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
TEST_SHARE = 0.2
RELEVANT_ABOVE = 5
KEY_BUCKET_HEX_DIGITS = 3
RATING_SCALE = tuple(range(11))


def split_key(seed: int = SEED) -> F.Column:
    """Lower-case hex MD5 of ``'<seed>:<user_id>:<item_id>'``."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"), F.col("item_id").cast("string")))


def test_rows_for(n: F.Column, test_share: float) -> F.Column:
    """``min(n - 1, floor(share * n + 0.5))`` in integer arithmetic for the default share."""
    if test_share == TEST_SHARE:
        t = F.floor((2 * n + 5) / 10)
    else:
        t = F.floor(n * F.lit(test_share) + F.lit(0.5))
    return F.least(n - 1, t).cast("bigint")


def holdout_split(interactions: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``part`` ('test' or 'train') to every row.

    A user with n rows gets ``min(n - 1, floor(0.2 n + 0.5))`` test rows: the
    first ones by (MD5 key, rating). Train and test are disjoint, their union is
    the input, and every user with a test row keeps a training row.
    """
    keyed = interactions.withColumn("_key", split_key(seed)).withColumn(
        "_bucket", F.conv(F.substring("_key", 1, KEY_BUCKET_HEX_DIGITS), 16, 10).cast("int")
    )
    buckets = keyed.groupBy("user_id", "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    n_user = F.sum("_c").over(Window.partitionBy("user_id"))
    buckets = (
        buckets.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
        .withColumn("_t", test_rows_for(n_user, test_share))
        .withColumn("_take", F.greatest(F.lit(0), F.least(F.col("_c"), F.col("_t") - F.col("_before"))))
        .select("user_id", "_bucket", "_c", "_take")
    )
    joined = keyed.join(buckets, ["user_id", "_bucket"])
    whole = joined.filter((F.col("_take") == 0) | (F.col("_take") == F.col("_c"))).withColumn(
        "part", F.when(F.col("_take") == 0, "train").otherwise("test")
    )
    boundary = joined.filter((F.col("_take") > 0) & (F.col("_take") < F.col("_c")))
    pos = F.row_number().over(Window.partitionBy("user_id", "_bucket").orderBy("_key", "rating"))
    boundary = boundary.withColumn("part", F.when(pos <= F.col("_take"), "test").otherwise("train"))
    cols = [c for c in interactions.columns] + ["part"]
    return whole.select(*cols).unionByName(boundary.select(*cols))


def relevant_items(test: DataFrame, threshold: int = RELEVANT_ABOVE) -> DataFrame:
    """Distinct ``(user_id, item_id)`` of test rows rated strictly above ``threshold``."""
    return test.filter(F.col("rating") > threshold).select("user_id", "item_id").distinct()


def user_precision(recs: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """Per qualifying user: relevant count, returned count (rank <= k), hits and precision.

    Users with nothing relevant are skipped; a qualifying user without
    recommendations scores 0. ``precision = hits / max(1, min(k, n_returned))``.
    """
    rel = relevant.select("user_id", "item_id").distinct()
    returned = recs.filter(F.col("rank") <= k).select("user_id", "item_id")
    flagged = returned.join(rel.withColumn("_hit", F.lit(1)), ["user_id", "item_id"], "left")
    per_user = flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_returned"), F.count("_hit").alias("hits")
    )
    n_rel = rel.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    out = n_rel.join(per_user, "user_id", "left").fillna(0, subset=["n_returned", "hits"])
    denom = F.greatest(F.lit(1), F.least(F.lit(k), F.col("n_returned")))
    return out.select(
        "user_id",
        F.col("n_relevant").cast("bigint"),
        F.col("n_returned").cast("bigint"),
        F.col("hits").cast("bigint"),
        (F.col("hits") / denom).cast("double").alias("precision"),
    )


def precision_at_k(per_user: DataFrame, k: int) -> DataFrame:
    """Unweighted mean of per-user precision, and of hits / k; 0.0 without users."""
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.coalesce(F.avg("precision"), F.lit(0.0)).alias("precision"),
        F.coalesce(F.avg(F.col("hits") / k), F.lit(0.0)).alias("precision_over_k"),
    ).select(
        F.lit(k).cast("int").alias("k"),
        F.col("n_users").cast("bigint"),
        F.col("precision").cast("double"),
        F.col("precision_over_k").cast("double"),
    )


def rmse(predictions: DataFrame, estimate: str = "estimate") -> DataFrame:
    """``n_predictions`` and root mean squared error; NULL RMSE without rows."""
    return predictions.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_predictions"),
        F.sqrt(F.avg(F.pow(F.col(estimate) - F.col("rating"), 2))).cast("double").alias("rmse"),
    )


def fcp(predictions: DataFrame, estimate: str = "estimate", scale: tuple[int, ...] = RATING_SCALE) -> DataFrame:
    """Fraction of concordant pairs within users, averaged over users and pooled.

    Ratings take few distinct values, so pairs are never materialised: rows are
    first counted per ``(user, rating, estimate)``, and for each such group the
    number of a user's rows with a lower rating and a lower (or not higher)
    estimate comes from running sums over the user's estimate order. A rating
    that is not on ``scale`` is an error.
    """
    outside = F.raise_error(F.concat(F.lit("rating outside the scale: "), F.col("rating").cast("string")))
    rating = F.when(F.col("rating").isin(*scale) | F.col("rating").isNull(), F.col("rating")).otherwise(outside)
    g = predictions.groupBy("user_id", rating.alias("rating"), F.col(estimate).alias("est")).agg(F.count(F.lit(1)).alias("c"))
    by_est = Window.partitionBy("user_id").orderBy("est").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    peers = Window.partitionBy("user_id", "est")
    cols = []
    for r in scale:
        at_or_below = F.sum(F.when(F.col("rating") == r, F.col("c")).otherwise(0)).over(by_est)
        tied = F.sum(F.when(F.col("rating") == r, F.col("c")).otherwise(0)).over(peers)
        cols.append((r, at_or_below - tied, at_or_below))
    # concordant: lower rating and strictly lower estimate; discordant: higher rating, estimate not above
    nc_terms = [F.when(F.lit(r) < F.col("rating"), lt).otherwise(0) for r, lt, _ in cols]
    nd_terms = [F.when(F.lit(r) > F.col("rating"), le).otherwise(0) for r, _, le in cols]
    per_group = g.select(
        "user_id",
        (F.col("c") * sum(nc_terms[1:], nc_terms[0])).alias("nc"),
        (F.col("c") * sum(nd_terms[1:], nd_terms[0])).alias("nd"),
    )
    per_user = per_group.groupBy("user_id").agg(F.sum("nc").alias("nc"), F.sum("nd").alias("nd"))
    tot = per_user.agg(
        F.coalesce(F.avg(F.when(F.col("nc") > 0, F.col("nc"))), F.lit(0.0)).alias("NC"),
        F.coalesce(F.avg(F.when(F.col("nd") > 0, F.col("nd"))), F.lit(0.0)).alias("ND"),
        F.coalesce(F.sum("nc"), F.lit(0)).cast("double").alias("SC"),
        F.coalesce(F.sum("nd"), F.lit(0)).cast("double").alias("SD"),
    )
    return tot.select(
        F.when(F.col("NC") + F.col("ND") != 0, F.col("NC") / (F.col("NC") + F.col("ND"))).cast("double").alias("fcp"),
        F.when(F.col("SC") + F.col("SD") != 0, F.col("SC") / (F.col("SC") + F.col("SD"))).cast("double").alias("fcp_pooled"),
    )


def compare_models(recs_by_model: Mapping[tuple[str, int], DataFrame], relevant: DataFrame) -> DataFrame:
    """Precision per ``(model, k)``; each list must already be built with its k.

    All lists are stacked and meet the relevant items in one join. Users with
    nothing relevant don't count; the others do, with or without recommendations.
    """
    rel = relevant.select("user_id", "item_id").distinct()
    users = rel.select("user_id").distinct()
    lists = [
        recs.filter(F.col("rank") <= k).select(F.lit(model).alias("model"), F.lit(k).alias("k"), "user_id", "item_id")
        for (model, k), recs in recs_by_model.items()
    ]
    returned = reduce(DataFrame.unionByName, lists).join(users, "user_id", "left_semi")
    per_user = (
        returned.join(rel.withColumn("_hit", F.lit(1)), ["user_id", "item_id"], "left")
        .groupBy("model", "k", "user_id")
        .agg((F.count("_hit") / F.least("k", F.count(F.lit(1)))).alias("precision"))
    )
    totals = per_user.groupBy("model", "k").agg(F.sum("precision").alias("total"))
    names = relevant.sparkSession.createDataFrame(list(recs_by_model), "model string, k int")
    n_users = users.agg(F.count(F.lit(1)).alias("n_users"))
    precision = F.when(F.col("n_users") > 0, F.coalesce("total", F.lit(0.0)) / F.col("n_users")).otherwise(0.0)
    return names.join(totals, ["model", "k"], "left").crossJoin(n_users).select("model", "k", "n_users", precision.alias("precision"))
