"""Biased matrix-factorisation: fitting, prediction and top-k unseen items.

A model is a global mean plus two tables ``(id, bias, factors array<double>)``,
one for users and one for items. The estimate of a pair is
``clip(mu + b_u + b_i + p_u . q_i, 1, 10)``; the terms of an id absent from the
tables are 0.

Fitting: item and then user biases are damped means of residuals (two
aggregations); Spark ML's ALS then factorises what the biases leave over.

Top-k unseen items for every user is "score all items for all users". Users with
equal bias and factors order all items alike, so each such profile is ranked once,
as deep as its users' histories need: one with s rated items finds the top k unseen
among the first k + s. A user whose profile is unique has the rated items masked
instead, and needs only k.

Profiles and items are hashed into a few large blocks, which are saved once; every
pair of them meets in a task that computes dense matrix products tile by tile and
emits only its local best per profile. A final ranking of the local winners is exact because every block
applies the same total order (score rounded to 9 decimals descending, then item id
ascending).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.blocks import block_of, meet, saved_blocks
from reelrank.functions.ranking import rank_key, top_n_per_group
from reelrank.functions.tiles import BestPerRow, block_count, tiles

RATING_MIN = 1.0
RATING_MAX = 10.0
N_FACTORS = 100


@dataclass
class FactorModel:
    """Global mean and per-entity ``(id, bias, factors)`` tables."""

    global_mean: float
    users: DataFrame
    items: DataFrame

    def as_table(self) -> DataFrame:
        """``entity, id, bias, factors, global_mean`` rows for users and items."""
        mu = F.lit(float(self.global_mean)).cast("double")
        u = self.users.select(F.lit("user").alias("entity"), "id", "bias", "factors", mu.alias("global_mean"))
        i = self.items.select(F.lit("item").alias("entity"), "id", "bias", "factors", mu.alias("global_mean"))
        return u.unionByName(i)

    @classmethod
    def from_table(cls, table: DataFrame) -> FactorModel:
        """The model that ``as_table`` wrote; an empty table gives a model without ids."""
        first = table.select("global_mean").first()
        users, items = (table.filter(F.col("entity") == x).select("id", "bias", "factors") for x in ("user", "item"))
        return cls(float(first[0]) if first else 0.0, users, items)


def stand_in_model(train: DataFrame, n_factors: int = 4, mean: float = 5.5) -> FactorModel:
    """A fixed model derived from ids alone, for testing the scoring machinery.

    For an id x: bias ``(x mod 9 - 4) / 4`` and factor j ``((x (j + 3)) mod 17 - 8) / 8``.
    All values are exact in binary and repeat every 153 ids, so ties are common
    and stable. Only ids present in ``train`` get entries.
    """

    def table(col: str) -> DataFrame:
        x = F.col("id")
        factors = F.array(*[((F.pmod(x * (j + 3), F.lit(17)) - 8) / 8.0).cast("double") for j in range(n_factors)])
        return (
            train.select(F.col(col).alias("id"))
            .distinct()
            .select("id", ((F.pmod(x, F.lit(9)) - 4) / 4.0).cast("double").alias("bias"), factors.alias("factors"))
        )

    return FactorModel(mean, table("user_id"), table("item_id"))


def _dot(a: F.Column, b: F.Column) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def predict(model: FactorModel, pairs: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """Add ``estimate``: the clipped model estimate of each ``(user_id, item_id)`` row."""
    u = model.users.select(F.col("id").alias("user_id"), F.col("bias").alias("_bu"), F.col("factors").alias("_pu"))
    i = model.items.select(F.col("id").alias("item_id"), F.col("bias").alias("_bi"), F.col("factors").alias("_qi"))
    joined = pairs.join(u, "user_id", "left").join(i, "item_id", "left")
    dot = F.when(F.col("_pu").isNotNull() & F.col("_qi").isNotNull(), _dot(F.col("_pu"), F.col("_qi"))).otherwise(0.0)
    raw = F.lit(float(model.global_mean)) + F.coalesce("_bu", F.lit(0.0)) + F.coalesce("_bi", F.lit(0.0)) + dot
    est = F.least(F.lit(hi), F.greatest(F.lit(lo), raw))
    return joined.withColumn("estimate", est.cast("double")).drop("_bu", "_pu", "_bi", "_qi")


def index_ids(ids: DataFrame, buckets: int = 4096) -> DataFrame:
    """``(id, index)``: consecutive numbers from 0 for the distinct values of ``id``.

    Ids are numbered within hash buckets, and each bucket starts where the ones
    before it end, so only the ``buckets`` totals meet in one task.
    """
    placed = ids.select("id").distinct().withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("bucket").orderBy("id")) - 1
    return placed.withColumn("number", number).join(starts, "bucket").select("id", (F.col("start") + F.col("number")).alias("index"))


def fit_factors(
    train: DataFrame,
    rank: int = N_FACTORS,
    max_iter: int = 10,
    reg: float = 0.1,
    item_damping: float = 10.0,
    user_damping: float = 15.0,
    seed: int = 42,
    save: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> FactorModel:
    """Fit a biased factor model of explicit ratings.

    Biases are damped residual means; ALS (seeded, not non-negative) fits the
    residual with ``rank`` factors. ``rank=0`` gives a biases-only model. ALS
    needs 32-bit ids; wider ones are numbered for the fit and returned as given.
    ``save`` may write the bias tables and return them as read back; their joins
    with the ratings can then split a very popular item or a very active user.
    """
    from pyspark.ml.recommendation import ALS

    spark = train.sparkSession
    ratings = train.select("user_id", "item_id", F.col("rating").cast("double").alias("rating"))
    mu = ratings.agg(F.avg("rating")).first()[0]
    mu = float(mu) if mu is not None else 0.0
    item_b = save(ratings.groupBy("item_id").agg(
        (F.sum(F.col("rating") - mu) / (F.count(F.lit(1)) + item_damping)).alias("bi")
    ))
    with_bi = ratings.join(item_b, "item_id")
    user_b = save(with_bi.groupBy("user_id").agg(
        (F.sum(F.col("rating") - mu - F.col("bi")) / (F.count(F.lit(1)) + user_damping)).alias("bu")
    ))
    if rank <= 0:
        empty = F.array().cast("array<double>")
        return FactorModel(
            mu,
            user_b.select(F.col("user_id").alias("id"), F.col("bu").alias("bias"), empty.alias("factors")),
            item_b.select(F.col("item_id").alias("id"), F.col("bi").alias("bias"), empty.alias("factors")),
        )
    limits = ratings.agg(F.max("user_id"), F.max("item_id"), F.min("user_id"), F.min("item_id")).first()
    wide = any(v is not None and not (0 <= v < 2**31) for v in limits)
    resid = with_bi.join(user_b, "user_id").select(
        F.col("user_id").alias("u"), F.col("item_id").alias("i"), (F.col("rating") - mu - F.col("bi") - F.col("bu")).alias("r")
    )
    if wide:
        user_index, item_index = (index_ids(ratings.select(F.col(c).alias("id"))) for c in ("user_id", "item_id"))
        resid = resid.join(user_index.select(F.col("id").alias("u"), F.col("index").alias("ui")), "u")
        resid = resid.join(item_index.select(F.col("id").alias("i"), F.col("index").alias("ii")), "i")
        resid = resid.select(F.col("ui").alias("u"), F.col("ii").alias("i"), "r")
    resid = resid.select(F.col("u").cast("int").alias("u"), F.col("i").cast("int").alias("i"), "r")
    if spark.sparkContext.getCheckpointDir() is None and spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="u",
        itemCol="i",
        ratingCol="r",
        nonnegative=False,
        implicitPrefs=False,
        seed=seed,
        coldStartStrategy="nan",
        checkpointInterval=5,
    )
    fitted = als.fit(resid)
    uf = fitted.userFactors.select(F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<double>").alias("factors"))
    itf = fitted.itemFactors.select(F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<double>").alias("factors"))
    if wide:
        uf = uf.withColumnRenamed("id", "index").join(user_index, "index").select("id", "factors")
        itf = itf.withColumnRenamed("id", "index").join(item_index, "index").select("id", "factors")
    users = user_b.select(F.col("user_id").alias("id"), F.col("bu").cast("double").alias("bias")).join(uf, "id", "left")
    items = item_b.select(F.col("item_id").alias("id"), F.col("bi").cast("double").alias("bias")).join(itf, "id", "left")
    zeros = F.array_repeat(F.lit(0.0), rank)
    users = users.withColumn("factors", F.coalesce("factors", zeros))
    items = items.withColumn("factors", F.coalesce("factors", zeros))
    return FactorModel(mu, users, items)


def _vectors(entities: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in ascending order, biases and factors."""
    entities = entities.sort_values("id")
    return entities["id"].to_numpy(np.int64), entities["bias"].to_numpy(np.float64), np.vstack(entities["factors"].to_numpy()).astype(np.float64)


def _block_scorer(mu: float, lo: float, hi: float):
    """Function for one pair of a profile block and an item block: scores in tiles, leaving out masked pairs."""

    def score(profiles: pa.Table, items: pa.Table) -> Iterator[pa.RecordBatch]:
        left = profiles.to_pandas()
        described, masked = left[left["depth"].notna()], left[left["depth"].isna()]
        pid, pb, p = _vectors(described)
        iid, ib, q = _vectors(items.to_pandas())
        best = BestPerRow(len(pid), described.sort_values("id")["depth"].to_numpy(np.int64))
        rated = masked["item_id"].to_numpy(np.int64)
        c = np.minimum(np.searchsorted(iid, rated), len(iid) - 1)
        here = iid[c] == rated  # the others lie in other item blocks
        r, c = np.searchsorted(pid, masked["id"].to_numpy(np.int64)[here]), c[here]
        order = np.argsort(r, kind="stable")
        r, c = r[order], c[order]
        for rows in tiles(len(pid)):
            first, last = np.searchsorted(r, (rows.start, rows.stop))
            mr, mc = r[first:last] - rows.start, c[first:last]
            for cols in tiles(len(iid)):
                s = np.clip(mu + pb[rows, None] + ib[None, cols] + p[rows] @ q[cols].T, lo, hi)
                here = (mc >= cols.start) & (mc < cols.stop)
                s[mr[here], mc[here] - cols.start] = -np.inf
                best.add(rows, iid[cols], s)
        row, item, found = best.result()
        yield pa.record_batch([pa.array(pid[row]), pa.array(item), pa.array(found)], names=["profile", "item_id", "score"])

    return score


def recommend_unseen(
    model: FactorModel,
    train: DataFrame,
    k: int = 5,
    block_size: int | None = None,
    lo: float = RATING_MIN,
    hi: float = RATING_MAX,
    min_estimate: float | None = None,
    users: DataFrame | None = None,
    save: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Top ``k`` training items each training user has not rated, by clipped estimate.

    Candidates are the distinct items of ``train``; users are its distinct users,
    or those of them that ``users`` (``user_id``) lists; only these are scored.
    Ranking is by estimate rounded to 9 decimals, then item id. ``min_estimate``
    drops candidates whose estimate is not above it. ``save`` may write the users'
    profiles and the profiles' lists and return them as read back.
    """
    first = model.items.select(F.size("factors")).first()
    n_f = max(first[0], 0) if first else 0
    no_factors = F.array_repeat(F.lit(0.0), n_f) if n_f else F.array().cast("array<double>")

    def described(ids: DataFrame, entities: DataFrame) -> DataFrame:
        known = ids.join(entities.select("id", "bias", "factors"), "id", "left")
        factors = F.coalesce("factors", no_factors) if n_f else no_factors
        return known.select("id", F.coalesce("bias", F.lit(0.0)).alias("bias"), factors.alias("factors"))

    items = train.select("item_id").distinct()
    rated = train if users is None else train.join(users.select("user_id"), "user_id", "left_semi")
    seen = rated.select("user_id", "item_id").distinct()
    people = described(seen.groupBy("user_id").count().select(F.col("user_id").alias("id")), model.users)
    shared = people.groupBy("bias", "factors").agg(F.min("id").alias("profile"), F.count(F.lit(1)).alias("n_users"))
    members = people.join(shared, ["bias", "factors"]).select(F.col("id").alias("user_id"), "profile", F.col("n_users") == 1)
    members = save(members.toDF("user_id", "profile", "alone").join(seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_seen")), "user_id").select(
        "user_id", "profile", "alone", F.when(F.col("alone"), k).otherwise(F.col("n_seen") + k).alias("depth")
    ))
    depths = members.groupBy("profile").agg(F.max("depth").alias("depth"))
    n_profiles, n_items = depths.count(), items.count()
    n_pb, n_ib = (block_count(n, block_size, blocks=8) for n in (n_profiles, n_items))

    profiles = described(depths.select(F.col("profile").alias("id")), model.users).join(depths.withColumnRenamed("profile", "id"), "id")
    masked = seen.join(members.where("alone"), "user_id", "left_semi").select(
        F.col("user_id").alias("id"), F.lit(None).cast("double").alias("bias"), F.lit(None).cast("array<double>").alias("factors"), F.lit(None).cast("bigint").alias("depth"), "item_id"
    )
    left = profiles.select("id", "bias", "factors", F.col("depth").cast("bigint"), F.lit(None).cast("bigint").alias("item_id")).unionByName(masked)
    right = described(items.select(F.col("item_id").alias("id")), model.items)
    local = meet(
        saved_blocks(left, block_of("id", n_pb)),
        saved_blocks(right, block_of("id", n_ib)),
        _block_scorer(float(model.global_mean), lo, hi),
        "profile long, item_id long, score double",
    )
    if min_estimate is not None:
        local = local.filter(F.col("score") > min_estimate)
    order = [rank_key("score").desc(), F.col("item_id").asc()]
    lists = save(local.withColumn("place", F.row_number().over(Window.partitionBy("profile").orderBy(*order))))
    places = members.select("user_id", "profile", F.explode(F.sequence(F.lit(1), F.col("depth").cast("int"))).alias("place"))
    unseen = places.join(lists, ["profile", "place"]).join(seen, ["user_id", "item_id"], "left_anti")
    ranked = top_n_per_group(unseen, ["user_id"], k, order)
    return ranked.select("user_id", F.col("rank").cast("int"), "item_id", "score")
