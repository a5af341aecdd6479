"""Regular refresh of saved recommendation lists with a model that is fitted once.

Each refresh saves the new lists of the users who rated something, as one more run
under ``lists``. A user's current list is that of the latest run that holds one, so
a refresh never touches the lists of other users, and a run is either complete or
absent.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import session
from reelrank.operators import factors
from reelrank.plans.study import Study
from reelrank.sources import files

LIST_LENGTH = 10
LAST_RUN = datetime.datetime(2017, 12, 1, tzinfo=datetime.timezone.utc)
LIST_SCHEMA = "user_id long, rank int, item_id long, score double"


def saved_model(train: DataFrame, out_dir: str, save: Callable[[DataFrame], DataFrame] = lambda df: df) -> factors.FactorModel:
    """The factor model kept under ``out_dir``, fitted on ``train`` if there is none yet."""
    spark, path = train.sparkSession, f"{out_dir}/model"
    if not files.path_exists(spark, path):
        files.write_if_absent(factors.fit_factors(train, save=save).as_table(), path)
    return factors.FactorModel.from_table(files.read_saved(spark, path))


def publish_lists(lists: DataFrame, out_dir: str, run: int) -> DataFrame:
    """Save ``lists`` as run number ``run``, unless that run is complete already, and return what is saved."""
    path = f"{out_dir}/lists/run={run}"
    files.write_if_absent(lists, path)
    return lists.sparkSession.read.schema(LIST_SCHEMA).parquet(path)


def current_lists(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each user's list from the latest run that holds one."""
    runs = spark.read.schema(f"{LIST_SCHEMA}, run long").parquet(f"{out_dir}/lists")
    latest = runs.groupBy("user_id").agg(F.max("run").alias("run"))
    return runs.join(latest, ["user_id", "run"], "left_semi").select("user_id", "rank", "item_id", "score")


def refresh_lists(interactions: DataFrame, model: factors.FactorModel, out_dir: str, since: datetime.datetime, run: int, k: int = LIST_LENGTH) -> DataFrame:
    """New top ``k`` lists for users with a rating at or after ``since``; returns them.

    ``interactions`` are all ratings with their ``ts``; a user's candidates are all
    rated items but those they have rated themselves.
    """
    changed = interactions.where(F.col("ts") >= int(since.timestamp())).select("user_id").distinct()
    return publish_lists(factors.recommend_unseen(model, interactions, k, users=changed), out_dir, run)


def recommendation_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish everyone's list as of the last run, then refresh those who have rated since."""
    study, out_dir = Study(spark, folder), session.run_folder(spark, "refresh")
    model, ratings = saved_model(study.train, out_dir, save=study.keep), study.dated_interactions
    publish_lists(factors.recommend_unseen(model, ratings.where(F.col("ts") < int(LAST_RUN.timestamp())), LIST_LENGTH, save=study.keep), out_dir, run=0)
    return refresh_lists(ratings, model, out_dir, LAST_RUN, run=1)
