"""Active users and rated films over recent days, from summaries that are saved once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import session
from reelrank.operators import audience
from reelrank.sources import files
from reelrank.tables import RawTables

PERIODS = (7, 30, 365)


def saved_summaries(ratings: DataFrame, out_dir: str, longest: int = max(PERIODS)) -> tuple[DataFrame, DataFrame]:
    """Daily summaries and the spans merged from them, written under ``out_dir`` unless they are there."""
    spark = ratings.sparkSession

    def save(table: DataFrame, name: str) -> DataFrame:
        files.write_if_absent(table, f"{out_dir}/{name}")
        return files.read_saved(spark, f"{out_dir}/{name}", table.schema)

    daily = save(audience.daily_summary(ratings), "daily")
    return daily, audience.span_summaries(daily, longest, lambda spans, days: save(spans.coalesce(1 + days // 64), f"spans_{days}"))


def active_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Users and films of the week, month and year up to each date of the log."""
    daily, spans = saved_summaries(RawTables(spark, folder).rating_log, session.run_folder(spark, "audience"))
    periods = daily.select(F.col("first_date").alias("last_date"), F.explode(F.array(*map(F.lit, PERIODS))).alias("n_days"))
    return audience.audience(daily, spans, periods)
