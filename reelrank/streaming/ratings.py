"""Structured Streaming jobs over the rating log arriving as files.

Files of ``user::item::rating::epoch`` lines land in a folder in arrival
order; each job reads them with the declared rating schema and keeps its
progress (and aggregation state) in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating rows.

* ``ingest_ratings`` appends the rows to a Parquet table through the file sink,
  whose commit log makes the output exactly once.
* ``maintain_popularity`` keeps per-item counts and sums and
  ``maintain_daily_ratings`` per-day counts and sums, in streaming state of one row
  per item or calendar day. No watermark is set: a row arriving any number of days
  late still updates its own day.
* ``maintain_current_ratings`` keeps the newest rating of each user and item. The
  newest row wins whatever the order of arrival, so it needs no streaming state.

The three keep their table in a folder of their own. Each micro-batch adds its
changed rows there, and a reader takes the newest row per key, so a replayed batch
or a stale row changes nothing. Every ``BATCHES_PER_GENERATION`` batches the table
starts over from its current rows in a second folder, and the older of the two is
overwritten: the table never holds more than two generations, and a stop at any
moment leaves one of them whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators.analytics import epoch_date
from reelrank.operators.popularity import DEFAULT_SHRINKAGE
from reelrank.sources.files import TEXT_SEPARATOR

BATCHES_PER_GENERATION = 20


def rating_stream(spark: SparkSession, in_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The rating files of ``in_dir`` as a stream, with the declared schema."""
    reader = (
        spark.readStream.schema(schemas.RATING_LOG)
        .option("sep", TEXT_SEPARATOR)
        .option("quote", "")
        .option("header", "false")
        .option("mode", "FAILFAST")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(in_dir)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_ratings(spark: SparkSession, in_dir: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Append every arrived rating file to the Parquet table ``target``, exactly once."""
    stream = rating_stream(spark, in_dir, files_per_batch)
    _run(stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint))


def newest_rows(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: that with the greatest values of ``columns``, compared from the first on."""
    return rows.groupBy(*keys).agg(F.max(F.struct(*columns)).alias("_v")).select(*keys, *(F.col("_v")[c].alias(c) for c in columns))


def _table_sink(target: str, keys: Sequence[str], columns: Sequence[str]):
    """Add each micro-batch's newest rows to the table in ``target``; the first column after the keys says how new a row is."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("version", F.lit(batch_id).cast("bigint")) if "version" in columns else batch
        generation, step = divmod(batch_id, BATCHES_PER_GENERATION)
        place = f"{target}/generation={generation % 2}"
        if step:
            newest_rows(rows, keys, columns).write.mode("overwrite").parquet(f"{place}/step={step}")
            return
        if generation:
            before = batch.sparkSession.read.schema(rows.select(*keys, *columns).schema).parquet(f"{target}/generation={(generation - 1) % 2}")
            rows = rows.select(*keys, *columns).unionByName(before.select(*keys, *columns))
        newest_rows(rows, keys, columns).withColumn("step", F.lit(0)).write.partitionBy("step").mode("overwrite").parquet(place)

    return write


def _current(spark: SparkSession, target: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return newest_rows(spark.read.parquet(target), keys, columns)


POPULARITY_COLUMNS = ("version", "n_ratings", "sum_ratings")
DAILY_COLUMNS = ("version", "n_ratings", "n_rated", "sum_ratings")
CURRENT_KEYS, CURRENT_COLUMNS = ("user_id", "item_id"), ("ts", "rating")


def maintain_popularity(spark: SparkSession, in_dir: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep per-item non-NULL rating counts and sums up to date in ``target``."""
    counts = rating_stream(spark, in_dir, files_per_batch).groupBy("item_id").agg(
        F.count("rating").alias("n_ratings"), F.coalesce(F.sum("rating"), F.lit(0)).cast("bigint").alias("sum_ratings")
    )
    _run(
        counts.writeStream.outputMode("update")
        .foreachBatch(_table_sink(target, ["item_id"], POPULARITY_COLUMNS))
        .option("checkpointLocation", checkpoint)
    )


def popularity_table(spark: SparkSession, target: str, shrinkage: float = DEFAULT_SHRINKAGE) -> DataFrame:
    """The current popularity table maintained in ``target``."""
    cur = _current(spark, target, ["item_id"], POPULARITY_COLUMNS)
    score = F.when(F.col("n_ratings") > 0, F.col("sum_ratings") / (F.col("n_ratings") + F.lit(shrinkage))).otherwise(0.0)
    return cur.select(
        "item_id", F.col("n_ratings").cast("bigint"), F.col("sum_ratings").cast("bigint"), score.cast("double").alias("score")
    )


def maintain_daily_ratings(spark: SparkSession, in_dir: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep per-UTC-day row counts and rating sums up to date in ``target``."""
    daily = rating_stream(spark, in_dir, files_per_batch).groupBy(epoch_date("ts").alias("rating_date")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").cast("bigint").alias("sum_ratings"),
    )
    _run(
        daily.writeStream.outputMode("update")
        .foreachBatch(_table_sink(target, ["rating_date"], DAILY_COLUMNS))
        .option("checkpointLocation", checkpoint)
    )


def daily_table(spark: SparkSession, target: str) -> DataFrame:
    """The current per-day table maintained in ``target``."""
    cur = _current(spark, target, ["rating_date"], DAILY_COLUMNS)
    mean = F.when(F.col("n_rated") > 0, F.col("sum_ratings") / F.col("n_rated"))
    return cur.select("rating_date", F.col("n_ratings").cast("bigint"), mean.cast("double").alias("mean_rating"))


def maintain_current_ratings(spark: SparkSession, in_dir: str, target: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep the newest non-NULL rating of each user and item in ``target``, however late it arrives."""
    rated = rating_stream(spark, in_dir, files_per_batch).filter(F.col("rating").isNotNull())
    _run(
        rated.writeStream.outputMode("append")
        .foreachBatch(_table_sink(target, CURRENT_KEYS, CURRENT_COLUMNS))
        .option("checkpointLocation", checkpoint)
    )


def current_ratings_table(spark: SparkSession, target: str) -> DataFrame:
    """The current rating of each user and item; of several at the same second, the highest."""
    return _current(spark, target, CURRENT_KEYS, CURRENT_COLUMNS).select("user_id", "item_id", "rating", "ts")
