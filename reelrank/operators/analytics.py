"""Descriptive analytics: profiles, distributions, correlations, activity and time.

Aggregations over ratings are pre-aggregated by their own keys before any join
with the catalogue, so the blockbuster item contributes one partial row per map
task rather than its full share of the log to a single join task.

Statistics over "ratings per user" are computed from the frequency table of
the counts (one row per distinct count value), which stays small however many
users there are: the median and the mode come from cumulative frequencies, not
from gathering every user's count into one buffer.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.ranking import top_n

SECONDS_PER_DAY = 86400


def scalar_columns(df: DataFrame) -> list[str]:
    """Top-level columns whose type is neither a list, a map nor a struct."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, nested)]


def profile_table(df: DataFrame, table_name: str, approx_rsd: float | None = None) -> DataFrame:
    """Row count, non-NULL count and distinct count of every scalar column.

    Exact distinct values are counted column by column, each from a scan of that
    column alone: counting several at once would multiply the rows by the number
    of columns. ``approx_rsd`` switches to distinct-count sketches with at most that
    relative standard deviation, in one pass over all columns.
    """
    cols = scalar_columns(df)
    if approx_rsd is None:
        parts = [
            df.agg(F.count(F.lit(1)).alias("n_rows"), F.count(c).alias("n_non_null"), F.count_distinct(c).alias("n_distinct")).withColumn("column_name", F.lit(c))
            for c in cols
        ]
        found = reduce(DataFrame.unionByName, parts)
    else:
        registers = F.lit(min(21, max(4, math.ceil(2 * math.log2(1.04 / approx_rsd)))))
        distinct = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), registers)), F.lit(0))
        aggs = [F.struct(F.count(c).alias("n_non_null"), distinct(c).alias("n_distinct")).alias(c) for c in cols]
        one = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        rows = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("n_rows"), F.col(c).alias("n")) for c in cols))
        found = one.select(F.inline(rows)).select("column_name", "n_rows", "n.*")
    return found.select(F.lit(table_name).alias("table_name"), "column_name", "n_rows", "n_non_null", "n_distinct")


def profile_tables(tables: Mapping[str, DataFrame], approx_rsd: float | None = None) -> DataFrame:
    """``profile_table`` of several named tables, stacked."""
    out = None
    for name, df in tables.items():
        prof = profile_table(df, name, approx_rsd)
        out = prof if out is None else out.unionByName(prof)
    return out


def stage_counts(stages: list[tuple[str, int, str, DataFrame]]) -> DataFrame:
    """Rows (and distinct users where a ``user_id`` column exists) of each ``(entity, stage_no, stage, frame)``."""
    parts = []
    for entity, no, name, df in stages:
        users = F.count_distinct("user_id") if "user_id" in df.columns else F.lit(None)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows"), users.cast("bigint").alias("n_users")).select(
                F.lit(entity).alias("entity"), F.lit(no).alias("stage_no"), F.lit(name).alias("stage"), "n_rows", "n_users"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def user_stage_counts(activity: DataFrame, min_ratings: int, names: tuple[str, str, str]) -> DataFrame:
    """``stage_counts`` of the rating log before cleaning, after the item filter and after the user filter.

    ``activity`` holds each user's rows in the log (``n_rows``) and those of known
    items (``n_known``). A user's rows reach a stage together, so no row of the log
    is looked at again and no user has to be told apart.
    """
    stages = []
    for no, (name, rows, kept) in enumerate(zip(names, ("n_rows", "n_known", "n_known"), (0, 0, min_ratings - 1)), 1):
        reached = F.when(F.col(rows) > kept, F.col(rows))
        stages.append(F.struct(F.lit("ratings").alias("entity"), F.lit(no).alias("stage_no"), F.lit(name).alias("stage"),
                               F.coalesce(F.sum(reached), F.lit(0)).alias("n_rows"), F.count(reached).alias("n_users")))
    return activity.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def with_shares(counts: DataFrame) -> DataFrame:
    """Add ``share``: rows over the previous stage's of the same entity, NULL for the first stage or after a count of 0."""
    prev = F.lag("n_rows").over(Window.partitionBy("entity").orderBy("stage_no"))
    return counts.withColumn("share", F.when(prev.isNotNull() & (prev != 0), F.col("n_rows") / prev).cast("double"))


def retention_funnel(stages: list[tuple[str, int, str, DataFrame]]) -> DataFrame:
    """Rows and users kept by each stage, with the share of the previous one."""
    return with_shares(stage_counts(stages))


def genre_distribution(items: DataFrame) -> DataFrame:
    """Occurrences per genre over all rows' lists, ranked most frequent first."""
    counts = items.select(F.explode("genres").alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("genre").asc())
    return counts.withColumn("rank", F.row_number().over(w)).select("genre", "n", "rank")


def item_genre_pairs(items: DataFrame) -> DataFrame:
    """Distinct ``(item_id, genre)``: each item's genre set over all its rows."""
    return items.select("item_id", F.explode("genres").alias("genre")).distinct()


def genre_indicators(items: DataFrame) -> DataFrame:
    """Full item x genre grid with a 0/1 ``has_genre`` flag, in long form.

    The output is the grid itself, so its size is items times genres. The genre
    side is the distinct genre vocabulary.
    """
    pairs = item_genre_pairs(items).withColumn("has_genre", F.lit(1))
    genres = pairs.select("genre").distinct()
    grid = items.select("item_id").distinct().join(genres, how="cross")
    return (
        grid.join(pairs, ["item_id", "genre"], "left")
        .select("item_id", "genre", F.coalesce("has_genre", F.lit(0)).cast("int").alias("has_genre"))
    )


def genre_correlation(items: DataFrame) -> DataFrame:
    """Pearson (phi) correlation of the 0/1 genre indicators for every ordered genre pair.

    Co-occurrences come from each item's own genre pairs, so the work is the
    sum of squared genre-set sizes, not items times genres squared. Pairs that
    never co-occur are present with n_ab = 0.
    """
    pairs = item_genre_pairs(items)
    n_items = items.select("item_id").distinct().agg(F.count(F.lit(1)).cast("double").alias("N"))
    per_genre = pairs.groupBy("genre").agg(F.count(F.lit(1)).cast("double").alias("n"))
    co = (
        pairs.alias("a")
        .join(pairs.alias("b"), "item_id")
        .groupBy(F.col("a.genre").alias("genre_a"), F.col("b.genre").alias("genre_b"))
        .agg(F.count(F.lit(1)).cast("double").alias("n_ab"))
    )
    ga = per_genre.select(F.col("genre").alias("genre_a"), F.col("n").alias("n_a"))
    gb = per_genre.select(F.col("genre").alias("genre_b"), F.col("n").alias("n_b"))
    grid = ga.join(gb, how="cross").join(F.broadcast(n_items), how="cross")
    full = grid.join(co, ["genre_a", "genre_b"], "left").fillna(0.0, subset=["n_ab"])
    num = F.col("N") * F.col("n_ab") - F.col("n_a") * F.col("n_b")
    den = F.col("n_a") * (F.col("N") - F.col("n_a")) * F.col("n_b") * (F.col("N") - F.col("n_b"))
    corr = F.when(den != 0, num / F.sqrt(den))
    return full.select("genre_a", "genre_b", corr.cast("double").alias("correlation"))


def items_per_year(parsed_items: DataFrame) -> DataFrame:
    """Rows per non-NULL parsed release year."""
    return (
        parsed_items.filter(F.col("release_year").isNotNull())
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )


def _item_multiplicity(items: DataFrame, *cols: str) -> DataFrame:
    """Rows per item (and extra columns) of a catalogue table, for weighting joins."""
    return items.groupBy("item_id", *cols).agg(F.count(F.lit(1)).alias("_mult"))


def rating_distribution(items: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count and share of each rating value among ratings joined to items (once per item row)."""
    per_item = (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("item_id", "rating")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counts = (
        per_item.join(_item_multiplicity(items), "item_id")
        .groupBy("rating")
        .agg(F.sum(F.col("_n") * F.col("_mult")).cast("bigint").alias("n"))
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return counts.select("rating", "n", share.cast("double").alias("share")).orderBy("rating")


def top_perfect_titles(items: DataFrame, ratings: DataFrame, rating: int = 10, n: int = 10) -> DataFrame:
    """Titles with the most ratings equal to ``rating``; namesakes merge by title."""
    per_item = ratings.filter(F.col("rating") == rating).groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    per_title = (
        per_item.join(items.groupBy("item_id", "title").agg(F.count(F.lit(1)).alias("_mult")), "item_id")
        .groupBy("title")
        .agg(F.sum(F.col("_n") * F.col("_mult")).cast("bigint").alias("n_ratings"))
    )
    ranked = top_n(per_title, n, [F.col("n_ratings").desc(), F.col("title").asc()])
    return ranked.select(F.col("rank").cast("int"), "title", "n_ratings")


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Non-NULL ratings per user; users with only NULL ratings have 0."""
    return ratings.groupBy("user_id").agg(F.count("rating").alias("n_ratings"))


def count_frequencies(counts: DataFrame, col: str = "n_ratings") -> DataFrame:
    """Frequency table ``(value, freq)`` of a count column: one row per distinct value."""
    return counts.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("freq"))


def user_activity_stats(counts: DataFrame, col: str = "n_ratings") -> DataFrame:
    """Mean, median, smallest mode, maximum and minimum of a per-user count.

    All five come from the frequency table. The median is the middle value, or
    the mean of the two middle values for an even number of users.
    """
    freq = count_frequencies(counts, col)
    w = Window.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = freq.withColumn("cum", F.sum("freq").over(w)).withColumn("start", F.col("cum") - F.col("freq") + 1)
    total = F.sum("freq").over(Window.partitionBy())
    cum = cum.withColumn("N", total)
    lo_pos = F.floor((F.col("N") + 1) / 2)
    hi_pos = F.floor(F.col("N") / 2) + 1

    def covers(pos):
        return (F.col("start") <= pos) & (F.col("cum") >= pos)

    stats = cum.agg(
        (F.sum(F.col("value") * F.col("freq")) / F.sum("freq")).alias("mean_ratings"),
        F.max(F.when(covers(lo_pos), F.col("value"))).alias("_lo"),
        F.max(F.when(covers(hi_pos), F.col("value"))).alias("_hi"),
        F.min_by(F.col("value"), F.struct((-F.col("freq")).alias("f"), F.col("value").alias("v"))).alias(
            "mode_ratings"
        ),
        F.max("value").alias("max_ratings"),
        F.min("value").alias("min_ratings"),
    )
    return stats.select(
        F.col("mean_ratings").cast("double"),
        ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias("median_ratings"),
        F.col("mode_ratings").cast("bigint"),
        F.col("max_ratings").cast("bigint"),
        F.col("min_ratings").cast("bigint"),
    )


def activity_histogram(counts: DataFrame, width: int = 20, upper: int | None = None, col: str = "n_ratings") -> DataFrame:
    """Users per bin of a per-user count, bins of ``width`` starting at the minimum.

    A value exactly on a bin edge at the range end (the maximum, or ``upper``)
    falls into the bin below, so the last bin is closed. Empty bins between the
    first and the last appear with 0. ``upper`` restricts the values counted to
    ``<= upper``; with a minimum above ``upper`` there are no rows.
    """
    freq = count_frequencies(counts, col)
    bounds = freq.agg(F.min("value").alias("m"), F.max("value").alias("top"))
    end = F.col("top") if upper is None else F.lit(upper).cast("bigint")
    bounds = bounds.withColumn("E", end)

    def bin_of(v):
        base = F.floor((v - F.col("m")) / width)
        on_edge = (v > F.col("m")) & (v >= F.col("E")) & (((v - F.col("m")) % width) == 0)
        return (base - F.when(on_edge, 1).otherwise(0)).cast("bigint")

    b = F.broadcast(bounds)
    binned = (
        freq.join(b, how="cross")
        .filter(F.col("value") <= F.col("E"))
        .groupBy(bin_of(F.col("value")).alias("bin"))
        .agg(F.sum("freq").alias("n_users"))
    )
    all_bins = bounds.filter(F.col("m") <= F.col("E")).select(
        "m", F.explode(F.sequence(F.lit(0).cast("bigint"), bin_of(F.col("E")))).alias("bin")
    )
    return all_bins.join(binned, "bin", "left").select(
        (F.col("m") + width * F.col("bin")).cast("bigint").alias("bin_start"),
        (F.col("m") + width * F.col("bin") + width).cast("bigint").alias("bin_end"),
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
    )


def approx_count_quantiles(counts: DataFrame, qs=(0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000, col: str = "n_ratings") -> DataFrame:
    """Approximate quantiles of a per-user count (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    qarr = F.array(*[F.lit(q) for q in qs])
    return counts.agg(F.percentile_approx(col, qarr, accuracy).alias("v")).select(
        F.inline(F.arrays_zip(qarr.alias("q"), F.col("v").alias("value")))
    ).filter(F.col("value").isNotNull()).select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def epoch_date(ts_col: str = "ts") -> F.Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(ts_col) / SECONDS_PER_DAY).cast("int"))


def rating_time_parts(ratings: DataFrame) -> DataFrame:
    """UTC timestamp, date, month, year and ``HH:MM:SS`` of every rating row."""
    day = epoch_date("ts")
    secs = F.pmod(F.col("ts"), F.lit(SECONDS_PER_DAY))
    hh = F.lpad((secs / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((secs % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("string"), 2, "0")
    return ratings.select(
        "user_id",
        "item_id",
        "rating",
        F.timestamp_seconds("ts").alias("rated_at"),
        day.alias("rating_date"),
        F.month(day).alias("rating_month"),
        F.year(day).alias("rating_year"),
        F.concat_ws(":", hh, mm, ss).alias("time_of_day"),
    )


def daily_ratings(items: DataFrame, ratings: DataFrame, first: int = 2014, last: int = 2017) -> DataFrame:
    """Ratings per UTC day for each release year of the rated items (NULL ratings count)."""
    per_item_day = ratings.groupBy("item_id", epoch_date("ts").alias("rating_date")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    years = _item_multiplicity(items.filter(F.col("release_year").between(first, last)), "release_year")
    return (
        per_item_day.join(years, "item_id")
        .groupBy("release_year", "rating_date")
        .agg(F.sum(F.col("_n") * F.col("_mult")).cast("bigint").alias("n_ratings"))
    )


def rating_drift(items: DataFrame, ratings: DataFrame) -> DataFrame:
    """Number and mean of ratings per release year and UTC calendar month, once per matching item row.

    Ratings are summed per item and month first, so a popular item joins as few rows.
    """
    month = F.trunc(epoch_date("ts"), "month").alias("rating_month")
    per_item = ratings.filter(F.col("rating").isNotNull()).groupBy("item_id", month).agg(
        F.count("rating").alias("_n"), F.sum("rating").alias("_total")
    )
    n = F.sum(F.col("_n") * F.col("_mult"))
    return (
        per_item.join(_item_multiplicity(items, "release_year"), "item_id")
        .groupBy("release_year", "rating_month")
        .agg(n.cast("bigint").alias("n_ratings"), (F.sum(F.col("_total") * F.col("_mult")).cast("double") / n).alias("mean_rating"))
    )


def titles_by_item(features: DataFrame) -> DataFrame:
    """One title per item id of a feature table (the smallest, if several)."""
    return features.groupBy("item_id").agg(F.min("title").alias("title"))


def user_history(interactions: DataFrame, titles: DataFrame, limit: int = 10) -> DataFrame:
    """Each user's ``limit`` highest-rated interactions, ties by item id, with titles."""
    w = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), F.col("item_id").asc())
    top = interactions.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return top.join(titles, "item_id", "left").select(
        "user_id",
        F.col("rank").cast("int"),
        "item_id",
        "rating",
        F.coalesce("title", F.concat(F.lit("ID "), F.col("item_id").cast("string"))).alias("title"),
    )


def attach_titles(recs: DataFrame, titles: DataFrame, id_col: str = "item_id") -> DataFrame:
    """Add ``title`` to a recommendation table; unknown ids read ``Unknown ID (<id>)``."""
    t = titles.select(F.col("item_id").alias(id_col), F.col("title").alias("_title"))
    fallback = F.concat(F.lit("Unknown ID ("), F.col(id_col).cast("string"), F.lit(")"))
    return recs.join(t, id_col, "left").withColumn("title", F.coalesce("_title", fallback)).drop("_title")


def find_by_title(results: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct ``(title, id)`` search results whose title equals one of ``titles`` exactly."""
    return (
        results.select("title", "id")
        .join(titles.select("title").distinct(), "title", "left_semi")
        .distinct()
    )
