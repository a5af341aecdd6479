"""Distinct users and items of any period, answered from saved summaries of the rating log.

A summary holds mergeable distinct-count sketches of a span of dates. Spans of 1, 2,
4, 8, ... dates are saved for every first date. Merging a sketch twice changes
nothing, so two overlapping spans cover any period exactly: whatever its length, it
takes two look-ups and never the log.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.analytics import epoch_date

PRECISION = 12  # 2**12 registers: a standard error of 1.6 %
SKETCHES = {"users": "user_id", "items": "item_id"}


def daily_summary(ratings: DataFrame) -> DataFrame:
    """One row per date from the first to the last of the log: sketches, and how many rows came before and up to it.

    Dates without a rating have empty sketches (NULL).
    """
    found = ratings.groupBy(epoch_date("ts").alias("first_date")).agg(
        F.count(F.lit(1)).alias("n"), *(F.hll_sketch_agg(column, F.lit(PRECISION)).alias(name) for name, column in SKETCHES.items())
    )
    limits = found.agg(F.min("first_date").alias("a"), F.max("first_date").alias("b")).where("a is not null")
    calendar = limits.select(F.explode(F.sequence("a", "b")).alias("first_date"))
    order = Window.orderBy("first_date")  # one row a date
    whole = calendar.join(found, "first_date", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return whole.select("first_date", *SKETCHES, F.sum("n").over(order).alias("rows_to")).withColumn("rows_before", F.coalesce(F.lag("rows_to").over(order), F.lit(0)))


def merged(a: Column, b: Column) -> Column:
    """The union of two sketches, either of which may be NULL."""
    return F.coalesce(F.hll_union(a, b), a, b)


def span_summaries(daily: DataFrame, longest: int, save: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """``days, first_date`` and sketches of every span of 1, 2, 4, ... dates, up to half of ``longest`` or more.

    ``save`` writes the spans of one length and returns them as read back; each
    length is merged from two spans of half that length. Spans past the last date end there.
    """
    spans, days = [save(daily.select("first_date", *SKETCHES), 1)], 1
    while 2 * days <= longest:
        half = spans[-1]
        later = half.select(F.date_sub("first_date", days).alias("first_date"), *(F.col(x).alias(f"later_{x}") for x in SKETCHES))
        days *= 2
        spans.append(save(half.join(later, "first_date", "left").select("first_date", *(merged(F.col(x), F.col(f"later_{x}")).alias(x) for x in SKETCHES)), days))
    return reduce(DataFrame.unionByName, (x.withColumn("days", F.lit(1 << k)) for k, x in enumerate(spans)))


def audience(daily: DataFrame, spans: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows and approximate distinct users and items of each period: ``last_date`` and the ``n_days`` dates ending there.

    Dates outside the log are empty; a period must overlap the log.
    """
    limits = daily.agg(F.min("first_date").alias("a"), F.max("first_date").alias("b"))
    first = F.greatest(F.date_sub("last_date", F.col("n_days") - 1), "a")
    asked = periods.crossJoin(F.broadcast(limits)).withColumn("start", first).withColumn("end", F.least("last_date", "b"))
    asked = asked.withColumn("days", F.expr("cast(shiftleft(1, cast(floor(log2(datediff(end, start) + 1)) as int)) as int)"))
    cover = asked.select("last_date", "n_days", "days", F.explode(F.array("start", F.expr("date_sub(end, days - 1)"))).alias("first_date"))
    distinct = cover.join(spans, ["days", "first_date"]).groupBy("last_date", "n_days").agg(
        *(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(x)), F.lit(0)).alias(f"n_{x}") for x in SKETCHES)
    )
    to, before = daily.select(F.col("first_date").alias("end"), "rows_to"), daily.select(F.col("first_date").alias("start"), "rows_before")
    rows = asked.join(to, "end").join(before, "start").select("last_date", "n_days", (F.col("rows_to") - F.col("rows_before")).alias("n_ratings"))
    return rows.join(distinct, ["last_date", "n_days"]).select("last_date", "n_days", "n_ratings", "n_users", "n_items")
