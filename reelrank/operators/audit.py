"""Marking raw rows with everything that is wrong with them, before any cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBLEMS = "problems"


def numbered_copies(rows: DataFrame) -> DataFrame:
    """The same rows with ``copy``: 1 for one of each set of equal rows, then 2, 3 and so on.

    Equal rows are counted and written out again, so a row repeated any number of
    times is never gathered in a task.
    """
    counted = rows.groupBy(*rows.columns).count()
    return counted.select(*rows.columns, F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))


def marked_first(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Add ``is_first``: whether the row comes first in ``order`` among those with the same key (nulls are one key)."""
    first = rows.groupBy(F.col(key).alias("_key")).agg(F.min(order).alias("_first"))
    joined = rows.join(first, F.col(key).eqNullSafe(F.col("_key")))
    return joined.withColumn("is_first", F.col(order) == F.col("_first")).drop("_key", "_first")


def marked_known(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Add ``is_known``: whether the key occurs in the one column of ``known``, whose values are distinct."""
    found = known.select(F.col(known.columns[0]).alias(key), F.lit(True).alias("_found"))
    return rows.join(found, key, "left").withColumn("is_known", F.col("_found").isNotNull()).drop("_found")


def with_problems(rows: DataFrame, checks: Mapping[str, Column], columns: Sequence[str]) -> DataFrame:
    """The given columns and ``problems``, the names of all checks that hold for the row."""
    found = F.array_compact(F.array(*(F.when(check, F.lit(name)) for name, check in checks.items())))
    return rows.select(*columns, found.alias(PROBLEMS))


def problem_counts(tagged: DataFrame, source: str, names: Sequence[str]) -> DataFrame:
    """``source, problem, n_rows, share`` for every name, from one pass over the marked rows."""
    counts = [F.count(F.when(F.array_contains(PROBLEMS, name), 1)).alias(name) for name in names]
    totals = tagged.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    rows = F.explode(F.array(*(F.struct(F.lit(name).alias("problem"), F.col(name).alias("n_rows")) for name in names)))
    return totals.select("_rows", rows.alias("p")).select(
        F.lit(source).alias("source"), "p.problem", "p.n_rows", F.when(F.col("_rows") > 0, F.col("p.n_rows") / F.col("_rows")).alias("share")
    )
