"""Ranking helpers shared by the recommenders and reports.

Scores are compared after rounding to 9 decimals so that float sums computed in
different orders rank identically; ties go to the smaller id. Every rank is a
1-based ``row_number``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_DECIMALS = 9


def rank_key(score: str | Column) -> Column:
    """The value scores are ranked by: the score rounded to 9 decimals."""
    col = F.col(score) if isinstance(score, str) else score
    return F.round(col, RANK_DECIMALS)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    n: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` and number them.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so a hot group ships at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .filter(F.col(rank_col) <= n)
    )


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` with a rank column.

    ``limit`` after ``orderBy`` plans as a take-ordered (per-partition top n,
    then one merge of at most n rows per partition); the ranks are assigned on
    those n rows only.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))
