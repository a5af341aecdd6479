"""A bounded sample of labelled texts, chosen among the labels before any text is read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, label_column: str, rows_per_class: int, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, dict[int, int]]:
    """Texts of at most ``rows_per_class`` ids of label 0 and of label 1, and the number of labelled rows of either.

    The ids with the smallest hashes are taken, so the choice doesn't depend on
    the texts or the layout of the tables. Only these ids are sent to the
    documents, whose texts stay where they are. Returns (id, label, text), one row
    for each pair of id and label; null texts are empty; rows without an id or a
    label of 0 or 1 are left out.
    """
    rows = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    taken = [rows.where(F.col("label") == x).groupBy("id", "label").count().drop("count").orderBy(F.xxhash64("id"), "id").limit(rows_per_class) for x in (0, 1)]
    chosen = F.broadcast(reduce(DataFrame.unionAll, taken))  # at most twice rows_per_class ids
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.join(chosen, "id").groupBy("id", "label").agg(F.min("text").alias("text")), sizes
