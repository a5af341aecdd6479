"""Film documents and their smoothed TF-IDF weights.

A document is built from the metadata fields of one film: genres, companies,
cast, directors, writers, countries and language (optionally the overview),
each list joined by spaces, the fields joined by spaces, lower-cased.

Terms are maximal runs of two or more Unicode letters, digits or ``_``.
Weights are ``tf * (ln((1 + N) / (1 + df)) + 1)``, divided by the document's L2
norm; N counts every document, empty ones included.

Every step is a built-in expression or a partially aggregated ``groupBy``: the
term counts of one document are grouped on ``(item_id, term)``, which reuses the
``item_id`` partitioning of the documents, and the document frequencies are a
combinable count per term. The vocabulary joins back to the term counts as a
broadcast when adaptive execution measures it small, else as a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# a term: two or more Unicode letters, Unicode digits or underscores
TERM_PATTERN = r"[\p{L}\p{Nd}_]{2,}"

DOCUMENT_LISTS = ("genres", "production_companies", "actors", "directors", "writers", "production_countries")


def _joined(list_col: str) -> Column:
    return F.coalesce(F.array_join(F.col(list_col), " "), F.lit(""))


def document_text(include_overview: bool = False) -> Column:
    """The lower-cased document of one feature row (see the module docstring)."""
    parts = [_joined(c) for c in DOCUMENT_LISTS] + [F.coalesce(F.col("original_language"), F.lit(""))]
    if include_overview:
        parts.append(F.coalesce(F.col("overview"), F.lit("")))
    return F.lower(F.concat_ws(" ", *parts))


def item_documents(features: DataFrame, include_overview: bool = False) -> DataFrame:
    """One ``(item_id, document)`` per item; of several rows, the smallest document wins."""
    return features.groupBy("item_id").agg(F.min(document_text(include_overview)).alias("document"))


def document_terms(docs: DataFrame) -> DataFrame:
    """``(item_id, term)`` for every term occurrence of every document."""
    return docs.select("item_id", F.explode(F.regexp_extract_all("document", F.lit(TERM_PATTERN), 0)).alias("term"))


def term_counts(docs: DataFrame, stop_words: Collection[str] = ()) -> DataFrame:
    """``(item_id, term, tf)``: occurrences of each term in each document, ``stop_words`` left out."""
    terms = document_terms(docs)
    if stop_words:
        terms = terms.filter(~F.col("term").isin(*stop_words))
    return terms.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def vocabulary(docs: DataFrame, stop_words: Collection[str] = ()) -> DataFrame:
    """``(term, df)``: each distinct term and the number of documents containing it."""
    return term_counts(docs, stop_words).groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def tfidf(docs: DataFrame, stop_words: Collection[str] = (), save: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """``(item_id, term, weight)``: L2-normalised smoothed TF-IDF of each document term.

    ``save`` may write the table of term rarities and return it as read back; its
    join with the documents can then split a term that occurs everywhere.
    """
    tf = term_counts(docs, stop_words)
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = docs.agg(F.count(F.lit(1)).cast("double").alias("n_docs"))
    idf = df.crossJoin(F.broadcast(n_docs)).select(
        "term", (F.log((1.0 + F.col("n_docs")) / (1.0 + F.col("df"))) + 1.0).alias("idf")
    )
    raw = tf.join(save(idf), "term").select("item_id", "term", (F.col("tf") * F.col("idf")).alias("raw"))
    norms = raw.groupBy("item_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, "item_id").select("item_id", "term", (F.col("raw") / F.col("norm")).alias("weight"))
