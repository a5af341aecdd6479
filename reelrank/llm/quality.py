"""Rule-based quality of documents and a log-likelihood ratio between trusted text and the raw corpus.

Everything is a built-in Spark expression: no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import may_be_among, texts_of

BUCKETS = 1 << 14
BLANK = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Part of the raw corpus mixed into the trusted shares, and how far below the threshold's quantile a text may still fall.
RAW_PART, MARGIN = 0.1, 0.02


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(BLANK))


def words(text: Column) -> Column:
    """Runs of characters other than white space; a null or blank text has none."""
    whole = _trimmed(F.coalesce(text, F.lit("")))
    return F.when(whole == "", F.array().cast("array<string>")).otherwise(F.split(whole, r"[\x20\x09-\x0D]+"))


def _positions(array: str, width: int) -> Column:
    """First index (from 0) of each run of ``width`` elements."""
    return F.when(F.size(array) >= width, F.sequence(F.lit(0), F.size(array) - width)).otherwise(F.array().cast("array<int>"))


def _grams(array: str) -> Column:
    """Hash buckets of all single words and of each word with the one after it."""
    after = F.slice(F.col(array), F.lit(2), F.size(array))
    single = F.transform(array, lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)))
    return F.concat(single, F.zip_with(array, after, lambda a, b: F.pmod(F.hash(a, b), F.lit(BUCKETS))))


def rule_counts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts behind the rules, one row per document, with its ``words`` for later steps.

    ``n_repeat_words`` are words inside a run of five that occurs more than once
    in the text; runs are compared by 64-bit hashes. Null texts count as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: _trimmed(x) != "")
    counted = documents.select(
        F.col(id_column), words(text).alias("words"),
        F.length(F.translate(text, BLANK, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    word = lambda i: F.get(F.col("words"), i)
    counted = counted.select(
        id_column, "words", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(_positions("words", 5), lambda i: F.xxhash64(*(word(i + k) for k in range(5)))).alias("runs"),
    )
    # Only texts that repeat a run go on: their runs in order of hash, then the places of those with an equal neighbour.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    kept = [c for c in counted.columns if c != "runs"]
    counted = counted.select(*kept, F.when(repeats, F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    beside = lambda k: F.get(F.col("ordered"), k)["h"]
    counted = counted.select(*kept, F.sort_array(F.transform(F.filter("ordered", lambda x, k: F.coalesce(x["h"] == F.when(k > 0, beside(k - 1)), F.lit(False)) | F.coalesce(x["h"] == beside(k + 1), F.lit(False))), lambda x: x["i"])).alias("places"))
    gaps = F.transform("places", lambda at, k: F.when(k > 0, F.least(F.lit(5), at - F.get(F.col("places"), k - 1))).otherwise(5))
    return counted.select(*kept, F.coalesce(F.aggregate(gaps, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"))


@dataclass
class QualityModel:
    """Log ratio of each hash bucket's share in trusted text to its share in all text, and the least mean ratio of a good text."""

    ratios: list[float]
    least: float


PARTS = 4


def fit(documents: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text", lost: float = 0.005) -> QualityModel:
    """Learn from all documents whose ids ``trusted`` lists; every document counts towards the raw corpus.

    The threshold must come from text that the ratios haven't seen. So trusted
    text is dealt into ``PARTS`` parts, and each part is rated by the ratios of the
    others; the share ``lost`` of all trusted texts falls below the threshold.
    Only bucket totals and the threshold are collected. Without trusted text
    every document passes.
    """
    chosen = trusted.select(F.col(id_column).cast(documents.schema[id_column].dataType).alias("id")).where("id is not null").distinct()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    near, part = may_be_among(chosen), F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(PARTS))
    grams = lambda rows: rows.select("id", near.alias("near"), part.alias("part"), words(F.col("text")).alias("words")).select("id", "near", "part", F.size("words").alias("n_words"), _grams("words").alias("grams"))
    parts = [F.col("near") & (F.col("part") == k) for k in range(PARTS)]
    raw, *good = gram_counts(grams(texts), [F.lit(True), *parts])
    # Texts are counted where they lie; only those that the filter took for trusted ones are moved, and their counts taken off.
    strangers = texts.where(near).select("id").distinct().join(chosen, "id", "left_anti")
    good = np.array(good) - gram_counts(grams(texts_of(texts, strangers, "id")), parts)
    ratio = F.lit(None).cast("double")
    for k in range(PARTS):
        others = likelihood_ratios(raw, good.sum(axis=0) - good[k])
        if any(others):
            ratio = F.when(F.col("part") == k, mean_ratio(F.col("grams"), others)).otherwise(ratio)
    # Rounded, so that the quantile's table of distinct values stays small.
    rated = grams(texts.where(near)).select("id", F.when(F.col("n_words") >= 10, F.round(ratio, 4)).alias("ratio"))
    least = rated.join(chosen, "id").agg(F.percentile("ratio", lost)).first()[0]
    return QualityModel(likelihood_ratios(raw, good.sum(axis=0)), -math.inf if least is None else least - MARGIN)


def gram_counts(rows: DataFrame, groups: Sequence[Column]) -> np.ndarray:
    """How often each bucket occurs in the ``grams`` of the rows of each group."""
    flags = [x.alias(f"g{k}") for k, x in enumerate(groups)]
    # The outer form keeps the optimiser from testing first, word by word, that the array isn't empty.
    each = rows.select(*flags, F.explode_outer("grams").alias("gram")).where("gram is not null")
    counts = np.zeros((len(flags), BUCKETS), np.int64)
    for r in each.groupBy("gram").agg(*(F.count_if(f"g{k}").alias(f"g{k}") for k in range(len(flags)))).collect():
        counts[:, r["gram"]] = r[1:]
    return counts


def likelihood_ratios(raw: np.ndarray, good: np.ndarray) -> list[float]:
    """Log ratio of each bucket's share in trusted text to its share in all text; zeros without trusted text."""
    if not good.sum():
        return [0.0] * BUCKETS
    # A fixed part of the raw share is mixed in, so a bucket that trusted text lacks has the same ratio at every size.
    shares = good / good.sum() * raw.sum() / np.maximum(raw, 1)
    return np.where(raw > 0, np.log((1 - RAW_PART) * shares + RAW_PART), 0.0).tolist()


def mean_ratio(grams: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a list of buckets."""
    weights = F.split(F.lit(",".join(f"{x:.3f}" for x in ratios)), ",").cast("array<double>")  # folded into one constant
    return F.aggregate(grams, F.lit(0.0), lambda a, gram: a + F.get(weights, gram)) / F.greatest(F.size(grams), F.lit(1))


def judge(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rule counts, the mean log-likelihood ratio of each text and the verdict.

    A document fails the rules with fewer than 10 words or with over 20 % of its
    words in repeated runs. The others are kept if their mean ratio reaches the
    model's threshold, so equal texts always get equal verdicts. Repeated rows are
    judged each; an empty table gives no rows.
    """
    counted = rule_counts(documents, id_column, text_column)
    kept = [c for c in counted.columns if c != "words"]
    scored = counted.select(*kept, _grams("words").alias("grams"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    scored = scored.select(*kept, failed.alias("base_failed"), mean_ratio(F.col("grams"), model.ratios).alias("ratio"))
    return scored.select(*kept, "base_failed", (~F.col("base_failed") & (F.col("ratio") >= model.least)).alias("kept"), "ratio")
