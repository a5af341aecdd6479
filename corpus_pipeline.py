"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as read from Parquet, and all but
the last return documents with their columns. A document travels through a stage
as one struct, so columns of any name pass unharmed. Null texts, repeated rows and
empty tables are allowed everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import decontamination, jaccard, language_id, packing, pii
from reelrank.llm.queries import tokenizer
from reelrank.llm.storage import folder_table, saved


def _keyed(docs: DataFrame) -> DataFrame:
    """(key, text, row): documents with a key of id and text, as ids may be null or repeated."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "text", F.struct("*").alias("row"))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give documents without a language the predicted one; drop null texts and texts without a letter.

    Known languages stay. A corpus without any label teaches none, so its documents
    stay as they are: only the text decides what is dropped.
    """
    rows = docs.select(F.struct("*").alias("row"), "text").where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(rows, language_id.fit(docs), keep=["row"])
    predicted = F.when(F.col("lang_pred") != language_id.UNDETERMINED, F.col("lang_pred")).cast(docs.schema["lang"].dataType)
    return found.select(*(F.coalesce(F.col("row")[c], predicted).alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of rows that repeat id and text."""
    rows = _keyed(docs)
    found = jaccard.near_duplicates(rows.select("key", "text"), id_column="key")
    stays = found.where("key = component_id").select("key").distinct()
    return rows.join(stays, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    rows = _keyed(docs)
    found = decontamination.contamination(rows.select("key", "text"), folder_table(spark, folder, "benchmark"), id_column="key")
    return rows.join(found.where("contaminated").select("key"), "key", "left_anti").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; every document stays, with its new length where it states one."""
    redacted = pii.redact(docs, pii.fit(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all tokens in sequences of 2,048."""
    return packing.pack(docs, tokenizer("byte_bpe_50k.json"), capacity=2048)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("personal data", redact_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written and read again."""
    docs = folder_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
