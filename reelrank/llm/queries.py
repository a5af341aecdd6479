"""Each operator applied to its whole table with production parameters: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import alignment, decontamination, jaccard, language_id, language_model, neighbour_votes, packing, pii, quality, sharded_clusters, token_counts, toxicity, warc
from reelrank.llm.storage import folder_table
from reelrank.session import run_folder


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cut into pieces and packed into sequences of 2,048 tokens."""
    return packing.pack(folder_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), capacity=2048)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 4,096 tokens; starts with an empty cache."""
    counted = token_counts.count_tokens(folder_table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"), run_folder(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC records and read back from the archives."""
    pages = folder_table(spark, folder, "pages")
    place = run_folder(spark, "warc")
    found = warc.read_archives(warc.write_archives(pages, place), place)
    kind = pages.schema["page_id"].dataType
    return found.select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def fold(parts: int) -> Column:
    """Remainder of the CRC-32 of a document's id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labelled languages of two thirds of them."""
    documents = folder_table(spark, folder, "documents")
    model = language_id.fit(documents.where(fold(3) != 1))
    found = language_id.identify(documents, model, keep=["doc_id"])
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "lang_spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of each document; documents labelled as good are the trusted text."""
    documents = folder_table(spark, folder, "documents")
    trusted = folder_table(spark, folder, "labels").where("quality = 1")
    return quality.judge(documents, quality.fit(documents, trusted))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of two thirds of them."""
    documents = folder_table(spark, folder, "documents")
    labels = folder_table(spark, folder, "labels").where(fold(3) != 1)
    model = toxicity.fit(documents, labels, language_id.fit(documents.where(fold(3) != 1)))
    return toxicity.score(documents, model).select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and digest of the sure spans, and all spans."""
    documents = folder_table(spark, folder, "documents")
    found = pii.detect(documents, pii.fit(documents))
    counts = [f"n_{x}" for x in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2("sure_spans", 256).alias("base_sha256"), "spans")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in each document, by windows of 13 words."""
    found = decontamination.contamination(folder_table(spark, folder, "documents"), folder_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more on five-word shingles."""
    return jaccard.near_duplicates(folder_table(spark, folder, "documents"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a bigram model of nine tenths of them."""
    scored = language_model.score_texts(folder_table(spark, folder, "documents"), fold(10) != 0)
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by its nearest labelled neighbours, learned from the labels of four fifths of them."""
    documents, labels = folder_table(spark, folder, "documents"), folder_table(spark, folder, "labels")
    model = neighbour_votes.fit(documents, labels.where(fold(5) != 0))
    return neighbour_votes.score(documents, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in 16 clusters after three rounds of moving the centroids."""
    return sharded_clusters.cluster(folder_table(spark, folder, "embeddings"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of a byte-level and a piece vocabulary aligned on each document."""
    found = alignment.align_tokens(folder_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
