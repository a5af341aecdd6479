"""Token counts through a digest cache: every distinct text is encoded once, ever."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.storage import saved
from reelrank.llm.words import chunks

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """Digest of a vocabulary file, so that counts of another version never match."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def _counter(path: str):
    """A function from texts to token counts: sentencepiece for ``.model``, tokenizers for ``.json``."""
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    words = Tokenizer.from_file(path)
    words.no_truncation()
    words.no_padding()
    return lambda texts: [len(x.ids) for x in words.encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of each text, from stored counts where the text was seen before.

    The cache is a Parquet folder of content digest, tokenizer digest and count;
    it may not exist yet. Texts are compared by SHA-256 after one normalisation
    that cannot change a count: null becomes the empty text, with 0 tokens. Only
    one row of each distinct missing text is encoded, and its count is appended.
    Repeated rows each return a row; an empty table returns none. The tokenizer
    file must be readable under the same path on every executor.
    """
    spark = documents.sparkSession
    version = tokenizer_digest(tokenizer_path)
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = documents.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("content"))

    # One row stands for each distinct text; a hash names it, as ids may be null.
    located = documents.select(F.sha2(text, 256).alias("content"), F.xxhash64(F.col(id_column)).alias("at"))
    missing = located.groupBy("content").agg(F.min("at").alias("at"))
    if _exists(spark, cache_path):
        known = stored_counts(spark, cache_path, version)
        missing = missing.join(known, "content", "left_anti")
    texts = documents.select(F.xxhash64(F.col(id_column)).alias("at"), F.sha2(text, 256).alias("content"), text.alias("text"))
    chosen = texts.join(missing, ["at", "content"], "left_semi").select("content", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_path)
        for batch in chunks(batches):
            numbers = count(batch.column("text").to_pylist())
            yield pa.record_batch({"content": batch.column("content"), "tokenizer": pa.array([version] * len(numbers)), "n_tokens": pa.array(numbers, pa.int64())})

    # Repeated rows share id and text and are both encoded; the cache takes one count for them.
    encoded = chosen.mapInArrow(encode, CACHE_SCHEMA).groupBy("content", "tokenizer").agg(F.max("n_tokens").alias("n_tokens"))
    encoded.write.mode("append").parquet(cache_path)
    # Saved first: with no aggregation next to the join, Spark can split the rows of a text with very many copies.
    return keyed.join(saved(stored_counts(spark, cache_path, version), "token-counts"), "content").select(id_column, "n_bytes", "n_tokens")


def stored_counts(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    """(content, n_tokens) of one tokenizer, each text once even if two jobs added it at the same time."""
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _exists(spark, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
