"""Benchmark passages in documents: a set join on the rarest shingle of each item window, verified word by word."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelrank.llm.storage import bit_filter, passes, saved
from reelrank.llm.words import ALPHANUMERIC, chunks, hash_words, runs, shingles, text_bytes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {a: a + 32 for a in range(ord("A"), ord("Z") + 1)}
SHINGLE = 3

CANDIDATE = "array<struct<at: int, shingle: bigint, lead: int, around: string>>"


def words_of(text: str) -> list[str]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return WORD.findall(text.translate(FOLD))


def item_windows(benchmark: DataFrame, width: int, id_column: str, text_column: str) -> DataFrame:
    """Each window of ``width`` words (or a whole shorter item) with its shingles and their offsets."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = []
            hashes = hash_words(batch.column("text"), ALPHANUMERIC)
            for r, (item, text) in enumerate(zip(batch.column("item").to_pylist(), batch.column("text").to_pylist())):
                words, own = words_of(text), hashes.hashes[hashes.rows[r] : hashes.rows[r + 1]]
                for start in range(max(1, len(words) - width + 1) if words else 0):
                    window = words[start : start + width]
                    size = min(SHINGLE, len(window))
                    firsts = np.arange(start, start + len(window) - size + 1)
                    rows += [(item, " ".join(window), len(window), size, int(f) - start, h) for f, h in zip(firsts, runs(own, firsts, size).view(np.int64).tolist())]
            if rows:
                kinds = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
                yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["item", "window", "length", "size", "offset", "shingle"])

    items = benchmark.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).alias("text")).where("item is not null and text is not null")
    return items.mapInArrow(cut, "item string, window string, length int, size int, offset int, shingle long")


def _found(texts: pa.Array, sizes: list[int], bits: np.ndarray):
    """Words of the texts, and first word and hash of each shingle that passes the filter."""
    words = hash_words(texts, ALPHANUMERIC)
    at, hashes = [], []
    for size in sizes:
        values, first = shingles(words, size)
        passed = passes(bits, values)
        at.append(first[passed])
        hashes.append(values[passed].view(np.int64))
    return words, np.concatenate([*at, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*hashes, np.zeros(0, np.int64)])


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = 13, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Which benchmark items each document contains, and how many of its words lie in them.

    Adds n_words, n_hit, n_items, item_ids (sorted as strings) and contaminated
    (at least a twentieth of the words hit) to the kept columns (by default the id).
    Every window needs all its shingles in the document, so joining on the one
    that is rarest in the documents loses none. Items without id or words, and
    null texts, match nothing. Repeated documents each return a row.
    """
    keep = [id_column] if keep is None else keep
    windows = saved(item_windows(benchmark, width, item_column, item_text_column), "item-windows")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    texts = documents.select(F.col(text_column).alias("text")).where(F.col("text").isNotNull())
    every = bit_filter(windows, "shingle")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            values, n = np.unique(_found(batch.column("text"), sizes, every)[2], return_counts=True)
            yield pa.record_batch({"shingle": pa.array(values), "n": pa.array(n, pa.int64())})

    frequency = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    # A shingle that no document has leaves its window out.
    known = windows.select("window", "length", "offset", "shingle").distinct().join(frequency, "shingle", "left")
    rarest = known.groupBy("window", "length").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("key"))
    signatures = saved(rarest.where("key.n > 0").select("window", "length", "key.shingle", "key.offset"), "signatures")
    chosen = bit_filter(signatures, "shingle")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            column = batch.column("text")
            words, at, hashes = _found(column, sizes, chosen)
            data, _ = text_bytes(column)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row, first, value in zip(np.searchsorted(words.rows, at, "right") - 1, at, hashes.tolist()):
                low, high = max(words.rows[row], first - width), min(words.rows[row + 1], first + width)
                around = data[words.starts[low] : words.ends[high - 1]].tobytes().decode()
                found[row].append({"at": int(first - words.rows[row]), "shingle": value, "lead": int(first - low), "around": " ".join(words_of(around))})
            keys = random.SystemRandom().getrandbits(62) + np.arange(batch.num_rows)
            kind = pa.list_(pa.struct({"at": pa.int32(), "shingle": pa.int64(), "lead": pa.int32(), "around": pa.string()}))
            yield pa.record_batch({"kept": batch.column("kept"), "key": pa.array(keys), "n_words": pa.array(words.counts, pa.int64()), "candidates": pa.array(found, kind)})

    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("kept"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    schema = StructType([StructField("kept", rows.schema["kept"].dataType), *StructType.fromDDL(f"key long, n_words long, candidates {CANDIDATE}")])
    searched = saved(rows.mapInArrow(search, schema), "window-candidates")

    # Both sides are read from storage, so a shingle that very many documents share can be split.
    candidates = searched.select("key", "n_words", F.explode("candidates").alias("c")).select("key", "n_words", "c.*")
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.col("length") <= F.col("n_words")) & (F.col("offset") <= F.col("lead"))
    there = F.array_join(F.slice(F.split("around", " "), F.greatest(F.col("lead") - F.col("offset") + 1, F.lit(1)), F.col("length")), " ")
    hits = saved(candidates.join(signatures, "shingle").where(fits & (there == F.col("window"))).select("key", "window", start.alias("start"), (start + F.col("length")).alias("end")), "window-hits")

    # Words under overlapping windows count once: each range adds what lies beyond the furthest end before it.
    earlier = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    beyond = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))), F.lit(0))
    covered = hits.select("key", "start", "end").distinct().withColumn("new", beyond).groupBy("key").agg(F.sum("new").alias("n_hit"))
    members = windows.select("window", "item").distinct()
    items = hits.select("key", "window").distinct().join(members, "window").groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    result = searched.select("kept", "key", "n_words").join(covered, "key", "left").join(items, "key", "left")
    n_hit, item_ids = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("item_ids", F.array().cast("array<string>"))
    added = {"n_words": F.col("n_words"), "n_hit": n_hit, "n_items": F.size(item_ids).cast("long"), "item_ids": item_ids, "contaminated": (n_hit > 0) & (20 * n_hit >= F.col("n_words"))}
    return result.select(*(F.col("kept")[c].alias(c) for c in keep if c not in added), *(x.alias(c) for c, x in added.items()))
