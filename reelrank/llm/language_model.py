"""Trigram language model of the whole corpus, kept in many small tries, and the log probability of every text.

Texts are dealt with in blocks. A block asks each shard of the model once for
every different word and every different run of two and three words in it, with
its own training counts. A shard adds up the counts of all blocks, builds its
trie and answers all blocks. So the model grows with the corpus, yet no machine
ever holds it whole.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from reelrank.llm.storage import saved
from reelrank.llm.trie import SUCCESSOR_BITS, NgramTrie, restored
from reelrank.llm.words import SPACED, chunks, hash_words, mixed

#: Stands for the end of a text, and as a context for the start of one.
END = np.uint64(0x5851F42D4C957F2D)
BLOCK_TOKENS = 600_000
#: Bytes of text hashed at once; the arrays for it stay small next to a block.
HASHED_BYTES = 1 << 19
SHARD_BYTES = 1 << 23
#: Bits of an n-gram's context in its key; those of its last word follow. Its shard is chosen by other bits.
CONTEXT_BITS = 20
KEY_BITS = CONTEXT_BITS + SUCCESSOR_BITS
#: What a block asks a shard.
PARTS = ("words", "word_counts", "grams", "gram_counts")


def packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed with all lowest bytes first, then the next ones: alike bytes lie together."""
    return zstandard.ZstdCompressor(level=1).compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def steps(numbers: np.ndarray) -> np.ndarray:
    """Each number less the one before it; ``np.cumsum`` restores them."""
    return np.diff(numbers, prepend=np.uint64(0))


@dataclass
class Grams:
    """The different runs of two, then of three words of a block."""

    contexts: np.ndarray  # hash of the words before the last one
    last: np.ndarray  # index of the last word
    shorter: np.ndarray  # per run of three, the run of its last two words
    before: np.ndarray  # per run of three, the run of its first two words; at the start of a text one past the last run of two
    of_token: np.ndarray  # per token, the run of three that it closes


def _grams(tokens: np.ndarray, rows: np.ndarray, words: np.ndarray) -> Grams:
    previous = np.roll(tokens, 1)
    previous[rows[:-1]] = np.searchsorted(words, END)
    pairs, pair = np.unique(previous * len(words) + tokens, return_inverse=True)
    earlier = np.roll(pair, 1)
    earlier[rows[:-1]] = len(pairs)
    triples, triple = np.unique(earlier * len(words) + tokens, return_inverse=True)
    shorter = np.empty(len(triples), np.int64)
    shorter[triple] = pair
    first, second = words[pairs // len(words)], words[pairs % len(words)]
    histories = np.append(mixed(first * np.uint64(3) + second), mixed(np.array([END])))
    before = triples // len(words)
    return Grams(np.concatenate([first, histories[before]]), np.concatenate([pairs, triples]) % len(words), shorter, before, triple)


def _dealt(words: np.ndarray, grams: Grams, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words in the order of their shards and where each shard starts; keys of n-grams, their order and starts.

    The successors of one context lie in up to 256 shards, so none is hot.
    """
    edges = np.arange(shards + 1)
    of_word = (words >> np.uint64(32)).astype(np.int64) % shards
    by_word = np.argsort(of_word, kind="stable")
    last = words[grams.last]
    of_gram = ((grams.contexts >> np.uint64(32)) * np.uint64(31) + (last >> np.uint64(32) & np.uint64(255)) * np.uint64(7919)) % np.uint64(shards)
    keys = (grams.contexts & np.uint64((1 << CONTEXT_BITS) - 1)) << np.uint64(SUCCESSOR_BITS) | last & np.uint64((1 << SUCCESSOR_BITS) - 1)
    room = 64 - shards.bit_length()
    by_gram = np.argsort(of_gram << np.uint64(room) | keys >> np.uint64(max(0, KEY_BITS - room)), kind="stable")
    return by_word, np.searchsorted(of_word[by_word], edges), keys, by_gram, np.searchsorted(of_gram[by_gram], edges.astype(np.uint64))


def _text_block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return unpacked(row["tokens"]).astype(np.int64), np.concatenate([[0], np.cumsum(unpacked(row["lengths"]))]).astype(np.int64), np.cumsum(unpacked(row["words"]))


def score_texts(documents: DataFrame, training: Column, smoothing: float = 2.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model of the rows where ``training`` holds.

    Words are runs without white space, A-Z in lower case, and each text closes
    with an end token. Returns id, training, n_tokens, n_known, train_tokens,
    base_score (single words, add 0.1) and score. A word's probability after two
    others is its share among what follows them, smoothed by ``smoothing``
    occurrences dealt out by its probability after the last one, and that in turn
    by single words. A null or empty text is the end token alone, a null
    ``training`` is false, repeated rows are texts of their own, and an empty
    table gives an empty one.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(training, F.lit(False)).alias("train"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 16 + size // SHARD_BYTES

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def joined() -> pa.RecordBatch:
            ids, train, hashes, lengths = zip(*held)
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            rows = sum(map(len, ids))
            return pa.record_batch({
                "block": pa.array([random.SystemRandom().getrandbits(62)]), "ids": pa.ListArray.from_arrays([0, rows], pa.concat_arrays(ids)),
                "train": pa.ListArray.from_arrays([0, rows], pa.concat_arrays(train)), "lengths": pa.array([packed(np.concatenate(lengths))]),
                "tokens": pa.array([packed(tokens)]), "words": pa.array([packed(steps(words))]),
            })

        for batch in chunks(batches, size=HASHED_BYTES):
            found = hash_words(batch.column("text"), SPACED)
            rows = found.rows + np.arange(len(found.rows))
            hashes = np.full(rows[-1], END)
            hashes[np.arange(len(found.hashes)) + found.row_of] = found.hashes
            held.append((batch.column("id"), batch.column("train"), hashes, np.diff(rows)))
            size += len(hashes)
            if size >= BLOCK_TOKENS:
                yield joined()
                held, size = [], 0
        if held:
            yield joined()

    schema = StructType([StructField("block", LongType()), StructField("ids", ArrayType(texts.schema["id"].dataType)), *StructType.fromDDL("train array<boolean>, lengths binary, tokens binary, words binary")])
    blocks = saved(texts.mapInArrow(block, schema), "text-blocks")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
            tokens, rows, words = _text_block(row)
            grams = _grams(tokens, rows, words)
            taught = np.repeat(np.array(row["train"], bool), np.diff(rows))
            word_counts, triple_counts = np.bincount(tokens[taught], minlength=len(words)), np.bincount(grams.of_token[taught], minlength=len(grams.before))
            gram_counts = np.concatenate([np.bincount(grams.shorter, triple_counts, len(grams.last) - len(grams.before)).astype(np.int64), triple_counts])
            by_word, word_edges, keys, by_gram, gram_edges = _dealt(words, grams, shards)
            out = []
            for shard in np.flatnonzero(np.diff(word_edges) + np.diff(gram_edges)):
                w, g = by_word[word_edges[shard] : word_edges[shard + 1]], by_gram[gram_edges[shard] : gram_edges[shard + 1]]
                out.append((int(shard), row["block"], *map(packed, (steps(words[w]), word_counts[w], steps(keys[g]), gram_counts[g]))))
            yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*out), [pa.int64(), pa.int64(), *[pa.binary()] * 4])], names=["shard", "block", *PARTS])

    def answer(table: pa.Table) -> pa.Table:
        read = {name: [unpacked(x) for x in table.column(name).to_pylist()] for name in PARTS}
        split = lambda values, asked: [packed(x) for x in np.split(values, np.cumsum([len(x) for x in asked])[:-1])]
        words, each = np.unique(np.concatenate([np.cumsum(x) for x in read["words"]]), return_inverse=True)
        totals = np.bincount(each, np.concatenate(read["word_counts"]), len(words)).astype(np.int64)
        keys = np.concatenate([np.cumsum(x) for x in read["grams"]])
        contexts, successors = keys >> np.uint64(SUCCESSOR_BITS), keys & np.uint64((1 << SUCCESSOR_BITS) - 1)
        codes = NgramTrie.build(contexts, successors, np.concatenate(read["gram_counts"]).astype(np.int64)).mapped().find(contexts, successors)
        first = np.arange(table.num_rows) == 0
        return pa.table({
            "block": table.column("block"), "shard": table.column("shard"), "totals": pa.array(split(totals[each], read["words"]), pa.binary()), "codes": pa.array(split(codes, read["grams"]), pa.binary()),
            "known": pa.array(np.where(first, (totals > 0).sum(), 0)), "taught": pa.array(np.where(first, totals.sum(), 0)),
        })

    questions = blocks.select("block", "train", "lengths", "tokens", "words").mapInArrow(ask, "shard long, block long, " + ", ".join(f"{x} binary" for x in PARTS))
    answers = saved(questions.groupBy("shard").applyInArrow(answer, "block long, shard long, totals binary, codes binary, known long, taught long"), "model-answers")
    total = answers.agg(F.sum("known").alias("known"), F.sum("taught").alias("taught")).first()
    different, taught = total["known"] or 0, total["taught"] or 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            row = part.select(["lengths", "tokens", "words", "answers"]).to_pylist()[0]
            tokens, rows, words = _text_block(row)
            grams = _grams(tokens, rows, words)
            by_word, _, _, by_gram, _ = _dealt(words, grams, shards)
            got = sorted(row["answers"], key=lambda x: x["shard"])
            counts, found = np.empty(len(words), np.int64), np.empty(len(grams.last))
            counts[by_word] = np.concatenate([unpacked(x["totals"]) for x in got])
            found[by_gram] = restored(np.concatenate([unpacked(x["codes"]) for x in got]))
            pairs = len(found) - len(grams.before)
            two, three = found[:pairs], found[pairs:]
            context = counts[np.searchsorted(words, grams.contexts[:pairs])]
            single = (counts + 0.1) / (taught + 0.1 * (different + 1))
            after_one = (two + smoothing * single[grams.last[:pairs]]) / (np.maximum(context, two) + smoothing)
            context = np.append(two, counts[np.searchsorted(words, END)])[grams.before]
            after_two = (three + smoothing * after_one[grams.shorter]) / (np.maximum(context, three) + smoothing)
            add = lambda values: np.add.reduceat(values, rows[:-1])
            yield pa.record_batch([
                part.column("ids").flatten(), part.column("train").flatten(), pa.array(np.diff(rows)), pa.array(add((counts > 0).astype(np.int64)[tokens])),
                pa.array(np.full(len(rows) - 1, taught)), pa.array(add(np.log10(single)[tokens])), pa.array(add(np.log10(after_two)[grams.of_token])),
            ], names=names)

    names = [id_column, "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    result = StructType([StructField(id_column, texts.schema["id"].dataType), *StructType.fromDDL("training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")])
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("shard", "totals", "codes")).alias("answers"))  # one per shard that the block asked
    return blocks.join(gathered, "block").select("ids", "train", "lengths", "tokens", "words", "answers").mapInArrow(score, result)

