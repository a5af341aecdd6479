"""Alignment of the tokens that two tokenizers give the same texts.

Both token sequences cover the same bytes, so tokens are matched by byte ranges.
Two tokens that end together always have the shorter one's bytes as the other's
last bytes. Two vocabularies therefore allow no more such id pairs than all their
tokens have bytes, whatever the amount of text: the table of pair counts is small
enough to send to every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.packing import byte_level_encoding
from reelrank.llm.storage import saved
from reelrank.llm.words import chunks

CHUNK_BYTES = 1 << 19
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps")


class TokenBytes:
    """A tokenizer that gives ids together with the bytes that each id stands for; texts begin with an added space."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: pieces.encode(texts, num_threads=1)  # adds the space itself
            self.entries = [
                bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
                for i in range(pieces.get_piece_size())
            ]
        else:
            encoding = byte_level_encoding(path)
            self.encode = lambda texts: [encoding.encode_ordinary(" " + x) for x in texts]
            self.entries = [b""] * encoding.n_vocab
            for entry in encoding.token_byte_values():
                self.entries[encoding.encode_single_token(entry)] = entry
        self.lengths = np.array([len(x) for x in self.entries])
        decimal = np.array([str(x) for x in range(len(self.entries))], "S")
        self.decimal = decimal.view(np.uint8).reshape(len(decimal), -1)

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self.entries.__getitem__, ids))


def token_table(ids: list[list[int]], lengths: np.ndarray) -> pd.DataFrame:
    """One row per token: its document, id and byte range, counted on through all documents."""
    flat = np.concatenate([np.zeros(0, np.int64), *(np.array(x, np.int64) for x in ids)])
    ends = np.cumsum(lengths[flat])
    return pd.DataFrame({"document": np.repeat(np.arange(len(ids)), [len(x) for x in ids]), "start": ends - lengths[flat], "end": ends, "id": flat}, copy=False)


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token, the row of the other side's token that holds its first byte."""
    numbered = pd.DataFrame({"document": others["document"], "start": others["start"], "row": np.arange(len(others))}, copy=False)
    return pd.merge_asof(tokens[["document", "start"]], numbered, on="start", by="document")["row"].to_numpy()


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A token and a B token that share bytes, as rows of either table.

    Of two tokens that overlap, one begins inside the other, so looking up each
    token's start on the other side finds them all. Pairs that begin together are
    found from both sides and kept once.
    """
    in_b, in_a = covering(a, b), covering(b, a)
    inside = np.flatnonzero(b["start"].to_numpy() > a["start"].to_numpy()[in_a])
    return np.concatenate([np.arange(len(a)), in_a[inside]]), np.concatenate([in_b, inside])


def written_groups(a: pd.DataFrame, b: pd.DataFrame, last_a: np.ndarray, last_b: np.ndarray, n: int, decimal_a: np.ndarray, decimal_b: np.ndarray) -> list[bytes]:
    """The ids of each document in decimal: A ids, ``|``, B ids of each group, groups divided by ``;``.

    A group ends with the rows ``last_a`` and ``last_b``, which end together.
    """
    to_a, to_b = np.append(0, last_a + 1), np.append(0, last_b + 1)
    before_a, before_b = np.repeat(to_b[:-1], np.diff(to_a)), np.repeat(to_a[1:], np.diff(to_b))
    width = max(decimal_a.shape[1], decimal_b.shape[1])
    shown = np.zeros((len(a) + len(b), width + 1), np.uint8)  # zero bytes fill up short numbers and are dropped
    shown[np.arange(len(a)) + before_a, : decimal_a.shape[1]] = decimal_a[a["id"]]
    shown[np.arange(len(b)) + before_b, : decimal_b.shape[1]] = decimal_b[b["id"]]
    shown[:, width] = ord(",")
    shown[to_a[1:] + to_b[:-1] - 1, width] = ord("|")
    shown[to_a[1:] + to_b[1:] - 1, width] = ord(";")
    sizes = np.concatenate([[0], np.cumsum((shown > 0).sum(axis=1))])
    tokens = np.bincount(a["document"], minlength=n) + np.bincount(b["document"], minlength=n)
    edges = sizes[np.concatenate([[0], np.cumsum(tokens)])]
    written = shown[shown > 0].tobytes()
    return [written[x : y - 1] if y > x else b"" for x, y in zip(edges, edges[1:])]


def aligned(documents: DataFrame, path_a: str, path_b: str, id_column: str, text_column: str) -> DataFrame:
    """Counts and group digest of each document, and its linked id pairs as packed 64-bit numbers."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = TokenBytes(path_a), TokenBytes(path_b)
        for batch in chunks(batches, size=CHUNK_BYTES):
            texts = batch.column("text").to_pylist()
            pairs = []
            for text, x, y in zip(texts, first.encode(texts), second.encode(texts)):
                whole = (" " + text).encode()
                pairs.append((x, y) if text and first.joined(x) == whole == second.joined(y) else ([], []))
            a, b = token_table([x for x, _ in pairs], first.lengths), token_table([y for _, y in pairs], second.lengths)
            in_a, in_b = overlaps(a, b)
            count = lambda rows: np.bincount(a["document"].to_numpy()[rows], minlength=len(texts))
            together = a["end"].to_numpy()[in_a] == b["end"].to_numpy()[in_b]
            last_a, last_b = np.sort(in_a[together]), np.sort(in_b[together])  # both in order of their common ends
            links = count(last_a)  # one pair at every common end, so as many as groups
            counts = (count(slice(None)), np.bincount(b["document"], minlength=len(texts)), links, links, count(in_a))
            keys = (a["id"].to_numpy()[last_a] << 32) | b["id"].to_numpy()[last_b]
            edges = np.append(0, np.cumsum(links))
            digests = [hashlib.sha256(x).hexdigest() if x else "" for x in written_groups(a, b, last_a, last_b, len(texts), first.decimal, second.decimal)]
            yield pa.record_batch({
                "id": batch.column("id"), **{name: pa.array(x, pa.int64()) for name, x in zip(COUNTS, counts)}, "groups_sha256": pa.array(digests),
                "links": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(keys)),
            })

    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(align, f"id {kind}, {', '.join(f'{x} long' for x in COUNTS)}, groups_sha256 string, links array<long>")


def pair_counts(found: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All linked id pairs, sorted, and how many links hold each; no more pairs than the two vocabularies have bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            more, n = np.unique(batch.column("links").flatten().to_numpy(), return_counts=True)
            pairs, at = np.unique(np.concatenate([pairs, more]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
        yield pa.record_batch({"pair": pa.array(pairs), "n": pa.array(counts)})

    table = found.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, counts = (table.column(x).to_numpy() for x in ("pair", "n"))
    order = np.argsort(pairs)
    return pairs[order], counts[order]


def align_tokens(documents: DataFrame, path_a: str, path_b: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of tokenizer A and tokenizer B on every whole text.

    Vocabulary files are byte-level BPE in ``tokenizers`` JSON or ``sentencepiece``
    models; every executor must read them under the same path. Strings of special
    tokens inside a text are plain text, and each text is encoded with one space
    before it. Returns a row per document: n_a and n_b tokens, n_groups (byte
    offsets where both sides end a token), n_links (pairs of tokens that end
    together), n_best (links whose id pair is the most frequent of its B id, ties
    included), count_sum (frequencies of the links' id pairs over all documents),
    groups_sha256 (digest of the ids by group, as ``a1,a2|b1;a3|b2``) and
    n_overlaps (pairs of tokens that share a byte).

    Null and empty texts, and texts that a tokenizer doesn't give back byte by
    byte, have no tokens: zeros and an empty digest. Repeated rows are aligned and
    counted each; an empty table gives no rows. One text at a time must fit a task.
    """
    found = saved(aligned(documents, path_a, path_b, id_column, text_column), "alignment")
    pairs, counts = pair_counts(found)
    most = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, pairs & 0xFFFFFFFF, counts)
    best = counts == most[pairs & 0xFFFFFFFF]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            edges = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[at])])[edges]) for x in (best, counts)]
            kept = [batch.column(x) for x in ("id", *COUNTS, "groups_sha256")]
            yield pa.record_batch([*kept, *(pa.array(x, pa.int64()) for x in sums)], names=[id_column, *COUNTS, "groups_sha256", "n_best", "count_sum"])

    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(judge, f"`{id_column}` {kind}, {', '.join(f'{x} long' for x in COUNTS)}, groups_sha256 string, n_best long, count_sum long")
