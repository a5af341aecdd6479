"""Quality of texts by the votes of labelled neighbours in a latent-semantic space.

Texts become weighted counts of hashed terms, and a truncated singular value
decomposition of the labelled ones gives each term a short vector. The labelled
vectors are few and travel to every task, which compares each of its documents
with all of them by blocked matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.sampling import labelled_texts
from reelrank.llm.words import chunks, hash_words, mixed, text_bytes

BITS = 14
SIZE = 48
NEIGHBOURS = 15
BLOCK = 512

#: Kinds of bytes that make up a word's shape: lower case, upper case, digits, punctuation and symbols, non-ASCII.
_KIND = np.full(256, 3, np.uint8)
_KIND[ord("a") : ord("z") + 1] = 0
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[128:] = 4


@dataclass
class TermCounts:
    """Row r holds the distinct term buckets ``terms[rows[r]:rows[r + 1]]`` and how often each occurs."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def term_counts(texts: pa.Array) -> TermCounts:
    """Hashed terms of each text: words, their last three bytes, their shapes, and the distance to the same word before.

    Words are split at white space. Endings and shapes tell markup, shouting and
    lists from prose in any language; distances tell repetition.
    """
    data, _ = text_bytes(texts)
    words = hash_words(texts)
    n, row_of = len(words.hashes), words.row_of
    ending = np.zeros(n, np.uint64)
    for k in (1, 2, 3):
        at = words.ends - k
        ending = ending * np.uint64(257) + np.where(at >= words.starts, data[np.maximum(at, 0)].astype(np.uint64) + np.uint64(1), np.uint64(0)) if n else ending
    shape = np.zeros(n, np.uint64)
    for kind in range(5):
        seen = np.concatenate([[0], np.cumsum(_KIND[data] == kind)])
        shape |= ((seen[words.ends] > seen[words.starts]).astype(np.uint64)) << np.uint64(kind)
    order = np.lexsort((words.hashes, row_of))
    again = np.flatnonzero((words.hashes[order][1:] == words.hashes[order][:-1]) & (row_of[order][1:] == row_of[order][:-1]))
    distance = np.zeros(n, np.uint64)
    distance[order[again + 1]] = 1 + np.log2(order[again + 1] - order[again]).astype(np.uint64)
    kinds = [words.hashes, *(mixed(x + np.uint64(k << 40)) for k, x in enumerate((ending, shape, distance), 1))]
    keys = np.concatenate([(row_of << BITS) | (x >> np.uint64(64 - BITS)).astype(np.int64) for x in kinds])
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return TermCounts(np.searchsorted(keys[first] >> BITS, np.arange(len(texts) + 1)), keys[first] & ((1 << BITS) - 1), np.diff(first, append=len(keys)))


def weighted_sums(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Product of sparse rows with a matrix, some rows at a time; empty rows give zeros."""
    found = np.zeros((len(rows) - 1, matrix.shape[1]), np.float32)
    filled = np.flatnonzero(np.diff(rows))
    for part in np.array_split(filled, max(1, int(rows[-1]) >> 17)):
        if len(part):
            here = slice(rows[part[0]], rows[part[-1] + 1])
            found[part] = np.add.reduceat(values[here, None] * matrix[columns[here]], rows[part] - rows[part[0]], axis=0)
    return found


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourModel:
    """``space`` maps weighted terms to latent vectors; ``votes`` is the weight of each labelled vector and its part for label 1."""

    rarity: np.ndarray
    space: np.ndarray
    labelled: np.ndarray
    votes: np.ndarray
    base: float

    def vectors(self, found: TermCounts) -> np.ndarray:
        return unit(weighted_sums(found.rows, found.terms, weights(found, self.rarity), self.space))

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled vectors; ties with the last one vote too."""
        shares = np.full(len(vectors), self.base)
        for start in range(0, len(vectors) if len(self.labelled) else 0, BLOCK):
            near = np.maximum((vectors[start : start + BLOCK] @ self.labelled.T).round(5), 0)
            last = max(0, near.shape[1] - NEIGHBOURS)
            near[near < np.partition(near, last, axis=1)[:, last, None]] = 0
            every, good = (near @ self.votes).T
            np.divide(good, every, out=shares[start : start + BLOCK], where=every > 0)
        return np.clip(shares, 0, 1)


def weights(found: TermCounts, rarity: np.ndarray) -> np.ndarray:
    return (np.sqrt(found.counts) * rarity[found.terms]).astype(np.float32)


def latent_space(found: TermCounts, values: np.ndarray, size: int = SIZE, rounds: int = 4, seed: int = 0) -> np.ndarray:
    """The leading right singular vectors of the sparse rows, by subspace iteration from a random start."""
    order = np.argsort(found.terms, kind="stable")
    row_of = np.repeat(np.arange(len(found.rows) - 1), np.diff(found.rows))[order]
    columns = np.searchsorted(found.terms[order], np.arange((1 << BITS) + 1))
    space = np.random.default_rng(seed).normal(size=(1 << BITS, size)).astype(np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(weighted_sums(found.rows, found.terms, values, space))[0]
        space = weighted_sums(columns, row_of, values[order], basis)
    left, strengths, _ = np.linalg.svd(space, full_matrices=False)
    return left * (strengths > 1e-6 * max(strengths[0], 1e-12))


def document_frequencies(documents: DataFrame, text_column: str = "text") -> tuple[np.ndarray, int]:
    """In how many texts each term bucket occurs, and the number of texts, over the whole table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << BITS, np.int64), 0
        for batch in chunks(batches):
            total += np.bincount(term_counts(batch.column("text")).terms, minlength=1 << BITS)
            n += batch.num_rows
        yield pa.record_batch({"term": pa.array([*range(1 << BITS), -1]), "n": pa.array(np.append(total, n))})

    texts = documents.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()  # one row a bucket
    found = np.zeros((1 << BITS) + 1, np.int64)
    for r in rows:
        found[r["term"]] = r["n"]
    return found[:-1], int(found[-1])


def fit(documents: DataFrame, labels: DataFrame, label_column: str = "quality", rows_per_class: int = 3000, id_column: str = "doc_id", text_column: str = "text") -> NeighbourModel:
    """Latent vectors of at most ``rows_per_class`` labelled texts of either class.

    Rarity of terms is counted over all ``documents``; only the labelled vectors
    are a sample. Votes are weighted so that both classes count by their true
    sizes. Labels other than 0 and 1 are left out; without any label every score
    is 0.5.
    """
    frequency, n = document_frequencies(documents, text_column)
    rarity = np.log((1 + n) / (1 + frequency)).astype(np.float32) + 1
    sample, sizes = labelled_texts(documents, labels, label_column, rows_per_class, id_column, text_column)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = term_counts(batch.column("text"))
            cut = lambda x: pa.array([part.tobytes() for part in np.split(x.astype("<u4"), found.rows[1:-1])], pa.binary())
            yield pa.record_batch({"label": batch.column("label"), "terms": cut(found.terms), "counts": cut(found.counts)})

    taken = sorted(sample.select("label", "text").mapInArrow(prepare, "label int, terms binary, counts binary").collect())
    if not taken:
        return NeighbourModel(rarity, np.zeros((1 << BITS, SIZE), np.float32), np.zeros((0, SIZE), np.float32), np.zeros((0, 2), np.float32), 0.5)
    terms, counts = ([np.frombuffer(r[x], "<u4").astype(np.int64) for r in taken] for x in ("terms", "counts"))
    found = TermCounts(np.concatenate([[0], np.cumsum([len(x) for x in terms])]), np.concatenate(terms), np.concatenate(counts))
    values = weights(found, rarity)
    lengths = np.sqrt(np.bincount(np.repeat(np.arange(len(taken)), np.diff(found.rows)), values**2, len(taken)))
    space = latent_space(found, values / np.repeat(np.maximum(lengths, 1e-12), np.diff(found.rows)).astype(np.float32))
    label = np.array([r["label"] for r in taken])
    weight = np.where(label == 1, sizes.get(1, 0) / max((label == 1).sum(), 1), sizes.get(0, 0) / max((label == 0).sum(), 1))
    model = NeighbourModel(rarity, space, np.zeros((0, SIZE), np.float32), np.stack([weight, weight * label], axis=1).astype(np.float32), sizes.get(1, 0) / sum(sizes.values()))
    model.labelled = model.vectors(found)
    return model


def score(documents: DataFrame, model: NeighbourModel, threshold: float = 0.3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Estimated chance of label 1 for every whole text, and whether it reaches ``threshold``.

    Only the text counts. Null and empty texts have no neighbours and get the
    share of label 1 among the labelled rows. Repeated rows are scored each; an
    empty table gives no rows.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            shares = model.scores(model.vectors(term_counts(batch.column("text"))))
            yield pa.record_batch([batch.column("id"), pa.array(shares), pa.array((shares >= threshold).astype(np.int32))], names=[id_column, "score", "predicted"])

    return texts.mapInArrow(rate, f"`{id_column}` {texts.schema['id'].dataType.simpleString()}, score double, predicted int")
