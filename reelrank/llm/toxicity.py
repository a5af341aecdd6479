"""Toxicity of texts: a convolutional classifier over hashed word embeddings, trained in NumPy by many tasks at once.

Filters of several widths run over the words of a text, each keeps its largest
response (max pooling), and a logistic unit scores them. Thresholds are set per
language and folded into the score, so one threshold holds for all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.language_id import LanguageModel
from reelrank.llm.storage import saved, texts_of
from reelrank.llm.words import ALPHANUMERIC, chunks, hash_words

BITS = 16
THRESHOLD = 0.7


def _logit(p: np.ndarray | float) -> np.ndarray | float:
    return np.log(p / (1 - p))


@dataclass
class ToxicityModel:
    """``table`` holds an embedding per word bucket, bucket 0 the padding; ``filters[w]`` spans w words."""

    table: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    languages: LanguageModel | None = None
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each row and the word it begins at; every row ends with padding."""
        found, places = [], []
        size, embedded = self.table.shape[1], self.table[words[:, 0]] + self.table[words[:, 1]]
        for width, filters in self.filters.items():
            answer = np.zeros((len(words), filters.shape[1]), np.float32)
            for k in range(width):
                part = embedded[k:] @ filters[k * size : (k + 1) * size]
                answer[: len(words) - k] += part
            top = np.maximum.reduceat(answer, rows[:-1], axis=0)
            found.append(np.maximum(top + self.biases[width], 0))
            places.append((answer, top))
        return np.concatenate(found, axis=1), places

    def scores(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.pooled(words, rows)[0] @ self.weights + self.bias


WIDTHS, FILTERS, SIZE = (1, 2, 3), 6, 8


def padded_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets of each word, of the whole and of its stem, each row closed by padding; where the rows begin.

    The stem is the first five bytes, so a word counts in forms never seen before.
    """
    words = hash_words(texts, ALPHANUMERIC, stem=5)
    pad = max(WIDTHS)
    rows = words.rows + np.arange(len(words.rows)) * pad
    buckets = np.zeros((rows[-1], 2), np.int64)
    place = np.arange(len(words.hashes)) + words.row_of * pad
    for k, hashes in enumerate((words.hashes, words.stems ^ np.uint64(1 << 63))):
        buckets[place, k] = 1 + (hashes >> np.uint64(64 - BITS)).astype(np.int64) % ((1 << BITS) - 1)
    return buckets, rows


def untrained(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, seed: int = 0) -> ToxicityModel:
    """A model to train, from the number of toxic and of clean rows that hold each bucket.

    The first embedding dimension starts as the bucket's smoothed log odds to
    occur in a toxic row, the rest at random.
    """
    rng, n = np.random.default_rng(seed), n_toxic + n_clean
    table = rng.normal(0, 0.1, (1 << BITS, SIZE)).astype(np.float32)
    table[:, 0] = np.log((toxic + 4 * n_toxic / n) / n_toxic) - np.log((clean + 4 * n_clean / n) / n_clean)
    table[0] = 0
    filters = {w: rng.normal(0, 0.1, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
    for w in WIDTHS:
        filters[w][0, 0] = 1
    return ToxicityModel(table, filters, {w: np.zeros(FILTERS, np.float32) for w in WIDTHS}, np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), float(_logit(np.clip(n_toxic / n, 0.01, 0.99))))


def train(model: ToxicityModel, words: list[np.ndarray], labels: np.ndarray, importance: np.ndarray, rng: np.random.Generator, rate: float = 0.1) -> None:
    """One pass over rows of word buckets by gradient steps on small batches.

    Max pooling passes a gradient to one place per filter, so a step touches few embeddings.
    """
    order = rng.permutation(len(words))
    for part in np.array_split(order, max(1, len(order) // 64)):
        joined, rows = np.concatenate([words[i] for i in part]), np.concatenate([[0], np.cumsum([len(words[i]) for i in part])])
        pooled, places = model.pooled(joined, rows)
        error = (1 / (1 + np.exp(-(pooled @ model.weights + model.bias))) - labels[part]) * importance[part] / len(part)
        back = error[:, None] * model.weights * (pooled > 0)
        model.weights -= rate * (pooled.T @ error + 1e-4 * model.weights).astype(np.float32)
        model.bias -= rate * float(error.sum())
        for k, (w, (answer, top)) in enumerate(zip(WIDTHS, places)):
            for f in range(FILTERS):
                slope = back[:, k * FILTERS + f]
                live = np.flatnonzero(slope)
                if not len(live):
                    continue
                at = np.array([rows[i] + answer[rows[i] : rows[i + 1], f].argmax() for i in live])
                taken = np.minimum(at[:, None] + np.arange(w), len(joined) - 1)
                held = joined[taken]
                inputs = model.table[held].sum(axis=2).reshape(len(live), -1)
                step = slope[live, None] * model.filters[w][:, f]
                model.filters[w][:, f] -= rate * (slope[live] @ inputs)
                model.biases[w][f] -= rate * slope[live].sum()
                np.subtract.at(model.table, held.reshape(-1, 2), rate * step.reshape(-1, 1, SIZE))
        model.table[0] = 0


def parameters(model: ToxicityModel) -> np.ndarray:
    """All trained numbers in rows of ``SIZE``; ``with_parameters`` puts them back."""
    flat = np.concatenate([*(model.filters[w].ravel() for w in WIDTHS), *(model.biases[w] for w in WIDTHS), model.weights, [model.bias]])
    return np.concatenate([model.table, np.resize(np.append(flat, np.zeros(-len(flat) % SIZE)), (-(-len(flat) // SIZE), SIZE))]).astype(np.float64)


def with_parameters(values: np.ndarray) -> ToxicityModel:
    flat = values[1 << BITS :].ravel().astype(np.float32)
    ends = np.cumsum([*(w * SIZE * FILTERS for w in WIDTHS), *(FILTERS for _ in WIDTHS), len(WIDTHS) * FILTERS])
    parts = np.split(flat, ends)
    n = len(WIDTHS)
    filters = {w: parts[k].reshape(w * SIZE, FILTERS) for k, w in enumerate(WIDTHS)}
    return ToxicityModel(values[: 1 << BITS].astype(np.float32), filters, {w: parts[n + k] for k, w in enumerate(WIDTHS)}, parts[2 * n], float(parts[-1][0]))


def unpacked(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u2").astype(np.int64).reshape(-1, 2) for x in batch.column("words").to_pylist()]


def row_counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many toxic and in how many clean rows each bucket occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for label, row in zip(batch.column("label").to_pylist(), unpacked(batch)):
                found[label][np.unique(row)] += 1
        held = np.flatnonzero(found.any(axis=0))
        yield pa.record_batch({"bucket": pa.array(held), "clean": pa.array(found[0][held]), "toxic": pa.array(found[1][held])})

    counts = np.zeros((2, 1 << BITS))
    for r in rows.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean"), F.sum("toxic")).collect():  # one row a bucket
        counts[:, r[0]] = r[1:]
    return counts[1], counts[0]


def trained(rows: DataFrame, model: ToxicityModel, sizes: dict[int, int], seed: int) -> ToxicityModel:
    """One pass over all rows: each task trains its own copy on its rows, and the copies' mean by number of rows comes back."""
    columns = [f"v{k}" for k in range(SIZE)]
    weight = np.array([sum(sizes.values()) / (2 * sizes[x]) for x in (0, 1)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n, rng = with_parameters(parameters(model)), 0, np.random.default_rng(seed)
        for batch in batches:
            if batch.num_rows:
                labels = batch.column("label").to_numpy()
                train(own, unpacked(batch), labels.astype(np.float32), weight[labels], rng)
                n += batch.num_rows
        if n:
            values = parameters(own)
            yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(np.full(len(values), n)), *(pa.array(x * n) for x in values.T)], names=["place", "n", *columns])

    found = rows.mapInArrow(run, "place long, n long, " + ", ".join(f"{c} double" for c in columns))
    means = found.groupBy("place").agg(*((F.sum(c) / F.sum("n")).alias(c) for c in columns)).collect()  # one row a bucket and a few more
    values = np.zeros((len(means), SIZE))
    for r in means:
        values[r[0]] = r[1:]
    return with_parameters(values)


def fit(documents: DataFrame, labels: DataFrame, languages: LanguageModel, epochs: int = 4, rows_per_file: int = 8000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Train on the texts of all labelled ids.

    Three quarters train the network, the rest set the thresholds: per language,
    the one with the best F1 (at least 20 toxic rows, else that of all rows).
    Texts stay in their tasks, as word buckets in files of about ``rows_per_file``
    rows; only models and counts are collected. Null texts are empty; rows
    without a label of 0 or 1 are left out. Without both classes every score is 0.
    """
    given = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id is not null and label in (0, 1)").distinct()
    held = F.pmod(F.xxhash64(F.lit("held"), "id"), F.lit(4)) == 3

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            buckets, starts = padded_buckets(batch.column("text"))
            checked = batch.column("held").to_numpy(zero_copy_only=False)
            names = np.full(batch.num_rows, "", object)
            names[checked] = main_languages(languages, batch.column("text").filter(batch.column("held")))
            yield pa.record_batch({
                "held": batch.column("held"), "label": batch.column("label"), "lang": pa.array(names, pa.string()),
                "words": pa.array([x.astype("<u2").tobytes() for x in np.split(buckets, starts[1:-1])], pa.binary()),
            })

    texts = texts_of(documents, given, id_column, text_column).groupBy("id", "label").agg(F.min("text").alias("text"))
    texts = texts.repartition(-(-max(given.count(), 1) // rows_per_file), "id").select(held.alias("held"), "label", "text")
    rows = saved(texts.mapInArrow(prepare, "held boolean, label int, lang string, words binary"), "labelled-words")
    learned = rows.where("not held").select("label", "words")
    sizes = {r["label"]: r["count"] for r in learned.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros((1 << BITS, SIZE), np.float32), {1: np.zeros((SIZE, 1), np.float32)}, {1: np.zeros(1, np.float32)}, np.zeros(1, np.float32), -20.0, languages)
    model = untrained(*row_counts(learned), sizes[1], sizes[0])
    for epoch in range(epochs):
        model = trained(learned, model, sizes, epoch)
    model.languages = languages

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(model.scores(x, np.array([0, len(x)]))[0]) for x in unpacked(batch)]
            yield pa.record_batch([batch.column("lang"), batch.column("label"), pa.array(np.round(scores, 2), pa.float64())], names=["lang", "label", "score"])

    # Rounded scores are few, however many rows there are.
    rated = rows.where("held").select("lang", "label", "words").mapInArrow(rate, "lang string, label int, score double")
    counts = rated.groupBy("lang", "score").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).toPandas()
    model.thresholds = {"": best_threshold(counts)}
    for name, here in counts.groupby("lang"):
        if here["toxic"].sum() >= 20:
            model.thresholds[str(name)] = best_threshold(here)
    return model


def best_threshold(counts: pd.DataFrame) -> float:
    """The middle of the gap between scores at which the F1 of calling all above toxic is best; rows count toxic and clean texts of a score."""
    if counts.empty:
        return 0.0
    ranked = counts.groupby("score")[["toxic", "clean"]].sum().sort_index(ascending=False)
    right, scores = ranked["toxic"].cumsum().to_numpy(), ranked.index.to_numpy()
    f1 = 2 * right / np.maximum(right + ranked["clean"].cumsum().to_numpy() + ranked["toxic"].sum(), 1)
    k = int(f1.argmax())
    return float((scores[k] + scores[min(k + 1, len(scores) - 1)]) / 2)


def main_languages(model: LanguageModel, texts: pa.Array) -> list[str]:
    """The language with most letters of each text, as the model hears it; empty without letters."""
    sizes = [model.letters(spans) for spans in model.spans(texts)]
    return [model.languages[int(x.argmax())] if x.any() else "" for x in sizes]


def score(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Toxicity from 0 to 1 of every whole text; ``THRESHOLD`` is the calibrated cut in each language.

    Only the text counts. Null and empty texts score low, as texts without a toxic word.
    Repeated rows are scored each; an empty table gives no rows.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            raw = model.scores(*padded_buckets(batch.column("text")))
            cut = np.array([model.thresholds.get(x, model.thresholds.get("", 0.0)) for x in main_languages(model.languages, batch.column("text"))])
            shown = 1 / (1 + np.exp(-np.clip(raw - cut + _logit(THRESHOLD), -30, 30)))
            yield pa.record_batch([batch.column("id"), pa.array(shown.astype(np.float64)), pa.array((shown >= THRESHOLD).astype(np.int32))], names=[id_column, "score", "predicted"])

    return texts.mapInArrow(rate, f"`{id_column}` {texts.schema['id'].dataType.simpleString()}, score double, predicted int")
