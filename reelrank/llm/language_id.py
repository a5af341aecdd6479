"""Languages of mixed text: scripts narrow the candidates, then a Viterbi path over per-word scores labels spans."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.llm.words import chunks, text_bytes

UNDETERMINED = "und"
BUCKETS = 1 << 15

#: First code points of script ranges, in order, and the script that begins there.
SCRIPT_RANGES = [
    (0x0000, "other"), (0x0041, "latin"), (0x005B, "other"), (0x0061, "latin"), (0x007B, "other"), (0x00C0, "latin"), (0x02B0, "other"),
    (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"), (0x0700, "other"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"), (0x0B80, "tamil"), (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x323B0, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES} - {"other"}) + ["other"]
OTHER = len(SCRIPTS) - 1
_FROM = np.array([x for x, _ in SCRIPT_RANGES])
_SCRIPT = np.array([SCRIPTS.index(x) for _, x in SCRIPT_RANGES])

#: Bytes of words; all others are one separator.
_LETTER = np.zeros(256, np.uint64)
_LETTER[128:] = np.arange(27, 155)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = np.arange(1, 27)


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The characters that begin at the given bytes of UTF-8 text."""
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    a, b, c, d = (padded[at + k].astype(np.int64) for k in range(4))
    return np.select([a < 0x80, a < 0xE0, a < 0xF0], [a, (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63], (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | d & 63)


def letters_before(data: np.ndarray) -> np.ndarray:
    """How many letters begin before each byte of UTF-8 text, and in all of it."""
    first = (_LETTER[data] > 0) & (data < 0x80)
    wide = np.flatnonzero(data >= 0xC0)
    points = _code_points(data, wide)
    seen = np.bincount(points) > 0
    seen[seen] = [chr(x).isalpha() for x in np.flatnonzero(seen).tolist()]  # each different character is looked up once
    first[wide] = seen[points]
    return np.concatenate([[0], np.cumsum(first)])


def _scanned(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Hashed letter triples at each byte, and of each word its start, end, row and script."""
    data, offsets = text_bytes(texts)
    codes = np.zeros(len(data) + 2, np.uint64)
    codes[1:-1] = _LETTER[data]
    inside = codes[1:-1] > 0
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[:1], after[-1:] = False, False
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    triples = (codes[:-2] * np.uint64(24593) + codes[1:-1]) * np.uint64(24593) + codes[2:]
    triples = ((triples * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)
    scripts = _SCRIPT[np.searchsorted(_FROM, _code_points(data, starts), "right") - 1]
    return triples, starts, ends, np.searchsorted(starts, offsets), scripts


@dataclass
class LanguageModel:
    """Log shares of letter triples per language, and which scripts each language is written in."""

    languages: list[str]
    weights: np.ndarray  # languages x buckets
    written: np.ndarray  # scripts x languages, boolean
    switch: float = 12.0

    def word_scores(self, triples: np.ndarray, starts: np.ndarray, ends: np.ndarray, scripts: np.ndarray) -> np.ndarray:
        """Log likelihood of each word in each language; a script's other languages are out of reach."""
        scores = np.empty((len(starts), len(self.languages)))
        total = np.zeros(len(triples) + 1)
        for k, weights in enumerate(self.weights):
            np.cumsum(weights[triples], out=total[1:])
            scores[:, k] = total[ends] - total[starts]
        allowed = self.written[scripts]
        some = allowed.any(axis=1)
        scores[~some] = 0
        return np.where(allowed | ~some[:, None], scores, scores.min(axis=1, keepdims=True) - 4 * self.switch)

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The best language of each word when every change of language costs ``switch``."""
        best = int(scores.sum(axis=0).argmax())
        gain = np.cumsum(scores - scores[:, [best]], axis=0)
        low = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
        if 2 * (gain - low).max(initial=0) <= self.switch:  # even two adjoining stretches, which share one switch, don't gain its cost
            return np.full(len(scores), best)
        back, state = np.empty(scores.shape, np.int16), np.zeros(scores.shape[1])
        stay = np.arange(scores.shape[1])
        for i, row in enumerate(scores):
            top = state.argmax()
            moved = state[top] - self.switch > state
            back[i] = np.where(moved, top, stay)
            state = np.where(moved, state[top] - self.switch, state) + row
        labels = np.empty(len(scores), np.int64)
        at = int(state.argmax())
        for i in range(len(scores) - 1, -1, -1):
            labels[i] = at
            at = back[i, at]
        return labels

    def spans(self, texts: pa.Array) -> list[list[tuple[int, int, int, int]]]:
        """Per row, (first byte, end byte, language, letters) of its spans, from word to word; no words, no spans."""
        triples, starts, ends, rows, scripts = _scanned(texts)
        if not len(starts) or not self.languages:
            return [[] for _ in range(len(texts))]
        data, offsets = text_bytes(texts)
        letters = letters_before(data)
        scores, found = self.word_scores(triples, starts, ends, scripts), []
        for r, (first, last) in enumerate(zip(rows, rows[1:])):
            if first == last:
                found.append([])
                continue
            labels = self.path(scores[first:last])
            cuts = np.flatnonzero(np.diff(labels)) + 1
            edges = zip(starts[first + np.append(0, cuts)].tolist(), ends[first + np.append(cuts, last - first) - 1].tolist(), labels[np.append(0, cuts)].tolist())
            found.append([(a - int(offsets[r]), b - int(offsets[r]), k, int(letters[b] - letters[a])) for a, b, k in edges])
        return found

    def letters(self, spans: list[tuple[int, int, int, int]]) -> np.ndarray:
        """Letters of a row in each language."""
        sizes = np.zeros(len(self.languages))
        for _, _, language, letters in spans:
            sizes[language] += letters
        return sizes


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from every labelled row with a text.

    A language whose texts are all null is known but never heard. Spark counts, and
    only the model is collected.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang")).where("text is not null and lang is not null")
    languages = sorted(r[0] for r in labelled.where(F.col(language_column).isNotNull()).select(F.col(language_column).cast("string")).distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros((len(SCRIPTS), 0), bool))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in chunks(batches):
            names, code = np.unique(batch.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
            triples, _, _, word_rows, scripts = _scanned(batch.column("text"))
            _, offsets = text_bytes(batch.column("text"))
            found = [
                np.bincount(np.repeat(code * size, np.diff(rows)) + values, minlength=len(names) * size).reshape(-1, size)
                for values, rows, size in ((triples, offsets, BUCKETS), (scripts, word_rows, len(SCRIPTS)))
            ]
            for name, total in zip(names, np.concatenate(found, axis=1)):
                totals[name] = totals.get(name, 0) + total
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([name] * len(at)), "at": pa.array(at), "n": pa.array(total[at])})

    counts = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    order = {x: k for k, x in enumerate(languages)}
    for r in rows.mapInArrow(count, "lang string, at long, n long").groupBy("lang", "at").agg(F.sum("n").alias("n")).collect():  # at most one row per language and bucket
        counts[order[r["lang"]], r["at"]] = r["n"]
    triples, scripts = counts[:, :BUCKETS], counts[:, BUCKETS:]
    weights = np.log((triples + 0.5) / (triples + 0.5).sum(axis=1, keepdims=True))
    written = (scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1) >= 0.01).T
    written[OTHER] = True
    return LanguageModel(languages, weights.astype(np.float32), written)


def identify(documents: DataFrame, model: LanguageModel, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to the kept columns of each row.

    ``lang_pred`` is the language with most letters over the text's spans (the
    first in alphabetical order on a tie) and ``score`` its share of them. Spans
    hold byte offsets in the UTF-8 text. Null texts and texts without a letter
    are ``und`` with score 0 and no spans. Repeated rows are labelled each; an
    empty table gives no rows. ``keep`` defaults to all columns;
    columns named like an added one are replaced.
    """
    added = ("lang_pred", "score", "lang_spans")
    kept = [c for c in (documents.columns if keep is None else keep) if c not in added]
    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("kept"), F.when(has_letter, F.col(text_column)).alias("text"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            names, scores, spans = [], [], []
            for row, present in zip(model.spans(batch.column("text")), batch.column("text").is_valid().to_pylist()):
                sizes = model.letters(row)
                known = present and sizes.any()
                names.append(model.languages[int(sizes.argmax())] if known else UNDETERMINED)
                scores.append(float(sizes.max() / sizes.sum()) if known else 0.0)
                spans.append([{"start": a, "end": b, "lang": model.languages[k]} for a, b, k, _ in row])
            yield pa.record_batch({
                "kept": batch.column("kept"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64()),
                "lang_spans": pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()}))),
            })

    schema = StructType([rows.schema["kept"], *StructType.fromDDL("lang_pred string, score double, lang_spans array<struct<start: bigint, end: bigint, lang: string>>")])
    labelled = rows.mapInArrow(label, schema)
    return labelled.select("kept.*", *added)

