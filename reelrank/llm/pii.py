"""Personal data in texts: sure formats by rule, doubtful spans by weak supervision.

Regex, gazetteer and context labelers vote on every doubtful span. Expectation
maximisation estimates how reliable each labeler is from how they agree, and the
resulting probabilities train a span classifier that makes the final choice.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelrank.llm.storage import saved
from reelrank.llm.words import chunks

KINDS = ("email", "ip", "card", "phone")
LOCAL = "".join(map(chr, range(48, 58))) + "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number holds."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping addresses; the local part reaches back from each @, in linear time."""
    last = at = 0
    while (at := text.find("@", at)) >= 0:
        before = text[max(last, at - 64) : at]
        start = at - len(before) + len(before.rstrip(LOCAL))
        if start == at - 64:  # a longer local part
            start = last + len(text[last:at].rstrip(LOCAL))
        if start < at and (match := DOMAIN.match(text, at)):
            yield start, match.end()
            last = match.end()
        at = max(at + 1, last)


def sure_spans(text: str) -> list[Span]:
    """Spans that a format alone settles, by start, then in the order of ``KINDS``; code points, end exclusive."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x[-3:]) <= 255 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(x.isdigit() for x in m[0]) <= 15]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


#: A doubtful span: a token of 6 characters or more with a digit, or an address spelt out. A token is tried once, from
#: its first character, and never given back in part, so the search takes linear time.
DOUBTFUL = re.compile(
    r"(?<![\w@.+/-])(?=[\w+/.-]*[0-9])[\w+/-][\w+/.-]{5,}+(?:={1,2}(?![\w=]))?(?!@)"
    r"|(?<!\w)[\w.+-]{1,64} ?[\[(] ?(?:at|AT) ?[\])] ?[\w-]+(?: ?[\[(] ?(?:dot|DOT) ?[\])] ?[\w-]+|\.[\w-]+)+"
)
SECRET = re.compile(r"(?=.*[0-9])(?:[A-Z0-9]{16,}|[0-9a-f]{16,}|(?=.*[a-z])(?=.*[A-Z])[\w+/=-]{20,})")
IDENTITY = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}|[0-9]{3}-[0-9]{2}-[0-9]{4}")
SPELT = re.compile(r"[\[(] ?(?:at|AT) ?[\])]")
LOCAL_PHONE = re.compile(r"(?:00|0)?[0-9]{2,5}[-./][0-9]{3,}+(?:[-./][0-9]{2,}+)*+")
DATE = re.compile(r"[0-9]{1,4}[-./][0-9]{1,2}[-./][0-9]{1,4}|[0-9]+(?:[.,][0-9]+)*|v?[0-9]+(?:\.[0-9]+)+")
#: How issuers begin their keys and tokens, and the domains under which people have mail.
KEY_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "AIza", "eyJ")
MAIL_NAMES = ("gmail", "yahoo", "hotmail", "outlook", "mail", "example", "gmx", "proton")
#: Words before a value that say it is private, and words that say it is a public number.
PRIVATE_WORDS = re.compile(r"(?:pass(?:word|wd|phrase)?|pwd|secret|token|api[_ -]?key|key|credential|ssn|iban|passport|account|phone|tel|mobile|call|mail|contact)\W{0,6}$", re.I)
PUBLIC_WORDS = re.compile(r"(?:version|isbn|issn|doi|page|pages|section|figure|table|chapter|rfc|commit|sha|license)\W{0,4}$", re.I)

LABELERS = ("secret_format", "identity_format", "plain_number", "gazetteer", "private_context", "public_context", "mixed_characters")


def votes(value: str, before: str) -> str:
    """One character per labeler: 1 private, 0 not private, - no opinion."""
    low = value.lower()
    mixed = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    return "".join((
        "1" if SECRET.fullmatch(value) else "-",
        "1" if IDENTITY.fullmatch(value) or SPELT.search(value) or LOCAL_PHONE.fullmatch(value) and len(re.sub("[^0-9]", "", value)) >= 9 else "-",
        "0" if DATE.fullmatch(value) else "-",
        "1" if value.startswith(KEY_STARTS) or SPELT.search(value) and any(x in low for x in MAIL_NAMES) else "-",
        "1" if PRIVATE_WORDS.search(before) else "-",
        "0" if PUBLIC_WORDS.search(before) else "-",
        "1" if mixed >= 5 and len(value) >= 12 else "0" if mixed <= 1 and not SPELT.search(value) else "-",
    ))


def doubtful_spans(text: str, sure: list[Span]) -> list[tuple[int, int, str, str]]:
    """Start, end, value and the 24 characters before each doubtful span that no sure span touches."""
    found, at = [], 0
    for m in DOUBTFUL.finditer(text):
        while at < len(sure) and max(x[2] for x in sure[at : at + 1]) <= m.start():
            at += 1
        value = m[0].rstrip(".")
        if len(value) >= 6 and (at == len(sure) or sure[at][1] >= m.end()):
            found.append((m.start(), m.start() + len(value), value, text[max(0, m.start() - 24) : m.start()]))
    return found


def kind_of(value: str) -> str:
    """What an accepted doubtful span is called."""
    if SPELT.search(value):
        return "email"
    if IDENTITY.fullmatch(value):
        return "identity"
    return "phone" if LOCAL_PHONE.fullmatch(value) else "secret"


def features(value: str, before: str) -> np.ndarray:
    """Shape and context of a span for the classifier, none of them a labeler's own vote."""
    n = len(value)
    digits, upper, lower = (sum(map(f, value)) for f in (str.isdigit, str.isupper, str.islower))
    counts = np.array(list(Counter(value).values())) / n
    mixed = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    row = np.zeros(8 + 64)
    row[:8] = 1, min(n, 40) / 20, digits / n, upper / n, lower / n, -(counts * np.log2(counts)).sum() / 4, mixed / n * 2, (n - digits - upper - lower) / n
    for word in re.findall(r"\w+|[=:\"]", before.lower())[-3:]:
        row[8 + int.from_bytes(hashlib.blake2b(word.encode(), digest_size=2).digest()) % 64] = 1
    return row


def agreement(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that spans with each vote pattern are private, by expectation maximisation.

    Votes are independent given the truth; a labeler errs at one rate for private
    and one for other spans. Pattern counts are all the likelihood depends on, so
    the work is the same for any number of spans.
    """
    names = sorted(patterns)
    n = np.array([patterns[x] for x in names], float)
    seen = np.array([[{"1": 1.0, "0": 0.0, "-": np.nan}[c] for c in x] for x in names])
    for_it, cast = np.nansum(seen == 1, axis=1), (~np.isnan(seen)).sum(axis=1)
    chance = (for_it + 0.5) / (cast + 1.5)  # the vote's majority; below a half without votes
    for _ in range(rounds):
        rates = []
        for truth in (chance, 1 - chance):
            prior = np.array([[0.1, 1.0, 3.0]]) if truth is not chance else np.array([[3.0, 1.0, 0.1]])
            weight = n * truth
            table = np.stack([(weight[:, None] * (seen == 1)).sum(0), (weight[:, None] * np.isnan(seen)).sum(0), (weight[:, None] * (seen == 0)).sum(0)], axis=1) + prior
            rates.append(np.log(table / table.sum(axis=1, keepdims=True)))
        share = np.clip((n * chance).sum() / n.sum(), 1e-6, 1 - 1e-6)
        side = np.where(np.isnan(seen), 1, np.where(seen == 1, 0, 2)).astype(int)
        pick = lambda table: table[np.arange(seen.shape[1]), side].sum(axis=1)
        chance = 1 / (1 + np.exp(np.clip(pick(rates[1]) - pick(rates[0]) + math.log((1 - share) / share), -30, 30)))
    return dict(zip(names, chance.tolist()))


@dataclass
class SpanModel:
    """Weights of the span classifier; without any, no doubtful span is taken."""

    weights: np.ndarray | None = None
    reliability: dict[str, float] = field(default_factory=dict)

    def accepts(self, value: str, before: str) -> bool:
        return self.weights is not None and float(features(value, before) @ self.weights) >= 0


def find_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The sure spans, and all spans in order of start."""
    sure = sure_spans(text)
    extra = [(kind_of(value), a, b) for a, b, value, before in doubtful_spans(text, sure) if model.accepts(value, before)]
    order = {k: i for i, k in enumerate(KINDS)}
    return sure, sorted(sure + extra, key=lambda x: (x[1], order.get(x[0], len(KINDS)), x[2])) if extra else sure


def fit(documents: DataFrame, sample_rows: int = 20_000, text_column: str = "text") -> SpanModel:
    """Learn from the doubtful spans of all texts.

    Every span's vote pattern is counted. The classifier trains on at most
    ``sample_rows`` distinct spans, chosen by a hash, each weighted by how often it
    occurs and with the probability of its pattern. An empty table teaches nothing.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = [(votes(v, before), v, before) for t in batch.column("text").to_pylist() for _, _, v, before in doubtful_spans(t, sure_spans(t))]
            if rows:
                yield pa.record_batch([pa.array(x, pa.string()) for x in zip(*rows)], names=["pattern", "value", "before"])

    texts = documents.select(F.col(text_column).alias("text")).where(F.col("text").isNotNull())
    spans = saved(texts.mapInArrow(vote, "pattern string, value string, before string"), "doubtful-spans")
    patterns = {r["pattern"]: r["count"] for r in spans.groupBy("pattern").count().collect()}  # at most 3 to the power of the labelers
    if not patterns:
        return SpanModel()
    reliability = agreement(patterns)
    distinct = spans.groupBy("pattern", "value", "before").count()
    taken = distinct.orderBy(F.xxhash64("value", "before"), "value", "before").limit(sample_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(v, before).tolist() for v, before in zip(batch.column("value").to_pylist(), batch.column("before").to_pylist())]
            yield pa.record_batch([batch.column("pattern"), batch.column("count"), pa.array(rows, pa.list_(pa.float64()))], names=["pattern", "count", "features"])

    rows = taken.mapInArrow(describe, "pattern string, count long, features array<double>").collect()
    x, y = np.array([r["features"] for r in rows]), np.array([reliability[r["pattern"]] for r in rows])
    n = np.array([r["count"] for r in rows], float)
    n *= len(n) / n.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(12):  # Newton steps of a ridge-regularised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (p - y)) + 0.1 * weights
        weights -= np.linalg.solve((x * (n * p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return SpanModel(weights, reliability)


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def detect(documents: DataFrame, model: SpanModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the sure and all spans as ``kind:start:end`` text, and counts of the sure ones.

    Null and empty texts have none; repeated rows are searched each; an empty table gives no rows.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    names = [id_column, *(f"n_{x}" for x in KINDS), "sure_spans", "spans"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = [find_spans(t, model) for t in batch.column("text").to_pylist()]
            counts = [Counter(x[0] for x in sure) for sure, _ in found]
            yield pa.record_batch([
                batch.column("id"), *(pa.array([c[k] for c in counts], pa.int64()) for k in KINDS),
                pa.array([written(x) for x, _ in found], pa.string()), pa.array([written(x) for _, x in found], pa.string()),
            ], names=names)

    numbers = ", ".join(f"n_{x} long" for x in KINDS)
    return texts.mapInArrow(find, f"`{id_column}` {texts.schema['id'].dataType.simpleString()}, {numbers}, sure_spans string, spans string")


def redact(documents: DataFrame, model: SpanModel, text_column: str = "text") -> DataFrame:
    """The same rows and columns with each span replaced by its kind in angle brackets; null texts stay null."""
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("kept"), F.col(text_column).alias("text"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = []
            for text in batch.column("text").to_pylist():
                parts, last = [], 0
                for kind, start, end in find_spans(text, model)[1] if text else []:
                    if end > last:
                        parts += [text[last : max(start, last)], f"<{kind}>"] if start >= last else []
                        last = end
                texts.append(text if not parts else "".join(parts) + text[last:])
            yield pa.record_batch({"kept": batch.column("kept"), "clean": pa.array(texts, pa.string())})

    found = rows.mapInArrow(clean, StructType([rows.schema["kept"], StructField("clean", StringType())]))
    return found.select(*(F.col("clean").alias(c) if c == text_column else F.col("kept")[c].alias(c) for c in documents.columns))
