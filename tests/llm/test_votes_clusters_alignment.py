"""Quality votes on held-out texts; clustering and token alignment against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm import alignment, neighbour_votes, sampling, sharded_clusters


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts(seed: int) -> list[tuple]:
    """Made-up prose labelled 1 and made-up junk labelled 0: markup remains, shouting and one word repeated."""
    rng, rows = np.random.default_rng(seed), []
    syllables = ["ta", "ren", "so", "mil", "ka", "der", "un", "ves"]
    for k in range(240):
        words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(rng.integers(20, 90))]
        junk = [lambda w: [x + "###" for x in w], lambda w: [x.upper() + "!!" for x in w], lambda w: [w[0]] * len(w)][k % 3]
        rows.append((k, " ".join(words if k % 4 else junk(words)), int(k % 4 > 0)))
    return rows


def test_neighbours_tell_unseen_junk_from_prose(spark):
    rows = made_up_texts(1)
    documents = spark.createDataFrame([(i, t, 0.5, "x") for i, t, _ in rows] + [(900, None, None, None), (901, "", 0.1, "y"), (0, rows[0][1], 0.5, "x")], "doc_id long, text string, score double, label string")
    labels = spark.createDataFrame([(i, q, None) for i, _, q in rows if i % 5] + [(1, None, "odd"), (None, 1, "odd"), (777, 1, "no text")], "doc_id long, quality int, text string")
    model = neighbour_votes.fit(documents, labels)
    found = neighbour_votes.score(documents, model).collect()
    assert len(found) == len(rows) + 3
    held = {r["doc_id"]: r["predicted"] for r in found if r["doc_id"] % 5 == 0 and r["doc_id"] < 240}
    assert np.mean([held[i] == q for i, _, q in rows if i % 5 == 0]) > 0.95
    assert all(r["score"] == pytest.approx(model.base) for r in found if r["doc_id"] in (900, 901))
    assert neighbour_votes.score(documents.where("false"), model).count() == 0
    unlabelled = neighbour_votes.fit(documents, labels.where("false"))
    assert {r["score"] for r in neighbour_votes.score(documents, unlabelled).collect()} == {0.5}


def test_votes_equal_plain_cosines():
    rng = np.random.default_rng(2)
    labelled, asked = (neighbour_votes.unit(rng.normal(size=(n, neighbour_votes.SIZE))).astype(np.float32) for n in (700, 40))
    label = rng.integers(0, 2, 700)
    model = neighbour_votes.NeighbourModel(np.ones(1), np.ones((1, 1)), labelled, np.stack([np.ones(700), label], axis=1), 0.5)
    for vector, got in zip(asked, model.scores(asked)):
        near = sorted(((float(vector @ x), y) for x, y in zip(labelled, label)), reverse=True)[: neighbour_votes.NEIGHBOURS]
        assert got == pytest.approx(sum(s for s, y in near if y) / sum(s for s, _ in near), abs=1e-3)


def test_terms_are_counted_by_row():
    found = neighbour_votes.term_counts(pa.array(["one two one", None, "", "Two!"]))
    assert np.diff(found.rows)[1:3].tolist() == [0, 0] and found.counts[: found.rows[1]].sum() == 4 * 3 and found.counts[found.rows[3] :].sum() == 4
    assert len(neighbour_votes.term_counts(pa.array([], pa.string())).terms) == 0


def test_sample_is_bounded_by_ids_not_by_copies(spark):
    """A third of the labelled rows share one text; the sample still holds no more ids than asked for."""
    documents = spark.range(900).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "the same text").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    labels = documents.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    sample, sizes = sampling.labelled_texts(documents.unionAll(documents), labels.unionAll(labels), "toxic", 50)
    rows = sample.collect()
    assert sizes == {0: 900, 1: 900} and Counter(r["label"] for r in rows) == {0: 50, 1: 50} and len({r["id"] for r in rows}) == 100


def plain_clusters(rows: list[tuple], k: int, rounds: int, size: int) -> list[tuple]:
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)[:k]]
    for step in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for _, v in kept]
        for n in range(len(centres)) if step < rounds else ():
            own = [v for (_, v), (_, m) in zip(kept, found) if m == n]
            centres[n] = [sum(x) // len(own) for x in zip(*own)] if own else centres[n]
    inertia = Counter()
    for d, n in found:
        inertia[n] += d
    return [(i, n, d, inertia[n], inertia.total(), hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest()) for (i, _), (d, n) in zip(kept, found)]


@pytest.mark.parametrize("width", [2, 5, 8])  # even blocks, an odd last block, one block
def test_clusters_equal_a_plain_version(spark, width):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(0, 0.4, 7).round(2).tolist()) for k in range(150)]
    rows += [(200 + k, rows[5][1]) for k in range(40)]  # one common vector, ties included
    rows += [(5, rows[5][1]), (None, rows[6][1]), (300, None), (301, []), (302, [0.1] * 6), (303, [None, *[0.1] * 6]), (304, [math.nan, *[0.1] * 6]), (305, [-math.inf, *[0.1] * 6]), (306, [-0.0] * 7)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    got = sharded_clusters.cluster(vectors, k=6, rounds=3, dimensions=7, width=width).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_clusters(rows, 6, 3, 7), key=repr)


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [(r["vec_id"], r["cluster"], r["inertia"]) for r in sharded_clusters.cluster(vectors, dimensions=2).orderBy("vec_id").collect()] == [(1, 0, 0), (2, 0, 0)]
    assert sharded_clusters.cluster(vectors.where("false"), dimensions=2).count() == 0


def plain_alignment(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Every token's bytes spelt out by the tokenizers' own functions, and ends compared one by one."""
    first, second = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    links, groups, sizes, shared = {}, {}, {}, {}
    for i, text in texts.items():
        links[i], groups[i], sizes[i], shared[i] = [], [], (0, 0), 0
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        b_bytes = [bytes([int(second.id_to_piece(x)[3:5], 16)]) if second.is_byte(x) else second.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or b"".join(b_bytes) != (" " + text).encode():
            continue
        a_ends = np.cumsum([len(first.id_to_token(x)) for x in a.ids]).tolist()  # the vocabulary spells one byte as one character
        b_ends = np.cumsum([len(x) for x in b_bytes]).tolist()
        from_a, from_b, sizes[i] = 0, 0, (len(a.ids), len(b))
        shared[i] = sum(x < q and p < y for x, y in zip([0, *a_ends], a_ends) for p, q in zip([0, *b_ends], b_ends))
        for end in sorted(set(a_ends) & set(b_ends)):
            to_a, to_b = a_ends.index(end) + 1, b_ends.index(end) + 1
            links[i].append((a.ids[to_a - 1], b[to_b - 1]))
            groups[i].append(",".join(map(str, a.ids[from_a:to_a])) + "|" + ",".join(map(str, b[from_b:to_b])))
            from_a, from_b = to_a, to_b
    counts = Counter(x for own in links.values() for x in own)
    most = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    return {
        i: (*sizes[i], len(own), len(own), shared[i], sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own), hashlib.sha256(";".join(groups[i]).encode()).hexdigest() if own else "")
        for i, own in links.items()
    }


def test_alignment_equals_a_plain_version(spark):
    """Made-up texts: several scripts, special tokens as text, control characters, and the mark that pieces use for a space."""
    texts = dict(enumerate([
        "The quick brown fox, it's quick.", "the  quick\n\n\tfox 12345", None, "", " ", "Über 東京 café 🙂🙂", "<|endoftext|> <s> </s> <unk> <0x41>", "mark ▁ inside", "a\x00b﻿", "é ﬁ ①",
        " ".join(f"word{k}" for k in range(300)), "The quick brown fox, it's quick.", "x" * 500,
    ]))
    documents = spark.createDataFrame([(i, t, -1, "z") for i, t in texts.items()], "doc_id long, text string, n_a int, links string").repartition(3)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_overlaps", "n_best", "count_sum", "groups_sha256"]
    align = lambda table: alignment.align_tokens(table, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).select("doc_id", *columns)
    assert {r[0]: tuple(r[1:]) for r in align(documents).collect()} == plain_alignment(texts)
    assert align(documents.where("false")).count() == 0
    assert [tuple(r[1:4]) for r in align(documents.where("text is null")).collect()] == [(0, 0, 0)]
