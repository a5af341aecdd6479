"""Text operators on small made-up rows, against plain Python versions, round trips and edge cases."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import decontamination, jaccard, language_id, language_model, packing, pii, quality, token_counts, toxicity, warc, words
from reelrank.llm.trie import MonotoneList, NgramTrie, restored
from reelrank.session import checkpoint_root

SCHEMA = "doc_id long, text string, score double, `key` string"
BASE = " ".join(f"word{k}" for k in range(40))
#: Made-up rows: near and exact copies, null and empty texts, a repeated row, a null id, and columns named like results.
ROWS = [
    (1, BASE, 0.0, "a"), (2, BASE + " more", 0.0, "b"), (3, BASE, 0.0, None), (4, None, None, None), (5, "", 0.0, "c"), (6, " \n\t ", 0.0, "d"),
    (7, "Two WORDS", 0.0, "e"), (8, "two words", 0.0, "f"), (9, "Über 東京 café don't stop", 0.0, "g"), (9, "Über 東京 café don't stop", 0.0, "g"),
    (10, " ".join(f"other{k}" for k in range(3000)), 0.0, "h"), (None, "a text without an id", 0.0, "i"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def folded(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_equal_words_have_equal_hashes():
    texts = pa.array(["One two  ONE", None, "", "é two\n", "twoé"])
    found = words.hash_words(texts)
    assert found.counts.tolist() == [3, 0, 0, 2, 1]
    assert found.hashes[0] == found.hashes[2] and found.hashes[1] == found.hashes[4] and len(set(found.hashes.tolist())) == 4
    part = words.hash_words(texts.slice(3))
    assert part.hashes.tolist() == found.hashes[3:].tolist()


def test_short_texts_need_little_memory_to_hash(monkeypatch):
    monkeypatch.setattr(words, "_powers", [np.ones(1, np.uint64), np.ones(1, np.uint64)])
    assert words.hash_words(pa.array(["one two"])).counts.tolist() == [2]
    assert all(len(x) < 100 for x in words._powers)


def test_trie_finds_exactly_its_pairs():
    rng = np.random.default_rng(1)
    contexts, successors = rng.integers(0, 2**64, 60, np.uint64)[rng.integers(0, 60, 3000)], rng.integers(0, 200, 3000).astype(np.uint64)
    counts = rng.integers(0, 3, 3000)
    truth = Counter()
    for c, s, n in zip(contexts.tolist(), successors.tolist(), counts.tolist()):
        truth[c, s] += n
    asked = np.concatenate([successors, successors + np.uint64(1)])
    got = restored(NgramTrie.build(contexts, successors, counts).mapped().find(np.tile(contexts, 2), asked))
    want = np.array([truth[c, s] for c, s in zip(np.tile(contexts, 2).tolist(), asked.tolist())])
    assert np.allclose(got, want, rtol=0.06) and ((got == 0) == (want == 0)).all()
    numbers = np.sort(rng.integers(0, 2**50, 500))
    assert (MonotoneList.of(numbers)[np.arange(500)] == numbers.astype(np.uint64)).all()


def test_language_model_counts_every_token(documents, empty):
    rows = language_model.score_texts(documents, F.col("doc_id") != 1).collect()
    taught = Counter(w for i, t, *_ in ROWS if i is not None and i != 1 for w in [*folded(t), None])
    assert len(rows) == len(ROWS)
    texts = {i: t for i, t, *_ in ROWS}
    for r in rows:
        own = [*folded(texts[r["doc_id"]]), None]
        base = sum(np.log10((taught[w] + 0.1) / (taught.total() + 0.1 * (len(taught) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(taught[w] > 0 for w in own), taught.total())
        assert r["base_score"] == pytest.approx(base) and r["score"] <= 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    few = {r["doc_id"]: r for r in language_model.score_texts(documents.where("doc_id in (5, 7)"), F.col("doc_id") == 7).collect()}  # most shards get no pair or no word
    assert (few[5]["n_known"], few[7]["n_known"], few[7]["train_tokens"]) == (1, 3, 3)


def test_language_model_equals_a_plain_trigram_model(documents):
    rows = {(r["doc_id"], r["n_tokens"]): r["score"] for r in language_model.score_texts(documents, F.col("doc_id") != 1).collect()}
    counts = [Counter(), Counter(), Counter()]  # runs of one, two and three tokens; two ends stand before each text
    for i, t, *_ in ROWS:
        own = [None, None, *folded(t), None]
        for k in range(2, len(own)) if i is not None and i != 1 else ():
            for n in range(3):
                counts[n][tuple(own[k - n : k + 1])] += 1
    for i, t, *_ in ROWS:
        own, score = [None, None, *folded(t), None], 0.0
        for k in range(2, len(own)):
            chance = (counts[0][own[k],] + 0.1) / (counts[0].total() + 0.1 * (len(counts[0]) + 1))
            for n in (1, 2):
                before = counts[0][None,] if k == 2 else counts[n - 1][tuple(own[k - n : k])]
                chance = (counts[n][tuple(own[k - n : k + 1])] + 2 * chance) / (before + 2)
            score += np.log10(chance)
        assert rows[i, len(own) - 2] == pytest.approx(score, abs=0.03 * (len(own) - 2))  # counts are kept in steps of a tenth of their logarithm


@pytest.mark.parametrize("centres, block", [(jaccard.CENTRES, jaccard.BLOCK), (0, 4)])  # the second deals every larger meeting into cells
def test_near_duplicates_match_all_pairs(spark, empty, monkeypatch, centres, block):
    monkeypatch.setattr(jaccard, "CENTRES", centres)
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rng = np.random.default_rng(2)
    rows = [*((i, t, 0.0, k) for i, t, _, k in ROWS if i is not None)]
    for k in range(60):  # copies of a few texts with some words changed, many near the limit
        own = [f"w{k % 4}x{j}" for j in range(60 + k % 7)]
        for at in rng.integers(0, len(own), rng.integers(0, 4)):
            own[at] = f"new{rng.integers(0, 9)}"
        rows.append((100 + k, " ".join(own), 0.0, ""))
    sets = {}
    for i, t, *_ in rows:
        own = folded(t)
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    root = {i: i for i in sets}
    for _ in sets:  # smallest reachable id
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = jaccard.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows)
    assert all((r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), root[r["doc_id"]]) for r in got)
    assert jaccard.near_duplicates(empty).count() == 0


def test_pages_of_one_template_are_no_candidates():
    rng = np.random.default_rng(4)
    template, size = rng.integers(0, 2**64, 800, np.uint64), 1000
    counts = np.stack([jaccard.groups_of(np.concatenate([template, rng.integers(0, 2**64, size - 800, np.uint64)])) for _ in range(200)])
    assert jaccard.similar(np.minimum(counts[0], counts[1:]).sum(axis=1), size, size).mean() > 0.9  # counts alone don't tell them apart
    every = lambda x: np.full(len(counts), x)
    pairs = lambda left, sides: jaccard.close_pairs(counts, every(size), every(left), every(size - jaccard.behind(size)), np.arange(len(counts)), sides)
    assert len(pairs(800, every(0))) == 0
    assert len(pairs(size, every(0))) > 0.9 * 199 * 100 and len(pairs(size, every(1))) == 0
    across = pairs(size, np.arange(200) % 2 + 1)
    assert len(across) > 0.9 * 100 * 100 and (across.sum(axis=1) % 2 == 1).all()


def test_packing_places_every_token_once(documents, empty):
    from tokenizers import Tokenizer

    rows = packing.pack(documents, vocabulary("byte_bpe_50k.json"), capacity=64).collect()
    plain, texts = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), {i: t for i, t, *_ in ROWS}
    lengths = {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    copies = Counter(i for i, *_ in ROWS)
    found, sequences = Counter(), {}
    for r in rows:
        found[r["doc_id"]] += r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert found == {i: n * copies[i] for i, n in lengths.items()}
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) == -(-sum(found.values()) // 64)
    assert packing.pack(empty, vocabulary("byte_bpe_50k.json")).count() == 0


def test_packing_encoder_gives_the_tokenizers_ids():
    from tokenizers import Tokenizer

    plain, fast = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), packing.byte_level_encoder(vocabulary("byte_bpe_50k.json"))
    for text in [*(t or "" for _, t, *_ in ROWS), "it's  3 <|endoftext|>\n\n x", "\x00\x1c a b"]:
        assert fast(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_decontamination_matches_plain_search(spark, documents, empty):
    items = [("x", " ".join(f"Word{k}" for k in range(3, 20))), ("y", "two words"), ("z", None), ("w", "!!"), (None, "two"), ("v", "never there")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = {r["doc_id"]: r for r in decontamination.contamination(documents, benchmark).collect()}
    assert (rows[1]["n_hit"], rows[1]["item_ids"], rows[1]["contaminated"]) == (17, ["x"], True)
    assert (rows[8]["n_hit"], rows[7]["item_ids"]) == (2, ["y"])
    assert rows[10]["n_hit"] == 0 and not rows[4]["contaminated"] and rows[4]["n_words"] == 0
    assert decontamination.contamination(documents, benchmark.where("false")).where("n_hit > 0").count() == 0
    assert decontamination.contamination(empty, benchmark).count() == 0


def test_contamination_equals_every_window_tried(spark):
    """Random texts of few words, so that windows of 13 words occur, repeat and share their rarest parts."""
    rng = np.random.default_rng(12)
    draw = lambda n: " ".join(rng.choice(["aa", "bb", "Cc", "7", "é"], n, p=[0.6, 0.2, 0.1, 0.05, 0.05]))
    items = [(f"i{k}", draw(rng.integers(1, 18))) for k in range(25)]
    texts = [" - ".join([draw(rng.integers(0, 40)), items[k % 25][1] if k % 3 else "", draw(rng.integers(0, 40))]) for k in range(60)]
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    found = decontamination.contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    for row in found.collect():
        own, hit, names = cut(texts[row["doc_id"]]), set(), set()
        for name, text in items:
            item = cut(text)
            width = min(13, len(item))
            windows = {tuple(item[k : k + width]) for k in range(len(item) - width + 1)}
            places = [k for k in range(len(own) - width + 1) if tuple(own[k : k + width]) in windows]
            hit |= {k + j for k in places for j in range(width)}
            names |= {name} if places else set()
        assert (row["n_words"], row["n_hit"], sorted(row["item_ids"]), row["contaminated"]) == (len(own), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(own))


def test_token_counts_reuse_the_cache(documents, empty):
    import sentencepiece

    path, cache = vocabulary("piece_bpe_32k.model"), tempfile.mkdtemp() + "/cache"
    plain, texts = sentencepiece.SentencePieceProcessor(model_file=path), {i: t or "" for i, t, *_ in ROWS}
    for _ in range(2):
        rows = token_counts.count_tokens(documents, path, cache).collect()
        assert len(rows) == len(ROWS)
        assert all((r["n_bytes"], r["n_tokens"]) == (len(texts[r["doc_id"]].encode()), len(plain.encode(texts[r["doc_id"]]))) for r in rows)
        assert documents.sparkSession.read.parquet(cache).count() == len(set(texts.values()))
    stored = documents.sparkSession.read.parquet(cache)
    stored.limit(4).write.mode("append").parquet(cache)  # as if another job had added the same texts at the same time
    assert token_counts.count_tokens(documents, path, cache).count() == len(ROWS)
    assert token_counts.count_tokens(empty, path, cache).count() == 0


def test_warc_round_trip(spark):
    """Ids, also null and repeated ones, come back as they were, from few large bundles of valid records."""
    page = "<p>é</p>" * 200
    rows = [(1, "http://a", page), (3, "http://b", page), (2, None, "small"), (4, "http://c", "small"), (5, "x", None), (None, "y", page), (3, "http://b", page)]
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), tempfile.mkdtemp()
    index = warc.write_archives(pages, folder)
    found = warc.read_archives(index, folder).collect()
    assert sorted((str(r["id"]), r["record_type"], r["refers_to"]) for r in found) == sorted([
        ("1", "revisit", "3"), ("2", "response", None), ("3", "response", None), ("3", "response", None), ("4", "response", None), ("5", "response", None), ("None", "response", None)])
    got = {r["id"]: r for r in found}
    assert None in got
    assert all(got[i and str(i)]["payload_digest"] == hashlib.sha1((t or "").encode()).hexdigest() and got[i and str(i)]["payload_bytes"] == len((t or "").encode()) for i, _, t in rows)
    bundles = [x for x in os.listdir(folder) if x.endswith(".zst")]
    assert len(bundles) == 1
    with open(f"{folder}/{bundles[0]}", "rb") as file:
        records = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read().decode().split("WARC/1.1\r\n")[1:]
    assert len(records) == len(rows)
    for record in records:
        fields = dict(x.split(": ", 1) for x in record.partition("\r\n\r\n")[0].split("\r\n"))
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(fields) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
    assert warc.write_archives(pages.where("false"), folder).count() == 0


#: Invented words of two made-up languages and one script of its own.
TONGUES = {"aa": "tara lomi senta", "bb": "xukk wyzz qirrk", "cc": "слово дело небо"}


def test_languages_of_mixed_text(spark):
    taught = spark.createDataFrame([(f"{t} " * n, k) for k, t in TONGUES.items() for n in range(3, 30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language_id.fit(taught)
    mixed = f"{TONGUES['aa']} " * 9 + f"{TONGUES['bb']} " * 4
    rows = spark.createDataFrame([(1, mixed, "?"), (2, None, "?"), (3, "12 !", "?"), (4, TONGUES["cc"], "?")], "doc_id long, text string, lang_pred string")
    got = {r["doc_id"]: r for r in language_id.identify(rows, model).collect()}
    assert [got[k]["lang_pred"] for k in (1, 2, 3, 4)] == ["aa", "und", "und", "cc"]
    assert [s["lang"] for s in got[1]["lang_spans"]] == ["aa", "bb"] and 0.6 < got[1]["score"] < 0.8
    assert language_id.fit(taught.where("false")).languages == []
    assert {r["lang_pred"] for r in language_id.identify(rows, language_id.fit(taught.where("false"))).collect()} == {"und"}


def test_letters_decide_not_bytes(spark):
    """Most letters are of the Latin tongue, most bytes of the Cyrillic one, and symbols count for neither."""
    taught = spark.createDataFrame([(f"{t} " * n, k) for k, t in TONGUES.items() for n in range(3, 30)], "text string, lang string")
    text = "tara lomi senta " * 6 + "слово дело небо " * 4 + "—…" * 90
    rows = spark.createDataFrame([(1, text), (1, text), (2, "— … —")], "doc_id long, text string")
    got = language_id.identify(rows, language_id.fit(taught)).collect()
    assert [(r["lang_pred"], round(r["score"], 3)) for r in got if r["doc_id"] == 1] == [("aa", round(78 / 130, 3))] * 2
    assert [r["lang_pred"] for r in got if r["doc_id"] == 2] == ["und"]
    assert language_id.identify(rows.where("false"), language_id.fit(taught)).count() == 0


def test_every_labelled_text_counts_for_its_language(spark):
    """The share of a bucket never seen tells how many letter triples were counted, one a byte."""
    table = spark.range(20_000).select(F.format_string("word%06d", "id").alias("text"), F.lit("aa").alias("lang"))
    model = language_id.fit(table)
    counted = 0.5 / np.exp(model.weights.min().astype(float)) - 0.5 * language_id.BUCKETS
    assert counted == pytest.approx(200_000, rel=1e-3)


def test_language_path_is_the_best_of_all():
    model = language_id.LanguageModel(["aa", "bb", "cc"], np.zeros((3, 1)), np.ones((1, 3), bool))
    halves = np.array([[0, 4, -9], [0, 4, -9], [0, -9, 4], [0, -9, 4]], float)  # each half gains less than a switch, both together more
    rng = np.random.default_rng(5)
    for scores in [halves, *rng.normal(0, 6, (40, 5, 3))]:
        worth = lambda labels: scores[np.arange(len(scores)), labels].sum() - model.switch * np.count_nonzero(np.diff(labels))
        assert worth(model.path(scores)) == pytest.approx(max(worth(np.array(x)) for x in product(range(3), repeat=len(scores))))
    assert model.path(halves).tolist() == [1, 1, 2, 2]


@pytest.mark.parametrize("label", [None, "aa"])
def test_texts_with_letters_stay_with_or_without_labels(spark, label):
    rows = [(1, TONGUES["aa"], label), (2, None, None), (3, "12 !", None), (4, TONGUES["cc"], None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_toxic_words_are_learned(spark, empty):
    rng = np.random.default_rng(3)
    common = [f"plain{k}" for k in range(300)]
    rows = []
    for k in range(600):  # made-up insult "grukk" in every third text
        own = list(rng.choice(common, 30))
        rows.append((k, " ".join([*own, "grukk"] if k % 3 == 0 else own), int(k % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id < 400"), language_id.fit(table.withColumn("lang", F.lit("aa"))))
    got = {r["doc_id"]: r for r in toxicity.score(table, model).collect()}
    assert np.mean([got[k]["predicted"] == y for k, _, y in rows if k >= 400]) > 0.95
    assert toxicity.score(empty, model).count() == 0
    odd = toxicity.score(spark.createDataFrame([(1, None), (2, ""), (3, "plain1"), (3, "plain1")], "doc_id long, text string"), model).collect()
    assert len(odd) == 4 and not any(r["predicted"] for r in odd)
    unlabelled = toxicity.fit(table, table.where("toxic = 0"), language_id.fit(table.withColumn("lang", F.lit("aa"))))
    assert toxicity.score(table, unlabelled).where("predicted = 1").count() == 0


def test_quality_counts_equal_plain_rules(spark, documents, empty):
    """Random lines of few words, so that lines and runs repeat, against the rules written out."""
    rng = np.random.default_rng(6)
    texts = ["\n".join(" ".join(rng.choice(["a", "b#", "|", "é", "$x", "", "\t"], rng.integers(0, 9))) for _ in range(rng.integers(1, 9))) for _ in range(300)]
    table = documents.unionByName(spark.createDataFrame([(100 + k, t, 0.0, "") for k, t in enumerate(texts)], SCHEMA))
    got = {r["doc_id"]: r for r in quality.judge(table, quality.fit(table, table.where("doc_id = 1"))).collect()}
    for i, text in [*((i, t or "") for i, t, *_ in ROWS), *enumerate(texts, 100)]:
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))
        repeated = {k + j for k in range(len(own) - 4) if runs[tuple(own[k : k + 5])] > 1 for j in range(5)}
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (len(own), len("".join(own)), sum(x in "#*$%&|<>" for x in text), len(lines) - len(set(lines)), len(repeated)), text
        assert row["base_failed"] == (len(own) < 10 or 100 * len(repeated) > 20 * len(own)) and not (row["base_failed"] and row["kept"])
    assert quality.judge(empty, quality.fit(empty, empty)).count() == 0


@pytest.mark.parametrize("trusted", [60, 600])
def test_quality_verdict_is_alike_for_little_and_much_trusted_text(spark, trusted):
    """Made-up prose of common words, and junk that no trusted text holds."""
    rng = np.random.default_rng(9)
    prose, junk = [f"word{k}" for k in range(80)], [f"zz{k}###" for k in range(80)]
    rows = [(k, " ".join(rng.choice(junk if k % 10 == 0 else prose, 80))) for k in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.fit(table, table.where(f"doc_id % 10 > 0 and doc_id < {trusted}"))
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(table, model).collect()}
    assert not any(kept[k] for k in range(0, 1500, 10)) and np.mean([v for k, v in kept.items() if k % 10]) > 0.9


def test_every_trusted_text_teaches_quality(spark):
    """Made-up words, each in one trusted text only; no other text holds them."""
    rows = [(k, f"own{k} " * 12) for k in range(40)] + [(k, "common words of any text " * 3) for k in range(40, 100)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.fit(table, table.where("doc_id < 40"))
    buckets = table.where("doc_id < 40").select(F.pmod(F.hash(F.concat(F.lit("own"), "doc_id")), F.lit(quality.BUCKETS))).collect()
    assert all(model.ratios[b] > 0 for (b,) in buckets)


def test_learning_quality_saves_no_copy_of_the_trusted_texts(spark, documents):
    folder = os.path.join(checkpoint_root(spark), "reelrank")
    saved = lambda: set(os.listdir(folder)) if os.path.isdir(folder) else set()
    before = saved()
    assert any(quality.fit(documents, documents.where("doc_id < 4")).ratios)
    assert saved() == before


def test_every_labelled_text_counts_for_toxicity(spark):
    """Made-up insults, each in two toxic texts only, among more clean texts than one file of rows holds."""
    rows = [(k, f"insult{k % 60} some plain words", 1) for k in range(120)] + [(k, f"plain words number{k}", 0) for k in range(120, 600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table, language_id.fit(table.withColumn("lang", F.lit("aa"))), rows_per_file=100)
    got = {r["doc_id"]: r["score"] for r in toxicity.score(table, model).collect()}
    assert np.mean([got[k] for k in range(120)]) > np.mean([got[k] for k in range(120, 600)]) + 0.3
    assert np.mean([got[k] >= toxicity.THRESHOLD for k in range(120)]) > 0.8


def test_personal_data(spark, empty):
    # Invented addresses, numbers and keys.
    text = "mail jo.x@example.org, ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, call +1 (555) 010-9999 now"
    secret = "password=ab12cd34ef56ab78cd"
    rows = [(1, text), (2, None), (3, secret), (4, "a" * 200_000 + "1" * 200_000), *((k, f"token = \"{hashlib.sha1(str(k).encode()).hexdigest()}\" version 2024.10") for k in range(5, 60))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = pii.fit(table)
    got = {r["doc_id"]: r for r in pii.detect(table, model).collect()}
    assert [x.split(":")[0] for x in got[1]["sure_spans"].split(",")] == ["email", "ip", "card", "phone"]
    assert got[2]["spans"] == "" and got[3]["spans"] == f"secret:9:{len(secret)}" and got[7]["spans"].count("secret") == 1
    clean = {r["doc_id"]: r["text"] for r in pii.redact(table, model).collect()}
    assert clean[3] == "password=<secret>" and clean[2] is None and "<card>" in clean[1]
    assert pii.detect(empty, pii.fit(empty)).count() == 0


def test_base_formats_equal_plain_patterns():
    """Random mixtures of pieces of addresses and numbers, against the plain leftmost patterns."""
    rng, pieces = np.random.default_rng(7), ["a.b", "@", "x-1.org", ".com", " ", "+49", " 030 ", "(1)", "10.0.0.1", ".300", "4111 1111 1111 1111", "4111-1111-1111-1112", "12", "-", "é", "+", "0123456789", "%"]
    digits = lambda x: re.sub("[^0-9]", "", x)
    plain = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(digits(x)[::-1])) % 10 == 0),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15),
    )
    for _ in range(3000):
        text = "".join(rng.choice(pieces, rng.integers(1, 12)))
        want = [(m.start(), k, kind, m.end()) for k, (kind, pattern, holds) in enumerate(plain) for m in re.finditer(pattern, text) if holds(m[0])]
        assert pii.sure_spans(text) == [(kind, a, b) for a, _, kind, b in sorted(want)], text


@pytest.mark.parametrize("text", ["1" * 1_000_000 + "@", "a/" * 500_000, "a." * 500_000 + "@", "12-123" + "1" * 1_000_000 + "x", "+1 ( " * 250_000])
def test_personal_data_in_very_long_tokens_takes_seconds(text):
    start = time.monotonic()
    for _, _, value, before in pii.doubtful_spans(text, pii.sure_spans(text)):
        pii.votes(value, before)
    assert time.monotonic() - start < 20


#: Made-up documents whose extra columns are named like the stages' own.
CLASHING = "doc_id long, text string, lang string, score double, copy int, key string, row_key long, component_id long, row string"


def clashing(spark, texts: list[tuple]):
    return spark.createDataFrame([(i, t, lang, 7.5, 3, "k", 11, 12, "r") for i, t, lang in texts], CLASHING)


def test_pipeline_stages_keep_every_column(spark, tmp_path):
    prose = " ".join(f"lomi{k} tara senta" for k in range(30))
    passage = " ".join(f"bench{k}" for k in range(40))
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = clashing(spark, [(1, prose, "aa"), (2, prose + " more", None), (3, passage, "aa"), (4, None, None), (5, "", "aa"), (6, "mail jo@example.org now", None), (6, "mail jo@example.org now", None), (None, "xukk wyzz " * 9, "bb")])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        rows = docs.collect()
        assert docs.columns == [x.split()[0] for x in CLASHING.split(", ")], name
        assert {tuple(r)[3:] for r in rows} == {(7.5, 3, "k", 11, 12, "r")}, name
        docs = spark.createDataFrame(rows, CLASHING)
        ids = sorted((r["doc_id"] or 0 for r in rows))
        if name == "language identification":
            assert ids == [0, 1, 2, 3, 6, 6] and {r["doc_id"]: r["lang"] for r in rows}[2] == "aa" and all(r["lang"] for r in rows)
        elif name == "near duplicates":
            assert len(ids) == 4 and {0, 3, 6} < set(ids)
        else:
            assert len(ids) == 3 and 3 not in ids
    assert {r["doc_id"]: r["text"] for r in rows}[6] == "mail <email> now"
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in rows}
    nothing = docs.where("false")
    for name, stage in corpus_pipeline.STAGES:
        nothing = stage(spark, nothing, str(tmp_path))
        assert nothing.count() == 0, name
