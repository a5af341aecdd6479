"""Readers, atomic writes and the streaming jobs on small files the tests write themselves."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import types as T

from reelrank import schemas
from reelrank.plans import ingest
from reelrank.sources import files
from reelrank.streaming import ratings as streams


def _folder() -> str:
    return tempfile.mkdtemp(prefix="reelrank-test-")


def test_double_colon_catalogue_keeps_text_exactly(spark):
    folder = _folder()
    # made-up catalogue lines: leading zeros, inner and trailing spaces, quotes, accents, CJK, no genre
    lines = [
        "0110912::Pulp  Fiction (1994)::Crime|Thriller",
        '42::"Quoted" Amélie 東京 (2015) ::Drama',
        "7::Name (2) (2015)::",
        "7::Name (2) (2015)::",
    ]
    with open(os.path.join(folder, "items.dat"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = sorted(tuple(r) for r in files.read_items(spark, folder).collect())
    assert rows == sorted(
        [
            (110912, "Pulp  Fiction (1994)", "Crime|Thriller"),
            (42, '"Quoted" Amélie 東京 (2015) ', "Drama"),
            (7, "Name (2) (2015)", None),
            (7, "Name (2) (2015)", None),
        ]
    )


def test_missing_path_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        files.read_ratings(spark, os.path.join(_folder(), "absent"))


def test_ratings_with_empty_rating(spark):
    folder = _folder()
    with open(os.path.join(folder, "r.dat"), "w") as fh:
        fh.write("1::2::::1375657563\n1::2::9::1375657564\n")
    rows = sorted((tuple(r) for r in files.read_ratings(spark, folder).collect()), key=lambda r: r[3])
    assert rows == [(1, 2, None, 1375657563), (1, 2, 9, 1375657564)]


def test_json_arrays_over_many_files(spark):
    folder = _folder()
    a = [{"id": 1, "cast": [{"name": "A", "order": 0}, {"name": None}], "crew": None}]
    b = [{"id": 2, "cast": [], "crew": [{"name": "B", "known_for_department": "Directing"}], "extra": 5}, {"id": 1}]
    for i, doc in enumerate((a, b)):
        with open(os.path.join(folder, f"part-{i}.json"), "w") as fh:
            json.dump(doc, fh, indent=2)
    rows = {(r["id"], len(r["cast"] or []), len(r["crew"] or [])) for r in files.read_json_records(spark, folder, schemas.MOVIE_CREDITS).collect()}
    assert rows == {(1, 2, 0), (2, 0, 1), (1, 0, 0)}


def test_keyed_and_column_documents(spark):
    folder = _folder()
    keyed = {"10": {"page": 1, "total_pages": 1, "total_results": 2, "results": [{"id": 5, "title": "X (Restored)"}, {"id": 6}]},
             " 11": {"page": 1, "total_pages": 1, "total_results": 0, "results": []}}
    with open(os.path.join(folder, "keyed.json"), "w") as fh:
        json.dump(keyed, fh)
    got = {r["seed_key"]: [e["id"] for e in r["results"]] for r in files.read_json_keyed(spark, os.path.join(folder, "keyed.json"), schemas.EXTERNAL_LIST_VALUE, key="seed_key").collect()}
    assert got == {"10": [5, 6], " 11": []}
    with open(os.path.join(folder, "cols.json"), "w") as fh:
        json.dump({"meta_id": {"0": 5, "1": 6, "2": 7}, "item_id": {"0": 50, "2": 70}}, fh)
    cols = sorted(tuple(r) for r in files.read_json_columns(spark, os.path.join(folder, "cols.json"), {"meta_id": T.LongType(), "item_id": T.LongType()}).collect())
    assert cols == [(0, 5, 50), (1, 6, None), (2, 7, 70)]


def test_write_if_absent_keeps_first_result(spark):
    target = os.path.join(_folder(), "t")
    first = spark.createDataFrame([(1,)], "x int")
    assert files.write_if_absent(first, target)
    assert not files.write_if_absent(spark.createDataFrame([(2,), (3,)], "x int"), target)
    assert [r[0] for r in files.read_saved(spark, target).collect()] == [1]
    empty = os.path.join(_folder(), "empty")
    os.makedirs(empty)
    assert not files.write_if_absent(first, empty)


def test_ingest_resumes_without_redoing(spark):
    folder = _folder()
    raw = os.path.join(folder, "raw")
    os.makedirs(raw)
    with open(os.path.join(raw, "c.dat"), "w") as fh:
        fh.write("1::A (2015)::Drama\n1::A (2015)::Drama\n")
    with open(os.path.join(raw, "r.dat"), "w") as fh:
        fh.write("5::1::7::100\n")
    out = os.path.join(folder, "tables")
    sources = {"movie_catalogue": raw + "/c.dat", "rating_log": raw + "/r.dat"}
    # a finished catalogue table from an earlier, stopped run stays as it was
    files.write_table(spark.createDataFrame([(9, "kept", None)], schemas.MOVIE_CATALOGUE), out + "/movie_catalogue")
    counts = {r["source"]: r["n_rows"] for r in ingest.ingest_sources(spark, sources, out).collect()}
    assert counts == {"movie_catalogue": 1, "rating_log": 1}
    with pytest.raises(FileNotFoundError):
        ingest.ingest_sources(spark, {"rating_log": raw + "/absent"}, out)


def _arrive(folder: str, name: str, lines: list[str]) -> None:
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_streams_restart_without_loss_or_doubles(spark):
    root = _folder()
    arrivals = os.path.join(root, "in")
    os.makedirs(arrivals)
    # made-up rating events; the second file holds a row 300 days late and a NULL rating
    _arrive(arrivals, "a-0.txt", ["1::10::8::1500000000", "2::10::6::1500000000", "1::10::8::1500000000"])
    for job in ("ingest", "pop", "daily"):
        os.makedirs(os.path.join(root, job))
    streams.ingest_ratings(spark, arrivals, root + "/ingest/out", root + "/ingest/ck", files_per_batch=1)
    streams.maintain_popularity(spark, arrivals, root + "/pop/out", root + "/pop/ck", files_per_batch=1)
    streams.maintain_daily_ratings(spark, arrivals, root + "/daily/out", root + "/daily/ck", files_per_batch=1)
    _arrive(arrivals, "a-1.txt", ["3::11::::1500000000", "4::10::10::" + str(1500000000 - 300 * 86400)])
    streams.ingest_ratings(spark, arrivals, root + "/ingest/out", root + "/ingest/ck", files_per_batch=1)
    streams.maintain_popularity(spark, arrivals, root + "/pop/out", root + "/pop/ck", files_per_batch=1)
    streams.maintain_daily_ratings(spark, arrivals, root + "/daily/out", root + "/daily/ck", files_per_batch=1)
    assert spark.read.parquet(root + "/ingest/out").count() == 5
    pop = {r["item_id"]: (r["n_ratings"], r["sum_ratings"]) for r in streams.popularity_table(spark, root + "/pop/out").collect()}
    assert pop == {10: (4, 32), 11: (0, 0)}
    daily = {str(r["rating_date"]): (r["n_ratings"], r["mean_rating"]) for r in streams.daily_table(spark, root + "/daily/out").collect()}
    assert daily == {"2017-07-14": (4, 22 / 3), "2016-09-17": (1, 10.0)}
