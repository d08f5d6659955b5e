"""Landed page files against a plain-Python reading of the same bodies."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfspark.plans import landing
from shelfspark.sources import pages as PG

from .conftest import plan_text

SCALES = ["sf0.01", "odd"]


def _files(root):
    return pq.read_table(f"{root}/page_files.parquet").to_pylist()


def _parse(body):
    stripped = body.strip(" \t\r\n")
    if not (stripped.startswith("{") and stripped.endswith("}")):
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _records(root, year=None):
    out = []
    for f in _files(root):
        path = f["file_path"]
        if not path.endswith(".json") or (year and not path.startswith(f"year={year}/")):
            continue
        doc = _parse(f["body"])
        if doc is None or not isinstance(doc.get("results"), list):
            continue
        for pos, rec in enumerate(doc["results"]):
            out.append((path, pos, rec if isinstance(rec, dict) else {}))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", "odd"])
def test_read_raw_pages_and_shape(spark, data_dir, scale):
    root = data_dir / scale
    want, problems = {}, {}
    for f in _files(root):
        path = f["file_path"]
        if not path.endswith(".json"):
            continue
        doc = _parse(f["body"])
        if doc is None:
            problems[path] = "unparseable"
        elif "results" in doc and not isinstance(doc["results"], list):
            problems[path] = "results_not_array"
        if path.startswith("year=2024/"):
            n = None if doc is None else (len(doc["results"]) if isinstance(doc.get("results"), list) else (0 if "results" not in doc else None))
            cnt = doc.get("count") if doc else None
            nxt = doc.get("next") if doc else None
            want[path] = (doc is not None, cnt if isinstance(cnt, int) else None, nxt if isinstance(nxt, str) else None, n)
    got = {r.file_path: (r.valid_json, r["count"], r.next, r.n_results) for r in landing.read_raw_pages(spark, str(root)).collect()}
    assert got == want
    assert {r.file_path: r.problem for r in landing.check_page_shape(spark, str(root)).collect()} == problems


@pytest.mark.parametrize("scale", SCALES)
def test_unnest_and_build(spark, data_dir, scale):
    root = data_dir / scale
    recs = _records(root, 2024)
    got = {(r.file_path, r.pos): (r.game_id, r.name, r.released) for r in landing.unnest_results(spark, str(root)).collect()}
    assert got == {(p, i): (r.get("id"), r.get("name"), r.get("released")) for p, i, r in recs}

    ordered = sorted(recs, key=lambda x: (x[0].encode(), x[1]))
    first = {}
    for p, i, r in ordered:
        first.setdefault(r.get("id"), r)
    games = {r.game_id: r for r in landing.build_games(spark, str(root)).collect()}
    assert set(games) == set(first)
    assert all(games[k].name == v.get("name") and games[k].added == v.get("added") for k, v in first.items())

    last_genre, links = {}, set()
    for p, i, r in ordered:
        for g in r.get("genres") or []:
            g = g or {}
            last_genre[g.get("id")] = g.get("name")
            links.add((r.get("id"), g.get("id")))
    assert {r.genre_id: r.name for r in landing.build_genres(spark, str(root)).collect()} == last_genre
    assert {tuple(r) for r in landing.build_game_genre(spark, str(root)).collect()} == links

    plinks, last_platform = set(), {}
    for p, i, r in ordered:
        for e in r.get("platforms") or []:
            plat = (e or {}).get("platform") or {}
            plinks.add((r.get("id"), plat.get("id")))
            last_platform[plat.get("id")] = plat.get("name")
    assert {tuple(r) for r in landing.build_game_platform(spark, str(root)).collect()} == plinks
    assert {r.platform_id: r.name for r in landing.build_platforms(spark, str(root)).collect()} == last_platform


# Page bodies made up for the test, one per shape the reader must handle.
ODD_BODIES = {
    "year=2024/a_20240101_20240131_001.json": '{"count": 2, "next": null, "results": [{"id": 1}, {"id": null}, 5]}',
    "year=2024/a_20240101_20240131_002.json": '{"results": null}',
    "year=2024/a_20240101_20240131_003.json": '{"results": {}}',
    "year=2024/a_20240101_20240131_004.json": '{"results": "x"}',
    "year=2024/a_20240101_20240131_005.json": "{}",
    "year=2024/a_20240101_20240131_006.json": '{"count": 3, "results": [{"id": 9',
    "year=2024/a_20240101_20240131_007.json.tmp": '{"count": 3, "results": []}',
    "year=2024/notes.txt": "not a page",
}


def test_odd_shapes(spark):
    pages = spark.createDataFrame(list(ODD_BODIES.items()), "file_path string, body string").withColumn(
        "landed_at", F.current_timestamp()
    )
    env = PG.page_envelopes(pages)
    shape = {r.file_path: r.problem for r in PG.shape_problems(env).collect()}
    assert shape == {
        "year=2024/a_20240101_20240131_002.json": "results_not_array",
        "year=2024/a_20240101_20240131_003.json": "results_not_array",
        "year=2024/a_20240101_20240131_004.json": "results_not_array",
        "year=2024/a_20240101_20240131_006.json": "unparseable",
    }
    summary = {r.file_path: r.n_results for r in PG.page_summary(env).collect()}
    assert summary["year=2024/a_20240101_20240131_005.json"] == 0
    assert summary["year=2024/a_20240101_20240131_001.json"] == 3
    quarantined = {(r.file_path, r.pos, r.reason) for r in PG.quarantine(env).collect()}
    assert ("year=2024/a_20240101_20240131_001.json", 1, "no_id") in quarantined
    assert ("year=2024/a_20240101_20240131_001.json", 2, "not_an_object") in quarantined
    assert ("year=2024/a_20240101_20240131_006.json", None, "unparseable") in quarantined


def test_quarantine_reads_each_body_once(spark):
    # made-up pages, two of them broken on purpose
    bodies = ['{"results": [{"id": 1}, {"id": null, "name": "x"}, 7, null, {"id": "no number"}]}', '{"results": 5}', "{", '{"count": 0}', '{"results": []}']
    pages = spark.createDataFrame([(f"year=2024/a_20240101_20240131_{i:03d}.json", body) for i, body in enumerate(bodies)], "file_path string, body string")
    found = PG.quarantine(PG.page_envelopes(pages))
    assert {(int(r.file_path[-8:-5]), r.pos, r.reason, r.content) for r in found.collect()} == {
        (0, 1, "no_id", '{"id":null,"name":"x"}'), (0, 2, "not_an_object", "7"), (0, 3, "not_an_object", "null"), (0, 4, "no_id", '{"id":"no number"}'),
        (1, None, "results_not_array", bodies[1]), (2, None, "unparseable", bodies[2]),
    }
    assert "Union" not in plan_text(found)


def test_redact_is_idempotent_and_keeps_other_text(spark):
    # made-up access keys, for the test only
    bodies = [
        ('{"next": "https://h/api?key=abc123&page=2"}',),
        ('{"next": "https://h/api?page=2&key=zz"} tail &key=q1 ?key=',),
        ("no keys here",),
    ]
    df = spark.createDataFrame(bodies, "body string")
    once = [r.body for r in df.select(PG.redact_keys("body").alias("body")).collect()]
    assert once == [
        '{"next": "https://h/api?key=REDACTED&page=2"}',
        '{"next": "https://h/api?page=2&key=REDACTED"} tail &key=REDACTED ?key=REDACTED',
        "no keys here",
    ]
    twice = spark.createDataFrame([(b,) for b in once], "body string").select(PG.redact_keys("body").alias("body"))
    assert [r.body for r in twice.collect()] == once


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_quarantine_brute_force(spark, data_dir, scale):
    root = data_dir / scale
    want = set()
    for f in _files(root):
        path = f["file_path"]
        if not path.endswith(".json"):
            continue
        doc = _parse(f["body"])
        if doc is None:
            want.add((path, None, "unparseable"))
        elif "results" in doc and not isinstance(doc["results"], list):
            want.add((path, None, "results_not_array"))
        elif isinstance(doc.get("results"), list):
            for pos, rec in enumerate(doc["results"]):
                if not isinstance(rec, dict):
                    want.add((path, pos, "not_an_object"))
                elif not isinstance(rec.get("id"), int):
                    want.add((path, pos, "no_id"))
    got = {(r.file_path, r.pos, r.reason) for r in landing.quarantine_bad_pages(spark, str(root)).collect()}
    assert got == want


def test_redaction_in_place_keeps_every_row(spark, data_dir, tmp_path):
    import shutil

    from shelfspark.plans import landing

    shutil.copy(data_dir / "sf0.001" / "page_files.parquet", tmp_path / "page_files.parquet")
    before = spark.read.parquet(str(tmp_path / "page_files.parquet")).count()
    landing.redact_page_urls(spark, str(tmp_path), in_place=True)
    after = spark.read.parquet(str(tmp_path / "page_files.parquet"))
    assert after.count() == before
    assert after.where(r"body RLIKE '[?&]key=(?!REDACTED)'").isEmpty()


def test_quarantine_keeps_content_and_the_rest_is_processed(spark, tmp_path):
    from shelfspark.plans import landing

    # made-up page files: a good record beside one without an id, and a body that is cut off
    good = '{"results": [{"id": 1, "genres": [{"id": 4, "name": "A"}], "platforms": [{"platform": {"id": 4, "name": "PC"}}]}]}'
    pages = [("1", good), ("2", '{"results": [{"name": "lost"}]}'), ("3", '{"results": [{"id": 2')]
    pages = spark.createDataFrame([(f"year=2024/g_20240101_20240131_00{k}.json", b) for k, b in pages], "file_path string, body string")
    pages.selectExpr("file_path", "current_timestamp() AS landed_at", "body").write.parquet(str(tmp_path / "page_files.parquet"))
    landing.quarantine_bad_pages(spark, str(tmp_path), str(tmp_path / "side"))
    side = {r.reason: r.content for r in spark.read.parquet(str(tmp_path / "side")).collect()}
    assert side == {"no_id": '{"name":"lost"}', "unparseable": '{"results": [{"id": 2'}
    done = landing.process_year(spark, str(tmp_path), 2024, str(tmp_path / "out"), skip_unreadable=True).collect()
    assert {r["item"]: r["rows"] for r in done}["bad_files"] == 0 and all(r.written for r in done)


def test_records_by_year_read_each_body_once(spark, data_dir):
    from shelfspark.plans.landing import records_by_year, year_records

    root = str(data_dir / "sf0.001")
    found = records_by_year(spark, root)
    assert list(found) == sorted(found) and found
    for year, records in found.items():
        assert "body" not in records._jdf.queryExecution().toString()
        want = year_records(spark, root, year)
        assert sorted(map(str, records.select(want.columns).collect())) == sorted(map(str, want.collect()))
