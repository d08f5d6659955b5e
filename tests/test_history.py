"""History jobs and yearly loads from storage against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest

from shelfspark.operators.extract import split_tree
from shelfspark.plans import feed, history, landing


def page_records(root):
    """(year, landed_at, path, records) of every readable page file."""
    for row in pq.read_table(f"{root}/page_files.parquet").to_pylist():
        if row["file_path"].endswith(".json"):
            try:
                results = json.loads(row["body"]).get("results")
            except (ValueError, AttributeError):
                continue
            if isinstance(results, list):
                yield int(row["file_path"][5:9]), row["landed_at"], row["file_path"], results


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_superseded_pages(spark, data_dir, scale):
    pages = {path: (year, landed, results) for year, landed, path, results in page_records(data_dir / scale)}
    latest = {}
    for path, (year, landed, results) in pages.items():
        for record in results:
            key = year, record.get("id")
            latest[key] = max(latest.get(key, (landed, path)), (landed, path))
    want = {
        path: len(results)
        for path, (year, landed, results) in pages.items()
        if results and all(r.get("id") is not None and latest[year, r["id"]] > (landed, path) for r in results)
    }
    assert {r.file_path: r.records for r in history.superseded_pages(spark, str(data_dir / scale)).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_popularity_history(spark, data_dir, scale):
    games = {}
    for row in pq.read_table(f"{data_dir / scale}/catalog_versions.parquet").to_pylist():
        games.setdefault(row["game_id"], []).append((row["updated"].replace(tzinfo=None), row))
    months = [(2019, 12), *((y, m) for y in range(2020, 2026) for m in range(1, 13))]
    want, before = {}, {}
    for year, month in months:
        end = dt.datetime(year + month // 12, month % 12 + 1, 1)
        sums = {}
        for states in games.values():
            known = [state for state in states if state[0] < end]
            if known:
                newest = max(known[::-1], key=lambda state: state[0])[1]
                for genre in {g["id"] for g in newest["genres"] or [] if g and g["id"] is not None}:
                    if newest["added"] is not None:
                        count, total = sums.get(genre, (0, 0))
                        sums[genre] = count + 1, total + newest["added"]
        for genre, (count, total) in sums.items():
            want[dt.date(year, month, 1), genre] = count, total, total - before.get(genre, (0, 0))[1]
        before = sums
    got = history.popularity_history(spark, str(data_dir / scale)).collect()
    assert {(r.month, r.genre_id): tuple(r)[2:] for r in got} == {k: v for k, v in want.items() if k[0].year > 2019}


def test_dimension_history(spark, data_dir):
    root = str(data_dir / "sf0.001")
    years = sorted({year for year, _, _, results in page_records(root) if results})
    want = []
    for dimension, build in (("genre", landing.build_genres), ("platform", landing.build_platforms)):
        runs, now = [], {}
        for year in years:
            for key, name in build(spark, root, year).collect():
                if key is not None and (key not in now or now[key][2] != name):
                    now[key] = [dimension, key, name, year, year]
                    runs.append(now[key])
            for run in now.values():
                run[4] = year
        want += runs
    got = history.dimension_history(spark, root).collect()
    assert sorted(map(str, map(list, got))) == sorted(map(str, want))


def test_extract_requests(spark, data_dir):
    root, cap = str(data_dir / "sf0.001"), 20
    requests = history.extract_requests(spark, root, cap=cap).collect()
    probes = {(str(r.range_start), str(r.range_end)): r.records for r in requests if r.kind == "count"}
    examined, limit = set(), None
    for _, start, end, depth in split_tree(dt.date(2024, 1, 1), dt.date(2024, 12, 31)):  # a parent comes before its halves
        if limit is None or depth <= limit:
            examined.add((start, end))
            limit = depth if probes[start, end] <= cap else None
    assert set(probes) == examined
    kept = feed.safe_ranges(spark, root, cap=cap).collect()
    pages = [r for r in requests if r.kind == "page"]
    assert len(pages) == sum(math.ceil(r.records / 40) for r in kept)
    assert sum(r.records for r in pages) == probes["2024-01-01", "2024-12-31"]
