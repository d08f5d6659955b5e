"""Extract planning: range splitting, pagination round trip and page files."""

from __future__ import annotations

import datetime as dt

from shelfspark.operators import extract as X
from shelfspark.plans import feed, yearly


def _games(spark, daily):
    rows, gid = [], 1
    for day, n in daily.items():
        for _ in range(n):
            rows.append((gid, dt.date.fromisoformat(day)))
            gid += 1
    return spark.createDataFrame(rows, "game_id long, released_date date")


def test_golden_ranges_and_pages(spark):
    daily = {f"2024-01-0{d}": n for d, n in zip(range(1, 9), [3, 0, 0, 0, 12, 0, 2, 1])}
    games = _games(spark, daily)
    ranges = X.safe_ranges(spark, games, "2024-01-01", "2024-01-08", cap=5).orderBy("range_start").collect()
    assert [(str(r.range_start), str(r.range_end), r.records, r.oversized) for r in ranges] == [
        ("2024-01-01", "2024-01-04", 3, False),
        ("2024-01-05", "2024-01-05", 12, True),
        ("2024-01-07", "2024-01-08", 3, False),
    ]
    rf = spark.createDataFrame([(r.range_start, r.range_end) for r in ranges], "range_start date, range_end date")
    pages = X.paginate(X.assign_ranges(games, rf), page_size=2)
    per_range = {}
    for r in pages.collect():
        per_range.setdefault(str(r.range_start), []).append(r.page)
    assert {k: len(v) for k, v in per_range.items()} == {"2024-01-01": 2, "2024-01-05": 6, "2024-01-07": 2}
    capped = X.limit_pages(pages, 3).collect()
    assert sum(r.records for r in capped) == 5 and len({r.range_start for r in capped}) == 2


def test_split_tree_halves(spark):
    nodes = X.split_tree(dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    leaves = [n for n in nodes if n[1] == n[2]]
    assert len(leaves) == 366 and nodes[0][1:3] == ("2024-01-01", "2024-12-31")


def test_pagination_round_trip(spark, data_dir):
    root = str(data_dir / "sf0.01")
    pages = feed.paginate(spark, root, cap=200).collect()
    kept = feed.filter_catalog(spark, root).collect()
    ids = [i for p in pages for i in p.game_ids]
    assert sorted(ids) == sorted(r.game_id for r in kept)
    by_id = {r.game_id: r.released_date for r in kept}
    for p in pages:
        dates = [by_id[i] for i in p.game_ids]
        assert dates == sorted(dates, reverse=True) and p.records == len(p.game_ids) <= 40
    ranges = feed.safe_ranges(spark, root, cap=200).collect()
    assert all(r.records <= 200 or r.oversized for r in ranges)
    assert sum(r.records for r in ranges) == len(kept)


def test_written_pages_read_back(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    out = str(tmp_path / "landing")
    first = {r.file_path: (r["count"], r.has_next, list(r.ids)) for r in yearly.write_raw_pages(spark, root, out=out).collect()}
    again = {r.file_path: (r["count"], r.has_next, list(r.ids)) for r in yearly.write_raw_pages(spark, root, out=out).collect()}
    assert first == again
    pages = {
        (str(p.range_start).replace("-", ""), str(p.range_end).replace("-", ""), p.page): list(p.game_ids)
        for p in feed.paginate(spark, root).collect()
    }
    for path, (count, has_next, ids) in first.items():
        _, start, end, page = path.split("/")[1][: -len(".json")].split("_")
        assert ids == pages[(start, end, int(page))]
    assert sum(1 for v in first.values() if not v[1]) == len({(s, e) for s, e, _ in pages})
    text = (tmp_path / "landing").rglob("*.json").__next__().read_text(encoding="utf-8")
    assert '"metacritic":null' in text.replace(" ", "")


def test_written_pages_keep_unicode_unescaped(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    out = tmp_path / "landing"
    yearly.write_raw_pages(spark, root, out=str(out)).count()
    texts = [p.read_text(encoding="utf-8") for p in out.rglob("*.json")]
    assert texts and not any("\\u00" in t for t in texts)
    assert any(any(ord(ch) > 127 for ch in t) for t in texts)


def test_landing_writer_replaces_files_and_leaves_no_temporaries(spark, tmp_path):
    from shelfspark.sources.landing_writer import write_landing_files

    folder = tmp_path / "landing"
    # made-up page bodies, for the test only
    first = spark.createDataFrame([("year=2024/g_20240101_20240131_001.json", '{"v": 1}'),
                                   ("year=2024/g_20240101_20240131_002.json", '{"v": 2}')], "file_path string, body string")
    write_landing_files(spark, first, str(folder))
    write_landing_files(spark, spark.createDataFrame([("year=2024/g_20240101_20240131_001.json", '{"v": 3}')],
                                                     "file_path string, body string"), str(folder))
    files = sorted(p.relative_to(folder).as_posix() for p in folder.rglob("*") if p.is_file())
    assert files == ["year=2024/g_20240101_20240131_001.json", "year=2024/g_20240101_20240131_002.json"]
    assert (folder / "year=2024/g_20240101_20240131_001.json").read_text() == '{"v": 3}'
