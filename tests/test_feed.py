"""Catalog feed jobs against brute-force pandas versions over the same rows."""

from __future__ import annotations

import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from shelfspark.plans import feed

SCALES = ["sf0.001", "odd"]


def _feed(root):
    df = pq.read_table(f"{root}/catalog_versions.parquet").to_pandas()
    df["_pos"] = range(len(df))
    return df


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if hasattr(a, "tolist") and not isinstance(a, str):
        a = a.tolist()
    if hasattr(b, "tolist") and not isinstance(b, str):
        b = b.tolist()
    if isinstance(a, pd.Timestamp):
        a = a.to_pydatetime().replace(tzinfo=None)
    if hasattr(b, "tzinfo") and b.tzinfo is not None:
        b = b.replace(tzinfo=None)
    return _plain(a) == _plain(b)


def _plain(x):
    if isinstance(x, dict):
        return {k: _plain(v) for k, v in x.items()}
    if isinstance(x, (list, tuple)):
        return [_plain(v) for v in x]
    if hasattr(x, "asDict"):
        return _plain(x.asDict())
    if hasattr(x, "tolist") and not isinstance(x, str):
        return _plain(x.tolist())
    if isinstance(x, float) and math.isnan(x):
        return None
    return x


@pytest.mark.parametrize("scale", SCALES)
def test_keep_first_and_last(spark, data_dir, scale):
    root = data_dir / scale
    pdf = _feed(root)
    cols = feed.KEEP_COLUMNS
    first = pdf.groupby("game_id", dropna=False).head(1).set_index("game_id")
    last = pdf.groupby("game_id", dropna=False).tail(1).set_index("game_id")
    got_first = {r.game_id: r for r in feed.dedup_keep_first(spark, str(root)).collect()}
    got_last = {r.game_id: r for r in feed.dedup_keep_last(spark, str(root)).collect()}
    assert set(got_first) == set(first.index)
    for gid, row in got_first.items():
        assert all(_same(first.loc[gid, c], row[c]) for c in cols if c != "game_id")
    for gid, row in got_last.items():
        assert all(_same(last.loc[gid, c], row[c]) for c in cols if c != "game_id")


def _distinct_states(pdf):
    cols = ["game_id", "name", "released", "rating", "ratings_count", "added", "playtime", "metacritic",
            "updated", "genres", "platforms", "stores"]
    key = pdf[cols].apply(lambda r: repr([_plain(v) for v in r]), axis=1)
    pdf = pdf.assign(_key=key)
    first = pdf.groupby("_key").agg(_first=("_pos", "min"), _last=("_pos", "max"))
    states = pdf.drop_duplicates("_key").merge(first, left_on="_key", right_index=True)
    return states


@pytest.mark.parametrize("scale", SCALES)
def test_current_state(spark, data_dir, scale):
    root = data_dir / scale
    states = _distinct_states(_feed(root))
    states = states.sort_values(["game_id", "updated", "_last"])
    newest = states.groupby("game_id").tail(1).set_index("game_id")
    counts = states.groupby("game_id").size()
    got = {r.game_id: r for r in feed.catalog_current_state(spark, str(root)).collect()}
    assert set(got) == set(newest.index)
    for gid, r in got.items():
        assert r.n_states == counts[gid]
        for c in ["name", "released", "rating", "ratings_count", "added", "metacritic", "updated"]:
            assert _same(newest.loc[gid, c], r[c]), (gid, c)


@pytest.mark.parametrize("scale", SCALES)
def test_diff(spark, data_dir, scale):
    root = data_dir / scale
    states = _distinct_states(_feed(root)).sort_values(["game_id", "updated", "_first"])
    compared = ["name", "released", "rating", "ratings_count", "added", "playtime", "metacritic", "genres", "platforms", "stores"]
    want = {}
    for gid, g in states.groupby("game_id"):
        recs = g.to_dict("records")
        for prev, cur in zip(recs, recs[1:]):
            changed = [c for c in compared if not _same(prev[c], cur[c])]
            if changed:
                want[(gid, cur["updated"].to_pydatetime().replace(tzinfo=None), prev["updated"].to_pydatetime().replace(tzinfo=None))] = changed
    got = {
        (r.game_id, r.updated.replace(tzinfo=None), r.prev_updated.replace(tzinfo=None)): list(r.changed)
        for r in feed.catalog_diff(spark, str(root)).collect()
    }
    assert got == want


def test_filter_and_range_counts_agree(spark, data_dir):
    root = str(data_dir / "sf0.01")
    kept = feed.filter_catalog(spark, root).collect()
    months = feed.range_counts(spark, root).collect()
    assert len(months) == 12
    assert sum(r.records for r in months) == len(kept)
    assert all(str(r.released_date).startswith("2024") for r in kept)


def test_collapse_and_variants(spark, data_dir):
    root = data_dir / "odd"
    pdf = _feed(root)
    elems = [(g["id"], g["name"]) for arr in pdf["genres"] if arr is not None for g in arr if g is not None]
    want = {}
    for gid, name in elems:
        if name is not None:
            want[gid] = max(want.get(gid) or name, name)
        else:
            want.setdefault(gid, None)
    got = {r.genre_id: r.name for r in feed.collapse_by_key(spark, str(root)).collect()}
    assert got == want


def _strict(text):
    import datetime as dt
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _requested(root):
    pdf = _feed(root).sort_values(["game_id", "updated", "_pos"])
    cur = pdf.groupby("game_id").tail(1)
    out = {}
    for r in cur.to_dict("records"):
        day = _strict(r["released"])
        plats = [p for p in (r["platforms"] if r["platforms"] is not None else []) if p is not None]
        stores = [s for s in (r["stores"] if r["stores"] is not None else []) if s is not None]
        major = any((p.get("platform") or {}).get("id") in (4, 7, 186, 187) for p in plats)
        wanted = any((s.get("store") or {}).get("id") in (1, 2, 3, 6, 11) for s in stores)
        if day and major and wanted:
            out[r["game_id"]] = day
    return out


def test_filter_catalog_brute_force(spark, data_dir):
    import datetime as dt

    root = data_dir / "sf0.01"
    want = {g: d for g, d in _requested(root).items() if dt.date(2024, 1, 1) <= d <= dt.date(2024, 12, 31)}
    got = {r.game_id: r.released_date for r in feed.filter_catalog(spark, str(root)).collect()}
    assert got == want


def test_safe_ranges_brute_force(spark, data_dir):
    import datetime as dt

    root = data_dir / "sf0.01"
    days = _requested(root)
    cap = 60

    def count(lo, hi):
        return sum(1 for d in days.values() if lo <= d <= hi)

    def split(lo, hi):
        n = count(lo, hi)
        if n == 0:
            return []
        if n <= cap:
            return [(lo, hi, n, False)]
        if lo == hi:
            return [(lo, hi, n, True)]
        mid = lo + dt.timedelta(days=(hi - lo).days // 2)
        return split(lo, mid) + split(mid + dt.timedelta(days=1), hi)

    want = split(dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    got = sorted(tuple(r) for r in feed.safe_ranges(spark, str(root), cap=cap).collect())
    assert got == want


def test_stale_rows_and_reload_plan(spark, data_dir):
    root = data_dir / "odd"
    pdf = _feed(root).sort_values(["game_id", "updated", "_pos"])
    cur = pdf.groupby("game_id").tail(1).set_index("game_id")
    loaded = pq.read_table(f"{root}/loaded_games.parquet").to_pylist()
    want = {}
    for r in loaded:
        gid = r["game_id"]
        if gid is None:
            continue
        if gid not in cur.index:
            want[(gid, r["year"])] = "missing"
        elif not all(_same(cur.loc[gid, c], r[c]) for c in ("rating", "added", "released")):
            want[(gid, r["year"])] = "changed"
    got = {(r.game_id, r.year): r.status for r in feed.stale_loaded_games(spark, str(root)).collect()}
    assert got == want
    plan = {r.year: r for r in feed.year_reload_plan(spark, str(root)).collect()}
    for year, row in plan.items():
        assert row.changed == sum(1 for (g, y), s in want.items() if y == year and s == "changed")
        assert row.missing == sum(1 for (g, y), s in want.items() if y == year and s == "missing")
        assert row.reload_due == (row.changed + row.missing + row.late_files > 0)


def test_year_coverage_agrees_with_its_parts(spark, data_dir):
    from shelfspark.plans import landing

    root = str(data_dir / "sf0.01")
    cov = {r.year: r for r in feed.year_coverage(spark, root).collect()}
    assert cov[2024].requested == feed.filter_catalog(spark, root).count()
    landed = {r.game_id for r in landing.unnest_results(spark, root, 2024).collect() if r.game_id is not None}
    assert cov[2024].landed == len(landed)
    requested = {r.game_id for r in feed.filter_catalog(spark, root).collect()}
    assert cov[2024].missing_from_pages == len(requested - landed)


def test_hot_game_gives_the_same_answers(spark, tmp_path):
    """One game holds a third of all rows; the results must match the plain reading."""
    import datetime as dt
    import random

    import pyarrow as pa

    rng = random.Random(5)
    rows = []
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for i in range(3000):
        gid = 7 if i % 3 == 0 else rng.randint(1, 300)
        # made-up states: names, ratings and timestamps are invented for the test
        rows.append({
            "game_id": gid, "name": f"n{rng.randint(0, 3)}", "released": "2024-05-01", "rating": float(rng.randint(0, 4)),
            "ratings_count": 1, "added": rng.randint(0, 3), "playtime": 0, "metacritic": None,
            "updated": base + dt.timedelta(minutes=rng.randint(0, 400)),
            "genres": [{"id": 4, "name": "A"}], "platforms": [], "stores": [],
        })
    rows += rows[:30]  # exact repeats
    schema = pa.schema([
        ("game_id", pa.int64()), ("name", pa.string()), ("released", pa.string()), ("rating", pa.float64()),
        ("ratings_count", pa.int64()), ("added", pa.int64()), ("playtime", pa.int64()), ("metacritic", pa.int64()),
        ("updated", pa.timestamp("us", tz="UTC")),
        ("genres", pa.list_(pa.struct([("id", pa.int64()), ("name", pa.string())]))),
        ("platforms", pa.list_(pa.struct([("platform", pa.struct([("id", pa.int64()), ("name", pa.string())]))]))),
        ("stores", pa.list_(pa.struct([("store", pa.struct([("id", pa.int64())]))]))),
    ])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), str(tmp_path / "catalog_versions.parquet"))
    root = tmp_path
    states = _distinct_states(_feed(root)).sort_values(["game_id", "updated", "_first"])
    compared = ["name", "released", "rating", "ratings_count", "added", "playtime", "metacritic", "genres", "platforms", "stores"]
    want = set()
    for gid, g in states.groupby("game_id"):
        recs = g.to_dict("records")
        for prev, cur in zip(recs, recs[1:]):
            changed = tuple(c for c in compared if not _same(prev[c], cur[c]))
            if changed:
                want.add((gid, cur["updated"].to_pydatetime().replace(tzinfo=None), prev["updated"].to_pydatetime().replace(tzinfo=None), changed))
    got = {
        (r.game_id, r.updated.replace(tzinfo=None), r.prev_updated.replace(tzinfo=None), tuple(r.changed))
        for r in feed.catalog_diff(spark, str(root)).collect()
    }
    assert got == want
    newest = states.sort_values(["game_id", "updated", "_last"]).groupby("game_id").tail(1).set_index("game_id")
    cur = {r.game_id: (r.name, r.n_states) for r in feed.catalog_current_state(spark, str(root)).collect()}
    counts = states.groupby("game_id").size()
    assert cur == {g: (newest.loc[g, "name"], counts[g]) for g in newest.index}


def test_range_counts_and_pages_brute_force(spark, data_dir):
    import datetime as dt

    root = data_dir / "sf0.01"
    days = _requested(root)
    months = {r.range_start: r.records for r in feed.range_counts(spark, str(root)).collect()}
    for m in range(1, 13):
        lo = dt.date(2024, m, 1)
        hi = (dt.date(2024, m + 1, 1) if m < 12 else dt.date(2025, 1, 1)) - dt.timedelta(days=1)
        assert months[lo] == sum(1 for d in days.values() if lo <= d <= hi)
    cap = 60
    pages = {(r.range_start, r.page): list(r.game_ids) for r in feed.paginate(spark, str(root), cap=cap).collect()}
    for r in feed.safe_ranges(spark, str(root), cap=cap).collect():
        games = sorted(((d, g) for g, d in days.items() if r.range_start <= d <= r.range_end), key=lambda x: (-x[0].toordinal(), x[1]))
        ids = [g for _, g in games]
        want = {(r.range_start, i // 40 + 1): ids[i:i + 40] for i in range(0, len(ids), 40)}
        got = {k: v for k, v in pages.items() if k[0] == r.range_start}
        assert got == want


@pytest.mark.parametrize("cap", [9000, 200])
def test_safe_ranges_match_recursive_sql(spark, data_dir, cap):
    import duckdb

    root = data_dir / "sf0.1"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW catalog_versions AS SELECT * FROM '{root}/catalog_versions.parquet'")
    want = sorted(con.execute(feed.SAFE_RANGES_SQL.replace("9000", str(cap))).fetchall())
    assert sorted(tuple(r) for r in feed.safe_ranges(spark, str(root), cap=cap).collect()) == want
