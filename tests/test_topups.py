"""Top-ups merged game by game, and what the page streams set aside, against plain Python."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfspark.plans.loads import apply_topups, fresh_warehouse
from shelfspark.schemas import GAME_COLUMNS, PAGE_FILES
from shelfspark.sources.tables import read_table


def _records(files):
    """Year, order and record of every usable element of readable pages."""
    for file in files:
        if not file["file_path"].endswith(".json"):
            continue
        try:
            body = json.loads(file["body"])
        except ValueError:
            continue
        results = body.get("results") if isinstance(body, dict) else None
        for pos, record in enumerate(results if isinstance(results, list) else []):
            if isinstance(record, dict) and record.get("id") is not None:
                yield int(file["file_path"][5:9]), (file["landed_at"], file["file_path"], pos), record


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_topups_equal_a_plain_merge_and_change_nothing_again(spark, data_dir, tables):
    root = data_dir / tables
    read = {t: pq.read_table(f"{root}/{t}.parquet").to_pylist() for t in
            ("topup_pages", "loaded_games", "loaded_game_genre", "loaded_game_platform")}
    newest = {}
    for year, order, record in _records(read["topup_pages"]):
        key = (record["id"], year)
        if key not in newest or newest[key][0] < order:
            newest[key] = (order, record)
    links = {}
    for name in ("genre", "platform"):
        links[name] = Counter((r["game_id"], r["year"]) for r in read[f"loaded_game_{name}"])
        for key, (_, record) in newest.items():
            elements = [(e or {}).get("platform") or {} if name == "platform" else e or {} for e in record.get(f"{name}s") or []]
            links[name][key] = len({e.get("id") for e in elements})
    rows = [tuple(r[c] for c in (*GAME_COLUMNS, "year")) for r in read["loaded_games"] if (r["game_id"], r["year"]) not in newest]
    rows += [(i, *(record.get(c) for c in GAME_COLUMNS if c != "game_id"), year) for (i, year), (_, record) in newest.items()]
    count = lambda name, r: links[name][r[0], r[-1]] if r[0] is not None else 0
    expected = Counter((*r, count("genre", r), count("platform", r)) for r in rows)

    wh, pages = fresh_warehouse(spark, str(root)), read_table(spark, str(root), "topup_pages")
    columns = [*GAME_COLUMNS, "year", "genres", "platforms"]
    for version in (1, 2):
        assert Counter(tuple(r) for r in apply_topups(wh, pages).select(*columns).collect()) == expected
        assert wh.version == version
        names = sorted(map(str, wh.table("genre_dim").collect()))
        assert version == 1 or names == before
        before = names
