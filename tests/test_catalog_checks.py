"""Catalog checks that compare records, titles and years, against plain Python over the same rows."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import catalog as C
from shelfspark.operators import sketches
from shelfspark.operators.duplicates import duplicate_games
from shelfspark.plans import feed, history
from shelfspark.session import scratch_path
from shelfspark.sources.tables import read_catalog_feed, read_table
from shelfspark.sources.warehouse import Warehouse

from tests.conftest import plan_text


# ---------------------------------------------------------------- duplicate games

def _edits(one: str, two: str) -> int:
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def _alike(games):
    """Every pair of games compared."""
    plain = [(k, name, " ".join((name or "").lower().split()), day) for k, name, day in games]
    found = {}
    for k, name, title, day in plain:
        for other, other_name, other_title, other_day in sorted(plain):
            if other >= k or not title or not other_title or day != other_day or day is None:
                continue
            if [c for c in title if c in "0123456789"] != [c for c in other_title if c in "0123456789"]:
                continue
            edits = _edits(title, other_title)
            if edits <= min(2, min(len(title), len(other_title)) // 10):
                found[k] = (other, name, other_name, edits)
                break
    return found


def test_titles_a_few_edits_apart_are_found(spark):
    import random

    draw = random.Random(5)
    bases = ["Castle of Long Shadows", "Tiny Farmers", "Río Añejo: The Last Voyage Home", "Star 2", "Star Lancer 2", "Nightfall Run"]
    games = []
    for k in range(600):  # made-up titles with up to three slips each
        letters = list(draw.choice(bases))
        for _ in range(draw.randrange(4)):
            at, slip = draw.randrange(len(letters)), draw.randrange(3)
            letters[at : at + (slip > 0)] = [draw.choice("ab 2é")] if slip < 2 else []
        games.append((k, "".join(letters), draw.choice(["2024-05-01", "2024-05-02"])))
    games += [(1000, None, "2024-05-01"), (1001, " ", "2024-05-01"), (1002, "Tiny Farmers", None), (1003, "\tTINY  farmers ", "2024-05-01")]
    got = duplicate_games(spark.createDataFrame(games, "game_id long, name string, released string"))
    assert {row[0]: tuple(row)[1:2] + (row.name, row.first_name, row.edits) for row in got.collect()} == _alike(games)


def test_duplicates_of_the_catalog(spark, data_dir):
    root = str(data_dir / "sf0.001")
    games = C.current_values(read_catalog_feed(spark, root), ["name", "released"]).collect()
    got = {row.game_id: (row.first_id, row.name, row.first_name, row.edits) for row in feed.duplicate_games(spark, root).collect()}
    strict = [(r.game_id, r.name, r.released if r.released and len(r.released) == 10 else None) for r in games]
    assert got == _alike(strict)


# ---------------------------------------------------------------- records as of their landing

@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_records_meet_the_state_of_their_time(spark, data_dir, tables):
    root = str(data_dir / tables)
    states = defaultdict(list)
    for row in read_catalog_feed(spark, root).collect():
        if row.updated is not None:
            states[row.game_id].append(row)
    got = {(row.file_path, row.pos): row for row in history.pages_as_of(spark, root).collect()}
    envelopes = history.PG.page_envelopes(read_table(spark, root, "page_files")).where("year IS NOT NULL")
    records = history.PG.page_records(envelopes, carried=["landed_at"]).where("game_id IS NOT NULL").collect()
    assert len(records) >= len(got) > 0 and {(r.file_path, r.pos) for r in records} == set(got)
    for record in records:
        then = [s for s in states[record.game_id] if record.landed_at is not None and s.updated <= record.landed_at]
        row = got[record.file_path, record.pos]
        if not then:
            assert row.state_updated is None and row.differs is None
            continue
        state = max(then, key=lambda s: (s.updated, s._file, s._row))
        assert row.state_updated == state.updated
        assert row.differs == [c for c in C.RECORD_COLUMNS if record[c] != state[c]]


def test_a_game_with_very_many_states_is_cut_into_slices(spark):
    start = datetime(2024, 1, 1)
    columns = "game_id long, name string, released string, rating double, ratings_count long, added long, playtime long, metacritic long"
    states = spark.createDataFrame(
        [(1, "A", None, None, None, k, None, None, start + timedelta(hours=k), "f", k) for k in range(0, 400, 40)],
        f"{columns}, updated timestamp, _file string, _row long",
    )
    records = spark.createDataFrame(
        [(1, "A", None, None, None, k // 40 * 40, None, None, start + timedelta(hours=k), "p", k) for k in range(400)],
        f"{columns}, landed_at timestamp, file_path string, pos long",
    )
    got = C.records_as_of(records, states).collect()  # most slices hold no state of their own
    assert len(got) == 400 and all(row.differs == [] for row in got)


# ---------------------------------------------------------------- sketches of changed games

def test_spans_are_answered_from_stored_sketches(spark, data_dir):
    rows = read_table(spark, str(data_dir / "sf0.01"), "catalog_versions")
    wh = Warehouse(spark, scratch_path(spark, "test-sketches"))
    for part in ("pmod(game_id, 2) = 0", "pmod(game_id, 3) > 0", "pmod(game_id, 2) = 1"):  # the parts overlap
        sketches.add_changes(wh, rows.where(part))
    changed, years = defaultdict(set), set()
    for row in rows.select("game_id", F.year("updated").alias("year"), "genres.id").collect():
        years.add(row.year)
        for genre in row.id or []:
            changed[genre, row.year].add(row.game_id)
    want = {}
    for genre in {genre for genre, _ in changed} - {None}:
        for first in years:
            for last in years:
                games = set().union(*(changed[genre, y] for y in years if first <= y <= last))
                if first <= last and games:
                    want[genre, first, last] = len(games)
    later = Warehouse(spark, wh.root)
    got = {(row.genre_id, row.first_year, row.last_year): row.games_estimate for row in sketches.changed_in_spans(later).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] / n - 1) < 0.05 for k, n in want.items())
    assert "catalog_versions" not in plan_text(sketches.changed_in_spans(later))


# ---------------------------------------------------------------- fields of landed records


# ---------------------------------------------------------------- stalled ranges

def _stalled(log):
    ranges, end = defaultdict(list), max(r.requested_at for r in log)
    for r in log:
        ranges[r.run_id, r.range_start, r.range_end].append(r)
    found = {}
    for key, own in ranges.items():
        probes = [r for r in own if r.kind == "count" and r.status == 200]
        expected = max(probes, key=lambda r: r.attempt).result_count if probes else None
        pages = [r for r in own if r.kind == "page" and r.status == 200]
        fetched = sum(r.result_count or 0 for r in pages)
        quiet = max(r.requested_at for r in pages) if pages else min(r.requested_at for r in own)
        if (expected is None or fetched < expected) and quiet < end - timedelta(minutes=30):
            found[key] = (quiet, expected, fetched, max(own, key=lambda r: (r.requested_at, r.request_id)).status)
    return found
