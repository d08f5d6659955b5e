"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import pytest

from shelfspark.plans import insights, marts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_counts_within_five_percent(spark, data_dir, scale):
    root = str(data_dir / scale)
    exact = {r.genre_name: r.games_count for r in marts.games_by_genre(spark, root).collect()}
    approx = {r.genre_name: r.games_estimate for r in insights.approx_games_by_genre(spark, root).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact2 = {(r.genre_name, r.platform_name): r.games_count for r in marts.genre_platform_distribution(spark, root).collect()}
    approx2 = {(r.genre_name, r.platform_name): r.games_estimate
               for r in insights.approx_genre_platform_distribution(spark, root).collect()}
    assert set(approx2) == set(exact2)
    assert all(abs(approx2[k] - exact2[k]) <= 0.05 * exact2[k] for k in exact2)


def test_quantiles_within_rank_error(spark, data_dir):
    import pyarrow.parquet as pq

    root = data_dir / "sf0.01"
    gg = pq.read_table(f"{root}/loaded_game_genre.parquet").to_pylist()
    dim = pq.read_table(f"{root}/genre_dim.parquet").to_pylist()
    games = pq.read_table(f"{root}/loaded_games.parquet").to_pylist()
    names = {}
    for d in dim:
        if d["genre_id"] is not None:
            names.setdefault(d["genre_id"], []).append(d["name"])
    added = {}
    for g in games:
        if g["game_id"] is not None and g["added"] is not None:
            added.setdefault(g["game_id"], []).append(g["added"])
    values = {}
    for link in gg:
        for name in names.get(link["genre_id"], []):
            values.setdefault(name, []).extend(added.get(link["game_id"], []))
    got = {r.genre_name: r for r in insights.approx_added_quantiles(spark, str(root)).collect()}
    assert set(got) == {k for k, v in values.items() if v}
    for name, vals in values.items():
        if not vals:
            continue
        vals.sort()
        n = len(vals)
        row = got[name]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (name, q)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cube_equals_counting_every_choice(spark, data_dir, scale):
    from collections import defaultdict
    from itertools import product

    root = str(data_dir / scale)
    v = marts.staging_views(spark, root)
    every = (None, True)
    chosen = defaultdict(lambda: ({every}, {every}, {every}))
    for view in ("stg_games", "stg_game_genre", "stg_game_platform"):
        for (game,) in v[view].select("game_id").collect():
            _ = chosen[game]
    for k, name in enumerate(("genre", "platform")):
        names = defaultdict(set)
        for key, value in v[f"stg_{name}s"].collect():
            names[key].add((value, False))
        for game, key in v[f"stg_game_{name}"].collect():
            if key is not None:
                chosen[game][k].update(names[key])
    for game, date in v["stg_games"].select("game_id", "released_date").collect():
        if date is not None:
            chosen[game][2].add((date.year, False))
    counts = defaultdict(int)
    for game, choices in chosen.items():
        for choice in product(*choices) if game is not None else ():
            counts[tuple(c[0] for c in choice) + tuple(c[1] for c in choice)] += 1
    rows = insights.genre_platform_year_cube(spark, root).collect()
    assert {tuple(r)[:6]: r.games_count for r in rows} == counts and len(rows) == len(counts)
