"""Marts and staging views against DuckDB statements of each mart, and the two-page golden case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import marts as M
from shelfspark.operators import normalize as N
from shelfspark.plans import marts as PM
from shelfspark.sources import pages as PG

from .conftest import duck, normalize, plan_text, rows

MART_SQL = {
    "games_by_year": M.GAMES_BY_YEAR_SQL,
    "games_by_genre": M.GAMES_BY_GENRE_SQL,
    "genre_avg_rating": M.GENRE_AVG_RATING_SQL,
    "genre_popularity": M.GENRE_POPULARITY_SQL,
    "genre_platform_distribution": M.GENRE_PLATFORM_DISTRIBUTION_SQL,
    "stg_games": M.STG_GAMES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(MART_SQL))
def test_mart_matches_sql(spark, data_dir, scale, name):
    root = data_dir / scale
    got = rows(getattr(PM, name)(spark, str(root)))
    want = normalize(duck(root).execute(MART_SQL[name]).fetchall())
    assert got == want


# Two pages of one year, invented for the test: ids, names and dates are made up.
GOLDEN_PAGES = [
    (
        "year=2024/games_20240101_20241231_001.json",
        '{"count": 6, "next": "games?page=2", "results": ['
        '{"id": 1, "name": "Alpha", "released": "2024-11-05", "rating": 4.5, "added": 100,'
        ' "genres": [{"id": 4, "name": "Action"}, {"id": 51, "name": "Indie"}],'
        ' "platforms": [{"platform": {"id": 4, "name": "PC"}}, {"platform": {"id": 187, "name": "PS5"}}]},'
        '{"id": 2, "name": "Beta", "released": "2024-06-01", "rating": 0.0, "added": 5,'
        ' "genres": [{"id": 51, "name": "Indie"}],'
        ' "platforms": [{"platform": {"id": 4, "name": "PC"}}, {"platform": {"id": 1, "name": "Other"}}]},'
        '{"id": 3, "name": "Gamma", "released": null, "rating": null, "added": 20,'
        ' "genres": [{"id": 40, "name": "Casual"}], "platforms": [{"platform": {"id": 7, "name": "Switch"}}]}]}',
    ),
    (
        "year=2024/games_20240101_20241231_002.json",
        '{"count": 6, "next": null, "results": ['
        '{"id": 1, "name": "Alpha v2", "released": "2024-11-05", "rating": 1.0, "added": 999,'
        ' "genres": [{"id": 40, "name": "Casual"}], "platforms": [{"platform": {"id": 4, "name": "PC"}}]},'
        '{"id": 4, "name": "Delta", "released": "2024-02-30", "rating": 3.25, "added": null,'
        ' "genres": [{"id": 4, "name": "Action"}, {"id": 51, "name": "Indie Games"}],'
        ' "platforms": [{"platform": {"id": 186, "name": "Xbox"}}, {"platform": {"id": 4, "name": "PC"}}]},'
        '{"id": 5, "name": "Epsilon", "released": "2023-12-31", "rating": 2.0, "added": 1,'
        ' "genres": [], "platforms": [{"platform": {"id": 4, "name": "PC"}}]}]}',
    ),
]


@pytest.fixture(scope="module")
def golden(spark):
    pages = spark.createDataFrame(
        [(p, b) for p, b in GOLDEN_PAGES], "file_path string, body string"
    ).withColumn("landed_at", F.current_timestamp())
    records = PG.page_records(PG.page_envelopes(pages, 2024))
    tables = N.build_tables(records)
    views = M.staging(
        {
            "loaded_games": N.stamp_year(tables["games"], 2024),
            "loaded_game_genre": N.stamp_year(tables["game_genre"], 2024),
            "loaded_game_platform": N.stamp_year(tables["game_platform"], 2024),
            "genre_dim": tables["genres"],
            "platform_dim": tables["platforms"],
        }
    )
    return tables, M.build_all(views), records


def test_golden_tables(golden):
    tables, _, _ = golden
    games = {r.game_id: r for r in tables["games"].collect()}
    assert len(games) == 5 and games[1].name == "Alpha" and games[1].rating == 4.5
    assert sorted(tuple(r) for r in tables["genres"].collect()) == [(4, "Action"), (40, "Casual"), (51, "Indie Games")]
    assert sorted(r.platform_id for r in tables["platforms"].collect()) == [1, 4, 7, 186, 187]
    assert tables["game_genre"].count() == 7
    assert (1, 40) in {tuple(r) for r in tables["game_genre"].collect()}
    assert tables["game_platform"].count() == 8


def test_golden_marts(golden):
    _, marts, _ = golden
    by_year = sorted((str(r.release_year), r.games_count) for r in marts["games_by_year"].collect())
    assert by_year == [("2023-01-01", 1), ("2024-01-01", 2)]
    assert sorted(tuple(r) for r in marts["games_by_genre"].collect()) == [("Action", 2), ("Casual", 2), ("Indie Games", 3)]
    assert sorted(tuple(r) for r in marts["genre_avg_rating"].collect()) == [
        ("Action", 2, 3.88), ("Casual", 1, 4.5), ("Indie Games", 3, 2.58)
    ]
    assert sorted(tuple(r) for r in marts["genre_popularity"].collect()) == [
        ("Action", 1, 100.0, 100), ("Casual", 2, 60.0, 120), ("Indie Games", 2, 52.5, 105)
    ]
    dist = {(r.genre_name, r.platform_name): r.games_count for r in marts["genre_platform_distribution"].collect()}
    assert dist == {
        ("Action", "PC"): 2, ("Action", "PS5"): 1, ("Action", "Xbox"): 1,
        ("Casual", "PC"): 1, ("Casual", "PS5"): 1, ("Casual", "Switch"): 1,
        ("Indie Games", "PC"): 3, ("Indie Games", "PS5"): 1, ("Indie Games", "Xbox"): 1,
    }


def test_last_element_only_drops_ids_never_last(golden):
    _, _, records = golden
    genres = {r.genre_id for r in N.build_genres(records, last_only=True).collect()}
    platforms = {r.platform_id for r in N.build_platforms(records, last_only=True).collect()}
    assert 4 not in genres and 186 not in platforms


def test_marts_plan_broadcasts_dimensions_and_stays_in_the_jvm(spark, data_dir):
    df = PM.genre_platform_distribution(spark, str(data_dir / "sf0.01"))
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_games_by_year_pushes_column_pruning(spark, data_dir):
    df = PM.games_by_year(spark, str(data_dir / "sf0.01"))
    assert "ReadSchema: struct<released:string>" in plan_text(df)
