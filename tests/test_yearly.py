"""Yearly jobs: refresh stops at the first failing stage; backfill resumes after a stop."""

from __future__ import annotations

from shelfspark.plans import yearly
from shelfspark.sources.warehouse import Warehouse


def test_backfill_loads_every_year_and_resumes_in_a_new_warehouse_object(spark, data_dir, tmp_path):
    root, folder = str(data_dir / "sf0.01"), str(tmp_path / "warehouse")
    first = yearly.backfill_years(spark, root, [2020, 2021], folder).collect()
    assert [(r.year, r.stage) for r in first if r.stage == "load"] == [(2020, "load"), (2021, "load")]
    assert [r.stage for r in first].count("build_marts") == 1
    before = Warehouse(spark, folder).table("loaded_games").where("year = 2020").count()
    second = yearly.backfill_years(spark, root, [2020, 2021, 2022], folder).collect()
    assert [(r.year, r.status) for r in second][:2] == [(2020, "skipped"), (2021, "skipped")]
    assert (2022, "load", "ok") in [(r.year, r.stage, r.status) for r in second]
    assert Warehouse(spark, folder).table("loaded_games").where("year = 2020").count() == before


def test_capped_pages_keep_the_total_and_next_link_of_their_range(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    whole = {r.file_path: r for r in yearly.extract_year(spark, root, 2024, out=str(tmp_path / "all")).collect()}
    capped = yearly.extract_year(spark, root, 2024, max_pages=2, out=str(tmp_path / "cut")).collect()
    assert sorted(r.file_path for r in capped) == sorted(whole)[:2]
    assert all(r == whole[r.file_path] for r in capped)


def test_refresh_year_runs_stages_in_order(spark, data_dir):
    rows = yearly.refresh_year(spark, str(data_dir / "sf0.001"), 2024, max_pages=3).collect()
    stages = [r.stage for r in rows]
    assert stages[0] == "extract" and rows[0].detail == 3
    assert stages == ["extract", "process", "load", "build_marts"][: len(stages)]
    assert all(r.status == "ok" for r in rows[:-1])


def test_refresh_year_end_to_end_on_clean_data(spark, tmp_path):
    """A made-up clean catalog: every stage passes and all five marts are built."""
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from shelfspark import schemas
    from shelfspark.plans import loads

    def arrow(schema):
        return pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    games = []
    for i in range(1, 13):
        games.append({
            "game_id": i, "name": f"Game {i}", "released": f"2024-0{1 + i % 9}-1{i % 9}", "rating": (i % 5) * 1.0,
            "ratings_count": i, "added": 10 * i, "playtime": i, "metacritic": 50 + i,
            "updated": ts, "genres": [{"id": 1 + i % 3, "name": f"Genre {1 + i % 3}"}],
            "platforms": [{"platform": {"id": 4, "name": "PC"}}, {"platform": {"id": 7 if i % 2 else 187, "name": "Console"}}],
            "stores": [{"store": {"id": 1}}],
        })
    root = tmp_path / "tables"
    root.mkdir()
    pq.write_table(pa.Table.from_pylist(games, schema=arrow(schemas.CATALOG_VERSIONS)), str(root / "catalog_versions.parquet"))
    pq.write_table(pa.Table.from_pylist([], schema=arrow(schemas.PAGE_FILES)), str(root / "page_files.parquet"))
    wh = loads.fresh_warehouse(spark)
    rows = yearly.refresh_year_in(spark, str(root), wh, str(tmp_path / "landing"), 2024)
    assert [(r[1], r[2]) for r in rows] == [("extract", "ok"), ("process", "ok"), ("load", "ok")]
    assert yearly.marts_stage(wh, 2024) == (2024, "build_marts", "ok", 5)
    assert wh.table("games_by_genre").count() == 3
    assert sum(r.games_count for r in wh.table("games_by_year").collect()) == 12


def _arrow_type(t):
    import pyarrow as pa
    from pyspark.sql import types as T

    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.StringType):
        return pa.string()
    if isinstance(t, T.DoubleType):
        return pa.float64()
    if isinstance(t, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(t, T.ArrayType):
        return pa.list_(_arrow_type(t.elementType))
    if isinstance(t, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in t.fields])
    raise TypeError(t)
