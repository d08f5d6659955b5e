"""Warehouse loads: reload, delete, create and merge, each rerun-safe."""

from __future__ import annotations

import pytest

from shelfspark.session import scratch_path
from shelfspark.sources.warehouse import Warehouse


def _wh(spark):
    return Warehouse(spark, scratch_path(spark, "test-warehouse"))


def _games(spark, rows):
    return spark.createDataFrame(rows, "game_id long, name string, year long")


def test_reload_partition_replaces_one_year_and_is_idempotent(spark):
    wh = _wh(spark)
    wh.create("loaded_games", _games(spark, [(9, "i", 2023), (1, "a", 2024), (2, "b", 2024)]))
    fresh = spark.createDataFrame([(2, "B"), (3, "c")], "game_id long, name string")
    for _ in range(2):
        wh.reload_partition("loaded_games", 2024, fresh)
        assert sorted(tuple(r) for r in wh.table("loaded_games").collect()) == [(2, "B", 2024), (3, "c", 2024), (9, "i", 2023)]
    wh.reload_partition("loaded_games", 2024, fresh.limit(0))
    assert sorted(tuple(r) for r in wh.table("loaded_games").collect()) == [(9, "i", 2023)]


def test_delete_partition_and_missing_table(spark):
    wh = _wh(spark)
    wh.delete_partition("loaded_games", 2024)
    assert not wh.exists("loaded_games")
    wh.create("loaded_games", _games(spark, [(9, "i", 2023), (1, "a", 2024)]))
    wh.delete_partition("loaded_games", 2024)
    wh.delete_partition("loaded_games", 2024)
    assert [tuple(r) for r in wh.table("loaded_games").collect()] == [(9, "i", 2023)]


def test_append_creates_then_keeps_rows(spark):
    wh = _wh(spark)
    wh.append("loaded_games", _games(spark, [(1, "a", 2024)]))
    wh.append("loaded_games", _games(spark, [(1, "a", 2024)]))
    assert wh.table("loaded_games").count() == 2


def test_create_dimension_distinct_rows_only_when_absent(spark):
    wh = _wh(spark)
    src = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b")], "genre_id long, name string")
    assert wh.create_dimension("genre_dim", src, "genre_id", ["name"])
    assert sorted(tuple(r) for r in wh.table("genre_dim").collect()) == [(1, "a"), (1, "b")]
    assert not wh.create_dimension("genre_dim", src, "genre_id", ["name"])


def test_merge_dimension(spark):
    wh = _wh(spark)
    wh.create("genre_dim", spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "x")], "genre_id long, name string"))
    src = spark.createDataFrame([(2, "B"), (3, None), (4, "d"), (4, "d"), (None, "x")], "genre_id long, name string")
    wh.merge_dimension("genre_dim", src, "genre_id", ["name"])
    got = sorted((tuple(r) for r in wh.table("genre_dim").collect()), key=lambda r: (r[0] is None, r[0] or 0))
    assert got == [(1, "a"), (2, "B"), (3, None), (4, "d"), (None, "x"), (None, "x")]
    assert not [t for t in spark.catalog.listTables(wh.database) if t.name.startswith("_")]


def test_load_year_is_idempotent(spark, data_dir):
    from shelfspark.plans import loads

    root = str(data_dir / "sf0.001")
    wh = loads.fresh_warehouse(spark, root)
    from shelfspark.plans.landing import year_records

    records = year_records(spark, root, 2024)

    def state():
        facts = sorted(tuple(r) for r in wh.row_counts(["loaded_games", "loaded_game_genre", "loaded_game_platform"]).collect())
        # rows with a null id never match a merge, so each load adds them again; compare keyed rows
        dims = {t: sorted(tuple(r) for r in wh.table(t).where(f"{k} IS NOT NULL").collect())
                for t, k in (("genre_dim", "genre_id"), ("platform_dim", "platform_id"))}
        return facts, dims

    loads.load_year_into(wh, records, 2024)
    first = state()
    loads.load_year_into(wh, records, 2024)
    assert state() == first
    games_2024 = wh.table("loaded_games").where("year = 2024").count()
    assert games_2024 == records.select("game_id").distinct().count()


def test_dimension_jobs_against_python(spark, data_dir):
    import datetime as dt

    import pyarrow.parquet as pq

    from shelfspark.plans import loads

    root = data_dir / "odd"
    cv = pq.read_table(f"{root}/catalog_versions.parquet").to_pylist()
    pairs = {(g["id"], g["name"]) if g else (None, None) for r in cv for g in (r["genres"] or [])}
    got = {tuple(r) for r in loads.create_dimension(spark, str(root)).collect()}
    assert got == pairs

    lo = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    source = {}
    for r in cv:
        ts = r["updated"] if r["updated"].tzinfo else r["updated"].replace(tzinfo=dt.timezone.utc)
        if not lo <= ts < hi:
            continue
        for p in r["platforms"] or []:
            plat = (p or {}).get("platform") or {}
            key, name = plat.get("id"), plat.get("name")
            if name is not None:
                source[key] = max(source.get(key) or name, name)
            else:
                source.setdefault(key, None)
    target = pq.read_table(f"{root}/platform_dim.parquet").to_pylist()
    known = {t["platform_id"] for t in target if t["platform_id"] is not None}
    want = [(t["platform_id"], source[t["platform_id"]] if t["platform_id"] in source and t["platform_id"] is not None else t["name"]) for t in target]
    want += [(k, v) for k, v in source.items() if k is None or k not in known]
    got = [tuple(r) for r in loads.merge_dimension(spark, str(root)).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or "")
    assert sorted(got, key=key) == sorted(want, key=key)


def test_views_show_later_changes(spark, data_dir):
    from shelfspark.plans import loads

    wh = loads.fresh_warehouse(spark, str(data_dir / "sf0.001"))
    views = loads.register_views(wh)
    before = views["stg_game_genre"].count()
    wh.append("loaded_game_genre", spark.createDataFrame([(1, 2, 2030)], "game_id long, genre_id long, year long"))
    assert spark.table(wh.name("stg_game_genre")).count() == before + 1


def test_load_year_counts_brute_force(spark, data_dir):
    import pyarrow.parquet as pq

    from shelfspark.plans import landing, loads

    root = data_dir / "sf0.01"
    got = {(r.table_name, r.year): r.rows for r in loads.load_year(spark, str(root)).collect()}
    for table, built in (("loaded_games", landing.build_games), ("loaded_game_genre", landing.build_game_genre),
                         ("loaded_game_platform", landing.build_game_platform)):
        old = pq.read_table(f"{root}/{table}.parquet").to_pylist()
        years = {}
        for r in old:
            years[r["year"]] = years.get(r["year"], 0) + 1
        years[2024] = built(spark, str(root)).count()
        assert {y: n for (t, y), n in got.items() if t == table} == {y: n for y, n in years.items() if n}
    dims = {t: n for (t, y), n in got.items() if y is None}
    assert set(dims) == {"genre_dim", "platform_dim"}


def test_a_failed_write_leaves_the_old_rows_and_a_rerun_repairs_it(spark):
    from pyspark.sql import functions as F

    wh = _wh(spark)
    wh.create("genre_dim", spark.createDataFrame([(1, "a"), (2, "b")], "genre_id long, name string"))
    source = spark.createDataFrame([(2, "B"), (3, "c")], "genre_id long, name string")
    broken = source.withColumn("name", F.when(F.col("genre_id") == 3, F.raise_error(F.lit("made-up failure"))).otherwise("x"))
    for write in (lambda df: wh.replace("genre_dim", df), lambda df: wh.merge_dimension("genre_dim", df, "genre_id", ["name"])):
        with pytest.raises(Exception, match="made-up failure"):
            write(broken)
        assert sorted(tuple(r) for r in wh.table("genre_dim").collect()) == [(1, "a"), (2, "b")]
    wh.merge_dimension("genre_dim", source, "genre_id", ["name"])
    assert sorted(tuple(r) for r in wh.table("genre_dim").collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_a_warehouse_opens_again_from_its_folder(spark):
    root = scratch_path(spark, "test-warehouse")
    first = Warehouse(spark, root)
    first.create("loaded_games", _games(spark, [(1, "a", 2023), (2, "b", 2024), (3, "c", 2025)]))
    first.delete_partition("loaded_games", 2025)
    again = Warehouse(spark, root)  # another database, as in another session
    again.reload_partition("loaded_games", 2024, spark.createDataFrame([(4, "d")], "game_id long, name string"))
    assert sorted(tuple(r) for r in Warehouse(spark, root).table("loaded_games").collect()) == [(1, "a", 2023), (4, "d", 2024)]


TABLES = ["loaded_games", "loaded_game_genre", "loaded_game_platform", "genre_dim", "platform_dim"]


def test_a_load_that_fails_at_any_table_leaves_all_tables_as_they_were(spark, data_dir):
    from pyspark.sql import functions as F

    from shelfspark.operators import normalize as N
    from shelfspark.plans.landing import year_records
    from shelfspark.plans.loads import fresh_warehouse, load_tables_into

    root = str(data_dir / "sf0.001")
    wh = fresh_warehouse(spark, root)
    before = {t: wh.table(t).exceptAll(wh.table(t).limit(0)).count() for t in TABLES}
    built = N.build_tables(year_records(spark, root, 2024))
    for name in built:
        # a made-up fault in the writing stage: it comes after the shuffle that deals rows to files
        fault = F.when(F.rand() >= 0, F.raise_error(F.lit("made-up failure")))
        broken = built[name].withColumn(built[name].columns[1], fault.cast(built[name].dtypes[1][1]))
        with pytest.raises(Exception, match="made-up failure"):
            load_tables_into(wh, built | {name: broken}, 2024)
        for opened in (wh, Warehouse(spark, wh.root)):
            assert opened.version == 0 and {t: opened.table(t).count() for t in TABLES} == before
    load_tables_into(wh, built, 2024)
    assert wh.version == 1 and Warehouse(spark, wh.root).table("loaded_games").where("year = 2024").count() == built["games"].count()
    old = Warehouse(spark, wh.root, version=0)
    assert {t: old.table(t).count() for t in TABLES} == before
    with pytest.raises(ValueError, match="no version 7"):
        Warehouse(spark, wh.root, version=7)


def test_a_later_session_finds_the_marts_of_a_refresh(spark, tmp_path):
    from shelfspark.plans.loads import build_marts

    folder = str(tmp_path / "warehouse")
    games = spark.createDataFrame(
        [(1, "a", "2024-02-03", 4.0, 1, 5, 1, 9, 2024)],
        "game_id long, name string, released string, rating double, ratings_count long, added long, playtime long, metacritic long, year long",
    )
    links = "game_id long, {0}_id long, year long"
    Warehouse(spark, folder).seed({
        "loaded_games": games,
        "loaded_game_genre": spark.createDataFrame([(1, 3, 2024)], links.format("genre")),
        "loaded_game_platform": spark.createDataFrame([(1, 4, 2024)], links.format("platform")),
        "genre_dim": spark.createDataFrame([(3, "Puzzle")], "genre_id long, name string"),
        "platform_dim": spark.createDataFrame([(4, "PC")], "platform_id long, name string"),
    })
    assert build_marts(spark, "", folder).where("kind = 'mart'").count() == 5
    later = Warehouse(spark.newSession(), folder)
    assert [tuple(r) for r in later.table("games_by_genre").collect()] == [("Puzzle", 1)]
    assert later.table("games_by_year").count() == 1
