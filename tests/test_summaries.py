"""Marts kept up to date by year against marts built in full."""

from __future__ import annotations

import pytest

from shelfspark.operators import normalize as N
from shelfspark.plans import loads
from shelfspark.plans.landing import year_records
from shelfspark.sources.warehouse import Warehouse

from tests.conftest import plan_text, rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_marts_after_each_load_equal_a_full_build(spark, data_dir, tables):
    root = str(data_dir / tables)
    wh = loads.fresh_warehouse(spark, root)
    for year in (2023, 2024, 2024, 2021):
        loads.load_tables_into(wh, N.build_tables(year_records(spark, root, year)), year)
        loads.update_marts(wh, year)
        full = loads.M.build_all(loads.register_views(wh))
        later = Warehouse(spark, wh.root)
        for name, mart in full.items():
            kept = later.table(name).select(*mart.columns)
            if name != "genre_avg_rating":
                assert rows(kept) == rows(mart), (name, year)
                continue
            for one, two in zip(rows(kept), rows(mart), strict=True):  # a mean may round either way at a half
                assert one[:2] == two[:2] and one[2] == pytest.approx(two[2], abs=0.0101)


def test_summaries_read_only_the_loaded_year(spark, data_dir):
    wh = loads.fresh_warehouse(spark, str(data_dir / "sf0.001"))
    plan = plan_text(loads.S.releases(wh.table("loaded_games").where("year = 2024")))
    assert "PartitionFilters: [isnotnull(year" in plan and "ReadSchema: struct<released:string>" in plan


def test_a_failed_update_leaves_the_marts(spark, data_dir, monkeypatch):
    wh = loads.fresh_warehouse(spark, str(data_dir / "sf0.001"))
    loads.update_marts(wh, 2024)
    before, version = rows(wh.table("games_by_genre")), wh.version

    def fail(*_):
        raise RuntimeError("made-up failure")

    monkeypatch.setattr(loads, "store_mart", fail)
    with pytest.raises(RuntimeError, match="made-up failure"):
        loads.update_marts(wh, 2024)
    assert wh.version == version and rows(Warehouse(spark, wh.root).table("games_by_genre")) == before
