"""Plan properties: co-located warehouse joins, no Python in the marts, results independent of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import marts as M
from shelfspark.operators.catalog import current_values
from shelfspark.plans import feed, loads, marts

from .conftest import plan_text, rows


def test_bucketed_warehouse_marts_join_without_shuffling_the_sides(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")  # the genres fit, the games don't
    try:
        wh = loads.fresh_warehouse(spark, str(data_dir / "sf0.001"))
        views = loads.register_views(wh)
        mart = M.genre_avg_rating(views["stg_game_genre"], views["stg_genres"], views["stg_games"])
        plan = plan_text(mart)
        assert "SortMergeJoin" in plan
        # the only shuffle left is the small per-name total
        assert plan.count("Arguments: hashpartitioning(") == 1
        assert "Bucketed: true" in plan
        got = rows(mart)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == rows(marts.genre_avg_rating(spark, str(data_dir / "sf0.001")))


def test_year_filter_prunes_warehouse_partitions(spark, data_dir):
    wh = loads.fresh_warehouse(spark, str(data_dir / "sf0.001"), ["loaded_games"])
    plan = plan_text(wh.table("loaded_games").where("year = 2024"))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan


@pytest.mark.parametrize("job", [marts.games_by_genre, marts.genre_platform_distribution, feed.catalog_diff, feed.dedup_keep_first])
def test_results_ignore_partitioning(spark, data_dir, job):
    root = str(data_dir / "sf0.001")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = rows(job(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert few == many


def _sorts(df) -> list[str]:
    """The plan's sort nodes, each with its input columns."""
    return [node for node in plan_text(df).split("\n\n") if ") Sort" in node.split("\n", 1)[0] and "SortAggregate" not in node.split("\n", 1)[0]]


def test_newest_states_are_found_without_sorting_whole_rows(spark):
    spread = [(1, f"2024-01-{day:02d}", "a", day, f"state {day}") for day in range(1, 29)]
    late = [(2, "2024-05-01", "a", 90, "new"), (2, "2024-01-01", "b", 1, "late"), (2, "2024-05-01", "b", 0, "tie")]
    without_id = [(None, "2024-01-01", "a", 91, "older"), (None, "2024-01-02", "a", 92, None), (3, None, "a", 93, "undated")]
    feed_rows = spark.createDataFrame(spread + late + without_id, "game_id long, updated string, _file string, _row long, name string")
    newest = current_values(feed_rows.withColumn("updated", F.to_timestamp("updated")), ["name"])
    assert {tuple(r) for r in newest.collect()} == {(1, "state 28"), (2, "tie"), (None, None), (3, "undated")}
    assert newest.count() == 4
    assert _sorts(newest) and not any("name#" in node for node in _sorts(newest))


def test_newest_states_hold_each_position_once(spark):
    feed_rows = spark.createDataFrame([(1, "a", 1, "x")], "game_id long, _file string, _row long, name string")
    plan = plan_text(current_values(feed_rows.withColumn("updated", F.current_timestamp()), ["name"]))
    found = [line for line in plan.splitlines() if line.startswith("Functions") and "partial_" in line]
    assert found and all(line.count("_file#") == 1 for line in found)
