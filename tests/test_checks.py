"""Quality checks: golden keys, DuckDB statements of each report, and the staging test report."""

from __future__ import annotations

import pytest
from shelfspark.plans import checks

from .conftest import duck, normalize, rows

CHECK_SQL = {
    "check_unique_key": checks.CHECK_UNIQUE_KEY_SQL,
    "check_not_null": checks.CHECK_NOT_NULL_SQL,
    "check_unique_values": checks.CHECK_UNIQUE_VALUES_SQL,
    "check_release_dates": checks.CHECK_RELEASE_DATES_SQL,
    "check_orphan_links": checks.CHECK_ORPHAN_LINKS_SQL,
    "check_not_empty": checks.CHECK_NOT_EMPTY_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECK_SQL))
def test_check_matches_sql(spark, data_dir, scale, name):
    root = data_dir / scale
    assert rows(getattr(checks, name)(spark, str(root))) == normalize(duck(root).execute(CHECK_SQL[name]).fetchall())


def test_staging_tests_agree_with_parts(spark, data_dir):
    root = str(data_dir / "sf0.01")
    report = {(r.view_name, r.column_name, r.test): r.failures for r in checks.staging_tests(spark, root).collect()}
    assert len(report) == 10
    nulls = {(r.view_name, r.column_name): r.nulls for r in checks.check_not_null(spark, root).collect()}
    for (view, col), n in nulls.items():
        assert report[(view, col, "not_null")] == n
    repeated = checks.check_unique_values(spark, root).collect()
    for view, col in checks.UNIQUE_TESTS:
        assert report[(view, col, "unique")] == sum(1 for r in repeated if r.view_name == view)


def test_profile_games(spark, data_dir):
    import pyarrow.parquet as pq

    root = data_dir / "odd"
    pdf = pq.read_table(f"{root}/loaded_games.parquet").to_pandas()
    got = {r.column_name: (r.nulls, r.distinct_values) for r in checks.profile_games(spark, str(root)).collect()}
    assert got == {c: (int(pdf[c].isna().sum()), int(pdf[c].dropna().nunique())) for c in pdf.columns}
