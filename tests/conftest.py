"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from shelfspark.session import build_session

WAREHOUSE_TABLES = ["loaded_games", "loaded_game_genre", "loaded_game_platform", "genre_dim", "platform_dim"]
ALL_TABLES = WAREHOUSE_TABLES + ["catalog_versions", "page_files", "api_requests"]


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[1]))
    scratch = tempfile.mkdtemp(prefix="shelfspark-tests-")
    session = build_session(
        "local[4]",
        app_name="shelfspark-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": f"{scratch}/checkpoints"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(root) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def normalize(rows, digits: int = 6):
    out = []
    for r in rows:
        vals = []
        for x in r:
            if isinstance(x, float):
                x = round(x, digits)
            if getattr(x, "tzinfo", None) is not None:
                x = x.replace(tzinfo=None)
            vals.append(x)
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def rows(df):
    return normalize(tuple(r) for r in df.collect())


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
