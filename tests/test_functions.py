"""Column expressions: strict dates and exact half-up ratios."""

from __future__ import annotations

import datetime as dt

from shelfspark.functions.dates import strict_date, utc_timestamp


def test_strict_date(spark):
    texts = ["2024-3-5", "2024-03-05", "2024-02-30", "2024", " 2024-03-05", "2024-03-05T00:00:00", "2023-02-29",
             "2024-02-29", "2024-13-01", None]
    got = [r.d for r in spark.createDataFrame([(t,) for t in texts], "t string").select(strict_date("t").alias("d")).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, None, None, dt.date(2024, 2, 29), None, None]


def test_utc_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        epoch = spark.range(1).select(utc_timestamp("2026-03-01 00:00:00").cast("long").alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp())
