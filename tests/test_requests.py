"""Retry rules over the request log, and the paged source with a scripted transport."""

from __future__ import annotations

import time
import pytest
from shelfspark.sources.paged_api import FetchFailed, fetch_with_retry, read_pages

LOG_SCHEMA = (
    "request_id long, run_id string, kind string, range_start string, range_end string, page long, attempt long, "
    "requested_at timestamp, status long, error string, elapsed_ms long, result_count long"
)


def _log(spark, rows):
    import datetime as dt

    t = dt.datetime(2026, 1, 1, 10, 0, 0)
    full = [(i, run, kind, "2024-01-01", "2024-01-31", page, att, t + dt.timedelta(minutes=i * 7), st, None, 10, rc)
            for i, (run, kind, page, att, st, rc) in enumerate(rows)]
    return spark.createDataFrame(full, LOG_SCHEMA)


class Scripted:
    """A made-up service: each request url/page maps to a list of responses, served in turn."""

    def __init__(self, script):
        self.script = {k: list(v) for k, v in script.items()}

    def __call__(self, request):
        key = request.get("page")
        status = self.script[key].pop(0)
        if status == "timeout":
            raise TimeoutError("made-up timeout")
        payload = {"count": 2, "next": "https://h/api?key=secret&page=2" if key == 1 else None, "results": [{"id": key}]}
        return status, payload if status == 200 else None


def test_fetch_with_retry_rules():
    waits = []
    got = fetch_with_retry(Scripted({1: [503, "timeout", 200]}), {"page": 1}, waits.append)
    assert (got.status, got.attempts, waits) == (200, 3, [2, 4])
    waits.clear()
    with pytest.raises(FetchFailed):
        fetch_with_retry(Scripted({1: [503] * 6}), {"page": 1}, waits.append)
    assert sum(waits) == 30
    for status in (429, 500):
        with pytest.raises(FetchFailed):
            fetch_with_retry(Scripted({1: [status, 200]}), {"page": 1}, lambda s: None)


def test_paged_source_follows_next_and_ends_on_404(spark):
    df = read_pages(spark, [("2024-01-01", "2024-01-31")], Scripted({1: [200], 2: [404]}), sleep=lambda s: None)
    rows = sorted(df.collect(), key=lambda r: r.page)
    assert [(r.page, r.status) for r in rows] == [(1, 200), (2, 404)]
    assert "secret" not in rows[0].body and "key=REDACTED" in rows[0].body


class ByRange:
    """A made-up service that serves one page per range and names the range in the result."""

    def __call__(self, request):
        if "url" in request:
            return 404, None
        return 200, {"count": 1, "next": "https://h/api?page=2", "results": [{"id": request["dates"]}]}


def test_paged_source_caps_concurrent_ranges(spark):
    ranges = [(f"2024-01-{d:02d}", f"2024-01-{d:02d}") for d in range(1, 8)]
    df = read_pages(spark, ranges, ByRange(), sleep=lambda s: None, max_partitions=2)
    assert df.rdd.getNumPartitions() == 2
    got = sorted((r.range_start, r.page, r.status) for r in df.collect())
    assert got == sorted([(s, 1, 200) for s, _ in ranges] + [(s, 2, 404) for s, _ in ranges])


def test_fetched_pages_land_as_files(spark, tmp_path):
    from shelfspark.plans import yearly

    fetched = read_pages(spark, [("2024-01-01", "2024-01-31")], Scripted({1: [200], 2: [404]}), sleep=lambda s: None)
    landed = yearly.land_fetched_pages(spark, fetched, str(tmp_path / "landing"), 2024).collect()
    assert [(r.file_path, list(r.ids)) for r in landed] == [("year=2024/games_20240101_20240131_001.json", [1])]
    text = next((tmp_path / "landing").rglob("*.json")).read_text(encoding="utf-8")
    assert "secret" not in text


class DailyCounts:
    """A made-up service that knows how many records each day holds."""

    def __init__(self, daily):
        self.daily = daily

    def __call__(self, request):
        import datetime as dt

        lo, hi = (dt.date.fromisoformat(x) for x in request["dates"].split(","))
        n = sum(v for d, v in self.daily.items() if lo <= dt.date.fromisoformat(d) <= hi)
        return 200, {"count": n, "next": None, "results": []}


def test_ranges_planned_by_probing_match_the_table_plan(spark):
    from shelfspark.sources.paged_api import plan_ranges_by_probing

    daily = {f"2024-01-0{d}": n for d, n in zip(range(1, 9), [3, 0, 0, 0, 12, 0, 2, 1])}
    got = plan_ranges_by_probing(spark, "2024-01-01", "2024-01-08", DailyCounts(daily), cap=5, sleep=lambda s: None)
    assert got == [
        ("2024-01-01", "2024-01-04", 3, False),
        ("2024-01-05", "2024-01-05", 12, True),
        ("2024-01-07", "2024-01-08", 3, False),
    ]


class Catalog:
    """A made-up service over invented games: counts, pages of 2 newest first, and a next link."""

    def __init__(self, games):
        self.games = games  # (id, release day)

    def _select(self, dates):
        import datetime as dt

        lo, hi = (dt.date.fromisoformat(x) for x in dates.split(","))
        picked = [g for g in self.games if lo <= dt.date.fromisoformat(g[1]) <= hi]
        return sorted(picked, key=lambda g: (g[1], -g[0]), reverse=True)

    def __call__(self, request):
        from urllib.parse import parse_qs, urlparse

        if "url" in request:
            q = {k: v[0] for k, v in parse_qs(urlparse(request["url"]).query).items()}
            dates, page, size = q["dates"], int(q["page"]), int(q["page_size"])
        else:
            dates, page, size = request["dates"], request["page"], request["page_size"]
        rows = self._select(dates)
        chunk = rows[(page - 1) * size: page * size]
        if not chunk and page > 1:
            return 404, None
        more = page * size < len(rows)
        nxt = f"https://h/api?key=made-up&dates={dates}&page={page + 1}&page_size={size}" if more else None
        return 200, {"count": len(rows), "next": nxt, "results": [{"id": g[0], "released": g[1]} for g in chunk]}


def test_extract_from_service_plans_caps_and_lands(spark, tmp_path):
    from shelfspark.plans import yearly

    games = [(i, f"2024-0{1 + i % 3}-1{i % 7}") for i in range(1, 31)]
    service = Catalog(games)
    landed = yearly.extract_year_from_service(
        spark, 2024, service, str(tmp_path / "landing"), cap=8, max_pages=100, sleep=lambda s: None
    ).collect()
    ids = sorted(i for r in landed for i in r.ids)
    assert ids == sorted(g[0] for g in games)
    capped = yearly.extract_year_from_service(
        spark, 2024, service, str(tmp_path / "capped"), cap=8, max_pages=3, sleep=lambda s: None
    ).collect()
    assert len(capped) == 3


def test_a_refused_request_is_sent_once_and_stops_the_run(spark, tmp_path):
    log = tmp_path / "requests"

    def refuse(request):
        with open(log, "a") as file:
            file.write(f"{request['platforms']} {request['stores']} {request['ordering']}\n")
        return 429, None

    rows = read_pages(spark, [("2024-01-01", "2024-01-31")], refuse, sleep=lambda s: None).collect()
    assert [(r.status, r.error is not None) for r in rows] == [(429, True)]
    assert log.read_text() == "4,7,187,186 1,6,3,2,11 -released\n"
    from shelfspark.plans import yearly

    with pytest.raises(FetchFailed):
        yearly.extract_year_from_service(spark, 2024, refuse, str(tmp_path / "landing"), sleep=lambda s: None)
    assert len(log.read_text().splitlines()) == 2


def test_a_failed_request_stops_the_other_ranges(spark, tmp_path):
    def answer(request):  # made-up service that refuses one range and is slow for the others
        day = request["dates"][:10]
        if day == "2024-01-01":
            return 401, None
        time.sleep(0.2)
        (tmp_path / day).touch()
        return 200, {"count": 0, "next": None, "results": []}

    days = [f"2024-01-{day:02d}" for day in range(1, 31)]
    rows = read_pages(spark, [(day, day) for day in days], answer, sleep=lambda s: None, max_partitions=2).collect()
    errors = {row.error for row in rows if row.error}
    assert len(errors) == 1 and "401" in errors.pop()
    assert len(list(tmp_path.iterdir())) < 14  # the second task had 15 ranges
