"""Read a paged catalog service as a Spark data source, one date range per partition.

Each partition pages through one inclusive date range by following ``next``
until it is null; a 404 ends the range successfully.  Statuses 502, 503 and
504, timeouts and connection errors are retried with waits of 2, 4, 6, 8 and
10 seconds (six attempts in all).  Any other status, or a request out of
attempts, ends the task's reading with a row that carries its ``error``: the task
itself succeeds, so Spark never sends the request again, and ``raise_failures``
stops the run.  The task also leaves a marker in the shared folder, and the others,
which look for it before each request, end in the same way.  The transport is injected: any callable taking a request dict and
returning ``(status, payload)``, so tests and replays need no live service.
Access keys are never written to rows: ``next`` URLs are stored with their
``key`` parameter redacted.
"""

from __future__ import annotations

import json
import re
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from shelfspark.session import local_path, scratch_path

#: Statuses retried before giving up.
RETRY_STATUSES = frozenset({502, 503, 504})
#: Attempts per request, the first included.
MAX_ATTEMPTS = 6
#: Seconds added to the wait after each failed attempt (2, 4, 6, ...).
BACKOFF_STEP = 2
#: Records per page.
PAGE_SIZE = 40

#: Sent with every probe and page: newest release first, the four major platforms
#: (PC, Switch, PlayStation 5, Xbox Series) and the five large stores.
FILTERS = {"ordering": "-released", "platforms": "4,7,187,186", "stores": "1,6,3,2,11"}

_KEY = re.compile(r'([?&]key=)[^&" ]*')

Transport = Callable[[dict], tuple]


class FetchFailed(RuntimeError):
    """A request that returned a non-retryable status or ran out of attempts."""

    def __init__(self, message: str, status: int | None = None):
        super().__init__(message)
        self.status = status


@dataclass
class Fetched:
    status: int
    payload: dict | None
    attempts: int
    waited_s: int


def fetch_with_retry(
    transport: Transport, request: dict, sleep: Callable[[float], None] = time.sleep, max_attempts: int = MAX_ATTEMPTS
) -> Fetched:
    """One request through the retry rules.  Returns on 200 or 404, raises otherwise."""
    waited = 0
    for attempt in range(1, max_attempts + 1):
        try:
            status, payload = transport(request)
        except (TimeoutError, ConnectionError):
            status, payload = None, None
        if status in (200, 404):
            return Fetched(status, payload if status == 200 else None, attempt, waited)
        if status is not None and status not in RETRY_STATUSES:
            raise FetchFailed(f"status {status} for {redact(json.dumps(request))}", status)
        if attempt == max_attempts:
            break
        wait = BACKOFF_STEP * attempt
        sleep(wait)
        waited += wait
    raise FetchFailed(f"gave up after {max_attempts} attempts for {redact(json.dumps(request))}", status)


def redact(text: str | None) -> str | None:
    """Replace every ``key`` URL parameter value with ``REDACTED``."""
    return None if text is None else _KEY.sub(r"\1REDACTED", text)


class StopMarker:
    """A file by which the task of a failed request tells all others to stop."""

    def __init__(self, path: str):
        self.path = path

    def set(self, reason: str) -> None:
        from pyarrow.fs import FileSystem

        files, path = FileSystem.from_uri(self.path)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        with files.open_output_stream(path) as file:
            file.write(reason.encode())

    def reason(self) -> str | None:
        """Why the others should stop, or null if they should not."""
        from pyarrow.fs import FileSystem

        files, path = FileSystem.from_uri(self.path)
        if not files.get_file_info(path).is_file:
            return None
        with files.open_input_stream(path) as file:
            return file.read().decode() or "another request failed"


class RangePartition(InputPartition):
    """The date ranges one task pages through, in order."""

    def __init__(self, ranges: list[tuple[str, str]]):
        super().__init__(ranges)
        self.ranges = ranges


class PagedReader(DataSourceReader):
    def __init__(self, ranges, page_size, transport, sleep, max_partitions=None, probe=False, stop=None):
        self.ranges, self.page_size, self.transport, self.sleep = ranges, page_size, transport, sleep
        self.max_partitions = max_partitions
        self.probe = probe
        self.stop = StopMarker(stop) if stop else None

    def partitions(self):
        """One range per task, or at most ``max_partitions`` tasks to cap concurrent requests."""
        n = min(len(self.ranges), self.max_partitions or len(self.ranges)) or 1
        groups = [[] for _ in range(n)]
        for i, r in enumerate(self.ranges):
            groups[i % n].append(tuple(r))
        return [RangePartition(g) for g in groups if g]

    def read(self, partition: RangePartition) -> Iterator[tuple]:
        for start, end, *quota in partition.ranges:
            try:
                if self.probe:
                    yield (*self._count(start, end), None)
                else:
                    for row in self._read_range(start, end, quota[0] if quota else None):
                        yield (*row, None)
            except FetchFailed as failure:
                if self.stop:
                    self.stop.set(str(failure))
                yield (start, end, None, failure.status, None, None, None, None, None, str(failure))
                return

    def _fetch(self, request: dict) -> Fetched:
        reason = self.stop.reason() if self.stop else None
        if reason:
            raise FetchFailed(reason)
        return fetch_with_retry(self.transport, request, self.sleep)

    def _count(self, start: str, end: str) -> tuple:
        """A count probe: one request with a page size of 1; a 404 here is a failure."""
        got = self._fetch({"dates": f"{start},{end}", "page": 1, "page_size": 1, **FILTERS})
        if got.status != 200:
            raise FetchFailed(f"count probe for {start},{end} answered {got.status}", got.status)
        return (start, end, 1, got.status, got.attempts, got.waited_s, (got.payload or {}).get("count"), None, None)

    def _read_range(self, start: str, end: str, quota: int | None = None) -> Iterator[tuple]:
        page = 1
        request = {"dates": f"{start},{end}", "page": page, "page_size": self.page_size, **FILTERS}
        while request is not None and (quota is None or page <= quota):
            got = self._fetch(request)
            body = got.payload or {}
            nxt = body.get("next")
            yield (
                start, end, page, got.status, got.attempts, got.waited_s,
                body.get("count"), len(body.get("results") or []),
                redact(json.dumps({**body, "next": nxt}, ensure_ascii=False)) if got.status == 200 else None,
            )
            if got.status != 200 or not nxt:
                break
            page += 1
            request = {"url": nxt, "page": page}


SCHEMA = (
    "range_start string, range_end string, page long, status long, attempts long, waited_s long, "
    "count long, n_results long, body string, error string"
)


def paged_source(transport: Transport, sleep: Callable[[float], None] = time.sleep) -> type[DataSource]:
    """A data source class bound to ``transport``; register it and read with ``format("catalog_pages")``.

    Options: ``ranges`` (JSON list of ``[start, end]`` ISO pairs, optionally with a
    third element: the most pages to fetch from that range), ``page_size``,
    ``max_partitions`` (most ranges fetched at once; default one task per range),
    ``probe`` (``true``: one count probe per range instead of its pages), ``stop`` (an unused path in a
    shared folder, where a failed request leaves its marker).
    """

    class CatalogPages(DataSource):
        @classmethod
        def name(cls) -> str:
            return "catalog_pages"

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> PagedReader:
            ranges = json.loads(self.options["ranges"])
            cap = self.options.get("max_partitions")
            probe = self.options.get("probe", "false") == "true"
            return PagedReader(
                ranges, int(self.options.get("page_size", PAGE_SIZE)), transport, sleep, int(cap) if cap else None, probe, self.options.get("stop")
            )

    return CatalogPages


def read_pages(
    spark: SparkSession, ranges: list[tuple], transport: Transport, sleep: Callable[[float], None] = time.sleep,
    page_size: int = PAGE_SIZE, max_partitions: int | None = None,
) -> DataFrame:
    """Fetch every page of every range through ``transport``, ranges in parallel (at most ``max_partitions`` at once).

    A range given as ``(start, end, quota)`` stops after ``quota`` pages.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(paged_source(transport, sleep))
    reader = (
        spark.read.format("catalog_pages")
        .option("ranges", json.dumps([list(r) for r in ranges]))
        .option("page_size", str(page_size))
        .option("stop", local_path(scratch_path(spark, "stopped")))
    )
    if max_partitions:
        reader = reader.option("max_partitions", str(max_partitions))
    return reader.load()


def raise_failures(errors: list[str | None]) -> None:
    """Stop the run if any request failed; ``errors`` are those of its rows."""
    failed = sorted({error for error in errors if error is not None})
    if failed:
        raise FetchFailed(f"{len(failed)} request(s) failed: {failed[0]}")


def probe_counts(
    spark: SparkSession, ranges: list[tuple[str, str]], transport: Transport, sleep: Callable[[float], None] = time.sleep,
    max_partitions: int | None = None,
) -> DataFrame:
    """One count probe per range, ranges in parallel: ``range_start``, ``range_end``, ``count``, ``error``."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(paged_source(transport, sleep))
    reader = spark.read.format("catalog_pages").option("ranges", json.dumps([list(r) for r in ranges])).option("probe", "true")
    reader = reader.option("stop", local_path(scratch_path(spark, "stopped")))
    if max_partitions:
        reader = reader.option("max_partitions", str(max_partitions))
    return reader.load().select("range_start", "range_end", "count", "error")


def plan_ranges_by_probing(
    spark: SparkSession, start: str, end: str, transport: Transport, cap: int = 9000,
    sleep: Callable[[float], None] = time.sleep, max_partitions: int | None = None,
) -> list[tuple[str, str, int, bool]]:
    """Split ``[start, end]`` by asking the service, one level of the halving at a time.

    Every range of a level is probed in one Spark job; empty ranges are
    dropped, ranges within ``cap`` kept, a single day over it kept and flagged,
    the rest halved for the next level.  Only the range list (at most twice
    the days in the span) is held on the driver.  Returns
    ``(start, end, records, oversized)`` in date order.
    """
    from datetime import date, timedelta

    kept: list[tuple[str, str, int, bool]] = []
    level = [(start, end)]
    while level:
        probed = probe_counts(spark, level, transport, sleep, max_partitions).collect()
        raise_failures([r["error"] for r in probed])
        counts = {(r[0], r[1]): r[2] for r in probed}
        following = []
        for lo, hi in level:
            n = counts[(lo, hi)] or 0
            if n == 0:
                continue
            if n <= cap or lo == hi:
                kept.append((lo, hi, n, n > cap))
                continue
            a, b = date.fromisoformat(lo), date.fromisoformat(hi)
            mid = a + timedelta(days=(b - a).days // 2)
            following += [(lo, mid.isoformat()), ((mid + timedelta(days=1)).isoformat(), hi)]
        level = following
    return sorted(kept)


def page_quotas(planned: list[tuple[str, str, int, bool]], max_pages: int | None, page_size: int = PAGE_SIZE) -> list[tuple]:
    """Split a run-wide page cap over planned ranges: oldest range first, each up to its page count."""
    out, left = [], max_pages
    for start, end, records, _ in sorted(planned):
        pages = -(-records // page_size)
        take = pages if left is None else min(pages, left)
        if take > 0:
            out.append((start, end, take))
        if left is not None:
            left -= take
    return out
