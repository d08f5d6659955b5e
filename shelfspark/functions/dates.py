"""Date expressions.

Release dates arrive as text.  Only strict ``YYYY-M-D`` text that names a real
calendar day counts as a date: a bare year, a leading blank, a time suffix or
an impossible day such as ``2024-02-30`` gives null.  Spark's plain cast is
more lenient, so the shape is checked first and the parse uses ``try_`` so that
ANSI mode never raises on bad rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Accepted shape of a release date: four-digit year, one- or two-digit month and day.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: str | Column) -> Column:
    """Text to date, null unless it is strict ``YYYY-M-D`` naming a real day."""
    t = _col(text)
    return F.when(t.rlike(STRICT_DATE_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def year_start(date: str | Column) -> Column:
    """1 January of the date's year, as a date."""
    return F.trunc(_col(date), "year")


def month_ranges(year: int) -> list[tuple[str, str]]:
    """The twelve calendar months of ``year`` as inclusive ISO date pairs."""
    import calendar

    return [
        (f"{year:04d}-{m:02d}-01", f"{year:04d}-{m:02d}-{calendar.monthrange(year, m)[1]:02d}")
        for m in range(1, 13)
    ]


def utc_timestamp(text: str) -> Column:
    """A ``YYYY-MM-DD[ HH:MM:SS]`` literal read as UTC whatever the session time zone."""
    from datetime import datetime

    ts = datetime.fromisoformat(text)
    return F.expr(
        f"make_timestamp({ts.year}, {ts.month}, {ts.day}, {ts.hour}, {ts.minute}, {ts.second}, 'UTC')"
    )
