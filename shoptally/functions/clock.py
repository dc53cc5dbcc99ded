"""UTC date and time utilities.

Spark's calendar functions depend on the session time zone. These helpers use epoch seconds
instead, so minute, day and month boundaries are the same in every session.
"""

from calendar import monthrange, timegm
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone
from math import ceil, floor
from time import gmtime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    overlay,
    pmod,
    regexp_extract,
    replace,
    rpad,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

SECOND = 1
MINUTE = 60
HOUR = 3600
DAY = 86400

_HH = r"(?:[01]\d|2[0-3])"
_MM = r"[0-5]\d"
_TIME_PATTERN = rf"{_HH}(?::{_MM}(?::{_MM}(?:[.,]\d+)?)?)?"
_TIMEZONE_PATTERN = rf"Z|[+-]{_HH}(?::?{_MM})?"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]{_TIME_PATTERN}(?:{_TIMEZONE_PATTERN})?)?\z"
)

_MIN_EPOCH_SECONDS = int(datetime(1, 1, 1, tzinfo=timezone.utc).timestamp())
_MAX_EPOCH_SECONDS = int(
    datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc).timestamp()
)


def floor_time(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its UTC interval of the given length."""
    epoch = unix_seconds(timestamp)
    return timestamp_seconds(epoch - pmod(epoch, lit(interval_seconds)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, truncating each to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(F.floor(unix_seconds(timestamp) / DAY).cast("int"))


def month_start(timestamp: Column | str) -> Column:
    first_day = trunc(utc_date(timestamp), "month")
    return timestamp_seconds(unix_date(first_day).cast("long") * DAY)


def month_key(timestamp: Column | str) -> Column:
    """Return the UTC month as a yyyyMM integer."""
    date = utc_date(timestamp)
    return F.year(date) * 100 + F.month(date)


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate ``timestamp`` to the UTC 'minute', 'hour', 'day' or 'month'."""
    grain_seconds = {"minute": MINUTE, "hour": HOUR, "day": DAY}
    if grain == "month":
        return month_start(timestamp)
    if grain not in grain_seconds:
        raise ValueError(f"unknown grain {grain!r}")
    return floor_time(timestamp, grain_seconds[grain])


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-8601 string to a UTC timestamp with second precision, or null if invalid.

    Missing time fields default to zero and the time zone to UTC. A plain cast is unsuitable: it
    accepts '2026' and '10:05:30', but rejects '2026-04-03T04:02Z' and a comma decimal separator.
    """
    valid_text = when(text.rlike(_ISO_TIMESTAMP_PATTERN), text)
    local_datetime = regexp_extract(valid_text, r"^.{10}(?:.[\d:]+)?", 0)
    padded = overlay(lit("0000-00-00T00:00:00Z"), local_datetime, 1)
    offset_text = regexp_extract(valid_text, r"^.{11}[^+-]*(.*)", 1)
    hhmm = rpad(replace(offset_text, lit(":")), 5, "0").cast("int")
    offset_seconds = (hhmm / 100).cast("int") * HOUR + hhmm % 100 * MINUTE
    epoch = unix_seconds(padded.try_cast("timestamp_ltz")) - offset_seconds
    return when(
        epoch.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), timestamp_seconds(epoch)
    )


def utc(text: str) -> datetime:
    """Parse an ISO-8601 string to an aware UTC datetime, treating naive input as UTC."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def month_span(month: int) -> tuple[int, int]:
    """Return the inclusive bounds of a yyyyMM month in epoch seconds."""
    year, month_of_year = divmod(month, 100)
    start_epoch = timegm((year, month_of_year, 1, 0, 0, 0))
    return start_epoch, start_epoch + monthrange(year, month_of_year)[1] * DAY - 1


def months_between(start_epoch: int, end_epoch: int) -> list[int]:
    """Return the yyyyMM months that overlap an inclusive range of epoch seconds."""
    start = gmtime(start_epoch)
    end = gmtime(end_epoch)
    month_indices = range(
        start.tm_year * 12 + start.tm_mon - 1, end.tm_year * 12 + end.tm_mon
    )
    return [index // 12 * 100 + index % 12 + 1 for index in month_indices]


def overlaps(
    spans: Iterable[tuple[int, int]], start: str, end: str | None = None
) -> Column:
    """Check whether a row's ``start`` time, or its interval up to ``end``, overlaps any span.

    The predicate supports Parquet data skipping.
    """
    predicates = [
        f"{end or start} >= timestamp_seconds({first}) AND {start} < timestamp_seconds({last + 1})"
        for first, last in spans
    ]
    return expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class TimeRange:
    """A half-open time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("a time range needs datetimes with a time zone")
        if self.start >= self.end:
            raise ValueError("a time range must end after it starts")

    def holds(self, column: str) -> Column:
        return (col(column) >= lit(self.start)) & (col(column) < lit(self.end))

    def months(self) -> list[int]:
        """Return the UTC months that overlap the range, as yyyyMM integers."""
        return months_between(
            floor(self.start.timestamp()), ceil(self.end.timestamp()) - 1
        )
