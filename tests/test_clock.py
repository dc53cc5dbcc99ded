from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from shoptally.functions import clock
from shoptally.functions.clock import TimeRange, utc
from shoptally.schemas import STRING, TIMESTAMP, struct_of
from tests.builders import create_df
from tests.compare import collect_rows

VALID_TIMESTAMPS = {
    "2025-10-15T10:05:30Z": "2025-10-15 10:05:30",
    "2025-10-15 10:05:30": "2025-10-15 10:05:30",
    "2025-10-15T10:05:59.999999999": "2025-10-15 10:05:59",
    "2025-10-15T10:05:59,5Z": "2025-10-15 10:05:59",
    "2025-10-15T10:05Z": "2025-10-15 10:05:00",
    "2025-10-15T10": "2025-10-15 10:00:00",
    "2025-10-15": "2025-10-15 00:00:00",
    "2025-10-01T07:59:59+08:00": "2025-09-30 23:59:59",
    "2025-10-15T10:05:30.5+0545": "2025-10-15 04:20:30",
    "2025-10-15T10-03": "2025-10-15 13:00:00",
    "2025-10-15T10:00-00:30": "2025-10-15 10:30:00",
    "2025-10-15T10:00+23:59": "2025-10-14 10:01:00",
    "2024-02-29T00:00:00Z": "2024-02-29 00:00:00",
    "2026-03-08T02:30:00": "2026-03-08 02:30:00",
    "1969-12-31T23:59:59.9Z": "1969-12-31 23:59:59",
    "0001-01-01": "0001-01-01 00:00:00",
    "9999-12-31T23:59:59": "9999-12-31 23:59:59",
}

INVALID_TIMESTAMPS = [
    "",
    "2025",
    "10:05:30",
    "20251015",
    "2025-1-5T10:05:30",
    "2025/10/15",
    "2025-02-30T00:00:00Z",
    "2025-13-01",
    "0000-01-01",
    "0001-01-01T00:00+01:00",
    "9999-12-31T23:59-01:00",
    "2025-10-15T24:00:00",
    "2025-10-15T10:60",
    "2025-10-15T10:05:60",
    "2025-10-15T10:05.5",
    "2025-10-15T10:05:30.",
    "2025-10-15T10:05:30+24:00",
    "2025-10-15T10:05:30 UTC",
    "2025-10-15t10:05:30z",
    "2025-10-15T",
    "2025-10-15Z",
    " 2025-10-15",
    "2025-10-15\n",
    "２０２５-10-15",
]


def parse_event_times(spark, raw_timestamps):
    df = create_df(
        spark, [{"text": text} for text in raw_timestamps], struct_of(text=STRING)
    )
    return dict(collect_rows(df.select("text", clock.parse_event_time(col("text")))))


def test_valid_timestamps_parse_to_whole_utc_seconds(spark):
    assert parse_event_times(spark, VALID_TIMESTAMPS) == {
        text: utc(time) for text, time in VALID_TIMESTAMPS.items()
    }


def test_invalid_timestamps_parse_to_null(spark):
    assert parse_event_times(spark, INVALID_TIMESTAMPS) == dict.fromkeys(
        INVALID_TIMESTAMPS
    )


@pytest.mark.parametrize(
    ("time", "minute", "day", "month"),
    [
        ("2025-10-15 10:05:30", "2025-10-15 10:05", date(2025, 10, 15), 202510),
        ("2026-04-01 00:00:00", "2026-04-01 00:00", date(2026, 4, 1), 202604),
        ("1969-12-31 23:59:59.5", "1969-12-31 23:59", date(1969, 12, 31), 196912),
    ],
)
def test_periods_use_utc_regardless_of_session_time_zone(
    spark, time, minute, day, month
):
    periods_df = create_df(spark, [{"t": utc(time)}], struct_of(t=TIMESTAMP)).select(
        clock.period_start("t", "minute"),
        clock.period_start("t", "month"),
        clock.utc_date("t"),
        clock.month_key("t"),
    )
    assert collect_rows(periods_df) == [
        (utc(minute), utc(f"{day:%Y-%m}-01"), day, month)
    ]


def test_time_range_months_treats_end_as_exclusive():
    assert TimeRange(utc("2025-11-30"), utc("2026-02-01")).months() == [
        202511,
        202512,
        202601,
    ]
    assert TimeRange(utc("2026-04-01T01:00+02:00"), utc("2026-04-02")).months() == [
        202603,
        202604,
    ]


def test_time_range_requires_time_zone_and_end_after_start():
    with pytest.raises(ValueError, match="time zone"):
        TimeRange(datetime(2026, 1, 1), datetime(2026, 1, 2))
    with pytest.raises(ValueError, match="after"):
        TimeRange(utc("2026-01-01"), utc("2026-01-01"))
