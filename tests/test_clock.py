"""Test that time functions return UTC results regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from hypothesis import example, given
from hypothesis import strategies as st

from tests.support.compare import collect_column_by_key, collect_rows
from tests.support.tables import create_df
from txnrisk.functions import clock
from txnrisk.schemas import STRING, TIMESTAMP, build_schema

TEN_AM_UTC = datetime(2025, 11, 1, 10, tzinfo=UTC)
TIMESTAMPS = st.datetimes(
    datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
)


@given(st.lists(TIMESTAMPS, min_size=20))
@example(
    [
        datetime(2025, 10, 5, 2, 15, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        TEN_AM_UTC,
    ]
)
def test_calendar_functions_match_python_datetime(strained, timestamps):
    columns = {
        "date": clock.utc_date("ts"),
        "week": clock.utc_week("ts"),
        "hour": clock.utc_hour("ts"),
        "hour_of_day": clock.utc_hour_of_day("ts"),
        "day_before": clock.add_duration("ts", timedelta(days=-1)),
        "seconds": clock.format_seconds("ts"),
        "iso": clock.format_iso("ts"),
        "from_seconds": clock.parse_seconds(clock.format_seconds("ts")),
        "from_iso": clock.parse_iso(clock.format_iso("ts")),
    }
    for row in collect_rows(
        create_df(
            strained, [{"ts": ts} for ts in timestamps], build_schema(ts=TIMESTAMP)
        ).withColumns(columns)
    ):
        ts = row.pop("ts")
        assert row == {
            "date": ts.date(),
            "week": ts.date() - timedelta(days=ts.weekday()),
            "hour": ts.replace(minute=0, second=0, microsecond=0),
            "hour_of_day": ts.hour,
            "day_before": ts - timedelta(days=1),
            "seconds": f"{ts:%Y-%m-%d %H:%M:%S}",
            "iso": ts.replace(tzinfo=None).isoformat() + "Z",
            "from_seconds": ts.replace(microsecond=0),
            "from_iso": ts,
        }


def test_parse_iso_accepts_only_valid_iso_timestamps(strained):
    expected = {
        "2025-11-01T10:00:00Z": TEN_AM_UTC,
        "2025-11-01 10:00:00": TEN_AM_UTC,
        "2025-11-01T12:00:00+02:00": TEN_AM_UTC,
        "2025-11-01T04:30:00-0530": TEN_AM_UTC,
        "2025-11-01T10:00:00.5": TEN_AM_UTC + timedelta(milliseconds=500),
        "2025-11-01T10:00:00.123456789Z": TEN_AM_UTC + timedelta(microseconds=123_456),
        **dict.fromkeys(
            [
                "2025-02-30T10:00:00Z",
                "2025-11-01T25:00:00Z",
                "01/11/2025",
                "now",
                "2025",
                "",
                None,
            ]
        ),
    }
    input_df = create_df(
        strained, [{"text": text} for text in expected], build_schema(text=STRING)
    )
    assert (
        collect_column_by_key(
            input_df.withColumn("ts", clock.parse_iso("text")), "text", "ts"
        )
        == expected
    )
