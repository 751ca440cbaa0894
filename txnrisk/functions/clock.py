"""UTC time functions. Spark's calendar functions depend on the session time zone; these use epoch time instead."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.values import ColumnOrName, as_column

_DATE = r"\A\d{4}-\d\d-\d\d"
_DATE_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def now(as_of: datetime | None = None) -> Column:
    """Return the processing time, constant within a micro-batch, or the fixed timestamp `as_of` for replays."""
    return F.current_timestamp() if as_of is None else F.lit(as_of)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def add_duration(ts: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration to `ts`. Adding an interval instead would be affected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def period_start(ts: ColumnOrName, duration: timedelta) -> Column:
    """Truncate `ts` to the start of its epoch-aligned period of the given duration."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def utc_hour(ts: ColumnOrName) -> Column:
    return period_start(ts, timedelta(hours=1))


def utc_date(ts: ColumnOrName) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def utc_week(ts: ColumnOrName) -> Column:
    """Return the Monday of the UTC week containing `ts`."""
    return F.trunc(utc_date(ts), "week")


def utc_hour_of_day(ts: ColumnOrName) -> Column:
    return (F.pmod(F.unix_seconds(ts), F.lit(86_400)) / 3_600).cast("int")


def format_seconds(ts: ColumnOrName) -> Column:
    """Format `ts` as `yyyy-MM-dd HH:mm:ss` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")


def parse_seconds(text: ColumnOrName) -> Column:
    """Parse the output of `format_seconds`; return null for other formats and invalid timestamps."""
    text = as_column(text)
    return F.when(
        text.rlike(_DATE + r" \d\d:\d\d:\d\d\z"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def format_iso(ts: ColumnOrName) -> Column:
    """Format `ts` as ISO-8601 in UTC, e.g. `2025-11-01T10:00:00.123456Z`, omitting fractional seconds if zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(
        micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise("")
    return F.concat(
        F.replace(format_seconds(ts), F.lit(" "), F.lit("T")), fraction, F.lit("Z")
    )


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 date or timestamp, assuming UTC if it has no offset; return null for any other input."""
    text = as_column(text)
    text_with_zone = (
        F.when(text.rlike(_DATE_TIME + _ZONE + r"\z"), text)
        .when(text.rlike(_DATE_TIME + r"\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(_DATE + r"\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp")
