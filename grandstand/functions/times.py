"""Parse, format and bucket timestamps in UTC, regardless of the session time zone.

Durations are integer microseconds, so all arithmetic is exact.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamp formats sent by clients. Only "standard" is accepted unless a job enables the others.
TIME_FORMATS = {
    "standard": r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}Z\z",
    "plain": r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
    "iso": r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z",
}
STANDARD_ONLY = ("standard",)
_WINDOW_BOUND = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def parse_instant(text: str) -> datetime:
    """Parse an ISO timestamp from a setting or option, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def floor_div(dividend: Column, divisor: int | Column) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def period_number(timestamp: Column | str, length: int) -> Column:
    """Return the index of the epoch-aligned period of ``length`` that contains ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), length)


def period_start(period_index: Column, length: int) -> Column:
    """Return the start timestamp of the period at ``period_index``."""
    return F.timestamp_micros(period_index * length)


def truncate(timestamp: Column | str, length: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(length)))


def round_up(timestamp: Column | str, length: int) -> Column:
    """Return the first epoch-aligned period boundary at or after ``timestamp``, or null on overflow."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        F.try_add(micros, F.pmod(-(micros % length), F.lit(length)))
    )


def shift(timestamp: Column | str, duration: Column | int) -> Column:
    """Add ``duration`` microseconds to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MILLISECOND)


def _parse_utc(text: Column) -> Column:
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def _parse_as(text: Column, fmt: str) -> Column:
    timestamp = _parse_utc(text) if fmt == "plain" else text.try_cast("timestamp")
    if fmt == "iso":
        timestamp = F.timestamp_millis(F.unix_millis(timestamp))
    return F.when(text.rlike(TIME_FORMATS[fmt]), timestamp)


def parse_event_time(text: Column, formats: Sequence[str] = STANDARD_ONLY) -> Column:
    """Parse a client timestamp to millisecond precision. Return null unless it is valid in one of ``formats``."""
    return F.coalesce(*[_parse_as(text, fmt) for fmt in formats])


def detect_time_format(text: Column) -> Column:
    """Return the name of the first format in which ``text`` is a valid timestamp, or ``unreadable``."""
    matches = [F.when(_parse_as(text, fmt).isNotNull(), fmt) for fmt in TIME_FORMATS]
    return F.coalesce(*matches, F.lit("unreadable"))


def format_window_bound(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC without a time zone suffix, such as ``2025-05-17T23:04:05``."""
    # ``date_format`` always uses the session time zone; casting a ``timestamp_ntz`` to string does not.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    wall_clock = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.replace(wall_clock.cast("string"), F.lit(" "), F.lit("T"))


def parse_window_bound(text: Column) -> Column:
    """Parse a window bound with whole-second precision. Return null for any other string."""
    return F.when(text.rlike(_WINDOW_BOUND), _parse_utc(text))


def format_event_time(timestamp: Column | str) -> Column:
    """Format a timestamp in the standard client format, such as ``2025-05-17T23:04:05.120Z``."""
    millis = F.lpad(
        F.pmod(F.unix_millis(timestamp), F.lit(1000)).cast("string"), 3, "0"
    )
    return F.concat(
        format_window_bound(truncate(timestamp, SECOND)), F.lit("."), millis, F.lit("Z")
    )
