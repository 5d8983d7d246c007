from datetime import datetime

import pytest
from pyspark.sql import functions as F

from grandstand.functions import times
from grandstand.session import create_local_df

PARSE_CASES = {
    "2024-01-01T00:00:07.123Z": ("standard", "2024-01-01T00:00:07.123Z"),
    "2024-01-01T00:00:07.1Z": ("standard", "2024-01-01T00:00:07.100Z"),
    "2025-03-09T02:30:00.000Z": ("standard", "2025-03-09T02:30:00.000Z"),
    "1969-12-31T23:59:59.999Z": ("standard", "1969-12-31T23:59:59.999Z"),
    "0001-01-01T00:00:00.000Z": ("standard", "0001-01-01T00:00:00.000Z"),
    "9999-12-31T23:59:59.999Z": ("standard", "9999-12-31T23:59:59.999Z"),
    "2024-02-29 23:59:59": ("plain", "2024-02-29T23:59:59.000Z"),
    "2024-01-01T00:00:07Z": ("iso", "2024-01-01T00:00:07.000Z"),
    "1969-12-31T23:59:59.999999Z": ("iso", "1969-12-31T23:59:59.999Z"),
    "2024-01-01T05:30:07.123+05:30": ("iso", "2024-01-01T00:00:07.123Z"),
    "2024-01-01T00:00:00-18:00": ("iso", "2024-01-01T18:00:00.000Z"),
}
UNPARSEABLE_TIMESTAMPS = [
    *(
        None,
        "",
        "junk",
        "now",
        "1747522845410",
        "2024-01-01",
        "2024-01-01T00:00:07",
        "2024-01-01 00:00:07.1",
    ),
    *(
        "2024-02-30T00:00:00.000Z",
        "2024-01-01T24:00:00.000Z",
        "2024-01-01T00:00:60.000Z",
        "2024-01-01T00:00:07.Z",
    ),
    *(
        " 2024-01-01T00:00:07.123Z",
        "2024-01-01T00:00:07.123Z\n",
        "2024-01-01t00:00:07.123z",
        "٢024-01-01 00:00:07",
    ),
    *(
        "2024-01-01T00:00:00+18:01",
        "2024-01-01T00:00:00+05:60",
        "2024-01-01T00:00:07.1234567Z",
    ),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamps_are_parsed_and_formatted_in_utc_in_any_session_time_zone(
    spark, settings, zone
):
    settings("spark.sql.session.timeZone", zone)
    expected = PARSE_CASES | dict.fromkeys(UNPARSEABLE_TIMESTAMPS, ("unreadable", None))
    text = F.col("text")
    timestamp = times.parse_event_time(text, list(times.TIME_FORMATS))
    df = create_local_df(spark, [(case,) for case in expected], "text string").select(
        text,
        times.detect_time_format(text),
        times.format_event_time(timestamp),
        times.parse_event_time(text).isNotNull(),
    )
    for case, time_format, formatted, is_standard in df.collect():
        assert (time_format, formatted) == expected[case]
        assert is_standard == (time_format == "standard")


def test_window_bounds_round_trip(spark):
    timestamp = F.lit(datetime.fromisoformat("2025-03-09T02:30:05Z"))
    formatted = times.format_window_bound(timestamp)
    row = (
        spark.range(1)
        .select(formatted, times.parse_window_bound(formatted) == timestamp)
        .first()
    )
    assert tuple(row) == ("2025-03-09T02:30:05", True)


def test_floor_div_is_exact_and_rounds_toward_negative_infinity(spark):
    numbers = [-1001, -1000, -1, 0, 999, 253402300799999999]
    df = create_local_df(spark, [(n,) for n in numbers], "n bigint").select(
        "n", times.floor_div(F.col("n"), 1000)
    )
    assert dict(df.collect()) == {n: n // 1000 for n in numbers}
