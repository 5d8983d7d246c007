"""Parse log messages, files and stored rows into timestamped reaction events, in batch or streaming mode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.functions.json_text import (
    array_tokens,
    as_integer,
    as_string,
    extract_object_tokens,
    decode_utf8,
)
from grandstand.functions.messages import parse_envelope, decode_utf8_lossy
from grandstand.functions.times import SECOND, STANDARD_ONLY, parse_event_time, shift
from grandstand.plans.once import with_column_no_pushdown
from grandstand.schemas import EVENT_FIELDS, LISTED_TYPES, LOG_POSITION_COLUMNS

CLOCK_TOLERANCE_SECONDS = 5


def decode_payload(messages: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each message's ``key`` and ``value`` as strings, plus any ``extra_cols``, dropping broker metadata."""
    return messages.select(
        decode_utf8_lossy("msg_key").alias("key"),
        decode_utf8_lossy("msg_value").alias("value"),
        *extra_cols,
    )


def with_envelope(
    messages: DataFrame, payload: str = "msg_value", with_user: bool = True
) -> DataFrame:
    """Add ``envelope``, the array of events parsed from the ``payload`` column, or null if parsing fails."""
    return with_column_no_pushdown(
        messages, "envelope", parse_envelope(decode_utf8(payload), with_user)
    )


def explode_envelopes(
    parsed: DataFrame, keep_cols: Sequence[str] = (), keep_empty: bool = False
) -> DataFrame:
    """Explode envelopes into one row per event, with its ``position`` in the message and its fields as columns.

    With ``keep_empty``, a message without events produces one row with a null position.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    schema_fields = parsed.schema["envelope"].dataType.elementType.names
    events = parsed.select(*keep_cols, explode("envelope").alias("position", "event"))
    fields = [
        F.col("event")[name].alias(name)
        for name in EVENT_FIELDS
        if name in schema_fields
    ]
    return events.select(*keep_cols, "position", *fields).withColumnRenamed(
        "timestamp", "client_time"
    )


def with_event_time(
    events: DataFrame, formats: Sequence[str] = STANDARD_ONLY
) -> DataFrame:
    """Add ``event_time``, the sender's ``client_time`` parsed as a timestamp, or null if parsing fails."""
    return with_column_no_pushdown(
        events, "event_time", parse_event_time(F.col("client_time"), formats)
    )


def timed_events(
    events: DataFrame, formats: Sequence[str] = STANDARD_ONLY
) -> DataFrame:
    """Add ``event_time`` and drop events without a parseable timestamp."""
    return with_event_time(events, formats).filter(F.col("event_time").isNotNull())


def timed_log_events(
    messages: DataFrame,
    keep_cols: Sequence[str] = (),
    with_user: bool = False,
    max_ahead: int | None = None,
) -> DataFrame:
    """Extract timestamped events from log messages, retaining ``appended_at`` and ``keep_cols``.

    Malformed messages are skipped. ``max_ahead`` also drops events dated more than that many seconds
    after they were logged, since one such event would advance the watermark and make subsequent events late.
    """
    events = timed_events(
        explode_envelopes(
            with_envelope(messages, with_user=with_user), ["appended_at", *keep_cols]
        )
    )
    return (
        events
        if max_ahead is None
        else events.filter(~is_future_dated(max_ahead, "appended_at"))
    )


def is_future_dated(
    tolerance_seconds: int = CLOCK_TOLERANCE_SECONDS,
    server_time_col: str = "received_at",
) -> Column:
    """Check whether ``event_time`` is more than ``tolerance_seconds`` ahead of the server timestamp."""
    return F.col("event_time") > shift(server_time_col, tolerance_seconds * SECOND)


def is_listed() -> Column:
    """Check whether ``emoji_type`` exactly matches one of the types offered in the UI."""
    return F.col("emoji_type").isin(*LISTED_TYPES)


def accepted_activity(activity: DataFrame) -> DataFrame:
    """Convert typed activity rows to timestamped events, enforcing the gateway's three required fields."""
    has_required_fields = (
        (F.col("user_id") != 0) & (F.col("event_type") != "") & F.col("ts").isNotNull()
    )
    return activity.filter(has_required_fields).select(
        "user_id",
        F.col("event_type").alias("emoji_type"),
        F.col("ts").alias("event_time"),
    )


def well_formed_events(
    df: DataFrame, json_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse ``json_col`` and keep traceable events: a non-zero integer user ID and non-empty type and time strings."""
    fields = F.col("fields")
    events = with_column_no_pushdown(
        df, "fields", extract_object_tokens(F.col(json_col), EVENT_FIELDS)
    ).select(
        *keep_cols,
        as_integer(fields[0]).alias("user_id"),
        as_string(fields[1]).alias("emoji_type"),
        as_string(fields[2]).alias("client_time"),
    )
    return events.filter(
        (F.col("user_id") != 0)
        & (F.col("emoji_type") != "")
        & (F.col("client_time") != "")
    )


def flushed_events(messages: DataFrame) -> DataFrame:
    """Extract well-formed events from the JSON arrays logged by gateways, skipping any other elements."""
    metadata_cols = [*LOG_POSITION_COLUMNS, "appended_at"]
    elements = messages.select(
        *metadata_cols,
        F.posexplode(array_tokens(decode_utf8("msg_value"))).alias(
            "position", "element"
        ),
    )
    return well_formed_events(elements, "element", [*metadata_cols, "position"])
