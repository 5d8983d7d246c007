"""Validate, parse and aggregate messages from the count log.

A published count is a running total. Updates can be duplicated or arrive out of order, so the current
value for a window and type is the maximum seen, not the sum or the most recent update.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.functions.json_text import (
    as_integer,
    as_string,
    is_json,
    build_json_object,
    extract_object_tokens,
    decode_utf8,
)
from grandstand.functions.messages import decode_utf8_lossy
from grandstand.operators.counts import WINDOW_KEY
from grandstand.plans.once import with_column_no_pushdown
from grandstand.schemas import COUNT_FIELDS, LOG_POSITION_COLUMNS


def token(name: str) -> Column:
    """Return the JSON token of a count field in a validated message, or null if the key is missing."""
    return F.col("fields")[COUNT_FIELDS.index(name)]


def validate_counts(messages: DataFrame) -> DataFrame:
    """Add ``fields``, the JSON tokens of the four count fields, and a ``complete`` flag.

    A message is complete if it is a JSON object with all four keys, regardless of their values.
    """
    parsed = with_column_no_pushdown(
        messages,
        "fields",
        extract_object_tokens(decode_utf8("msg_value"), COUNT_FIELDS),
    )
    is_complete = F.lit(True)
    for name in COUNT_FIELDS:
        is_complete &= token(name).isNotNull()
    return parsed.withColumn("complete", is_complete)


def forwarded_messages(validated: DataFrame) -> DataFrame:
    """Project complete messages to the four count fields, keeping their key, source partition and offset."""
    return validated.filter("complete").select(
        F.col("log_partition").alias("source_partition"),
        F.col("log_offset").alias("source_offset"),
        "msg_key",
        build_json_object(F.col("fields"), COUNT_FIELDS).alias("msg_value"),
    )


def rejected_messages(validated: DataFrame, *keep_cols: str) -> DataFrame:
    """Return messages that cannot be forwarded, with ``keep_cols`` first, the rejection reason and the full payload."""
    is_object = F.col("fields").isNotNull()
    reason = F.when(is_object, "missing_keys").when(
        is_json(decode_utf8("msg_value")), "not_object"
    )
    missing_keys = F.concat_ws(
        ",", *[F.when(token(name).isNull(), name) for name in COUNT_FIELDS]
    )
    return validated.filter(~F.col("complete")).select(
        *keep_cols,
        *LOG_POSITION_COLUMNS,
        reason.otherwise("invalid_json").alias("reason"),
        F.when(is_object, missing_keys).alias("missing_keys"),
        decode_utf8_lossy("msg_value").alias("value"),
    )


def parse_counts(messages: DataFrame) -> DataFrame:
    """Add the four count fields as columns (null on a type mismatch) and a ``usable`` flag.

    A usable message has string window bounds, an integer count, and a string or null emoji type.
    """
    is_string = {name: token(name).startswith('"') for name in WINDOW_KEY}
    has_valid_key = (
        is_string["window_start"]
        & is_string["window_end"]
        & (is_string["emoji_type"] | (token("emoji_type") == "null"))
    )
    return validate_counts(messages).withColumns(
        {
            **{name: as_string(token(name)) for name in WINDOW_KEY},
            "count": as_integer(token("count")),
            "usable": F.col("complete")
            & has_valid_key
            & as_integer(token("count")).isNotNull(),
        }
    )


def usable_counts(messages: DataFrame) -> DataFrame:
    """Return usable messages as typed rows with their log position."""
    return (
        parse_counts(messages)
        .filter("usable")
        .select(*LOG_POSITION_COLUMNS, "appended_at", *COUNT_FIELDS)
    )


def max_counts_per_window(
    counts: DataFrame, time_col: str = "appended_at"
) -> DataFrame:
    """Return the maximum ``count``, its earliest ``reached_at`` and the number of ``updates`` per window and type."""
    earliest_max = F.max(
        F.struct("count", (-F.unix_micros(time_col)).alias("earliness"))
    )
    aggregated = counts.groupBy(*WINDOW_KEY).agg(
        earliest_max.alias("best"), F.count("*").alias("updates")
    )
    reached_at = F.timestamp_micros(-F.col("best.earliness"))
    return aggregated.select(
        *WINDOW_KEY, "best.count", reached_at.alias("reached_at"), "updates"
    )


def current_counts(messages: DataFrame) -> DataFrame:
    """Return the current count per window and type, which is the maximum across the whole count log."""
    return (
        usable_counts(messages).groupBy(*WINDOW_KEY).agg(F.max("count").alias("count"))
    )
