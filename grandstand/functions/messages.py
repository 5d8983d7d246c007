"""Wire formats for reaction events, count messages and viewer feed lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from grandstand.functions.json_text import as_text, parse_records
from grandstand.schemas import COUNT_FIELDS

_KEEP_NULLS = {"ignoreNullFields": "false"}


def decode_utf8_lossy(payload_col: str) -> Column:
    """Decode the bytes in ``payload_col`` as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(payload_col).cast("string"))


def parse_envelope(text: Column, with_user: bool = True) -> Column:
    """Parse a message containing a single event or an array of events; null if malformed.

    Counting does not need ``user_id``, so it can disable ``with_user`` to reduce parsing cost.
    """
    user_fields = {"user_id": "int"} if with_user else {}
    return parse_records(
        text, {**user_fields, "emoji_type": "string", "timestamp": "string"}
    )


def event_json() -> Column:
    """Serialize the ``user_id``, ``emoji_type`` and ``client_time`` columns as a JSON event, preserving nulls."""
    return F.to_json(
        F.struct("user_id", "emoji_type", F.col("client_time").alias("timestamp")),
        _KEEP_NULLS,
    )


def count_json() -> Column:
    """Serialize the four count columns as a JSON count message, preserving nulls."""
    return F.to_json(F.struct(*COUNT_FIELDS), _KEEP_NULLS)


def count_key() -> Column:
    """Build a count message's partition key, which preserves ordering per window and emoji type on the broker."""
    return F.to_json(F.struct("window_start", "emoji_type"), _KEEP_NULLS)


def feed_label(type_token: Column) -> Column:
    """Format a message's feed line from the JSON token of its ``emoji_type``."""
    return F.concat(
        F.lit("Emoji: "), F.coalesce(as_text(type_token), F.lit("undefined"))
    )
