"""Gateway request handling: validation, responses and batching into envelopes."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grandstand.functions.json_text import (
    as_text,
    is_truthy,
    is_json,
    build_json_object,
    extract_object_tokens,
    starts_with_bracket,
)
from grandstand.functions.messages import event_json
from grandstand.functions.times import MILLISECOND, shift, truncate
from grandstand.plans.once import with_column_no_pushdown
from grandstand.schemas import EVENT_COLUMNS, EVENT_FIELDS

FLUSH_MS = 500

# HTTP status codes and response messages returned by the gateway.
OK = 200
REFUSED = 400
RECEIVED = "Emoji received"
MISSING_FIELDS = "Missing required fields"
INVALID_JSON = "Invalid JSON"


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Add ``fields``, the JSON tokens of the three event fields, and an ``accepted`` flag.

    A body is accepted if it is a JSON object and none of the three fields is missing, null, false, zero
    or empty. Types and timestamps are not validated here, for forward compatibility with new clients.
    """
    parsed = with_column_no_pushdown(
        submissions, "fields", extract_object_tokens(F.col("body"), EVENT_FIELDS)
    )
    field_checks = [is_truthy(F.col("fields")[i]) for i in range(len(EVENT_FIELDS))]
    return parsed.withColumn("accepted", reduce(and_, field_checks))


def field_text_columns(condition: Column | None = None) -> list[Column]:
    """Return a validated submission's three fields as string columns, null where a given ``condition`` is not met."""
    fields = (
        F.col("fields") if condition is None else F.when(condition, F.col("fields"))
    )
    return [as_text(fields[i]).alias(name) for i, name in enumerate(EVENT_COLUMNS)]


def accepted_event_json() -> Column:
    """Build the JSON event for an accepted submission from only its three event fields, unmodified."""
    return F.when(F.col("accepted"), build_json_object(F.col("fields"), EVENT_FIELDS))


def with_response(validated: DataFrame) -> DataFrame:
    """Add the HTTP ``status`` and response ``message`` returned to the client."""
    body, accepted = F.col("body"), F.col("accepted")
    is_parseable = (
        body.isNull()
        | (body == "")
        | F.col("fields").isNotNull()
        | (starts_with_bracket(body, "[") & is_json(body))
    )
    return validated.withColumns(
        {
            "status": F.when(accepted, OK).otherwise(REFUSED),
            "message": F.when(accepted, RECEIVED)
            .when(is_parseable, MISSING_FIELDS)
            .otherwise(INVALID_JSON),
        }
    )


def rejected_submissions(validated: DataFrame) -> DataFrame:
    """Return rejected requests with their full body and rejection reason."""
    rejected = with_response(validated.filter(~F.col("accepted")))
    return rejected.select(
        "seq",
        "gateway_id",
        "received_at",
        "status",
        F.col("message").alias("reason"),
        "body",
    )


def batch_envelopes(
    validated: DataFrame, flush_ms: int = FLUSH_MS, max_events: int | None = None
) -> DataFrame:
    """Batch accepted events into one JSON array per gateway and flush period, in arrival order.

    Envelope size is unbounded by default. For brokers with a message size limit, ``max_events`` splits each envelope
    into consecutive chunks of at most that many events, numbered from 1 in an additional ``part`` column.
    """
    if flush_ms < 1 or (max_events is not None and max_events < 1):
        raise ValueError(
            f"Expected a positive flush period and envelope size, got {flush_ms} and {max_events}"
        )
    start = truncate("received_at", flush_ms * MILLISECOND)
    group_keys = ["gateway_id", "period_start", "period_end"]
    period_bounds = {
        "period_start": start,
        "period_end": shift(start, flush_ms * MILLISECOND),
    }
    events = validated.filter("accepted").withColumns(period_bounds)
    if max_events:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy("received_at", "seq")
        )
        events = events.withColumn("part", F.ceil(row_number / max_events))
        group_keys = [*group_keys, "part"]
    arrival = F.struct("received_at", "seq", accepted_event_json().alias("event"))
    batches = events.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(arrival)).alias("arrivals")
    )
    return batches.select(
        *group_keys,
        F.size("arrivals").cast("bigint").alias("events"),
        F.element_at("arrivals", 1)["seq"].alias("first_seq"),
        F.element_at("arrivals", -1)["seq"].alias("last_seq"),
        F.concat(F.lit("["), F.array_join("arrivals.event", ","), F.lit("]")).alias(
            "envelope"
        ),
    )


def encode_envelope_messages(
    validated: DataFrame, flush_ms: int = FLUSH_MS, max_events: int | None = None
) -> DataFrame:
    """Encode ``batch_envelopes`` output as unkeyed log messages, timestamped at the end of their flush period."""
    envelopes = batch_envelopes(validated, flush_ms, max_events)
    return envelopes.withColumnsRenamed(
        {"envelope": "msg_value", "period_end": "appended_at"}
    )


def encode_event_messages(events: DataFrame, sent_at: Column) -> DataFrame:
    """Encode typed events as unkeyed log messages of one JSON object each, without validation."""
    return events.select(
        sent_at.alias("appended_at"),
        F.lit(1).cast("bigint").alias("events"),
        event_json().alias("msg_value"),
    )


def union_producers(**producers: DataFrame) -> DataFrame:
    """Union messages from several producers into one log, tagging each with its producer's name."""
    tagged = [
        messages.select(
            F.lit(name).alias("producer"), "appended_at", "events", "msg_value"
        )
        for name, messages in producers.items()
    ]
    return reduce(DataFrame.unionByName, tagged)
