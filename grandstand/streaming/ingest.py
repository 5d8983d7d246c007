"""Ingestion streams: the gateway, the raw message tap and the event archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grandstand.operators.events import (
    decode_payload,
    explode_envelopes,
    with_envelope,
    with_event_time,
)
from grandstand.operators.gateway import (
    FLUSH_MS,
    encode_envelope_messages,
    rejected_submissions,
    validate_submissions,
)
from grandstand.schemas import LOG_POSITION_COLUMNS
from grandstand.session import cached
from grandstand.sinks.tables import AppendTable
from grandstand.sources.logs import MessageLog
from grandstand.streaming.runner import RunConfig, start_foreach_batch


def start_gateway(
    submissions: DataFrame,
    event_log: MessageLog,
    rejects: AppendTable,
    run: RunConfig,
    flush_ms: int = FLUSH_MS,
    max_events: int | None = None,
) -> StreamingQuery:
    """Validate submissions, append accepted events to the log in envelopes, and write the rest to ``rejects``.

    Envelopes are built within a micro-batch, so no events are buffered in state or lost on shutdown.
    A flush interval that spans two batches produces two envelopes.
    """

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            event_log.append(
                encode_envelope_messages(batch, flush_ms, max_events), label
            )
            rejects.append(rejected_submissions(batch), label)

    validated = validate_submissions(submissions).withColumn(
        "body", F.when(~F.col("accepted"), F.col("body"))
    )
    return start_foreach_batch(validated, write_batch, run, "gateway")


def start_tap(messages: DataFrame, tap: AppendTable, run: RunConfig) -> StreamingQuery:
    """Append every message to ``tap`` as unparsed text, with its original size in bytes."""
    decoded = decode_payload(messages, F.octet_length("msg_value").alias("value_bytes"))
    return start_foreach_batch(decoded, tap.append, run, "tap")


def start_archive(
    messages: DataFrame, archive: AppendTable, quarantine: AppendTable, run: RunConfig
) -> StreamingQuery:
    """Archive one typed row per logged event, and quarantine malformed messages intact with their log position."""
    is_malformed = F.col("envelope").isNull()

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            archive.append(
                with_event_time(explode_envelopes(batch, LOG_POSITION_COLUMNS)), label
            )
            quarantine.append(batch.filter(is_malformed).drop("envelope"), label)

    parsed = with_envelope(messages).withColumn(
        "msg_value", F.when(is_malformed, F.col("msg_value"))
    )
    return start_foreach_batch(parsed, write_batch, run, "archive")
