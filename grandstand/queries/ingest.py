"""Queries for ingesting requests into the event log: validation, envelopes, producers and load testing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.functions.messages import decode_utf8_lossy
from grandstand.functions.times import parse_event_time
from grandstand.jobs.answers import write_submission_responses
from grandstand.operators import gateway
from grandstand.queries import sql
from grandstand.queries.playback import make_drain_config
from grandstand.session import new_scratch_path
from grandstand.sinks.tables import AppendTable, SnapshotTable
from grandstand.sources.logs import ParquetLog
from grandstand.sources.synthetic import generate_events_like
from grandstand.sources.tables import read_table, stream_table
from grandstand.streaming.ingest import start_gateway
from grandstand.streaming.runner import start_foreach_batch

_ENVELOPE_COLUMNS = ("gateway_id", "period_start", "events", "first_seq", "last_seq")
_FIELD_COLUMNS = {
    "user_id": "user_id",
    "emoji_type": "emoji_type",
    "timestamp": "client_time",
}


def _read_validated_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gateway.validate_submissions(read_table(spark, sf_dir, "submissions"))


def _fields_sql(shown: str = "true") -> str:
    return ", ".join(
        f"CASE WHEN {shown} THEN coalesce(doc ->> '$.{key}', CAST(doc -> '$.{key}' AS VARCHAR)) END AS {name}"
        for key, name in _FIELD_COLUMNS.items()
    )


_ANSWER_SQL = """
    CASE WHEN accepted THEN 200 ELSE 400 END AS status,
    CASE WHEN accepted THEN 'Emoji received'
         WHEN coalesce(body, '') = '' OR json_type(doc) IN ('OBJECT', 'ARRAY') THEN 'Missing required fields'
         ELSE 'Invalid JSON' END AS message"""


def project_event_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each submission to its sequence number and three event fields as strings (null if missing)."""
    return _read_validated_submissions(spark, sf_dir).select(
        "seq", *gateway.field_text_columns()
    )


PROJECT_EVENT_FIELDS_SQL = f"SELECT seq, {_fields_sql()} FROM {sql.SUBMISSIONS}"


def filter_required_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the submissions that have all three required event fields."""
    return (
        _read_validated_submissions(spark, sf_dir)
        .filter("accepted")
        .select("seq", "gateway_id", "body")
    )


FILTER_REQUIRED_FIELDS_SQL = (
    f"SELECT seq, gateway_id, body FROM {sql.SUBMISSIONS} WHERE accepted"
)


def tag_ingest_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the HTTP response for each submission: status, message and the accepted event as JSON."""
    responses = gateway.with_response(_read_validated_submissions(spark, sf_dir))
    return responses.select(
        "seq", "status", "message", gateway.accepted_event_json().alias("data")
    )


TAG_INGEST_OUTCOME_SQL = f"SELECT seq, {_ANSWER_SQL}, CASE WHEN accepted THEN event END AS data FROM {sql.SUBMISSIONS}"


def submission_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the gateway response for every submission, also recording rejected ones in a rejects table."""
    scratch_dir = new_scratch_path(spark, "answers")
    outputs = SnapshotTable(f"{scratch_dir}/answers"), SnapshotTable(
        f"{scratch_dir}/rejects"
    )
    return write_submission_responses(
        read_table(spark, sf_dir, "submissions"), *outputs
    )


SUBMISSION_OUTCOMES_SQL = (
    f"SELECT seq, {_ANSWER_SQL}, {_fields_sql('accepted')} FROM {sql.SUBMISSIONS}"
)


def batch_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group accepted submissions into one JSON array per gateway and 500 ms window, in batch mode."""
    return gateway.batch_envelopes(_read_validated_submissions(spark, sf_dir)).drop(
        "period_end"
    )


BATCH_ENVELOPES_SQL = f"""
    SELECT gateway_id, make_timestamp({sql.floor_to("epoch_us(received_at)", 500_000)}) AS period_start,
           count(*) AS events, first(seq ORDER BY received_at, seq) AS first_seq,
           last(seq ORDER BY received_at, seq) AS last_seq,
           '[' || string_agg(event, ',' ORDER BY received_at, seq) || ']' AS envelope
    FROM {sql.SUBMISSIONS} WHERE accepted GROUP BY ALL"""


def gateway_ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream submissions through the gateway and return the envelopes written to the event log."""
    scratch_dir = new_scratch_path(spark, "gateway")
    event_log = ParquetLog(f"{scratch_dir}/event_log")
    rejects = AppendTable(f"{scratch_dir}/rejects")
    start_gateway(
        stream_table(spark, sf_dir, "submissions"),
        event_log,
        rejects,
        make_drain_config(scratch_dir),
    ).awaitTermination()
    return event_log.read(spark).select(
        *_ENVELOPE_COLUMNS, decode_utf8_lossy("msg_value").alias("envelope")
    )


GATEWAY_INGEST_JOB_SQL = BATCH_ENVELOPES_SQL


def union_producers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union gateway envelope messages with stored reactions replayed without validation."""
    return gateway.union_producers(
        gateway=gateway.encode_envelope_messages(
            _read_validated_submissions(spark, sf_dir)
        ),
        direct=gateway.encode_event_messages(
            read_table(spark, sf_dir, "reactions"), F.col("received_at")
        ),
    )


UNION_PRODUCERS_SQL = f"""
    SELECT 'gateway' AS producer, period_start + INTERVAL 500 MILLISECOND AS appended_at, events, envelope AS msg_value
    FROM ({BATCH_ENVELOPES_SQL})
    UNION ALL SELECT 'direct', make_timestamp(epoch_us(received_at)), 1, {sql.REACTION_JSON} FROM reactions"""


def merged_producer_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the messages from both producers to one event log and return its contents."""
    event_log = ParquetLog(new_scratch_path(spark, "merged-log"))
    event_log.append(union_producers(spark, sf_dir), "producers")
    return event_log.read(spark).select(
        "producer",
        F.col("appended_at").alias("sent_at"),
        "events",
        decode_utf8_lossy("msg_value").alias("value"),
    )


MERGED_PRODUCER_LOG_SQL = f"""
    SELECT producer, appended_at AS sent_at, events, msg_value AS value FROM ({UNION_PRODUCERS_SQL})"""


def sink_event_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream stored reactions to an event log as unkeyed single-event messages and return its contents."""
    scratch_dir = new_scratch_path(spark, "replayed-reactions")
    event_log = ParquetLog(f"{scratch_dir}/event_log")
    messages = gateway.encode_event_messages(
        stream_table(spark, sf_dir, "reactions"), F.col("received_at")
    )
    start_foreach_batch(
        messages, event_log.append, make_drain_config(scratch_dir), "producer"
    ).awaitTermination()
    return event_log.read(spark).select(
        "appended_at",
        decode_utf8_lossy("msg_key").alias("key"),
        decode_utf8_lossy("msg_value").alias("value"),
    )


SINK_EVENT_LOG_SQL = f"""
    SELECT make_timestamp(epoch_us(received_at)) AS appended_at, CAST(NULL AS VARCHAR) AS key,
           {sql.REACTION_JSON} AS value
    FROM reactions"""


def generate_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate uniformly distributed synthetic events, one per stored reaction."""
    return generate_events_like(read_table(spark, sf_dir, "reactions"), "received_at")


def load_test_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate uniformly distributed synthetic events, one per submission, and append them to an event log."""
    events = generate_events_like(
        read_table(spark, sf_dir, "submissions"), "received_at"
    )
    messages = gateway.encode_event_messages(
        events, parse_event_time(F.col("client_time"))
    )
    ParquetLog(new_scratch_path(spark, "load-test")).append(messages, "load-test")
    return events
