"""Queries for reading raw event log messages and parsing their events and timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.functions import times
from grandstand.functions.messages import event_json, decode_utf8_lossy
from grandstand.operators import events
from grandstand.queries import sql
from grandstand.queries.playback import make_drain_config
from grandstand.schemas import LOG_POSITION_COLUMNS
from grandstand.session import new_scratch_path
from grandstand.sinks.tables import AppendTable
from grandstand.sources.logs import open_log
from grandstand.sources.tables import read_table, stream_table, table_path
from grandstand.streaming.ingest import start_archive, start_tap
from grandstand.streaming.runner import start_foreach_batch


def _read_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return events.with_envelope(read_table(spark, sf_dir, "event_log"))


def _run_raw_tap(spark: SparkSession, sf_dir: str, log: str) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "tap")
    sink = AppendTable(f"{scratch_dir}/tap")
    start_tap(
        stream_table(spark, sf_dir, log), sink, make_drain_config(scratch_dir)
    ).awaitTermination()
    return sink.read(spark).select("key", "value")


def scan_event_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the event log, skipping offset gaps, and return each message's position, key and value size."""
    scratch_dir = new_scratch_path(spark, "scan")
    sink = AppendTable(f"{scratch_dir}/seen")
    messages = open_log(table_path(sf_dir, "event_log")).stream(spark)
    message_metadata = messages.select(
        *LOG_POSITION_COLUMNS,
        decode_utf8_lossy("msg_key").alias("key"),
        F.octet_length("msg_value").alias("value_bytes"),
    )
    start_foreach_batch(
        message_metadata, sink.append, make_drain_config(scratch_dir), "scan"
    ).awaitTermination()
    return sink.read(spark)


SCAN_EVENT_LOG_SQL = """
    SELECT log_partition, log_offset, decode(msg_key) AS key, CAST(octet_length(msg_value) AS INTEGER) AS value_bytes
    FROM event_log"""


def decode_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the key and value of each event log message as strings."""
    return events.decode_payload(read_table(spark, sf_dir, "event_log"))


DECODE_PAYLOAD_SQL = (
    "SELECT decode(msg_key) AS key, decode(msg_value) AS value FROM event_log"
)


def raw_tap_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the event log to a raw tap sink and return the stored keys and values."""
    return _run_raw_tap(spark, sf_dir, "event_log")


RAW_TAP_JOB_SQL = DECODE_PAYLOAD_SQL


def sink_raw_tap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the count log to a raw tap sink to inspect the exact messages sent to the clusters."""
    return _run_raw_tap(spark, sf_dir, "count_log")


SINK_RAW_TAP_SQL = (
    "SELECT decode(msg_key) AS key, decode(msg_value) AS value FROM count_log"
)


def parse_envelope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of events in each log message, or null if the message is malformed."""
    return _read_envelopes(spark, sf_dir).select(
        *LOG_POSITION_COLUMNS, F.array_size("envelope").alias("events")
    )


PARSE_ENVELOPE_SQL = f"""
    SELECT log_partition, log_offset, CAST(len(items) AS INTEGER) AS events FROM {sql.with_envelope_items(sql.EVENT_LOG)}"""


def explode_envelope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per logged event, with its partition, offset and position in the envelope."""
    return events.explode_envelopes(
        _read_envelopes(spark, sf_dir), LOG_POSITION_COLUMNS
    )


EXPLODE_ENVELOPE_SQL = f"""
    SELECT log_partition, log_offset, position, user_id, emoji_type, client_time FROM {sql.LOGGED_EVENTS}"""


def flatten_event(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the events in the export files into user_id, emoji_type and client_time columns."""
    files = events.with_envelope(read_table(spark, sf_dir, "event_files"), "file_text")
    return events.explode_envelopes(files).drop("position")


FLATTEN_EVENT_SQL = f"SELECT user_id, emoji_type, client_time FROM {sql.explode_events(sql.EVENT_FILES)}"


def event_archive_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the event log into an archive table of typed events and return its contents."""
    scratch_dir = new_scratch_path(spark, "archive")
    archive = AppendTable(f"{scratch_dir}/events")
    quarantine = AppendTable(f"{scratch_dir}/quarantine")
    start_archive(
        stream_table(spark, sf_dir, "event_log"),
        archive,
        quarantine,
        make_drain_config(scratch_dir),
    ).awaitTermination()
    return archive.read(spark)


EVENT_ARCHIVE_JOB_SQL = f"""
    SELECT log_partition, log_offset, position, user_id, emoji_type, client_time, make_timestamp(t) AS event_time
    FROM {sql.LOGGED_EVENTS}"""


def encode_event_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each stored reaction as a JSON event in the format clients send."""
    return read_table(spark, sf_dir, "reactions").select(
        "arrival_id", event_json().alias("event")
    )


ENCODE_EVENT_JSON_SQL = (
    f"SELECT arrival_id, {sql.REACTION_JSON} AS event FROM reactions"
)


def parse_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each reaction's event time, returning null unless it is a valid timestamp in the standard format."""
    return events.with_event_time(read_table(spark, sf_dir, "reactions")).select(
        "arrival_id", "event_time"
    )


PARSE_EVENT_TIME_SQL = f"SELECT arrival_id, make_timestamp({sql.parse_timestamp('client_time')}) AS event_time FROM reactions"


def format_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each reaction's arrival time using the client timestamp format."""
    reactions = read_table(spark, sf_dir, "reactions")
    return reactions.select(
        "arrival_id", times.format_event_time("received_at").alias("received_text")
    )


FORMAT_EVENT_TIME_SQL = f"SELECT arrival_id, {sql.format_client_time('epoch_us(received_at)')} AS received_text FROM reactions"


def event_time_normalization(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse client timestamps in any supported format and normalize them to the standard format."""
    parsed_reactions = events.with_event_time(
        read_table(spark, sf_dir, "reactions"), list(times.TIME_FORMATS)
    )
    return parsed_reactions.select(
        "arrival_id",
        times.detect_time_format(F.col("client_time")).alias("time_format"),
        "event_time",
        times.format_event_time("event_time").alias("utc_text"),
    )


EVENT_TIME_NORMALIZATION_SQL = rf"""
    WITH parts AS (
        SELECT arrival_id, {sql.parse_timestamp("client_time")} AS standard,
               {sql.parse_timestamp("client_time", sql.PLAIN_TIME_PATTERN)} AS plain,
               regexp_extract(client_time, '^(.*)(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)$', ['wall', 'zone']) AS iso
        FROM reactions
    ), instants AS (
        SELECT *, CASE WHEN iso.zone = 'Z' THEN 0 ELSE TRY_CAST(iso.zone[1] || '1' AS BIGINT)
                   * (60 * TRY_CAST(iso.zone[2:3] AS BIGINT) + TRY_CAST(iso.zone[5:6] AS BIGINT)) END AS minutes_east,
               coalesce(standard, plain, {sql.parse_timestamp("iso.wall", rf"{sql.DATE_PATTERN}T{sql.TIME_OF_DAY_PATTERN}(\.\d{{1,6}})?")}
                                         - minutes_east * {sql.MICROS_PER_MINUTE}) AS t
        FROM parts
    )
    SELECT arrival_id,
           CASE WHEN standard IS NOT NULL THEN 'standard' WHEN plain IS NOT NULL THEN 'plain'
                WHEN t IS NOT NULL THEN 'iso' ELSE 'unreadable' END AS time_format,
           make_timestamp({sql.floor_to("t", 1000)}) AS event_time, {sql.format_client_time("t")} AS utc_text
    FROM instants"""
