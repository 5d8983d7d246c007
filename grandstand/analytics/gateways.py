"""Gateway ingestion reports: load, schema drift, event loss and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.json_text import infer_key_types
from grandstand.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    millis_between,
    period_number,
    truncate,
)
from grandstand.operators.events import flushed_events, well_formed_events
from grandstand.operators.gateway import FLUSH_MS, validate_submissions
from grandstand.plans.hot_keys import scan_by_key
from grandstand.plans.scans import min_after
from grandstand.schemas import EVENT_COLUMNS, LOG_POSITION_COLUMNS
from grandstand.session import cut_lineage

# Expected JSON type of each event field.
EXPECTED_TYPES = {"user_id": "number", "emoji_type": "string", "timestamp": "string"}


def detect_schema_drift(submissions: DataFrame) -> DataFrame:
    """Report each top-level key and JSON type in request bodies, with its count and first and last occurrence."""
    field_types = submissions.select(
        "received_at", F.inline(infer_key_types(F.col("body"), EXPECTED_TYPES))
    )
    field_stats = field_types.groupBy("field", "json_type").agg(
        F.count("*").alias("submissions"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    expected_type = F.coalesce(
        *[
            F.when(F.col("field") == name, json_type)
            for name, json_type in EXPECTED_TYPES.items()
        ]
    )
    return field_stats.withColumn(
        "in_schema", expected_type.eqNullSafe(F.col("json_type"))
    )


def compute_gateway_health(submissions: DataFrame) -> DataFrame:
    """Compute requests, rejections, peak requests per second, largest flush and bytes per gateway and minute."""
    flushes_per_second = 1000 // FLUSH_MS
    flush_idx = F.pmod(
        period_number("received_at", FLUSH_MS * MILLISECOND), F.lit(flushes_per_second)
    )
    flush_sizes = [
        F.count_if(F.col("accepted") & (flush_idx == i))
        for i in range(flushes_per_second)
    ]
    per_second_stats = (
        validate_submissions(submissions)
        .groupBy("gateway_id", truncate("received_at", SECOND).alias("second"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~F.col("accepted")).alias("rejected"),
            F.array_max(F.array(*flush_sizes)).alias("largest_flush"),
            F.sum(F.coalesce(F.octet_length("body"), F.lit(0))).alias("body_bytes"),
        )
    )
    return per_second_stats.groupBy(
        "gateway_id", truncate("second", MINUTE).alias("minute_start")
    ).agg(
        F.sum("requests").alias("requests"),
        F.sum("rejected").alias("rejected"),
        (F.sum("rejected") / F.sum("requests")).alias("reject_rate"),
        F.max("requests").alias("peak_second"),
        F.max("largest_flush").alias("largest_flush"),
        F.sum("body_bytes").alias("body_bytes"),
    )


def audit_event_loss(submissions: DataFrame, event_log: DataFrame) -> DataFrame:
    """Return events whose logged count differs from their submitted count.

    Both sources are counted in one aggregation, which avoids a many-to-many join on duplicate events.
    """
    events = well_formed_events(submissions, "body").select(
        *EVENT_COLUMNS, F.lit(False).alias("in_log")
    )
    events = events.unionByName(
        flushed_events(event_log).select(*EVENT_COLUMNS, F.lit(True).alias("in_log"))
    )
    event_counts = events.groupBy(*EVENT_COLUMNS).agg(
        F.count_if(~F.col("in_log")).alias("submitted"),
        F.count_if("in_log").alias("logged"),
    )
    submitted = F.col("submitted")
    logged = F.col("logged")
    status = (
        F.when(logged < submitted, "lost")
        .when(submitted == 0, "unknown")
        .otherwise("doubled")
    )
    return event_counts.filter(submitted != logged).withColumn("verdict", status)


def compute_ingest_latency(submissions: DataFrame, event_log: DataFrame) -> DataFrame:
    """Match each well-formed submission to its earliest log record at or after arrival, and compute the latency.

    This is a forward as-of join, implemented by scanning an event's submissions and log records in time order.
    It avoids a many-to-many join, so an event resent a million times costs no more than a million distinct events.
    """
    position_cols = [*LOG_POSITION_COLUMNS, "position"]
    events = well_formed_events(
        submissions, "body", ["seq", "received_at"]
    ).unionByName(flushed_events(event_log), allowMissingColumns=True)
    timeline = events.select(
        F.to_json(F.struct(*EVENT_COLUMNS)).alias("event"),
        F.coalesce("received_at", "appended_at").alias("at"),
        F.when(F.isnull("seq"), F.struct("appended_at", *position_cols)).alias("copy"),
        "seq",
    )
    matched = scan_by_key(
        cut_lineage(timeline), "event", ["at", "copy", "seq"], first=min_after("copy")
    )
    latency = millis_between("at", "first.appended_at").alias("latency_ms")
    return matched.filter(F.isnotnull("seq")).select(
        "seq", *[f"first.{name}" for name in position_cols], latency
    )
