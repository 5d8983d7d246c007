"""Message log health: malformed messages, partition skew, offset gaps and consumer lag."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.json_text import starts_with_bracket
from grandstand.functions.times import MINUTE, floor_div, parse_event_time, truncate
from grandstand.operators.events import explode_envelopes, with_envelope
from grandstand.operators.offsets import group_positions, is_unread
from grandstand.plans.joins import join_lookup
from grandstand.plans.scans import max_before, scan_steps
from grandstand.schemas import LOG_POSITION_COLUMNS
from grandstand.session import cut_lineage

OFFSETS_PER_RANGE = 1 << 16


def profile_event_log(messages: DataFrame) -> DataFrame:
    """Count messages by kind, and events missing a user, type or timestamp, per partition and minute."""
    parsed = with_envelope(messages).select(
        "log_partition",
        truncate("appended_at", MINUTE).alias("minute_start"),
        F.when(F.isnull("envelope"), "unreadable")
        .when(starts_with_bracket(F.col("msg_value").cast("string"), "{"), "singles")
        .otherwise("envelopes")
        .alias("kind"),
        "envelope",
    )
    exploded = explode_envelopes(
        parsed, ["log_partition", "minute_start", "kind"], keep_empty=True
    )
    is_event = F.isnotnull("position")
    is_first_in_message = ~is_event | (F.col("position") == 0)
    return exploded.groupBy("log_partition", "minute_start").agg(
        F.count_if(is_first_in_message).alias("messages"),
        *[
            F.count_if(is_first_in_message & (F.col("kind") == kind)).alias(kind)
            for kind in ("singles", "envelopes", "unreadable")
        ],
        F.count_if(is_event).alias("events"),
        F.count_if(is_event & F.isnull("user_id")).alias("no_user"),
        F.count_if(is_event & F.isnull("emoji_type")).alias("no_type"),
        F.count_if(is_event & F.isnull(parse_event_time(F.col("client_time")))).alias(
            "no_time"
        ),
        F.coalesce(F.max("position") + 1, F.lit(0)).cast("bigint").alias("largest"),
    )


def _union_named_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [log.withColumn("log_name", F.lit(name)) for name, log in logs.items()],
    )


def compute_partition_skew(**logs: DataFrame) -> DataFrame:
    """Compute the active partition count and the busiest partition's message share per log and minute."""
    minute = truncate("appended_at", MINUTE).alias("minute_start")
    partition_counts = (
        _union_named_logs(logs).groupBy("log_name", minute, "log_partition").count()
    )
    return partition_counts.groupBy("log_name", "minute_start").agg(
        F.count("*").alias("partitions"),
        F.sum("count").alias("messages"),
        F.min(F.struct(-F.col("count"), "log_partition"))["log_partition"].alias(
            "busiest_partition"
        ),
        (F.max("count") / F.sum("count")).alias("busiest_share"),
    )


def find_offset_gaps(**logs: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive stored messages, per log and partition."""
    with_previous = scan_steps(
        _union_named_logs(logs),
        ["log_name", "log_partition"],
        "log_offset",
        below=max_before(F.struct("log_offset", "appended_at")),
    )
    missing_count = F.col("log_offset") - F.col("below.log_offset") - 1
    return with_previous.filter(missing_count > 0).select(
        "log_name",
        "log_partition",
        (F.col("below.log_offset") + 1).alias("first_missing"),
        (F.col("log_offset") - 1).alias("last_missing"),
        missing_count.alias("missing"),
        F.col("below.appended_at").alias("before_at"),
        F.col("appended_at").alias("after_at"),
    )


def compute_consumer_group_lag(
    messages: DataFrame, commits: DataFrame, range_length: int = OFFSETS_PER_RANGE
) -> DataFrame:
    """Compute the unread message count and oldest unread timestamp per consumer group and partition.

    The log is pre-aggregated into offset ranges. A group's lag is the sum of the ranges after its committed
    offset plus the remainder of its current range, which avoids joining every message to every group.
    """
    bucketed = messages.select(
        *LOG_POSITION_COLUMNS,
        "appended_at",
        floor_div(F.col("log_offset"), range_length).alias("range"),
    )
    range_stats = cut_lineage(
        bucketed.groupBy("log_partition", "range").agg(
            F.count("*").alias("unread"),
            F.min("appended_at").alias("appended_at"),
            F.max("log_offset").alias("last"),
        )
    )
    end_offsets = range_stats.groupBy("log_partition").agg(
        (F.max("last") + 1).alias("end_offset")
    )
    positions = cut_lineage(group_positions(commits, end_offsets))
    current_range = floor_div(F.col("next_offset"), range_length)

    later_ranges = join_lookup(range_stats, positions, ["log_partition"]).filter(
        current_range.isNull() | (F.col("range") > current_range)
    )
    current_range_rows = join_lookup(
        bucketed,
        positions.withColumn("range", current_range),
        ["log_partition", "range"],
    )
    lag_parts = [
        later_ranges,
        current_range_rows.filter(is_unread()).withColumn("unread", F.lit(1)),
        positions.withColumn("unread", F.lit(0)),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            lag_parts,
        )
        .groupBy("group_name", "log_partition", "next_offset", "end_offset")
        .agg(
            F.sum("unread").alias("unread"),
            F.min("appended_at").alias("oldest_unread_at"),
        )
    )
