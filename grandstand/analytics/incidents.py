"""Incident detection from logs: ingest outages, disconnect storms and consumer offset rewinds."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.times import SECOND, period_number, period_start, truncate
from grandstand.operators.connections import count_open_intervals, open_intervals
from grandstand.operators.slots import SLOT
from grandstand.operators.users import filter_known_users
from grandstand.plans.joins import join_lookup
from grandstand.plans.scans import (
    max_before,
    scan_instants,
    scan_steps,
    with_point_count,
    with_trailing_sum,
)
from grandstand.session import cut_lineage


def detect_ingest_outages(
    reactions: DataFrame, min_seconds: int = 10, baseline_seconds: int = 60
) -> DataFrame:
    """Find gaps of at least ``min_seconds`` whole seconds in which no reactions were received.

    ``expected_reactions`` extrapolates the average rate over the preceding ``baseline_seconds``.
    It distinguishes an outage during a traffic spike from a normal gap in low traffic.
    """
    counts_per_second = reactions.groupBy(
        period_number("received_at", SECOND).alias("second")
    ).count()
    with_baseline = cut_lineage(
        with_trailing_sum(
            counts_per_second, [], "second", "count", baseline_seconds, "recent"
        )
    )
    with_previous = scan_steps(
        with_baseline, [], "second", before=max_before(F.struct("second", "recent"))
    )
    gap_seconds = F.col("second") - F.col("before.second") - 1
    return with_previous.filter(gap_seconds >= min_seconds).select(
        period_start(F.col("before.second") + 1, SECOND).alias("outage_start"),
        period_start(F.col("second"), SECOND).alias("outage_end"),
        gap_seconds.alias("seconds"),
        (F.col("before.recent") / baseline_seconds * gap_seconds).alias(
            "expected_reactions"
        ),
    )


def detect_disconnect_storms(
    connection_log: DataFrame,
    min_share: Fraction = Fraction(1, 5),
    min_closed: int = 5,
    reconnect_slots: int = 12,
) -> DataFrame:
    """Find time slots in which a cluster lost at least ``min_share`` of its previously open connections.

    At least ``min_closed`` connections must have closed. ``viewers`` counts the disconnected users, and
    ``returned`` counts those who reconnected to the same cluster within ``reconnect_slots`` further slots.
    """
    intervals = cut_lineage(open_intervals(connection_log).drop("connection_id"))
    storm_keys = ["cluster_id", "at"]
    disconnects = intervals.withColumn("at", truncate("closed_at", SLOT)).filter(
        F.col("connected_at") < F.col("at")
    )
    open_counts = count_open_intervals(
        intervals,
        disconnects.select(*storm_keys, F.lit(1).alias("closed")),
        "cluster_id",
    )
    closed = F.col("closed")
    is_storm = (closed >= min_closed) & (
        closed * min_share.denominator >= F.col("open_before") * min_share.numerator
    )
    storms = cut_lineage(open_counts.filter(is_storm))

    storm_disconnects = join_lookup(
        filter_known_users(disconnects), storms.select(*storm_keys), storm_keys
    )
    affected_users = storm_disconnects.groupBy(*storm_keys, "user_id").agg(
        F.min("closed_at").alias("dropped_at")
    )
    storm_slot = period_number("at", SLOT)
    connects = intervals.groupBy(
        "cluster_id", "user_id", period_number("connected_at", SLOT).alias("slot")
    ).agg(F.max("connected_at").alias("connected_at"))
    reconnect_status = (
        affected_users.withColumn(
            "slot", F.explode(F.sequence(storm_slot, storm_slot + reconnect_slots))
        )
        .join(connects, ["cluster_id", "user_id", "slot"], "left")
        .groupBy(*storm_keys, "user_id")
        .agg(F.bool_or(F.col("connected_at") >= F.col("dropped_at")).alias("is_back"))
    )
    viewer_counts = reconnect_status.groupBy(*storm_keys).agg(
        F.count("*").alias("viewers"), F.count_if("is_back").alias("returned")
    )
    return (
        storms.join(viewer_counts, storm_keys, "left")
        .fillna(0)
        .select(
            "cluster_id",
            F.col("at").alias("slot_start"),
            "open_before",
            "closed",
            "viewers",
            "returned",
        )
    )


def detect_offset_rewinds(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Find commits that moved a consumer group's offset backwards, and count the stored messages replayed."""
    consumer_keys = ["group_name", "log_partition"]
    offsets = commits.groupBy(*consumer_keys, "committed_at").agg(
        F.max("next_offset").alias("rewound_to")
    )
    with_previous = scan_instants(
        offsets,
        consumer_keys,
        "committed_at",
        before=max_before(F.struct("committed_at", "rewound_to")),
    )
    offset_changes = with_previous.select(
        *consumer_keys,
        "committed_at",
        F.col("before.rewound_to").alias("rewound_from"),
        "rewound_to"
    )
    return with_point_count(
        offset_changes.filter(F.col("rewound_to") < F.col("rewound_from")),
        F.col("rewound_to"),
        F.col("rewound_from"),
        messages.select("log_partition", F.col("log_offset").alias("step")),
        "repeated_messages",
    )
