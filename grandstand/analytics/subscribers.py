"""Subscriber metrics: concurrency, egress, watch time, reconnect gaps, participation and survival.

These use running aggregates over time to avoid range-joining connections to messages or minutes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grandstand.functions.times import (
    MILLISECOND,
    MINUTE,
    floor_div,
    period_number,
    period_start,
    truncate,
)
from grandstand.operators.connections import (
    summarise_connections,
    count_open_intervals,
    open_intervals,
)
from grandstand.operators.delivery import fanout_clusters, traffic_by_instant
from grandstand.operators.users import filter_known_users
from grandstand.plans.hot_keys import hot_keys
from grandstand.plans.scans import (
    INSTANTS_PER_BLOCK,
    explode_ranges,
    max_before,
    scan_instants,
    scan_steps,
    sum_before,
    with_point_count,
)
from grandstand.session import cut_lineage


def _log_end_time(connection_log: DataFrame) -> Column:
    return connection_log.agg(F.max("logged_at")).scalar()


def _get_minute_bounds(connection_log: DataFrame) -> DataFrame:
    """Return a single row with the log's ``first`` and ``last`` minute numbers."""
    minute = period_number("logged_at", MINUTE)
    return connection_log.agg(F.min(minute).alias("first"), F.max(minute).alias("last"))


def _duration_micros(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def compute_concurrency(connection_log: DataFrame) -> DataFrame:
    """Compute starting and peak open connection counts per cluster and minute, including idle minutes."""
    bounds = (
        _get_minute_bounds(connection_log).select(F.struct("first", "last")).scalar()
    )
    cluster_bounds = (
        connection_log.select("cluster_id")
        .distinct()
        .withColumn("span", bounds)
        .select("cluster_id", "span.*")
    )
    minute_starts = explode_ranges(cluster_bounds, "minute").select(
        "cluster_id", period_start(F.col("minute"), MINUTE).alias("at")
    )
    open_counts = count_open_intervals(
        open_intervals(connection_log), minute_starts, "cluster_id"
    )
    return open_counts.groupBy(
        "cluster_id", truncate("at", MINUTE).alias("minute_start")
    ).agg(
        F.min_by("open", "at").alias("open_at_start"),
        F.max("open").alias("peak"),
        F.min(F.struct(-F.col("open"), "at"))["at"].alias("peak_at"),
    )


def compute_egress(
    count_log: DataFrame, clusters: DataFrame, connection_log: DataFrame
) -> DataFrame:
    """Count deliveries, bytes sent and messages with no subscribers, per cluster and minute."""
    traffic = fanout_clusters(traffic_by_instant(count_log), clusters, "at")
    open_counts = count_open_intervals(
        open_intervals(connection_log), traffic, "cluster_id"
    ).filter(F.col("messages") > 0)
    return open_counts.groupBy(
        "cluster_id", truncate("at", MINUTE).alias("minute_start")
    ).agg(
        F.sum("messages").alias("messages"),
        F.sum(F.col("messages") * F.col("open")).alias("deliveries"),
        F.sum(F.col("bytes") * F.col("open")).alias("bytes"),
        F.sum(F.when(F.col("open") == 0, F.col("messages")).otherwise(0)).alias(
            "unheard"
        ),
    )


def _with_covered_until(
    connections: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the latest ``closed_at`` per key and connect time, and that of earlier connections as ``covered_until``."""
    starts = connections.groupBy(*keys, "connected_at").agg(
        F.max("closed_at").alias("closed_at"), *agg_exprs
    )
    return scan_instants(
        cut_lineage(starts), keys, "connected_at", covered_until=max_before("closed_at")
    )


def compute_watch_time(connection_log: DataFrame) -> DataFrame:
    """Compute each viewer's connected time across all clusters, merging overlapping connections."""
    connections = filter_known_users(summarise_connections(connection_log))
    connections = connections.withColumn(
        "closed_at", F.coalesce("closed_at", _log_end_time(connection_log))
    )
    starts = _with_covered_until(
        connections.filter(F.col("connected_at") < F.col("closed_at")),
        ["user_id"],
        F.count("*").alias("connections"),
        F.sum(
            _duration_micros("connected_at", "closed_at").cast("decimal(20,0)")
        ).alias("socket_time"),
    )
    is_new_session = F.isnull("covered_until") | (
        F.col("connected_at") > F.col("covered_until")
    )
    new_session_start = F.when(is_new_session, F.col("connected_at"))
    sessionised = scan_instants(
        cut_lineage(starts),
        ["user_id"],
        "connected_at",
        stretch_start=max_before(new_session_start),
    )
    added_micros = F.greatest(
        _duration_micros(F.greatest("connected_at", "covered_until"), "closed_at"),
        F.lit(0),
    )
    session_micros = _duration_micros(
        F.coalesce(new_session_start, "stretch_start"), "closed_at"
    )
    return sessionised.groupBy("user_id").agg(
        F.sum("connections").alias("connections"),
        F.count_if(is_new_session).alias("stretches"),
        floor_div(F.sum(added_micros), MILLISECOND).alias("watched_ms"),
        floor_div(F.max(session_micros), MILLISECOND).alias("longest_ms"),
        floor_div(F.sum("socket_time"), MILLISECOND).alias("socket_ms"),
    )


def find_reconnect_gaps(connection_log: DataFrame, count_log: DataFrame) -> DataFrame:
    """Find gaps between a viewer disconnecting from a cluster and reconnecting, and count the missed messages."""
    far_future = F.timestamp_micros(F.lit(1 << 62))
    connections = filter_known_users(open_intervals(connection_log)).withColumn(
        "closed_at", F.coalesce("closed_at", far_future)
    )
    starts = _with_covered_until(connections, ["user_id", "cluster_id"])
    gaps = starts.filter(F.col("connected_at") > F.col("covered_until")).select(
        "user_id",
        "cluster_id",
        F.col("covered_until").alias("gap_start"),
        F.col("connected_at").alias("gap_end"),
    )
    message_times = count_log.select(F.unix_micros("appended_at").alias("step"))
    bounds = F.unix_micros("gap_start"), F.unix_micros("gap_end")
    return with_point_count(
        gaps, *bounds, message_times, "missed_messages", block_length=INSTANTS_PER_BLOCK
    )


def _aggregate_user_minutes(levels: DataFrame) -> DataFrame:
    """Return one row per viewer and minute with activity. Connection state is unchanged in omitted minutes."""
    was_connected = F.col("open_before") > 0
    is_connected = F.col("open") > 0
    return levels.groupBy("user_id", period_number("at", MINUTE).alias("minute")).agg(
        F.min_by(was_connected, "at").cast("int").alias("entered_on"),
        F.max_by(is_connected, "at").cast("int").alias("left_on"),
        F.bool_or(
            is_connected | (was_connected & (F.col("at") > truncate("at", MINUTE)))
        )
        .cast("int")
        .alias("connected"),
        F.bool_or(is_connected & F.isnotnull("reactions")).alias("reacted"),
    )


def compute_participation(connection_log: DataFrame, reactions: DataFrame) -> DataFrame:
    """Count the viewers connected at any point in each minute, and those who reacted while connected."""
    probes = filter_known_users(reactions).select(
        "user_id", F.col("received_at").alias("at"), F.lit(1).alias("reactions")
    )
    users = connection_log.select("user_id").union(reactions.select("user_id"))
    intervals = filter_known_users(open_intervals(connection_log))
    user_minutes = count_open_intervals(
        intervals,
        probes,
        "user_id",
        hot_keys(users, "user_id"),
        users.count(),
        _aggregate_user_minutes,
    )
    deltas = user_minutes.groupBy("minute").agg(
        F.sum(F.col("left_on") - F.col("entered_on")).alias("net"),
        F.sum(F.col("connected") - F.col("entered_on")).alias("extra"),
        F.count_if("reacted").alias("reacting_users"),
    )
    minutes = (
        explode_ranges(_get_minute_bounds(connection_log), "minute")
        .join(deltas, "minute", "left")
        .fillna(0)
    )
    connected_users = F.col("carried_in") + F.col("extra")
    return scan_steps(
        cut_lineage(minutes), [], "minute", carried_in=sum_before("net")
    ).select(
        period_start(F.col("minute"), MINUTE).alias("minute_start"),
        connected_users.alias("connected_users"),
        "reacting_users",
        F.try_divide("reacting_users", connected_users).alias("participation"),
    )


def estimate_connection_survival(connection_log: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for each cluster, by connection age in minutes."""
    duration = _duration_micros(
        "connected_at", F.coalesce("closed_at", _log_end_time(connection_log))
    )
    connections = (
        summarise_connections(connection_log)
        .withColumn("lived", duration)
        .filter(F.col("lived") >= 0)
    )
    counts_by_age = connections.groupBy(
        "cluster_id", floor_div(F.col("lived"), MINUTE).alias("age_minutes")
    ).agg(
        F.count("closed_at").alias("closed"),
        F.count_if(F.isnull("closed_at")).alias("still_open"),
    )
    # Window partitions stay small: one row per minute of age, regardless of the cluster's connection count.
    cluster_window = Window.partitionBy("cluster_id")
    at_risk = F.sum(F.col("closed") + F.col("still_open")).over(
        cluster_window.orderBy(F.desc("age_minutes"))
    )
    survival = F.product(1 - F.col("closed") / F.col("at_risk")).over(
        cluster_window.orderBy("age_minutes")
    )
    return counts_by_age.withColumn("at_risk", at_risk).select(
        "cluster_id",
        "age_minutes",
        "at_risk",
        "closed",
        "still_open",
        survival.alias("survival"),
    )
