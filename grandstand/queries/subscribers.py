"""Subscriber and connection queries over the socket server logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.analytics import heartbeats, subscribers
from grandstand.functions.times import millis_between
from grandstand.operators.connections import summarise_connections
from grandstand.queries import sql
from grandstand.queries.playback import replay_table, make_drain_config
from grandstand.session import new_scratch_path
from grandstand.sources.tables import read_table, read_tables
from grandstand.streaming.serving import start_subscriber_list, subscriber_table

_LOG_END = "(SELECT max(epoch_us(logged_at)) FROM connection_log)"
_MINUTES = f"""(
    SELECT generate_series({sql.floor_to("min(epoch_us(logged_at))", sql.MICROS_PER_MINUTE)},
                           max(epoch_us(logged_at)), {sql.MICROS_PER_MINUTE})
    FROM connection_log)"""


def _open_connection_count_sql(cluster: str, epoch_micros: str) -> str:
    return f"""(SELECT count(*) FROM {sql.CONNECTIONS} AS c
                WHERE c.cluster_id = {cluster} AND c.opened <= {epoch_micros} AND {epoch_micros} < c.ends)"""


def subscriber_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the subscription interval and duration of each connection."""
    duration_ms = millis_between("connected_at", "closed_at")
    intervals = summarise_connections(read_table(spark, sf_dir, "connection_log")).drop(
        "last_error_at"
    )
    return intervals.withColumn(
        "open_ms", F.when(duration_ms < 0, 0).otherwise(duration_ms)
    )


SUBSCRIBER_INTERVALS_SQL = f"""
    SELECT cluster_id, connection_id, user_id, make_timestamp(opened) AS connected_at,
           make_timestamp(closed) AS closed_at,
           CASE WHEN closed < opened THEN 0 ELSE (closed - opened) // 1000 END AS open_ms
    FROM {sql.CONNECTIONS}"""


def stream_open_connections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each cluster's current subscriber list from the stream of connect and close events."""
    scratch_path = new_scratch_path(spark, "subscribers")
    table = subscriber_table(f"{scratch_path}/subscribers")
    for log_stream in replay_table(spark, sf_dir, "connection_log", scratch_path):
        start_subscriber_list(
            log_stream, table, make_drain_config(scratch_path)
        ).awaitTermination()
    return table.read(spark).drop("closed_at")


STREAM_OPEN_CONNECTIONS_SQL = f"""
    SELECT cluster_id, connection_id, user_id, make_timestamp(opened) AS connected_at,
           make_timestamp(failed) AS last_error_at
    FROM {sql.CONNECTIONS} WHERE opened IS NOT NULL AND closed IS NULL"""


def concurrent_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute open and peak connections per cluster and minute, for socket server capacity planning."""
    return subscribers.compute_concurrency(read_table(spark, sf_dir, "connection_log"))


CONCURRENT_SUBSCRIBERS_SQL = f"""
    WITH instants AS (
        SELECT cluster_id, unnest({_MINUTES}) AS t FROM (SELECT DISTINCT cluster_id FROM connection_log)
        UNION SELECT cluster_id, epoch_us(logged_at) FROM connection_log
    )
    SELECT cluster_id, make_timestamp({sql.floor_to("t", sql.MICROS_PER_MINUTE)}) AS minute_start,
           first(level ORDER BY t) AS open_at_start, max(level) AS peak,
           make_timestamp(first(t ORDER BY level DESC, t)) AS peak_at
    FROM (SELECT *, {_open_connection_count_sql("instants.cluster_id", "t")} AS level FROM instants) GROUP BY ALL"""


def cluster_egress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute deliveries, bytes sent and messages with no subscribers, per cluster and minute."""
    return subscribers.compute_egress(
        *read_tables(spark, sf_dir, "count_log", "delivery_clusters", "connection_log")
    )


CLUSTER_EGRESS_SQL = f"""
    SELECT cluster_id, {sql.truncate_to_minute("appended_at")} AS minute_start, count(*) AS messages,
           CAST(sum(receivers) AS BIGINT) AS deliveries,
           CAST(sum(receivers * octet_length(msg_value)) AS BIGINT) AS bytes, count(*) FILTER (receivers = 0) AS unheard
    FROM (SELECT *, {_open_connection_count_sql("k.cluster_id", "epoch_us(appended_at)")} AS receivers
          FROM {sql.COUNT_LOG} JOIN delivery_clusters AS k ON appended_at >= joined_at WHERE doc IS NOT NULL)
    GROUP BY ALL"""


def viewer_watch_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each viewer's total connected time, merging overlapping connections across clusters."""
    return subscribers.compute_watch_time(read_table(spark, sf_dir, "connection_log"))


VIEWER_WATCH_TIME_SQL = f"""
    WITH spans AS (
        SELECT user_id, opened, coalesce(closed, {_LOG_END}) AS until FROM {sql.CONNECTIONS} WHERE user_id IS NOT NULL
    ), marked AS (
        SELECT *, coalesce(opened > max(until) OVER (
            PARTITION BY user_id ORDER BY opened ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
        FROM spans WHERE opened < until
    ), merged AS (
        SELECT user_id, count(*) AS sockets, max(until) - min(opened) AS length, sum(until - opened) AS socket_time
        FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY opened) AS stretch FROM marked)
        GROUP BY user_id, stretch
    )
    SELECT user_id, CAST(sum(sockets) AS BIGINT) AS connections, count(*) AS stretches,
           CAST(sum(length) // 1000 AS BIGINT) AS watched_ms, max(length) // 1000 AS longest_ms,
           CAST(sum(socket_time) // 1000 AS BIGINT) AS socket_ms
    FROM merged GROUP BY user_id"""


def reconnect_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps between a viewer disconnecting from a cluster and reconnecting, with the count messages missed."""
    return subscribers.find_reconnect_gaps(
        *read_tables(spark, sf_dir, "connection_log", "count_log")
    )


RECONNECT_GAPS_SQL = f"""
    SELECT user_id, cluster_id, make_timestamp(lost) AS gap_start, make_timestamp(opened) AS gap_end,
           (SELECT count(*) FROM count_log WHERE epoch_us(appended_at) >= lost AND epoch_us(appended_at) < opened)
               AS missed_messages
    FROM (SELECT *, max(ends) OVER (PARTITION BY user_id, cluster_id ORDER BY opened
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lost
          FROM {sql.CONNECTIONS} WHERE user_id IS NOT NULL AND opened < ends)
    WHERE lost < opened"""


def audience_participation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of connected viewers who sent a reaction in each minute."""
    return subscribers.compute_participation(
        *read_tables(spark, sf_dir, "connection_log", "reactions")
    )


AUDIENCE_PARTICIPATION_SQL = f"""
    WITH spans AS (SELECT * FROM {sql.CONNECTIONS} WHERE opened < ends),
    connected AS (
        SELECT make_timestamp(t) AS minute_start, count(DISTINCT user_id) AS connected_users
        FROM (SELECT unnest({_MINUTES}) AS t) LEFT JOIN spans ON opened < t + {sql.MICROS_PER_MINUTE} AND t < ends GROUP BY t
    ), reacting AS (
        SELECT {sql.truncate_to_minute("received_at")} AS minute_start, count(DISTINCT user_id) AS users
        FROM reactions JOIN spans USING (user_id)
        WHERE opened <= epoch_us(received_at) AND epoch_us(received_at) < ends GROUP BY ALL
    )
    SELECT minute_start, connected_users, coalesce(users, 0) AS reacting_users,
           reacting_users / nullif(connected_users, 0) AS participation
    FROM connected LEFT JOIN reacting USING (minute_start)"""


def connection_survival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate connection survival per cluster, right-censoring connections still open at the end of the log."""
    return subscribers.estimate_connection_survival(
        read_table(spark, sf_dir, "connection_log")
    )


CONNECTION_SURVIVAL_SQL = f"""
    WITH ages AS (
        SELECT cluster_id, lived // {sql.MICROS_PER_MINUTE} AS age_minutes, count(closed) AS closed,
               count(*) - count(closed) AS still_open
        FROM (SELECT *, coalesce(closed, {_LOG_END}) - opened AS lived FROM {sql.CONNECTIONS})
        WHERE lived >= 0 GROUP BY ALL
    )
    SELECT cluster_id, age_minutes, at_risk, closed, still_open,
           product(1 - closed / at_risk) OVER (PARTITION BY cluster_id ORDER BY age_minutes) AS survival
    FROM (SELECT *, CAST(sum(closed + still_open) OVER (PARTITION BY cluster_id ORDER BY age_minutes DESC) AS BIGINT)
                    AS at_risk FROM ages)"""


def heartbeat_terminations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connections that a 30-second heartbeat timeout would close, and the deliveries wasted until then."""
    inputs = read_tables(
        spark,
        sf_dir,
        "heartbeat_log",
        "connection_log",
        "count_log",
        "delivery_clusters",
    )
    return heartbeats.find_timed_out_connections(*inputs)


HEARTBEAT_TERMINATIONS_SQL = f"""
    WITH beats AS (
        SELECT cluster_id, connection_id, kind, epoch_us(logged_at) AS t, t + {30 * sql.MICROS_PER_SECOND} AS deadline
        FROM heartbeat_log
    ), fatal AS (
        SELECT cluster_id, connection_id, min(t) AS pinged, min(deadline) AS ended
        FROM beats AS ping JOIN {sql.CONNECTIONS} USING (cluster_id, connection_id)
        WHERE kind = 'ping' AND opened <= t AND deadline < ends AND deadline <= (SELECT max(t) FROM beats)
          AND NOT EXISTS (
              FROM beats AS pong WHERE pong.kind = 'pong' AND pong.cluster_id = ping.cluster_id
               AND pong.connection_id = ping.connection_id AND ping.t <= pong.t AND pong.t < ping.deadline)
        GROUP BY ALL
    ), sent AS (
        SELECT cluster_id AS sender, epoch_us(appended_at) AS t, octet_length(msg_value) AS size
        FROM {sql.COUNT_LOG} JOIN delivery_clusters ON appended_at >= joined_at WHERE doc IS NOT NULL
    )
    SELECT cluster_id, connection_id, make_timestamp(pinged) AS pinged_at, make_timestamp(ended) AS terminated_at,
           count(t) AS wasted_messages, CAST(coalesce(sum(size), 0) AS BIGINT) AS wasted_bytes
    FROM fatal LEFT JOIN sent ON sender = cluster_id AND pinged <= t AND t < ended GROUP BY ALL"""
