"""Queries for delivering count log messages to clusters and their subscribers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.jobs.broadcast import broadcast_frames
from grandstand.jobs.end_to_end import run_end_to_end
from grandstand.operators import delivery
from grandstand.operators.connections import open_intervals
from grandstand.queries import sql
from grandstand.queries.playback import make_drain_config, open_recorded_log
from grandstand.schemas import LOG_POSITION_COLUMNS
from grandstand.session import new_scratch_path
from grandstand.sinks.tables import AppendTable, SnapshotTable
from grandstand.sources.tables import read_table, read_tables, stream_table
from grandstand.streaming.broadcast import start_broadcast
from grandstand.streaming.consumers import OffsetStore
from grandstand.streaming.relay import ClusterFeeds, build_publisher

_SENT = f"(SELECT * FROM {sql.COUNT_LOG} JOIN delivery_clusters ON appended_at >= joined_at WHERE doc IS NOT NULL)"
_LINE = "'Emoji: ' || coalesce(doc ->> '$.emoji_type', CAST(doc -> '$.emoji_type' AS VARCHAR), 'undefined')"


def fanout_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, for each cluster, the count log messages appended at or after its join time."""
    cluster_messages = delivery.fanout_clusters(
        *read_tables(spark, sf_dir, "count_log", "delivery_clusters")
    )
    return cluster_messages.select("cluster_id", *LOG_POSITION_COLUMNS)


FANOUT_CLUSTERS_SQL = """
    SELECT cluster_id, log_partition, log_offset FROM count_log JOIN delivery_clusters ON appended_at >= joined_at"""


def cluster_publisher_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the count log to every cluster from a single read and return all cluster feeds."""
    scratch_dir = new_scratch_path(spark, "publishers")
    feeds = ClusterFeeds(f"{scratch_dir}/feeds")
    rejects = AppendTable(f"{scratch_dir}/rejects")
    clusters = read_table(spark, sf_dir, "delivery_clusters")
    consumer = build_publisher(
        open_recorded_log(sf_dir, "count_log"),
        clusters,
        feeds,
        rejects,
        OffsetStore(f"{scratch_dir}/commits"),
    )
    consumer.start(make_drain_config(scratch_dir)).awaitTermination()
    return feeds.read(spark)


CLUSTER_PUBLISHER_JOB_SQL = f"""
    SELECT cluster_id, log_partition, log_offset, make_timestamp(epoch_us(appended_at)) AS appended_at,
           decode(msg_value) AS payload
    FROM {_SENT}"""


def union_cluster_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the copies of each message in the union of all stored cluster feeds."""
    feeds = cluster_publisher_job(spark, sf_dir)
    return feeds.groupBy(*LOG_POSITION_COLUMNS).agg(F.count("*").alias("copies"))


UNION_CLUSTER_FEEDS_SQL = (
    f"SELECT log_partition, log_offset, count(*) AS copies FROM {_SENT} GROUP BY ALL"
)


def format_feed_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format the display label for each count message."""
    return delivery.label_messages(read_table(spark, sf_dir, "count_log")).drop(
        "appended_at"
    )


FORMAT_FEED_LABEL_SQL = f"""
    SELECT log_partition, log_offset, {_LINE} AS line FROM {sql.COUNT_LOG} WHERE json_type(doc) = 'OBJECT'"""


def viewer_feed_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the numbered feed lines for a viewer subscribed to every cluster, including duplicates."""
    return delivery.viewer_feed(
        *read_tables(spark, sf_dir, "count_log", "delivery_clusters")
    )


VIEWER_FEED_JOB_SQL = f"""
    SELECT cluster_id, log_partition, log_offset,
           row_number() OVER (ORDER BY appended_at, log_partition, log_offset, cluster_id) AS line_no, {_LINE} AS line
    FROM {_SENT} WHERE json_type(doc) = 'OBJECT'"""


def fanout_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each socket frame, valid or not, to the connections open on its cluster at send time."""
    frames, connection_log = read_tables(
        spark, sf_dir, "socket_frames", "connection_log"
    )
    return delivery.fanout_subscribers(frames, open_intervals(connection_log))


FANOUT_SUBSCRIBERS_SQL = f"""
    SELECT frame_id, connection_id, cluster_id, make_timestamp(epoch_us(sent_at)) AS sent_at
    FROM socket_frames AS frames JOIN {sql.CONNECTIONS} USING (cluster_id)
    WHERE opened <= epoch_us(frames.sent_at) AND epoch_us(frames.sent_at) < ends"""


def socket_broadcast_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one delivery record per valid frame and receiving connection in each cluster."""
    scratch_dir = new_scratch_path(spark, "broadcast")
    outputs = SnapshotTable(f"{scratch_dir}/deliveries"), SnapshotTable(
        f"{scratch_dir}/rejects"
    )
    return broadcast_frames(
        *read_tables(spark, sf_dir, "socket_frames", "connection_log"), *outputs
    )


SOCKET_BROADCAST_JOB_SQL = f"{FANOUT_SUBSCRIBERS_SQL} AND json_valid(frame_text)"


def stream_socket_broadcast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream socket frames and append delivery records using the connections known at each trigger."""
    scratch_dir = new_scratch_path(spark, "live-broadcast")
    deliveries = AppendTable(f"{scratch_dir}/deliveries")
    rejects = AppendTable(f"{scratch_dir}/rejects")
    frames, connection_log = (
        stream_table(spark, sf_dir, name)
        for name in ("socket_frames", "connection_log")
    )
    start_broadcast(
        frames, connection_log, deliveries, rejects, make_drain_config(scratch_dir)
    ).awaitTermination()
    return deliveries.read(spark)


STREAM_SOCKET_BROADCAST_SQL = SOCKET_BROADCAST_JOB_SQL


def subscriber_delivery_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the total count log messages and bytes delivered to each connection."""
    inputs = read_tables(
        spark, sf_dir, "count_log", "delivery_clusters", "connection_log"
    )
    return SnapshotTable(new_scratch_path(spark, "delivery-accounts")).replace(
        delivery.delivery_totals(*inputs)
    )


SUBSCRIBER_DELIVERY_JOB_SQL = f"""
    SELECT c.cluster_id, connection_id, count(sent) AS messages, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
           make_timestamp(min(sent)) AS first_at, make_timestamp(max(sent)) AS last_at
    FROM {sql.CONNECTIONS} AS c
    LEFT JOIN (SELECT cluster_id, epoch_us(appended_at) AS sent, octet_length(msg_value) AS size FROM {_SENT}) AS m
           ON m.cluster_id = c.cluster_id AND opened <= sent AND sent < ends
    WHERE opened IS NOT NULL GROUP BY ALL"""


def reactions_to_subscribers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline end to end, from submissions to per-cluster window counts and receiver counts."""
    return run_end_to_end(
        stream_table(spark, sf_dir, "submissions"),
        *read_tables(spark, sf_dir, "delivery_clusters", "connection_log"),
        new_scratch_path(spark, "end-to-end"),
    )


_ACCEPTED_EVENTS = sql.explode_events(
    f"(SELECT doc FROM {sql.SUBMISSIONS} WHERE accepted)"
)
REACTIONS_TO_SUBSCRIBERS_JOB_SQL = f"""
    SELECT k.cluster_id, counts.*,
           (SELECT count(*) FROM {sql.CONNECTIONS} AS c WHERE c.cluster_id = k.cluster_id
               AND opened <= epoch_us(window_end) AND epoch_us(window_end) < ends) AS receivers
    FROM ({sql.count_by_window(sql.assign_windows(_ACCEPTED_EVENTS))}) AS counts
    JOIN delivery_clusters AS k ON epoch_us(joined_at) <= epoch_us(window_end)"""
