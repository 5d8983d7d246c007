"""Fan out published counts to clusters and subscribers.

Each cluster receives a copy of every message from the time it joined. A connection receives the
messages its cluster sends while the connection is open; messages are never replayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.json_text import is_json, decode_utf8
from grandstand.functions.messages import feed_label
from grandstand.functions.times import round_up
from grandstand.operators.connections import (
    CONNECTION,
    summarise_connections,
    count_open_intervals,
)
from grandstand.operators.published import validate_counts, token
from grandstand.plans.joins import join_intervals, join_lookup, replicate
from grandstand.plans.once import with_column_no_pushdown
from grandstand.plans.scans import (
    max_before,
    min_after,
    number_rows,
    scan_instants,
    sum_before,
)
from grandstand.schemas import LOG_POSITION_COLUMNS
from grandstand.session import cut_lineage


def with_validity(rows: DataFrame, payload: str = "msg_value") -> DataFrame:
    """Add a ``valid`` flag that is true when the ``payload`` column is exactly one UTF-8 JSON value."""
    return with_column_no_pushdown(rows, "valid", is_json(decode_utf8(payload)))


def split_valid_json(
    rows: DataFrame, payload: str = "msg_value"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid) by whether ``payload`` is a single JSON value that subscribers can parse."""
    validated = with_validity(rows, payload)
    return validated.filter("valid").drop("valid"), validated.filter(
        ~F.col("valid")
    ).drop("valid")


def feed_entries(messages: DataFrame) -> DataFrame:
    """Return valid messages as feed entries, with their log position and unmodified payload text."""
    valid, _ = split_valid_json(messages)
    return valid.select(
        *LOG_POSITION_COLUMNS,
        "appended_at",
        F.col("msg_value").cast("string").alias("payload")
    )


def fanout_clusters(
    messages: DataFrame, clusters: DataFrame, time_col: str = "appended_at"
) -> DataFrame:
    """Replicate each row to every cluster that had joined by its ``time_col``, adding ``cluster_id``."""
    replicated = replicate(messages, clusters.select("cluster_id", "joined_at"))
    return replicated.filter(F.col(time_col) >= F.col("joined_at")).select(
        "cluster_id", *messages.columns
    )


def fanout_subscribers(frames: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each frame to the connections in its cluster that are open when it is sent."""
    connections = intervals.select(*CONNECTION, "connected_at", "closed_at")
    sent_frames = frames.select("frame_id", "cluster_id", "sent_at")
    deliveries = join_intervals(
        connections, "connected_at", "closed_at", sent_frames, "sent_at", ["cluster_id"]
    )
    return deliveries.select("frame_id", "connection_id", "cluster_id", "sent_at")


def label_messages(messages: DataFrame) -> DataFrame:
    """Keep the displayable messages (JSON objects) and add each one's feed label as ``line``."""
    json_objects = validate_counts(messages).filter(F.col("fields").isNotNull())
    return json_objects.select(
        *LOG_POSITION_COLUMNS,
        "appended_at",
        feed_label(token("emoji_type")).alias("line")
    )


def viewer_feed(messages: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the numbered feed lines for a viewer subscribed to every cluster, without deduplication."""
    # Sorting samples its input first, so materialise it to avoid parsing every message twice.
    lines = fanout_clusters(cut_lineage(label_messages(messages)), clusters)
    numbered = number_rows(
        lines, ["appended_at", *LOG_POSITION_COLUMNS, "cluster_id"], "line_no"
    )
    return numbered.select("cluster_id", *LOG_POSITION_COLUMNS, "line_no", "line")


def traffic_by_instant(messages: DataFrame) -> DataFrame:
    """Count the valid ``messages`` and sum their ``bytes`` per timestamp ``at`` in the count log."""
    valid, _ = split_valid_json(messages)
    return valid.groupBy(F.col("appended_at").alias("at")).agg(
        F.count("*").alias("messages"),
        F.sum(F.octet_length("msg_value")).alias("bytes"),
    )


def delivery_totals(
    messages: DataFrame, clusters: DataFrame, connection_log: DataFrame
) -> DataFrame:
    """Return each connection's message and byte totals, with its first and last delivery times."""
    return traffic_per_connection(
        messages,
        clusters,
        summarise_connections(connection_log).filter(F.col("connected_at").isNotNull()),
    )


def traffic_per_connection(
    messages: DataFrame, clusters: DataFrame, connections: DataFrame
) -> DataFrame:
    """Aggregate the traffic each connection received from its cluster during ``[connected_at, closed_at)``.

    To avoid a range join, the log's running totals are looked up at both endpoints of each connection
    and subtracted. The cost scales with messages plus connections instead of their product.
    """
    joined = join_lookup(
        connections, clusters.select("cluster_id", "joined_at"), ["cluster_id"], "left"
    )
    max_timestamp = F.lit("9999-12-31T23:59:59.999999Z").cast("timestamp")
    start = F.greatest("connected_at", F.coalesce("joined_at", max_timestamp))
    end = F.greatest(start, F.coalesce("closed_at", max_timestamp))
    endpoints = joined.select(
        *CONNECTION,
        F.stack(F.lit(2), start, F.lit(-1), end, F.lit(1)).alias("at", "sign")
    )

    timeline = traffic_by_instant(messages).unionByName(
        endpoints.select("at"), allowMissingColumns=True
    )
    per_timestamp = timeline.groupBy("at").agg(
        F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes")
    )
    sent_at = F.when(F.col("messages") > 0, F.col("at"))
    running_totals = scan_instants(
        cut_lineage(per_timestamp),
        [],
        "at",
        messages_before=sum_before("messages"),
        bytes_before=sum_before("bytes"),
        previous_at=max_before(sent_at),
        next_at=min_after(sent_at),
    )

    sign = F.col("sign")
    received_count = F.sum(sign * F.col("messages_before"))
    return (
        endpoints.join(running_totals, "at")
        .groupBy(*CONNECTION)
        .agg(
            received_count.alias("messages"),
            F.sum(sign * F.col("bytes_before")).alias("bytes"),
            F.when(received_count > 0, F.min(F.coalesce(sent_at, "next_at"))).alias(
                "first_at"
            ),
            F.when(received_count > 0, F.max("previous_at")).alias("last_at"),
        )
    )


def with_receiver_count(
    counts: DataFrame, time_col: str, intervals: DataFrame, step: int = 1
) -> DataFrame:
    """Add ``receivers``, the number of connections open in each row's cluster at its ``time_col``.

    Every ``time_col`` value must be a multiple of ``step``. Connects and closes are rounded up to such a multiple,
    so the running total scans at most one row per cluster and step, regardless of the number of connections.
    """
    rounded = intervals.withColumns(
        {bound: round_up(bound, step) for bound in ("connected_at", "closed_at")}
    )
    open_counts = count_open_intervals(
        rounded, counts.select("cluster_id", F.col(time_col).alias("at")), "cluster_id"
    )
    receivers = open_counts.select(
        "cluster_id", F.col("at").alias(time_col), F.col("open").alias("receivers")
    )
    return counts.join(receivers, ["cluster_id", time_col]).select(
        *counts.columns, "receivers"
    )
