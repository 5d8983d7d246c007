"""Maintain the socket servers' delivery table from the frame and connection streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grandstand.operators.connections import summarise_connections, merged_membership
from grandstand.operators.delivery import fanout_subscribers, split_valid_json
from grandstand.session import cached
from grandstand.sinks.tables import AppendTable
from grandstand.streaming.runner import StateKind, RunConfig, start_foreach_batch
from grandstand.streaming.serving import SUBSCRIBER_SCHEMA, subscriber_table


class ConnectionState:
    """Stores open and closed connections separately, since a trigger needs only the most recent closed ones."""

    def __init__(self, path: str):
        self._open = subscriber_table(f"{path}/open")
        self._closed = AppendTable(f"{path}/closed")

    def update(self, updates: DataFrame, label: str) -> None:
        """Store the cumulative ``summarise_connections`` row and ``last_line_at`` of connections with new log lines."""
        self._closed.append(updates.dropna(subset="closed_at"), label)
        self._open.merge(updates.drop("last_line_at"), label)
        self._open.sweep(updates.sparkSession)

    def for_frames(self, frames: DataFrame) -> DataFrame:
        """Return connections that may have been open for any of ``frames``, skipping files of older connections."""
        spark = frames.sparkSession
        min_sent_at = F.timestamp_micros(
            F.lit(frames.agg(F.min(F.unix_micros("sent_at"))).first()[0]).cast("bigint")
        )
        closed = self._closed.read(
            spark, f"{SUBSCRIBER_SCHEMA}, last_line_at timestamp"
        )
        recently_closed = closed.filter(F.col("last_line_at") > min_sent_at)
        return self._open.read(spark).unionByName(merged_membership(recently_closed))


def start_broadcast(
    frames: DataFrame,
    connection_log: DataFrame,
    deliveries: AppendTable,
    rejects: AppendTable,
    run: RunConfig,
) -> StreamingQuery:
    """Append the recipients of each valid frame to ``deliveries`` and invalid frames to ``rejects``.

    Each connection log line is read once and takes effect from the trigger that reads it. As on a real socket, a
    late log line never causes a frame to be redelivered.
    """
    connection_state = ConnectionState(f"{run.state}/connections")
    connections = summarise_connections(
        connection_log, F.max("logged_at").alias("last_line_at")
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            connection_state.update(
                batch.filter(F.isnull("frame_id")).select(*connections.columns), label
            )
            batch_frames = batch.dropna(subset="frame_id").select(*frames.columns)
            valid, invalid = split_valid_json(batch_frames, "frame_text")
            deliveries.append(
                fanout_subscribers(valid, connection_state.for_frames(batch_frames)),
                label,
            )
            rejects.append(invalid, label)

    combined = connections.unionByName(frames, allowMissingColumns=True)
    return start_foreach_batch(
        combined, write_batch, run, "broadcast", mode="update", keeps=StateKind.ROWS
    )
