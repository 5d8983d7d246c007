"""Build the delivery table for the socket servers."""

from pyspark.sql import DataFrame

from grandstand.operators.connections import open_intervals
from grandstand.operators.delivery import fanout_subscribers, split_valid_json
from grandstand.sinks.tables import SnapshotTable


def broadcast_frames(
    frames: DataFrame,
    connection_log: DataFrame,
    deliveries: SnapshotTable,
    rejects: SnapshotTable,
) -> DataFrame:
    """Overwrite ``deliveries`` with each valid frame's recipients, and ``rejects`` with the invalid frames.

    Deliveries are partitioned by cluster.
    """
    valid, invalid = split_valid_json(frames, "frame_text")
    rejects.replace(invalid)
    return deliveries.replace(
        fanout_subscribers(valid, open_intervals(connection_log)),
        partition_by=["cluster_id"],
    )
