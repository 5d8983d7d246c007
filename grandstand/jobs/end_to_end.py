"""Run the full pipeline, from raw submissions to the delivery of counts to subscribers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.folders import Folder
from grandstand.functions.times import SECOND, shift
from grandstand.operators.connections import open_intervals
from grandstand.operators.counts import Windows
from grandstand.operators.delivery import with_receiver_count
from grandstand.operators.events import timed_log_events
from grandstand.operators.published import parse_counts
from grandstand.plans.joins import inline_if_small
from grandstand.session import cut_lineage
from grandstand.sinks.tables import AppendTable
from grandstand.sources.logs import ParquetLog
from grandstand.streaming.consumers import OffsetStore
from grandstand.streaming.counting import start_count_updates
from grandstand.streaming.ingest import start_gateway
from grandstand.streaming.relay import ClusterFeeds, build_publisher
from grandstand.streaming.runner import RunConfig


def run_end_to_end(
    submissions: DataFrame,
    clusters: DataFrame,
    connection_log: DataFrame,
    folder: str,
    windows: Windows = Windows(),
) -> DataFrame:
    """Drain a stream of submissions through the gateway, counter and publishers, storing all data in ``folder``.

    Each stage reads the previous stage's output and resumes from its own checkpoint, so rerunning after
    an interruption, or with new submissions, creates no duplicates. The run replays recorded traffic,
    so each count's window end is used as its publish time.

    Returns each cluster's counts with the number of ``receivers``.
    """
    spark = submissions.sparkSession
    root = Folder(spark, folder)
    config = RunConfig(f"{folder}/state", drain=True)
    event_log, count_log = (
        ParquetLog((root / name).create().path) for name in ("event_log", "count_log")
    )
    feeds = ClusterFeeds(f"{folder}/feeds")

    start_gateway(
        submissions, event_log, AppendTable(f"{folder}/rejected_submissions"), config
    ).awaitTermination()
    events = timed_log_events(event_log.stream(spark))
    start_count_updates(
        events, count_log, config, windows, sent_at=F.col("window_end")
    ).awaitTermination()
    rejected_counts = AppendTable(f"{folder}/rejected_counts")
    commits = OffsetStore(f"{folder}/commits")
    build_publisher(
        count_log, inline_if_small(clusters), feeds, rejected_counts, commits
    ).start(config).awaitTermination()

    delivered = parse_counts(
        feeds.read(spark).withColumnRenamed("payload", "msg_value")
    )
    counts = delivered.groupBy(
        "cluster_id",
        shift("appended_at", -windows.size * SECOND).alias("window_start"),
        F.col("appended_at").alias("window_end"),
        "emoji_type",
    ).agg(F.max("count").alias("count"))
    # Windows always end on whole seconds, regardless of their configuration.
    return with_receiver_count(
        cut_lineage(counts), "window_end", open_intervals(connection_log), SECOND
    )
