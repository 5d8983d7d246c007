"""Sessionize each user's reactions into a table that includes open sessions.

Spark's ``session_window`` either emits a session only after it closes or keeps all sessions in
memory. Instead, each micro-batch is aggregated into partial sessions, which the table merges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grandstand.functions.times import SECOND, period_number, shift
from grandstand.operators.users import filter_known_users
from grandstand.sinks.tables import KeyedTable
from grandstand.streaming.runner import RunConfig, start_foreach_batch

GAP_SECONDS = 60


class SessionTable(KeyedTable):
    """Sessions separated by more than ``gap_seconds`` of inactivity. Even very late rows merge into the right session."""

    def __init__(self, path: str, gap_seconds: int = GAP_SECONDS):
        self.gap = gap_seconds * SECOND
        super().__init__(
            path,
            "user_id bigint, session_start timestamp, session_end timestamp, reactions bigint",
            combine=lambda partial_sessions: merge_partial_sessions(
                partial_sessions, self.gap
            ),
        )


def build_partial_sessions(reactions: DataFrame, gap: int) -> DataFrame:
    """Aggregate reactions into one partial session per user and time bucket of length ``gap``.

    A user's rows in one bucket always share a session, so even a high-volume user yields one row per bucket.
    """
    by_user_period = filter_known_users(reactions).groupBy(
        "user_id", period_number("received_at", gap).alias("period")
    )
    return by_user_period.agg(
        F.min("received_at").alias("session_start"),
        F.max("received_at").alias("session_end"),
        F.count("*").alias("reactions"),
    ).drop("period")


def merge_partial_sessions(partial_sessions: DataFrame, gap: int) -> DataFrame:
    """Merge each user's partial and existing sessions that are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_sessions.withColumn(
        "begins", F.col("session_start") > shift(max_previous_end, gap)
    )
    sessionized_df = flagged_df.withColumn(
        "session", F.count_if("begins").over(user_window)
    )
    return (
        sessionized_df.groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("reactions").alias("reactions"),
        )
        .drop("session")
    )


def start_user_sessions(
    reactions: DataFrame, table: SessionTable, run_config: RunConfig
) -> StreamingQuery:
    """Maintain a ``SessionTable`` from a stream of reactions."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        table.merge(build_partial_sessions(batch_df, table.gap), batch_label)
        table.sweep(batch_df.sparkSession)

    return start_foreach_batch(
        reactions.select("user_id", "received_at"), write_batch, run_config, "sessions"
    )
