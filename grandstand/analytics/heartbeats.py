"""Simulate closing unresponsive sockets, using ping/pong logs from servers that did not enforce a timeout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.times import SECOND, period_number, shift
from grandstand.operators.connections import CONNECTION, open_intervals
from grandstand.operators.delivery import traffic_per_connection
from grandstand.plans.joins import join_aggregate
from grandstand.session import cut_lineage

PONG_TIMEOUT_SECONDS = 30


def find_unanswered_pings(heartbeats: DataFrame, timeout_micros: int) -> DataFrame:
    """Return pings with no pong before their ``deadline``, excluding deadlines past the end of the log.

    Pongs are aggregated to the first and last per period of ``timeout_micros``. Only the last pong of the ping's
    period and the first of the next need checking, which avoids joining pings to individual pongs.
    """
    logged_at = F.col("logged_at")
    period = period_number("logged_at", timeout_micros)
    stacked_times = F.stack(
        F.lit(2), period, logged_at, F.lit(None), period - 1, F.lit(None), logged_at
    ).alias("period", "own", "next")
    pongs = (
        heartbeats.filter(F.col("kind") == "pong")
        .select(*CONNECTION, stacked_times)
        .groupBy(*CONNECTION, "period")
        .agg(F.max("own").alias("own"), F.min("next").alias("next"))
    )
    pings = heartbeats.filter(F.col("kind") == "ping").select(
        *CONNECTION,
        period.alias("period"),
        logged_at.alias("pinged_at"),
        shift(logged_at, timeout_micros).alias("deadline"),
    )
    due_pings = pings.filter(
        F.col("deadline") <= heartbeats.agg(F.max(logged_at)).scalar()
    )
    is_answered = (F.col("own") >= F.col("pinged_at")) | (
        F.col("next") < F.col("deadline")
    )
    unanswered = join_aggregate(
        due_pings, pongs, [*CONNECTION, "period"], "left"
    ).filter(~F.coalesce(is_answered, F.lit(False)))
    return unanswered.select(*CONNECTION, "pinged_at", "deadline")


def find_timed_out_connections(
    heartbeats: DataFrame,
    connection_log: DataFrame,
    count_log: DataFrame,
    clusters: DataFrame,
    timeout_seconds: int = PONG_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return each connection's first ping timeout while open, with the traffic sent between ping and deadline."""
    pings = find_unanswered_pings(heartbeats, timeout_seconds * SECOND)
    is_open_at_deadline = F.isnull("closed_at") | (
        F.col("deadline") < F.col("closed_at")
    )
    first_timeouts = cut_lineage(
        join_aggregate(pings, open_intervals(connection_log), CONNECTION)
        .filter((F.col("connected_at") <= F.col("pinged_at")) & is_open_at_deadline)
        .groupBy(*CONNECTION)
        .agg(
            F.min("pinged_at").alias("pinged_at"),
            F.min("deadline").alias("terminated_at"),
        )
    )
    traffic = traffic_per_connection(
        count_log,
        clusters,
        first_timeouts.toDF(*CONNECTION, "connected_at", "closed_at"),
    )
    wasted_traffic = traffic.select(
        *CONNECTION,
        *[F.col(name).alias(f"wasted_{name}") for name in ("messages", "bytes")],
    )
    return first_timeouts.join(wasted_traffic, list(CONNECTION))
