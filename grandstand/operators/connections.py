"""Derive subscriber connection intervals from the socket servers' log.

A connection is open from its earliest connect (inclusive) to its earliest close (exclusive). It stays open
indefinitely without a close and never opens without a connect. Log events may be duplicated or out of order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.plans.hot_keys import Plan, split_by_key
from grandstand.plans.partitions import repartition_by_keys
from grandstand.plans.scans import scan_groups, scan_instants, sum_before
from grandstand.session import cut_lineage

CONNECTION = ("cluster_id", "connection_id")


def _time_of(kind: str) -> Column:
    return F.when(F.col("kind") == kind, F.col("logged_at"))


def summarise_connections(connection_log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the log per connection: user, ``connected_at``, ``closed_at``, ``last_error_at`` and ``extra_aggs``."""
    return connection_log.groupBy(*CONNECTION).agg(
        F.min("user_id").alias("user_id"),
        F.min(_time_of("connect")).alias("connected_at"),
        F.min(_time_of("close")).alias("closed_at"),
        F.max(_time_of("error")).alias("last_error_at"),
        *extra_aggs,
    )


def merged_membership(parts: DataFrame) -> DataFrame:
    """Merge partial ``summarise_connections`` results into one row per connection."""
    min_aggs = [
        F.min(name).alias(name) for name in ("user_id", "connected_at", "closed_at")
    ]
    return parts.groupBy(*CONNECTION).agg(
        *min_aggs, F.max("last_error_at").alias("last_error_at")
    )


def open_intervals(connection_log: DataFrame) -> DataFrame:
    """Return the connections that were open for a non-empty interval."""
    closed_at = F.col("closed_at")
    was_open = F.col("connected_at").isNotNull() & (
        closed_at.isNull() | (F.col("connected_at") < closed_at)
    )
    return summarise_connections(connection_log).filter(was_open).drop("last_error_at")


def count_open_intervals(
    intervals: DataFrame,
    probes: DataFrame,
    key: str,
    hot: Sequence | None = None,
    row_count: int = 0,
    summarise: Plan = lambda df: df,
) -> DataFrame:
    """Count the open intervals per ``key`` at each probe, connect and close timestamp.

    ``probes`` has ``key``, ``at`` and any number of numeric columns, which are summed per timestamp.
    The result has one row per key and ``at``, with the count just before it (``open_before``) and
    at it (``open``). Intervals become +1 and -1 deltas, which avoids a range join with the probes.

    All keys are treated as too large for one task unless ``hot`` lists the hot keys. The remaining keys are
    repartitioned based on ``row_count``, the number of probes, connects and closes. ``summarise`` may
    aggregate the result per key, which needs no additional shuffle for non-hot keys.
    """
    deltas = F.stack(F.lit(2), "connected_at", F.lit(1), "closed_at", F.lit(-1)).alias(
        "at", "change"
    )
    timeline = (
        intervals.select(key, deltas)
        .dropna(subset="at")
        .unionByName(probes, allowMissingColumns=True)
    )
    sum_aggs = [
        F.sum(name).alias(name) for name in timeline.columns if name not in (key, "at")
    ]

    def finalise_counts(running_totals: DataFrame) -> DataFrame:
        open_count = F.col("open_before") + F.coalesce("change", F.lit(0))
        return summarise(running_totals.withColumn("open", open_count).drop("change"))

    def count_regular_keys(df: DataFrame) -> DataFrame:
        per_timestamp = (
            repartition_by_keys(df, [key], row_count).groupBy(key, "at").agg(*sum_aggs)
        )
        return finalise_counts(
            scan_groups(per_timestamp, [key], ["at"], open_before=sum_before("change"))
        )

    def count_hot_keys(df: DataFrame) -> DataFrame:
        per_timestamp = cut_lineage(df.groupBy(key, "at").agg(*sum_aggs))
        return finalise_counts(
            scan_instants(
                per_timestamp,
                [key],
                "at",
                per_timestamp.count(),
                open_before=sum_before("change"),
            )
        )

    return (
        count_hot_keys(timeline)
        if hot is None
        else split_by_key(timeline, key, hot, count_regular_keys, count_hot_keys)
    )
