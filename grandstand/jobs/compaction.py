"""Compact the count log, retaining the highest count per window and type, plus all unread messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.operators.counts import WINDOW_KEY
from grandstand.operators.offsets import (
    is_unread,
    latest_positions,
    min_group_positions,
)
from grandstand.operators.published import parse_counts
from grandstand.plans.joins import join_lookup
from grandstand.schemas import LOG_POSITION_COLUMNS
from grandstand.session import cached
from grandstand.sinks.tables import SnapshotTable


def compact_count_log(
    messages: DataFrame,
    commits: DataFrame,
    compacted: SnapshotTable,
    summary: SnapshotTable,
) -> DataFrame:
    """Overwrite ``compacted`` with the retained messages, unchanged apart from added ``count`` and ``reason`` columns.

    The earliest message with the highest count per window and type is retained with reason ``keeper``. Others are
    retained, with reason ``unread``, only until every consumer group in ``commits`` has read them. ``summary`` records
    the number of messages retained and removed per partition.
    """
    num_groups = commits.select("group_name").distinct().count()
    min_offsets = min_group_positions(latest_positions(commits), num_groups)
    count = F.when(F.col("usable"), F.col("count")).alias("count")
    with cached(
        parse_counts(messages).select(
            *messages.drop("count", "reason").columns, *WINDOW_KEY, count
        )
    ) as parsed:
        top_message = F.min(
            F.struct(F.bitwise_not("count"), "appended_at", *LOG_POSITION_COLUMNS)
        ).alias("best")
        top_per_key = (
            parsed.dropna(subset="count").groupBy(*WINDOW_KEY).agg(top_message)
        )
        top_offsets = top_per_key.select(
            "best.log_partition", "best.log_offset", F.lit("keeper").alias("reason")
        )
        joined = join_lookup(parsed, min_offsets, ["log_partition"], "left").join(
            top_offsets, list(LOG_POSITION_COLUMNS), "left"
        )
        reason = F.coalesce(
            "reason", F.when(F.lit(num_groups > 0) & is_unread(), "unread")
        )
        retained = joined.withColumn("reason", reason).dropna(subset="reason")
        stored = compacted.replace(retained.drop(*WINDOW_KEY, "next_offset"))
    input_sizes = messages.groupBy("log_partition").count()
    sizes = input_sizes.join(
        stored.groupBy("log_partition").agg(F.count("*").alias("kept")),
        "log_partition",
        "left",
    )
    summary.replace(
        sizes.fillna(0).select(
            "log_partition", "kept", (F.col("count") - F.col("kept")).alias("removed")
        )
    )
    return stored
