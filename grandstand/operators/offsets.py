"""Track consumer group offsets in a log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.plans.joins import join_lookup, replicate

POSITIONS = "log_partition bigint, next_offset bigint"

# Maximum number of partitions whose offsets are inlined into the scan filter.
FILTERED_PARTITIONS = 200


def latest_positions(commits: DataFrame) -> DataFrame:
    """Return the most recently committed ``next_offset`` per consumer group and partition.

    The latest commit takes precedence even if its offset is lower, since that is how a group is rewound.
    """
    latest_offset = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("group_name", "log_partition").agg(
        latest_offset.alias("next_offset")
    )


def group_positions(commits: DataFrame, partitions: DataFrame) -> DataFrame:
    """Replicate ``partitions`` per consumer group and add the committed ``next_offset``, or null if there is none."""
    group_partitions = replicate(partitions, commits.select("group_name").distinct())
    return group_partitions.join(
        latest_positions(commits), ["group_name", "log_partition"], "left"
    )


def is_unread() -> Column:
    """Check whether a message is at or after ``next_offset``. Always true when ``next_offset`` is null."""
    return F.col("next_offset").isNull() | (F.col("log_offset") >= F.col("next_offset"))


def end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's end offset (its highest offset plus one) as ``next_offset``."""
    return messages.groupBy("log_partition").agg(
        (F.max("log_offset") + 1).alias("next_offset")
    )


def min_group_positions(positions: DataFrame, num_groups: int) -> DataFrame:
    """Return the minimum ``next_offset`` for each partition in which all ``num_groups`` groups have an offset."""
    min_offsets = positions.groupBy("log_partition").agg(
        F.min("next_offset").alias("next_offset"), F.count("*").alias("n")
    )
    return min_offsets.filter(F.col("n") == num_groups).drop("n")


def filter_from_offsets(
    messages: DataFrame, start_offsets: DataFrame | None
) -> DataFrame:
    """Keep messages at or after their partition's ``next_offset``. Partitions not in ``start_offsets`` are unfiltered.

    Offsets are pushed down to the scan to skip files and row groups. Above ``FILTERED_PARTITIONS``, a join is used.
    """
    if start_offsets is None:
        return messages
    bounds = start_offsets.select("log_partition", "next_offset")
    if len(offset_rows := bounds.take(FILTERED_PARTITIONS + 1)) > FILTERED_PARTITIONS:
        return (
            join_lookup(messages, bounds, ["log_partition"], "left")
            .filter(is_unread())
            .select(*messages.columns)
        )
    predicates = [
        f"(log_partition <> {partition} OR log_offset >= {offset})"
        for partition, offset in offset_rows
    ]
    return messages.filter(" AND ".join(predicates)) if predicates else messages


def unread_messages(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each consumer group's unread messages, tagged with its ``group_name``."""
    groups = commits.select("group_name").distinct()
    positions = latest_positions(commits)
    group_messages = replicate(
        filter_from_offsets(messages, min_group_positions(positions, groups.count())),
        groups,
    )
    return unread_by_group(group_messages, positions)


def unread_by_group(copies: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter messages already replicated per ``group_name`` to those the group has not yet consumed."""
    joined = join_lookup(copies, positions, ["group_name", "log_partition"], "left")
    return joined.filter(is_unread()).drop("next_offset")
