"""Per-user reaction operators: deduplication by arrival, counts by type and ordered scans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grandstand.functions.times import SECOND
from grandstand.plans.hot_keys import Plan, hot_keys, split_by_key
from grandstand.plans.partitions import repartition_by_keys
from grandstand.plans.scans import RunningAggregate, max_before, scan_groups, scan_rows

ARRIVAL_ORDER = ("received_at", "arrival_id")


def filter_known_users(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``user_id``."""
    return events.filter(F.col("user_id").isNotNull())


def deduplicate_arrivals(reactions: DataFrame, *columns: str) -> DataFrame:
    """Select ``arrival_id`` and ``columns`` from stored reactions, removing duplicates caused by repeated writes."""
    return reactions.select("arrival_id", *columns).distinct()


def count_by_user_and_type(reactions: DataFrame) -> DataFrame:
    """Count distinct ``reactions`` per user and type, with the first and last arrival times."""
    arrivals = deduplicate_arrivals(
        filter_known_users(reactions), "user_id", "emoji_type", "received_at"
    )
    return arrivals.groupBy("user_id", "emoji_type").agg(
        F.count("*").alias("reactions"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def apply_per_user(
    reactions: DataFrame,
    whole: Plan,
    in_blocks: Plan,
    columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply one of two equivalent plans to each user's deduplicated arrivals, depending on skew.

    Both receive ``user_id``, ``received_at``, ``arrival_id`` and ``columns``. ``whole`` receives regular
    users, already partitioned by user, and needs no additional shuffle. ``in_blocks`` receives any
    hot-key users and must not shuffle all of a user's rows into one partition.
    """
    arrivals = filter_known_users(reactions).select("user_id", *ARRIVAL_ORDER, *columns)
    previous_id = F.lag("arrival_id").over(
        Window.partitionBy("user_id").orderBy(*ARRIVAL_ORDER)
    )

    def repartition_and_deduplicate(df: DataFrame) -> DataFrame:
        by_user = repartition_by_keys(df, ["user_id"], df.count())
        flagged = by_user.withColumn(
            "is_copy", previous_id.eqNullSafe(F.col("arrival_id"))
        )
        return flagged.filter(~F.col("is_copy")).drop("is_copy")

    return split_by_key(
        arrivals,
        "user_id",
        hot_keys(arrivals, "user_id"),
        whole=lambda df: whole(repartition_and_deduplicate(df)),
        in_blocks=lambda df: in_blocks(df.distinct()),
    )


def count_arrivals_by_instant(arrivals: DataFrame) -> DataFrame:
    """Return the number of ``arrivals`` and the minimum arrival ID per user and epoch microsecond ``at``.

    This bounds the number of rows per user in any time range, regardless of the user's event rate.
    """
    return arrivals.groupBy("user_id", F.unix_micros("received_at").alias("at")).agg(
        F.count("*").alias("arrivals"), F.min("arrival_id").alias("first_id")
    )


def with_previous_reaction(
    reactions: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Return each user's deduplicated arrivals with ``previous_type`` and ``gap_seconds`` since the previous reaction.

    Additional running ``aggregates`` use the same ordering and need no extra shuffle.
    """
    aggregates["previous"] = max_before(F.struct(*ARRIVAL_ORDER, "emoji_type"))
    with_previous = apply_per_user(
        reactions,
        whole=lambda arrivals: scan_groups(
            arrivals, ["user_id"], ARRIVAL_ORDER, **aggregates
        ),
        in_blocks=lambda arrivals: scan_rows(
            arrivals, ["user_id"], ARRIVAL_ORDER, arrivals.count(), **aggregates
        ),
        columns=["emoji_type"],
    )
    gap = (
        F.unix_micros("received_at") - F.unix_micros("previous.received_at")
    ) / SECOND
    return with_previous.withColumns(
        {"previous_type": F.col("previous.emoji_type"), "gap_seconds": gap}
    ).drop("previous")
