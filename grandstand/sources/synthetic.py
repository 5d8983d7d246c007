"""Uniform synthetic traffic for load-testing the counting job."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.functions.times import format_event_time
from grandstand.schemas import LISTED_TYPES

EVENTS_PER_SECOND = 200


@dataclass(frozen=True)
class LoadProfile:
    """Synthetic traffic settings. The same profile generates the same events on any cluster."""

    users: int = 100
    interval_ms: int = 1000 // EVENTS_PER_SECOND
    types: tuple[str, ...] = LISTED_TYPES
    seed: int = 0


def _events_from_ticks(
    ticks: DataFrame, sequence_col: str, event_time: Column, profile: LoadProfile
) -> DataFrame:
    """Generate one event per input row. User and type depend only on the seed and the ``sequence_col`` value."""

    def hash_bucket(salt: str, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(f"{profile.seed}/{salt}"), sequence_col),
            F.lit(num_buckets),
        ).cast("int")

    return ticks.select(
        F.col(sequence_col).alias("event_no"),
        (hash_bucket("user", profile.users) + 1).alias("user_id"),
        F.lit(list(profile.types))[hash_bucket("type", len(profile.types))].alias(
            "emoji_type"
        ),
        format_event_time(event_time).alias("client_time"),
    )


def generate_events(
    spark: SparkSession, count: int, start_ms: int, profile: LoadProfile = LoadProfile()
) -> DataFrame:
    """Generate ``count`` evenly spaced events from ``start_ms`` (epoch ms), uniform over users and types."""
    return _events_from_ticks(
        spark.range(count),
        "id",
        F.timestamp_millis(F.col("id") * profile.interval_ms + start_ms),
        profile,
    )


def stream_events(
    spark: SparkSession,
    events_per_second: int = EVENTS_PER_SECOND,
    profile: LoadProfile = LoadProfile(),
) -> DataFrame:
    """Generate an unbounded stream of synthetic events with wall-clock timestamps."""
    ticks = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", events_per_second)
        .load()
    )
    return _events_from_ticks(ticks, "value", F.col("timestamp"), profile)


def generate_events_like(
    traffic: DataFrame, timestamp_col: str, profile: LoadProfile = LoadProfile()
) -> DataFrame:
    """Generate as many synthetic events as ``traffic`` has rows, starting at its earliest ``timestamp_col``."""
    count, start_ms = traffic.agg(
        F.count("*"), F.unix_millis(F.min(timestamp_col))
    ).first()
    return generate_events(traffic.sparkSession, count, start_ms or 0, profile)
