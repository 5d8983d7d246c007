"""Incrementally maintain a table of each user's totals and favourite emoji type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.operators.users import count_by_user_and_type
from grandstand.sinks.tables import KeyedTable


def _total_aggregates() -> tuple[Column, ...]:
    return (
        F.sum("reactions").alias("reactions"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def type_count_table(path: str) -> KeyedTable:
    """Return the table that stores ``count_by_user_and_type`` results.

    Updating a user's favourite requires these per-type counts; profiles alone are not enough.
    """
    return KeyedTable(
        path,
        "user_id bigint, emoji_type string, reactions bigint, first_at timestamp, last_at timestamp",
        combine=lambda type_counts: type_counts.groupBy("user_id", "emoji_type").agg(
            *_total_aggregates()
        ),
    )


def build_user_profiles(type_counts: DataFrame) -> DataFrame:
    """Build one profile per user. The favourite is the most frequent type, with ties going to the smallest value."""
    sort_key = F.when(
        F.isnotnull("emoji_type"), F.struct(-F.col("reactions"), "emoji_type")
    )
    return type_counts.groupBy("user_id").agg(
        *_total_aggregates(),
        F.count("emoji_type").alias("types"),
        F.min(sort_key)["emoji_type"].alias("favourite")
    )


def profile_table(path: str) -> KeyedTable:
    """Return the table that stores ``build_user_profiles`` results.

    Reaction counts only increase, so a user's latest profile is the one with the highest count.
    """

    def get_latest_profiles(profiles: DataFrame) -> DataFrame:
        return (
            profiles.groupBy("user_id")
            .agg(F.max_by(F.struct("*"), "reactions").alias("row"))
            .select("row.*")
        )

    schema = "user_id bigint, reactions bigint, first_at timestamp, last_at timestamp, types bigint, favourite string"
    return KeyedTable(path, schema, get_latest_profiles)


def load_profiles(
    reactions: DataFrame, load_id: str, type_counts: KeyedTable, profiles: KeyedTable
) -> DataFrame:
    """Merge one load of reactions into a ``type_count_table``, and upsert its users' rows in a ``profile_table``.

    Idempotent per ``load_id``. Loads must not overlap, which is guaranteed if they are split by
    ``received_at``.
    """
    spark = reactions.sparkSession
    type_counts.merge(count_by_user_and_type(reactions), load_id)
    affected_counts = type_counts.read(spark).join(
        reactions.select("user_id").distinct(), "user_id", "left_semi"
    )
    profiles.merge(build_user_profiles(affected_counts), load_id)
    return profiles.read(spark)
