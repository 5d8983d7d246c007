"""Viewer behaviour: top fans, reaction type transitions and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grandstand.functions.times import MINUTE, period_number, period_start
from grandstand.operators.events import is_listed
from grandstand.operators.users import (
    count_by_user_and_type,
    with_previous_reaction,
    filter_known_users,
)


def rank_top_fans(
    reactions: DataFrame, labels: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most active users for each listed type, excluding users labelled as bots.

    Spark applies the limit before the final shuffle, so no single task has to rank all users of a type.
    """
    bots = labels.filter(F.col("automated") == 1)
    user_counts = count_by_user_and_type(reactions.filter(is_listed())).join(
        bots, "user_id", "left_anti"
    )
    rank_window = Window.partitionBy("emoji_type").orderBy(
        F.desc("reactions"), "first_at", "user_id"
    )
    rank = F.row_number().over(rank_window).alias("place")
    ranked = user_counts.select("emoji_type", rank, "user_id", "reactions", "first_at")
    return ranked.filter(F.col("place") <= top_n)


def compute_type_transitions(reactions: DataFrame) -> DataFrame:
    """Compute the count, share, distinct users and mean time gap of each transition between listed types."""
    transitions = with_previous_reaction(reactions.filter(is_listed())).filter(
        F.isnotnull("previous_type")
    )
    pair_stats = transitions.groupBy(
        F.col("previous_type").alias("from_type"), F.col("emoji_type").alias("to_type")
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("user_id").alias("users"),
        F.avg("gap_seconds").alias("mean_gap_seconds"),
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_type")
    )
    return pair_stats.select(
        "from_type",
        "to_type",
        "transitions",
        "users",
        share.alias("share"),
        "mean_gap_seconds",
    )


def compute_cohort_retention(
    reactions: DataFrame, period_minutes: int = 10
) -> DataFrame:
    """Compute retention per period, grouping users into cohorts by the period of their first reaction.

    Reactions are first deduplicated by user and period, so high-volume users carry no extra weight.
    """
    period_micros = period_minutes * MINUTE
    user_periods = (
        filter_known_users(reactions)
        .select("user_id", period_number("received_at", period_micros).alias("period"))
        .distinct()
    )
    cohort_counts = (
        user_periods.withColumn(
            "cohort", F.min("period").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort", "period")
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_counts.select(
        period_start(F.col("cohort"), period_micros).alias("cohort_start"),
        (F.col("period") - F.col("cohort")).alias("periods_later"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )
