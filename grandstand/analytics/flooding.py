"""Detect users who send a disproportionate volume of reactions."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.times import MINUTE, SECOND, truncate
from grandstand.operators.users import (
    count_arrivals_by_instant,
    apply_per_user,
    filter_known_users,
)
from grandstand.plans.scans import trailing_sum, with_trailing_sum


def compute_peak_rates(reactions: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Return each user's peak reaction count in a sliding window of ``window_seconds``, and when it first occurred."""
    window_micros = window_seconds * SECOND

    def compute_regular_user_peaks(arrivals: DataFrame) -> DataFrame:
        arrival_times = arrivals.select(
            "user_id",
            F.unix_micros("received_at").alias("at"),
            F.lit(1).alias("arrivals"),
        )
        return _aggregate_peaks(
            arrival_times.withColumn(
                "rate", trailing_sum(["user_id"], "at", "arrivals", window_micros)
            )
        )

    def compute_hot_user_peaks(arrivals: DataFrame) -> DataFrame:
        return _aggregate_peaks(
            with_trailing_sum(
                count_arrivals_by_instant(arrivals),
                ["user_id"],
                "at",
                "arrivals",
                window_micros,
                "rate",
            )
        )

    return apply_per_user(reactions, compute_regular_user_peaks, compute_hot_user_peaks)


def _aggregate_peaks(rates: DataFrame) -> DataFrame:
    return rates.groupBy("user_id").agg(
        F.sum("arrivals").alias("reactions"),
        F.max("rate").alias("peak"),
        F.timestamp_micros(F.min(F.struct(-F.col("rate"), "at"))["at"]).alias(
            "peak_at"
        ),
    )


def find_heavy_hitters(
    reactions: DataFrame, share: Fraction = Fraction(1, 500), period_minutes: int = 10
) -> DataFrame:
    """Return all users with at least ``share`` of a period's reactions, and none with less than half that share.

    Spark's frequent-items sketch keeps a fixed number of counters per period rather than one per user, and
    per-task sketches are merged. The estimation error is less than a quarter of ``share``.
    """
    period_micros = period_minutes * MINUTE
    top_users = F.expr(
        f"approx_top_k(user_id, {math.ceil(2 / share)}, {math.ceil(16 / share)})"
    )
    periods = filter_known_users(reactions).groupBy(
        truncate("received_at", period_micros).alias("period_start")
    )
    estimates = periods.agg(
        F.count("*").alias("period_reactions"), top_users.alias("busiest")
    ).select(
        "period_start",
        F.inline("busiest").alias("user_id", "reactions"),
        "period_reactions",
    )
    threshold = share * 3 / 4
    return estimates.filter(
        F.col("reactions") * threshold.denominator
        >= F.col("period_reactions") * threshold.numerator
    )
