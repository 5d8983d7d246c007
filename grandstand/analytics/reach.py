"""Audience size over time, estimated from stored per-minute HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.functions.times import MINUTE, period_number, truncate
from grandstand.operators.users import filter_known_users
from grandstand.plans.scans import RunningAggregate, scan_steps

# 2^14 registers: at most 16 kB per minute, for a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
_MINUTES_PER_BLOCK = 1440


def build_minute_sketches(reactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of user IDs (``audience``) for each arrival minute."""
    by_minute = filter_known_users(reactions).groupBy(
        truncate("received_at", MINUTE).alias("minute_start")
    )
    return by_minute.agg(F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("audience"))


def _union_sketches(left: Column, right: Column) -> Column:
    # A union over no rows yields an empty sketch with the default lgConfigK. Skip it to preserve precision.
    left, right = (
        F.when(F.hll_sketch_estimate(sketch) > 0, sketch) for sketch in (left, right)
    )
    return F.coalesce(F.hll_union(left, right), left, right)


def estimate_reach(sketches: DataFrame, trailing_minutes: int = 10) -> DataFrame:
    """Estimate per-minute, trailing and cumulative distinct users from ``build_minute_sketches`` output."""
    minute_sketches = sketches.withColumn(
        "minute", period_number("minute_start", MINUTE)
    )
    cumulative = scan_steps(
        minute_sketches,
        [],
        "minute",
        _MINUTES_PER_BLOCK,
        earlier=RunningAggregate("audience", F.hll_union_agg, _union_sketches),
    )
    target_minute = F.explode(
        F.sequence("minute", F.col("minute") + (trailing_minutes - 1))
    )
    trailing = (
        minute_sketches.select(target_minute.alias("minute"), "audience")
        .groupBy("minute")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("trailing_users"))
    )
    estimates = cumulative.select(
        "minute",
        "minute_start",
        F.hll_sketch_estimate("audience").alias("minute_users"),
        F.hll_sketch_estimate(
            _union_sketches(F.col("earlier"), F.col("audience"))
        ).alias("reach"),
    )
    return estimates.join(trailing, "minute").select(
        "minute_start", "minute_users", "trailing_users", "reach"
    )
