"""Late events and clock skew: how much data a watermark drops, and which users cause it.

These reports use a recorded broadcast to simulate what a stream with a fixed trigger interval would
have dropped. Such a stream closes a window once the watermark (the maximum event time of earlier
triggers minus the lateness limit) reaches the window's end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    millis_between,
    parse_event_time,
    period_number,
    shift,
    truncate,
)
from grandstand.operators.counts import Windows, above_threshold, window_bounds
from grandstand.operators.events import (
    CLOCK_TOLERANCE_SECONDS,
    is_future_dated,
    timed_events,
    timed_log_events,
)
from grandstand.operators.users import apply_per_user
from grandstand.plans.joins import join_aggregate, join_lookup
from grandstand.plans.quantiles import MEDIAN, exact_quantiles, gathered_quantiles
from grandstand.plans.scans import max_before, scan_steps
from grandstand.session import cut_lineage

TRIGGER_SECONDS = 5
CANDIDATE_LATENESS_LIMITS = (0, 5, 15, 60, 300)
DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def _with_prior_max_times(counts: DataFrame, **time_cols: Column) -> DataFrame:
    """Add the maximum of each time column over all earlier triggers to the per-``trigger`` counts."""
    counts = cut_lineage(counts)
    per_trigger = counts.groupBy("trigger").agg(
        *[F.max(time_col).alias(name) for name, time_col in time_cols.items()]
    )
    prior_max_times = scan_steps(
        per_trigger, [], "trigger", **{name: max_before(name) for name in time_cols}
    )
    return join_aggregate(counts, prior_max_times, ["trigger"])


def compute_late_event_loss(
    messages: DataFrame,
    windows: Windows = Windows(),
    trigger_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Count late events per window and type: those in the snapshot but missing from the published updates."""
    events = timed_log_events(messages)
    trigger = period_number("appended_at", trigger_seconds * SECOND).alias("trigger")
    trigger_counts = events.groupBy(trigger, windows.of(), "emoji_type").agg(
        F.count("*").alias("events"), F.max("event_time").alias("latest")
    )
    is_late = F.col("window.end") <= shift("newest", -windows.lateness * SECOND)
    counts = (
        _with_prior_max_times(trigger_counts, newest=F.col("latest"))
        .groupBy(F.col("window.start").alias("window_start"), "emoji_type")
        .agg(
            F.sum("events").alias("snapshot_count"),
            F.sum(F.when(is_late, F.col("events")).otherwise(0)).alias("late"),
        )
    )
    reported = counts.filter(F.col("snapshot_count") > windows.threshold)
    return reported.withColumn("update_count", F.col("snapshot_count") - F.col("late"))


def compare_lateness_limits(
    reactions: DataFrame,
    limits: Sequence[int] = CANDIDATE_LATENESS_LIMITS,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Count the events that would miss one or both of their default sliding windows under each lateness limit.

    Each limit is evaluated with and without first filtering out future-dated events.
    """
    slide = Windows().slide * SECOND
    trigger_counts = (
        timed_events(reactions)
        .groupBy(
            period_number("received_at", trigger_seconds * SECOND).alias("trigger"),
            truncate("event_time", slide).alias("slot_start"),
            is_future_dated().alias("ahead"),
        )
        .agg(F.count("*").alias("events"), F.max("event_time").alias("latest"))
    )
    is_trusted = ~F.col("ahead")
    trigger_counts = _with_prior_max_times(
        trigger_counts,
        newest=F.col("latest"),
        newest_trusted=F.when(is_trusted, F.col("latest")),
    )

    def evaluate_limit(limit: int, drop_future_dated: bool) -> Column:
        watermark = shift(
            "newest_trusted" if drop_future_dated else "newest", -limit * SECOND
        )
        misses_earlier, misses_later = (
            shift("slot_start", n * slide) <= watermark for n in (1, 2)
        )
        is_included = is_trusted if drop_future_dated else F.lit(True)
        conditions = {
            "events": F.lit(True),
            "missed_one": misses_earlier & ~misses_later,
            "missed_both": misses_later,
        }
        totals = [
            F.coalesce(
                F.sum(F.when(is_included & condition, F.col("events"))), F.lit(0)
            ).alias(name)
            for name, condition in conditions.items()
        ]
        return F.struct(
            F.lit(limit).alias("delay_seconds"),
            F.lit(drop_future_dated).alias("guarded"),
            *totals,
        )

    outcomes = [
        evaluate_limit(limit, drop_future_dated)
        for limit in limits
        for drop_future_dated in (False, True)
    ]
    return trigger_counts.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def compute_clock_skew(
    reactions: DataFrame, tolerance_seconds: int = CLOCK_TOLERANCE_SECONDS
) -> DataFrame:
    """Compute the exact median, minimum and maximum offset of each user's clock from the server clock."""
    offset = millis_between("received_at", parse_event_time(F.col("client_time")))
    quantile_args = ["user_id"], F.col("offset"), {"median_ms": MEDIAN}
    offsets = apply_per_user(
        reactions,
        whole=lambda df: gathered_quantiles(df.dropna(subset="offset"), *quantile_args),
        in_blocks=lambda df: exact_quantiles(
            df.dropna(subset="offset"), *quantile_args
        ),
        columns=[offset.alias("offset")],
    )
    median = F.col("median_ms")
    tolerance = tolerance_seconds * 1000
    return offsets.select(
        "user_id",
        F.col("size").alias("events"),
        "median_ms",
        F.col("least").alias("min_ms"),
        F.col("most").alias("max_ms"),
        F.when(median > tolerance, "ahead")
        .when(median < -tolerance, "behind")
        .otherwise("ok")
        .alias("verdict"),
    )


def compute_clock_corrected_counts(
    reactions: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Compute window counts after correcting skewed clocks by each user's median offset.

    A filter can only drop events with skewed timestamps. This reassigns them to the windows in which
    they occurred, and ``corrected`` reports how many events in each count were adjusted.
    """
    skewed_clocks = cut_lineage(
        compute_clock_skew(reactions)
        .filter(F.col("verdict") != "ok")
        .select("user_id", "median_ms")
    )
    events = timed_events(reactions).select("user_id", "emoji_type", "event_time")
    offset = F.coalesce("median_ms", F.lit(0)) * MILLISECOND
    with_offsets = join_lookup(events, skewed_clocks, ["user_id"], "left")
    corrected_events = with_offsets.withColumn(
        "event_time", shift("event_time", -offset)
    )
    counts = corrected_events.groupBy(windows.of(), "emoji_type").agg(
        F.count("*").alias("count"), F.count("median_ms").alias("corrected")
    )
    return above_threshold(counts, windows).select(
        *window_bounds(), "emoji_type", "count", "corrected"
    )


def compute_delay_quantiles(reactions: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Approximate ingest delay percentiles per arrival minute, with a rank error of at most 1/``accuracy``."""
    delay = millis_between("event_time", "received_at")
    minute_stats = (
        timed_events(reactions)
        .groupBy(truncate("received_at", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("events"),
            F.min(delay).alias("min_ms"),
            F.percentile_approx(delay, list(DELAY_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
            F.max(delay).alias("max_ms"),
        )
    )
    quantiles = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)
    ]
    return minute_stats.select("minute_start", "events", "min_ms", *quantiles, "max_ms")
