"""Audience-wide analytics: timelines, trends, changes in the leading emoji type, and spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grandstand.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    truncate,
)
from grandstand.operators.counts import (
    Windows,
    above_threshold,
    count_windows,
    with_top_type,
)
from grandstand.operators.events import is_listed, timed_events
from grandstand.operators.slots import SLOT, Surge, count_by_slot, fill_missing_slots
from grandstand.operators.users import deduplicate_arrivals
from grandstand.plans.hot_keys import hot_keys, scan_by_key
from grandstand.plans.joins import join_aggregate
from grandstand.plans.partitions import repartition_by_keys
from grandstand.plans.scans import (
    scan_steps,
    sum_before,
    with_run_id,
    with_trailing_sum,
)
from grandstand.schemas import LISTED_TYPES
from grandstand.session import cut_lineage

SLOTS_PER_BLOCK = 1 << 14

_ROLLUP_KEYS = ("grain", "period_start", "all_types", "emoji_type")


def find_unlisted_types(reactions: DataFrame) -> DataFrame:
    """Report emoji types outside the five ``LISTED_TYPES``, with the likely intended type for each."""
    unlisted = reactions.filter(F.isnull("emoji_type") | ~is_listed())
    type_stats = unlisted.groupBy("emoji_type").agg(
        F.count("*").alias("reactions"),
        F.count_distinct("user_id").alias("users"),
        F.min("received_at").alias("first_seen"),
    )
    type_matches = [
        F.when(F.col("emoji_type").rlike(rf"(?i)^ *{name} *\z"), name)
        for name in LISTED_TYPES
    ]
    return type_stats.withColumn("meant_type", F.coalesce(*type_matches))


def build_timeline(reactions: DataFrame) -> DataFrame:
    """Count reactions per type and arrival slot, including empty slots, with a running total."""
    slots = fill_missing_slots(count_by_slot(reactions, "received_at"))
    return scan_steps(
        slots, [], "slot", SLOTS_PER_BLOCK, earlier=sum_before("total")
    ).select(
        period_start(F.col("slot"), SLOT).alias("slot_start"),
        *LISTED_TYPES,
        (F.col("total") - sum(F.col(name) for name in LISTED_TYPES)).alias("other"),
        "total",
        (F.col("earlier") + F.col("total")).alias("running_total"),
    )


def _compute_user_totals(events: DataFrame) -> DataFrame:
    """Count each user's ``reactions`` per rollup group, omitting groups in which they have none."""
    grain = F.col("grain")
    period = F.when(grain == "minute", F.col("minute")).when(
        grain == "hour", truncate("minute", HOUR)
    )
    return (
        events.groupBy("user_id", "minute", "emoji_type")
        .count()
        .withColumn("grain", F.explode(F.lit(["minute", "hour", "all"])))
        .withColumn("all_types", F.explode(F.lit([False, True])))
        .withColumns(
            {
                "period_start": period,
                "emoji_type": F.when(~F.col("all_types"), F.col("emoji_type")),
            }
        )
        .groupBy("user_id", *_ROLLUP_KEYS)
        .agg(F.sum("count").alias("reactions"))
    )


def build_rollup(reactions: DataFrame) -> DataFrame:
    """Count reactions and exact distinct users by minute, by hour and overall, per type and across all types.

    Regular users are partitioned by id, so per-task user counts can be summed. Hot and null user ids
    skip that repartition and are partially aggregated in their input partitions.
    """
    events = timed_events(reactions).select(
        "user_id", truncate("event_time", MINUTE).alias("minute"), "emoji_type"
    )
    is_hot = F.isnull("user_id") | F.col("user_id").isin(hot_keys(reactions, "user_id"))
    regular_events = repartition_by_keys(
        events.filter(~is_hot), ["user_id"], reactions.count()
    )
    totals = _compute_user_totals(regular_events).unionByName(
        _compute_user_totals(events.filter(is_hot))
    )
    return totals.groupBy(*_ROLLUP_KEYS).agg(
        F.sum("reactions").alias("reactions"), F.count("user_id").alias("users")
    )


def rank_trending_types(
    reactions: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Rank each window's emoji types by their count increase over the window that ends at its start."""
    zero = F.lit(0).cast("bigint")
    # Emit each count twice: for its own window, and as ``previous`` for the following window.
    stacked_counts = F.stack(
        F.lit(2), "window_start", "count", zero, "window_end", zero, "count"
    )
    window_counts = cut_lineage(
        count_windows(timed_events(reactions), windows)
        .select("emoji_type", stacked_counts.alias("window_start", "count", "previous"))
        .groupBy(F.unix_micros("window_start").alias("window"), "emoji_type")
        .agg(F.sum("count").alias("count"), F.sum("previous").alias("previous"))
    )
    totals = window_counts.groupBy("window").agg(F.sum("count").alias("total"))
    count = F.col("count")
    increase = F.col("count") - F.col("previous")
    sort_keys = {
        "fall": -increase,
        "scarcity": -count,
        "untyped": F.isnull("emoji_type"),
    }
    # Clients can send arbitrary types, so the number of types per window is unbounded.
    eligible = above_threshold(window_counts, windows).withColumns(sort_keys)
    ranked = scan_by_key(
        eligible, "window", [*sort_keys, "emoji_type"], ahead=sum_before(F.lit(1))
    )
    return join_aggregate(ranked, totals, ["window"]).select(
        F.timestamp_micros("window").alias("window_start"),
        "emoji_type",
        "count",
        (count / F.col("total")).alias("share"),
        "previous",
        increase.alias("rise"),
        (F.col("ahead") + 1).cast("int").alias("place"),
    )


def find_leader_runs(reactions: DataFrame) -> DataFrame:
    """Find runs of consecutive slots in which the same listed type has the highest count."""
    leaders = cut_lineage(
        with_top_type(
            count_by_slot(timed_events(reactions.filter(is_listed())), "event_time")
        )
    )
    runs = (
        with_run_id(leaders, ["emoji_type"], "slot")
        .groupBy("emoji_type", "run_id")
        .agg(
            period_start(F.min("slot"), SLOT).alias("run_start"),
            period_start(F.max("slot") + 1, SLOT).alias("run_end"),
            F.sum("count").alias("leader_reactions"),
            F.sum("total").alias("reactions"),
        )
    )
    return runs.select(
        "run_start", "run_end", "emoji_type", "leader_reactions", "reactions"
    )


def detect_spikes(reactions: DataFrame, surge: Surge = Surge()) -> DataFrame:
    """Find runs of consecutive slots that meet the ``surge`` criteria, with each run's peak and initial baseline."""
    slots = (
        timed_events(reactions)
        .groupBy(period_number("event_time", SLOT).alias("slot"))
        .count()
    )
    count = F.col("count")
    trailing_counts = with_trailing_sum(
        slots, [], "slot", "count", surge.baseline_slots + 1, "recent"
    )
    trailing_counts = trailing_counts.withColumn("recent", F.col("recent") - count)
    spike_slots = cut_lineage(
        trailing_counts.filter(surge.holds(count, F.col("recent")))
    )
    return (
        with_run_id(spike_slots, [], "slot")
        .groupBy("run_id")
        .agg(
            period_start(F.min("slot"), SLOT).alias("spike_start"),
            period_start(F.max("slot") + 1, SLOT).alias("spike_end"),
            F.sum(count).alias("reactions"),
            period_start(F.min_by("slot", F.struct(-count, "slot")), SLOT).alias(
                "peak_start"
            ),
            F.max(count).alias("peak_count"),
            (F.min_by("recent", "slot") / surge.baseline_slots).alias("baseline"),
        )
        .drop("run_id")
    )


def compute_window_user_stats(
    reactions: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Return counts per window and type, with distinct users and the most active user's id and count."""
    user_counts = count_windows(
        timed_events(reactions), windows, by=["emoji_type", "user_id"]
    )
    has_user_id = F.isnotnull("user_id")
    counts = user_counts.groupBy("window_start", "emoji_type").agg(
        F.sum("count").alias("count"),
        F.count("user_id").alias("users"),
        F.min(F.when(has_user_id, F.struct(-F.col("count"), "user_id")))[
            "user_id"
        ].alias("top_user_id"),
        F.max(F.when(has_user_id, F.col("count")).otherwise(0)).alias("top_user_count"),
    )
    return above_threshold(counts, windows)


def display_sample(
    reactions: DataFrame, max_per_slot: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``max_per_slot`` listed reactions per arrival slot, weighted to sum to the slot's count.

    Sampling takes the lowest seeded hashes, so it is independent of row order, and each task shuffles
    only its local top-k rows.
    """
    slotted = reactions.filter(is_listed()).withColumn(
        "slot_start", truncate("received_at", SLOT)
    )
    candidates = deduplicate_arrivals(slotted, "slot_start", "emoji_type")
    sample_window = Window.partitionBy("slot_start").orderBy(
        F.xxhash64(F.lit(seed), "arrival_id"), "arrival_id"
    )
    sampled = candidates.withColumn(
        "ticket", F.row_number().over(sample_window)
    ).filter(F.col("ticket") <= max_per_slot)
    weight = F.count("*") / F.least(F.count("*"), F.lit(max_per_slot))
    weights = candidates.groupBy("slot_start").agg(weight.alias("weight"))
    return sampled.join(weights, "slot_start").select(
        "arrival_id", "slot_start", "emoji_type", "weight"
    )
