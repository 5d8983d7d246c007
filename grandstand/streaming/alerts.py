"""Streaming alerts for reaction surges, so that capacity can be scaled up in time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grandstand.functions.times import SECOND, shift
from grandstand.operators.counts import Windows, apply_watermark
from grandstand.operators.slots import SLOT, Surge
from grandstand.sinks.tables import AppendTable
from grandstand.streaming.runner import StateKind, RunConfig, start_foreach_batch


def detect_surges(
    events: DataFrame, surge: Surge = Surge(), lateness: int = Windows.lateness
) -> DataFrame:
    """Return the event-time slots with a surge, along with their ``reactions`` count and trailing ``baseline``.

    Events are pre-aggregated per slot, so only the counts are replicated across the sliding windows
    that cover a slot and its baseline. In streaming mode, a slot is emitted once the watermark passes its end.
    """
    slot_seconds = SLOT // SECOND
    slots = Windows(slot_seconds, slot_seconds, lateness)
    sliding_windows = Windows(slot_seconds * (surge.baseline_slots + 1), slot_seconds)
    slot_counts = (
        apply_watermark(events, slots).groupBy(slots.of().alias("slot")).count()
    )
    latest = F.max(F.struct(F.unix_micros("slot.end").alias("end"), "count"))
    totals = slot_counts.groupBy(sliding_windows.of("slot")).agg(
        latest.alias("latest"), F.sum("count").alias("total")
    )
    count = F.col("latest.count")
    baseline_sum = F.col("total") - F.col("latest.count")
    return totals.filter(
        (F.col("latest.end") == F.unix_micros("window.end"))
        & surge.holds(count, baseline_sum)
    ).select(
        shift("window.end", -SLOT - slots.lead).alias("slot_start"),
        count.alias("reactions"),
        (baseline_sum / surge.baseline_slots).alias("baseline"),
    )


def start_surge_alerts(
    events: DataFrame, alerts: AppendTable, config: RunConfig, surge: Surge = Surge()
) -> StreamingQuery:
    """Start a query that appends each surging slot to ``alerts`` exactly once."""
    return start_foreach_batch(
        detect_surges(events, surge),
        alerts.append,
        config,
        "surges",
        keeps=StateKind.WINDOWS,
    )
