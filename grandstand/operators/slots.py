"""Aggregate reactions into short tumbling windows (slots) for charts and models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.functions.times import SECOND, period_number, period_start
from grandstand.operators.counts import listed_type_counts
from grandstand.plans.scans import explode_ranges
from grandstand.session import cut_lineage

SLOT = 5 * SECOND


@dataclass(frozen=True)
class Surge:
    """Surge thresholds: a slot must reach both ``at_least`` reactions and ``factor`` times the trailing mean."""

    baseline_slots: int = 60
    factor: int = 2
    at_least: int = 10

    def holds(self, reactions: Column, baseline_total: Column) -> Column:
        """Check whether a slot is a surge, given the total over the preceding ``baseline_slots`` slots."""
        return (reactions >= self.at_least) & (
            reactions * self.baseline_slots >= baseline_total * self.factor
        )


def count_by_slot(events: DataFrame, time_col: str) -> DataFrame:
    """Count each listed type and the ``total`` per non-empty ``slot`` of ``time_col``."""
    by_slot = events.groupBy(period_number(time_col, SLOT).alias("slot"))
    return by_slot.agg(*listed_type_counts(), F.count("*").alias("total"))


def fill_missing_slots(slot_counts: DataFrame) -> DataFrame:
    """Add a zero-filled row for each missing slot between the first and the last."""
    slot_counts = cut_lineage(slot_counts)
    slot_range = slot_counts.agg(
        F.min("slot").alias("first"), F.max("slot").alias("last")
    )
    return (
        explode_ranges(slot_range, "slot").join(slot_counts, "slot", "left").fillna(0)
    )


def with_lags(
    slot_counts: DataFrame, columns: Sequence[str], max_lag: int
) -> DataFrame:
    """Return ``columns`` lagged by 0 to ``max_lag`` slots, as ``<name>_<lag>``, for each slot in ``slot_counts``.

    A lag that refers to a missing slot is null.
    """
    exploded = slot_counts.withColumn(
        "lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))
    )
    lag_aggs = [
        F.max(F.when(F.col("lag") == lag, F.col(name))).alias(f"{name}_{lag}")
        for name in columns
        for lag in range(max_lag + 1)
    ]
    pivoted = exploded.groupBy((F.col("slot") + F.col("lag")).alias("slot")).agg(
        F.min("lag").alias("lag"), *lag_aggs
    )
    return (
        pivoted.filter(F.col("lag") == 0)
        .drop("lag")
        .withColumn("slot_start", period_start(F.col("slot"), SLOT))
    )
