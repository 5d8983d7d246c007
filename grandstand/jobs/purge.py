"""Purge reactions sent by known bots from the store, and correct the counts they inflated."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.operators.counts import (
    WINDOW_KEY,
    Windows,
    count_windows,
    reported_counts,
)
from grandstand.operators.events import timed_events
from grandstand.sinks.tables import AppendTable, SnapshotTable


@dataclass(frozen=True)
class ReactionStore:
    """Stored reactions, their reported counts, and an audit trail of count corrections."""

    reactions: SnapshotTable
    counts: SnapshotTable
    audit: AppendTable
    windows: Windows = Windows()

    @classmethod
    def under(cls, folder: str, windows: Windows = Windows()) -> "ReactionStore":
        """Create a store with all three tables under ``folder``."""
        reactions, counts = (
            SnapshotTable(f"{folder}/{name}") for name in ("reactions", "counts")
        )
        return cls(reactions, counts, AppendTable(f"{folder}/audit"), windows)

    def fill(self, reactions: DataFrame) -> None:
        """Write ``reactions`` and their counts, unless the store is already populated."""
        if not self.counts.exists(reactions.sparkSession):
            self.counts.replace(
                reported_counts(
                    timed_events(self.reactions.replace(reactions)), self.windows
                )
            )

    def purge(self, labels: DataFrame, purge_id: str) -> DataFrame:
        """Remove users marked as bots in ``labels``, and return each count before and after, with its status.

        Only the removed rows are counted. The audit is written first and the reactions last, each idempotently per
        ``purge_id``, so rerunning a completed or interrupted purge never decrements a count twice.
        """
        spark = labels.sparkSession
        stored = self.reactions.read(spark)
        bots = labels.filter(F.col("automated") == 1)
        removed_counts = count_windows(
            timed_events(stored.join(bots, "user_id", "left_semi")), self.windows
        )
        corrections = self._corrections(
            self.counts.read(spark), removed_counts
        ).withColumn("purge", F.lit(purge_id))
        self.audit.append(corrections, purge_id)
        audit_rows = (
            self.audit.read(spark).filter(F.col("purge") == purge_id).drop("purge")
        )
        remaining_counts = audit_rows.filter(F.col("status") != "withdrawn")
        self.counts.replace(
            remaining_counts.select(*WINDOW_KEY, F.col("count_after").alias("count")),
            purge_id,
        )
        self.reactions.replace(
            stored.join(bots, "user_id", "left_anti").select(*stored.columns), purge_id
        )
        return audit_rows

    def _corrections(self, counts: DataFrame, removed_counts: DataFrame) -> DataFrame:
        combined = counts.unionByName(
            removed_counts.withColumnRenamed("count", "removed"),
            allowMissingColumns=True,
        )
        before = F.sum("count")
        after = F.sum("count") - F.coalesce(F.sum("removed"), F.lit(0))
        status = F.when(after <= self.windows.threshold, "withdrawn").when(
            after == before, "unchanged"
        )
        changes = combined.groupBy(*WINDOW_KEY).agg(
            before.alias("count_before"),
            after.alias("count_after"),
            status.otherwise("lowered").alias("status"),
        )
        return changes.dropna(subset="count_before")
