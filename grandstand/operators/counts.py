"""Count reactions per type in sliding event-time windows, in batch or streaming mode."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.functions.messages import count_json, count_key
from grandstand.functions.times import DAY, SECOND, format_window_bound, shift
from grandstand.schemas import LISTED_TYPES

WINDOW_KEY = ("window_start", "window_end", "emoji_type")

# Spark's watermark starts at 1970, so watermarked streams are shifted forward 2,000 years to put even year 0 after it.
STREAM_TIME_SHIFT = 730_485 * DAY


@dataclass(frozen=True)
class Windows:
    """Sliding window settings. Durations are in seconds; only counts above ``threshold`` are published."""

    size: int = 10
    slide: int = 5
    lateness: int = 5
    threshold: int = 1

    def __post_init__(self):
        if not 0 < self.slide <= self.size or self.lateness < 0:
            raise ValueError(
                f"Expected 0 < slide <= size and lateness >= 0, got {self}"
            )

    @property
    def lead(self) -> int:
        """``STREAM_TIME_SHIFT`` rounded up to a multiple of the slide, which preserves window assignment."""
        return STREAM_TIME_SHIFT + -STREAM_TIME_SHIFT % (self.slide * SECOND)

    def of(self, time_col: str = "event_time") -> Column:
        """Return the epoch-aligned windows ``[start, end)`` containing ``time_col``, one row per window."""
        return F.window(time_col, f"{self.size} seconds", f"{self.slide} seconds")


def window_bounds(time_shift: int = 0) -> list[Column]:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end``, subtracting a stream's ``time_shift``."""
    return [
        shift(f"window.{bound}", -time_shift).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]


def assign_windows(events: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Expand each timestamped event into one row per window that contains it."""
    return events.select("*", windows.of()).select(*events.columns, *window_bounds())


def apply_watermark(events: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Add an event-time watermark so that a stream can close expired windows and evict their state.

    Event times shift forward by ``windows.lead`` to clear the initial watermark. Subtract it from the window bounds.
    """
    shifted = events.withColumn("event_time", shift("event_time", windows.lead))
    return shifted.withWatermark("event_time", f"{windows.lateness} seconds")


def watermarked_counts(events: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Compute ``reported_counts`` for a stream, dropping events that arrive after their window has closed."""
    counts = (
        apply_watermark(events, windows).groupBy(windows.of(), "emoji_type").count()
    )
    return above_threshold(
        counts.select(*window_bounds(windows.lead), "emoji_type", "count"), windows
    )


def count_windows(
    events: DataFrame, windows: Windows = Windows(), by: Sequence[str] = ("emoji_type",)
) -> DataFrame:
    """Count timestamped events per window and type. Duplicates are counted, and null types form their own group.

    Map-side partial aggregation means each task shuffles one row per window and type instead of one per event.
    """
    return (
        events.groupBy(windows.of(), *by).count().select(*window_bounds(), *by, "count")
    )


def add_counts(counts: DataFrame, *extra: Column) -> DataFrame:
    """Sum partial counts from disjoint sets of events per window and type, with any ``extra`` aggregates."""
    return counts.groupBy(*WINDOW_KEY).agg(F.sum("count").alias("count"), *extra)


def above_threshold(counts: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Keep the counts that exceed the publishing threshold."""
    return counts.filter(F.col("count") > windows.threshold)


def reported_counts(events: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Count events per window and type, keeping counts above the publishing threshold."""
    return above_threshold(count_windows(events, windows), windows)


def with_text_bounds(counts: DataFrame) -> DataFrame:
    """Format the window bounds as UTC strings for publishing."""
    return counts.withColumns(
        {bound: format_window_bound(bound) for bound in ("window_start", "window_end")}
    )


def encode_count_messages(
    counts: DataFrame, sent_at: Column | None = None
) -> DataFrame:
    """Encode counts as log messages keyed by window and type, timestamped with ``sent_at`` or otherwise on write."""
    timestamp_cols = [] if sent_at is None else ["appended_at"]
    timestamped = (
        counts if sent_at is None else counts.withColumn("appended_at", sent_at)
    )
    return with_text_bounds(timestamped).select(
        *timestamp_cols, count_key().alias("msg_key"), count_json().alias("msg_value")
    )


def top_counts(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` counts with their rank in ``place``, breaking ties by window start, then type."""
    sort_keys = [
        -F.col("count"),
        F.col("window_start"),
        F.isnull("emoji_type"),
        F.col("emoji_type"),
    ]
    entries = (
        counts.orderBy(*sort_keys)
        .limit(top_n)
        .select(F.struct(*sort_keys, F.struct("*").alias("row")).alias("entry"))
    )
    ranked = entries.agg(F.sort_array(F.collect_list("entry")).alias("entries")).select(
        F.posexplode("entries.row")
    )
    return ranked.select((F.col("pos") + 1).alias("place"), "col.*")


def listed_type_counts() -> list[Column]:
    """Return one count aggregate per listed type, aliased to the type's name."""
    return [
        F.count_if(F.col("emoji_type") == name).alias(name) for name in LISTED_TYPES
    ]


def with_top_type(type_counts: DataFrame) -> DataFrame:
    """Add the most frequent ``emoji_type``, its ``count`` and the ``total``, given one count column per listed type.

    Ties are broken alphabetically.
    """
    max_count = F.greatest(*LISTED_TYPES)
    return type_counts.withColumns(
        {
            "emoji_type": F.coalesce(
                *[
                    F.when(F.col(name) == max_count, name)
                    for name in sorted(LISTED_TYPES)
                ]
            ),
            "count": max_count,
            "total": sum(F.col(name) for name in LISTED_TYPES),
        }
    )
