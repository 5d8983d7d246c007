"""Windowed counts over a stream of timestamped events, and the queries that write them to each sink."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grandstand.functions.times import SECOND, shift
from grandstand.operators.counts import (
    Windows,
    add_counts,
    encode_count_messages,
    apply_watermark,
    reported_counts,
    watermarked_counts,
    window_bounds,
    with_text_bounds,
)
from grandstand.operators.events import (
    CLOCK_TOLERANCE_SECONDS,
    is_future_dated,
    timed_events,
    timed_log_events,
    with_event_time,
)
from grandstand.operators.users import filter_known_users
from grandstand.schemas import LOG_POSITION_COLUMNS
from grandstand.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from grandstand.sinks.writers import ExportSink
from grandstand.sources.logs import LATEST, MessageLog, read_log_stream
from grandstand.streaming.runner import StateKind, RunConfig, start_foreach_batch

SNAPSHOT_TRIGGER_INTERVAL = "5 seconds"

# 2^13 registers: a few kilobytes per window, for a standard error of about 1.2%.
HLL_PRECISION_BITS = 13


def window_count_table(path: str) -> KeyedTable:
    """Return a table of window counts that sums counts on merge. Counts of 1 are kept, as they may grow."""
    schema = (
        "window_start timestamp, window_end timestamp, emoji_type string, count bigint"
    )
    return KeyedTable(path, schema, add_counts)


def start_count_updates(
    events: DataFrame,
    count_log: MessageLog,
    run: RunConfig,
    windows: Windows = Windows(),
    sent_at: Column | None = None,
) -> StreamingQuery:
    """Publish each trigger's updated counts as running totals, evicting closed windows from state."""
    messages = encode_count_messages(watermarked_counts(events, windows), sent_at)
    return start_foreach_batch(
        messages,
        count_log.append,
        run,
        "updates",
        mode="update",
        keeps=StateKind.WINDOWS,
    )


def start_live_counts(
    spark: SparkSession,
    event_log: MessageLog,
    count_log: MessageLog,
    run: RunConfig,
    windows: Windows = Windows(),
    start: str = LATEST,
) -> StreamingQuery:
    """Aggregate ``event_log`` into ``count_log``. A new job begins at ``start``; a restart resumes without data loss."""
    return start_count_updates(
        timed_log_events(read_log_stream(spark, event_log, run.state, start)),
        count_log,
        run,
        windows,
    )


def start_count_history(
    events: DataFrame,
    history: AppendTable,
    run: RunConfig,
    windows: Windows = Windows(),
    **tags: Column
) -> StreamingQuery:
    """Append each trigger's updated counts to ``history``, with ``tags`` as extra columns."""
    updates = watermarked_counts(events, windows).select(
        *[tag.alias(name) for name, tag in tags.items()], "*"
    )
    return start_foreach_batch(
        updates, history.append, run, "history", mode="update", keeps=StateKind.WINDOWS
    )


def start_count_export(
    events: DataFrame, sink: ExportSink, run: RunConfig, windows: Windows = Windows()
) -> StreamingQuery:
    """Export each trigger's updated counts through the caller's writers."""
    updates = with_text_bounds(watermarked_counts(events, windows))
    return start_foreach_batch(
        updates, sink.append, run, "export", mode="update", keeps=StateKind.WINDOWS
    )


def start_closed_windows(
    events: DataFrame,
    history: AppendTable,
    run: RunConfig,
    windows: Windows = Windows(),
) -> StreamingQuery:
    """Append each count once, after its window closes. Open windows remain in checkpointed state."""
    return start_foreach_batch(
        watermarked_counts(events, windows),
        history.append,
        run,
        "closed",
        keeps=StateKind.WINDOWS,
    )


def start_count_snapshot(
    events: DataFrame,
    snapshot: SnapshotTable,
    run: RunConfig,
    windows: Windows = Windows(),
) -> StreamingQuery:
    """Overwrite a snapshot of all counts on each trigger.

    Late events are never dropped, so every window stays in state. Use a new state directory per broadcast.
    """

    def write_batch(counts: DataFrame, label: str) -> None:
        snapshot.replace(counts, label)
        snapshot.sweep(counts.sparkSession)

    all_counts = reported_counts(events, windows)
    return start_foreach_batch(
        all_counts,
        write_batch,
        run,
        "snapshot",
        mode="complete",
        keeps=StateKind.ROWS,
        pace=SNAPSHOT_TRIGGER_INTERVAL,
    )


def drop_future_events(
    reactions: DataFrame, tolerance_seconds: int = CLOCK_TOLERANCE_SECONDS
) -> DataFrame:
    """Return timestamped reactions, dropping future-dated ones that would push the watermark past all others."""
    return timed_events(reactions).filter(~is_future_dated(tolerance_seconds))


def start_counts_with_quarantine(
    reactions: DataFrame,
    count_log: MessageLog,
    quarantine: AppendTable,
    run: RunConfig,
    windows: Windows = Windows(),
    tolerance_seconds: int = CLOCK_TOLERANCE_SECONDS,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Publish counts of reactions with a valid event time, and quarantine the rest with a reason."""
    reason = F.when(F.isnull("event_time"), "untimed").when(
        is_future_dated(tolerance_seconds), "future_stamped"
    )
    invalid_reactions = (
        with_event_time(reactions)
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
    )
    return (
        start_count_updates(
            drop_future_events(reactions, tolerance_seconds), count_log, run, windows
        ),
        start_foreach_batch(invalid_reactions, quarantine.append, run, "quarantine"),
    )


def _count_new_events(window_updates: DataFrame, windows: Windows) -> DataFrame:
    """Count each new event in its last window and in earlier ones still open, i.e. present in ``window_updates``."""
    micros_to_window_end = F.unix_micros("window_end") - F.col("new_at")
    lookback = F.col("back")
    max_lookback = F.coalesce(micros_to_window_end - 1, F.lit(0))
    exploded = window_updates.withColumn(
        "back",
        F.explode(F.sequence(F.lit(0), max_lookback, F.lit(windows.slide * SECOND))),
    )
    bounds = {
        bound: shift(bound, -lookback) for bound in ("window_start", "window_end")
    }
    increments = exploded.withColumns(
        {**bounds, "count": F.isnotnull("new_at").cast("bigint")}
    )
    counts = add_counts(increments, F.bool_or(lookback == 0).alias("is_open"))
    return counts.filter(F.col("is_open") & (F.col("count") > 0)).drop("is_open")


def start_deduplicated_counts(
    messages: DataFrame,
    counts: KeyedTable,
    run: RunConfig,
    windows: Windows = Windows(),
    max_ahead: int | None = None,
) -> StreamingQuery:
    """Merge event counts into a ``window_count_table``, deduplicating events that were resent or flushed again.

    Each event is shuffled once and kept in state until its last window closes. In earlier windows its deduplication key
    is all nulls, so all events of a type share one row, which Spark emits only while that window is open.

    Events without a user ID cannot be distinguished from duplicates, so all of them are counted. Deduplication uses an
    aggregation rather than ``dropDuplicates``, which would send every duplicate of a hot event to the same task.
    """
    events = timed_log_events(
        messages, LOG_POSITION_COLUMNS, with_user=True, max_ahead=max_ahead
    )
    position_fields = {
        name: F.when(F.isnull("user_id"), F.col(name))
        for name in (*LOG_POSITION_COLUMNS, "position")
    }
    key_fields = {
        "user_id": F.col("user_id"),
        "sent": F.unix_micros("event_time"),
        **position_fields,
    }
    dedup_key = F.struct(*[value.alias(name) for name, value in key_fields.items()])
    event_micros = F.col("identity.sent")
    in_last_window = (
        event_micros + windows.lead
        < F.unix_micros("window.start") + windows.slide * SECOND
    )
    null_key = F.struct(*[F.lit(None).alias(name) for name in key_fields])
    window_updates = (
        apply_watermark(events.withColumn("identity", dedup_key), windows)
        .select(
            windows.of(),
            "emoji_type",
            "identity",
            F.current_timestamp().alias("trigger"),
        )
        .withColumn(
            "identity", F.when(in_last_window, F.col("identity")).otherwise(null_key)
        )
        .groupBy("window", "emoji_type", "identity")
        .agg((F.min("trigger") == F.max("trigger")).alias("is_new"))
        .select(
            *window_bounds(windows.lead),
            "emoji_type",
            F.when(F.col("is_new"), event_micros).alias("new_at")
        )
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        counts.merge(_count_new_events(batch, windows), label)
        counts.sweep(batch.sparkSession)

    return start_foreach_batch(
        window_updates,
        write_batch,
        run,
        "deduplicated",
        mode="update",
        keeps=StateKind.ROWS,
    )


def start_window_distinct_users(
    events: DataFrame,
    updates: AppendTable,
    run: RunConfig,
    windows: Windows = Windows(),
) -> StreamingQuery:
    """Append the reaction count and approximate distinct users of each updated window, using one HyperLogLog each."""
    per_window = apply_watermark(filter_known_users(events), windows).groupBy(
        windows.of()
    )
    estimates = per_window.agg(
        F.count("*").alias("reactions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_PRECISION_BITS)).alias(
            "users"
        ),
    ).select(window_bounds(windows.lead)[0], "reactions", "users")
    return start_foreach_batch(
        estimates,
        updates.append,
        run,
        "reactors",
        mode="update",
        keeps=StateKind.WINDOWS,
    )


def get_latest_distinct_users(updates: DataFrame) -> DataFrame:
    """Return the latest update for each window written by ``start_window_distinct_users``."""
    return updates.groupBy("window_start").agg(
        F.max("reactions").alias("reactions"),
        F.max_by("users", "reactions").alias("users"),
    )
