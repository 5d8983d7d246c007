"""Streaming count queries, run against the recorded broadcast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.functions.times import parse_window_bound
from grandstand.operators.counts import above_threshold, with_text_bounds
from grandstand.operators.events import decode_payload, timed_events, timed_log_events
from grandstand.operators.published import current_counts, parse_counts
from grandstand.queries import sql
from grandstand.queries.playback import (
    QUARTER_SPLIT_OFFSETS,
    replay_table,
    make_drain_config,
    replay_log,
)
from grandstand.schemas import COUNT_FIELDS
from grandstand.session import new_scratch_path
from grandstand.sinks.tables import AppendTable, SnapshotTable
from grandstand.sinks.writers import ExportSink
from grandstand.sources.logs import LATEST, ParquetLog
from grandstand.sources.tables import stream_table
from grandstand.streaming import counting, serving
from grandstand.streaming.alerts import start_surge_alerts
from grandstand.streaming.drill import run_export_recovery_drill
from grandstand.streaming.processor import (
    Outputs,
    ProgressRecorder,
    summarize_progress_by_delivery,
    run_processor,
    supervise_queries,
)
from grandstand.streaming.runner import RunConfig, await_all, stopping
from grandstand.streaming.sessions import SessionTable, start_user_sessions

_LOG_WINDOWS = sql.assign_windows(sql.LOGGED_EVENTS)
_REACTION_WINDOWS = sql.assign_windows(sql.TIMED_REACTIONS)


def _read_reaction_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return timed_events(stream_table(spark, sf_dir, "reactions"))


def _read_exported_counts(spark: SparkSession, export: ExportSink) -> DataFrame:
    lines = spark.read.text(export.path, recursiveFileLookup=True).toDF("msg_value")
    return parse_counts(lines).select(
        *COUNT_FIELDS, F.col("msg_value").alias("payload")
    )


def _run_stream_processor(spark: SparkSession, sf_dir: str) -> Outputs:
    folder = new_scratch_path(spark, "processor")
    outputs = Outputs.under(folder)
    run_processor(
        stream_table(spark, sf_dir, "event_log"), outputs, make_drain_config(folder)
    )
    return outputs


def live_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main streaming count job on the event log and return the current totals from the count log."""
    folder = new_scratch_path(spark, "live-counts")
    count_log = ParquetLog(f"{folder}/count_log")
    events = timed_log_events(stream_table(spark, sf_dir, "event_log"))
    counting.start_count_updates(
        events, count_log, make_drain_config(folder)
    ).awaitTermination()
    return current_counts(count_log.read(spark))


LIVE_COUNTS_JOB_SQL = sql.count_by_window(_LOG_WINDOWS, as_text=True)


def live_counts_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restart the count job from its checkpoint at half time, preserving the counts and the watermark."""
    folder = new_scratch_path(spark, "restarted-counts")
    count_log = ParquetLog(f"{folder}/count_log")
    for messages in replay_table(spark, sf_dir, "event_log", folder):
        counting.start_count_updates(
            timed_log_events(messages), count_log, make_drain_config(folder)
        ).awaitTermination()
    return current_counts(count_log.read(spark))


LIVE_COUNTS_RESTART_SQL = sql.count_by_window(
    sql.assign_open_windows(sql.LOGGED_EVENTS, sql.broadcast_half("appended_at")),
    as_text=True,
)


def latest_offset_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Start from the latest offsets of a half-written event log and count only the events appended afterwards."""
    folder = new_scratch_path(spark, "joined-counts")
    count_log = ParquetLog(f"{folder}/count_log")
    midpoint_offset = (
        F.min("log_offset").cast("decimal(20,0)") + F.max("log_offset")
    ) / 2
    for event_log in replay_log(spark, sf_dir, "event_log", folder, midpoint_offset):
        counting.start_live_counts(
            spark, event_log, count_log, make_drain_config(folder), start=LATEST
        ).awaitTermination()
    return current_counts(count_log.read(spark))


_LATER_HALF = f"""(
    SELECT * FROM {sql.EVENT_LOG} WINDOW own AS (PARTITION BY log_partition)
    QUALIFY log_offset - min(log_offset) OVER own > max(log_offset) OVER own - log_offset)"""
LATEST_OFFSET_COUNTS_JOB_SQL = sql.count_by_window(
    sql.assign_windows(sql.explode_events(_LATER_HALF)), as_text=True
)


def sink_count_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the stored reactions through the count job and return the keyed JSON messages it publishes."""
    folder = new_scratch_path(spark, "count-updates")
    count_log = ParquetLog(f"{folder}/count_log")
    counting.start_count_updates(
        _read_reaction_stream(spark, sf_dir), count_log, make_drain_config(folder)
    ).awaitTermination()
    return decode_payload(count_log.read(spark))


SINK_COUNT_UPDATES_SQL = f"""
    SELECT CAST(json_object('window_start', window_start, 'emoji_type', emoji_type) AS VARCHAR) AS key,
           {sql.COUNT_JSON} AS value
    FROM ({sql.count_by_window(_REACTION_WINDOWS, as_text=True)})"""


def count_snapshot_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite a full snapshot of the counts after each half, including late events."""
    folder = new_scratch_path(spark, "snapshot")
    snapshot = SnapshotTable(f"{folder}/snapshot")
    for messages in replay_table(spark, sf_dir, "event_log", folder):
        counting.start_count_snapshot(
            timed_log_events(messages), snapshot, make_drain_config(folder)
        ).awaitTermination()
    return snapshot.read(spark)


COUNT_SNAPSHOT_JOB_SQL = sql.count_by_window(_LOG_WINDOWS)


def sink_count_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the stored reactions and return a full snapshot of their counts."""
    folder = new_scratch_path(spark, "reaction-snapshot")
    snapshot = SnapshotTable(f"{folder}/snapshot")
    counting.start_count_snapshot(
        _read_reaction_stream(spark, sf_dir), snapshot, make_drain_config(folder)
    ).awaitTermination()
    return snapshot.read(spark)


SINK_COUNT_SNAPSHOT_SQL = sql.count_by_window(_REACTION_WINDOWS)


def count_update_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the event log one quarter at a time and return every running total the count job publishes."""
    folder = new_scratch_path(spark, "update-history")
    history = AppendTable(f"{folder}/history")
    for delivery_number, messages in enumerate(
        replay_table(spark, sf_dir, "event_log", folder, QUARTER_SPLIT_OFFSETS), start=1
    ):
        events = timed_log_events(messages)
        counting.start_count_history(
            events, history, make_drain_config(folder), delivery=F.lit(delivery_number)
        ).awaitTermination()
    return history.read(spark)


COUNT_UPDATE_HISTORY_SQL = f"""
    SELECT delivery, make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end, emoji_type,
           CAST(sum(count(*)) OVER (PARTITION BY ws, emoji_type ORDER BY delivery) AS BIGINT) AS count
    FROM {sql.assign_open_windows(sql.LOGGED_EVENTS, sql.broadcast_quarter("appended_at"))}
    GROUP BY delivery, ws, we, emoji_type QUALIFY count > 1"""


def watermark_late_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stored reactions one half at a time without filtering future-dated events.

    A single fast client clock can therefore advance the watermark and close later windows early.
    """
    folder = new_scratch_path(spark, "unguarded-counts")
    count_log = ParquetLog(f"{folder}/count_log")
    for reactions in replay_table(spark, sf_dir, "reactions", folder):
        counting.start_count_updates(
            timed_events(reactions), count_log, make_drain_config(folder)
        ).awaitTermination()
    return current_counts(count_log.read(spark))


WATERMARK_LATE_DATA_SQL = sql.count_by_window(
    sql.assign_open_windows(sql.TIMED_REACTIONS, sql.broadcast_half("received_at")),
    as_text=True,
)


def checkpoint_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return closed windows from two runs sharing a checkpoint. Windows open at half time close in the second run."""
    folder = new_scratch_path(spark, "resumed-history")
    history = AppendTable(f"{folder}/history")
    for reactions in replay_table(spark, sf_dir, "reactions", folder):
        counting.start_closed_windows(
            counting.drop_future_events(reactions), history, make_drain_config(folder)
        ).awaitTermination()
    return history.read(spark)


def _closed_windows_sql(windows: str) -> str:
    return sql.count_by_window(
        f"(SELECT * FROM {windows} QUALIFY we <= max(t) OVER () - {5 * sql.MICROS_PER_SECOND})"
    )


CHECKPOINT_RESUME_SQL = _closed_windows_sql(
    sql.assign_open_windows(sql.TRUSTED_REACTIONS, sql.broadcast_half("received_at"))
)


def trigger_micro_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay quarters into a snapshot query with a processing-time trigger and return each micro-batch's input row count."""
    folder = new_scratch_path(spark, "clocked-snapshot")
    deliveries = replay_table(spark, sf_dir, "event_log", folder, QUARTER_SPLIT_OFFSETS)
    run_config = RunConfig(f"{folder}/state", interval="100 milliseconds")
    progress = AppendTable(f"{folder}/progress")
    query = counting.start_count_snapshot(
        timed_log_events(next(deliveries)),
        SnapshotTable(f"{folder}/snapshot"),
        run_config,
    )
    with stopping([query]):
        query.processAllAvailable()
        for _ in deliveries:
            query.processAllAvailable()
    ProgressRecorder(spark, progress).record({"snapshot": query})
    return (
        progress.read(spark)
        .filter(F.col("input_rows") > 0)
        .select("batch_id", "input_rows")
    )


TRIGGER_MICRO_BATCHES_SQL = f"""
    SELECT CAST({sql.broadcast_quarter("appended_at")} - 1 AS BIGINT) AS batch_id, count(*) AS input_rows
    FROM event_log GROUP BY ALL"""


def progress_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total input rows and peak state rows reported by a supervised count query."""
    folder = new_scratch_path(spark, "supervised-counts")
    progress = AppendTable(f"{folder}/progress")
    query = counting.start_count_updates(
        _read_reaction_stream(spark, sf_dir),
        ParquetLog(f"{folder}/log"),
        make_drain_config(folder),
    )
    supervise_queries({"updates": query}, ProgressRecorder(spark, progress))
    progress_by_output = progress.read(spark).groupBy("output")
    return progress_by_output.agg(
        F.sum("input_rows").alias("input_rows"), F.max("state_rows").alias("state_rows")
    )


PROGRESS_METRICS_SQL = f"""
    SELECT 'updates' AS output, (SELECT count(*) FROM reactions) AS input_rows, count(*) AS state_rows
    FROM ({sql.count_by_window(_REACTION_WINDOWS, above=0)})"""


def stream_processor_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the tap, updates and snapshot queries together and summarize each sink's output."""
    outputs = _run_stream_processor(spark, sf_dir)

    def summarize_sink(sink_name: str, df: DataFrame, value_column: str) -> DataFrame:
        total = F.coalesce(F.sum(value_column), F.lit(0))
        return df.agg(
            F.lit(sink_name).alias("sink"),
            F.count("*").alias("entries"),
            total.alias("total"),
        )

    return (
        summarize_sink("tap", outputs.tap.read(spark), "value_bytes")
        .unionByName(
            summarize_sink(
                "updates", current_counts(outputs.updates.read(spark)), "count"
            )
        )
        .unionByName(summarize_sink("snapshot", outputs.snapshot.read(spark), "count"))
    )


STREAM_PROCESSOR_JOB_SQL = f"""
    SELECT 'tap' AS sink, count(*) AS entries, CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS total
    FROM event_log
    UNION ALL
    SELECT unnest(['updates', 'snapshot']), count(*), CAST(coalesce(sum(count), 0) AS BIGINT)
    FROM ({COUNT_SNAPSHOT_JOB_SQL})"""


def multi_sink_processor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the tap, updates and snapshot queries together and return the final counts in each count sink."""
    outputs = _run_stream_processor(spark, sf_dir)
    updates = current_counts(outputs.updates.read(spark)).select(
        F.lit("updates").alias("sink"), "*"
    )
    return updates.unionByName(
        with_text_bounds(outputs.snapshot.read(spark)).withColumn(
            "sink", F.lit("snapshot")
        )
    )


MULTI_SINK_PROCESSOR_SQL = (
    f"SELECT unnest(['updates', 'snapshot']) AS sink, * FROM ({LIVE_COUNTS_JOB_SQL})"
)


def stream_progress_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the input message count reported by each processor output for each half."""
    folder = new_scratch_path(spark, "monitored-processor")
    outputs = Outputs.under(folder)
    for delivery_number, messages in enumerate(
        replay_table(spark, sf_dir, "event_log", folder), start=1
    ):
        run_processor(
            messages, outputs, make_drain_config(folder), delivery=delivery_number
        )
    return summarize_progress_by_delivery(outputs.progress.read(spark))


def foreach_partition_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the event log counts with one custom writer per partition and read the files back."""
    folder = new_scratch_path(spark, "export")
    export = ExportSink(f"{folder}/export")
    events = timed_log_events(stream_table(spark, sf_dir, "event_log"))
    counting.start_count_export(
        events, export, make_drain_config(folder)
    ).awaitTermination()
    return _read_exported_counts(spark, export).drop("payload")


FOREACH_PARTITION_SINK_SQL = LIVE_COUNTS_JOB_SQL


def count_export_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A recovery drill: the export's writer fails halfway, and a restart stores each count exactly once."""
    folder = new_scratch_path(spark, "export-drill")
    export = ExportSink(f"{folder}/export")
    run_export_recovery_drill(
        _read_reaction_stream(spark, sf_dir), export, make_drain_config(folder)
    )
    return _read_exported_counts(spark, export)


COUNT_EXPORT_RETRY_SQL = f"SELECT *, {sql.COUNT_JSON} AS payload FROM ({sql.count_by_window(_REACTION_WINDOWS, as_text=True)})"


def stream_deduplicated_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count logged events per window, deduplicating those that were resent or flushed twice."""
    folder = new_scratch_path(spark, "deduplicated-counts")
    table = counting.window_count_table(f"{folder}/counts")
    messages = stream_table(spark, sf_dir, "event_log")
    counting.start_deduplicated_counts(
        messages, table, make_drain_config(folder)
    ).awaitTermination()
    return above_threshold(table.read(spark))


_DISTINCT_EVENTS = f"""(
    SELECT * FROM {sql.LOGGED_EVENTS}
    QUALIFY user_id IS NULL OR row_number() OVER (PARTITION BY user_id, emoji_type, t) = 1)"""
STREAM_DEDUPLICATED_COUNTS_SQL = sql.count_by_window(
    sql.assign_windows(_DISTINCT_EVENTS)
)


def stream_counts_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stored reactions one half at a time, quarantining future-dated events."""
    folder = new_scratch_path(spark, "guarded-counts")
    count_log = ParquetLog(f"{folder}/count_log")
    quarantine = AppendTable(f"{folder}/quarantine")
    for reactions in replay_table(spark, sf_dir, "reactions", folder):
        await_all(
            *counting.start_counts_with_quarantine(
                reactions, count_log, quarantine, make_drain_config(folder)
            )
        )
    bounds = {
        bound: parse_window_bound(F.col(bound))
        for bound in ("window_start", "window_end")
    }
    return current_counts(count_log.read(spark)).withColumns(bounds)


STREAM_GUARDED_COUNTS_SQL = sql.count_by_window(
    sql.assign_open_windows(sql.TRUSTED_REACTIONS, sql.broadcast_half("received_at"))
)


def stream_closed_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each window's final count to an append-only history when the window closes."""
    folder = new_scratch_path(spark, "closed-windows")
    history = AppendTable(f"{folder}/history")
    events = counting.drop_future_events(stream_table(spark, sf_dir, "reactions"))
    counting.start_closed_windows(
        events, history, make_drain_config(folder)
    ).awaitTermination()
    return history.read(spark)


STREAM_CLOSED_WINDOWS_SQL = _closed_windows_sql(
    sql.assign_windows(sql.TRUSTED_REACTIONS)
)


def stream_surge_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit a streaming alert as soon as a slot closes with at least twice the recent average traffic."""
    folder = new_scratch_path(spark, "surge-alerts")
    alerts = AppendTable(f"{folder}/alerts")
    events = counting.drop_future_events(stream_table(spark, sf_dir, "reactions"))
    start_surge_alerts(events, alerts, make_drain_config(folder)).awaitTermination()
    return alerts.read(spark)


STREAM_SURGE_ALERTS_SQL = f"""
    SELECT make_timestamp(slot) AS slot_start, n AS reactions, coalesce(sum(n) OVER (
               ORDER BY slot RANGE BETWEEN {60 * sql.MICROS_PER_SLOT} PRECEDING AND {sql.MICROS_PER_SLOT} PRECEDING), 0) / 60 AS baseline
    FROM (SELECT {sql.floor_to("t", sql.MICROS_PER_SLOT)} AS slot, count(*) AS n, max(t) AS latest
          FROM {sql.TRUSTED_REACTIONS} GROUP BY ALL)
    QUALIFY n >= 10 AND n >= 2 * baseline AND slot + {sql.MICROS_PER_SLOT} <= max(latest) OVER () - {5 * sql.MICROS_PER_SECOND}"""


def stream_window_leader(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the top emoji type per window for an overlay, updating it one half at a time."""
    folder = new_scratch_path(spark, "leaders")
    table = serving.leader_table(f"{folder}/leaders")
    for reactions in replay_table(spark, sf_dir, "reactions", folder):
        serving.start_window_leaders(
            timed_events(reactions), table, make_drain_config(folder)
        ).awaitTermination()
    return serving.shown_leaders(table.read(spark))


STREAM_WINDOW_LEADER_SQL = f"""
    SELECT window_start, first(emoji_type ORDER BY count DESC, emoji_type) AS emoji_type, max(count) AS count,
           CAST(sum(count) AS BIGINT) AS total, max(count) / sum(count) AS share
    FROM ({sql.count_by_window(_REACTION_WINDOWS, above=0)}) AS counts WHERE counts.emoji_type IN {sql.LISTED_TYPES_SQL}
    GROUP BY window_start HAVING max(counts.count) > 1"""


def stream_user_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each user's reactions with a one-minute inactivity gap, preserving state across halves."""
    folder = new_scratch_path(spark, "sessions")
    table = SessionTable(f"{folder}/sessions")
    for reactions in replay_table(spark, sf_dir, "reactions", folder):
        start_user_sessions(
            reactions, table, make_drain_config(folder)
        ).awaitTermination()
    return table.read(spark)


STREAM_USER_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT user_id, epoch_us(received_at) AS r,
               CAST(coalesce(r - lag(r) OVER (PARTITION BY user_id ORDER BY r) > {sql.MICROS_PER_MINUTE}, true) AS INT) AS begins
        FROM reactions WHERE user_id IS NOT NULL
    )
    SELECT user_id, make_timestamp(min(r)) AS session_start, make_timestamp(max(r)) AS session_end,
           count(*) AS reactions
    FROM (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY r) AS session FROM marked)
    GROUP BY user_id, session"""


def approx_distinct_users_per_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct reacting users per window with a fixed-memory streaming aggregation."""
    folder = new_scratch_path(spark, "reactors")
    updates = AppendTable(f"{folder}/updates")
    counting.start_window_distinct_users(
        _read_reaction_stream(spark, sf_dir), updates, make_drain_config(folder)
    ).awaitTermination()
    return counting.get_latest_distinct_users(updates.read(spark))
