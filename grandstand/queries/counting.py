"""Batch sliding-window count queries, covering individual pipeline stages and backfill jobs."""

from pyspark.sql import DataFrame, SparkSession

from grandstand.functions.messages import count_json
from grandstand.jobs.backfill import backfill_files, load_window_counts
from grandstand.jobs.purge import ReactionStore
from grandstand.operators import counts
from grandstand.operators.events import (
    accepted_activity,
    timed_events,
    timed_log_events,
)
from grandstand.queries import sql
from grandstand.queries.playback import split_batch_loads
from grandstand.session import new_scratch_path
from grandstand.sinks.tables import SnapshotTable
from grandstand.sources.tables import read_table
from grandstand.streaming.counting import window_count_table

_REACTION_WINDOWS = sql.assign_windows(sql.TIMED_REACTIONS)
_LOG_WINDOWS = sql.assign_windows(sql.LOGGED_EVENTS)


def _read_timed_reactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return timed_events(read_table(spark, sf_dir, "reactions"))


def _top_ten_sql(windows_sql: str) -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY count DESC, window_start, emoji_type NULLS LAST) AS INTEGER) AS place, *
    FROM ({sql.count_by_window(windows_sql)}) QUALIFY place <= 10"""


def sliding_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each timestamped reaction to its two sliding windows."""
    return counts.assign_windows(_read_timed_reactions(spark, sf_dir)).select(
        "arrival_id", "window_start", "window_end"
    )


SLIDING_WINDOW_SQL = f"""
    SELECT arrival_id, make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end FROM {_REACTION_WINDOWS}"""


def window_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count stored reactions per window and emoji type, including counts of 1."""
    return counts.count_windows(_read_timed_reactions(spark, sf_dir))


WINDOW_COUNT_SQL = sql.count_by_window(_REACTION_WINDOWS, above=0)


def filter_min_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the window counts of stored reactions to those greater than 1."""
    return counts.above_threshold(window_count(spark, sf_dir))


FILTER_MIN_COUNT_SQL = sql.count_by_window(_REACTION_WINDOWS)


def flatten_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute window counts over the full event log, flattened to the four fields of a count message."""
    return counts.reported_counts(
        timed_log_events(read_table(spark, sf_dir, "event_log"))
    )


FLATTEN_WINDOW_SQL = sql.count_by_window(_LOG_WINDOWS)


def format_window_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reported counts of stored reactions, with window bounds in the published string format."""
    return counts.with_text_bounds(filter_min_count(spark, sf_dir))


FORMAT_WINDOW_BOUNDS_SQL = sql.count_by_window(_REACTION_WINDOWS, as_text=True)


def encode_count_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize the reported counts of stored reactions as JSON messages."""
    return format_window_bounds(spark, sf_dir).select(count_json().alias("message"))


ENCODE_COUNT_JSON_SQL = (
    f"SELECT {sql.COUNT_JSON} AS message FROM ({FORMAT_WINDOW_BOUNDS_SQL})"
)


def preview_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest window counts from the event log."""
    return counts.top_counts(flatten_window(spark, sf_dir))


PREVIEW_COUNTS_SQL = _top_ten_sql(_LOG_WINDOWS)


def top_counts_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest window counts from the stored reactions."""
    return counts.top_counts(filter_min_count(spark, sf_dir))


TOP_COUNTS_PREVIEW_SQL = _top_ten_sql(_REACTION_WINDOWS)


def activity_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the same validation and counting to weeks of activity events, in 1-hour windows with a 30-minute slide."""
    activity_df = accepted_activity(read_table(spark, sf_dir, "events"))
    return counts.with_text_bounds(
        counts.reported_counts(activity_df, counts.Windows(size=3600, slide=1800))
    )


_ACTIVITY = "(SELECT event_type AS emoji_type, epoch_us(ts) AS t FROM events WHERE user_id <> 0 AND event_type <> '')"
ACTIVITY_WINDOW_COUNTS_SQL = sql.count_by_window(
    sql.assign_windows(_ACTIVITY, 30 * sql.MICROS_PER_MINUTE), as_text=True
)


def file_backfill_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill window counts from the exported files and quarantine unreadable files."""
    output_dir = new_scratch_path(spark, "file-backfill")
    files_df = read_table(spark, sf_dir, "event_files")
    return backfill_files(
        files_df,
        SnapshotTable(f"{output_dir}/counts"),
        SnapshotTable(f"{output_dir}/quarantine"),
    )


_FILE_EVENTS = sql.explode_events(
    sql.EVENT_FILES, f"{sql.STANDARD_TIME_PATTERN}|{sql.PLAIN_TIME_PATTERN}"
)
FILE_BACKFILL_JOB_SQL = sql.count_by_window(
    sql.assign_windows(_FILE_EVENTS), as_text=True
)


def window_counts_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill window counts from the first half's reactions, then update them incrementally with the second half."""
    counts_table = window_count_table(new_scratch_path(spark, "window-counts"))
    for load_id, reactions_df in split_batch_loads(spark, sf_dir, "reactions").items():
        load_window_counts(reactions_df, load_id, counts_table)
    return counts.above_threshold(counts_table.read(spark))


WINDOW_COUNTS_BACKFILL_SQL = FILTER_MIN_COUNT_SQL


def script_purge_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the reactions and their counts, purge users labelled as automated, and report how each count changed."""
    store = ReactionStore.under(new_scratch_path(spark, "reaction-store"))
    store.fill(read_table(spark, sf_dir, "reactions"))
    return store.purge(read_table(spark, sf_dir, "user_labels"), "known-scripts")


SCRIPT_PURGE_JOB_SQL = f"""
    SELECT make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end, emoji_type, count(*) AS count_before,
           count(*) FILTER (automated IS DISTINCT FROM 1) AS count_after,
           CASE WHEN count_after < 2 THEN 'withdrawn' WHEN count_after = count_before THEN 'unchanged'
                ELSE 'lowered' END AS status
    FROM {_REACTION_WINDOWS} LEFT JOIN user_labels USING (user_id) GROUP BY ws, we, emoji_type HAVING count(*) > 1"""
