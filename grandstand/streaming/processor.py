"""Run the tap, count update and snapshot queries concurrently on one source, monitored and stopped together."""

import logging
import time
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from grandstand.functions.times import shift
from grandstand.operators.counts import Windows
from grandstand.operators.events import timed_log_events
from grandstand.session import create_local_df
from grandstand.sinks.tables import AppendTable, SnapshotTable
from grandstand.sources.logs import ParquetLog, MessageLog
from grandstand.streaming.counting import start_count_snapshot, start_count_updates
from grandstand.streaming.ingest import start_tap
from grandstand.streaming.runner import POLL_INTERVAL_SECONDS, RunConfig, stopping

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = (
    "output string, delivery int, run_id string, batch_id bigint, started_at string, status string, "
    "input_rows bigint, duration_ms bigint, state_rows bigint, watermark string"
)
REPORT_INTERVAL_SECONDS = 5.0


@dataclass(frozen=True)
class Outputs:
    """The processor's output sinks."""

    tap: AppendTable
    updates: MessageLog
    snapshot: SnapshotTable
    progress: AppendTable

    @classmethod
    def under(cls, folder: str, updates: MessageLog | None = None) -> "Outputs":
        """Create all sinks under ``folder``. Pass ``updates`` to send count updates to a different log."""
        return cls(
            AppendTable(f"{folder}/tap"),
            updates or ParquetLog(f"{folder}/count_log"),
            SnapshotTable(f"{folder}/snapshot"),
            AppendTable(f"{folder}/progress"),
        )


class ProgressRecorder:
    """Writes the micro-batch progress of streaming queries to a monitoring table.

    ``delivery`` tags the rows of one run, for a job that is drained once per input delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: AppendTable,
        delivery: int = 1,
        windows: Windows = Windows(),
    ):
        self._spark = spark
        self._table = table
        self._delivery = delivery
        reported_watermark = F.nullif(
            F.col("watermark").try_cast("timestamp"), F.timestamp_micros(F.lit(0))
        )
        self._watermark = shift(reported_watermark, -windows.lead)
        self._recorded: dict[str, int] = {}

    def record(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Log each query's status and record the batches it has completed since the last call."""
        rows = []
        for name, query in queries.items():
            status = query.status["message"]
            log.info("%s: %s", name, status)
            for progress in query.recentProgress:
                # Idle queries also report progress, using the ID of a batch that has not run yet.
                if (
                    "addBatch" in progress.durationMs
                    and progress.batchId > self._recorded.get(name, -1)
                ):
                    self._recorded[name] = progress.batchId
                    rows.append(
                        (name, self._delivery, *_progress_to_row(progress, status))
                    )
        if rows:
            progress_df = create_local_df(
                self._spark, rows, PROGRESS_SCHEMA
            ).withColumn("watermark", self._watermark)
            self._table.append(progress_df.coalesce(1), uuid.uuid4().hex)


def _progress_to_row(progress: StreamingQueryProgress, status: str) -> tuple:
    state_rows = sum(operator.numRowsTotal for operator in progress.stateOperators)
    return (
        str(progress.runId),
        progress.batchId,
        progress.timestamp,
        status,
        progress.numInputRows,
        progress.batchDuration,
        state_rows,
        progress.eventTime.get("watermark"),
    )


def supervise_queries(
    queries: Mapping[str, StreamingQuery],
    recorder: ProgressRecorder,
    vital: Collection[str] = (),
) -> None:
    """Record progress until all ``queries`` terminate, one fails or one in ``vital`` terminates; then stop them all.

    If a query failed, its exception is re-raised.
    """
    with stopping(queries.values()):
        next_report_at = time.monotonic()
        while True:
            terminated = [name for name, query in queries.items() if not query.isActive]
            if len(terminated) == len(queries) or any(
                name in vital or queries[name].exception() for name in terminated
            ):
                break
            if time.monotonic() >= next_report_at:
                recorder.record(queries)
                next_report_at = time.monotonic() + REPORT_INTERVAL_SECONDS
            time.sleep(POLL_INTERVAL_SECONDS)
    recorder.record(queries)
    for name in terminated:
        queries[name].awaitTermination()


def run_processor(
    messages: DataFrame,
    outputs: Outputs,
    run: RunConfig,
    windows: Windows = Windows(),
    max_ahead: int | None = None,
    delivery: int = 1,
) -> None:
    """Run all three queries on the event log stream, each with its own checkpoint.

    A live run ends when either count query terminates; a draining run lets each query finish its backlog.
    """
    events = timed_log_events(messages, max_ahead=max_ahead)
    queries: dict[str, StreamingQuery] = {}
    with stopping(queries.values()):
        queries["updates"] = start_count_updates(events, outputs.updates, run, windows)
        queries["snapshot"] = start_count_snapshot(
            events, outputs.snapshot, run, windows
        )
        queries["tap"] = start_tap(messages, outputs.tap, run)
        recorder = ProgressRecorder(
            messages.sparkSession, outputs.progress, delivery, windows
        )
        supervise_queries(
            queries, recorder, vital=() if run.drain else ("updates", "snapshot")
        )


def summarize_progress_by_delivery(progress: DataFrame) -> DataFrame:
    """Aggregate the monitoring table by output and non-empty delivery, with a running total of input rows."""
    deliveries = progress.groupBy("output", "delivery").agg(
        F.sum("input_rows").alias("input_rows"),
        F.count("*").alias("batches"),
        F.sum("duration_ms").alias("duration_ms"),
    )
    running_total = F.sum("input_rows").over(
        Window.partitionBy("output").orderBy("delivery")
    )
    return deliveries.filter(F.col("input_rows") > 0).select(
        "output",
        "delivery",
        "input_rows",
        running_total.alias("total_rows"),
        "batches",
        "duration_ms",
    )
