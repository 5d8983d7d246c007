"""Run streaming queries with idempotent micro-batch writes."""

import logging
import signal
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from grandstand.session import (
    SHUFFLE_PARTITIONS_SETTING,
    is_local,
    session_settings,
    get_shuffle_partitions,
)

log = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 0.05
DEFAULT_TRIGGER_INTERVAL = "1 second"

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    _CHANGELOG_SETTING: "true",
}
_MIN_WINDOW_STATE_STORES = 4
_CORES_PER_WINDOW_STATE_STORE = 64

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint, trigger and partition settings for a streaming job.

    ``state`` is the shared checkpoint directory for offsets and window state; restart a job with the
    same directory to resume it. With ``drain`` the job processes the available data and stops. Otherwise
    it triggers every ``interval``, such as ``"5 seconds"``, or at its default interval if that is unset.
    ``partitions`` overrides the number of state stores, which Spark fixes at a job's first start.
    """

    state: str
    drain: bool = False
    interval: str | None = None
    partitions: int | None = None


class StateKind(Enum):
    """The kind of state a streaming query maintains between triggers."""

    NOTHING = auto()
    WINDOWS = auto()
    ROWS = auto()
    JOIN_INPUTS = auto()


def get_state_settings(
    spark: SparkSession, run_config: RunConfig, keeps: StateKind
) -> dict[str, str]:
    """Return the shuffle partition and state store settings for the given kind of state.

    Window state stays small regardless of audience size, and each state store adds overhead to every
    trigger, so it uses few partitions. Per-row state grows with traffic: it uses the session's full
    shuffle partition count and, on a cluster with no provider configured, RocksDB instead of the
    executor heap. A join buffers a whole micro-batch before evicting any state, so it also uses
    RocksDB when several executors share one machine.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = run_config.partitions
    if partitions is None and keeps is StateKind.WINDOWS:
        partitions = max(
            _MIN_WINDOW_STATE_STORES, cores // _CORES_PER_WINDOW_STATE_STORE
        )
    if partitions is None and is_local(spark):
        partitions = get_shuffle_partitions(spark)
    settings = {SHUFFLE_PARTITIONS_SETTING: str(partitions)} if partitions else {}
    if spark.conf.get(_STATE_STORE_SETTING, None):
        return settings
    if keeps is StateKind.ROWS and not is_local(spark):
        settings |= ROCKSDB_STATE_SETTINGS
    if (
        keeps is StateKind.JOIN_INPUTS
        and spark.sparkContext.master.partition("[")[0] != "local"
    ):
        # Changelog checkpointing speeds up commits by leaving rows in each store's memory, which cannot hold a backlog.
        settings |= ROCKSDB_STATE_SETTINGS | (
            {_CHANGELOG_SETTING: "false"} if run_config.drain else {}
        )
    return settings


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    run_config: RunConfig,
    name: str,
    *,
    mode: str = "append",
    keeps: StateKind = StateKind.NOTHING,
    pace: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_label)`` per micro-batch, checkpointing under ``name``.

    Batch labels are stable across retries and unique across queries. An error in ``write_batch`` fails
    the batch and stops the query; the batch is retried on restart.
    """

    def write_with_label(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id or name}-{batch_id:010d}")

    spark = stream_df.sparkSession
    checkpoint_path = f"{run_config.state}/{name}"
    trigger = (
        {"availableNow": True}
        if run_config.drain
        else {"processingTime": run_config.interval or pace}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_with_label)
        .trigger(**trigger)
    )
    # A query copies the session settings at startup, so the overrides are only needed until then.
    with _query_start_lock, session_settings(
        spark, get_state_settings(spark, run_config, keeps)
    ):
        return (
            writer.queryName(checkpoint_path)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


@contextmanager
def stopping(queries: Iterable[StreamingQuery]) -> Iterator[None]:
    """Stop all ``queries`` when the block exits, including on error."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


@contextmanager
def stopping_on_signal(spark: SparkSession) -> Iterator[None]:
    """Stop the session's active queries on SIGINT or SIGTERM, unblocking callers that await them.

    An interrupted batch is retried on restart. Must be used from the main thread.
    """

    def stop_active_queries() -> None:
        log.info("Stopping; start the job with the same state to resume it")
        for query in spark.streams.active:
            query.stop()

    def handle_signal(_signum: int, _frame: object) -> None:
        # The main thread is probably blocked in a JVM call and cannot make another.
        threading.Thread(target=stop_active_queries).start()

    previous_handlers = {
        signum: signal.signal(signum, handle_signal)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    with stopping(queries):
        running = list(queries)
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(POLL_INTERVAL_SECONDS)
            ]
