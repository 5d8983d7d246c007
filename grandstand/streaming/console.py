"""Streaming queries that print to the console so an operator can monitor a broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from grandstand.operators.counts import (
    Windows,
    reported_counts,
    top_counts,
    with_text_bounds,
)
from grandstand.operators.delivery import label_messages
from grandstand.operators.events import decode_payload
from grandstand.schemas import LOG_POSITION_COLUMNS
from grandstand.streaming.counting import SNAPSHOT_TRIGGER_INTERVAL
from grandstand.streaming.runner import StateKind, RunConfig, start_foreach_batch

MAX_CONSOLE_ROWS = 20
PREVIEW_TOP_N = 10


def start_count_preview(
    events: DataFrame,
    run: RunConfig,
    windows: Windows = Windows(),
    top_n: int = PREVIEW_TOP_N,
) -> StreamingQuery:
    """Print the ``top_n`` counts so far on each trigger. As in the snapshot, late events are never dropped."""

    def show_batch(counts: DataFrame, _label: str) -> None:
        with_text_bounds(top_counts(counts, top_n)).show(top_n, truncate=False)

    all_counts = reported_counts(events, windows)
    return start_foreach_batch(
        all_counts,
        show_batch,
        run,
        "preview",
        mode="complete",
        keeps=StateKind.ROWS,
        pace=SNAPSHOT_TRIGGER_INTERVAL,
    )


def start_echo(
    messages: DataFrame, run: RunConfig, max_rows: int = MAX_CONSOLE_ROWS
) -> StreamingQuery:
    """Print up to ``max_rows`` raw, untruncated messages per trigger. Use ``start_tap`` to store all of them."""
    return start_foreach_batch(
        decode_payload(messages),
        lambda batch, _label: batch.show(max_rows, truncate=False),
        run,
        "echo",
    )


def start_subscriber(
    messages: DataFrame, run: RunConfig, max_rows: int = MAX_CONSOLE_ROWS
) -> StreamingQuery:
    """Print the first ``max_rows`` lines a viewer's page would append for each micro-batch of the count log."""

    def show_batch(lines: DataFrame, _label: str) -> None:
        lines.orderBy("appended_at", *LOG_POSITION_COLUMNS).select(
            "appended_at", "line"
        ).show(max_rows, truncate=False)

    return start_foreach_batch(label_messages(messages), show_batch, run, "subscriber")
