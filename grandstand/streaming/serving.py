"""Serving tables for pages and overlays, maintained by streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grandstand.operators.connections import summarise_connections, merged_membership
from grandstand.operators.counts import (
    WINDOW_KEY,
    Windows,
    above_threshold,
    listed_type_counts,
    with_top_type,
)
from grandstand.operators.events import is_listed
from grandstand.operators.published import max_counts_per_window, parse_counts
from grandstand.schemas import LISTED_TYPES
from grandstand.session import cached
from grandstand.sinks.tables import AppendTable, KeyedTable
from grandstand.streaming.runner import StateKind, RunConfig, start_foreach_batch

SUBSCRIBER_SCHEMA = (
    "cluster_id bigint, connection_id string, user_id bigint, "
    "connected_at timestamp, closed_at timestamp, last_error_at timestamp"
)


def current_count_table(path: str) -> KeyedTable:
    """Return the table of maximum published counts per window and type. Stale or duplicate counts have no effect."""
    schema = "window_start string, window_end string, emoji_type string, count bigint, reached_at timestamp"
    return KeyedTable(
        path,
        schema,
        lambda counts_df: max_counts_per_window(counts_df, "reached_at").drop(
            "updates"
        ),
    )


def start_count_upserts(
    messages: DataFrame,
    table: KeyedTable,
    quarantine: AppendTable,
    run_config: RunConfig,
) -> StreamingQuery:
    """Upsert the count log stream into a ``current_count_table`` and quarantine invalid messages."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            table.merge(
                max_counts_per_window(batch_df.filter("usable")).drop("updates"),
                batch_label,
            )
            quarantine.append(
                batch_df.filter(~F.col("usable")).select(*messages.columns), batch_label
            )
        table.sweep(batch_df.sparkSession)

    parsed_df = parse_counts(messages).select(
        *messages.columns, *WINDOW_KEY, "count", "usable"
    )
    pruned_df = parsed_df.withColumn(
        "msg_value", F.when(~F.col("usable"), F.col("msg_value"))
    )
    return start_foreach_batch(pruned_df, write_batch, run_config, "upserts")


def leader_table(path: str) -> KeyedTable:
    """Return the table of each window's top emoji type, with per-type counts so late data can update it."""
    count_columns_ddl = ", ".join(f"{name} bigint" for name in LISTED_TYPES)
    schema = f"window_start timestamp, {count_columns_ddl}, emoji_type string, count bigint, total bigint"

    def merge_counts(df: DataFrame) -> DataFrame:
        return with_top_type(
            df.groupBy("window_start").agg(
                *[F.sum(name).alias(name) for name in LISTED_TYPES]
            )
        )

    return KeyedTable(path, schema, merge_counts)


def start_window_leaders(
    events: DataFrame,
    table: KeyedTable,
    run_config: RunConfig,
    windows: Windows = Windows(),
) -> StreamingQuery:
    """Aggregate timestamped events into a ``leader_table``. The table holds all state, so late data is never dropped."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        counts_df = batch_df.groupBy(windows.of()).agg(*listed_type_counts())
        table.merge(
            with_top_type(
                counts_df.select(
                    F.col("window.start").alias("window_start"), *LISTED_TYPES
                )
            ),
            batch_label,
        )
        table.sweep(batch_df.sparkSession)

    return start_foreach_batch(
        events.filter(is_listed()).select("emoji_type", "event_time"),
        write_batch,
        run_config,
        "leaders",
    )


def shown_leaders(leaders: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Return the ``leader_table`` rows above the overlay's display threshold, with the top type's share of the total."""
    share = F.col("count") / F.col("total")
    visible_df = above_threshold(leaders, windows)
    return visible_df.select(
        "window_start", "emoji_type", "count", "total", share.alias("share")
    )


def subscriber_table(path: str) -> KeyedTable:
    """Return the table of open connections. An update with ``closed_at`` set deletes the connection's row."""
    return KeyedTable(
        path,
        SUBSCRIBER_SCHEMA,
        merged_membership,
        live="connected_at IS NOT NULL AND closed_at IS NULL",
    )


def start_subscriber_list(
    connection_log: DataFrame, table: KeyedTable, run_config: RunConfig
) -> StreamingQuery:
    """Maintain a ``subscriber_table`` from a stream of connect and close events.

    A close is final even if its connect event arrives later, so the streaming state
    retains closed connections, while the table holds only the open ones.
    """

    def write_batch(updates_df: DataFrame, batch_label: str) -> None:
        table.merge(updates_df, batch_label)
        table.sweep(updates_df.sparkSession)

    return start_foreach_batch(
        summarise_connections(connection_log),
        write_batch,
        run_config,
        "subscribers",
        mode="update",
        keeps=StateKind.ROWS,
    )
