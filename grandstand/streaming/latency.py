"""Measure the latency of accepted events from the gateway to the event log with a stream-stream join.

A stream-stream join makes about ten state store calls per row, which costs far more than the match itself. Each
trigger's events are therefore packed into *bundles* by a key that identical events share. Spark joins, stores and
evicts whole bundles, and the events of each joined pair are matched statelessly in the task that joined them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grandstand.functions.times import MILLISECOND, SECOND, floor_div
from grandstand.operators.counts import STREAM_TIME_SHIFT
from grandstand.operators.events import flushed_events, well_formed_events
from grandstand.plans.hot_keys import HOT_ROWS
from grandstand.schemas import EVENT_COLUMNS, LOG_POSITION_COLUMNS
from grandstand.session import register_pickle_by_value, get_shuffle_partitions
from grandstand.sinks.tables import AppendTable
from grandstand.streaming.runner import StateKind, RunConfig, start_foreach_batch

HORIZON_SECONDS = 60
LATENESS_SECONDS = 60
DEFAULT_NUM_SALTS = 1
BUNDLE_EVENTS = 4_096

_HORIZONS_PER_TIME_BIN = 5
_NUM_BUCKETS = 8_192
_BUCKETS_PER_SECOND = 16
_MIN_LANES = 64
_EVENT_POSITION_COLUMNS = (*LOG_POSITION_COLUMNS, "position")
_LINEAGE_COLUMN_TYPES = {
    "seq": "bigint",
    "log_partition": "bigint",
    "log_offset": "bigint",
    "position": "int",
}


def _hash_bucket() -> Column:
    """Return an event's hash bucket. Each second maps to only a few buckets, so a short trigger joins few bundles."""
    second = F.substring("client_time", 1, len("2025-05-17T23:04:05"))
    return F.pmod(
        F.hash(second, F.pmod(F.hash("user_id"), F.lit(_BUCKETS_PER_SECOND))),
        F.lit(_NUM_BUCKETS),
    )


def _compute_bundle_stats(events: pa.Table) -> dict[str, np.ndarray]:
    """For each bundle of sorted events, return its key's number of ``bundles`` and a bound on ``copies`` per event."""
    _, key_starts, key_sizes = np.unique(
        events["key"].to_numpy(), return_index=True, return_counts=True
    )
    num_bundles = (key_sizes + BUNDLE_EVENTS - 1) // BUNDLE_EVENTS
    max_copies = key_sizes.copy()
    # Count duplicates only for large keys. For small keys, the row count is a sufficient upper bound.
    for key_index in np.flatnonzero(key_sizes**2 > HOT_ROWS):
        grouped = events.slice(key_starts[key_index], key_sizes[key_index]).group_by(
            list(EVENT_COLUMNS), use_threads=False
        )
        max_copies[key_index] = (
            grouped.aggregate([([], "count_all")])["count_all"].to_numpy().max()
        )
    return {
        "bundles": num_bundles.repeat(num_bundles),
        "copies": max_copies.repeat(num_bundles),
    }


def _pack_bundles(events: pa.Table) -> pa.Table:
    """Pack the events of each ``key`` into lists of bounded length, independent of input row order."""
    value_columns = [name for name in events.column_names if name != "key"]
    events = events.sort_by([(name, "ascending") for name in ("key", *value_columns)])
    keys = events["key"].to_numpy()
    timestamps = events["at"].to_numpy()
    starts = np.flatnonzero(
        (np.arange(len(keys)) - np.searchsorted(keys, keys)) % BUNDLE_EVENTS == 0
    )
    offsets = np.append(starts, len(keys)).astype(np.int32)
    bundles = pa.ListArray.from_arrays(
        offsets, events.select(value_columns).to_struct_array().combine_chunks()
    )
    time_range = {"first": timestamps[starts], "last": timestamps[offsets[1:] - 1]}
    return pa.table(
        {
            "key": keys[starts],
            **time_range,
            **_compute_bundle_stats(events),
            "events": bundles,
        }
    )


def _bundle_events(events: DataFrame, salts: int, lateness_seconds: int) -> DataFrame:
    """Bundle events by time bin (``cell``), ``salt`` and bucket. The watermark follows ``at`` (epoch microseconds)."""
    num_lanes = max(_MIN_LANES, get_shuffle_partitions(events.sparkSession))
    join_key = (F.col("cell") * salts + F.col("salt")) * _NUM_BUCKETS + _hash_bucket()
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _LINEAGE_COLUMN_TYPES.items()
        if name not in events.columns
    }
    keyed = events.withColumns(missing_columns).select(
        join_key.alias("key"), "at", *_LINEAGE_COLUMN_TYPES, *EVENT_COLUMNS
    )
    event_schema = keyed.drop("key").schema.simpleString()
    schema = f"key bigint, first bigint, last bigint, bundles bigint, copies bigint, events array<{event_schema}>"
    lane_id = floor_div(F.col("key"), max(1, _NUM_BUCKETS // num_lanes))
    bundles = keyed.groupBy(lane_id.alias("lane")).applyInArrow(_pack_bundles, schema)
    event_time = F.timestamp_micros(F.col("last") + STREAM_TIME_SHIFT)
    return bundles.withColumn("clock", event_time).withWatermark(
        "clock", f"{lateness_seconds} seconds"
    )


def _matches(bundle_pairs: DataFrame, horizon_micros: int) -> DataFrame:
    """Match identical events within ``horizon_micros`` between each row's ``submitted`` and ``logged`` bundles.

    No shuffle is needed if the input is already partitioned by ``route``.
    """
    pairs_with_id = bundle_pairs.withColumn("meeting", F.monotonically_increasing_id())
    events = pairs_with_id.select(
        "route", "meeting", F.inline(F.concat("submitted", "logged"))
    )
    is_logged = F.isnotnull("position")
    latency = F.col("copy.at") - F.col("at")
    logged_copies = F.collect_list(
        F.when(is_logged, F.struct("at", *_EVENT_POSITION_COLUMNS))
    )
    events_with_copies = events.withColumn(
        "copies",
        logged_copies.over(Window.partitionBy("route", "meeting", *EVENT_COLUMNS)),
    )
    event_pairs = events_with_copies.filter(~is_logged).select(
        "seq", "at", F.explode("copies").alias("copy")
    )
    return event_pairs.filter(latency.between(0, horizon_micros)).select(
        "seq",
        *[f"copy.{name}" for name in _EVENT_POSITION_COLUMNS],
        floor_div(latency, MILLISECOND).alias("latency_ms"),
    )


def _with_routing_key(bundle_pairs: DataFrame) -> DataFrame:
    """Repartition by a per-pair ``route`` so that bundle pairs sharing a join key are spread across tasks."""
    routing_key = F.xxhash64(F.col("submitted")[0], F.col("logged")[0])
    return bundle_pairs.withColumn("route", routing_key).repartition("route")


def start_ingest_latency(
    submissions: DataFrame,
    event_log: DataFrame,
    matches: AppendTable,
    run: RunConfig,
    horizon_seconds: int = HORIZON_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
    salts: int = DEFAULT_NUM_SALTS,
) -> StreamingQuery:
    """Append each pair of a submitted event and an identical event logged up to ``horizon_seconds`` later.

    Events are joined in their submission time bin (``cell``), which is a few horizons long. Spark evicts a bundle once
    both server clocks, minus ``lateness_seconds``, are one bin plus one horizon past its last event. A heavily
    duplicated event fills several bundles, whose pairs are matched in different tasks. Its state can also be salted
    across ``salts`` tasks, at the cost of storing every logged event once per salt. Do not change ``salts`` or the
    horizon while reusing the job's state.

    Only the bundles of hot keys are shuffled after the join. A trigger that finds any reruns the join to fetch them
    and appends their pairs separately. The second join also counts towards Spark's state metrics.
    """
    register_pickle_by_value(__name__)
    bin_seconds = _HORIZONS_PER_TIME_BIN * max(horizon_seconds, HORIZON_SECONDS)
    timestamp = F.col("at")
    horizon_micros = horizon_seconds * SECOND
    bin_micros = bin_seconds * SECOND
    submitted_events = (
        well_formed_events(submissions, "body", ["seq", "received_at"])
        .withColumn("at", F.unix_micros("received_at"))
        .dropna(subset="at")
        .withColumns(
            {
                "cell": floor_div(timestamp, bin_micros),
                "salt": F.pmod(F.hash("seq"), F.lit(salts)),
            }
        )
    )
    logged_events = (
        flushed_events(event_log)
        .withColumn("at", F.unix_micros("appended_at"))
        .withColumn(
            "cell",
            F.explode(
                F.sequence(
                    floor_div(timestamp - horizon_micros, bin_micros),
                    floor_div(timestamp, bin_micros),
                )
            ),
        )
        .withColumn("salt", F.explode(F.lit(list(range(salts)))))
    )
    submitted_bundles = _bundle_events(submitted_events, salts, lateness_seconds).alias(
        "submitted"
    )
    logged_bundles = _bundle_events(logged_events, salts, lateness_seconds).alias(
        "logged"
    )
    same_key = F.col("submitted.key") == F.col("logged.key")
    within_horizon = F.expr(
        f"greatest(submitted.first, logged.first) <= least(submitted.last + {horizon_micros}, logged.last)"
    )
    # Always true for bundles in the same time bin. Spark needs this range condition to evict join state.
    time_range_condition = F.expr(
        f"logged.clock >= submitted.clock - INTERVAL {bin_seconds} SECONDS"
        f" AND logged.clock <= submitted.clock + INTERVAL {bin_seconds + horizon_seconds} SECONDS"
    )
    estimated_sort_rows = (
        F.col("submitted.bundles") * F.col("logged.bundles") * BUNDLE_EVENTS
    )
    estimated_output_rows = F.col("submitted.copies") * F.col("logged.copies")
    bundle_pairs = submitted_bundles.join(
        logged_bundles, [same_key, within_horizon, time_range_condition]
    ).select(
        F.col("submitted.key").alias("route"),
        (F.greatest(estimated_sort_rows, estimated_output_rows) > HOT_ROWS).alias(
            "hot"
        ),
        F.col("submitted.events").alias("submitted"),
        F.col("logged.events").alias("logged"),
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        is_hot, observation = F.col("hot"), Observation()
        non_hot_pairs = batch.observe(
            observation, F.count_if(is_hot).alias("hot")
        ).filter(~is_hot)
        matches.append(_matches(non_hot_pairs, horizon_micros), label)
        if observation.get["hot"]:
            matches.append(
                _matches(_with_routing_key(batch.filter(is_hot)), horizon_micros),
                f"{label}-hot",
            )

    return start_foreach_batch(
        bundle_pairs, write_batch, run, "latency", keeps=StateKind.JOIN_INPUTS
    )
