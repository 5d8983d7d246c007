"""Exact per-user cooldown throttling that avoids processing a hot user's reactions in a single task.

Whether a reaction is kept depends on the last one kept, which looks sequential. However, a time block
depends on earlier blocks only through *which of its initial reactions is the first one kept*. Each block
is therefore solved for every possible entry point, giving a few *routes*: start at ``entry`` and keep
``kept`` reactions, the last at ``exit``. Routes of adjacent blocks are chained into those of a longer block,
and finally into one route per user. A task only needs the routes of one user and block at a time.
Users that are not hot keys are processed as a single block.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.functions.times import HOUR, MILLISECOND, MINUTE, floor_div
from grandstand.operators.users import count_arrivals_by_instant, apply_per_user
from grandstand.session import register_pickle_by_value

_GROUP_KEYS = ["user_id", "block_start"]
_MIN_EPOCH_MICROS = -(1 << 62)


def _group_start_mask(routes: pd.DataFrame) -> np.ndarray:
    keys = routes[_GROUP_KEYS].to_numpy()
    return np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])


def _rebatch_by_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rebatch sorted input so that no (user, block) group spans two batches."""
    buffer: list[pd.DataFrame] = []
    for batch in filter(len, batches):
        split_idx = np.flatnonzero(_group_start_mask(batch))[-1]
        if split_idx or (
            buffer
            and _group_start_mask(pd.concat([buffer[-1].tail(1), batch.head(1)]))[1]
        ):
            yield pd.concat([*buffer, batch.iloc[:split_idx]], ignore_index=True)
            buffer = []
        buffer.append(batch.iloc[split_idx:])
    if buffer:
        yield pd.concat(buffer, ignore_index=True)


def _chain_routes(routes: pd.DataFrame, cooldown_micros: int) -> pd.DataFrame:
    """Extend each route to the end of its block, and return those that start at a possible entry point."""
    entry_at = routes["entry"].to_numpy()
    exit_at = routes["exit"].to_numpy()
    is_group_start = _group_start_mask(routes)
    group_ids = np.cumsum(is_group_start)
    num_routes = len(routes)

    # Find the first route in the same group that starts after the cooldown, using one search for all groups.
    sorted_entries = np.sort(entry_at)
    search_keys = group_ids * (num_routes + 1) + np.searchsorted(
        sorted_entries, entry_at
    )
    next_idx = np.searchsorted(
        search_keys,
        group_ids * (num_routes + 1)
        + np.searchsorted(sorted_entries, exit_at + cooldown_micros),
    )
    next_idx[np.append(group_ids, 0)[next_idx] != group_ids] = -1

    # Pointer doubling: each pass doubles how far every route has been followed.
    kept_counts = routes["kept"].to_numpy().copy()
    last_idx = np.arange(num_routes)
    while (active := np.flatnonzero(next_idx >= 0)).size:
        successors = next_idx[active]
        kept_counts[active], last_idx[active], next_idx[active] = (
            kept_counts[active] + kept_counts[successors],
            last_idx[successors],
            next_idx[successors],
        )

    # Assign the block's arrival count to its first route, which is always retained.
    arrival_counts = np.zeros(num_routes, dtype=np.int64)
    arrival_counts[is_group_start] = np.add.reduceat(
        routes["arrivals"].to_numpy(), np.flatnonzero(is_group_start)
    )
    is_entry_point = is_group_start | (
        np.roll(entry_at, 1) < routes["block_start"].to_numpy() + cooldown_micros
    )
    exit_ids = routes["exit_id"].to_numpy()
    chained = routes.assign(
        exit=exit_at[last_idx],
        exit_id=exit_ids[last_idx],
        kept=kept_counts,
        arrivals=arrival_counts,
    )
    return chained[is_entry_point]


def _chain_routes_by_block(routes: DataFrame, cooldown_micros: int) -> DataFrame:
    """Chain routes per user and ``block_start``. Each group must already be in a single partition."""

    def chain_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            _chain_routes(batch, cooldown_micros)
            for batch in _rebatch_by_group(batches)
        )

    return routes.sortWithinPartitions("user_id", "entry", "exit_id").mapInPandas(
        chain_partition, routes.schema
    )


def _build_single_step_routes(
    df: DataFrame, epoch_micros: Column, id_col: str, arrival_count: Column
) -> DataFrame:
    """Build one route per row, keeping one of the ``arrival_count`` reactions received at ``epoch_micros``."""
    return df.select(
        "user_id",
        F.lit(_MIN_EPOCH_MICROS).alias("block_start"),
        epoch_micros.alias("entry"),
        epoch_micros.alias("exit"),
        F.col(id_col).alias("exit_id"),
        F.lit(1).cast("bigint").alias("kept"),
        arrival_count.cast("bigint").alias("arrivals"),
    )


def throttle(
    reactions: DataFrame,
    cooldown_ms: int = 1000,
    blocks: Sequence[int] = (MINUTE, HOUR),
) -> DataFrame:
    """Count the reactions ``kept`` and ``dropped`` per user when each kept reaction starts a cooldown.

    ``blocks`` lists the block durations used for hot users, each a multiple of the previous one.
    They affect how the work is distributed, never the result.
    """
    if cooldown_ms <= 0 or any(
        longer % shorter for shorter, longer in pairwise(blocks)
    ):
        raise ValueError(
            "Expected a positive cooldown, and blocks that are each a multiple of the one before"
        )
    register_pickle_by_value(__name__)
    cooldown_micros = cooldown_ms * MILLISECOND

    def throttle_regular_users(arrivals: DataFrame) -> DataFrame:
        return _chain_routes_by_block(
            _build_single_step_routes(
                arrivals, F.unix_micros("received_at"), "arrival_id", F.lit(1)
            ),
            cooldown_micros,
        )

    def throttle_hot_users(arrivals: DataFrame) -> DataFrame:
        routes = _build_single_step_routes(
            count_arrivals_by_instant(arrivals),
            F.col("at"),
            "first_id",
            F.col("arrivals"),
        )
        for block_start in [
            *(floor_div(F.col("entry"), duration) * duration for duration in blocks),
            F.lit(_MIN_EPOCH_MICROS),
        ]:
            routes = _chain_routes_by_block(
                routes.withColumn("block_start", block_start).repartition(*_GROUP_KEYS),
                cooldown_micros,
            )
        return routes

    return apply_per_user(reactions, throttle_regular_users, throttle_hot_users).select(
        "user_id",
        "kept",
        (F.col("arrivals") - F.col("kept")).alias("dropped"),
        F.col("exit_id").alias("last_kept_id"),
        F.timestamp_micros("exit").alias("last_kept_at"),
    )
