"""Equi-join strategies for low-cardinality keys, skewed keys and time ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.functions.times import SECOND, floor_div, period_number
from grandstand.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 200_000
MAX_INLINE_ROWS = 1_000
MIN_SALT_BUCKETS = 32

# Bin sizes for range joins: from one second to three days, plus a catch-all for longer intervals.
_BIN_GROWTH_FACTOR = 8
_BIN_SIZES = (*(SECOND * _BIN_GROWTH_FACTOR**level for level in range(7)), 1 << 62)
_MAX_TIMESTAMP = (1 << 62) - 1


def join_salted(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a salted inner or left join, replicating ``small_df`` once per salt bucket.

    The bucket count is the number of shuffle partitions, or an eighth of that when there are join
    keys, with a minimum of ``MIN_SALT_BUCKETS``.
    """
    num_buckets = max(
        MIN_SALT_BUCKETS,
        get_shuffle_partitions(large_df.sparkSession) // (8 if keys else 1),
    )
    # Duplicate rows have the same hash, so the salt includes the input partition ID. A retried task
    # reads the same rows and therefore assigns the same salts.
    salted_df = large_df.withColumn(
        "_salt",
        F.pmod(F.hash(F.spark_partition_id(), *large_df.columns), F.lit(num_buckets)),
    )
    replicated_df = small_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate with one row per key, allowing Spark's skew join optimization to apply.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. An
    aggregate that is already partitioned by the join key does not, so it is rebalanced first.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)


def join_lookup(
    large_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    limit: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Perform an inner or left join to a narrow lookup table, tolerating key skew in ``large_df``.

    Counts ``lookup_df`` first and broadcasts it if it has at most ``limit`` rows; otherwise uses a salted join.
    """
    if lookup_df.count() <= limit:
        return large_df.join(F.broadcast(lookup_df), list(keys), how)
    return join_salted(large_df, lookup_df, keys, how)


def replicate(
    df: DataFrame, receivers_df: DataFrame, limit: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Cross join ``df`` with ``receivers_df``, producing one copy of each row per receiver.

    Up to ``limit`` receivers are inlined as an array-valued scalar subquery to avoid shuffling ``df``.
    Larger inputs use a salted join.
    """
    if receivers_df.count() > limit:
        return join_salted(df, receivers_df, [], "inner")
    receivers_array = receivers_df.agg(
        F.collect_list(F.struct(*receivers_df.columns))
    ).scalar()
    return df.withColumn("_receivers", receivers_array).select(
        *df.columns, F.inline("_receivers")
    )


def inline_if_small(df: DataFrame, limit: int = MAX_INLINE_ROWS) -> DataFrame:
    """Inline ``df`` in the plan if it has at most ``limit`` rows, so that ``replicate`` does not rescan it."""
    arrow_table = df.limit(limit + 1).toArrow()
    if len(arrow_table) > limit:
        return df
    # A single partition can be counted and collected into an array without a shuffle.
    return df.sparkSession.createDataFrame(arrow_table, df.schema).coalesce(1)


def join_spans(
    df: DataFrame, timestamp_col: str, spans_df: DataFrame, length: int
) -> DataFrame:
    """Range join each row to the spans ``[span_start, span_end)`` that contain its ``timestamp_col``.

    ``spans_df`` should be the smaller side, and the bin size ``length`` should be close to the span duration.
    """
    start = F.col("span_start")
    end = F.col("span_end")
    bins = F.sequence(
        period_number(start, length), floor_div(F.unix_micros(end) - 1, length)
    )
    candidates_df = join_lookup(
        df.withColumn("_cell", period_number(timestamp_col, length)),
        spans_df.filter(start < end).withColumn("_cell", F.explode(bins)),
        ["_cell"],
    )
    return candidates_df.filter(
        (start <= F.col(timestamp_col)) & (F.col(timestamp_col) < end)
    ).drop("_cell")


def join_intervals(
    intervals_df: DataFrame,
    start_col: str,
    end_col: str,
    points_df: DataFrame,
    timestamp_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Range join each interval ``[start_col, end_col)`` to the points it contains, matching on ``keys``.

    ``points_df`` should be the smaller side. A null end means the interval is open-ended. Each interval
    is split into a few bins sized to its duration, and each point is replicated for every bin size. Short
    intervals are thus compared only with nearby points, and long ones do not explode into thousands of bins.
    """
    first_micros = F.unix_micros(start_col)
    last_micros = F.coalesce(F.unix_micros(end_col) - 1, F.lit(_MAX_TIMESTAMP))
    bin_size = F.col("_length")
    binned_intervals_df = (
        intervals_df.filter(first_micros <= last_micros)
        .withColumn("_length", _select_bin_size(last_micros - first_micros))
        .withColumn(
            "_cell",
            F.explode(
                F.sequence(
                    floor_div(first_micros, bin_size), floor_div(last_micros, bin_size)
                )
            ),
        )
    )
    binned_points_df = points_df.withColumn(
        "_length", F.explode(F.lit(list(_BIN_SIZES)))
    ).withColumn("_cell", floor_div(F.unix_micros(timestamp_col), bin_size))
    candidates_df = join_lookup(
        binned_intervals_df, binned_points_df, [*keys, "_length", "_cell"]
    )
    return candidates_df.filter(
        F.unix_micros(timestamp_col).between(first_micros, last_micros)
    ).drop("_length", "_cell")


def _select_bin_size(duration: Column) -> Column:
    candidates = [
        F.when(duration < bin_size * _BIN_GROWTH_FACTOR, bin_size)
        for bin_size in _BIN_SIZES[:-1]
    ]
    return F.coalesce(*candidates, F.lit(_BIN_SIZES[-1]))
