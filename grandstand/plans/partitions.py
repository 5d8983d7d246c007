"""Shuffle partition sizing by row count, so that larger inputs produce more tasks instead of larger ones.

Spark never exceeds the session's shuffle partition count, and coalesces partitions by compressed size. Reactions
compress so well that a single task would otherwise sort or aggregate many millions of rows.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from grandstand.session import get_shuffle_partitions

ROWS_PER_TASK = 500_000


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for ``row_count`` rows, or None if Spark's default is sufficient."""
    min_partitions = ceil(row_count / ROWS_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    return (
        ceil(min_partitions / cores) * cores
        if min_partitions > min(cores, get_shuffle_partitions(spark))
        else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, sized for ``row_count`` rows. Aggregations and windows on them reuse the shuffle."""
    num_partitions = estimate_num_partitions(df.sparkSession, row_count)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
