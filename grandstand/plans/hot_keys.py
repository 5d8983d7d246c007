"""Handle data skew by processing hot keys with a separate plan.

A plan that spreads a key across partitions needs several shuffles. Nearly all keys are small enough for a plain
window function, which needs only one. Hot and regular keys are therefore processed separately and then unioned.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.plans.scans import RunningAggregate, scan_groups, scan_rows
from grandstand.session import SHUFFLE_PARTITIONS_SETTING

Plan = Callable[[DataFrame], DataFrame]

# Hot key threshold. A single task sorts this many rows in well under a second.
HOT_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 1_000


def hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key`` that have too many rows for one task, most frequent first.

    The result is capped at the number of shuffle partitions, so any key beyond the cap has fewer rows
    than an average partition. Frequencies are estimated from a sample and only affect plan selection.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_ROWS)
    sample_counts = (
        df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    )
    hot_counts = sample_counts.filter(F.col("count") > HOT_ROWS * fraction).orderBy(
        F.desc("count")
    )
    return [
        row[key]
        for row in hot_counts.take(
            int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
        )
    ]


def split_by_key(
    df: DataFrame, key: str, hot_values: Sequence, whole: Plan, in_blocks: Plan
) -> DataFrame:
    """Apply ``in_blocks`` to rows whose key is in ``hot_values`` and ``whole`` to the rest. Keys must not be null.

    Both plans must produce the same result per key. Only ``whole`` may process all of a key's rows in one task.
    """
    if not hot_values:
        return whole(df)
    is_hot = F.col(key).isin(*hot_values)
    return whole(df.filter(~is_hot)).unionByName(in_blocks(df.filter(is_hot)))


def scan_by_key(
    df: DataFrame, key: str, order_by: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running ``aggregates`` per ``key`` over the unique ordering ``order_by``, scanning only hot keys in blocks.

    ``df`` is evaluated several times, so persist it first if it is expensive to compute.
    """
    return split_by_key(
        df,
        key,
        hot_keys(df, key),
        whole=lambda regular_rows: scan_groups(
            regular_rows, [key], order_by, **aggregates
        ),
        in_blocks=lambda hot_rows: scan_rows(hot_rows, [key], order_by, **aggregates),
    )
