"""Distributed prefix scans and other ordered computations that avoid processing a whole group in one task.

A window over a user, a cluster or the whole table sorts that group in a single task. These helpers
split the sort order into *blocks* instead. A window runs within each block, and only one summary row
per block is combined across the group. There are two ways to bound the block size:

* Pre-aggregate to one row per timestamp, slot or value, and split that axis into fixed-width ranges.
  A block then has a fixed maximum size regardless of the input row count.
* Where individual rows must be preserved, use ``assign_balanced_blocks`` to range partition by row count.

Without keys, Spark warns about an unpartitioned window. That window processes only the block summaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grandstand.functions.times import SECOND, floor_div, period_number
from grandstand.plans.partitions import estimate_num_partitions, repartition_by_keys
from grandstand.session import cut_lineage, create_local_df

BLOCK_COL = "_block"
STEPS_PER_BLOCK = 1 << 20
INSTANTS_PER_BLOCK = 10 * SECOND

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID above them.
ROW_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before, or strictly after, each row of a group.

    ``aggregate`` must accept its own partial results. ``combine`` merges two of them, either of which may be null.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    after: bool = False

    def over(
        self, value: Column | str, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return this aggregate of ``value`` as a window expression."""
        sort_exprs = [F.desc(name) if self.after else F.asc(name) for name in order_by]
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_exprs)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(window)


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a sum over preceding rows, which is 0 for the first row."""
    return RunningAggregate(value, F.sum, _add)


def sum_after(value: Column | str) -> RunningAggregate:
    """Define a sum over following rows, which is 0 for the last row."""
    return RunningAggregate(value, F.sum, _add, after=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Define a maximum over preceding rows. Acts as ``lag`` for a struct that starts with the sort columns."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Define a minimum over following rows."""
    return RunningAggregate(value, F.min, F.least, after=True)


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running ``measures`` with a plain window. Each group must fit in one task."""
    null = F.lit(None)
    return rows.withColumns(
        {
            name: m.combine(null, m.over(m.value, keys, order_by))
            for name, m in measures.items()
        }
    )


def scan_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int = 0,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running ``measures`` to rows whose ``BLOCK_COL`` is non-decreasing when sorted by ``order_by``.

    ``order_by`` must be unique within a group. Rows with a null key or block are dropped; wrap a
    key in a struct to treat null as a regular value. If ``row_count`` is given, the blocks are
    repartitioned across enough tasks for that many rows.
    """
    block_keys = [*keys, BLOCK_COL]
    for name in block_keys:
        rows = rows.filter(F.col(name).isNotNull())
    carry_cols = {name: f"_carried_{name}" for name in measures}
    summaries_df = rows.groupBy(*block_keys).agg(
        *[m.aggregate(m.value).alias(name) for name, m in measures.items()]
    )
    carry_df = summaries_df.select(
        *block_keys,
        *[
            m.over(name, keys, [BLOCK_COL]).alias(carry_cols[name])
            for name, m in measures.items()
        ],
    ).dropna(how="all", subset=list(carry_cols.values()))
    if row_count:
        rows = repartition_by_keys(rows, block_keys, row_count)
    return (
        rows.withColumns(
            {
                name: m.over(m.value, block_keys, order_by)
                for name, m in measures.items()
            }
        )
        .join(carry_df, block_keys, "left")
        .withColumns(
            {
                name: m.combine(F.col(carry_cols[name]), F.col(name))
                for name, m in measures.items()
            }
        )
        .drop(BLOCK_COL, *carry_cols.values())
    )


def scan_instants(
    rows: DataFrame,
    keys: Sequence[str],
    instant: str,
    row_count: int = 0,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running ``measures`` to rows that are unique by ``keys`` and the timestamp column ``instant``."""
    blocks_df = rows.withColumn(BLOCK_COL, period_number(instant, INSTANTS_PER_BLOCK))
    return scan_blocks(blocks_df, keys, [instant], row_count, **measures)


def scan_steps(
    rows: DataFrame,
    keys: Sequence[str],
    step_col: str,
    block_length: int = STEPS_PER_BLOCK,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running ``measures`` to rows that are unique by ``keys`` and the integer column ``step_col``."""
    return scan_blocks(
        rows.withColumn(BLOCK_COL, floor_div(F.col(step_col), block_length)),
        keys,
        [step_col],
        **measures,
    )


def assign_balanced_blocks(
    rows: DataFrame, order_by: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Range partition by ``order_by`` into blocks of similar row count, storing the block ID in ``BLOCK_COL``.

    Range boundaries are sampled, so the lineage is truncated to give all consumers the same blocks. If
    ``row_count`` is given, enough blocks are created for each to fit in one task.
    """
    num_blocks = estimate_num_partitions(rows.sparkSession, row_count)
    partitioned_df = (
        rows.repartitionByRange(num_blocks, *order_by)
        if num_blocks
        else rows.repartitionByRange(*order_by)
    )
    return cut_lineage(partitioned_df.withColumn(BLOCK_COL, F.spark_partition_id()))


def scan_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int = 0,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running ``measures`` over any unique sort key ``order_by``, regardless of data skew."""
    return scan_blocks(
        assign_balanced_blocks(rows, [*keys, *order_by], row_count),
        keys,
        order_by,
        row_count,
        **measures,
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign consecutive row numbers starting at 1. Only one count per sorted partition is collected."""
    indexed_df = cut_lineage(
        rows.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn(BLOCK_COL, F.shiftright(output_col, ROW_BITS))
    block_sizes = sorted(indexed_df.groupBy(BLOCK_COL).count().collect())
    block_starts = accumulate((size for _, size in block_sizes), initial=1)
    offsets = [
        (block, start - (block << ROW_BITS))
        for (block, _), start in zip(block_sizes, block_starts)
    ]
    offsets_df = create_local_df(
        rows.sparkSession, offsets, f"{BLOCK_COL} bigint, _shift bigint"
    )
    return (
        indexed_df.join(offsets_df, BLOCK_COL)
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop(BLOCK_COL, "_shift")
    )


def with_run_id(rows: DataFrame, keys: Sequence[str], step_col: str) -> DataFrame:
    """Add a ``run_id`` that identifies each run of consecutive steps within a group (gaps and islands)."""
    ranked_df = scan_steps(rows, keys, step_col, run_id=sum_before(F.lit(1)))
    return ranked_df.withColumn("run_id", F.col(step_col) - F.col("run_id"))


def trailing_sum(
    keys: Sequence[str], step_col: str, value_col: str, span: int
) -> Column:
    """Return a window expression that sums ``value_col`` over the last ``span`` steps, including the current one."""
    window = Window.partitionBy(*keys).orderBy(step_col)
    # Spark recomputes a sliding frame for every row, but updates an expanding frame in constant time.
    running_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, -span)
    )
    return running_sum - F.coalesce(expired_sum, F.lit(0))


def with_trailing_sum(
    rows: DataFrame,
    keys: Sequence[str],
    step_col: str,
    value_col: str,
    span: int,
    output_col: str,
    spans_per_block: int = 8,
) -> DataFrame:
    """Add a ``trailing_sum`` column for groups of any size.

    Rows must be unique by ``keys`` and the integer column ``step_col``. Rows near the end of a block
    are replicated into the next, so each block can be computed independently.
    """
    block_length = span * spans_per_block
    source_block = floor_div(F.col(step_col), block_length)
    replicated_df = rows.withColumn(
        BLOCK_COL,
        F.explode(
            F.sequence(
                source_block, floor_div(F.col(step_col) + (span - 1), block_length)
            )
        ),
    )
    summed_df = replicated_df.withColumn(
        output_col, trailing_sum([*keys, BLOCK_COL], step_col, value_col, span)
    )
    return summed_df.filter(F.col(BLOCK_COL) == source_block).drop(BLOCK_COL)


def with_point_count(
    spans_df: DataFrame,
    start: Column,
    end: Column,
    points_df: DataFrame,
    output_col: str,
    block_length: int = STEPS_PER_BLOCK,
) -> DataFrame:
    """Add to each span the number of points whose integer ``step`` lies in ``[start, end)``.

    Rows of ``spans_df`` must be distinct. Any other columns of ``points_df`` act as join keys. Avoids a
    range join by subtracting the cumulative point count at the start from the count at the end.
    """
    keys = [column for column in points_df.columns if column != "step"]
    signed_bounds = F.stack(F.lit(2), start, F.lit(-1), end, F.lit(1)).alias(
        "step", "_sign"
    )
    bounds_df = cut_lineage(spans_df).select("*", signed_bounds)
    combined_df = points_df.withColumn("_points", F.lit(1)).unionByName(
        bounds_df.select(*points_df.columns, F.lit(0).alias("_points"))
    )
    step_counts_df = combined_df.groupBy(*points_df.columns).agg(
        F.sum("_points").alias("_points")
    )
    cumulative_df = scan_steps(
        step_counts_df, keys, "step", block_length, _before=sum_before("_points")
    )
    point_count = F.sum(F.col("_sign") * F.col("_before"))
    return (
        bounds_df.join(cumulative_df, points_df.columns)
        .groupBy(*spans_df.columns)
        .agg(point_count.alias(output_col))
    )


def explode_ranges(
    ranges_df: DataFrame, output_col: str, chunk: int = 4096
) -> DataFrame:
    """Generate one row per integer from column ``first`` to column ``last`` inclusive, in parallel chunks."""
    chunks_df = ranges_df.withColumn(
        "first", F.explode(F.sequence("first", "last", F.lit(chunk)))
    ).repartition("first")
    steps = F.sequence("first", F.least(F.col("first") + (chunk - 1), "last"))
    return chunks_df.withColumn(output_col, F.explode(steps)).drop("first", "last")
