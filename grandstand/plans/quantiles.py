"""Exact quantiles per group."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grandstand.plans.scans import scan_steps, sum_after, sum_before

MEDIAN = Fraction(1, 2)


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's ``size``, ``least``, ``most`` and the integer ``value`` at each rank ceil(q * size).

    Builds a histogram of the values and ranks it block by block, so no task has to hold an entire group.
    """
    histogram_df = rows.groupBy(*keys, value.alias("value")).agg(
        F.count("*").alias("times")
    )
    ranked_df = scan_steps(
        histogram_df, keys, "value", below=sum_before("times"), above=sum_after("times")
    )
    rank = F.col("below") + F.col("times")
    return _extract_quantiles(
        ranked_df.withColumns({"reached": rank, "size": rank + F.col("above")}),
        keys,
        quantiles,
    )


def gathered_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute the same result as ``exact_quantiles`` with a plain window. Each group must fit in one task."""
    ordered_window = Window.partitionBy(*keys).orderBy("value")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = rows.select(*keys, value.alias("value")).withColumns(
        {
            "reached": F.row_number().over(ordered_window).cast("bigint"),
            "size": F.count("*").over(unbounded_window),
        }
    )
    return _extract_quantiles(ranked_df, keys, quantiles)


def _extract_quantiles(
    ranked_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute quantiles from rows with a ``value``, its cumulative count ``reached`` and the group ``size``."""
    rank, size = F.col("reached"), F.col("size")
    return ranked_df.groupBy(*keys).agg(
        F.max(size).alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        *[
            F.min(
                F.when(rank * q.denominator >= size * q.numerator, F.col("value"))
            ).alias(name)
            for name, q in quantiles.items()
        ],
    )
