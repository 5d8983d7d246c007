"""Forecast the next slot's traffic with an autoregressive model, for scaling ahead of a surge."""

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.operators.slots import count_by_slot, with_lags, fill_missing_slots
from grandstand.session import cut_lineage, create_local_df
from grandstand.sinks.tables import SnapshotTable


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> list[float] | None:
    """Return the ordinary least squares intercept and weights, or None if the solution is not unique.

    Spark sums the products of the integer columns exactly, and the small system of normal equations is solved
    with rational arithmetic. A floating-point solver could not distinguish singular from near-singular systems.
    """
    terms = [
        column.cast("decimal(18,0)")
        for column in (F.lit(1), *map(F.col, feature_cols), F.col(target_col))
    ]
    product_sums = df.agg(
        *[F.sum(left * right) for left in terms[:-1] for right in terms]
    ).first()
    equations = [
        [Fraction(total or 0) for total in equation]
        for equation in batched(product_sums, len(terms))
    ]
    for i, pivot_row in enumerate(equations):
        if pivot_row[i] == 0:
            return None
        for equation in equations:
            if equation is not pivot_row:
                factor = equation[i] / pivot_row[i]
                equation[:] = [
                    value - factor * pivot_value
                    for value, pivot_value in zip(equation, pivot_row)
                ]
    return [float(equation[-1] / equation[i]) for i, equation in enumerate(equations)]


def forecast_volume(
    reactions: DataFrame,
    train_cutoff: datetime,
    coefficients_table: SnapshotTable,
    num_lags: int = 3,
) -> DataFrame:
    """Fit on slots before ``train_cutoff``, overwrite ``coefficients_table``, and predict the remaining slots."""
    slots = fill_missing_slots(
        count_by_slot(reactions, "received_at").select("slot", "total")
    )
    feature_cols = [f"total_{lag}" for lag in range(1, num_lags + 1)]
    history = cut_lineage(with_lags(slots, ["total"], num_lags).dropna())
    is_train = F.col("slot_start") < F.lit(train_cutoff)

    coefficients = fit_least_squares(
        history.filter(is_train), feature_cols, "total_0"
    ) or [None] * (num_lags + 1)
    terms = ["intercept", *(f"{lag}_slots_ago" for lag in range(1, num_lags + 1))]
    coefficients_df = create_local_df(
        reactions.sparkSession,
        list(zip(terms, coefficients)),
        "term string, coefficient double",
    )
    coefficients_table.replace(coefficients_df.coalesce(1))

    intercept, *weights = (F.lit(value).cast("double") for value in coefficients)
    predicted = sum(
        (weight * F.col(name) for weight, name in zip(weights, feature_cols)), intercept
    )
    return history.filter(~is_train).select(
        "slot_start", F.col("total_0").alias("actual"), predicted.alias("predicted")
    )
