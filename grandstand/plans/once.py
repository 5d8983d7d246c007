"""An optimizer barrier that prevents an expensive expression from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column and block predicate pushdown on it, so downstream filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the expression once per reference, so a
    message would be parsed several times. A generator blocks that pushdown. Filters on the other
    columns are still pushed down to the scan.
    """
    return df.withColumn(output_col, expr).withColumn(
        output_col, F.explode(F.array(output_col))
    )
