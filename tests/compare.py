"""Helpers for comparing Spark results with DuckDB reference queries."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from grandstand.schemas import TABLE_SCHEMAS
from grandstand.sources.tables import table_path


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(folder, name)).create_view(name)
    return connection


def _normalize_table(table: pa.Table) -> pa.Table:
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, folder: str) -> int:
    """Assert that ``result`` matches the schema and rows of ``sql``, ignoring row order, and return the row count."""
    actual = _normalize_table(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    expected = _normalize_table(connect_duckdb(folder).sql(sql).to_arrow_table())
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            expected_value = pytest.approx(
                expected[name].drop_null().to_pylist(), rel=1e-9
            )
            assert actual[name].drop_null().to_pylist() == expected_value, name
        elif not actual[name].equals(expected[name]):
            pairs = enumerate(zip(actual[name], expected[name]))
            mismatch_index = next(
                i
                for i, (actual_value, expected_value) in pairs
                if not actual_value.equals(expected_value)
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )
    return actual.num_rows
