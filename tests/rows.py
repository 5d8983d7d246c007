"""Builders for small test inputs. Times are seconds after midnight on the day of a fictional match."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grandstand.schemas import TABLE_SCHEMAS
from grandstand.session import create_local_df
from grandstand.sources.tables import stream_parquet

MIDNIGHT = datetime(2025, 5, 18, tzinfo=UTC)
_id_counter = count(1)


def datetime_at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def client_time_at(seconds: float) -> str:
    return (
        datetime_at(seconds).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )


def window_bound_at(seconds: int) -> str:
    return datetime_at(seconds).strftime("%Y-%m-%dT%H:%M:%S")


def event(emoji_type, seconds: float, user=1) -> dict:
    return {
        "user_id": user,
        "emoji_type": emoji_type,
        "timestamp": client_time_at(seconds),
    }


def make_count_message(window_start: int, emoji_type, emoji_count) -> dict:
    return {
        "window_start": window_bound_at(window_start),
        "window_end": window_bound_at(window_start + 10),
        "emoji_type": emoji_type,
        "count": emoji_count,
    }


def to_payload(value) -> str | bytes | None:
    return (
        json.dumps(value, separators=(",", ":"))
        if isinstance(value, dict | list)
        else value
    )


def message(
    value, seconds: float = 0, offset: int | None = None, partition: int = 0
) -> tuple:
    serialized = to_payload(value)
    payload = serialized.encode() if isinstance(serialized, str) else serialized
    return (
        partition,
        next(_id_counter) if offset is None else offset,
        datetime_at(seconds),
        None,
        payload,
    )


def submission(
    body, seconds: float = 0, gateway: int = 1, seq: int | None = None
) -> tuple:
    return (
        next(_id_counter) if seq is None else seq,
        gateway,
        datetime_at(seconds),
        to_payload(body),
    )


def make_reaction(
    user, emoji_type, seconds: float, received: float | None = None
) -> tuple:
    return (
        next(_id_counter),
        user,
        emoji_type,
        client_time_at(seconds),
        datetime_at(seconds if received is None else received),
    )


def make_connection_event(
    connection_id: str, event_type: str, seconds: float, cluster: int = 1, user=None
) -> tuple:
    return connection_id, cluster, user, event_type, datetime_at(seconds)


def make_table_df(spark: SparkSession, name: str, rows) -> DataFrame:
    return create_local_df(spark, list(rows), TABLE_SCHEMAS[name])


def write_table(path: Path, name: str, rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


class StreamInput:
    """A streaming file source that tests feed by writing Parquet files to a directory."""

    def __init__(self, spark: SparkSession, folder: Path, name: str):
        self._spark = spark
        self._name = name
        self.path = folder / name
        self.path.mkdir()

    def put(self, *rows: tuple) -> DataFrame:
        if rows:
            write_table(self.path / "_arriving", self._name, rows)
            (self.path / "_arriving").rename(self.path / f"{next(_id_counter)}.parquet")
        return stream_parquet(self._spark, str(self.path), TABLE_SCHEMAS[self._name])


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to seconds after midnight."""
    records = df.select(*(columns or df.columns)).toArrow().to_pylist()
    return [
        tuple(
            (value - MIDNIGHT).total_seconds() if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in records
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(values(df, *columns))


def of(*rows: tuple) -> Counter:
    return Counter(rows)
