"""Helpers for replaying a recorded broadcast as a sequence of incremental loads (deliveries)."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.functions.times import parse_instant
from grandstand.plans.joins import join_lookup
from grandstand.sources.logs import ParquetLog, MessageLog
from grandstand.sources.tables import read_table, table_path
from grandstand.streaming.replay import replay
from grandstand.streaming.runner import RunConfig

HALF_TIME_SETTING = "spark.grandstand.halfTime"
DEFAULT_HALF_TIME = "2025-05-18 00:00:00"

# Delivery boundaries, in minutes relative to half time.
HALF_SPLIT_OFFSETS = (0,)
QUARTER_SPLIT_OFFSETS = (-30, 0, 30)

# Server-side arrival timestamp column for each table.
_ARRIVAL_TIME_COLUMNS = {
    "reactions": "received_at",
    "event_log": "appended_at",
    "count_log": "appended_at",
    "connection_log": "logged_at",
}


def get_half_time(spark: SparkSession) -> datetime:
    """Return the half-time timestamp, used as the job restart point and the model training cutoff."""
    return parse_instant(spark.conf.get(HALF_TIME_SETTING, DEFAULT_HALF_TIME))


def make_drain_config(folder: str) -> RunConfig:
    """Build a config for a run that processes all available input and stops, checkpointing under ``folder``."""
    return RunConfig(f"{folder}/state", drain=True)


def replay_table(
    spark: SparkSession,
    sf_dir: str,
    table: str,
    folder: str,
    split_offsets: Sequence[int] = HALF_SPLIT_OFFSETS,
) -> Iterator[DataFrame]:
    """Split ``table`` into deliveries by arrival time and yield a streaming DataFrame after each is written."""
    cutoffs = [
        get_half_time(spark) + timedelta(minutes=minutes) for minutes in split_offsets
    ]
    delivery = sum(
        (
            (F.col(_ARRIVAL_TIME_COLUMNS[table]) >= F.lit(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        F.lit(1),
    )
    return replay(
        read_table(spark, sf_dir, table).withColumn("delivery", delivery),
        len(cutoffs) + 1,
        f"{folder}/inbox",
    )


def replay_log(
    spark: SparkSession, sf_dir: str, table: str, folder: str, cutoff_offset: Column
) -> Iterator[MessageLog]:
    """Yield the log ``table`` twice: first up to and including ``cutoff_offset``, then in full.

    ``cutoff_offset`` is an aggregate expression evaluated per log partition.
    """
    messages = read_table(spark, sf_dir, table)
    log = ParquetLog(f"{folder}/inbox")
    cutoffs = messages.groupBy("log_partition").agg(cutoff_offset.alias("last_early"))
    delivery = (
        F.when(F.col("log_offset") <= F.col("last_early"), 1)
        .otherwise(2)
        .alias("delivery")
    )
    for _ in replay(
        join_lookup(messages, cutoffs, ["log_partition"]).select(
            *messages.columns, delivery
        ),
        2,
        log.path,
    ):
        yield log


def open_recorded_log(sf_dir: str, table: str) -> MessageLog:
    """Open the full recorded log ``table`` for reading."""
    return ParquetLog(table_path(sf_dir, table))


def split_batch_loads(
    spark: SparkSession, sf_dir: str, table: str
) -> dict[str, DataFrame]:
    """Split ``table`` at half time into two named batch loads."""
    df = read_table(spark, sf_dir, table)
    is_first_half = F.col(_ARRIVAL_TIME_COLUMNS[table]) < F.lit(get_half_time(spark))
    return {
        "first-half": df.filter(is_first_half),
        "second-half": df.filter(~is_first_half),
    }
