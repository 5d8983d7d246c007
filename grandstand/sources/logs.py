"""Message logs backed by a Kafka topic or a Parquet directory with the same schema.

Both are read as ``log_partition, log_offset, appended_at, msg_key, msg_value``. Writes require a
``msg_value`` column, with optional ``msg_key`` and ``appended_at``; any other columns are stored
alongside the message. Jobs can therefore use either backend interchangeably.
"""

import json
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.folders import Folder
from grandstand.operators.offsets import POSITIONS, end_offsets, filter_from_offsets
from grandstand.plans.scans import ROW_BITS
from grandstand.schemas import LOG
from grandstand.session import create_local_df
from grandstand.sinks.tables import AppendTable, SnapshotTable
from grandstand.sources.tables import stream_parquet

EARLIEST, LATEST = "earliest", "latest"

_KAFKA_EARLIEST = -2
_MESSAGE_COLUMNS = ("appended_at", "msg_key", "msg_value")


class MessageLog(Protocol):
    """Interface for reading and writing a message log. Offsets that are no longer available are always skipped.

    ``start_offsets`` gives the ``next_offset`` to read per partition. Omitted partitions start at the earliest offset.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the log."""

    def ends(self, spark: SparkSession) -> DataFrame:
        """Return each partition's end offset: the ``next_offset`` after its last message."""

    def backlog(
        self, spark: SparkSession, start_offsets: DataFrame | None
    ) -> DataFrame:
        """Read the messages currently in the log, starting at ``start_offsets``."""

    def stream(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Stream messages as they are appended, starting at ``start_offsets``."""

    def stream_from_end(self, spark: SparkSession, offsets_path: str) -> DataFrame:
        """Stream messages appended after the job's first call. The initial offsets may be saved in ``offsets_path``."""

    def append(self, messages: DataFrame, label: str) -> None:
        """Append a batch of messages."""


def _with_message_defaults(messages: DataFrame) -> DataFrame:
    """Normalise the message columns, adding a null key and the current timestamp if those columns are missing."""
    input_columns = {name: F.col(name) for name in messages.columns}
    return messages.withColumns(
        {
            "appended_at": input_columns.get("appended_at", F.current_timestamp()),
            "msg_key": input_columns.get("msg_key", F.lit(None)).cast("binary"),
            "msg_value": F.col("msg_value").cast("binary"),
        }
    )


def read_log_stream(
    spark: SparkSession, log: MessageLog, state_path: str, start: str
) -> DataFrame:
    """Stream ``log`` from the ``EARLIEST`` or ``LATEST`` offsets for the job whose state is in ``state_path``.

    ``start`` is applied and persisted only on the first run. A resumed job reads all unprocessed messages.
    """
    if start not in (EARLIEST, LATEST):
        raise ValueError(f"Expected {EARLIEST} or {LATEST}, got {start!r}")
    marker = Folder(spark, state_path) / "start"
    if not marker.names():
        is_first_run = Folder(spark, state_path).names() in ([], [marker.name])
        (marker / (start if is_first_run else EARLIEST)).create()
    return (
        log.stream_from_end(spark, (marker / LATEST).path)
        if marker.names() == [LATEST]
        else log.stream(spark)
    )


@dataclass(frozen=True)
class ParquetLog:
    """A message log backed by Parquet files. Each batch is appended exactly once per label.

    There is no broker to assign offsets, so each written file is its own partition, with offsets starting at 0.
    """

    path: str
    max_files: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return AppendTable(self.path).read(spark)

    def ends(self, spark: SparkSession) -> DataFrame:
        return end_offsets(self.backlog(spark, None))

    def backlog(
        self, spark: SparkSession, start_offsets: DataFrame | None
    ) -> DataFrame:
        return filter_from_offsets(
            AppendTable(self.path).read(spark, LOG), start_offsets
        )

    def stream(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        return filter_from_offsets(
            stream_parquet(spark, self.path, LOG, self.max_files), start_offsets
        )

    def stream_from_end(self, spark: SparkSession, offsets_path: str) -> DataFrame:
        offsets = SnapshotTable(offsets_path)
        return self.stream(
            spark,
            (
                offsets.read(spark)
                if offsets.exists(spark)
                else offsets.replace(self.ends(spark))
            ),
        )

    def append(self, messages: DataFrame, label: str) -> None:
        position_columns = {
            "log_partition": F.shiftrightunsigned(
                F.xxhash64(F.lit(label), F.spark_partition_id()), 1
            ),
            "log_offset": F.monotonically_increasing_id() % (1 << ROW_BITS),
        }
        AppendTable(self.path).append(
            _with_message_defaults(messages).withColumns(position_columns), label
        )


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by a Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Writes are at-least-once: a retried batch is sent again. Extra columns are written as record headers.
    ``client`` holds additional Kafka client settings, such as ``security.protocol``.
    """

    servers: str
    topic: str
    max_offsets: int | None = None
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _connection(self) -> dict[str, str]:
        return {
            f"kafka.{name}": value
            for name, value in {
                **self.client,
                "bootstrap.servers": self.servers,
            }.items()
        }

    def _end_offsets(self, spark: SparkSession) -> dict[int, int]:
        """Fetch end offsets from the brokers using the JVM client bundled with Spark's Kafka connector."""
        kafka = spark._jvm.org.apache.kafka
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        settings = {**self.client, "bootstrap.servers": self.servers}
        with closing(
            kafka.clients.consumer.KafkaConsumer(settings, deserializer, deserializer)
        ) as consumer:
            partition_ids = [
                info.partition() for info in consumer.partitionsFor(self.topic)
            ]
            offsets = consumer.endOffsets(
                [kafka.common.TopicPartition(self.topic, p) for p in partition_ids]
            )
            return {
                topic_partition.partition(): offset
                for topic_partition, offset in offsets.items()
            }

    def starting_offsets(
        self, spark: SparkSession, start_offsets: DataFrame | None
    ) -> str:
        """Format ``start_offsets`` for Spark's ``startingOffsets`` option, which must list every partition."""
        if start_offsets is None:
            return EARLIEST
        defaults = dict.fromkeys(self._end_offsets(spark), _KAFKA_EARLIEST)
        overrides = start_offsets.filter(F.col("log_partition").isin(*defaults)).select(
            "log_partition", "next_offset"
        )
        return json.dumps({self.topic: defaults | dict(overrides.collect())})

    def reader_options(self, starting_offsets: str = EARLIEST) -> dict[str, str]:
        """Build the options for Spark's Kafka source."""
        source_options = {
            "subscribe": self.topic,
            "failOnDataLoss": "false",
            "startingOffsets": starting_offsets,
        }
        return self._connection() | source_options

    def read(self, spark: SparkSession) -> DataFrame:
        return self.backlog(spark, None)

    def ends(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, list(self._end_offsets(spark).items()), POSITIONS)

    def backlog(
        self, spark: SparkSession, start_offsets: DataFrame | None
    ) -> DataFrame:
        options = self.reader_options(self.starting_offsets(spark, start_offsets))
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def stream(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        return self._stream(spark, self.starting_offsets(spark, start_offsets))

    def stream_from_end(self, spark: SparkSession, offsets_path: str) -> DataFrame:
        return self._stream(spark, LATEST)

    def _stream(self, spark: SparkSession, starting_offsets: str) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.reader_options(starting_offsets)
        )
        # Split skewed Kafka partitions across multiple tasks.
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        if self.max_offsets:
            reader = reader.option("maxOffsetsPerTrigger", self.max_offsets)
        return from_kafka_records(reader.load())

    def append(self, messages: DataFrame, label: str) -> None:
        writer = to_kafka_records(messages).write.format("kafka").mode("append")
        writer.options(**self._connection(), topic=self.topic).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message log schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name not in _MESSAGE_COLUMNS
    ]
    columns = [F.col("msg_key").alias("key"), F.col("msg_value").alias("value")]
    return _with_message_defaults(messages).select(
        *columns, *([F.array(*headers).alias("headers")] if headers else [])
    )


def open_log(uri: str, max_per_trigger: int | None = None) -> MessageLog:
    """Open a Kafka log if ``uri`` is ``kafka://host:port[,host:port]/topic``, or a Parquet log if it is a path.

    Kafka client settings can be passed as query parameters, as in ``?security.protocol=SSL``.
    ``max_per_trigger`` limits the offsets (Kafka) or files (Parquet) read per streaming trigger.
    """
    if not uri.startswith("kafka://"):
        return ParquetLog(uri, max_per_trigger)
    base_uri, _, query_string = uri.partition("?")
    servers, _, topic = base_uri.removeprefix("kafka://").partition("/")
    if not servers or not topic:
        raise ValueError(f"Expected kafka://host:port/topic, got {base_uri!r}")
    return KafkaLog(servers, topic, max_per_trigger, dict(parse_qsl(query_string)))
