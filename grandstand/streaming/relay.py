"""Consumers that forward published counts downstream: the relay, and a single publisher for all clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.operators.delivery import with_validity
from grandstand.operators.published import (
    forwarded_messages,
    rejected_messages,
    validate_counts,
)
from grandstand.schemas import LOG_POSITION_COLUMNS
from grandstand.sinks.tables import AppendTable
from grandstand.sources.logs import MessageLog
from grandstand.streaming.consumers import OffsetStore, Consumer, BatchWriter
from grandstand.streaming.runner import RunConfig, await_all, stopping

FEED_SCHEMA = "cluster_id bigint, log_partition bigint, log_offset bigint, appended_at timestamp, payload string"
RELAY_GROUP = "emoji_group"


class ClusterFeeds:
    """One feed per cluster. Each batch writes a ``cluster=ID`` partition for every cluster it has rows for."""

    def __init__(self, path: str):
        self._table = AppendTable(path, record_schema=False)

    def append(self, entries: DataFrame, label: str) -> None:
        """Append one batch to all cluster feeds in a single write."""
        self._table.append(
            entries.withColumn("cluster", F.col("cluster_id")),
            label,
            partition_by=["cluster"],
        )

    def read(self, spark: SparkSession, cluster_id: int | None = None) -> DataFrame:
        """Read all feeds, or only the feed for ``cluster_id`` without scanning other clusters' rows."""
        entries = self._table.read(spark, FEED_SCHEMA)
        return (
            entries
            if cluster_id is None
            else entries.filter(F.col("cluster_id") == cluster_id)
        )


def build_relay(
    spark: SparkSession,
    source: MessageLog,
    target: MessageLog,
    rejects: AppendTable,
    commits: OffsetStore,
    group: str = RELAY_GROUP,
) -> Consumer:
    """Build a consumer that copies each count message to ``target``. Invalid ones go to ``rejects`` without failing it."""
    return build_relay_with_writer(
        spark,
        source,
        lambda batch, label: relay_batch(batch, target, rejects, label),
        commits,
        group,
    )


def build_relay_with_writer(
    spark: SparkSession,
    source: MessageLog,
    write_batch: BatchWriter,
    commits: OffsetStore,
    group: str,
) -> Consumer:
    """Build a relay consumer that passes each batch, with its validation results, to ``write_batch(df, label)``."""

    def validate_messages(messages: DataFrame) -> DataFrame:
        return validate_counts(messages).withColumn(
            "msg_value", F.when(~F.col("complete"), F.col("msg_value"))
        )

    groups = spark.range(1, numPartitions=1).select(F.lit(group).alias("group_name"))
    return Consumer(
        f"relay-{group}", source, groups, commits, validate_messages, write_batch
    )


def relay_batch(
    validated: DataFrame, target: MessageLog, rejects: AppendTable, label: str
) -> None:
    """Forward complete messages to ``target`` and write the rest to ``rejects`` with their consumer group."""
    target.append(forwarded_messages(validated), label)
    rejects.append(rejected_messages(validated, "group_name"), label)


def build_publisher(
    source: MessageLog,
    clusters: DataFrame,
    feeds: ClusterFeeds,
    rejects: AppendTable,
    commits: OffsetStore,
    name: str = "publisher",
) -> Consumer:
    """Build a consumer that fans out valid messages to ``clusters`` and writes invalid ones to ``rejects`` per group.

    A cluster's consumer group is its ID as a string. If ``clusters`` has ``joined_at``, earlier messages are skipped.
    Each message is read and validated once, regardless of the number of clusters. A cluster added later catches up
    without causing redelivery to the others.
    """
    groups = clusters.withColumn("group_name", F.col("cluster_id").cast("string"))
    has_joined = (
        F.col("appended_at") >= F.col("joined_at")
        if "joined_at" in clusters.columns
        else F.lit(True)
    )
    metadata_columns = (*LOG_POSITION_COLUMNS, "appended_at")

    def write_batch(batch: DataFrame, label: str) -> None:
        payload = F.col("msg_value").cast("string").alias("payload")
        feeds.append(
            batch.filter(has_joined & F.col("valid")).select(
                "cluster_id", *metadata_columns, payload
            ),
            label,
        )
        rejects.append(
            batch.filter(has_joined & ~F.col("valid")).select(
                "group_name", *metadata_columns, "msg_value"
            ),
            label,
        )

    return Consumer(name, source, groups, commits, with_validity, write_batch)


def run_consumer_groups(relay: Consumer, publisher: Consumer, run: RunConfig) -> None:
    """Run ``relay`` and ``publisher`` until they terminate. A cluster with no commit starts at the log end offset."""
    publisher.join_at_end(run)
    with stopping(queries := [relay.start(run)]):
        queries.append(publisher.start(run))
        await_all(*queries)
