"""Resume a stopped relay from its consumer group's last committed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.sinks.tables import AppendTable, SnapshotTable
from grandstand.sources.logs import MessageLog
from grandstand.streaming.consumers import OffsetStore
from grandstand.streaming.relay import RELAY_GROUP, relay_batch, build_relay_with_writer


def resume_relay(
    spark: SparkSession,
    source: MessageLog,
    target: MessageLog,
    rejects: AppendTable,
    commits: OffsetStore,
    report: SnapshotTable,
    group: str = RELAY_GROUP,
) -> DataFrame:
    """Forward the group's backlog in one batch, then commit the new offsets so a streaming relay can resume from them.

    An interrupted run is retried over the same offset range, even if the log has grown, and forwards no duplicates.
    ``report`` records each partition's start and end offsets and its forwarded and rejected message counts.
    """

    def write_batch(backlog: DataFrame, batch_label: str) -> None:
        relay_batch(backlog, target, rejects, batch_label)
        batch_stats = backlog.groupBy("log_partition").agg(
            F.count_if("complete").alias("forwarded"),
            F.count_if(~F.col("complete")).alias("rejected"),
            (F.max("log_offset") + 1).alias("next_offset"),
        )
        start_offsets = consumer.positions().select(
            "log_partition", F.col("next_offset").alias("resumed_from")
        )
        partitions = (
            source.ends(spark)
            .select("log_partition")
            .join(start_offsets, "log_partition", "left")
        )
        progress = partitions.join(batch_stats, "log_partition", "left").fillna(
            0, ["forwarded", "rejected"]
        )
        report.replace(
            progress.withColumn(
                "next_offset", F.coalesce("next_offset", "resumed_from")
            ),
            batch_label,
        )

    consumer = build_relay_with_writer(spark, source, write_batch, commits, group)
    consumer.catch_up()
    return report.read(spark)
