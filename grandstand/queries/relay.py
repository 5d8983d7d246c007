"""Queries that validate and relay count log messages and serve their totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.jobs.compaction import compact_count_log
from grandstand.jobs.relay_resume import resume_relay
from grandstand.operators import published
from grandstand.operators.delivery import feed_entries
from grandstand.operators.events import decode_payload
from grandstand.operators.offsets import latest_positions, unread_messages
from grandstand.plans.joins import join_lookup
from grandstand.queries import sql
from grandstand.queries.playback import (
    replay_table,
    make_drain_config,
    replay_log,
    get_half_time,
    open_recorded_log,
)
from grandstand.schemas import COUNT_FIELDS, LOG_POSITION_COLUMNS
from grandstand.session import cut_lineage, new_scratch_path
from grandstand.sinks.tables import AppendTable, SnapshotTable
from grandstand.sources.logs import ParquetLog
from grandstand.sources.tables import read_table, read_tables
from grandstand.streaming.consumers import OffsetStore
from grandstand.streaming.relay import (
    RELAY_GROUP,
    ClusterFeeds,
    build_publisher,
    build_relay,
    run_consumer_groups,
)
from grandstand.streaming.serving import current_count_table, start_count_upserts

_FORWARDED_JSON = """CAST(json_object('window_start', doc -> '$.window_start', 'window_end', doc -> '$.window_end',
                                      'emoji_type', doc -> '$.emoji_type', 'count', doc -> '$.count') AS VARCHAR)"""


def _run_relay(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder = new_scratch_path(spark, "relay")
    target = ParquetLog(f"{folder}/target")
    rejects = AppendTable(f"{folder}/rejects")
    relay = build_relay(
        spark,
        open_recorded_log(sf_dir, "count_log"),
        target,
        rejects,
        OffsetStore(f"{folder}/commits"),
    )
    relay.start(make_drain_config(folder)).awaitTermination()
    return target.read(spark)


def scan_count_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each consumer group's unread count log messages, starting from its committed offsets."""
    unread = unread_messages(*read_tables(spark, sf_dir, "count_log", "offset_commits"))
    return unread.select("group_name", *LOG_POSITION_COLUMNS)


SCAN_COUNT_LOG_SQL = f"""
    SELECT group_name, log_partition, log_offset FROM count_log JOIN {sql.GROUP_OFFSETS} USING (log_partition)
    WHERE coalesce(log_offset >= next_offset, true)"""


def parse_count_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the four fields of each count message, using null for any that is missing or has the wrong type."""
    return published.parse_counts(read_table(spark, sf_dir, "count_log")).select(
        *LOG_POSITION_COLUMNS, *COUNT_FIELDS
    )


PARSE_COUNT_JSON_SQL = f"""
    SELECT log_partition, log_offset, window_start, window_end, emoji_type, count FROM {sql.COUNT_MESSAGES}"""


def project_count_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep count messages that have all four required keys and project their payloads to those keys."""
    validated = published.validate_counts(read_table(spark, sf_dir, "count_log"))
    return published.forwarded_messages(validated).drop("msg_key")


PROJECT_COUNT_FIELDS_SQL = f"""
    SELECT log_partition AS source_partition, log_offset AS source_offset, {_FORWARDED_JSON} AS msg_value
    FROM {sql.COUNT_MESSAGES} WHERE complete"""


def skip_malformed_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the count log as a subscriber feed, skipping malformed JSON messages."""
    return feed_entries(read_table(spark, sf_dir, "count_log")).drop("appended_at")


SKIP_MALFORMED_JSON_SQL = f"""
    SELECT log_partition, log_offset, decode(msg_value) AS payload FROM {sql.COUNT_LOG} WHERE doc IS NOT NULL"""


def count_message_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count messages that a relay or subscriber cannot use, with their rejection reasons."""
    return published.rejected_messages(
        published.validate_counts(read_table(spark, sf_dir, "count_log"))
    )


COUNT_MESSAGE_REJECTS_SQL = f"""
    SELECT log_partition, log_offset,
           CASE WHEN doc IS NULL THEN 'invalid_json' WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
                ELSE 'missing_keys' END AS reason,
           CASE WHEN reason = 'missing_keys' THEN array_to_string(
               [name FOR name IN {sql.COUNT_KEYS} IF NOT list_contains(json_keys(doc), name)], ',') END AS missing_keys,
           decode(msg_value) AS value
    FROM {sql.COUNT_MESSAGES} WHERE NOT complete"""


def relay_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relay the count log to a target log and return the relayed messages decoded as text."""
    return decode_payload(_run_relay(spark, sf_dir))


RELAY_COUNTS_SQL = f"SELECT decode(msg_key) AS key, {_FORWARDED_JSON} AS value FROM {sql.COUNT_MESSAGES} WHERE complete"


def count_relay_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relay the count log to a target log and return each parsed message with its source partition and offset."""
    return published.parse_counts(_run_relay(spark, sf_dir)).select(
        F.col("source_partition").alias("log_partition"),
        F.col("source_offset").alias("log_offset"),
        *COUNT_FIELDS,
    )


COUNT_RELAY_JOB_SQL = f"{PARSE_COUNT_JSON_SQL} WHERE complete"


def relay_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restart the stopped relay from its committed offsets, and report its backlog per partition."""
    folder = new_scratch_path(spark, "resumed-relay")
    return resume_relay(
        spark,
        open_recorded_log(sf_dir, "count_log"),
        ParquetLog(f"{folder}/target"),
        AppendTable(f"{folder}/rejects"),
        OffsetStore(
            f"{folder}/commits", imported=read_table(spark, sf_dir, "offset_commits")
        ),
        SnapshotTable(f"{folder}/report"),
    )


RELAY_RESUME_SQL = f"""
    SELECT log_partition, resumed_from, count(*) FILTER (unread AND complete) AS forwarded,
           count(*) FILTER (unread AND NOT complete) AS rejected,
           coalesce(max(log_offset + 1) FILTER (unread), resumed_from) AS next_offset
    FROM (SELECT log_partition, log_offset, complete, next_offset AS resumed_from,
                 coalesce(log_offset >= next_offset, true) AS unread
          FROM {sql.COUNT_MESSAGES}
          LEFT JOIN (FROM {sql.GROUP_OFFSETS} WHERE group_name = 'emoji_group') USING (log_partition))
    GROUP BY log_partition, resumed_from"""


def consumer_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the relay and cluster consumer groups and list the messages each consumed.

    Each group runs before and after half time, resuming from its committed offsets.
    """
    folder = new_scratch_path(spark, "consumer-groups")
    half_time = F.lit(get_half_time(spark))
    recorded_commits, clusters = read_tables(
        spark, sf_dir, "offset_commits", "delivery_clusters"
    )
    offset_store = OffsetStore(
        f"{folder}/commits",
        imported=recorded_commits.filter(F.col("committed_at") < half_time),
    )
    target = ParquetLog(f"{folder}/target")
    feeds = ClusterFeeds(f"{folder}/feeds")
    relay_rejects, feed_rejects = (
        AppendTable(f"{folder}/{name}-rejects") for name in ("relay", "feed")
    )

    def read_consumed_messages() -> DataFrame:
        key_columns = ["group_name", *LOG_POSITION_COLUMNS]
        relayed = (
            target.read(spark)
            .select(F.lit(RELAY_GROUP), "source_partition", "source_offset")
            .toDF(*key_columns)
        )
        forwarded = relayed.union(
            feeds.read(spark).select(
                F.col("cluster_id").cast("string"), *LOG_POSITION_COLUMNS
            )
        )
        rejected = (
            relay_rejects.read(spark)
            .select(key_columns)
            .union(feed_rejects.read(spark).select(key_columns))
        )
        return forwarded.withColumn("forwarded", F.lit(True)).union(
            rejected.withColumn("forwarded", F.lit(False))
        )

    run_results: list[DataFrame] = []
    cutoff_offset = F.max(F.when(F.col("appended_at") < half_time, F.col("log_offset")))
    for log in replay_log(spark, sf_dir, "count_log", folder, cutoff_offset):
        publisher = build_publisher(
            log, clusters.select("cluster_id"), feeds, feed_rejects, offset_store
        )
        run_consumer_groups(
            build_relay(spark, log, target, relay_rejects, offset_store),
            publisher,
            make_drain_config(folder),
        )
        consumed = read_consumed_messages()
        newly_consumed = (
            consumed.exceptAll(run_results[0].select(consumed.columns))
            if run_results
            else consumed
        )
        with_offsets = join_lookup(
            newly_consumed,
            latest_positions(offset_store.read(spark)),
            ["group_name", "log_partition"],
            "left",
        )
        run_results.append(
            cut_lineage(with_offsets.withColumn("run", F.lit(len(run_results) + 1)))
        )
    return (
        run_results[0]
        .union(run_results[1])
        .select("group_name", *LOG_POSITION_COLUMNS, "run", "forwarded", "next_offset")
    )


CONSUMER_GROUPS_JOB_SQL = f"""
    WITH starts AS (
        SELECT group_name, log_partition, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS start
        FROM offset_commits WHERE epoch_us(committed_at) < {sql.HALF_TIME_MICROS} GROUP BY ALL
    ), offered AS (
        SELECT log_partition, log_offset, complete, doc IS NOT NULL AS valid,
               CASE WHEN log_offset <= max(log_offset) FILTER (epoch_us(appended_at) < {sql.HALF_TIME_MICROS})
                                       OVER (PARTITION BY log_partition) THEN 1 ELSE 2 END AS run
        FROM {sql.COUNT_MESSAGES}
    ), readers AS (
        SELECT 'emoji_group' AS group_name UNION ALL SELECT CAST(cluster_id AS VARCHAR) FROM delivery_clusters
    )
    SELECT group_name, log_partition, log_offset, run,
           CASE WHEN group_name = 'emoji_group' THEN complete ELSE valid END AS forwarded,
           max(log_offset) OVER (PARTITION BY group_name, log_partition, run) + 1 AS next_offset
    FROM (FROM offered, readers) LEFT JOIN starts USING (group_name, log_partition)
    WHERE coalesce(log_offset >= start, group_name = 'emoji_group' OR run = 2)"""


def count_log_compaction_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the count log, retaining the highest total per window and type and messages any consumer group has yet to read."""
    folder = new_scratch_path(spark, "compaction")
    outputs = SnapshotTable(f"{folder}/log"), SnapshotTable(f"{folder}/summary")
    retained = compact_count_log(
        *read_tables(spark, sf_dir, "count_log", "offset_commits"), *outputs
    )
    return retained.select(*LOG_POSITION_COLUMNS, "appended_at", "count", "reason")


COUNT_LOG_COMPACTION_JOB_SQL = f"""
    WITH usable AS (
        SELECT log_partition, log_offset, count, row_number() OVER (
            PARTITION BY window_start, window_end, emoji_type
            ORDER BY count DESC, appended_at, log_partition, log_offset) = 1 AS is_keeper
        FROM {sql.USABLE_COUNTS}
    ), unread AS (SELECT DISTINCT log_partition, log_offset, true AS is_unread FROM ({SCAN_COUNT_LOG_SQL}))
    SELECT log_partition, log_offset, make_timestamp(epoch_us(appended_at)) AS appended_at, count,
           CASE WHEN is_keeper THEN 'keeper' ELSE 'unread' END AS reason
    FROM count_log LEFT JOIN usable USING (log_partition, log_offset) LEFT JOIN unread USING (log_partition, log_offset)
    WHERE is_keeper OR is_unread"""


def count_table_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the count log, one half at a time, into a serving table of current counts per window and emoji type."""
    folder = new_scratch_path(spark, "serving-counts")
    table = current_count_table(f"{folder}/counts")
    quarantine = AppendTable(f"{folder}/quarantine")
    for messages in replay_table(spark, sf_dir, "count_log", folder):
        start_count_upserts(
            messages, table, quarantine, make_drain_config(folder)
        ).awaitTermination()
    return table.read(spark)


COUNT_TABLE_UPSERT_SQL = f"""
    SELECT window_start, window_end, emoji_type, highest AS count, make_timestamp(reached) AS reached_at
    FROM {sql.COUNT_SERIES}"""
