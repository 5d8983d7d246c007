"""Queries for broadcast incidents: outages, disconnect storms, offset rewinds, partition skew and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from grandstand.analytics import copies, incidents, logs
from grandstand.queries import sql
from grandstand.sources.tables import read_table, read_tables


def ingest_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect intervals with no incoming reactions and estimate the missed volume from the preceding rate."""
    return incidents.detect_ingest_outages(read_table(spark, sf_dir, "reactions"))


INGEST_OUTAGES_SQL = f"""
    WITH seconds AS (
        SELECT s, lead(s) OVER (ORDER BY s) AS resumed,
               sum(count(*)) OVER (ORDER BY s RANGE {59 * sql.MICROS_PER_SECOND} PRECEDING) AS recent
        FROM (SELECT {sql.floor_to("epoch_us(received_at)", sql.MICROS_PER_SECOND)} AS s FROM reactions) GROUP BY s
    )
    SELECT make_timestamp(s + {sql.MICROS_PER_SECOND}) AS outage_start, make_timestamp(resumed) AS outage_end,
           (resumed - s) // {sql.MICROS_PER_SECOND} - 1 AS seconds,
           recent / 60 * ((resumed - s) // {sql.MICROS_PER_SECOND} - 1) AS expected_reactions
    FROM seconds WHERE resumed - s > {10 * sql.MICROS_PER_SECOND}"""


def disconnect_storms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect when a cluster dropped a large share of its connections and count the viewers who reconnected."""
    return incidents.detect_disconnect_storms(
        read_table(spark, sf_dir, "connection_log")
    )


DISCONNECT_STORMS_SQL = f"""
    WITH spans AS (SELECT *, {sql.floor_to("closed", sql.MICROS_PER_SLOT)} AS slot FROM {sql.CONNECTIONS} WHERE opened < ends),
    slots AS (
        SELECT cluster_id, slot, count(*) AS closed, count(DISTINCT user_id) AS viewers,
               count(DISTINCT user_id) FILTER (EXISTS (
                   FROM spans AS again WHERE again.cluster_id = lost.cluster_id AND again.user_id = lost.user_id
                    AND again.opened >= lost.closed AND again.opened < lost.slot + {13 * sql.MICROS_PER_SLOT})) AS returned
        FROM spans AS lost WHERE opened < slot GROUP BY cluster_id, slot
    )
    FROM (SELECT cluster_id, make_timestamp(slot) AS slot_start,
                 (SELECT count(*) FROM spans WHERE spans.cluster_id = slots.cluster_id
                     AND opened < slots.slot AND ends >= slots.slot) AS open_before, closed, viewers, returned
          FROM slots)
    WHERE closed >= 5 AND 5 * closed >= open_before"""


def offset_rewinds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect relay or cluster commits that rewound a count log offset and count the replayed messages."""
    return incidents.detect_offset_rewinds(
        *read_tables(spark, sf_dir, "offset_commits", "count_log")
    )


OFFSET_REWINDS_SQL = """
    SELECT group_name, log_partition, make_timestamp(epoch_us(committed_at)) AS committed_at, rewound_from, rewound_to,
           (SELECT count(*) FROM count_log WHERE count_log.log_partition = moves.log_partition
               AND log_offset >= rewound_to AND log_offset < rewound_from) AS repeated_messages
    FROM (SELECT group_name, log_partition, committed_at, max(next_offset) AS rewound_to,
                 lag(rewound_to) OVER (PARTITION BY group_name, log_partition ORDER BY committed_at) AS rewound_from
          FROM offset_commits GROUP BY group_name, log_partition, committed_at) AS moves
    WHERE rewound_to < rewound_from"""


def log_partition_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-minute partition skew for the event and count logs."""
    return logs.compute_partition_skew(
        **{name: read_table(spark, sf_dir, name) for name in ("event_log", "count_log")}
    )


LOG_PARTITION_BALANCE_SQL = f"""
    SELECT log_name, minute_start, count(*) AS partitions, CAST(sum(n) AS BIGINT) AS messages,
           first(log_partition ORDER BY n DESC, log_partition) AS busiest_partition, max(n) / sum(n) AS busiest_share
    FROM (SELECT log_name, {sql.truncate_to_minute("appended_at")} AS minute_start, log_partition, count(*) AS n
          FROM {sql.COMBINED_LOGS} GROUP BY ALL)
    GROUP BY log_name, minute_start"""


def resend_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much client resends and storage duplicates inflate the reaction count per minute."""
    return copies.compute_resend_rates(read_table(spark, sf_dir, "reactions"))


RESEND_RATES_SQL = f"""
    SELECT {sql.truncate_to_minute("first_at")} AS minute_start, count(*) AS events,
           CAST(sum(arrivals - 1) AS BIGINT) AS resends, CAST(sum(n - arrivals) AS BIGINT) AS stored_copies,
           avg(n) AS inflation
    FROM (SELECT min(received_at) AS first_at, count(DISTINCT arrival_id) AS arrivals, count(*) AS n FROM reactions
          GROUP BY user_id, emoji_type, client_time,
                   CASE WHEN user_id IS NULL OR emoji_type IS NULL OR client_time IS NULL THEN arrival_id END)
    GROUP BY minute_start"""


def duplicate_export_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find export files that duplicate another file's events and would be double-counted in a backfill."""
    return copies.find_duplicate_files(read_table(spark, sf_dir, "event_files"))


DUPLICATE_EXPORT_FILES_SQL = f"""
    SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original, len(content) AS events
    FROM (SELECT file_name, list((user_id, emoji_type, client_time) ORDER BY position) AS content
          FROM {sql.explode_events(sql.EVENT_FILES)} GROUP BY file_name)
    QUALIFY file_name <> original"""
