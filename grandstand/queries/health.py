"""Health monitoring queries for gateways, logs, consumers, publishing and late data."""

from pyspark.sql import DataFrame, SparkSession

from grandstand.analytics import gateways, lateness, logs, publishing
from grandstand.queries import sql
from grandstand.queries.playback import make_drain_config
from grandstand.session import new_scratch_path
from grandstand.sinks.tables import AppendTable
from grandstand.sources.tables import read_table, read_tables, stream_table
from grandstand.streaming.latency import start_ingest_latency


def submission_field_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect schema drift by listing submitted fields and JSON types with their first and last seen times."""
    return gateways.detect_schema_drift(read_table(spark, sf_dir, "submissions"))


SUBMISSION_FIELD_DRIFT_SQL = f"""
    WITH members AS (
        SELECT epoch_us(received_at) AS r, unnest(json_keys(doc)) AS field, lower(unnest(json_type(doc, '$.*'))) AS kind
        FROM {sql.SUBMISSIONS} WHERE json_type(doc) = 'OBJECT'
    ), seen AS (
        SELECT field, CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double')
                           THEN 'number' ELSE kind END AS json_type,
               count(*) AS submissions, make_timestamp(min(r)) AS first_seen, make_timestamp(max(r)) AS last_seen
        FROM members GROUP BY ALL
    )
    SELECT *, (field, json_type) IN (('user_id', 'number'), ('emoji_type', 'string'), ('timestamp', 'string'))
              AS in_schema
    FROM seen"""


def gateway_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the load, reject rate and largest flush size per gateway and minute."""
    return gateways.compute_gateway_health(read_table(spark, sf_dir, "submissions"))


GATEWAY_HEALTH_SQL = f"""
    SELECT gateway_id, {sql.truncate_to_minute("received_at")} AS minute_start, count(*) AS requests,
           count(*) FILTER (NOT accepted) AS rejected, rejected / requests AS reject_rate,
           max(in_second) AS peak_second, max(in_flush) AS largest_flush,
           CAST(sum(coalesce(strlen(body), 0)) AS BIGINT) AS body_bytes
    FROM (SELECT *, epoch_us(received_at) AS r,
                 count(*) OVER (PARTITION BY gateway_id, {sql.floor_to("r", sql.MICROS_PER_SECOND)}) AS in_second,
                 count(*) FILTER (accepted) OVER (PARTITION BY gateway_id, {sql.floor_to("r", 500_000)}) AS in_flush
          FROM {sql.SUBMISSIONS})
    GROUP BY gateway_id, minute_start"""


def gateway_loss_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accepted events that the gateways lost or duplicated, and logged events with no matching submission."""
    return gateways.audit_event_loss(
        *read_tables(spark, sf_dir, "submissions", "event_log")
    )


GATEWAY_LOSS_AUDIT_SQL = f"""
    SELECT user_id, emoji_type, client_time, coalesce(sent, 0) AS submitted, coalesce(found, 0) AS logged,
           CASE WHEN logged < submitted THEN 'lost' WHEN submitted = 0 THEN 'unknown' ELSE 'doubled' END AS verdict
    FROM (SELECT user_id, emoji_type, client_time, count(*) AS sent FROM {sql.SUBMITTED_EVENTS} GROUP BY ALL)
    FULL JOIN (SELECT user_id, emoji_type, client_time, count(*) AS found FROM {sql.FLUSHED_EVENTS} GROUP BY ALL)
    USING (user_id, emoji_type, client_time) WHERE submitted <> logged"""


def stream_ingest_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure per-event ingest latency with a stream-stream join of submissions and logged envelopes."""
    scratch_dir = new_scratch_path(spark, "ingest-latency")
    sink = AppendTable(f"{scratch_dir}/matches")
    streams = (
        stream_table(spark, sf_dir, name) for name in ("submissions", "event_log")
    )
    start_ingest_latency(
        *streams, sink, make_drain_config(scratch_dir)
    ).awaitTermination()
    return sink.read(spark)


STREAM_INGEST_LATENCY_SQL = f"""
    SELECT seq, log_partition, log_offset, position,
           (epoch_us(appended_at) - epoch_us(received_at)) // 1000 AS latency_ms
    FROM {sql.SUBMITTED_EVENTS} JOIN {sql.FLUSHED_EVENTS} USING (user_id, emoji_type, client_time)
    WHERE epoch_us(appended_at) - epoch_us(received_at) BETWEEN 0 AND {sql.MICROS_PER_MINUTE}"""


def first_ingest_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latency from each submitted event to its first event log match, with no upper time bound."""
    return gateways.compute_ingest_latency(
        *read_tables(spark, sf_dir, "submissions", "event_log")
    )


FIRST_INGEST_LATENCY_SQL = f"""
    SELECT seq, log_partition, log_offset, position,
           (epoch_us(appended_at) - epoch_us(received_at)) // 1000 AS latency_ms
    FROM {sql.SUBMITTED_EVENTS} AS sent LEFT JOIN {sql.FLUSHED_EVENTS} AS found
      ON sent.user_id = found.user_id AND sent.emoji_type = found.emoji_type
     AND sent.client_time = found.client_time AND appended_at >= received_at
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY appended_at, log_partition, log_offset, position) = 1"""


def event_log_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the event log for malformed messages and incomplete events per partition and minute."""
    return logs.profile_event_log(read_table(spark, sf_dir, "event_log"))


EVENT_LOG_QUALITY_SQL = f"""
    WITH kinds AS (
        SELECT log_partition, {sql.truncate_to_minute("appended_at")} AS minute_start, count(*) AS messages,
               count(*) FILTER (json_type(doc) = 'OBJECT') AS singles,
               count(items) FILTER (json_type(doc) = 'ARRAY') AS envelopes,
               count(*) - count(items) AS unreadable, coalesce(max(len(items)), 0) AS largest
        FROM {sql.with_envelope_items(sql.EVENT_LOG)} GROUP BY ALL
    )
    SELECT log_partition, minute_start, messages, singles, envelopes, unreadable, count(position) AS events,
           count(position) - count(user_id) AS no_user, count(position) - count(emoji_type) AS no_type,
           count(position) - count(t) AS no_time, largest
    FROM kinds LEFT JOIN (SELECT *, {sql.truncate_to_minute("appended_at")} AS minute_start FROM {sql.LOGGED_EVENTS})
    USING (log_partition, minute_start) GROUP BY ALL"""


def lost_offset_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find offset gaps in the event and count logs, which consumers that tolerate data loss skip silently."""
    return logs.find_offset_gaps(
        **{name: read_table(spark, sf_dir, name) for name in ("event_log", "count_log")}
    )


LOST_OFFSET_RANGES_SQL = f"""
    SELECT log_name, log_partition, lag(log_offset) OVER stored + 1 AS first_missing, log_offset - 1 AS last_missing,
           log_offset - first_missing AS missing, make_timestamp(lag(epoch_us(appended_at)) OVER stored) AS before_at,
           make_timestamp(epoch_us(appended_at)) AS after_at
    FROM {sql.COMBINED_LOGS}
    WINDOW stored AS (PARTITION BY log_name, log_partition ORDER BY log_offset) QUALIFY missing > 0"""


def consumer_group_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute consumer lag on the count log for the relay and each cluster."""
    return logs.compute_consumer_group_lag(
        *read_tables(spark, sf_dir, "count_log", "offset_commits")
    )


CONSUMER_GROUP_LAG_SQL = f"""
    SELECT group_name, log_partition, next_offset, max(log_offset) + 1 AS end_offset,
           count(*) FILTER (waiting) AS unread,
           make_timestamp(min(epoch_us(appended_at)) FILTER (waiting)) AS oldest_unread_at
    FROM (SELECT *, coalesce(log_offset >= next_offset, true) AS waiting
          FROM count_log JOIN {sql.GROUP_OFFSETS} USING (log_partition))
    GROUP BY ALL"""


def count_update_increments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert published running totals to additive increments, flagging duplicate and stale updates."""
    return publishing.compute_update_increments(read_table(spark, sf_dir, "count_log"))


COUNT_UPDATE_INCREMENTS_SQL = f"""
    SELECT log_partition, log_offset, count,
           CASE WHEN highest IS NULL THEN 'first' WHEN count > highest THEN 'advance'
                WHEN count = highest THEN 'repeat' ELSE 'stale' END AS status,
           CASE status WHEN 'first' THEN count WHEN 'advance' THEN count - highest ELSE 0 END AS increment
    FROM (SELECT *, max(count) OVER (
              PARTITION BY window_start, window_end, emoji_type ORDER BY appended_at, log_partition, log_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest
          FROM {sql.USABLE_COUNTS})"""


def publish_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the viewer-facing delay between a window's end and the publication of its final count."""
    return publishing.compute_publish_freshness(read_table(spark, sf_dir, "count_log"))


PUBLISH_FRESHNESS_SQL = f"""
    SELECT make_timestamp({sql.floor_to("ended", sql.MICROS_PER_MINUTE)}) AS minute_start, count(*) AS series,
           CAST(sum(updates) AS BIGINT) AS updates, list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_ms,
           max(lag) AS max_ms
    FROM (SELECT updates, {sql.parse_timestamp("window_end", f"{sql.DATE_PATTERN}T{sql.TIME_OF_DAY_PATTERN}")} AS ended,
                 {sql.micros_to_millis("reached - ended")} AS lag
          FROM {sql.COUNT_SERIES})
    WHERE ended IS NOT NULL GROUP BY minute_start"""


def published_count_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile published window counts against counts recomputed from the stored reactions."""
    return publishing.reconcile_counts(
        *read_tables(spark, sf_dir, "count_log", "reactions")
    )


PUBLISHED_COUNT_AUDIT_SQL = f"""
    SELECT coalesce(p.window_start, r.window_start) AS window_start, coalesce(p.window_end, r.window_end) AS window_end,
           coalesce(p.emoji_type, r.emoji_type) AS emoji_type, highest AS published, count AS recounted,
           CASE WHEN highest IS NULL THEN 'unpublished' WHEN count IS NULL THEN 'unfounded'
                WHEN highest = count THEN 'equal' WHEN highest < count THEN 'low' ELSE 'high' END AS verdict
    FROM {sql.COUNT_SERIES} AS p FULL JOIN ({sql.count_by_window(sql.assign_windows(sql.TIMED_REACTIONS), as_text=True)}) AS r
      ON p.window_start = r.window_start AND p.window_end = r.window_end
     AND p.emoji_type IS NOT DISTINCT FROM r.emoji_type"""


def late_loss_per_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much published updates undercount the full snapshot per window due to dropped late events."""
    return lateness.compute_late_event_loss(read_table(spark, sf_dir, "event_log"))


LATE_LOSS_PER_WINDOW_SQL = f"""
    SELECT make_timestamp(ws) AS window_start, emoji_type, count(*) AS snapshot_count,
           count(*) FILTER (we <= newest - {5 * sql.MICROS_PER_SECOND}) AS late, snapshot_count - late AS update_count
    FROM {sql.assign_windows(sql.with_prior_max_event_time(sql.LOGGED_EVENTS, sql.floor_to("epoch_us(appended_at)", sql.MICROS_PER_SLOT)))}
    GROUP BY ws, emoji_type HAVING count(*) > 1"""


def watermark_delay_tradeoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the events each watermark delay would drop, with and without a guard against future timestamps."""
    return lateness.compare_lateness_limits(read_table(spark, sf_dir, "reactions"))


WATERMARK_DELAY_TRADEOFF_SQL = " UNION ALL ".join(
    f"""
    SELECT {delay} AS delay_seconds, {guarded} AS guarded, count(*) AS events,
           count(*) FILTER (missed = 1) AS missed_one, count(*) FILTER (missed >= 2) AS missed_both
    FROM (SELECT (newest - {delay * sql.MICROS_PER_SECOND} - {sql.floor_to("t", sql.MICROS_PER_SLOT)}) // {sql.MICROS_PER_SLOT} AS missed
          FROM {sql.with_prior_max_event_time(events, sql.floor_to("r", sql.MICROS_PER_SLOT))})"""
    for delay in (0, 5, 15, 60, 300)
    for guarded, events in ((False, sql.TIMED_REACTIONS), (True, sql.TRUSTED_REACTIONS))
)


def client_clock_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute clock skew per user and flag clocks that run ahead or behind."""
    return lateness.compute_clock_skew(read_table(spark, sf_dir, "reactions"))


CLIENT_CLOCK_SKEW_SQL = f"""
    SELECT user_id, count(*) AS events, list(skew ORDER BY skew)[(count(*) + 1) // 2] AS median_ms,
           min(skew) AS min_ms, max(skew) AS max_ms,
           CASE WHEN median_ms > 5000 THEN 'ahead' WHEN median_ms < -5000 THEN 'behind' ELSE 'ok' END AS verdict
    FROM (SELECT DISTINCT arrival_id, user_id, {sql.micros_to_millis("t - r")} AS skew FROM {sql.TIMED_REACTIONS})
    WHERE user_id IS NOT NULL GROUP BY user_id"""


def clock_corrected_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute window counts after correcting event times for client clock skew."""
    return lateness.compute_clock_corrected_counts(
        read_table(spark, sf_dir, "reactions")
    )


_CORRECTED_REACTIONS = f"""(
    SELECT emoji_type, median_ms, stamped.t - 1000 * coalesce(median_ms, 0) AS t
    FROM {sql.TIMED_REACTIONS} AS stamped
    LEFT JOIN (FROM ({CLIENT_CLOCK_SKEW_SQL}) WHERE verdict <> 'ok') USING (user_id))"""
CLOCK_CORRECTED_COUNTS_SQL = f"""
    SELECT make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end, emoji_type, count(*) AS count,
           count(median_ms) AS corrected
    FROM {sql.assign_windows(_CORRECTED_REACTIONS)} GROUP BY ws, we, emoji_type HAVING count(*) > 1"""


def approx_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate per-minute percentiles of the delay between event time and arrival time."""
    return lateness.compute_delay_quantiles(read_table(spark, sf_dir, "reactions"))
