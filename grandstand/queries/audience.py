"""Audience analytics queries: crowd trends, match moments, viewer activity and abuse detection."""

from pyspark.sql import DataFrame, SparkSession

from grandstand.analytics import (
    cooldown,
    coordination,
    crowd,
    flooding,
    highlights,
    moments,
    reach,
    viewers,
)
from grandstand.jobs.profiles import load_profiles, profile_table, type_count_table
from grandstand.queries import sql
from grandstand.queries.playback import split_batch_loads
from grandstand.schemas import LISTED_TYPES
from grandstand.session import new_scratch_path
from grandstand.sinks.tables import SnapshotTable
from grandstand.sources.tables import read_table

_WINDOWS = sql.assign_windows(sql.TIMED_REACTIONS)
_EVENT_SLOT = sql.floor_to("t", sql.MICROS_PER_SLOT)


def _read_reactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "reactions")


def unlisted_emoji_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find emoji types outside the five listed ones that pass validation and fragment the counts."""
    return crowd.find_unlisted_types(_read_reactions(spark, sf_dir))


UNLISTED_EMOJI_TYPES_SQL = f"""
    SELECT emoji_type, count(*) AS reactions, count(DISTINCT user_id) AS users,
           make_timestamp(min(epoch_us(received_at))) AS first_seen,
           CASE WHEN strlen(emoji_type) = length(emoji_type) AND lower(trim(emoji_type, ' ')) IN {sql.LISTED_TYPES_SQL}
                THEN lower(trim(emoji_type, ' ')) END AS meant_type
    FROM reactions WHERE emoji_type IS NULL OR emoji_type NOT IN {sql.LISTED_TYPES_SQL} GROUP BY emoji_type"""


def reaction_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a gap-filled time series of reactions per type in 5-second slots, with a running total."""
    return crowd.build_timeline(_read_reactions(spark, sf_dir))


REACTION_TIMELINE_SQL = f"""
    WITH slotted AS (SELECT *, {sql.floor_to("epoch_us(received_at)", sql.MICROS_PER_SLOT)} AS slot FROM reactions)
    SELECT make_timestamp(slot) AS slot_start,
           {", ".join(f"count(*) FILTER (emoji_type = '{name}') AS {name}" for name in LISTED_TYPES)},
           count(arrival_id) - count(*) FILTER (emoji_type IN {sql.LISTED_TYPES_SQL}) AS other, count(arrival_id) AS total,
           CAST(sum(total) OVER (ORDER BY slot) AS BIGINT) AS running_total
    FROM (SELECT unnest(generate_series(min(slot), max(slot), {sql.MICROS_PER_SLOT})) AS slot FROM slotted)
    LEFT JOIN slotted USING (slot) GROUP BY slot"""


def count_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up reactions and distinct users by minute, hour and whole broadcast, per type and across all types."""
    return crowd.build_rollup(_read_reactions(spark, sf_dir))


COUNT_ROLLUP_SQL = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, make_timestamp({period}) AS period_start, {all_types} AS all_types,
           CASE WHEN NOT {all_types} THEN emoji_type END AS emoji_type, count(*) AS reactions,
           count(DISTINCT user_id) AS users
    FROM {sql.TIMED_REACTIONS} GROUP BY 1, 2, 3, 4"""
    for grain, period in (
        ("minute", sql.floor_to("t", sql.MICROS_PER_MINUTE)),
        ("hour", sql.floor_to("t", 60 * sql.MICROS_PER_MINUTE)),
        ("all", "CAST(NULL AS BIGINT)"),
    )
    for all_types in (False, True)
)


def trending_emoji(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the emoji types in each window by their increase in count, with their share of the window total."""
    return crowd.rank_trending_types(_read_reactions(spark, sf_dir))


TRENDING_EMOJI_SQL = f"""
    WITH counts AS (
        SELECT *, count / sum(count) OVER (PARTITION BY window_start) AS share FROM ({sql.count_by_window(_WINDOWS, above=0)})
    )
    SELECT c.window_start, c.emoji_type, c.count, c.share, coalesce(p.count, 0) AS previous, c.count - previous AS rise,
           CAST(row_number() OVER (PARTITION BY c.window_start
                                   ORDER BY rise DESC, c.count DESC, c.emoji_type NULLS LAST)
                AS INTEGER) AS place
    FROM counts AS c
    LEFT JOIN counts AS p ON p.window_end = c.window_start AND p.emoji_type IS NOT DISTINCT FROM c.emoji_type
    WHERE c.count > 1"""


def crowd_leader_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of consecutive slots with the same top emoji, to show shifts in crowd sentiment."""
    return crowd.find_leader_runs(_read_reactions(spark, sf_dir))


CROWD_LEADER_RUNS_SQL = f"""
    WITH slots AS (
        SELECT slot, first(emoji_type ORDER BY n DESC, emoji_type) AS leader, max(n) AS led, sum(n) AS total
        FROM (SELECT {_EVENT_SLOT} AS slot, emoji_type, count(*) AS n FROM {sql.TIMED_REACTIONS}
              WHERE emoji_type IN {sql.LISTED_TYPES_SQL} GROUP BY ALL)
        GROUP BY slot
    )
    SELECT make_timestamp(min(slot)) AS run_start, make_timestamp(max(slot) + {sql.MICROS_PER_SLOT}) AS run_end,
           leader AS emoji_type, CAST(sum(led) AS BIGINT) AS leader_reactions, CAST(sum(total) AS BIGINT) AS reactions
    FROM (SELECT *, slot - {sql.MICROS_PER_SLOT} * row_number() OVER (PARTITION BY leader ORDER BY slot) AS run FROM slots)
    GROUP BY leader, run"""


def reaction_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect periods in which reaction volume spikes above its trailing baseline."""
    return crowd.detect_spikes(_read_reactions(spark, sf_dir))


REACTION_SPIKES_SQL = f"""
    WITH slots AS (
        SELECT slot, n, coalesce(sum(n) OVER (
            ORDER BY slot RANGE BETWEEN {60 * sql.MICROS_PER_SLOT} PRECEDING AND {sql.MICROS_PER_SLOT} PRECEDING), 0) / 60 AS usual
        FROM (SELECT {_EVENT_SLOT} AS slot, count(*) AS n FROM {sql.TIMED_REACTIONS} GROUP BY ALL)
    )
    SELECT make_timestamp(min(slot)) AS spike_start, make_timestamp(max(slot) + {sql.MICROS_PER_SLOT}) AS spike_end,
           CAST(sum(n) AS BIGINT) AS reactions, make_timestamp(first(slot ORDER BY n DESC, slot)) AS peak_start,
           max(n) AS peak_count, first(usual ORDER BY slot) AS baseline
    FROM (SELECT *, slot - {sql.MICROS_PER_SLOT} * row_number() OVER (ORDER BY slot) AS run FROM slots
          WHERE n >= 10 AND n >= 2 * usual)
    GROUP BY run"""


def fair_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct users per window and type, with the top user's contribution to the raw count."""
    return crowd.compute_window_user_stats(_read_reactions(spark, sf_dir))


FAIR_WINDOW_COUNTS_SQL = f"""
    SELECT make_timestamp(ws) AS window_start, emoji_type, CAST(sum(n) AS BIGINT) AS count, count(user_id) AS users,
           first(user_id ORDER BY n DESC, user_id) FILTER (user_id IS NOT NULL) AS top_user_id,
           coalesce(max(n) FILTER (user_id IS NOT NULL), 0) AS top_user_count
    FROM (SELECT ws, emoji_type, user_id, count(*) AS n FROM {_WINDOWS} GROUP BY ALL)
    GROUP BY ws, emoji_type HAVING sum(n) > 1"""


def display_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample up to twenty reactions per 5-second slot for display, preserving the emoji type distribution."""
    return crowd.display_sample(_read_reactions(spark, sf_dir))


def approx_reach_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store per-minute audience sketches and estimate trailing and cumulative reach from the sketches alone."""
    sketch_table = SnapshotTable(new_scratch_path(spark, "audience-summaries"))
    return reach.estimate_reach(
        sketch_table.replace(
            reach.build_minute_sketches(_read_reactions(spark, sf_dir))
        )
    )


def moment_reaction_lift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the reaction lift per match moment and emoji type, relative to the preceding 30 seconds."""
    return moments.compute_reaction_lift(
        _read_reactions(spark, sf_dir), read_table(spark, sf_dir, "match_moments")
    )


MOMENT_REACTION_LIFT_SQL = f"""
    SELECT moment_id, m.emoji_type, kind, count(*) FILTER (t < h) AS count_before,
           count(*) FILTER (t >= h) AS count_after, count(DISTINCT user_id) FILTER (t >= h) AS users_after,
           count_after / nullif(count_before, 0) AS lift
    FROM (SELECT *, epoch_us(happened_at) AS h, unnest({list(LISTED_TYPES)}) AS emoji_type FROM match_moments) AS m
    LEFT JOIN {sql.TIMED_REACTIONS} AS e
           ON e.emoji_type = m.emoji_type AND t >= h - {30 * sql.MICROS_PER_SECOND} AND t < h + {30 * sql.MICROS_PER_SECOND}
    GROUP BY moment_id, m.emoji_type, kind"""


def moment_response_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the responder count and response delay percentiles for each match moment."""
    return moments.compute_response_delay(
        _read_reactions(spark, sf_dir), read_table(spark, sf_dir, "match_moments")
    )


MOMENT_RESPONSE_DELAY_SQL = f"""
    WITH delays AS (
        SELECT moment_id, user_id, min(t - h) // 1000 AS delay
        FROM {sql.TIMED_REACTIONS} ASOF JOIN
             (SELECT epoch_us(happened_at) AS h, max(moment_id) AS moment_id FROM match_moments GROUP BY ALL) ON t >= h
        WHERE user_id IS NOT NULL AND t - h < {30 * sql.MICROS_PER_SECOND} GROUP BY ALL
    )
    SELECT moment_id, count(delay) AS responders, list(delay ORDER BY delay)[(responders + 1) // 2] AS median_ms,
           list(delay ORDER BY delay)[(9 * responders + 9) // 10] AS p90_ms
    FROM match_moments LEFT JOIN delays USING (moment_id) GROUP BY moment_id"""


def approx_moment_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the overlap in reacting users for each pair of match moments."""
    return moments.estimate_audience_overlap(
        _read_reactions(spark, sf_dir), read_table(spark, sf_dir, "match_moments")
    )


def highlight_reel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greedily select ten 30-second clips, each adding the most reacting viewers not yet covered."""
    return highlights.build_highlight_reel(_read_reactions(spark, sf_dir))


def user_profile_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each user's totals and favourite type from the first half, then merge in the second half."""
    output_dir = new_scratch_path(spark, "profiles")
    counts_table = type_count_table(f"{output_dir}/tallies")
    profiles_table = profile_table(f"{output_dir}/profiles")
    for load_id, reactions_df in split_batch_loads(spark, sf_dir, "reactions").items():
        load_profiles(reactions_df, load_id, counts_table, profiles_table)
    return profiles_table.read(spark)


USER_PROFILE_MERGE_SQL = f"""
    SELECT user_id, count(*) AS reactions, make_timestamp(min(r)) AS first_at, make_timestamp(max(r)) AS last_at,
           count(DISTINCT emoji_type) AS types,
           first(emoji_type ORDER BY n DESC, emoji_type) FILTER (emoji_type IS NOT NULL) AS favourite
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, emoji_type) AS n FROM {sql.ARRIVALS}) GROUP BY user_id"""


def top_fans_per_emoji(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most active users per emoji type, excluding users labelled as automated."""
    return viewers.rank_top_fans(
        _read_reactions(spark, sf_dir), read_table(spark, sf_dir, "user_labels")
    )


TOP_FANS_PER_EMOJI_SQL = f"""
    SELECT emoji_type,
           CAST(row_number() OVER (PARTITION BY emoji_type ORDER BY count(*) DESC, min(r), user_id) AS INT) AS place,
           user_id, count(*) AS reactions, make_timestamp(min(r)) AS first_at
    FROM {sql.ARRIVALS}
    WHERE emoji_type IN {sql.LISTED_TYPES_SQL} AND user_id NOT IN (SELECT user_id FROM user_labels WHERE automated = 1)
    GROUP BY emoji_type, user_id QUALIFY place <= 10"""


def emoji_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count emoji type transitions between each user's consecutive reactions, with the mean time gap."""
    return viewers.compute_type_transitions(_read_reactions(spark, sf_dir))


EMOJI_TRANSITIONS_SQL = f"""
    SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT user_id) AS users,
           count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share, avg(gap) / {sql.MICROS_PER_SECOND} AS mean_gap_seconds
    FROM (SELECT user_id, lag(emoji_type) OVER sent AS from_type, emoji_type AS to_type, r - lag(r) OVER sent AS gap
          FROM {sql.ARRIVALS} WHERE emoji_type IN {sql.LISTED_TYPES_SQL}
          WINDOW sent AS (PARTITION BY user_id ORDER BY r, arrival_id))
    WHERE from_type IS NOT NULL GROUP BY from_type, to_type"""


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention for user cohorts defined by the ten-minute period of their first reaction."""
    return viewers.compute_cohort_retention(_read_reactions(spark, sf_dir))


COHORT_RETENTION_SQL = f"""
    WITH active AS (
        SELECT user_id, {sql.floor_to("r", 10 * sql.MICROS_PER_MINUTE)} AS period,
               min(period) OVER (PARTITION BY user_id) AS cohort
        FROM {sql.ARRIVALS}
    )
    SELECT make_timestamp(cohort) AS cohort_start, (period - cohort) // {10 * sql.MICROS_PER_MINUTE} AS periods_later,
           cohort_users, count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
    FROM active JOIN (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM active GROUP BY ALL) USING (cohort)
    GROUP BY cohort, period, cohort_users"""


def peak_user_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's peak reaction count in any ten-second window, to help choose a rate limit."""
    return flooding.compute_peak_rates(_read_reactions(spark, sf_dir))


PEAK_USER_RATES_SQL = f"""
    SELECT user_id, count(*) AS reactions, max(rate) AS peak, make_timestamp(first(r ORDER BY rate DESC, r)) AS peak_at
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY r RANGE {10 * sql.MICROS_PER_SECOND - 1} PRECEDING) AS rate
          FROM {sql.ARRIVALS})
    GROUP BY user_id"""


def approx_heavy_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the heavy-hitter users in each ten-minute period using bounded memory."""
    return flooding.find_heavy_hitters(_read_reactions(spark, sf_dir))


def cooldown_throttle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each user's kept and dropped reactions under a one-second cooldown."""
    return cooldown.throttle(_read_reactions(spark, sf_dir))


COOLDOWN_THROTTLE_SQL = f"""
    SELECT user_id, walked.kept, arrivals - walked.kept AS dropped, walked.id AS last_kept_id,
           make_timestamp(walked.r) AS last_kept_at
    FROM (SELECT user_id, count(*) AS arrivals, list_reduce(
              list({{r: r, id: arrival_id, kept: CAST(1 AS BIGINT)}} ORDER BY r, arrival_id),
              lambda held, seen: CASE WHEN seen.r >= held.r + {sql.MICROS_PER_SECOND}
                                      THEN {{r: seen.r, id: seen.id, kept: held.kept + 1}} ELSE held END) AS walked
          FROM {sql.ARRIVALS} GROUP BY user_id)"""


def coordinated_user_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of users linked by replaying the same events."""
    return coordination.find_coordinated_groups(_read_reactions(spark, sf_dir))


COORDINATED_USER_GROUPS_SQL = """
    WITH RECURSIVE marks AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS size
        FROM (SELECT DISTINCT user_id, emoji_type, client_time FROM reactions)
        WHERE user_id IS NOT NULL AND emoji_type IS NOT NULL AND client_time IS NOT NULL
    ), linked AS (
        SELECT a.user_id, b.user_id AS other FROM marks AS a JOIN marks AS b USING (emoji_type, client_time)
        WHERE a.user_id <> b.user_id GROUP BY a.user_id, b.user_id, a.size, b.size
        HAVING count(*) >= 5 AND 2 * count(*) >= greatest(a.size, b.size)
    ), reached AS (
        SELECT user_id, user_id AS member FROM linked
        UNION SELECT reached.user_id, other FROM reached JOIN linked ON member = linked.user_id
    )
    SELECT user_id, min(member) AS group_id, count(*) AS group_size,
           (SELECT count(*) FROM linked WHERE linked.user_id = reached.user_id) AS links
    FROM reached GROUP BY user_id"""
