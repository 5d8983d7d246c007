"""Validate sketches, samples and greedy highlight selection against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from grandstand.analytics import crowd, highlights, lateness, moments, reach
from grandstand.functions.times import format_event_time
from grandstand.operators.events import timed_events
from grandstand.queries import audience, live
from grandstand.schemas import LISTED_TYPES
from grandstand.sources.tables import read_table
from tests.rows import (
    MIDNIGHT,
    datetime_at,
    collect_multiset,
    make_reaction,
    make_table_df,
    values,
)


@pytest.fixture(scope="module")
def stadium(spark):
    """Generate 30 minutes of reactions spanning midnight, with too many users for any sketch to count exactly."""
    received_ms = int(MIDNIGHT.timestamp() - 900) * 1000 + F.col("id") * 3
    delay_ms = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5000)) - 100
    return spark.range(600_000).select(
        F.col("id").alias("arrival_id"),
        F.nullif(F.pmod(F.xxhash64("id"), F.lit(150_000)), F.lit(7)).alias("user_id"),
        F.lit("sad").alias("emoji_type"),
        format_event_time(F.timestamp_millis(received_ms - delay_ms)).alias(
            "client_time"
        ),
        F.timestamp_millis(received_ms).alias("received_at"),
    )


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            groups[key].append(value)
    return groups


def is_within_tolerance(
    estimate: float, exact: int, rel_tol: float, abs_tol: int
) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_reach_counts_returning_users_once(stadium):
    in_gap = F.unix_seconds("received_at").between(
        datetime_at(-600).timestamp(), datetime_at(-421).timestamp()
    )
    reactions_df = stadium.filter(~in_gap)
    users_by_minute = group_by_key(
        (t // 60 * 60, user)
        for t, user in values(reactions_df, "received_at", "user_id")
    )
    rows = values(reach.estimate_reach(reach.build_minute_sketches(reactions_df)))
    assert sorted(row[0] for row in rows) == sorted(users_by_minute)
    for start, *estimates in rows:
        for estimate, earliest in zip(estimates, (start, start - 540, -math.inf)):
            users = set().union(
                *(
                    users
                    for minute, users in users_by_minute.items()
                    if earliest <= minute <= start
                )
            )
            assert is_within_tolerance(estimate, len(users), 0.05, 3)


def test_audience_overlap_estimates_are_within_tolerance(spark, stadium):
    moment_times = {5: -800, 2: -700, 9: 0, 4: 0, 7: 899, 1: 5000}
    moments_df = make_table_df(
        spark,
        "match_moments",
        [(moment, datetime_at(t), None) for moment, t in moment_times.items()],
    )
    events = values(timed_events(stadium), "event_time", "user_id")
    users_by_moment = group_by_key(
        (moment, user)
        for moment, start in moment_times.items()
        for t, user in events
        if 0 <= t - start < 300
    )
    users_by_moment = {moment: set(users) for moment, users in users_by_moment.items()}
    rows = values(moments.estimate_audience_overlap(stadium, moments_df, seconds=300))
    assert sorted(row[:2] for row in rows) == list(combinations([2, 4, 5, 7, 9], 2))
    for a, b, union_size, jaccard in rows:
        assert is_within_tolerance(
            union_size, len(users_by_moment[a] | users_by_moment[b]), 0.05, 3
        )
        assert jaccard == pytest.approx(
            len(users_by_moment[a] & users_by_moment[b])
            / len(users_by_moment[a] | users_by_moment[b]),
            abs=0.05,
        )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(stadium):
    events = values(timed_events(stadium), "received_at", "event_time")
    delays_by_minute = group_by_key(
        (received_at // 60 * 60, round((received_at - event_time) * 1000))
        for received_at, event_time in events
    )
    rows = values(lateness.compute_delay_quantiles(stadium))
    assert len(rows) == len(delays_by_minute)
    for start, count, min_delay, *quantiles, max_delay in rows:
        delays = sorted(delays_by_minute[start])
        assert (count, min_delay, max_delay) == (len(delays), delays[0], delays[-1])
        for q, delay in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(delays, delay) + 1
            max_rank = bisect_right(delays, delay)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def test_distinct_users_per_window_are_within_tolerance(spark, tables):
    events = values(
        timed_events(read_table(spark, tables, "reactions")), "event_time", "user_id"
    )
    users_by_window = group_by_key(
        (t // 5 * 5 - offset, user) for t, user in events for offset in (0, 5)
    )
    rows = values(live.approx_distinct_users_per_window(spark, tables))
    assert Counter(row[:2] for row in rows) == Counter(
        (start, len(users)) for start, users in users_by_window.items()
    )
    assert all(
        is_within_tolerance(estimate, len(set(users_by_window[start])), 0.05, 2)
        for start, _, estimate in rows
    )


def test_heavy_user_estimates_are_within_error_bounds(spark, tables):
    arrivals = values(read_table(spark, tables, "reactions"), "received_at", "user_id")
    heavy_users = {
        (start, user): metrics
        for start, user, *metrics in values(audience.approx_heavy_users(spark, tables))
    }
    for start, users in group_by_key(
        (t // 600 * 600, user) for t, user in arrivals
    ).items():
        for user, exact_count in Counter(users).items():
            if (start, user) in heavy_users:
                estimate, window_total = heavy_users.pop((start, user))
                assert window_total == len(
                    users
                ) and exact_count >= 0.001 * window_total >= abs(estimate - exact_count)
            else:
                assert exact_count < 0.002 * len(users)
    assert not heavy_users


def test_display_sample_is_correctly_sized_unbiased_and_deterministic(spark, tables):
    reactions_df = read_table(spark, tables, "reactions")
    arrivals = set(values(reactions_df, "arrival_id", "received_at", "emoji_type"))
    arrivals_by_slot = group_by_key(
        (t // 5 * 5, (arrival_id, emoji_type))
        for arrival_id, t, emoji_type in arrivals
        if emoji_type in LISTED_TYPES
    )
    sampled_rows = values(audience.display_sample(spark, tables))
    assert len({row[0] for row in sampled_rows}) == len(sampled_rows)
    assert Counter(row[1] for row in sampled_rows) == {
        slot: min(len(rows), 20) for slot, rows in arrivals_by_slot.items()
    }
    for arrival_id, slot, emoji_type, weight in sampled_rows:
        assert (arrival_id, emoji_type) in arrivals_by_slot[slot] and weight == max(
            len(arrivals_by_slot[slot]) / 20, 1
        )
    for emoji_type, sample_count in Counter(row[2] for row in sampled_rows).items():
        expected = sum(
            min(20 / len(rows), 1)
            for rows in arrivals_by_slot.values()
            for _, row_emoji_type in rows
            if row_emoji_type == emoji_type
        )
        assert abs(sample_count - expected) <= 5 * (1 + math.sqrt(expected))
    assert collect_multiset(
        crowd.display_sample(reactions_df.repartition(7))
    ) == Counter(sampled_rows)
    assert collect_multiset(crowd.display_sample(reactions_df, seed=1)) != Counter(
        sampled_rows
    )


def brute_force_picks(events) -> list[tuple]:
    users_by_clip = group_by_key(
        (t // 5 * 5 - offset, user) for t, user in events for offset in range(0, 30, 5)
    )
    selected_clips, covered_users = [], set()
    while len(selected_clips) < 10:
        candidates = [
            start
            for start in sorted(users_by_clip)
            if all(abs(start - clip[1]) >= 30 for clip in selected_clips)
        ]
        best_start = max(
            candidates,
            key=lambda start: len(set(users_by_clip[start]) - covered_users),
            default=None,
        )
        if best_start is None or not (
            new_users := set(users_by_clip[best_start]) - covered_users
        ):
            break
        covered_users |= new_users
        selected_clips.append(
            (
                len(selected_clips) + 1,
                best_start,
                len(set(users_by_clip[best_start])),
                len(new_users),
                len(covered_users),
            )
        )
    return selected_clips


def test_highlights_match_brute_force_on_recorded_data(spark, tables):
    events = values(
        timed_events(read_table(spark, tables, "reactions")), "event_time", "user_id"
    )
    assert sorted(values(audience.highlight_reel(spark, tables))) == brute_force_picks(
        events
    )


@pytest.mark.usefixtures("scattered")
def test_highlights_break_ties_by_earliest_start_and_stop_at_full_coverage(spark):
    rng = random.Random(10)
    events = [
        (rng.randrange(-160, 160, 5), rng.choice([None, *range(14)])) for _ in range(45)
    ]
    rows = [make_reaction(user, None, t) for t, user in events] + [
        (0, 99, "sad", "junk", datetime_at(0))
    ]
    expected = brute_force_picks(events)
    assert 1 < len(expected) < 10
    assert (
        sorted(
            values(
                highlights.build_highlight_reel(make_table_df(spark, "reactions", rows))
            )
        )
        == expected
    )
