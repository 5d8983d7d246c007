"""Test cooldown throttling, coordinated group detection and heavy hitters against brute-force results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from grandstand.analytics import flooding
from grandstand.analytics.cooldown import throttle
from grandstand.analytics.coordination import (
    LARGE_BUCKET_THRESHOLD,
    find_coordinated_groups,
)
from grandstand.functions.times import HOUR, MILLISECOND, MINUTE, SECOND
from grandstand.session import cut_lineage
from tests.rows import (
    MIDNIGHT,
    datetime_at,
    collect_multiset,
    make_reaction,
    make_table_df,
    values,
)

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.mark.parametrize("hot_rows", [1, 10**6], ids=["in blocks", "whole"])
@pytest.mark.parametrize(
    "blocks", [(MINUTE, HOUR), (250 * MILLISECOND, SECOND, 3 * SECOND, 30 * SECOND), ()]
)
def test_throttle_matches_sequential_scan_per_user(
    spark, settings, monkeypatch, blocks, hot_rows
):
    monkeypatch.setattr("grandstand.plans.hot_keys.HOT_ROWS", hot_rows)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = random.Random(8)
    seconds_by_user = {
        1: [rng.randrange(-70_000, 70_000) / 1000 for _ in range(1500)],
        2: [rng.randrange(-400, 400) / 4 for _ in range(500)],
        3: [0, 0.999999, 1, 1.999999, 2.5, 4000],
        4: [59.5, 60.2, 60.4, 60.5, 61.4],
        5: [7],
        None: [1, 2],
    }
    rows = [
        make_reaction(user, None, second)
        for user, times in seconds_by_user.items()
        for second in times
    ]
    expected = Counter()
    for user in filter(None, seconds_by_user):
        user_reactions = sorted((row[4], row[0]) for row in rows if row[1] == user)
        accepted = []
        for received_at, arrival_seq in user_reactions:
            if not accepted or (received_at - accepted[-1][0]).total_seconds() >= 1:
                accepted.append((received_at, arrival_seq))
        expected[
            user,
            len(accepted),
            len(user_reactions) - len(accepted),
            accepted[-1][1],
            (accepted[-1][0] - MIDNIGHT).total_seconds(),
        ] += 1
    assert (
        collect_multiset(
            throttle(make_table_df(spark, "reactions", rows + rows[::7]), blocks=blocks)
        )
        == expected
    )


def brute_force_groups(tokens_by_user: dict[int, set]) -> Counter:
    adjacency = defaultdict(set)
    for a, b in combinations(tokens_by_user, 2):
        overlap = len(tokens_by_user[a] & tokens_by_user[b])
        if overlap >= 5 and 2 * overlap >= max(
            len(tokens_by_user[a]), len(tokens_by_user[b])
        ):
            adjacency[a].add(b)
            adjacency[b].add(a)
    rows = Counter()
    for user, neighbours in adjacency.items():
        component = {user}
        while (
            frontier := set().union(*(adjacency[member] for member in component))
            - component
        ):
            component |= frontier
        rows[user, min(component), len(component), len(neighbours)] += 1
    return rows


@pytest.mark.parametrize(
    "seed, crowd",
    [(1, LARGE_BUCKET_THRESHOLD), (2, LARGE_BUCKET_THRESHOLD), (1, 1), (2, 3), (3, 8)],
)
def test_coordinated_groups_match_brute_force(spark, monkeypatch, seed, crowd):
    monkeypatch.setattr("grandstand.analytics.coordination.ARRAY_MARKS", 10**seed)
    rng = random.Random(seed)
    unused_tokens = iter(range(10, 10**6))

    def make_tokens(size: int) -> list[int]:
        return [next(unused_tokens) for _ in range(size)]

    token_sets = []
    # Pairs at and just below the overlap threshold, with set sizes on both sides of every change in the class count.
    for size in (5, 9, 10, 11, 30, 31, 32, 33, 62, 63, 64, 65, 127, 128, 260):
        for shortfall in (0, 1):
            shared_tokens = make_tokens(max(5, (size + 1) // 2) - shortfall)
            unshared_tokens = make_tokens(size - len(shared_tokens)), make_tokens(
                rng.randint(0, size - len(shared_tokens))
            )
            token_sets += [shared_tokens + tokens for tokens in unshared_tokens]
            # Add unrelated users so the pair's unshared tokens occur more than once but stay rarer than its shared ones.
            token_sets += [
                unshared_tokens[0] + unshared_tokens[1] + make_tokens(3 * size),
                shared_tokens + make_tokens(3 * size),
            ]
    core_tokens = make_tokens(6)
    chain_tokens = make_tokens(60)
    token_pool = make_tokens(25)
    token_sets += [core_tokens + make_tokens(rng.randint(0, 7)) for _ in range(15)]
    token_sets += [chain_tokens[start : start + 10] for start in range(0, 55, 5)]
    token_sets += [rng.sample(token_pool, rng.randint(3, 14)) for _ in range(25)]
    token_sets += [[1, 2, 3, 4, *make_tokens(rng.randint(0, 2))] for _ in range(40)]
    # Bots that replay one script. Some match on the script alone, some only through shared noise, and some not at all.
    script_tokens = make_tokens(6)
    noise_tokens = make_tokens(60)
    token_sets += [
        script_tokens[: rng.randint(4, 6)] + rng.sample(noise_tokens, rng.randint(0, 8))
        for _ in range(50)
    ]
    token_sets += token_sets[-10:]
    tokens_by_user = dict(
        zip(rng.sample(range(-50, 5000), len(token_sets)), map(set, token_sets))
    )

    rows = [
        (0, user, f"type{token % 3}", f"time{token // 3}", datetime_at(0))
        for user in tokens_by_user
        for token in tokens_by_user[user]
    ]
    incomplete_rows = [
        (0, user, None, "time0", datetime_at(0)) for user in tokens_by_user
    ] + [(0, None, *row[2:]) for row in rows[:9]]
    groups_df = find_coordinated_groups(
        make_table_df(spark, "reactions", rows + rows[::5] + incomplete_rows),
        crowd=crowd,
    )
    assert collect_multiset(groups_df) == brute_force_groups(tokens_by_user)


def test_large_bucket_with_different_core_subsets_matches_brute_force(spark):
    rng = random.Random(4)
    tokens_by_user = {
        user: set(rng.sample(range(40), rng.randint(6, 16))) for user in range(300)
    }
    rows = [
        (0, user, "sad", str(token), datetime_at(0))
        for user in tokens_by_user
        for token in tokens_by_user[user]
    ]
    assert collect_multiset(
        find_coordinated_groups(make_table_df(spark, "reactions", rows), crowd=8)
    ) == brute_force_groups(tokens_by_user)


def test_incidental_overlaps_are_not_materialized(spark, monkeypatch):
    # Each set is a line on a grid: every point lies on 31 lines, and any two lines share at most one point.
    tokens_by_user = {
        user: {(x, (user // 31 * x + user) % 31) for x in range(12)}
        for user in range(31 * 31)
    }
    tokens_by_user[-1] = set(sorted(tokens_by_user[7])[:6])
    tokens_by_user[-2] = {(x, 0) for x in range(100, 160)}
    tokens_by_user[-3] = {(x, 0) for x in range(100, 130)}
    materialized_counts = []

    def cut_lineage_and_count(df):
        materialized_df = cut_lineage(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(
        "grandstand.analytics.coordination.cut_lineage", cut_lineage_and_count
    )
    monkeypatch.setattr("grandstand.plans.hot_keys.HOT_ROWS", 50)
    rows = [
        (0, user, "sad", str(token), datetime_at(0))
        for user in tokens_by_user
        for token in tokens_by_user[user]
    ]
    assert collect_multiset(
        find_coordinated_groups(make_table_df(spark, "reactions", rows))
    ) == brute_force_groups(tokens_by_user)
    assert sum(materialized_counts) < len(rows) / 10


def test_finds_group_with_over_a_billion_edges_without_enumerating_pairs(spark):
    n_bots, reaction_index = 50_000, F.col("id") % 9
    pair_noise_token = 100 + F.floor(F.col("id") / 18)
    reactions_df = spark.range(9 * n_bots).select(
        F.floor(F.col("id") / 9).alias("user_id"),
        F.lit("sad").alias("emoji_type"),
        F.when(reaction_index < 8, reaction_index)
        .otherwise(pair_noise_token)
        .cast("string")
        .alias("client_time"),
    )
    assert collect_multiset(find_coordinated_groups(reactions_df).drop("user_id")) == {
        (0, n_bots, n_bots - 1): n_bots
    }


def test_finds_heavy_hitters_when_users_exceed_sketch_capacity(spark):
    rng = random.Random(9)
    users = [1] * 1000 + [2] * 300 + [3] * 149 + list(range(10, 1561))
    rng.shuffle(users)
    rows = [make_reaction(user, "sad", 1) for user in users] + [
        make_reaction(7, "sad", 600),
        make_reaction(None, "sad", 600),
    ]
    heavy_hitters = values(
        flooding.find_heavy_hitters(
            make_table_df(spark, "reactions", rows).coalesce(3), share=Fraction(1, 10)
        )
    )
    assert {(start, user, total) for start, user, _, total in heavy_hitters} == {
        (0, 1, 3000),
        (0, 2, 3000),
        (600, 7, 1),
    }
    assert all(
        0 <= estimate - users.count(user) < 75
        for start, user, estimate, _ in heavy_hitters
        if start == 0
    )
