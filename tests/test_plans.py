"""Compare distributed plans with brute-force results on inputs with a hot key and many block boundaries."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from grandstand.functions.times import SECOND
from grandstand.plans import joins, scans
from grandstand.plans.components import connected_components
from grandstand.plans.hot_keys import hot_keys, split_by_key
from grandstand.plans.quantiles import MEDIAN, exact_quantiles, gathered_quantiles
from grandstand.session import create_local_df
from tests.rows import datetime_at, collect_multiset, values

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture
def steps():
    rng = random.Random(3)
    rows_per_key = {"hot": 150, "warm": 20, "lone": 1}
    return [
        (key, step, rng.randint(-9, 9))
        for key, n in rows_per_key.items()
        for step in rng.sample(range(-150, 150), n)
    ]


def frame(spark, steps):
    return create_local_df(spark, steps, "key string, step bigint, value bigint")


@pytest.mark.parametrize("blocks", ["none", "by length", "by row count"])
def test_running_aggregates_cross_block_boundaries(spark, steps, blocks):
    aggregates = {
        "a": scans.sum_before("value"),
        "b": scans.sum_after("value"),
        "c": scans.max_before("value"),
        "d": scans.min_after("value"),
    }
    if blocks == "none":
        scanned_df = scans.scan_groups(
            frame(spark, steps), ["key"], ["step"], **aggregates
        )
    elif blocks == "by length":
        scanned_df = scans.scan_steps(
            frame(spark, steps), ["key"], "step", 7, **aggregates
        )
    else:
        scanned_df = scans.scan_rows(
            frame(spark, steps), ["key"], ["step"], **aggregates
        )
    expected = Counter()
    for key, step, _ in steps:
        preceding = [v for k, s, v in steps if k == key and s < step]
        following = [v for k, s, v in steps if k == key and s > step]
        expected[
            key,
            step,
            sum(preceding),
            sum(following),
            max(preceding, default=None),
            min(following, default=None),
        ] += 1
    assert collect_multiset(scanned_df, "key", "step", *aggregates) == expected


@pytest.mark.parametrize("span", [1, 5, 400])
def test_trailing_sums(spark, steps, span):
    summed_df = scans.with_trailing_sum(
        frame(spark, steps), ["key"], "step", "value", span, "recent", spans_per_block=2
    )
    assert collect_multiset(summed_df) == Counter(
        (
            key,
            step,
            value,
            sum(v for k, s, v in steps if k == key and step - span < s <= step),
        )
        for key, step, value in steps
    )


def test_run_ids_change_exactly_at_gaps(spark, steps):
    runs = sorted(
        values(
            scans.with_run_id(frame(spark, steps), ["key"], "step"),
            "key",
            "step",
            "run_id",
        )
    )
    for (key, step, run_id), (next_key, next_step, next_run_id) in zip(runs, runs[1:]):
        assert key != next_key or (
            run_id == next_run_id if next_step == step + 1 else run_id < next_run_id
        )


def test_rows_are_numbered_without_gaps(spark, steps):
    numbered_df = scans.number_rows(frame(spark, steps), ["key", "step"], "number")
    assert collect_multiset(numbered_df) == Counter(
        (*row, number) for number, row in enumerate(sorted(steps), start=1)
    )
    assert scans.number_rows(frame(spark, []), ["step"], "number").count() == 0


def test_point_count_excludes_span_end(spark, steps):
    spans = [(key, step, step + abs(value) * 7) for key, step, value in steps] + [
        ("absent", 0, 9)
    ]
    counts_df = scans.with_point_count(
        create_local_df(spark, spans, "key string, first bigint, until bigint"),
        F.col("first"),
        F.col("until"),
        frame(spark, steps + steps).select("key", "step"),
        "inside",
        block_length=7,
    )
    assert collect_multiset(counts_df) == Counter(
        (key, start, end, 2 * sum(k == key and start <= s < end for k, s, _ in steps))
        for key, start, end in spans
    )


@pytest.mark.parametrize(
    "partitions, expected", [("4", ["hot", "warm"]), ("1", ["hot"])]
)
def test_hot_key_count_is_capped_at_shuffle_partitions(
    spark, steps, settings, monkeypatch, partitions, expected
):
    monkeypatch.setattr("grandstand.plans.hot_keys.HOT_ROWS", 10)
    settings("spark.sql.shuffle.partitions", partitions)
    assert hot_keys(frame(spark, steps + [(None, 0, 0)] * 500), "key") == expected


def test_sampling_detects_hot_key_in_large_input(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    assert hot_keys(spark.range(600_000).select(key.alias("key")), "key") == [-1]


@pytest.mark.parametrize("hot", [[], ["hot"]])
def test_split_by_key_routes_each_row_to_exactly_one_plan(spark, steps, hot):
    default_plan, hot_key_plan = (
        lambda df, tag=tag: df.withColumn("in_blocks", F.lit(tag))
        for tag in (False, True)
    )
    routed_df = split_by_key(
        frame(spark, steps), "key", hot, default_plan, hot_key_plan
    )
    assert collect_multiset(routed_df) == Counter(
        (*row, row[0] in hot) for row in steps
    )


def test_explode_ranges_emits_one_row_per_step(spark):
    spans_df = create_local_df(
        spark,
        [("a", -3, 9), ("b", 4, 4), ("c", None, None)],
        "key string, first bigint, last bigint",
    )
    assert collect_multiset(scans.explode_ranges(spans_df, "step", chunk=4)) == Counter(
        [*(("a", n) for n in range(-3, 10)), ("b", 4)]
    )


@pytest.mark.parametrize("quantiles", [exact_quantiles, gathered_quantiles])
def test_exact_quantiles(spark, quantiles):
    rng = random.Random(4)
    groups = {
        n: [rng.choice([0, 5, rng.randint(-(10**8), 10**8)]) for _ in range(n)]
        for n in (1, 2, 10, 201)
    }
    df = create_local_df(
        spark,
        [(key, v) for key, group in groups.items() for v in group],
        "key int, v bigint",
    )
    quantiles_df = quantiles(
        df, ["key"], F.col("v"), {"median": MEDIAN, "high": Fraction(9, 10)}
    )
    assert collect_multiset(quantiles_df) == Counter(
        (
            n,
            n,
            min(group),
            max(group),
            *(sorted(group)[math.ceil(q * n) - 1] for q in (MEDIAN, Fraction(9, 10))),
        )
        for n, group in groups.items()
    )


@pytest.mark.parametrize(
    "limit, strategy", [(10, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, steps, limit, strategy):
    lookup_df = create_local_df(
        spark, [("hot", 1), ("hot", 2), ("warm", 3)], "key string, tag int"
    )
    joined_df = joins.join_lookup(
        frame(spark, steps), lookup_df, ["key"], "left", limit
    )
    assert collect_multiset(joined_df) == collect_multiset(
        frame(spark, steps).join(lookup_df, "key", "left")
    )
    assert strategy in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("receivers, limit", [(3, 10), (3, 2), (0, 10)])
def test_replicate_copies_every_row_to_every_receiver(spark, steps, receivers, limit):
    replicated_df = joins.replicate(frame(spark, steps), spark.range(receivers), limit)
    assert collect_multiset(replicated_df) == Counter(
        (*row, receiver) for row in steps for receiver in range(receivers)
    )


@pytest.mark.parametrize(
    "receivers, held", [(0, True), (3, True), (4, False), (9, False)]
)
def test_inline_if_small_respects_limit_and_preserves_rows(spark, receivers, held):
    input_df = spark.range(receivers)
    result_df = joins.inline_if_small(input_df, limit=3)
    assert (
        collect_multiset(result_df) == collect_multiset(input_df)
        and (result_df is not input_df) == held
    )


def test_range_joins_include_starts_and_exclude_ends(spark):
    rng = random.Random(5)
    points = [
        (n, n % 2, rng.choice([rng.randint(0, 100), rng.randint(-(10**7), 10**7)]))
        for n in range(80)
    ]
    starts = [rng.choice(points)[2] - rng.choice([0, 1, 30]) for _ in range(150)]
    lengths = [None, -1, 0, 1, 7, 8, 30, 64, 5000, 10**6, 10**8]
    spans = [
        (n, n % 2, s, None if (d := rng.choice(lengths)) is None else s + d)
        for n, s in enumerate(starts)
    ]
    points_df = create_local_df(
        spark,
        [(n, key, datetime_at(t)) for n, key, t in points],
        "point int, key int, t timestamp",
    )
    spans_df = create_local_df(
        spark,
        [
            (n, key, datetime_at(start), None if end is None else datetime_at(end))
            for n, key, start, end in spans
        ],
        "span int, key int, span_start timestamp, span_end timestamp",
    )
    matching_pairs = [
        (s, p)
        for s in spans
        for p in points
        if s[2] <= p[2] and (s[3] is None or p[2] < s[3])
    ]

    joined_df = joins.join_intervals(
        spans_df, "span_start", "span_end", points_df, "t", ["key"]
    )
    assert collect_multiset(joined_df, "span", "point") == Counter(
        (s[0], p[0]) for s, p in matching_pairs if s[1] == p[1]
    )

    short_spans_df = spans_df.filter(
        F.unix_seconds("span_end") - F.unix_seconds("span_start") <= 64
    ).drop("key")
    joined_df = joins.join_spans(points_df, "t", short_spans_df, 30 * SECOND)
    expected = Counter(
        (s[0], p[0])
        for s, p in matching_pairs
        if s[3] is not None and s[3] - s[2] <= 64
    )
    assert collect_multiset(joined_df, "span", "point") == expected


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(-500, 500), 300)
    chain = nodes[:200]
    star = nodes[200:290]
    ring = nodes[290:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    components_df = connected_components(
        create_local_df(spark, edges + edges[:5], "a bigint, b bigint"), "a", "b"
    )
    assert collect_multiset(components_df) == Counter(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    )
