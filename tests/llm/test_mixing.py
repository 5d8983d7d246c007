import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from grandstand.llm import queries
from grandstand.llm.__main__ import main
from grandstand.llm.mixing import Mix, mix_sources, plan_mix
from grandstand.session import create_local_df
from tests.llm.corpus import (
    assert_columns_match_sql,
    collect_multiset,
    generate_text,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def compute_capped_targets(sizes, weights, budget_ratio=1):
    """Cap each source's target at three times its size, redistributing the excess until none exceeds its cap."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0)
            for source in sizes
            if source not in capped_targets
        }
        budget_per_weight = Fraction(
            budget_ratio * sum(sizes.values()) - sum(capped_targets.values())
        ) / (sum(uncapped_weights.values()) or 1)
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if budget_per_weight * weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: budget_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_meets_targets(plan_df, weights, budget_ratio=1):
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    if not isinstance(weights, dict):
        weights = dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle(weights),
            )
        )
    for source, target in compute_capped_targets(sizes, weights, budget_ratio).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
        epochs = target // max(sizes[source], 1)
        assert all(
            epochs * row["size"] <= row.taken <= min(epochs + 1, 3) * row["size"]
            for row in rows
        )
        assert sum(row.taken % row["size"] > 0 for row in rows if row["size"]) <= 1


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "", "\uff21", "😀", None], [60, 1, 10, 2, 8, 12, 6], k=600
    )
    regular_rows = [
        (i, generate_text(i, rng.randint(1, 60)), source)
        for i, source in enumerate(sources)
    ]
    edge_case_rows = [
        (700, None, "void"),
        (701, " \n", "void"),
        (702, "", "a"),
        (703, generate_text(1, 60_000), "one long text"),
    ]
    return regular_rows + edge_case_rows + [(None, "same old row", "hot")] * 30


def test_plan_meets_source_targets_regardless_of_partitioning(spark, settings, rows):
    docs_df = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "'mine' AS Taken", "'mine' AS key"
    )
    plan_df = plan_mix(docs_df, Mix((5, 2, 1))).drop("text")
    assert_meets_targets(plan_df, (5, 2, 1))
    expected = collect_multiset(plan_df)
    settings("spark.sql.shuffle.partitions", "13")
    assert (
        collect_multiset(plan_mix(docs_df.repartition(5), Mix((5, 2, 1))).drop("text"))
        == expected
    )


@pytest.mark.parametrize("share", [0.25, 10])
def test_plan_meets_targets_with_named_weights(spark, rows, share):
    weights = {"hot": 1, "a": 3, None: 2, "absent": 9}
    assert_meets_targets(
        plan_mix(create_local_df(spark, rows, SCHEMA), Mix(weights, share)),
        weights,
        share,
    )


def test_mixed_output_matches_plan(spark, rows):
    docs_df = with_clashing_columns(create_local_df(spark, rows, SCHEMA))
    mixed_df = mix_sources(docs_df, Mix((5, 2, 1)))
    assert mixed_df.columns == docs_df.columns
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    actual_word_counts = Counter()
    planned_word_counts = Counter()
    for row in mixed_df.collect():
        assert text_by_id[row.doc_id].startswith(row.text) and row["size"] == "mine"
        actual_word_counts[row.doc_id] += len(split_words(row.text))
    for row in plan_mix(docs_df, Mix((5, 2, 1))).collect():
        planned_word_counts[row.doc_id] += row.taken
    assert actual_word_counts == planned_word_counts


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(create_local_df(spark, [], SCHEMA), Mix((5, 2, 1))).isEmpty()
    with pytest.raises(ValueError):
        Mix((1, -1))


def test_cli_runs_source_mix_query(spark, tables, tmp_path):
    main(["source_mix", tables, f"{tmp_path}/plan"], spark)
    plan_df = spark.read.parquet(f"{tmp_path}/plan")
    assert_columns_match_sql(plan_df, queries.SOURCE_SIZES_SQL, tables)
    assert_meets_targets(plan_df, (5, 2, 1))
