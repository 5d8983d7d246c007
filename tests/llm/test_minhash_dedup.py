import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from grandstand.llm import queries
from grandstand.llm.linking import link_groups
from grandstand.llm.minhash_dedup import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from grandstand.llm.shingles import ShingleSets
from grandstand.session import create_local_df
from tests.llm.corpus import (
    assert_columns_match_sql,
    collect_multiset,
    replace_random_words,
    generate_text,
    read_stored_rows,
    make_docs_df,
    with_clashing_columns,
    split_words,
)


def shingles(text, shingle_size):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_dedup(rows, shingle_size):
    doc_shingles = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [doc for doc in doc_shingles if doc[0] is not None and doc[1]], 2
    ):
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            intersection_size = len(left & right)
            if 100 * intersection_size >= 80 * (
                len(left) + len(right) - intersection_size
            ):
                min_label, max_label = sorted((component[left_id], component[right_id]))
                component = {
                    node: min_label if label == max_label else label
                    for node, label in component.items()
                }
    return Counter(
        (doc_id, len(shingle_set), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    )


def test_dense_clusters_and_chains_match_brute_force_with_small_blocks(
    spark, scattered
):
    rng = random.Random(1)
    texts = [
        replace_random_words(generate_text(0), rng.randint(0, 11), seed)
        for seed in range(150)
    ]
    texts += [
        generate_text(seed) + " " + generate_text(1, 60) for seed in range(200, 260)
    ]
    for step in range(30):
        texts.append(replace_random_words(texts[-1], 5, step))
    # Each pair is too dissimilar to match the dense cluster's centre, but shares most of its posting lists.
    texts += [
        replace_random_words(
            replace_random_words(generate_text(0), 13, seed), num_edits, 7
        )
        for seed in range(300, 310)
        for num_edits in (0, 2)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        make_docs_df(spark, rows), Similarity(2), block_weight=8_000
    )
    assert collect_multiset(groups_df) == brute_force_dedup(rows, 2)


def test_handles_edge_case_rows(spark):
    ten_shingle_text = "a b c d e f g h i j k l m n"
    long_text = generate_text(5, 150_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "ONE ",
        "É",
        "é",
        "a b",
        "b a",
        "a\u00a0b",
        "a\x1cb",
        "a\v\fb",
    ]
    texts += [ten_shingle_text, ten_shingle_text[:-4], ten_shingle_text[:-6] + " x y z"]
    rows = [
        *enumerate([*texts, long_text, long_text + " end", "la " * 5_000, "la " * 7]),
        (-5, "one"),
        (None, "one"),
    ]
    rows += [
        (50, generate_text(1)),
        (50, generate_text(1)),
        (50, generate_text(2)),
        (51, generate_text(2)),
        (49, replace_random_words(generate_text(1), 1, 1)),
    ]
    docs_df = with_clashing_columns(make_docs_df(spark, rows))
    expected = brute_force_dedup(rows, 5)
    assert collect_multiset(near_duplicate_groups(docs_df)) == expected

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df.select("doc_id", "kept")) == Counter(
        {(row[0], "mine") for row in expected if row[3]}
    )


def test_hot_doc_id_is_partially_aggregated_before_shuffle(spark, scattered):
    rows = [(7, generate_text(1))] * 2_000 + [
        (7, "zzz"),
        (8, replace_random_words(generate_text(1), 1, 1)),
        (9, generate_text(2)),
    ]
    deduplicated_df = drop_near_duplicates(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    assert collect_multiset(deduplicated_df) == Counter(
        [(7, generate_text(1)), (9, generate_text(2))]
    )
    assert (
        "partial_min_by"
        in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).isEmpty()


def test_large_group_matching_its_leader_needs_one_comparison_per_member(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_counting_matcher(rows):
        def match_all(left, right):
            comparison_count.add(len(left))
            return np.ones(len(left), bool)

        return match_all

    members_df = spark.range(50_000).selectExpr(
        "7L AS crowd", "id AS node", "id", "double(id) AS rank", "1 AS weight"
    )
    components_df = link_groups(
        members_df, "crowd", make_counting_matcher, small=500, block=500
    )
    assert components_df.filter("root_id = 0").select("id").distinct().count() == 50_000
    assert comparison_count.value == 49_999


def test_minhash_collisions_follow_binomial_distribution():
    texts = [
        " ".join(f"w{pair}x{word}" for word in range(start, start + 90))
        for pair in range(600)
        for start in (0, 10)
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(128)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.7)
    assert collisions.std() == pytest.approx((128 * 0.8 * 0.2) ** 0.5, abs=0.5)
    assert collisions.min() >= Similarity().needed


def test_rejects_invalid_similarity_config():
    for settings in (
        {"shingle_words": 0},
        {"threshold": 1.5},
        {"threshold": 0.05, "coordinates": 8},
    ):
        with pytest.raises(ValueError):
            Similarity(**settings)


def test_query_matches_brute_force_and_reference_sql(spark, tables):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(tables, "documents")
    ]
    groups_df = queries.minhash_near_duplicates(spark, tables)
    assert collect_multiset(groups_df) == brute_force_dedup(rows, 2)
    assert_columns_match_sql(groups_df, queries.DOCUMENT_GROUPS_SQL, tables)
