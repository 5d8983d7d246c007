import math
from collections import Counter

import numpy as np

from grandstand.llm import queries
from grandstand.llm.embedding_dedup import SearchConfig, near_duplicate_vectors
from grandstand.llm.multi_index import MultiIndex, l2_normalize
from grandstand.session import create_local_df
from tests.llm.corpus import (
    assert_columns_match_sql,
    collect_multiset,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def frame(spark, vectors):
    return create_local_df(
        spark, list(enumerate(vectors.tolist())), SCHEMA
    ).repartition(3)


def rotate_vectors(unit_vectors, cosine, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * l2_normalize(orthogonal)


def brute_force_dedup(vectors):
    unit_vectors = l2_normalize(vectors)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component = np.arange(len(unit_vectors))
    while (
        (min_labels := np.where(adjacency, component, len(unit_vectors)).min(axis=1))
        != component
    ).any():
        component = min_labels
    return [
        (i, int(adjacency[i].sum()) - 1, int(component[i]), component[i] == i)
        for i in range(len(unit_vectors))
    ]


def test_traverses_cells_in_ascending_distance_order():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((40, 5))
    index = MultiIndex.fit(vectors, codes=6, cosine=0.9, recall=0.9)
    distances = index.distances(vectors, np.arange(36))
    assert np.array_equal(
        np.stack([cells for cells, _ in index.traverse(vectors)], axis=1),
        distances.argsort(axis=1),
    )


def test_search_radius_covers_exactly_the_probed_cells_with_ties():
    vectors = np.random.default_rng(0).choice([-1.0, 1.0], (200, 6))
    index = MultiIndex.fit(vectors, codes=9, cosine=0.8, recall=0.9)
    probed_cells, radii = index.search(vectors)
    assert probed_cells.shape[1] > index.visits
    for cell, query_indices in index.visitors(vectors, radii, np.arange(index.cells)):
        assert np.array_equal(
            query_indices, np.flatnonzero((probed_cells == cell).any(axis=1))
        )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((3_000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors[:2_000], 0.9001, rng),
            rotate_vectors(base_vectors[2_000:], 0.8999, rng),
        ]
    )
    result = (
        near_duplicate_vectors(
            frame(spark, vectors), SearchConfig(sample_values=64 * 1_500)
        )
        .toArrow()
        .sort_by("vec_id")
    )
    actual_links = result["n_links"].to_numpy()
    expected_links = np.array([row[1] for row in brute_force_dedup(vectors)])
    assert (actual_links <= expected_links).all()
    assert actual_links.sum() >= 0.97 * expected_links.sum() > 0


def test_dense_clusters_duplicates_and_chains_match_brute_force_with_small_blocks(
    spark, scattered
):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((400, 32)))
    chain = [base_vectors[1:2]]
    for _ in range(25):
        chain.append(rotate_vectors(chain[-1], 0.93, rng))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors[[0] * 300], 0.95, rng),
            base_vectors[[0] * 40],
            3 * base_vectors[[2] * 2],
            *chain,
        ]
    )
    vectors = rng.permutation(vectors)
    result_df = near_duplicate_vectors(
        frame(spark, vectors), SearchConfig(recall=1.0, block_values=32 * 64)
    )
    assert collect_multiset(result_df) == Counter(brute_force_dedup(vectors))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.nan, 1.0],
    ]
    invalid_vectors += [[math.inf, 1.0], [-math.inf, 1.0]]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-310, 2e-310]),
    ]
    rows += [
        (None, [1.0, 2.0]),
        (23, [-1.0, -2.0]),
        (30, [1.0, 2.0, 0.0]),
        (40, [5.0]),
        (41, [7.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), None, 23, 30]
    ]
    expected += [(20, 2, 20, True)] * 2 + [(21, 2, 20, False), (22, 2, 20, False)]
    expected += [(40, 1, 40, True), (41, 1, 40, False)]
    assert collect_multiset(
        near_duplicate_vectors(
            with_clashing_columns(create_local_df(spark, rows, SCHEMA))
        )
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(create_local_df(spark, [], SCHEMA)).isEmpty()


def test_query_matches_reference_sql(spark, tables):
    assert_columns_match_sql(
        queries.embedding_near_duplicates(spark, tables),
        queries.VECTOR_GROUPS_SQL,
        tables,
    )
