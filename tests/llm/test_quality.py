import re
from collections import Counter

import numpy as np
import pytest

from grandstand.llm import queries
from grandstand.llm.quality import FEATURES, drop_low_quality, evaluate_quality
from grandstand.llm.robust_covariance import (
    chi_square_quantile,
    fit_estimates,
    with_distance,
)
from grandstand.session import create_local_df
from tests.llm.corpus import (
    assert_columns_match_sql,
    collect_multiset,
    generate_text,
    uses_python_workers,
    read_stored_rows,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string"
BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_chi_square_quantiles():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841459, abs=1e-5)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.321886, abs=1e-5)


def test_robust_covariance_tolerates_one_third_outliers_and_captures_correlation(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.95, 0.0], [0.95, 1.0, 0.2], [0.0, 0.2, 4.0]])
    inliers = rng.multivariate_normal([5, 5, 0], covariance, 6_000)
    # These are multivariate outliers: no single coordinate is extreme on its own.
    outliers = rng.normal([7, 3, 0], 0.5, (3_000, 3))
    rows = [("a", point) for point in np.vstack([inliers, outliers]).tolist()] + [
        ("few", [0.0, 0.0, 0.0])
    ]
    points_df = create_local_df(spark, rows, "cell string, point array<double>")
    estimates_df = fit_estimates(points_df, [0.01] * 3, support=0.6, min_points=30)
    (estimate,) = estimates_df.collect()
    assert [estimate.m0, estimate.m1, estimate.m2] == pytest.approx([5, 5, 0], abs=0.15)

    cholesky_factor = np.array(
        [[estimate[f"l{i}_{j}"] if j <= i else 0 for j in range(3)] for i in range(3)]
    )
    scatter = cholesky_factor @ cholesky_factor.T
    assert scatter / scatter[0, 0] == pytest.approx(covariance, abs=0.3)
    centred = np.vstack([inliers, outliers]) - [estimate.m0, estimate.m1, estimate.m2]
    distances = [
        row.squared_distance
        for row in with_distance(points_df, estimates_df, 3).collect()
    ]
    assert distances.pop() is None
    assert distances == pytest.approx(
        (centred @ np.linalg.inv(scatter) * centred).sum(axis=1)
    )
    is_outlier = np.array(distances) > chi_square_quantile(0.999, 3)
    assert is_outlier[:6_000].mean() < 0.005 and is_outlier[6_000:].mean() > 0.99


def test_quality_baseline_is_per_group_and_unaffected_by_duplicates(spark, scattered):
    # The uppercase and symbol-heavy texts are synthetic test data.
    valid_rows = [(seed, generate_text(seed), "en", "news") for seed in range(150)]
    valid_rows += [
        (seed, generate_text(seed).upper(), None, None) for seed in range(200, 260)
    ]
    valid_rows += [
        (300, generate_text(300), "en", "tiny"),
        (301, generate_text(301, 20_000), "en", "news"),
    ]
    outlier_rows = [
        (400, generate_text(400).upper(), "en", "news"),
        (401, generate_text(401), None, None),
    ]
    outlier_rows += [(402, generate_text(402).upper(), "en", "tiny")]
    outlier_rows += [(403, generate_text(403).replace(" ", " | "), "en", "news")] * 400
    docs_df = with_clashing_columns(
        create_local_df(spark, valid_rows + outlier_rows, SCHEMA).repartition(3)
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and not uses_python_workers(
        filtered_df
    )
    assert filtered_df._jdf.queryExecution().optimizedPlan().toString().count(
        "ASIN"
    ) < len(FEATURES)
    assert collect_multiset(filtered_df.select("doc_id", "kept")) == Counter(
        (row[0], "mine") for row in valid_rows
    )


def test_edge_case_rows(spark):
    unique_words = [f"w{i}" for i in range(100)]
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "a",
        "a a a",
        "a a a a",
        "a b c a b c d",
        "a\u00a0b 😀\0",
    ]
    texts += ["x\nx\nx \n\n\n \n \nx\r\nx"]
    texts += [
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        "#*$%&|<>! " * 60,
        generate_text(0, 100_000) * 2,
    ]
    texts += [
        " ".join(unique_words[:75] + unique_words[:25]),
        " ".join(unique_words[:74] + unique_words[:26]),
    ]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)] + [
        (None, generate_text(1), "en", None)
    ] * 2
    quality_df = evaluate_quality(
        create_local_df(spark, rows, SCHEMA).selectExpr(
            "*", "'mine' AS KEPT", "1 AS n_words"
        )
    )
    expected = Counter(
        (
            row[0],
            *(base_stats := compute_base_statistics(row[1])),
            None,
            not base_stats[-1],
        )
        for row in rows
    )
    assert (
        collect_multiset(
            quality_df.select("doc_id", *BASE_STAT_COLUMNS, "distance", "kept")
        )
        == expected
    )


def test_empty_input(spark):
    assert evaluate_quality(create_local_df(spark, [], SCHEMA)).isEmpty()


def test_query_matches_reference_sql_and_held_out_labels(spark, tables):
    verdicts_df = queries.quality_verdicts(spark, tables)
    assert_columns_match_sql(verdicts_df, queries.BASE_QUALITY_SQL, tables)
    predictions = {
        row.doc_id: row.kept for row in verdicts_df.filter("NOT base_failed").collect()
    }
    confusion_matrix = Counter(
        (row["quality"], predictions.get(row["doc_id"]))
        for row in read_stored_rows(tables, "labels")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]
