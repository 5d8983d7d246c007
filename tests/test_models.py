"""Test the models for holdout quality, data leakage and behaviour on minimal inputs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from grandstand.models.behaviour import classify_users, rank_anomalous_users
from grandstand.models.forecast import forecast_volume
from grandstand.models.moment_kinds import classify_moments
from grandstand.models.next_emoji import predict_next_emoji
from grandstand.models.segments import segment_users
from grandstand.queries import models
from grandstand.schemas import LISTED_TYPES
from grandstand.sinks.tables import SnapshotTable
from grandstand.sources.tables import read_table
from tests.rows import (
    MIDNIGHT,
    datetime_at,
    collect_multiset,
    of,
    make_reaction,
    make_table_df,
    values,
)


@pytest.fixture
def reactions(spark, tables):
    return read_table(spark, tables, "reactions")


def roc_area(scores: dict, labels: dict) -> float:
    human_scores, bot_scores = (
        np.array([s for user, s in scores.items() if labels.get(user) == label])
        for label in (0, 1)
    )
    return float(
        np.mean(
            (bot_scores[:, None] > human_scores)
            + (bot_scores[:, None] == human_scores) / 2
        )
    )


def test_classifier_detects_bots_without_holdout_label_leakage(
    spark, tables, reactions, tmp_path
):
    labels_df = read_table(spark, tables, "user_labels")
    labels_by_user = dict(values(labels_df))
    rows = values(classify_users(reactions, labels_df, f"{tmp_path}/true"))
    assert Counter(row[:2] for row in rows) == Counter(
        (
            user,
            (
                "unlabelled"
                if user not in labels_by_user
                else "test" if user % 5 == 0 else "train"
            ),
        )
        for (user,) in set(values(reactions, "user_id")) - {(None,)}
    )
    auc = roc_area(
        {user: score for user, split, score in rows if split == "test"}, labels_by_user
    )
    assert auc >= 0.8 and all(0 <= row[2] <= 1 for row in rows)
    assert SnapshotTable(f"{tmp_path}/true/quality").read(
        spark
    ).first().roc_area == pytest.approx(auc, abs=0.01)

    flipped_label = F.when(F.col("user_id") % 5 == 0, 1 - F.col("automated")).otherwise(
        F.col("automated")
    )
    rescored_df = classify_users(
        reactions,
        labels_df.withColumn("automated", flipped_label),
        f"{tmp_path}/flipped",
    )
    assert dict(values(rescored_df, "user_id", "score")) == pytest.approx(
        {row[0]: row[2] for row in rows}, abs=1e-6
    )


def test_scores_default_to_half_with_single_training_class(spark, tmp_path):
    reactions_df = make_table_df(
        spark, "reactions", [make_reaction(user, None, 1) for user in (1, -5, 7, None)]
    )
    scores_df = classify_users(
        reactions_df,
        make_table_df(spark, "user_labels", [(1, 1), (-5, 0), (8, 0)]),
        str(tmp_path),
    )
    assert collect_multiset(scores_df) == of(
        (1, "train", 0.5), (-5, "test", 0.5), (7, "unlabelled", 0.5)
    )


def test_anomaly_scores_rank_most_active_user_and_bots_highly(spark, tables, reactions):
    rows = sorted(values(models.user_anomaly_scores(spark, tables)))
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert [row[3] for row in rows] == sorted((row[3] for row in rows), reverse=True)
    assert max(rows, key=lambda row: row[2])[0] <= 10
    assert (
        roc_area(
            {row[1]: row[3] for row in rows},
            dict(values(read_table(spark, tables, "user_labels"))),
        )
        >= 0.75
    )


def test_unlabelled_abuse_pattern_ranks_first(spark):
    rows = [
        make_reaction(user, "spam" if user == 13 else "sad", n * n)
        for user in range(30)
        for n in range(12)
    ]
    top_anomaly = (
        rank_anomalous_users(make_table_df(spark, "reactions", rows))
        .filter("place = 1")
        .first()
    )
    assert (top_anomaly.user_id, top_anomaly.trait) == (13, "unlisted_share")


def min_within_cluster_sse(points: np.ndarray) -> float:
    rng, best_sse = np.random.default_rng(0), np.inf
    for _ in range(30):
        centroids = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(50):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_distances.argmin(axis=1) == k].mean(axis=0)
                    for k in set(sq_distances.argmin(axis=1))
                ]
            )
        best_sse = min(best_sse, sq_distances.min(axis=1).sum())
    return best_sse


def test_segment_quality_is_close_to_reference_kmeans(spark, reactions, tmp_path):
    emoji_counts = Counter(
        row for row in values(reactions, "user_id", "emoji_type") if row[0] is not None
    )
    count_vectors = {
        user: np.array([emoji_counts[user, emoji_type] for emoji_type in LISTED_TYPES])
        for user, _ in emoji_counts
    }
    summary = SnapshotTable(str(tmp_path))
    rows = values(segment_users(reactions, summary))
    assert Counter(row[:2] for row in rows) == Counter(
        (user, counts.sum())
        for user, counts in count_vectors.items()
        if counts.sum() >= 10
    )

    points = np.array([count_vectors[row[0]] / row[1] for row in rows])
    segments = np.array([row[2] for row in rows])
    centroids = np.array([points[segments == k].mean(axis=0) for k in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.98
    assert (assigned_distances**2).sum() <= 1.25 * min_within_cluster_sse(points)
    summary_rows = np.array(sorted(values(summary.read(spark))))
    assert summary_rows[:, 2:] == pytest.approx(centroids) and list(
        summary_rows[:, 1]
    ) == list(np.bincount(segments))


@pytest.mark.parametrize("tastes", [0, 2, 4, 5])
def test_segment_count_matches_distinct_profiles_up_to_k(spark, tmp_path, tastes):
    rows = [
        make_reaction(10 * n + user_offset, LISTED_TYPES[n], 1)
        for n in range(tastes)
        for user_offset in (0, 1)
        for _ in range(10)
    ]
    segments = values(
        segment_users(
            make_table_df(spark, "reactions", rows), SnapshotTable(str(tmp_path))
        ),
        "segment",
    )
    assert len(segments) == 2 * tastes and set(segments) == {
        (n,) for n in range(min(tastes, 4))
    }


def test_forecast_matches_least_squares_fit(spark, reactions, tmp_path):
    slot_counts = Counter(int(t // 5) for (t,) in values(reactions, "received_at"))
    slots = np.arange(min(slot_counts) + 3, max(slot_counts) + 1)
    features = np.array(
        [[1, slot_counts[n - 1], slot_counts[n - 2], slot_counts[n - 3]] for n in slots]
    )
    actual = np.array([slot_counts[n] for n in slots])
    weights = np.linalg.lstsq(features[slots < 0], actual[slots < 0])[0]
    coefficients = SnapshotTable(str(tmp_path))
    rows = sorted(values(forecast_volume(reactions, MIDNIGHT, coefficients)))
    assert np.array(rows) == pytest.approx(
        np.column_stack([5 * slots, actual, features @ weights])[slots >= 0]
    )
    assert [value for _, value in values(coefficients.read(spark))] == pytest.approx(
        weights
    )


@pytest.mark.parametrize(
    "volume", [lambda slot: 2, lambda slot: slot + 13], ids=["flat", "ramp"]
)
def test_rank_deficient_fit_returns_null_predictions(spark, tmp_path, volume):
    rows = [
        make_reaction(None, None, 5 * slot)
        for slot in (*range(-12, 0), 1)
        for _ in range(volume(slot))
    ]
    forecast_df = forecast_volume(
        make_table_df(spark, "reactions", rows), MIDNIGHT, SnapshotTable(str(tmp_path))
    )
    assert collect_multiset(forecast_df) == of((0, 0, None), (5, volume(1), None))


def test_moments_are_classified_without_future_data_leakage(
    spark, tables, reactions, tmp_path
):
    timeline_df = read_table(spark, tables, "match_moments")
    labelled_moments = sorted(
        row for row in values(timeline_df, "happened_at", "moment_id", "kind") if row[2]
    )
    rows = values(classify_moments(reactions, timeline_df, MIDNIGHT, f"{tmp_path}/all"))
    assert Counter(row[:2] for row in rows) == Counter(
        (
            start,
            [
                "none",
                *(kind for t, _, kind in labelled_moments if 0 <= start - t <= 15),
            ][-1],
        )
        for start in {t // 5 * 5 for (t,) in values(reactions, "received_at") if t >= 0}
    )
    recalls = {
        kind: np.mean([row[2] == kind for row in rows if row[1] == kind])
        for kind in {row[1] for row in rows}
    }
    assert np.mean(list(recalls.values())) >= 0.5
    recall_df = SnapshotTable(f"{tmp_path}/all/recall").read(spark)
    assert dict(values(recall_df, "actual", "recall")) == pytest.approx(recalls)

    truncated_inputs = reactions.filter(
        F.col("received_at") < datetime_at(1800)
    ), timeline_df.filter(F.col("happened_at") < MIDNIGHT)
    truncated_predictions_df = classify_moments(
        *truncated_inputs, MIDNIGHT, f"{tmp_path}/blind"
    )
    assert collect_multiset(
        truncated_predictions_df, "slot_start", "predicted"
    ) == Counter((row[0], row[2]) for row in rows if row[0] < 1800)


@pytest.mark.parametrize("seconds, predicted", [([1], "none"), ([-4, 1], "score")])
def test_moment_classifier_falls_back_to_single_training_class(
    spark, tmp_path, seconds, predicted
):
    reactions_df = make_table_df(
        spark, "reactions", [make_reaction(1, "sad", second) for second in seconds]
    )
    timeline_df = make_table_df(
        spark,
        "match_moments",
        [
            (1, datetime_at(-15), "save"),
            (2, datetime_at(-15), "score"),
            (3, datetime_at(-1), None),
        ],
    )
    assert collect_multiset(
        classify_moments(reactions_df, timeline_df, MIDNIGHT, str(tmp_path))
    ) == of((0, "score", predicted))


def test_next_emoji_beats_majority_baseline_without_target_leakage(
    spark, reactions, tmp_path
):
    history_by_user = {}
    for _, arrival_id, user, emoji_type in sorted(
        set(values(reactions, "received_at", "arrival_id", "user_id", "emoji_type"))
    ):
        if user is not None and emoji_type in LISTED_TYPES:
            history_by_user.setdefault(user, []).append((arrival_id, emoji_type))
    rows = sorted(values(predict_next_emoji(reactions, f"{tmp_path}/true")))
    assert [row[:3] for row in rows] == sorted(
        (user, *history[-1])
        for user, history in history_by_user.items()
        if len(history) >= 5
    )
    accuracy = np.mean([row[2] == row[3] for row in rows])
    assert accuracy >= max(Counter(row[2] for row in rows).values()) / len(rows) + 0.1
    assert SnapshotTable(f"{tmp_path}/true/accuracy").read(
        spark
    ).first().accuracy == pytest.approx(accuracy)

    masked_emoji = F.when(
        F.col("arrival_id").isin([row[1] for row in rows]), "sad"
    ).otherwise(F.col("emoji_type"))
    masked_rows = sorted(
        values(
            predict_next_emoji(
                reactions.withColumn("emoji_type", masked_emoji), f"{tmp_path}/blind"
            )
        )
    )
    assert [row[3] for row in masked_rows] == [row[3] for row in rows]
    assert [row[4] for row in masked_rows] == pytest.approx(
        [row[4] for row in rows], abs=1e-6
    )


def test_next_emoji_handles_single_training_class(spark, tmp_path):
    rows = [make_reaction(1, "heart", n) for n in range(6)] + [
        make_reaction(2, "heart", 1),
        make_reaction(1, "fire", 9),
    ]
    predictions_df = predict_next_emoji(
        make_table_df(spark, "reactions", rows + rows), str(tmp_path)
    )
    assert collect_multiset(predictions_df.drop("confidence")) == of(
        (1, rows[5][0], "heart", "heart")
    )
