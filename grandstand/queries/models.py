"""Models of viewers and traffic, trained on the recorded broadcast."""

from pyspark.sql import DataFrame, SparkSession

from grandstand.models.behaviour import classify_users, rank_anomalous_users
from grandstand.models.forecast import forecast_volume
from grandstand.models.moment_kinds import classify_moments
from grandstand.models.next_emoji import predict_next_emoji
from grandstand.models.segments import segment_users
from grandstand.queries.playback import get_half_time
from grandstand.session import new_scratch_path
from grandstand.sinks.tables import SnapshotTable
from grandstand.sources.tables import read_table, read_tables


def automated_user_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a bot classifier on moderator labels and score every user."""
    reactions, labels = read_tables(spark, sf_dir, "reactions", "user_labels")
    return classify_users(
        reactions, labels, new_scratch_path(spark, "script-classifier")
    )


def user_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank users by an unsupervised anomaly score that compares their behaviour with the population's."""
    return rank_anomalous_users(read_table(spark, sf_dir, "reactions"))


def viewer_preference_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster viewers into four segments by the distribution of emoji they send."""
    return segment_users(
        read_table(spark, sf_dir, "reactions"),
        SnapshotTable(new_scratch_path(spark, "segments")),
    )


def reaction_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the next 5 seconds of reaction volume, training on the first half and predicting on the second."""
    coefficients = SnapshotTable(new_scratch_path(spark, "volume-coefficients"))
    return forecast_volume(
        read_table(spark, sf_dir, "reactions"), get_half_time(spark), coefficients
    )


def moment_kind_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify second-half match moments from their reactions, using a model trained on the first half."""
    reactions, moments = read_tables(spark, sf_dir, "reactions", "match_moments")
    return classify_moments(
        reactions,
        moments,
        get_half_time(spark),
        new_scratch_path(spark, "moment-classifier"),
    )


def next_emoji_predictor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a next-emoji model and predict each user's held-out last emoji."""
    return predict_next_emoji(
        read_table(spark, sf_dir, "reactions"), new_scratch_path(spark, "next-emoji")
    )
