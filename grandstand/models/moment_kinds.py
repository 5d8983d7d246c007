"""Detect and classify match moments using only reaction data."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.times import SECOND, period_number, shift
from grandstand.operators.slots import SLOT, count_by_slot, with_lags
from grandstand.plans.scans import with_trailing_sum
from grandstand.schemas import LISTED_TYPES
from grandstand.session import cut_lineage
from grandstand.sinks.tables import ModelStore, SnapshotTable

NOTHING = "none"
POST_MOMENT_SECONDS = 15

_LAGS = 3
_BASELINE_SLOTS = 60


def build_slot_features(reactions: DataFrame) -> DataFrame:
    """Build current and lagged features for each non-empty arrival slot: volume relative to baseline and type shares.

    Features use no data received after the end of the slot.
    """
    slot_counts = count_by_slot(reactions, "received_at").withColumn("active", F.lit(1))
    for name in ("total", "active"):
        slot_counts = with_trailing_sum(
            slot_counts, [], "slot", name, _BASELINE_SLOTS, f"recent_{name}"
        )
    slot_counts = slot_counts.withColumn(
        "usual", F.col("recent_total") / F.col("recent_active")
    )
    slots = with_lags(slot_counts, [*LISTED_TYPES, "total", "usual"], _LAGS).fillna(0)

    log_volume_ratios = [
        F.log((F.col(f"total_{lag}") + 1) / (F.col("usual_0") + 1))
        for lag in range(_LAGS + 1)
    ]
    shares = [
        (F.col(f"{name}_{lag}") + 1) / (F.col(f"total_{lag}") + len(LISTED_TYPES))
        for lag in (0, 1)
        for name in LISTED_TYPES
    ]
    return slots.select(
        "slot",
        "slot_start",
        array_to_vector(F.array(*log_volume_ratios, *shares)).alias("features"),
    )


def build_slot_labels(moments: DataFrame) -> DataFrame:
    """Set ``actual`` to the latest moment's kind for slots starting within ``POST_MOMENT_SECONDS`` after a moment."""
    first_slot = period_number(shift("happened_at", SLOT - 1), SLOT)
    last_slot = period_number(shift("happened_at", POST_MOMENT_SECONDS * SECOND), SLOT)
    moment_slots = moments.filter(F.isnotnull("kind")).withColumn(
        "slot", F.explode(F.sequence(first_slot, last_slot))
    )
    return moment_slots.groupBy("slot").agg(
        F.max_by("kind", F.struct("happened_at", "moment_id")).alias("actual")
    )


def _train(slots: DataFrame) -> PipelineModel:
    """Train a classifier with balanced class weights so that slots without a moment do not dominate."""
    class_weights = slots.groupBy("actual").agg((1 / F.count("*")).alias("weight"))
    indexer = StringIndexer(
        inputCol="actual", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(slots)
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
    )
    classifier = estimator.fit(indexer.transform(slots.join(class_weights, "actual")))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return PipelineModel([classifier, label_decoder])


def classify_moments(
    reactions: DataFrame, moments: DataFrame, train_cutoff: datetime, folder: str
) -> DataFrame:
    """Train on slots before ``train_cutoff`` and predict the moment kind for each remaining slot.

    Writes the model to ``folder/model`` and per-class recall to ``folder/recall``. If the training set has fewer
    than two classes, training is skipped and its only class (``NOTHING`` if it is empty) is always predicted.
    """
    slots = (
        build_slot_features(reactions)
        .join(build_slot_labels(moments), "slot", "left")
        .fillna({"actual": NOTHING})
    )
    slots = cut_lineage(slots)
    is_train = F.col("slot_start") < F.lit(train_cutoff)
    train_slots = slots.filter(is_train)
    test_slots = slots.filter(~is_train)

    train_classes = train_slots.select("actual").distinct().take(2)
    if len(train_classes) > 1:
        test_slots = (
            ModelStore(f"{folder}/model")
            .save(reactions.sparkSession, _train(train_slots))
            .transform(test_slots)
        )
    else:
        test_slots = test_slots.withColumn(
            "predicted", F.lit(train_classes[0].actual if train_classes else NOTHING)
        )
    predictions = test_slots.select("slot_start", "actual", "predicted")

    recall = F.avg((F.col("actual") == F.col("predicted")).cast("int"))
    recall_by_class = predictions.groupBy("actual").agg(
        F.count("*").alias("slots"), recall.alias("recall")
    )
    SnapshotTable(f"{folder}/recall").replace(recall_by_class)
    return predictions
