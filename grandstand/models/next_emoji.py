"""Predict a user's next emoji so that the page can suggest it first.

A reaction's *context* is a set of categorical and bucketized features known just before it. There are
only a few thousand distinct contexts, so reactions are aggregated by context in a single pass and
training iterates over the aggregated rows, weighted by count.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.functions.times import period_number
from grandstand.operators.counts import with_top_type
from grandstand.operators.events import is_listed
from grandstand.operators.slots import SLOT, count_by_slot
from grandstand.operators.users import with_previous_reaction
from grandstand.plans.joins import join_lookup
from grandstand.plans.scans import sum_after, sum_before
from grandstand.schemas import LISTED_TYPES
from grandstand.session import cut_lineage
from grandstand.sinks.tables import ModelStore, SnapshotTable

# Maps each predictor column, which holds an emoji type, to the column with its bucketized strength level.
_PREDICTOR_LEVEL_COLUMNS = {
    "previous_type": "pause",
    "favourite": "loyalty",
    "crowd_type": "unanimity",
}
_CONTEXT_COLUMNS = [*_PREDICTOR_LEVEL_COLUMNS, *_PREDICTOR_LEVEL_COLUMNS.values()]
_PAUSE_THRESHOLDS = (2, 30)
_SHARE_THRESHOLDS = (0.4, 0.6)
_NUM_LEVELS = 3


def _bucketize(value: Column, thresholds: tuple) -> Column:
    return sum((value >= threshold).cast("int") for threshold in thresholds)


def _with_dominant_type(type_counts: DataFrame, predictor_col: str) -> DataFrame:
    """Replace the per-type count columns with the most frequent type, as ``predictor_col``, and its bucketized share."""
    share_level = _bucketize(F.col("count") / (F.col("total") + 2), _SHARE_THRESHOLDS)
    new_columns = {
        predictor_col: F.when(F.col("count") > 0, F.col("emoji_type")),
        _PREDICTOR_LEVEL_COLUMNS[predictor_col]: share_level,
    }
    return (
        with_top_type(type_counts)
        .withColumns(new_columns)
        .drop(*LISTED_TYPES, "emoji_type", "count", "total")
    )


def build_reaction_contexts(reactions: DataFrame, min_reactions: int) -> DataFrame:
    """Return each listed reaction with its type as ``actual``, its context features and a ``held_out`` flag.

    The last reaction of each user with at least ``min_reactions`` is held out. It is also excluded from
    the per-slot crowd counts, so its label cannot leak into any context.
    """
    running_counts = {
        name: sum_before((F.col("emoji_type") == name).cast("int"))
        for name in LISTED_TYPES
    }
    history = with_previous_reaction(
        reactions.filter(is_listed()), later=sum_after(F.lit(1)), **running_counts
    )
    held_out = (F.col("later") == 0) & (
        sum(F.col(name) for name in LISTED_TYPES) >= min_reactions - 1
    )
    contexts = history.select(
        "user_id",
        "arrival_id",
        "received_at",
        F.col("emoji_type").alias("actual"),
        held_out.alias("held_out"),
        "previous_type",
        _bucketize(F.col("gap_seconds"), _PAUSE_THRESHOLDS).alias("pause"),
        *LISTED_TYPES,
    )
    contexts = cut_lineage(_with_dominant_type(contexts, "favourite"))
    train_reactions = contexts.filter(~F.col("held_out")).withColumnRenamed(
        "actual", "emoji_type"
    )
    crowd_features = _with_dominant_type(
        count_by_slot(train_reactions, "received_at"), "crowd_type"
    ).withColumn("slot", F.col("slot") + 1)
    contexts_with_slot = contexts.withColumn("slot", period_number("received_at", SLOT))
    return join_lookup(
        contexts_with_slot, cut_lineage(crowd_features), ["slot"], "left"
    )


def _feature_vector() -> Column:
    """One-hot encode each predictor's (type, level) pair into a single feature vector."""
    indicators = []
    for predictor_col, level_col in _PREDICTOR_LEVEL_COLUMNS.items():
        category_index = (
            F.array_position(F.lit(list(LISTED_TYPES)), F.col(predictor_col)) - 1
        ) * _NUM_LEVELS + F.col(level_col)
        indicators += [
            category_index.eqNullSafe(i).cast("double")
            for i in range(len(LISTED_TYPES) * _NUM_LEVELS)
        ]
    return array_to_vector(F.array(*indicators))


def predict_next_emoji(
    reactions: DataFrame, folder: str, min_reactions: int = 5
) -> DataFrame:
    """Predict the held-out last reaction of each user with at least ``min_reactions``, training on all others.

    Writes the model to ``folder/model``, the predictions to ``folder/predictions`` and their accuracy
    to ``folder/accuracy``.
    """
    emoji_types = F.lit(list(LISTED_TYPES))
    contexts = build_reaction_contexts(reactions, min_reactions)
    context_counts = (
        contexts.filter(~F.col("held_out")).groupBy(*_CONTEXT_COLUMNS, "actual").count()
    )
    # Add a pseudo-count of one per type so that unseen types keep a non-zero probability.
    prior = reactions.sparkSession.range(1, numPartitions=1).select(
        F.explode(emoji_types).alias("actual")
    )
    train_examples = context_counts.unionByName(
        prior.withColumn("count", F.lit(1)), allowMissingColumns=True
    ).select(
        _feature_vector().alias("features"),
        (F.array_position(emoji_types, F.col("actual")) - 1).alias("label"),
        "count",
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="count", regParam=0.001, maxIter=30, tol=1e-4
    )
    model = ModelStore(f"{folder}/model").save(
        reactions.sparkSession, estimator.fit(cut_lineage(train_examples))
    )

    predictions = model.transform(
        contexts.filter("held_out").withColumn("features", _feature_vector())
    ).select(
        "user_id",
        "arrival_id",
        "actual",
        emoji_types[F.col("prediction").cast("int")].alias("predicted"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
    predictions = SnapshotTable(f"{folder}/predictions").replace(predictions)
    accuracy = F.avg((F.col("actual") == F.col("predicted")).cast("int"))
    metrics = predictions.agg(F.count("*").alias("users"), accuracy.alias("accuracy"))
    SnapshotTable(f"{folder}/accuracy").replace(metrics)
    return predictions
