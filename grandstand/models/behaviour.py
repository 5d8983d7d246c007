"""Detect bots from reaction behaviour, by classification on moderator labels or unsupervised anomaly detection."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.operators.counts import listed_type_counts
from grandstand.operators.users import with_previous_reaction
from grandstand.plans.scans import number_rows
from grandstand.schemas import LISTED_TYPES
from grandstand.session import cut_lineage, create_local_df
from grandstand.sinks.tables import ModelStore, SnapshotTable

FEATURE_COLUMNS = (
    "volume",
    "pace",
    "irregularity",
    "rapid_share",
    "repeat_share",
    "variety",
    "unlisted_share",
)
TEST_USER_MODULUS = 5

# Pseudo-count, in reactions, for shrinking features towards the population mean, so that users
# with few reactions do not look like outliers by chance.
_PRIOR_WEIGHT = 3

# Floor on the standard deviation, so that near-constant features do not amplify tiny differences.
_MIN_STDDEV = 0.05


def build_user_features(reactions: DataFrame) -> DataFrame:
    """Return one row per user with their ``reactions`` count and non-null ``FEATURE_COLUMNS``."""
    log_gap = F.log1p(F.col("gap_seconds") * 1000)
    user_stats = (
        with_previous_reaction(reactions)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("reactions"),
            F.avg(log_gap).alias("pace"),
            F.stddev(log_gap).alias("irregularity"),
            F.avg((F.col("gap_seconds") < 1).cast("int")).alias("rapid_share"),
            F.avg((F.col("emoji_type") == F.col("previous_type")).cast("int")).alias(
                "repeat_share"
            ),
            *listed_type_counts(),
        )
    )
    shares = [F.col(name) / F.col("reactions") for name in LISTED_TYPES]
    entropy = -sum(
        F.when(share > 0, share * F.log(share)).otherwise(0) for share in shares
    )
    user_stats = cut_lineage(
        user_stats.withColumns({"variety": entropy, "unlisted_share": 1 - sum(shares)})
    )

    features_to_smooth = FEATURE_COLUMNS[1:]
    population_means = user_stats.agg(
        *[F.avg(feature) for feature in features_to_smooth]
    ).first()
    sample_weight = (F.col("reactions") - 1) / (F.col("reactions") - 1 + _PRIOR_WEIGHT)
    smoothed_features = [
        (
            prior_mean
            + sample_weight * F.coalesce(F.col(feature) - prior_mean, F.lit(0.0))
        ).alias(feature)
        for feature, prior_mean in zip(
            features_to_smooth, (mean or 0.0 for mean in population_means)
        )
    ]
    return user_stats.select(
        "user_id", "reactions", F.log("reactions").alias("volume"), *smoothed_features
    )


def _feature_vector() -> Column:
    # Quadratic terms let a linear model detect bots at both extremes: a single type, or a uniform mix of types.
    return array_to_vector(
        F.array(
            *FEATURE_COLUMNS,
            *[F.col(feature) * F.col(feature) for feature in FEATURE_COLUMNS],
        )
    )


def _with_score(users: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    return model.transform(users).withColumn(
        "score", vector_to_array(F.col("probability"))[1]
    )


def classify_users(reactions: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Train a bot classifier on the labelled users and assign every user a ``score`` from 0 to 1.

    Labelled users whose ID is divisible by ``TEST_USER_MODULUS`` form the test set. Writes the model to
    ``folder/model``, the saved model's scores to ``folder/scores``, and test metrics to ``folder/quality``.
    If the training set lacks either class, training is skipped and every score is 0.5.
    """
    spark = reactions.sparkSession
    split = F.when(F.isnull("automated"), "unlabelled").when(
        F.col("user_id") % TEST_USER_MODULUS == 0, "test"
    )
    users = (
        build_user_features(reactions)
        .join(labels, "user_id", "left")
        .select(
            "user_id",
            split.otherwise("train").alias("split"),
            (F.col("automated") == 1).cast("double").alias("label"),
            _feature_vector().alias("features"),
        )
    )
    class_counts = {
        (row.split, row.label): row["count"]
        for row in users.groupBy("split", "label").count().collect()
    }
    if ("train", 0) in class_counts and ("train", 1) in class_counts:
        model = LogisticRegression(regParam=0.002, maxIter=30, tol=1e-4).fit(
            users.filter(F.col("split") == "train")
        )
        scored = _with_score(users, ModelStore(f"{folder}/model").save(spark, model))
    else:
        scored = users.withColumn("score", F.lit(0.5))
    scores = SnapshotTable(f"{folder}/scores").replace(
        scored.select("user_id", "split", "score", "label")
    )

    num_humans = class_counts.get(("test", 0), 0)
    num_bots = class_counts.get(("test", 1), 0)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    roc_auc = (
        evaluator.evaluate(scores.filter(F.col("split") == "test"))
        if num_humans and num_bots
        else None
    )
    metrics = create_local_df(
        spark,
        [(num_humans, num_bots, roc_auc)],
        "people bigint, scripts bigint, roc_area double",
    )
    SnapshotTable(f"{folder}/quality").replace(metrics)
    return scores.drop("label")


def score_users(reactions: DataFrame, folder: str) -> DataFrame:
    """Assign every user a ``score`` using the latest model that ``classify_users`` saved in ``folder``."""
    model = ModelStore(f"{folder}/model").load(
        reactions.sparkSession, LogisticRegressionModel
    )
    return _with_score(
        build_user_features(reactions).withColumn("features", _feature_vector()), model
    ).select("user_id", "score")


def rank_anomalous_users(reactions: DataFrame) -> DataFrame:
    """Rank all users by anomaly score and report each user's most anomalous feature.

    Features are converted to median-centred z-scores. The ``score`` is their root mean square times
    ``log1p`` of the user's reaction count, since an anomaly sustained over many reactions is both
    more certain and more harmful.
    """
    users = build_user_features(reactions)
    population_stats = users.agg(
        *[
            F.struct(F.percentile_approx(feature, 0.5), F.stddev_pop(feature))
            for feature in FEATURE_COLUMNS
        ]
    ).first()
    z_scores = {
        feature: (F.col(feature) - (median or 0.0)) / max(stddev or 0.0, _MIN_STDDEV)
        for feature, (median, stddev) in zip(FEATURE_COLUMNS, population_stats)
    }
    rms_z_score = F.sqrt(
        sum(z_score * z_score for z_score in z_scores.values()) / len(FEATURE_COLUMNS)
    )
    score = rms_z_score * F.log1p("reactions")
    top_feature = F.greatest(
        *[
            F.struct(
                F.abs(z_score).alias("size"),
                F.lit(feature).alias("trait"),
                z_score.alias("deviation"),
            )
            for feature, z_score in z_scores.items()
        ]
    )
    scored = users.select(
        "user_id",
        "reactions",
        score.alias("score"),
        top_feature["trait"].alias("trait"),
        top_feature["deviation"].alias("deviation"),
    )
    return number_rows(scored, [F.desc("score"), "user_id"], "place").select(
        "place", *scored.columns
    )
