"""Quality checks for published counts: ordering, freshness and reconciliation against a recount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.times import (
    MINUTE,
    millis_between,
    parse_window_bound,
    truncate,
)
from grandstand.operators.counts import (
    WINDOW_KEY,
    Windows,
    reported_counts,
    with_text_bounds,
)
from grandstand.operators.events import timed_events
from grandstand.operators.published import max_counts_per_window, usable_counts
from grandstand.plans.hot_keys import scan_by_key
from grandstand.plans.quantiles import MEDIAN, exact_quantiles
from grandstand.plans.scans import max_before
from grandstand.schemas import LOG_POSITION_COLUMNS
from grandstand.session import cut_lineage


def compute_update_increments(count_log: DataFrame) -> DataFrame:
    """Convert each running total to an additive ``increment``, flagging duplicate and stale updates."""
    order_cols = ["appended_at", *LOG_POSITION_COLUMNS]
    updates = usable_counts(count_log).select(
        F.to_json(F.array(*WINDOW_KEY)).alias("series"), *order_cols, "count"
    )
    count = F.col("count")
    prior_max = F.col("highest")
    status = (
        F.when(prior_max.isNull(), "first")
        .when(count > prior_max, "advance")
        .when(count == prior_max, "repeat")
    )
    increment = F.when(prior_max.isNull(), count).when(
        count > prior_max, count - prior_max
    )
    return scan_by_key(
        cut_lineage(updates), "series", order_cols, highest=max_before("count")
    ).select(
        *LOG_POSITION_COLUMNS,
        "count",
        status.otherwise("stale").alias("status"),
        increment.otherwise(0).alias("increment")
    )


def compute_publish_freshness(count_log: DataFrame) -> DataFrame:
    """Summarise the lag from each window's end to the publication of its final count, by window-end minute."""
    ended_at = parse_window_bound(F.col("window_end"))
    series = cut_lineage(
        max_counts_per_window(usable_counts(count_log)).select(
            truncate(ended_at, MINUTE).alias("minute_start"),
            millis_between(ended_at, "reached_at").alias("lag"),
            "updates",
        )
    )
    lag_stats = exact_quantiles(
        series, ["minute_start"], F.col("lag"), {"median_ms": MEDIAN}
    )
    update_counts = series.groupBy("minute_start").agg(
        F.sum("updates").alias("updates")
    )
    return lag_stats.join(update_counts, "minute_start").select(
        "minute_start",
        F.col("size").alias("series"),
        "updates",
        "median_ms",
        F.col("most").alias("max_ms"),
    )


def reconcile_counts(
    count_log: DataFrame, reactions: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Compare the maximum published count per window and type with a recount of the stored reactions."""
    recounts = with_text_bounds(reported_counts(timed_events(reactions), windows))
    counts = usable_counts(count_log).select(
        *WINDOW_KEY, F.col("count").alias("published")
    )
    counts = counts.unionByName(
        recounts.withColumnRenamed("count", "recounted"), allowMissingColumns=True
    )
    comparison = counts.groupBy(*WINDOW_KEY).agg(
        *[F.max(name).alias(name) for name in ("published", "recounted")]
    )
    published = F.col("published")
    recounted = F.col("recounted")
    status = (
        F.when(published.isNull(), "unpublished")
        .when(recounted.isNull(), "unfounded")
        .when(published < recounted, "low")
        .when(published > recounted, "high")
        .otherwise("equal")
    )
    return comparison.withColumn("verdict", status)
