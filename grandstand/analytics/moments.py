"""Audience response to match moments: reaction lift, response delay and audience overlap."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.times import SECOND, millis_between, shift
from grandstand.operators.events import is_listed, timed_events
from grandstand.operators.users import filter_known_users
from grandstand.plans.joins import join_spans
from grandstand.plans.quantiles import MEDIAN, exact_quantiles
from grandstand.plans.scans import min_after, number_rows, scan_instants
from grandstand.schemas import LISTED_TYPES
from grandstand.session import cut_lineage

RESPONSE_SECONDS = 30

# Exact up to 2^14 users, and beyond that a standard error of about 0.8% in 128 kB.
AUDIENCE_SKETCH_BITS = 14


def compute_reaction_lift(
    reactions: DataFrame, moments: DataFrame, seconds: int = RESPONSE_SECONDS
) -> DataFrame:
    """Compare reaction counts in the ``seconds`` before and after each moment, per listed type."""
    span_micros = seconds * SECOND
    spans = moments.select(
        "moment_id",
        "happened_at",
        shift("happened_at", -span_micros).alias("span_start"),
        shift("happened_at", span_micros).alias("span_end"),
    )
    events = timed_events(reactions.filter(is_listed())).select(
        "user_id", "emoji_type", "event_time"
    )
    is_after = F.col("event_time") >= F.col("happened_at")
    counts = (
        join_spans(events, "event_time", spans, span_micros)
        .groupBy("moment_id", "emoji_type")
        .agg(
            F.count_if(~is_after).alias("count_before"),
            F.count_if(is_after).alias("count_after"),
            F.count_distinct(F.when(is_after, F.col("user_id"))).alias("users_after"),
        )
    )
    moment_type_pairs = moments.select(
        "moment_id", F.explode(F.lit(list(LISTED_TYPES))).alias("emoji_type"), "kind"
    )
    filled_counts = moment_type_pairs.join(
        counts, ["moment_id", "emoji_type"], "left"
    ).fillna(0)
    return filled_counts.withColumn("lift", F.try_divide("count_after", "count_before"))


def compute_response_delay(
    reactions: DataFrame, moments: DataFrame, seconds: int = RESPONSE_SECONDS
) -> DataFrame:
    """Compute the responder count and the exact median and p90 time to first reaction for each moment.

    A reaction is attributed to the most recent moment, so each span is truncated at the next moment.
    """
    span_micros = seconds * SECOND
    deduped_moments = moments.groupBy(F.col("happened_at").alias("span_start")).agg(
        F.max("moment_id").alias("moment_id")
    )
    spans = scan_instants(
        deduped_moments, [], "span_start", span_end=min_after("span_start")
    )
    spans = cut_lineage(
        spans.withColumn(
            "span_end", F.least("span_end", shift("span_start", span_micros))
        )
    )
    events = timed_events(filter_known_users(reactions)).select("user_id", "event_time")
    responses = (
        join_spans(events, "event_time", spans, span_micros)
        .groupBy("moment_id", "user_id")
        .agg(F.min(millis_between("span_start", "event_time")).alias("delay"))
    )
    delays = exact_quantiles(
        responses,
        ["moment_id"],
        F.col("delay"),
        {"median_ms": MEDIAN, "p90_ms": Fraction(9, 10)},
    )
    return moments.join(delays, "moment_id", "left").select(
        "moment_id",
        F.coalesce("size", F.lit(0)).alias("responders"),
        "median_ms",
        "p90_ms",
    )


def estimate_audience_overlap(
    reactions: DataFrame, moments: DataFrame, seconds: int = RESPONSE_SECONDS
) -> DataFrame:
    """Estimate the audience union size and Jaccard index for each pair of moments with reactions.

    Reactions are aggregated in a single pass into one Theta sketch per moment. Only the sketches are
    compared, so the comparison cost scales with the number of moments rather than the audience size.
    """
    span_micros = seconds * SECOND
    spans = moments.select(
        "moment_id",
        F.col("happened_at").alias("span_start"),
        shift("happened_at", span_micros).alias("span_end"),
    )
    events = timed_events(filter_known_users(reactions)).select("user_id", "event_time")
    sketches = (
        join_spans(events, "event_time", spans, span_micros)
        .groupBy("moment_id")
        .agg(F.theta_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("audience"))
    )
    numbered = number_rows(sketches, ["moment_id"], "number")
    later_moments = numbered.filter(F.col("number") > 1).select(
        F.col("moment_id").alias("moment_b"),
        F.col("audience").alias("other"),
        F.explode(F.sequence(F.lit(1), F.col("number") - 1)).alias("number"),
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("audience", "other", AUDIENCE_SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("audience", "other")
    )
    return numbered.join(later_moments.hint("merge"), "number").select(
        F.col("moment_id").alias("moment_a"),
        "moment_b",
        union_size.alias("union_users"),
        F.least(intersection_size / union_size, F.lit(1.0)).alias("jaccard"),
    )
