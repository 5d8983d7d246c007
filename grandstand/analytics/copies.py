"""Detect duplicates that inflate counts: duplicate stored rows, resent events and duplicate file exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.functions.times import MINUTE, truncate
from grandstand.operators.events import with_envelope
from grandstand.plans.joins import join_aggregate
from grandstand.schemas import EVENT_COLUMNS, EVENT_FIELDS
from grandstand.session import cut_lineage


def compute_resend_rates(reactions: DataFrame) -> DataFrame:
    """Count distinct ``events`` and all their duplicate rows, grouped by each event's minute of first arrival.

    A client resend repeats the user, type and client time under a new arrival; a storage duplicate
    also repeats the arrival. An arrival missing any of the three fields counts as a separate event.
    """
    is_incomplete = (
        F.isnull("user_id") | F.isnull("emoji_type") | F.isnull("client_time")
    )
    arrivals = reactions.groupBy("arrival_id", "received_at", *EVENT_COLUMNS).count()
    events = arrivals.groupBy(
        *EVENT_COLUMNS, F.when(is_incomplete, F.col("arrival_id"))
    ).agg(
        F.min("received_at").alias("first_at"),
        F.count("*").alias("arrivals"),
        F.sum("count").alias("stored"),
    )
    return events.groupBy(truncate("first_at", MINUTE).alias("minute_start")).agg(
        F.count("*").alias("events"),
        F.sum(F.col("arrivals") - 1).alias("resends"),
        F.sum(F.col("stored") - F.col("arrivals")).alias("stored_copies"),
        (F.sum("stored") / F.count("*")).alias("inflation"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files with the same events, in the same order, as an ``original`` whose name sorts first.

    Indentation, line endings and extra fields are ignored. Only a digest of each file is shuffled.
    """
    canonical_json = F.to_json(
        F.struct(*[F.col("envelope")[name].alias(name) for name in EVENT_FIELDS])
    )
    parsed = with_envelope(files, "file_text").select(
        "file_name",
        F.array_size("envelope").cast("bigint").alias("events"),
        F.sha2(canonical_json, 256).alias("digest"),
    )
    digests = cut_lineage(parsed.filter(F.col("events") > 0))
    originals = digests.groupBy("digest").agg(F.min("file_name").alias("original"))
    duplicates = join_aggregate(digests, originals, ["digest"]).filter(
        F.col("file_name") != F.col("original")
    )
    return duplicates.select("file_name", "original", "events")
