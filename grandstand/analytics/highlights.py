"""Select the highlight clips that together cover the most reacting viewers (greedy maximum coverage).

Reactions are read once and aggregated into per-user bitmasks of the clips that each user reacted
in. Each selection takes one pass over those masks.
"""

from collections.abc import Iterator
from itertools import accumulate, islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from grandstand.functions.times import floor_div, period_number, period_start
from grandstand.operators.events import timed_events
from grandstand.operators.slots import SLOT
from grandstand.operators.users import filter_known_users
from grandstand.session import cached, create_local_df, get_shuffle_partitions

_CLIPS_PER_MASK = 30


def _build_clip_masks(reactions: DataFrame, clip_slots: int) -> DataFrame:
    """Build a ``mask`` of the clips each user reacted in, per clip block (``stretch``). A clip's id is its first slot."""
    last_clip = period_number("event_time", SLOT)
    first_clip = last_clip - (clip_slots - 1)
    block_ids = F.sequence(
        floor_div(first_clip, _CLIPS_PER_MASK), floor_div(last_clip, _CLIPS_PER_MASK)
    )

    def build_prefix_mask(clip: Column) -> Column:
        bit_offset = F.least(
            F.greatest(clip - F.col("stretch") * _CLIPS_PER_MASK, F.lit(0)),
            F.lit(_CLIPS_PER_MASK),
        )
        return F.call_function("shiftleft", F.lit(1), bit_offset.cast("int")) - 1

    events = timed_events(filter_known_users(reactions)).withColumn(
        "stretch", F.explode(block_ids)
    )
    return events.groupBy("user_id", "stretch").agg(
        F.bit_or(
            build_prefix_mask(last_clip + 1) - build_prefix_mask(first_clip)
        ).alias("mask")
    )


def _reacted_in(clip: int) -> Column:
    block_id, bit = divmod(clip, _CLIPS_PER_MASK)
    return (F.col("stretch") == block_id) & (F.getbit("mask", F.lit(bit)) == 1)


def _select_clips_greedily(masks: DataFrame, clip_slots: int) -> Iterator[Row]:
    """Repeatedly yield the non-overlapping ``clip`` with the most ``new_users``, until no clip adds coverage."""
    marginal_gains = F.array(
        *[F.sum(F.getbit("mask", F.lit(bit))) for bit in range(_CLIPS_PER_MASK)]
    ).alias("gains")
    uncovered = masks
    is_covered = F.lit(False)
    is_available = F.lit(True)
    while True:
        best = (
            uncovered.groupBy("stretch")
            .agg(marginal_gains)
            .select("stretch", F.posexplode("gains").alias("bit", "new_users"))
            .select(
                (F.col("stretch") * _CLIPS_PER_MASK + F.col("bit")).alias("clip"),
                "new_users",
            )
            .filter(is_available & (F.col("new_users") > 0))
            .orderBy(F.desc("new_users"), "clip")
            .first()
        )
        if best is None:
            return
        yield best
        is_covered |= _reacted_in(best.clip)
        is_available &= F.abs(F.col("clip") - best.clip) >= clip_slots
        uncovered = masks.join(
            masks.filter(is_covered).select("user_id").hint("merge"),
            "user_id",
            "left_anti",
        )


def build_highlight_reel(
    reactions: DataFrame, max_clips: int = 10, clip_slots: int = 6
) -> DataFrame:
    """Select up to ``max_clips`` non-overlapping clips, each adding the most users not yet covered."""
    # Partition the masks by user once, so the anti join against covered users needs no shuffle.
    masks_by_user = _build_clip_masks(reactions, clip_slots).repartition(
        get_shuffle_partitions(reactions.sparkSession), "user_id"
    )
    with cached(masks_by_user.sortWithinPartitions("user_id")) as masks:
        selected_clips = dict(
            islice(_select_clips_greedily(masks, clip_slots), max_clips)
        )
        user_counts = (
            masks.agg(
                *[F.count_if(_reacted_in(clip)) for clip in selected_clips]
            ).first()
            if selected_clips
            else ()
        )
    rows = zip(
        range(1, max_clips + 1),
        selected_clips,
        user_counts,
        selected_clips.values(),
        accumulate(selected_clips.values()),
    )
    schema = "pick int, clip_start bigint, users bigint, new_users bigint, covered_users bigint"
    reel = create_local_df(reactions.sparkSession, list(rows), schema)
    return reel.withColumn("clip_start", period_start(F.col("clip_start"), SLOT))
