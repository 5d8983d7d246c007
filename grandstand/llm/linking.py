"""Link matching rows within groups of any size, without materializing all pairs.

A small group is processed as a single unit of work, a *tile*. A large group is first compared, block by block, with
only its representative (the ``leader`` column). Rows that match the representative are connected through it, so only
the unmatched rows need comparing with the whole group, in tiles of two blocks. A large cluster of near duplicates
therefore costs about one comparison per row, with no loss of connectivity.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.llm.batches import (
    find_representatives,
    chunk_by_size,
    concat_ranges,
    union_sets,
    rebatch_by_group,
)
from grandstand.llm.frames import materialize
from grandstand.plans.components import connected_components
from grandstand.plans.joins import join_aggregate, join_lookup
from grandstand.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A matcher takes a record batch and returns a predicate over pairs of its row indices.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.RecordBatch], PairPredicate]

_LOCAL_COMPONENTS_SCHEMA = (
    "node long, id long, root_node long, root_id long, root_rank double"
)


def link_groups(
    members: DataFrame, group_col: str, matcher: Matcher, small: int, block: int
) -> DataFrame:
    """Link ``members`` that match, directly or transitively, within each group of the integer column ``group_col``.

    Besides the columns ``matcher`` reads, each member needs a ``node`` that is unique in its group, an ``id`` to
    report, a ``rank`` (the lowest is the representative) and a ``weight``. A group whose total weight exceeds ``small``
    is split into blocks of that weight for comparison with its representative, and into blocks of weight ``block``
    for the remaining comparisons. The result has one row per tile for each member with a match in it, identifying the
    representative of its connected component in that tile.
    """
    group_stats = members.groupBy(group_col).agg(
        _num_splits(small).alias("parts"),
        _num_splits(block).alias("blocks"),
        F.min_by("node", "rank").alias("leader"),
    )
    large_groups = materialize(group_stats.filter(F.col("parts") > 1), "crowded-groups")
    members_with_stats = join_lookup(members, large_groups, [group_col], "left")
    local_components = materialize(
        _link_tiles(
            _build_representative_tiles(members_with_stats), group_col, matcher, block
        ),
        "linked-to-leaders",
    )
    if large_groups.isEmpty():
        return local_components
    unmatched_tiles = _build_unmatched_tiles(
        members_with_stats.filter(F.col("parts").isNotNull()),
        group_col,
        local_components,
        block,
    )
    return local_components.unionByName(
        materialize(
            _link_tiles(unmatched_tiles, group_col, matcher, block),
            "linked-to-outsiders",
        )
    )


def with_components(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id reachable from a row's ``id`` via ``links`` (id, root_id), and ``kept``.

    ``kept`` flags the rows with that smallest id. Rows with a null id have no component and are always kept.
    """
    edges = materialize(
        links.filter(F.col("id") != F.col("root_id"))
        .select("id", "root_id")
        .distinct(),
        "links",
    )
    components = connected_components(edges, "id", "root_id").withColumnRenamed(
        "node", "id"
    )
    return (
        join_aggregate(df, components, ["id"], "left")
        .withColumn("component_id", F.coalesce("component", "id"))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
        .drop("component")
    )


def _num_splits(target_weight: int) -> Column:
    return F.least(F.ceil(F.sum("weight") / target_weight), F.count("*"))


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _build_representative_tiles(members: DataFrame) -> DataFrame:
    """Put a small group in one tile where every row probes; split a large one, with only its representative probing."""
    num_splits = F.coalesce("parts", F.lit(1))
    is_probe = F.coalesce(F.col("node") == F.col("leader"), F.lit(True))
    tile_ids = F.when(is_probe, F.sequence(F.lit(0), num_splits - 1)).otherwise(
        F.array(_block_id(num_splits))
    )
    return members.withColumns({"asks": is_probe, "near": F.lit(0)}).withColumn(
        "far", F.explode(tile_ids)
    )


def _build_unmatched_tiles(
    members: DataFrame, group_col: str, local_components: DataFrame, block: int
) -> DataFrame:
    """Pair each block of unmatched rows with itself, every later unmatched block and every block of matched rows."""
    matched = local_components.select(group_col, "node", F.lit(True).alias("inside"))
    flagged = members.filter(F.col("node") != F.col("leader")).join(
        matched, [group_col, "node"], "left"
    )
    is_unmatched = F.col("inside").isNull()
    unmatched_block_counts = (
        flagged.filter(is_unmatched)
        .groupBy(group_col)
        .agg(_num_splits(block).alias("outer"))
    )
    block_id = F.when(is_unmatched, _block_id(F.col("outer"))).otherwise(
        F.col("outer") + _block_id(F.col("blocks"))
    )
    num_paired_blocks = F.col("outer") + F.when(
        is_unmatched, F.col("blocks")
    ).otherwise(0)
    return (
        join_lookup(
            flagged, materialize(unmatched_block_counts, "outsider-blocks"), [group_col]
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .withColumns(
            {
                "near": F.least(block_id, "other"),
                "far": F.greatest(block_id, "other"),
                "asks": block_id <= F.col("other"),
            }
        )
    )


def _link_tiles(
    tiles: DataFrame, group_col: str, matcher: Matcher, chunk_weight: int
) -> DataFrame:
    tile_keys = (group_col, "near", "far")

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, tile_keys):
            for start, end in chunk_by_size(
                np.add.reduceat(batch["weight"].to_numpy(), offsets[:-1]), chunk_weight
            ):
                chunk = batch[offsets[start] : offsets[end]]
                yield _build_component_batch(
                    chunk,
                    group_col,
                    _connect_matching_rows(
                        chunk, offsets[start : end + 1] - offsets[start], matcher(chunk)
                    ),
                )

    partitioned = tiles.drop(
        "parts", "blocks", "leader", "inside", "outer", "other"
    ).repartition(*tile_keys)
    return partitioned.sortWithinPartitions(
        *tile_keys, F.desc("asks"), "rank", "node"
    ).mapInArrow(link_partition, f"{group_col} long, {_LOCAL_COMPONENTS_SCHEMA}")


def _connect_matching_rows(
    batch: pa.RecordBatch, offsets: np.ndarray, predicate: PairPredicate
) -> np.ndarray:
    """Compare each probe row with the later, not yet connected rows of its tile and return the union-find roots."""
    is_probe = batch["asks"].to_numpy(zero_copy_only=False)
    roots = np.arange(len(batch))
    probes, tile_ends = offsets[:-1], offsets[1:]
    while (active := is_probe[probes] & (probes + 1 < tile_ends)).any():
        probes = probes[active]
        tile_ends = tile_ends[active]
        num_remaining = tile_ends - probes - 1
        left = np.repeat(probes, num_remaining)
        right = concat_ranges(probes + 1, num_remaining)
        disconnected = roots[left] != roots[right]
        left = left[disconnected]
        right = right[disconnected]
        if len(left):
            matched = predicate(left, right)
            union_sets(roots, left[matched], right[matched])
        probes = probes + 1
    return roots


def _build_component_batch(
    batch: pa.RecordBatch, group_col: str, roots: np.ndarray
) -> pa.RecordBatch:
    linked_indices = np.flatnonzero(np.bincount(roots)[roots] > 1)
    representatives = find_representatives(
        roots, np.argsort(batch["rank"].to_numpy(), kind="stable")
    )[linked_indices]
    member_columns = {
        name: batch[name].take(linked_indices) for name in (group_col, "node", "id")
    }
    return pa.record_batch(
        member_columns
        | {
            f"root_{name}": batch[name].take(representatives)
            for name in ("node", "id", "rank")
        }
    )
