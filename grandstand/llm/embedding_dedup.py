"""Find near-duplicate embeddings with a self-join on the cells of an inverted multi-index.

Each distinct vector is indexed in one cell (as a ``resident``) and queries its nearest cells (as a ``visitor``).
Neighbouring cells form a shard, so a vector is shuffled once per shard rather than once per cell. A shard with too
many indexed or query vectors is split into tiles. Each tile verifies cosine similarities and returns one row per
linked vector, so candidate pairs never leave a task.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.llm.batches import (
    find_representatives,
    list_array,
    sizes_to_offsets,
    union_sets,
    rebatch_by_group,
)
from grandstand.llm.frames import (
    limit_arrow_batch_size,
    named,
    materialize,
    materialize_result,
)
from grandstand.llm.linking import with_components
from grandstand.llm.multi_index import MultiIndex
from grandstand.plans.joins import join_aggregate, join_lookup
from grandstand.session import (
    create_local_df,
    register_pickle_by_value,
    get_shuffle_partitions,
)

register_pickle_by_value(__name__)

_TILE_KEYS = ("shard", "resident_block", "visitor_block")
_LINK_COUNTS_SCHEMA = "node long, id long, root_id long, links long"
_VECTORS_PER_CELL = 16
_SAMPLES_PER_CODE = 8
_MAX_MATRIX_ENTRIES = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and index settings for the near-duplicate search.

    The search probes enough cells to reach the target ``recall`` for pairs exactly at the ``threshold``. Recall is
    higher for closer pairs. Codebooks are fitted on about ``sample_values`` scalars, such as 16,384 vectors of
    dimension 64. This also limits the number of cells, so increase it for larger tables. Each block of a tile holds
    up to ``block_values`` scalars.
    """

    threshold: float = 0.9
    recall: float = 0.99
    sample_values: int = 1 << 20
    block_values: int = 1 << 22

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall <= 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")


@materialize_result("vector-groups")
def near_duplicate_vectors(
    embeddings: DataFrame,
    search: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the integer id, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two vectors are linked if the search finds the pair and its double-precision cosine similarity meets the threshold.
    ``n_links`` counts the other directly linked vectors, ``component_id`` is the smallest id in the connected
    component, and ``kept`` flags that id. Identical vectors are always linked; vectors of different dimensions never
    are. A vector that is null, empty or zero, or has a null or non-finite element, has no links. Rows that share an id
    belong to one component, and count once if their vectors are also identical. A row with a null id has no links,
    has a null component and is kept. Other columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batch_size(embeddings.sparkSession)
    vector = F.when(
        named(id_col).isNotNull() & _is_finite_nonzero(named(vector_col)),
        named(vector_col),
    )
    vectors = embeddings.select(
        named(id_col).cast("long").alias("id"), vector.alias("vector")
    )
    deduplicated = (
        vectors.dropna()
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies"))
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )

    dim_counts = (
        nodes.groupBy(F.size("vector")).count().filter(F.col("count") > 1).collect()
    )
    results = [
        _search_neighbors(nodes.filter(F.size("vector") == dim), dim, count, search)
        for dim, count in dim_counts
    ]
    empty_df = create_local_df(embeddings.sparkSession, [], _LINK_COUNTS_SCHEMA)
    tile_links = materialize(
        reduce(DataFrame.unionByName, results, empty_df), "vector-links"
    )

    totals = nodes.join(
        tile_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    linked = totals.select(
        "vector", F.col("id").alias("root_id"), n_links.alias("n_links")
    ).filter("n_links > 0")
    link_counts = materialize(
        join_aggregate(vectors, linked, ["vector"], "left").drop("vector"),
        "link-counts",
    )
    components = with_components(
        link_counts,
        link_counts.select("id", "root_id").union(tile_links.select("id", "root_id")),
    )
    return components.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        "kept",
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled exactly by a power of two to keep their squares in range."""
    values = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
        .astype(np.float64)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _fit_index(
    vectors: DataFrame, dim: int, count: int, search: SearchConfig
) -> MultiIndex:
    sample_size = max(search.sample_values // dim, 256)
    hashed = vectors.select(
        "vector", F.pmod(F.xxhash64("vector"), F.lit(count)).alias("draw"), "id"
    )
    sample = (
        hashed.filter(F.col("draw") < sample_size)
        .limit(2 * sample_size)
        .toArrow()
        .sort_by("id")
    )
    num_codes = min(
        math.ceil(math.sqrt(count / _VECTORS_PER_CELL)),
        math.ceil(len(sample) / _SAMPLES_PER_CODE),
    )
    return MultiIndex.fit(
        _to_scaled_matrix(sample["vector"].combine_chunks()),
        num_codes,
        search.threshold,
        search.recall,
    )


def _search_neighbors(
    vectors: DataFrame, dim: int, count: int, search: SearchConfig
) -> DataFrame:
    """Return link counts per tile and vector for ``count`` distinct vectors of dimension ``dim``."""
    index = _fit_index(vectors, dim, count, search)
    target_shard_rows = math.ceil(
        count / math.sqrt(get_shuffle_partitions(vectors.sparkSession))
    )
    block_rows = max(min(search.block_values // dim, 2 * target_shard_rows), 1)
    # An average shard fills half a block, so only skewed shards have their indexed vectors split.
    route = partial(
        _assign_shards, index=index, shards=math.ceil(2 * count / block_rows)
    )
    schema = f"{vectors.schema.toDDL()}, cell long, radius double, home long, stops array<long>"
    routed = materialize(vectors.mapInArrow(route, schema), "routed-vectors")
    shared_cols = ("node", "id", "copies", "vector", "cell", "radius")
    indexed = routed.select(*shared_cols, F.col("home").alias("shard"))
    queries = routed.select(*shared_cols, F.explode("stops").alias("shard"))
    combined = indexed.withColumn("resident", F.lit(True)).unionByName(
        queries.withColumn("resident", F.lit(False))
    )
    tiles = (
        _build_tiles(combined, block_rows)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, F.desc("resident"), "cell")
    )
    return tiles.mapInArrow(
        partial(_verify_tiles, index=index, threshold=search.threshold),
        _LINK_COUNTS_SCHEMA,
    )


def _assign_shards(
    batches: Iterable[pa.RecordBatch], index: MultiIndex, shards: int
) -> Iterator[pa.RecordBatch]:
    """Add each vector's ``cell``, search ``radius``, assigned shard (``home``) and shards to probe (``stops``)."""
    cells_per_shard = math.ceil(index.cells / shards)
    chunk_size = max(_MAX_MATRIX_ENTRIES // (index.visits + len(index.first)), 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            probed_cells, radius = index.search(_to_scaled_matrix(chunk["vector"]))
            probed_shards = np.sort(probed_cells // cells_per_shard, axis=1)
            is_new = np.diff(probed_shards, axis=1, prepend=-1) > 0
            routing_cols = {
                "cell": probed_cells[:, 0],
                "radius": radius,
                "home": probed_cells[:, 0] // cells_per_shard,
                "stops": list_array(
                    probed_shards[is_new], sizes_to_offsets(is_new.sum(axis=1))
                ),
            }
            yield pa.record_batch(
                dict(zip(chunk.schema.names, chunk.columns)) | routing_cols
            )


def _build_tiles(df: DataFrame, block_rows: int) -> DataFrame:
    """Split each shard's indexed and query vectors into blocks, and replicate rows to cover every pair of blocks."""
    is_indexed = F.col("resident")
    block_counts = df.groupBy("shard").agg(
        F.ceil(F.count_if(is_indexed) / block_rows).alias("resident_blocks"),
        F.ceil(F.count_if(~is_indexed) / block_rows).alias("visitor_blocks"),
    )
    tiles = join_lookup(
        df,
        materialize(block_counts.filter("resident_blocks > 0"), "shard-blocks"),
        ["shard"],
    )
    for side, is_side in (("resident", is_indexed), ("visitor", ~is_indexed)):
        num_blocks = F.col(f"{side}_blocks")
        block_ids = F.when(
            is_side, F.array(F.pmod(F.xxhash64("node"), num_blocks))
        ).otherwise(F.sequence(F.lit(0), num_blocks - 1))
        tiles = tiles.withColumn(f"{side}_block", F.explode(block_ids)).drop(
            f"{side}_blocks"
        )
    return tiles


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], index: MultiIndex, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, _TILE_KEYS):
        for start, end in pairwise(bounds):
            yield _verify_tile(batch[start:end], index, threshold)


def _verify_tile(
    tile: pa.RecordBatch, index: MultiIndex, threshold: float
) -> pa.RecordBatch:
    """Count a tile's links and find its connected components.

    If two vectors probe each other's cells, only the query with the smaller node id counts the link.
    """
    node, ids, copies, cell, radius = (
        tile[name].to_numpy() for name in ("node", "id", "copies", "cell", "radius")
    )
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for queries, candidates in _iter_candidate_blocks(tile, vectors, index):
        is_match = (
            vectors[queries]
            @ vectors[candidates].T
            / np.outer(norms[queries], norms[candidates])
            >= threshold
        )
        is_match &= node[queries, None] != node[candidates]
        if not (has_match := is_match.any(axis=1)).any():
            continue
        queries = queries[has_match]
        is_mutual = (
            index.distances(vectors[candidates], cell[queries]).T <= radius[candidates]
        )
        edge_mask = is_match[has_match] & (
            (node[queries, None] < node[candidates]) | ~is_mutual
        )
        links[queries] += edge_mask @ copies[candidates]
        links[candidates] += copies[queries] @ edge_mask
        query_idx, candidate_idx = np.nonzero(edge_mask)
        union_sets(roots, queries[query_idx], candidates[candidate_idx])
    root_ids = ids[find_representatives(roots, np.argsort(ids))]
    return pa.record_batch(
        {"node": node, "id": ids, "root_id": root_ids, "links": links}
    ).filter(links > 0)


def _iter_candidate_blocks(
    tile: pa.RecordBatch, vectors: np.ndarray, index: MultiIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cell's query and candidate row indices, chunked to bound the size of the similarity matrix."""
    num_indexed = tile["resident"].true_count
    radius = tile["radius"].to_numpy()
    indexed_cells = tile["cell"].to_numpy()[:num_indexed]
    for cell, queries in index.visitors(
        vectors[num_indexed:], radius[num_indexed:], np.unique(indexed_cells)
    ):
        candidates = np.arange(*np.searchsorted(indexed_cells, [cell, cell + 1]))
        chunk_size = max(_MAX_MATRIX_ENTRIES // len(candidates), 1)
        for start in range(0, len(queries), chunk_size):
            yield queries[start : start + chunk_size] + num_indexed, candidates
