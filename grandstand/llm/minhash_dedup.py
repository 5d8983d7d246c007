"""Near-duplicate document detection using an inverted-index join on MinHash signature coordinates.

1. Compute a signature for each text, and deduplicate documents with identical shingle sets.
2. Add each document to the posting list of every (coordinate, value) in its signature. Two documents are candidates
   if they collide in at least ``needed`` lists.
3. Apply prefix filtering: with a document's lists sorted by ascending length, a candidate pair must collide before
   the last ``needed - 1``, so only that prefix is merged. The long lists are skipped, and a pair's collisions in them
   are counted from the two signatures (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
   String Searches", 2008).
4. Emit candidates as groups rather than pairs. Only candidates are joined with their texts, and each link is
   verified against the full shingle sets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    split_batches,
)
from grandstand.llm.frames import (
    pack_passthrough_columns,
    limit_arrow_batch_size,
    named,
    materialize,
    materialize_result,
    text_or_empty,
)
from grandstand.llm.linking import PairPredicate, link_groups, with_components
from grandstand.llm.shingles import CHUNK_BYTES, ShingleSets
from grandstand.plans.joins import join_aggregate
from grandstand.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Weights are measured in shingles. A block holds about a thousand documents, or fewer if their texts are long.
BLOCK_WEIGHT = 1 << 19
ROW_WEIGHT = 1 << 9

_SIGNATURES_SCHEMA = "id long, text_hash long, size long, digest binary, lists array<long>, sketch binary"


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``threshold``. The false negative rate is below ``miss_rate`` at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Shingles need a word, and the threshold and miss rate must lie between 0 and 1"
            )
        if not self.needed:
            raise ValueError(
                "So low a threshold needs more coordinates or a higher miss rate"
            )

    @cached_property
    def needed(self) -> int:
        """The number of collisions required of a candidate pair: the highest that stays within ``miss_rate``."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether ``intersection / union`` meets the threshold, using exact integer arithmetic."""
        numerator, denominator = self._ratio
        return intersection * denominator >= union * numerator

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's shingle set size and digest, posting list keys and sketch (one byte per coordinate)."""
        for batch in split_batches(batches, "text", CHUNK_BYTES):
            shingle_sets = ShingleSets.of(batch["text"], self.shingle_words)
            minhashes = (
                shingle_sets.signatures(self.coordinates) >> np.uint64(24)
            ).astype(np.int64)
            offsets = np.arange(len(batch) + 1) * self.coordinates
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "text_hash": batch["text_hash"],
                    "size": shingle_sets.sizes,
                    "digest": shingle_sets.digests(),
                    "lists": list_array(
                        (
                            minhashes * self.coordinates + np.arange(self.coordinates)
                        ).ravel(),
                        offsets,
                    ),
                    "sketch": binary_array(minhashes.astype(np.uint8).ravel(), offsets),
                }
            )

    def colliding(self, batch: pa.RecordBatch) -> PairPredicate:
        """Return the candidate pair predicate. Comparing single bytes can add false collisions but never misses one."""
        sizes = batch["size"].to_numpy()
        sketches = flatten_bytes(batch["sketch"])[0].reshape(
            len(batch), self.coordinates
        )

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = self.reached(
                np.minimum(sizes[left], sizes[right]),
                np.maximum(sizes[left], sizes[right]),
            )
            collisions = (sketches[left[mask]] == sketches[right[mask]]).sum(
                axis=1, dtype=np.int16
            )
            mask[mask] = collisions >= self.needed
            return mask

        return is_candidate

    def confirmed(self, batch: pa.RecordBatch) -> PairPredicate:
        """Return a predicate that accepts candidate pairs whose full shingle sets meet the Jaccard threshold."""
        is_candidate = self.colliding(batch)
        shingle_sets = ShingleSets.of(batch["text"], self.shingle_words)

        def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = is_candidate(left, right)
            left, right = left[mask], right[mask]
            intersection = shingle_sets.overlaps(left, right)
            mask[mask] = self.reached(
                intersection,
                shingle_sets.sizes[left] + shingle_sets.sizes[right] - intersection,
            )
            return mask

        return is_near_duplicate


@materialize_result("document-groups")
def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component of near duplicates; ``kept`` flags that id.
    Texts are never truncated. A text that is null or has no words has no shingles and matches nothing.
    Rows that share an id are all compared and belong to one component. A row with a null id matches nothing, has
    a null component and is kept. Other columns are ignored, and empty input gives empty output. ``block_weight``
    controls task size and does not affect the result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text = text_or_empty(text_col)
    texts = docs.select(
        named(id_col).cast("long").alias("id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    with_node_ids = texts.mapInArrow(similarity.sign, _SIGNATURES_SCHEMA).withColumn(
        "node", F.monotonically_increasing_id()
    )
    signatures = materialize(with_node_ids, "signatures")
    linkable = signatures.filter(F.col("id").isNotNull() & (F.col("size") > 0))
    duplicate_links = materialize(_link_identical_sets(linkable), "equal-sets")
    deduplicated = linkable.drop("digest").join(duplicate_links, "node", "left_anti")

    prefixes = _select_candidate_prefixes(deduplicated, similarity.needed)
    member_columns = ("node", "id", "rank", "size", "sketch")
    postings = prefixes.select(
        *member_columns,
        F.lit(ROW_WEIGHT).alias("weight"),
        F.explode("prefix").alias("posting"),
    )
    candidate_groups = _assign_candidate_groups(
        link_groups(
            postings, "posting", similarity.colliding, block_weight, block_weight
        )
    )

    if _has_duplicate_keys(signatures.select("id", "text_hash")):
        texts = texts.dropDuplicates(["id", "text_hash"])
    with_texts = (
        prefixes.drop("prefix")
        .join(candidate_groups, "node")
        .hint("shuffle_hash")
        .join(texts, ["id", "text_hash"])
    )
    candidates = materialize(with_texts, "candidates")
    weight = (F.col("size") + ROW_WEIGHT).alias("weight")
    group_members = candidates.select(
        *member_columns, "text", weight, F.explode("families").alias("family")
    )
    # Texts cost far more to compare than signatures, so split candidate groups at a much lower weight than posting lists.
    links = link_groups(
        group_members,
        "family",
        similarity.confirmed,
        max(block_weight // 16, 1),
        block_weight // 2,
    )

    grouped = with_components(
        signatures,
        links.select("id", "root_id").unionByName(duplicate_links.drop("node")),
    )
    return grouped.select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with ties broken by text order. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, similarity, id_col, text_col)
    dropped_ids = (
        groups.filter(~F.col("kept")).select(named(id_col).alias("id")).distinct()
    )
    keyed_docs = docs.select(
        pack_passthrough_columns(docs.columns, ()),
        named(id_col).cast("long").alias("id"),
    ).dropna(subset="id")
    if _has_duplicate_keys(groups.select(named(id_col).alias("id"))):
        keyed_docs = keyed_docs.groupBy("id").agg(
            F.min_by("row", F.struct(F.col("row")[text_col])).alias("row")
        )
    deduplicated = keyed_docs.join(dropped_ids.hint("shuffle_hash"), "id", "left_anti")
    return deduplicated.select("row.*").union(docs.filter(named(id_col).isNull()))


def _has_duplicate_keys(keys: DataFrame) -> bool:
    """Return whether any key occurs more than once, ignoring keys that contain nulls.

    Texts are deduplicated by key before a join only in that case: it costs a sort but prevents skew from a hot key.
    """
    return (
        not keys.dropna()
        .groupBy(*keys.columns)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    )


def _link_identical_sets(signed: DataFrame) -> DataFrame:
    """Link each document to the lowest-id document with an identical shingle set, excluding self-links."""
    representatives = signed.groupBy("digest").agg(
        F.min(F.struct("id", "node")).alias("first"), F.count("*").alias("rows")
    )
    duplicates = join_aggregate(
        signed.select("digest", "id", "node"),
        representatives.filter(F.col("rows") > 1),
        ["digest"],
    )
    return duplicates.filter(F.col("node") != F.col("first.node")).select(
        "node", "id", F.col("first.id").alias("root_id")
    )


@materialize_result("prefixes")
def _select_candidate_prefixes(signed: DataFrame, needed: int) -> DataFrame:
    """Return the documents in at least ``needed`` shared posting lists, each with the ``prefix`` of lists to merge.

    A document in long lists is typical of its near duplicates, so it gets a low ``rank`` to become their representative.
    """
    signed = materialize(signed, "distinct-sets")
    postings = signed.select("node", F.explode("lists").alias("list"))
    list_lengths = postings.groupBy("list").agg(F.count("*").alias("length"))
    shared_lists = materialize(list_lengths.filter(F.col("length") > 1), "shared-lists")
    sorted_lists = (
        postings.join(shared_lists.hint("shuffle_hash"), "list")
        .repartition("node")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("length", "list"))).alias("shared"))
    )
    prefixes = sorted_lists.filter(F.size("shared") >= needed).select(
        "node",
        F.slice("shared.list", 1, F.size("shared") - (needed - 1)).alias("prefix"),
        F.aggregate(
            "shared.length", F.lit(0.0), lambda acc, length: acc - F.log(length)
        ).alias("rank"),
    )
    return signed.drop("lists").join(prefixes, "node")


def _assign_candidate_groups(local_components: DataFrame) -> DataFrame:
    """Assign each node its candidate groups (``families``), such that every candidate pair shares at least one.

    Near duplicates collide in many posting lists. Labeling each local component with the lowest-ranked root of its
    own representative merges most of them into one group, so a text is usually verified once. Longer chains are not
    merged, which keeps the groups small.
    """
    root_links = materialize(
        local_components.select("node", "root_node", "root_rank").distinct(),
        "candidate-pieces",
    )
    best_roots = root_links.groupBy(F.col("node").alias("leader")).agg(
        F.min(F.struct("root_rank", "root_node")).alias("best")
    )
    labeled_components = join_aggregate(
        root_links.select("node", F.col("root_node").alias("leader")),
        best_roots,
        ["leader"],
    )
    return labeled_components.groupBy("node").agg(
        F.collect_set("best.root_node").alias("families")
    )
