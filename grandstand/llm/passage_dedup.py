"""Exact substring deduplication using a suffix order built from a prefix-free parse.

A substring is repeated if and only if its suffix has a neighbour in suffix order that also starts with it.

1. Build the phrase dictionary in Spark. A substring containing a phrase that occurs only once cannot repeat, so its
   suffix need not be sorted. In ordinary text, fingerprints alone prune nearly all suffixes.
2. Group the remaining suffixes into *blocks*, one per interval between consecutive triggers. Matching suffixes have
   equal bytes around their first trigger (the block's *core*), so partitioning by core co-locates them.
3. For skewed cores, deduplicate blocks before the shuffle and split them into smaller blocks with longer cores.
   The core of a single-suffix block is the whole block, so splitting always resolves the skew.
4. In each task, derive the suffix order from the suffix arrays of the blocks' dictionary and parse, and emit the
   suffixes with no matching neighbour. All others repeat, so a passage's occurrences never need to be collected.

A fingerprint collision only sends more suffixes to step 4, which compares the actual bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.llm.batches import (
    binary_array,
    byte_lengths,
    flatten_bytes,
    list_array,
    list_parent_indices,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_run_bounds,
    split_batches,
    rebatch_by_group,
)
from grandstand.llm.frames import (
    limit_arrow_batch_size,
    named,
    materialize,
    materialize_result,
    text_or_empty,
)
from grandstand.llm.prefix_free import Parser, rolling_hashes
from grandstand.plans.joins import join_lookup
from grandstand.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_BUCKET_SIZE = 2_000

# A text is identified by 88 bits of its SHA-256, split into `key` and `tag`.
# The `place` column packs the tag into the high bits and a position into the low bits.
_TEXT_KEYS = ["key", "tag"]
_POSITION_BITS = 32

_PHRASES_SCHEMA = "phrase long, key long, place long"
_BLOCKS_SCHEMA = "key long, place long, reach int, data binary, repeats boolean"
_BITMASKS_SCHEMA = "key long, place long, bits long"
_REMOVALS_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"
)
_CHUNK_BYTES = 1 << 18


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's id, ``n_bytes``, maximal ``removed`` spans ``[start, end)`` and remaining ``kept_bytes``.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere in the input,
    in the same text or another, overlapping or not. All occurrences are removed, and a span may split a character.
    Texts are processed in full, and null is treated as empty. Ids are passed through, so they may be null or
    non-unique, and duplicate rows count as repeats. Other columns are ignored, and empty input gives empty output.
    Cores with more than ``crowd`` blocks are split to limit skew, which does not affect the result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = _build_keyed_texts(docs, id_col, text_col)
    findings = _analyze_duplication(texts.drop("id"), min_bytes, crowd)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {_REMOVALS_SCHEMA}"
    deduped = texts.join(findings.hint("shuffle_hash"), _TEXT_KEYS, "left").mapInArrow(
        partial(_remove_repeated_passages, length=min_bytes), schema
    )
    return deduped.withColumnRenamed("id", id_col)


@materialize_result("findings")
def _analyze_duplication(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """Summarize duplication for each distinct text.

    ``copied`` flags exact duplicates, ``lone_phrases`` marks unique phrases, and ``lone_suffixes`` marks the unique
    suffixes among the remaining candidates.
    """
    span = Parser.for_matches_of(length).span
    phrases = texts.mapInArrow(partial(_parse, length=length), _PHRASES_SCHEMA)
    unique_phrases = materialize(
        _collect_bitmasks_per_text(_find_unique_phrases(phrases), "lone_phrases"),
        "lone-phrases",
    )

    parsed = texts.join(unique_phrases.hint("shuffle_hash"), _TEXT_KEYS, "left")
    blocks = materialize(
        parsed.mapInArrow(
            partial(_build_candidate_blocks, length=length), _BLOCKS_SCHEMA
        ),
        "suffix-blocks",
    )
    partitioned = _merged(
        _split_oversized_buckets(blocks, span, length, crowd).repartition("core")
    ).sortWithinPartitions("core")
    unique_suffixes = _collect_bitmasks_per_text(
        partitioned.mapInArrow(
            partial(_find_unique_suffixes, length=length), _BITMASKS_SCHEMA
        ),
        "lone_suffixes",
    )

    duplicate_flags = texts.groupBy(*_TEXT_KEYS).agg((F.count("*") > 1).alias("copied"))
    return duplicate_flags.join(unique_phrases, _TEXT_KEYS, "left").join(
        unique_suffixes, _TEXT_KEYS, "left"
    )


def _build_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(
        named(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("data")
    )

    def hash_slice(start: int, length: int) -> Column:
        return F.conv(F.substring(F.sha2("data", 256), start, length), 16, 10).cast(
            "long"
        )

    return texts.withColumns({"key": hash_slice(1, 15), "tag": hash_slice(16, 7)})


def _location_aggregates(repeats: Column) -> list[Column]:
    """Return aggregates for a group's location and whether it has several. Identical texts share locations."""
    has_multiple_locations = (F.min("key") != F.max("key")) | (
        F.min("place") != F.max("place")
    )
    return [
        F.min("key").alias("key"),
        F.min("place").alias("place"),
        (has_multiple_locations | repeats).alias("repeats"),
    ]


def _find_unique_phrases(phrases: DataFrame) -> DataFrame:
    """Return bitmasks of the phrases that occur at only one location, by phrase index within the text."""
    dictionary = phrases.groupBy("phrase").agg(*_location_aggregates(F.lit(False)))
    phrase_bits = dictionary.filter(~F.col("repeats")).selectExpr(
        "key", "place - place % 64 AS place", "shiftleft(1L, int(place % 64)) AS bit"
    )
    return phrase_bits.groupBy("key", "place").agg(F.bit_or("bit").alias("bits"))


def _collect_bitmasks_per_text(bitmasks: DataFrame, output_col: str) -> DataFrame:
    """Collect each text's bitmasks into a list. Bit ``i`` of a bitmask represents position ``at + i``."""
    bitmask = F.struct((F.col("place") % (1 << _POSITION_BITS)).alias("at"), "bits")
    tag = F.shiftright("place", _POSITION_BITS).alias("tag")
    return bitmasks.groupBy("key", tag).agg(F.collect_list(bitmask).alias(output_col))


def _merged(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("core", "reach", "data").agg(
        *_location_aggregates(F.max("repeats"))
    )


def _with_core_hash(blocks: DataFrame, width: int, length: int) -> DataFrame:
    """Add ``core``, a hash of the trigger distance binned by ``width`` and the bytes the bin's substrings all cover."""
    shared = F.col("data").substr(F.col("reach") % width + 1, F.lit(length - width + 1))
    return blocks.withColumn(
        "core", F.xxhash64(F.floor(F.col("reach") / width), shared)
    )


def _split_blocks(blocks: DataFrame, width: int, length: int) -> DataFrame:
    """Split blocks where the trigger distance (``reach`` for the first suffix) crosses a multiple of ``width``."""
    distance = F.col("reach")
    last_distance = distance - (F.length("data") - length)
    parts = blocks.withColumn(
        "nearest",
        F.explode(
            F.sequence(last_distance - last_distance % width, distance, F.lit(width))
        ),
    )
    first = F.least(distance, F.col("nearest") + (width - 1))
    last = F.greatest(last_distance, "nearest")
    data = F.col("data").substr(distance - first + 1, first - last + length)
    location = F.col("place") + distance - first
    return parts.select(
        "key",
        location.alias("place"),
        first.alias("reach"),
        data.alias("data"),
        "repeats",
    )


def _split_oversized_buckets(
    blocks: DataFrame, width: int, length: int, crowd: int
) -> DataFrame:
    """Split blocks until at most ``crowd`` share a ``core``, preserving the set of suffixes."""
    completed = []
    while width > 1:
        blocks = _with_core_hash(blocks, width, length)
        skewed_cores = materialize(
            blocks.groupBy("core").count().filter(F.col("count") > crowd),
            "crowded-cores",
        )
        if skewed_cores.isEmpty():
            return reduce(DataFrame.unionByName, completed, blocks)
        with_counts = join_lookup(blocks, skewed_cores, ["core"], "left")
        completed.append(with_counts.filter(F.col("count").isNull()).drop("count"))
        width = max(width // 8, 1)
        blocks = materialize(
            _split_blocks(_merged(with_counts.dropna(subset="count")), width, length),
            "narrowed-blocks",
        )
    return reduce(
        DataFrame.unionByName, completed, _merged(_with_core_hash(blocks, 1, length))
    )


class _CandidateRanges(NamedTuple):
    """For each trigger, the preceding start positions ``[first, last]`` of substrings that may repeat."""

    text: np.ndarray
    trigger: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _encode_locations(
    texts: pa.RecordBatch, rows: np.ndarray, positions: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "key": texts["key"].to_numpy()[rows],
        "place": texts["tag"].to_numpy()[rows] << _POSITION_BITS | positions,
    }


def _decode_bitmasks(bitmasks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position of every set bit in an array of bitmask lists."""
    base_positions, bits = (field.to_numpy() for field in bitmasks.flatten().flatten())
    mask_idx, bit_idx = np.divmod(
        np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")), 64
    )
    return list_parent_indices(bitmasks)[mask_idx], base_positions[mask_idx] + bit_idx


def _parse(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprint of each phrase between two triggers, with its text key and index within that text."""
    parser = Parser.for_matches_of(length)
    for texts in split_batches(batches, "data", _CHUNK_BYTES):
        data, offsets = flatten_bytes(texts["data"])
        hashes = rolling_hashes(data)
        triggers, text_idx = parser.triggers(hashes, offsets)
        start_idx = np.flatnonzero(text_idx[:-1] == text_idx[1:])
        prefix_sums = np.cumsum(hashes)
        fingerprints = (
            prefix_sums[triggers[start_idx + 1] + parser.span - 1]
            - prefix_sums[triggers[start_idx]]
            + hashes[triggers[start_idx]]
        )
        phrase_idx = start_idx - np.searchsorted(text_idx, text_idx[start_idx])
        yield pa.record_batch(
            {
                "phrase": fingerprints.view(np.int64),
                **_encode_locations(texts, text_idx[start_idx], phrase_idx),
            }
        )


def _find_candidate_ranges(texts: pa.RecordBatch, length: int) -> _CandidateRanges:
    """Find the substrings of ``length`` bytes that end within their text and before the next unique phrase ends."""
    parser = Parser.for_matches_of(length)
    data, offsets = flatten_bytes(texts["data"])
    triggers, text_idx = parser.triggers(rolling_hashes(data), offsets)
    rows, phrase_idx = _decode_bitmasks(texts["lone_phrases"])
    unique_idx = np.searchsorted(text_idx, rows) + phrase_idx
    ends = offsets[text_idx + 1]
    ends[unique_idx] = triggers[unique_idx + 1] + parser.window - 1
    first = np.maximum(np.append(0, triggers + 1)[:-1], offsets[text_idx])
    last = np.minimum(triggers, np.minimum.accumulate(ends[::-1])[::-1] - length)
    return _CandidateRanges(
        *(column[first <= last] for column in (text_idx, triggers, first, last))
    )


def _build_candidate_blocks(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the blocks that still need sorting. Duplicates within a text are emitted once, with ``repeats`` set."""
    for texts in split_batches(batches, "data", _CHUNK_BYTES):
        data, offsets = flatten_bytes(texts["data"])
        content, (text_idx, triggers, first, last) = (
            data.tobytes(),
            _find_candidate_ranges(texts, length),
        )
        spans = zip(text_idx.tolist(), first.tolist(), (last + length).tolist())
        blocks: dict[tuple[int, bytes], int] = {}
        first_occurrences = (
            blocks.setdefault((row, content[start:end]), i)
            for i, (row, start, end) in enumerate(spans)
        )
        distinct_idx, counts = np.unique(
            np.fromiter(first_occurrences, np.int64), return_counts=True
        )
        yield pa.record_batch(
            {
                **_encode_locations(
                    texts,
                    text_idx[distinct_idx],
                    (first - offsets[text_idx])[distinct_idx],
                ),
                "reach": (triggers - first)[distinct_idx].astype(np.int32),
                "data": pa.array([block for _, block in blocks], pa.binary()),
                "repeats": counts > 1,
            }
        )


def _find_unique_suffixes(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield bitmasks of suffixes whose first ``length`` bytes are unique. Expects distinct blocks sorted by core."""
    for blocks, bounds in rebatch_by_group(batches, ["core"]):
        all_repeat = np.logical_and.reduceat(
            blocks["repeats"].to_numpy(zero_copy_only=False), bounds[:-1]
        )
        blocks = blocks.filter(np.repeat(~all_repeat, np.diff(bounds)))
        bounds = find_run_bounds(blocks["core"].to_numpy())
        for first, last in chunk_by_size(
            np.diff(sizes_to_offsets(byte_lengths(blocks["data"]))[bounds]),
            _CHUNK_BYTES,
        ):
            yield _mark_unique_suffixes(blocks[bounds[first] : bounds[last]], length)


def _mark_unique_suffixes(blocks: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(blocks["data"])
    counts = np.diff(offsets) - length + 1
    suffixes = concat_ranges(offsets[:-1], counts)
    order = Parser.for_matches_of(length).suffix_order(data, offsets, suffixes)
    prefixes = sliding_window_view(data, length)[suffixes[order]]
    differs = np.pad(
        (prefixes[1:] != prefixes[:-1]).any(axis=1), 1, constant_values=True
    )
    is_unique = np.empty(len(suffixes), np.int64)
    is_unique[order] = differs[:-1] & differs[1:]
    bits = np.add.reduceat(
        is_unique << suffixes - np.repeat(offsets[:-1], counts),
        sizes_to_offsets(counts)[:-1],
    )
    bitmasks = pa.record_batch(
        {"key": blocks["key"], "place": blocks["place"], "bits": bits}
    )
    return bitmasks.filter(
        (bits != 0) & ~blocks["repeats"].to_numpy(zero_copy_only=False)
    )


def _find_repeat_starts(
    texts: pa.RecordBatch, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the start positions of repeated substrings."""
    repeats = np.zeros(offsets[-1], bool)
    candidates = _find_candidate_ranges(texts, length)
    repeats[concat_ranges(candidates.first, candidates.last - candidates.first + 1)] = (
        True
    )
    rows, positions = _decode_bitmasks(texts["lone_suffixes"])
    repeats[offsets[rows] + positions] = False
    is_duplicate = texts["copied"].to_numpy(zero_copy_only=False)
    repeats[
        concat_ranges(
            offsets[:-1][is_duplicate],
            np.maximum(np.diff(offsets)[is_duplicate] - length + 1, 0),
        )
    ] = True
    return np.flatnonzero(repeats)


def _remove_repeated_passages(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for texts in split_batches(batches, "data", _CHUNK_BYTES):
        data, offsets = flatten_bytes(texts["data"])
        repeat_starts = _find_repeat_starts(texts, offsets, length)
        text_idx = np.searchsorted(offsets, repeat_starts, "right") - 1
        span_bounds = find_run_bounds(
            text_idx, np.cumsum(np.diff(repeat_starts, prepend=0) > length)
        )
        start = repeat_starts[span_bounds[:-1]]
        end = repeat_starts[span_bounds[1:] - 1] + length
        text_idx = text_idx[span_bounds[:-1]]
        removed = pa.StructArray.from_arrays(
            [start - offsets[text_idx], end - offsets[text_idx]], ["start", "end"]
        )
        span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
        run_lengths = np.diff(
            np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        yield pa.record_batch(
            {
                "id": texts["id"],
                "n_bytes": np.diff(offsets),
                "removed": list_array(removed, span_offsets),
                "kept_bytes": binary_array(
                    data[keep_mask],
                    offsets - sizes_to_offsets(end - start)[span_offsets],
                ),
            }
        )
