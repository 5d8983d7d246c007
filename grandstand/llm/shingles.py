"""Word shingle sets, MinHash signatures and intersection sizes for a batch of texts."""

import hashlib
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from grandstand.llm.batches import (
    byte_lengths,
    list_parent_indices,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_run_bounds,
    mix_hash64,
)
from grandstand.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Process texts in chunks that fit in the CPU cache.
CHUNK_BYTES = 1 << 19


@dataclass
class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct shingles, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ASCII-lowercased shingles of ``width`` words. Shorter texts yield one shingle, and empty texts none."""
        shingle_sets = [
            shingle_set
            for start, end in chunk_by_size(byte_lengths(texts), CHUNK_BYTES)
            for shingle_set in _distinct_shingles(texts[start:end], width)
        ]
        return cls(
            np.concatenate(shingle_sets),
            sizes_to_offsets([len(shingle_set) for shingle_set in shingle_sets]),
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 16-byte digest of each set, for detecting identical sets."""
        return [
            hashlib.sha256(self.hashes[start:end]).digest()[:16]
            for start, end in pairwise(self.offsets)
        ]

    def signatures(self, num_perm: int) -> np.ndarray:
        """Return one MinHash row per set: a hash of its minimum under each of ``num_perm`` fixed permutations."""
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        min_hashes = np.zeros((num_perm, len(non_empty)), np.uint64)
        permuted = np.empty_like(self.hashes)
        for i, multiplier in enumerate(
            mix_hash64(np.arange(1, num_perm + 1, dtype=np.uint64)) | np.uint64(1)
        ):
            min_hashes[i, non_empty] = np.minimum.reduceat(
                np.multiply(self.hashes, multiplier, out=permuted), starts
            )
        return mix_hash64(np.ascontiguousarray(min_hashes.T))

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of non-empty sets. Expects pairs to be grouped by ``left``."""
        shingle_ids, in_left_set = self._numbered
        intersection_sizes = np.zeros(len(left), np.int64)
        for start, end in pairwise(find_run_bounds(left)):
            left_shingles = shingle_ids[
                self.offsets[left[start]] : self.offsets[left[start] + 1]
            ]
            right_rows = right[start:end]
            in_left_set[left_shingles] = True
            is_shared = in_left_set[
                shingle_ids[
                    concat_ranges(self.offsets[right_rows], self.sizes[right_rows])
                ]
            ]
            intersection_sizes[start:end] = np.add.reduceat(
                is_shared, sizes_to_offsets(self.sizes[right_rows])[:-1], dtype=np.int32
            )
            in_left_set[left_shingles] = False
        return intersection_sizes

    @cached_property
    def _numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encoded shingle IDs, and an all-false membership mask indexed by ID."""
        encoded = pa.array(self.hashes).dictionary_encode()
        return encoded.indices.to_numpy(), np.zeros(len(encoded.dictionary), bool)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every word."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    encoded = words.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    non_empty = byte_lengths(words) > 0
    return (
        vocab_hashes[encoded.indices.to_numpy()[non_empty]],
        list_parent_indices(word_lists)[non_empty],
    )


def _distinct_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    word_hashes, row_indices = _word_hashes(texts)
    word_counts = np.bincount(row_indices, minlength=len(texts))
    # Zero-pad after each text so that a text shorter than the width still forms one shingle.
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + width * row_indices] = word_hashes
    shingles = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        shingles = mix_hash64(shingles ^ padded[shift : shift - width])
    starts = sizes_to_offsets(word_counts + width)[:-1]
    lengths = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + length])
        for start, length in zip(starts, lengths)
    )
    return [hashes[find_run_bounds(hashes)[:-1]] for hashes in sorted_shingles]
