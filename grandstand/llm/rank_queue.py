"""A bucket priority queue for small integer ranks, with one bucket per rank indexed by a hierarchical bitmap."""

import numpy as np

from grandstand.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WORD_BITS = 64


class RankQueue:
    """A min-priority queue of position arrays, keyed by ranks below ``num_ranks``.

    The bottom level has one bit per bucket, and each higher level one bit per word of the level below. Finding the
    lowest non-empty bucket takes one find-first-set per level (three for 262,144 ranks), regardless of queue size.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or num_ranks > 1:
            num_ranks = max(-(-num_ranks // _WORD_BITS), 1)
            self._levels.append([0] * num_ranks)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        """Add ``positions`` to the bucket for ``rank``."""
        bucket = self._buckets.setdefault(rank, [])
        bucket.append(positions)
        if len(bucket) == 1:
            for level in self._levels:
                rank, bit = divmod(rank, _WORD_BITS)
                level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))
