"""Suffix sorting by prefix-free parsing (Boucher et al., "Prefix-Free Parsing for Building Big BWTs", 2019).

A window of text is a *trigger* if its minimum rolling hash is at either end. This depends only on the window's bytes,
but still bounds the gap between consecutive triggers. A *phrase* runs from one trigger to the end of the next.
Phrase suffixes that include the final trigger form a prefix-free set. Two suffixes of the text can therefore be
ordered by the remainder of their first phrase (a suffix of the dictionary), with ties broken by the phrases that
follow (a suffix of the parse). Repeated text is compared only once.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from grandstand.llm.batches import mix_hash64
from grandstand.session import register_pickle_by_value

register_pickle_by_value(__name__)

_HASH_WINDOW_BYTES = 8

# Ensures that the suffixes between consecutive triggers fit in a 64-bit mask and a phrase's length fits in a byte.
MAX_SPAN = 64


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Hash the eight-byte window starting at each position."""
    padded = np.concatenate([data, np.zeros(_HASH_WINDOW_BYTES, np.uint8)])
    return mix_hash64(np.ndarray(len(data), "<u8", padded, strides=(1,)))


@dataclass(frozen=True)
class Parser:
    """Prefix-free parser over windows of ``span`` rolling hashes. Triggers are less than ``span`` bytes apart."""

    span: int

    @classmethod
    def for_matches_of(cls, length: int) -> "Parser":
        """Return the coarsest parser for which every substring of ``length`` bytes contains a complete phrase."""
        if length < 10:
            raise ValueError("Matches must be at least 10 bytes long")
        return cls(min((length - 4) // 3, MAX_SPAN))

    @property
    def window(self) -> int:
        """The length of a trigger in bytes."""
        return self.span + _HASH_WINDOW_BYTES - 1

    def triggers(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of each trigger, for texts delimited by ``offsets``."""
        window_min = keys = (hashes >> np.uint64(32)).astype(np.uint32)
        width = 1
        while width < self.span:
            step = min(width, self.span - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        positions = np.flatnonzero(
            (window_min == keys[: len(window_min)])
            | (window_min == keys[self.span - 1 :])
        )
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + self.window <= offsets[text_idx + 1]
        return positions[in_bounds], text_idx[in_bounds]

    def suffix_order(
        self, data: np.ndarray, offsets: np.ndarray, suffixes: np.ndarray
    ) -> np.ndarray:
        """Return the permutation that sorts the suffixes starting at ``suffixes``. Each ends at its text boundary."""
        triggers, text_idx = self.triggers(rolling_hashes(data), offsets)
        trigger_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
        starts = np.insert(triggers, trigger_offsets[:-1], offsets[:-1])
        ends = np.insert(triggers + self.window, trigger_offsets[1:], offsets[1:])
        phrase_offsets = trigger_offsets + np.arange(len(offsets))
        remaining_phrases = (
            np.repeat(phrase_offsets[1:], np.diff(phrase_offsets))
            - np.arange(len(starts))
            - 1
        )

        parse = _string_ranks(data, starts, ends)
        phrase_idx = (
            np.searchsorted(triggers, suffixes)
            + np.searchsorted(offsets, suffixes, "right")
            - 1
        )
        dictionary_keys = parse[phrase_idx] << 8 | suffixes - starts[phrase_idx]
        _, distinct_idx, inverse = np.unique(
            dictionary_keys, return_index=True, return_inverse=True
        )
        dictionary_ranks = _string_ranks(
            data, suffixes[distinct_idx], ends[phrase_idx[distinct_idx]]
        )[inverse]
        parse_ranks = _shifted_ranks(
            _suffix_ranks(parse, remaining_phrases), remaining_phrases, 1
        )[phrase_idx]
        return np.argsort(dictionary_ranks * (len(parse) + 1) + parse_ranks)


def _string_ranks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the dense rank of each short slice of ``data`` in lexicographic byte order."""
    lengths = (ends - starts).astype(np.uint8)
    width = int(lengths.max(initial=0)) + 1
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows *= np.arange(width, dtype=np.uint8) < lengths[:, None]
    # Store the length in the last byte to distinguish padding from real zero bytes.
    rows[:, -1] = lengths
    return np.unique(rows.view(f"V{width}").ravel(), return_inverse=True)[1]


def _shifted_ranks(
    ranks: np.ndarray, remaining_phrases: np.ndarray, step: int
) -> np.ndarray:
    """Return one plus the rank ``step`` phrases ahead, or 0 if that is past the end of the text."""
    return np.where(remaining_phrases >= step, np.roll(ranks, -step) + 1, 0)


def _suffix_ranks(parse: np.ndarray, remaining_phrases: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of the parse by prefix doubling. Equal suffixes share a rank."""
    ranks, step = parse, 1
    while step <= remaining_phrases.max(initial=0):
        ranks = np.unique(
            ranks * (len(parse) + 1) + _shifted_ranks(ranks, remaining_phrases, step),
            return_inverse=True,
        )[1]
        step *= 2
    return ranks
