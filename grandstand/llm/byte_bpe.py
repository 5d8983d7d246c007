"""Byte-level BPE encoding and decoding that matches tiktoken's output.

The distinct pre-tokens of many texts are concatenated into one linked list of symbols. Each adjacent pair is queued
in a ``RankQueue`` by merge rank. Each step pops the lowest-rank bucket, skips entries made stale by earlier merges,
and merges the rest at once. Nothing is rescanned, so a pre-token of a million bytes costs about as much as a million
bytes of short pre-tokens. Encoding and decoding both work row by row and need no shuffle.
"""

import base64
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.llm.batches import (
    byte_lengths,
    list_array,
    sizes_to_offsets,
    chunk_by_size,
    find_run_bounds,
)
from grandstand.llm.frames import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    named,
    text_or_empty,
)
from grandstand.llm.rank_queue import RankQueue
from grandstand.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenisation pattern for GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNASSIGNED_CHAR = "\uffff"


class Vocabulary:
    """A BPE vocabulary whose ranks are also its token ids. Tokens never span the boundaries set by ``pattern``."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.nothing = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = pattern
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (1 << 62, self.nothing)]
        ).T.copy()
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(self.nothing + 1)], pa.binary()
        )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        """Return the merge rank of each token pair, or the ``nothing`` sentinel if the pair cannot be merged."""
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._merged[indices], self.nothing
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null UTF-8 texts as lists of token ids."""
        chunks = [
            self._encode(texts[start:end])
            for start, end in chunk_by_size(byte_lengths(texts), BATCH_BYTES)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or has a null or unknown id."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        chunks = []
        for start, end in chunk_by_size(lengths, BATCH_BYTES // 8):
            flat_ids = ids[start:end].flatten().fill_null(-1).to_numpy()
            tokens = self._tokens.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < self.nothing), flat_ids, self.nothing
                )
            )
            chunks.append(
                pc.binary_join(
                    list_array(tokens, sizes_to_offsets(lengths[start:end])), b""
                )
            )
        return pc.if_else(
            ids.is_valid(), pa.chunked_array(chunks, pa.binary()).combine_chunks(), None
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        pieces, sequences = _pre_tokenize(texts, self._pattern)
        encoded_pieces = _SymbolList(self, pieces).merge_all()
        encoded = encoded_pieces.take(np.concatenate(sequences))
        return list_array(
            encoded.values,
            encoded.offsets.to_numpy()[
                sizes_to_offsets([len(seq) for seq in sequences])
            ],
        )


def _pre_tokenize(
    texts: pa.Array, split_pattern: str
) -> tuple[list[bytes], list[np.ndarray]]:
    """Return the distinct pre-tokens in ``texts``, and each text as a sequence of indices into them."""
    pattern = regex.compile(split_pattern)

    def dictionary_encode(
        split: Callable[[str], list[str]],
    ) -> tuple[list[bytes], list[np.ndarray]]:
        piece_to_index = defaultdict(count().__next__)
        decoded = (
            text.as_py().decode(errors="replace")
            for text in texts.cast(pa.large_binary())
        )
        sequences = [
            np.fromiter(map(piece_to_index.__getitem__, split(text)), np.int32)
            for text in decoded
        ]
        return [piece.encode() for piece in piece_to_index], sequences

    def split_with_placeholders(placeholders: dict[int, str], text: str) -> list[str]:
        return [
            text[match.start() : match.end()]
            for match in pattern.finditer(text.translate(placeholders))
        ]

    pieces, sequences = dictionary_encode(
        partial(split_with_placeholders, {}) if pattern.groups else pattern.findall
    )
    if unsupported := _find_unsupported_chars(b"".join(pieces).decode()):
        return dictionary_encode(
            partial(
                split_with_placeholders,
                dict.fromkeys(map(ord, unsupported), _UNASSIGNED_CHAR),
            )
        )
    return pieces, sequences


def _find_unsupported_chars(text: str) -> list[str]:
    """Return the letters and digits that only the regex module recognises.

    It uses a newer Unicode version than Arrow and tiktoken.
    """
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(set(text))), pa.string()
    )
    return alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()


class _SymbolList:
    """Pre-tokens stored in one doubly linked list. A final sentinel node marks all their ends and never merges."""

    def __init__(self, vocabulary: Vocabulary, pieces: list[bytes]):
        self._vocabulary = vocabulary
        self._nothing = vocabulary.nothing
        # A pre-token found in the vocabulary maps directly to that token, regardless of what merging would produce.
        direct_ids = np.array(
            [vocabulary.ranks.get(piece, -1) for piece in pieces], np.int32
        )
        pieces = [
            piece if token_id < 0 else piece[:1]
            for piece, token_id in zip(pieces, direct_ids.tolist())
        ]
        self._offsets = sizes_to_offsets([len(piece) for piece in pieces])
        end = int(self._offsets[-1])
        self._symbol = vocabulary.byte_ids[
            np.frombuffer(b"".join([*pieces, b"\0"]), np.uint8)
        ]
        self._symbol[self._offsets[:-1][direct_ids >= 0]] = direct_ids[direct_ids >= 0]
        self._symbol[end] = self._nothing
        self._piece = np.repeat(
            np.arange(len(pieces), dtype=np.int32), np.diff(self._offsets)
        )
        self._before = np.arange(-1, end, dtype=np.int32)
        self._after = np.arange(1, end + 2, dtype=np.int32)
        self._before[self._offsets] = self._after[self._offsets - 1] = end
        self._waiting_for = np.full(end + 1, self._nothing, np.int32)
        self._queue = RankQueue(self._nothing)
        for positions in np.array_split(
            np.arange(end, dtype=np.int32), 1 + (end >> 18)
        ):
            self._enqueue(positions)

    def merge_all(self) -> pa.Array:
        """Apply merges in ascending rank order, left to right within a rank, and return each pre-token's ids."""
        while self._queue:
            rank, positions = self._queue.pop()
            positions = positions[self._waiting_for[positions] == rank]
            if len(positions):
                positions.sort()
                self._merge(rank, self._in_turn(rank, positions))
        remaining = np.flatnonzero(self._symbol != self._nothing)
        return list_array(
            self._symbol[remaining], remaining.searchsorted(self._offsets)
        )

    def _enqueue(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.merge_ranks(
            self._symbol[positions], self._symbol[self._after[positions]]
        )
        self._waiting_for[positions] = ranks
        entries = (ranks << 32 | positions)[ranks != self._nothing]
        if len(entries):
            entries.sort()
            ranks = entries >> 32
            positions = entries.astype(np.int32)
            for start, end in pairwise(find_run_bounds(ranks).tolist()):
                self._queue.push(int(ranks[start]), positions[start:end])

    def _in_turn(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Select the pairs in a sorted bucket that can merge now, preserving left-to-right order in each pre-token."""
        same_piece_as_next = self._piece[positions[:-1]] == self._piece[positions[1:]]
        if not same_piece_as_next.any():
            return positions
        if self._opens_lower_rank(rank, positions[:-1][same_piece_as_next]):
            self._queue.push(rank, positions[1:][same_piece_as_next])
            return positions[np.append(True, ~same_piece_as_next)]
        # Pairs overlap in a run like "aaaa", so every second pair is consumed by the preceding merge.
        index = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            index * np.append(True, self._after[positions[:-1]] != positions[1:])
        )
        return positions[(index - run_start) % 2 == 0]

    def _opens_lower_rank(self, rank: int, positions: np.ndarray) -> bool:
        """Check whether any of these merges creates a lower-rank pair, which must merge before the next at ``rank``."""
        following = self._after[self._after[positions]]
        next_merged_ids = np.where(
            self._waiting_for[following] == rank, rank, self._nothing
        )
        left_ranks = self._vocabulary.merge_ranks(
            self._symbol[self._before[positions]], rank
        )
        right_ranks = self._vocabulary.merge_ranks(
            rank, np.concatenate([self._symbol[following], next_merged_ids])
        )
        return min(left_ranks.min(), right_ranks.min()) < rank

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._after[positions]
        self._symbol[right_positions] = self._waiting_for[right_positions] = (
            self._nothing
        )
        self._symbol[positions] = rank
        self._after[positions] = following = self._after[right_positions]
        self._before[following] = positions
        preceding = self._before[positions]
        self._enqueue(
            np.concatenate(
                [
                    positions,
                    preceding[:1],
                    preceding[1:][preceding[1:] != positions[:-1]],
                ]
            )
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add the token ids of each full text as ``ids_col``, replacing any existing column with that name.

    Null and empty texts produce an empty list. Special-token strings are treated as ordinary text, and invalid UTF-8
    is replaced with U+FFFD. Rows are encoded independently, so duplicates are preserved and empty input stays empty.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encode_udf = F.arrow_udf(lambda texts: vocabulary.encode(texts), "array<int>")
    # Mark the UDF nondeterministic so Spark does not inline it into every downstream expression that reads the ids.
    return docs.withColumn(
        ids_col, encode_udf.asNondeterministic()(text_or_empty(text_col).cast("binary"))
    )


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids into ``bytes_col``, replacing any existing column with that name.

    An empty list decodes to empty bytes. A null list, or one with a null or unknown id, decodes to null.
    """
    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(
        bytes_col,
        F.arrow_udf(lambda ids: vocabulary.decode(ids), "binary")(named(ids_col)),
    )
