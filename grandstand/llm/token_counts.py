"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. The Viterbi pass stores only the best
score and its token count at each position, so no lattice or backtracking is needed. Scores are accumulated in double
precision, where sums of a model's single-precision scores are exact and rounding cannot create ties. As in
SentencePiece and Hugging Face tokenizers, ties are broken in favour of the path with the longest final piece.
"""

import heapq
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.llm.frames import limit_arrow_batch_size, text_or_empty
from grandstand.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The tokenizers' whitespace marker, and their unknown-character penalty relative to the lowest piece score.
SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64


def mark_spaces(text: str) -> str:
    """Apply minimal normalisation: prefix non-empty text with a space and replace every space with ``SPACE``."""
    return SPACE + text.replace(" ", SPACE) if text else ""


@dataclass(frozen=True)
class UnigramModel:
    """Piece ``scores`` and the normalisation applied to a text before segmentation.

    With ``byte_fallback``, an out-of-vocabulary character counts as one token per byte. Otherwise, a run of such
    characters counts as a single unknown token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_spaces

    @classmethod
    def read(cls, path: str) -> "UnigramModel":
        """Load the pieces, scores and normalisation from a SentencePiece model file.

        Non-unigram models are also accepted. Counts then reflect the highest-scoring segmentation, which may
        differ from the one produced by the model's own algorithm.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        ids = range(model.get_piece_size())
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(
            scores, any(map(model.is_byte, ids)), lambda text: model.normalize(text)
        )


class TokenCounter:
    """Counts tokens for one model, with a bounded LRU cache of per-word counts."""

    def __init__(self, model: UnigramModel):
        self._model = model
        self._alphabet = frozenset(piece for piece in model.scores if len(piece) == 1)
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in model.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        # If no piece spans a word boundary, every path splits there and words can be counted independently.
        self._by_word = SPACE in self._alphabet and not any(
            SPACE in piece.lstrip(SPACE) for piece in model.scores
        )
        self._words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall
        self._remembered = lru_cache(_MAX_CACHED_WORDS)(self._viterbi)

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        normalized = self._model.normalize(text)
        words = self._words(normalized) if self._by_word else [normalized]
        if max(map(len, words), default=0) <= _MAX_CACHED_WORD_LENGTH:
            return sum(map(self._remembered, words))
        return sum(
            (
                self._viterbi(word)
                if len(word) > _MAX_CACHED_WORD_LENGTH
                else self._remembered(word)
            )
            for word in words
        )

    def _matches(self, word: str) -> Iterable[tuple[int, tuple[int, float, int]]]:
        """Return matches as ``(end, (length, score, n_tokens))``, ordered by inclusive end, then longest first."""
        vocab_matches = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return vocab_matches
        unknown_matches = (
            (
                i,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self._model.byte_fallback else 0,
                ),
            )
            for i, char in enumerate(word)
            if char not in self._alphabet
        )
        return heapq.merge(vocab_matches, unknown_matches, key=itemgetter(0))

    def _viterbi(self, word: str) -> int:
        # Index -1 is the start of the word. A 0-token match is an unknown character, counted only at the start of a run.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        last_match_tokens = [1] * len(best_scores)
        for end, (length, score, n_tokens) in self._matches(word):
            start = end - length
            if (path_score := best_scores[start] + score) > best_scores[end]:
                best_scores[end] = path_score
                counts[end] = counts[start] + (n_tokens or last_match_tokens[start])
                last_match_tokens[end] = n_tokens
        return counts[len(word) - 1]


def with_token_counts(
    docs: DataFrame,
    model: UnigramModel,
    text_col: str = "text",
    count_col: str = "n_tokens",
) -> DataFrame:
    """Add the token count of each full text as ``count_col``, replacing any existing column with that name.

    Null and empty texts have zero tokens, BOS and EOS tokens are excluded, and invalid UTF-8 is decoded as U+FFFD.
    Rows are counted independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    """

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(model)
        for texts in batches:
            yield pa.array(
                [
                    counter.count(text.as_py().decode(errors="replace"))
                    for text in texts
                ],
                pa.int64(),
            )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        count_col, count_tokens(text_or_empty(text_col).cast("binary"))
    )
