import random
import struct
from collections import Counter
from itertools import product

import pytest
import sentencepiece
from tokenizers.models import Unigram

from grandstand.llm import queries
from grandstand.llm.token_counts import (
    SPACE,
    TokenCounter,
    UnigramModel,
    with_token_counts,
)
from tests.llm.corpus import (
    collect_multiset,
    generate_text,
    read_stored_rows,
    make_docs_df,
)

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]


def make_reference_token_counter(model):
    min_score = min(model.scores.values())
    fallback_pieces = [(piece, min_score) for piece in ["<unk>", *BYTE_PIECES]]
    unigram = Unigram([*fallback_pieces, *model.scores.items()], 0, model.byte_fallback)
    return lambda text: len(unigram.tokenize(model.normalize(text or "")))


def serialize_unigram_model(scores, byte_fallback) -> bytes:
    """Serialize the piece scores as a SentencePiece unigram model in protobuf format."""

    def encode_field(tag, body):
        return bytes([tag, len(body)]) + body

    def encode_piece(text, score, piece_type):
        return encode_field(
            0x0A,
            encode_field(0x0A, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *[encode_piece(text, score, 1) for text, score in scores.items()],
    ]
    pieces += [encode_piece(text, 0, 6) for text in BYTE_PIECES if byte_fallback]
    return b"".join(pieces) + encode_field(
        0x12, bytes([0x18, 1, 0x98, 0x02, byte_fallback])
    )


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("across_words", [False, True])
def test_counts_with_tied_scores_match_sentencepiece_and_tokenizers(
    tmp_path, seed, byte_fallback, across_words
):
    rng = random.Random(seed)
    pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product(f"{SPACE}abé", repeat=size)
    ]
    pieces = [
        piece
        for piece in pieces
        if rng.random() < 0.4 and (across_words or SPACE not in piece.lstrip(SPACE))
    ]
    scores = {
        piece: -float(len(piece) + (rng.random() < 0.2))
        for piece in [SPACE, "a", "b", *pieces]
    }
    path = tmp_path / "ties.model"
    path.write_bytes(serialize_unigram_model(scores, byte_fallback))
    model = UnigramModel.read(str(path))
    assert (model.scores, model.byte_fallback) == (scores, byte_fallback)

    texts = [
        "".join(rng.choices("aaabbb é語", k=rng.randrange(90))) for _ in range(300)
    ]
    counts = list(map(TokenCounter(model).count, texts))
    assert counts == list(
        map(
            len,
            sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts),
        )
    )
    assert counts == list(map(make_reference_token_counter(model), texts))


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    scores = {
        SPACE: -1.0,
        "a": -1.0,
        "b": -9.0,
        "c": -1.0,
        "bc": -2.0,
        f"{SPACE}ab": -3.0,
    }
    assert TokenCounter(UnigramModel(scores)).count("abc") == 3


def test_edge_case_rows(spark, tokenizer_files):
    model = queries.load_unigram_model(tokenizer_files)
    rows = [
        (1, None),
        (2, ""),
        (3, "   "),
        (None, "twice\n"),
        (None, "twice\n"),
        (4, "\0𓀀 a  b"),
        (5, "ab" * 50_000),
    ]
    rows.append((6, generate_text(0, 100_000)))
    counts_df = with_token_counts(
        make_docs_df(spark, rows).selectExpr("*", "'mine' AS n_tokens"), model
    )
    count_reference_tokens = make_reference_token_counter(model)
    assert collect_multiset(counts_df.drop("text")) == Counter(
        (doc_id, count_reference_tokens(text)) for doc_id, text in rows
    )
    assert with_token_counts(make_docs_df(spark, []), model).isEmpty()


def test_query_matches_reference_tokenizer(spark, tables, tokenizer_files):
    count_reference_tokens = make_reference_token_counter(
        queries.load_unigram_model(tokenizer_files)
    )
    expected = Counter(
        (row["doc_id"], count_reference_tokens(row["text"]))
        for row in read_stored_rows(tables, "documents")
    )
    assert collect_multiset(queries.unigram_token_counts(spark, tables)) == expected
