import hashlib
import random
import struct
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from grandstand.llm import queries
from grandstand.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from grandstand.llm.rank_queue import RankQueue
from grandstand.session import create_local_df
from tests.llm.corpus import (
    collect_multiset,
    generate_text,
    read_stored_rows,
    make_docs_df,
)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_files):
    return queries.load_byte_vocabulary(tokenizer_files)


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(vocabulary, texts, pattern=SPLIT_PATTERN):
    reference_encode = make_tiktoken_encoder(vocabulary.ranks, pattern)
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    mismatches = [
        text[:40]
        for text, ids in zip(texts, encoded, strict=True)
        if ids != reference_encode(text)
    ]
    assert not mismatches[:5], len(mismatches)


@pytest.mark.parametrize("ranks", [1, 64, 65, 4_097, 300_000])
def test_rank_queue_pops_buckets_in_ascending_rank_order(ranks):
    rng = random.Random(ranks)
    queue = RankQueue(ranks)
    expected_buckets = {}
    for position in range(2_000):
        rank = rng.choice([0, ranks - 1, rng.randrange(ranks)])
        queue.push(rank, np.array([position]))
        expected_buckets.setdefault(rank, []).append(position)
        while expected_buckets and (rng.random() < 0.3 or position == 1_999):
            rank, positions = queue.pop()
            assert rank == min(
                expected_buckets
            ) and positions.tolist() == expected_buckets.pop(rank)
        assert bool(queue) == bool(expected_buckets)


def test_edge_cases_and_long_pre_tokens_match_tiktoken(vocabulary):
    rng = random.Random(0)
    texts = [
        "",
        "it's 'LL we'd",
        "a  b \n\n c\t",
        "<|endoftext|>",
        "\0\x1c\x1f\x85\xa0\u2028 x",
        "日本語 😀 e\u0301 ½٣",
    ]
    texts += [char * length for char in "a-. \n0=*é" for length in (2, 3, 7, 64, 999)]
    texts += [
        "a" * 100_001,
        "".join(rng.choices("etaoinshr", k=50_000)),
        "".join(rng.choices("-=._", k=20_000)),
    ]
    assert_matches_tiktoken(vocabulary, texts)


def test_unicode_pre_tokenization_matches_tiktoken(vocabulary):
    code_points = [
        code_point
        for code_point in [*range(0x34000), *range(0xE0000, 0xE0200)]
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_tiktoken(
        vocabulary,
        [f"{chr(code_point)}'s\n\n{chr(code_point)}" for code_point in code_points],
    )


@pytest.mark.parametrize("seed", range(12))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for length in (2, 3, 4)
        for letters in product(b"abc", repeat=length)
        if rng.random() < 0.7
    ]
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([byte]) for byte in range(256)] + tokens)
    }
    texts = ["".join(rng.choices("aaabbc ", k=rng.randrange(60))) for _ in range(300)]
    assert_matches_tiktoken(Vocabulary(ranks, r"(\S+)|\s"), texts, r"(\S+)|\s")


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "twice"),
        (None, "twice"),
        (3, generate_text(0, 200_000)),
    ]
    docs_df = make_docs_df(spark, rows).selectExpr("*", "'mine' AS ids", "1 AS decoded")
    result_df = decode_ids(encode_texts(docs_df, vocabulary), vocabulary)
    assert result_df.columns == docs_df.columns
    assert collect_multiset(
        result_df.selectExpr("doc_id", "string(decoded)")
    ) == Counter((doc_id, text or "") for doc_id, text in rows)
    assert decode_ids(
        encode_texts(make_docs_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [], [64, 65], [64, None], [-1], [50_256], [1 << 40]]
    decoded_df = decode_ids(
        create_local_df(spark, [(ids,) for ids in id_lists], "ids array<long>"),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        b"",
        b"ab",
        None,
        None,
        None,
        None,
    ]


def test_round_trip_query_matches_tiktoken(spark, tables, vocabulary):
    reference_encode = make_tiktoken_encoder(vocabulary.ranks)
    expected = Counter()
    for row in read_stored_rows(tables, "documents"):
        ids = reference_encode(row["text"] or "")
        hash_inputs = struct.pack(f"<{len(ids)}I", *ids), (row["text"] or "").encode()
        expected[
            row["doc_id"],
            len(ids),
            *[hashlib.sha256(data).hexdigest() for data in hash_inputs],
        ] += 1
    assert collect_multiset(queries.bpe_round_trip(spark, tables)) == expected
