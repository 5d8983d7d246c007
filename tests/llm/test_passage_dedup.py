import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grandstand.llm import queries
from grandstand.llm.batches import sizes_to_offsets
from grandstand.llm.passage_dedup import remove_repeated_passages
from grandstand.llm.prefix_free import Parser, rolling_hashes
from tests.llm.corpus import (
    collect_multiset,
    replace_random_words,
    generate_text,
    read_stored_rows,
    make_docs_df,
    with_clashing_columns,
)

PARTS = [b"a", b"b", b"\0", b"\xff", b"abab", b"\0" * 9, b"the same old words"]
repetitive_parts_strategy = st.lists(st.sampled_from(PARTS), max_size=40)


def brute_force_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[pos : pos + length]
        for _, data in texts
        for pos in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if window_counts[data[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_equals_brute_force(docs_df, rows, length, **options):
    result_rows = remove_repeated_passages(docs_df, length, **options).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result_rows
    )
    assert actual == Counter(brute_force_dedup(rows, length))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(repetitive_parts_strategy.map(b"".join), min_size=1, max_size=4),
    st.integers(2, 9),
)
def test_suffix_order_sorts_all_suffixes(texts, span):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets([len(text) for text in texts])
    suffixes = [text[pos:] for text in texts for pos in range(len(text))]
    order = Parser(span).suffix_order(data, offsets, np.arange(len(data)))
    assert [suffixes[pos] for pos in order] == sorted(suffixes)


def test_trigger_gaps_are_smaller_than_span():
    data = np.frombuffer(
        (generate_text(0, 5_000) + "a" * 500 + "xyz" * 200).encode(), np.uint8
    )
    parser = Parser.for_matches_of(200)
    positions, _ = parser.triggers(rolling_hashes(data), np.array([0, len(data)]))
    assert np.diff(positions, prepend=-1).max() < parser.span


@pytest.mark.parametrize("length", [23, 200])
def test_dedup_matches_brute_force_when_large_groups_are_split(
    spark, scattered, length
):
    rng = random.Random(length)
    shared_text = generate_text(0, 90)
    excerpts = [
        shared_text[rng.randrange(40) : -rng.randrange(1, 40)] for _ in range(59)
    ]
    texts = [
        generate_text(seed, 20) + excerpt + generate_text(1_000 + seed, 20)
        for seed, excerpt in enumerate(excerpts, 1)
    ]
    texts += [
        replace_random_words(generate_text(100, 400), 6, seed) for seed in range(5)
    ]
    texts += [
        "".join(rng.choices(["ab", "ab", "ab", "ab" * 30, "c"], k=40)) for _ in range(8)
    ]
    for size in (length - 1, length, length + 1):
        passage = rng.randbytes(length).hex()[:size]
        texts += [f"<{passage}>", f"[{passage}]", passage]
    rows = list(enumerate(texts))
    assert_equals_brute_force(make_docs_df(spark, rows), rows, length, crowd=2)


def test_edge_case_rows(spark):
    split_text = generate_text(1, 50)[:300]
    repeated_text = generate_text(2, 60)
    long_text = generate_text(3, 60_000)
    texts = [
        None,
        "",
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "\0" * 900,
        "é" * 150,
        "è" * 100 + "é",
        split_text,
    ]
    texts += [
        split_text[:150],
        split_text[150:],
        f"{repeated_text} and again {repeated_text}",
        long_text + repeated_text[:250],
        repeated_text[:200] + split_text[:200],
    ]
    rows = [
        *enumerate(texts),
        (70, generate_text(4)),
        (70, generate_text(4)),
        (70, generate_text(5)),
        (None, generate_text(6)),
        (None, generate_text(6) + "!"),
    ]
    assert_equals_brute_force(
        with_clashing_columns(make_docs_df(spark, rows)), rows, 200
    )


def test_empty_input(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_tables, "documents")
    ]
    expected = Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(rows, 200)
    )
    assert collect_multiset(queries.repeated_passages(spark, small_tables)) == expected
