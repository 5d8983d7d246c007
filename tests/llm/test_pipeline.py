from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from grandstand.llm import queries
from grandstand.llm.frames import materialize
from grandstand.session import create_local_df
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_clashing_columns,
    split_words,
)

pytestmark = pytest.mark.usefixtures("tokenizer_files")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs_df):
    stage_dfs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(stage(spark, stage_dfs[-1] if stage_dfs else docs_df, ""), name)
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_stage_processes_previous_stage_output(spark):
    # The email address and low-quality documents are synthetic test data.
    email = "someone@example.com"
    valid_rows = [
        (i, generate_text(i, 200), "en", "abc"[i % 3], None) for i in range(60)
    ]
    valid_rows += [
        (60, f"{generate_text(60, 200)} {email}", "en", "a", 0),
        (None, generate_text(61), None, None, None),
    ]
    valid_rows += [(62, generate_text(62, 10_000), "en", "b", None)]
    duplicate_rows = [
        valid_rows[0],
        (70, valid_rows[1][1], "fr", "c", None),
        (71, replace_random_words(valid_rows[2][1], 2, 0), "en", "c", None),
    ]
    low_quality_rows = [
        (80, None, None, None, None),
        (81, "", "en", "a", 0),
        (82, generate_text(82).replace(" ", "### "), "en", "a", 1),
    ]
    docs_df = with_clashing_columns(
        create_local_df(spark, valid_rows + duplicate_rows + low_quality_rows, SCHEMA)
    )
    filtered, deduplicated, anonymized, mixed, encoded = run_stages(spark, docs_df)

    assert Counter(row.doc_id for row in filtered) == Counter(
        row[0] for row in valid_rows + duplicate_rows
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        row[0] for row in valid_rows
    )
    text_by_id = {row.doc_id: row.text for row in anonymized}
    assert [row[0] for row in valid_rows if text_by_id[row[0]] != row[1]] == [
        60
    ] and email not in text_by_id[60]

    word_counts = Counter()
    for row in mixed:
        assert text_by_id[row.doc_id].startswith(row.text) and row.n_chars == len(
            row.text
        )
        word_counts[row.source] += len(split_words(row.text))
    assert (
        word_counts["a"] == 3 * 4_201
        and word_counts[None] == 3 * 120
        and abs(word_counts["b"] - 2 * word_counts["c"]) <= 2
    )

    decoded = (
        queries.load_byte_vocabulary()
        .decode(pa.array([row.ids for row in encoded]))
        .to_pylist()
    )
    assert Counter(decoded) == Counter(row.text.encode() for row in mixed)
    assert all(row.n_tokens == len(row.ids) and row.kept == "mine" for row in encoded)


def test_empty_input(spark, tmp_path):
    create_local_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
