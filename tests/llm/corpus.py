"""Synthetic text generators and shared helpers for the corpus tests."""

import random
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from grandstand.session import create_local_df
from grandstand.sources.tables import table_path

_SYLLABLES = "ba ken lo mi ra sto the un ver wil ze ing or ta qui dé".split()

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "id",
    "row",
    "key",
    "node",
    "group",
    "cell",
    "digest",
    "range",
    "names",
    "data",
    "a.b",
    "size",
    "kept",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate multi-line text of synthetic sentences, different for every seed."""
    rng = random.Random(seed)
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator.startswith(".")
    return "".join(parts).strip()


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = "".join(rng.choices(_SYLLABLES, k=3))
    return " ".join(words)


def make_docs_df(spark, rows) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_local_df(spark, list(rows), "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CLASHING_COLUMNS])


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def read_stored_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(folder, table_name)).to_pylist()


def assert_columns_match_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``result_df`` matches the DuckDB query ``sql`` on the columns that the query returns."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.read_parquet(table_path(folder, name)).create_view(name)
    expected = connection.sql(sql)
    assert collect_multiset(result_df.select(*expected.columns)) == Counter(
        expected.fetchall()
    )


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
