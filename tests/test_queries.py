"""Compare each catalog query with its reference SQL on the recorded broadcast, edge-case data and empty tables."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from grandstand.queries import catalog, stated_sql
from grandstand.schemas import TABLE_SCHEMAS
from grandstand.session import session_settings
from tests.awkward import generate_edge_case_tables, write_tables
from tests.compare import assert_matches_sql
from tests.conditions import FORCE_SHUFFLE_SETTINGS, override_hot_key_threshold

QUERIES_WITH_SQL = [name for name in catalog() if stated_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in catalog() if not stated_sql(name)]
MAX_CONCURRENT_QUERIES = 5
QUERY_DOCS = Path(__file__).parents[1] / "docs" / "queries.md"


@pytest.fixture(scope="class")
def results(request, spark, folder) -> Iterator[dict[str, Future]]:
    """Run the test class's selected queries concurrently, since a single small query leaves most cores idle."""
    query_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), catalog()[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


class TestRecordedBroadcast:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tables) -> str:
        return tables

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, results, folder, name):
        assert assert_matches_sql(results[name].result(), stated_sql(name), folder) > 0


class TestEdgeCaseRows:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, spark, tmp_path_factory) -> Iterator[str]:
        with session_settings(
            spark, FORCE_SHUFFLE_SETTINGS
        ), override_hot_key_threshold(60):
            yield write_tables(
                tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
            )

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, results, folder, name):
        assert assert_matches_sql(results[name].result(), stated_sql(name), folder) > 0

    @pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
    def test_estimates_and_models_return_no_nulls(self, results, name):
        result = results[name].result()
        assert result.num_rows > 0 and not any(
            column.null_count for column in result.columns
        )


class TestHotKeys:
    """Test queries that have a separate hot-key plan, routing as many keys as possible through it."""

    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, spark, tmp_path_factory) -> Iterator[str]:
        with session_settings(
            spark, FORCE_SHUFFLE_SETTINGS
        ), override_hot_key_threshold(1):
            yield write_tables(
                tmp_path_factory.mktemp("flooded"), generate_edge_case_tables(seed=2)
            )

    @pytest.mark.parametrize(
        "name",
        [
            "audience_participation",
            "client_clock_skew",
            "cooldown_throttle",
            "count_update_increments",
            "emoji_transitions",
            "peak_user_rates",
            "trending_emoji",
        ],
    )
    def test_matches_sql(self, results, folder, name):
        assert assert_matches_sql(results[name].result(), stated_sql(name), folder) > 0


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, spark, tmp_path_factory) -> str:
        return write_tables(
            tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_SCHEMAS}
        )

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, results, folder, name):
        assert_matches_sql(results[name].result(), stated_sql(name), folder)

    @pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
    def test_estimates_and_models_are_empty(self, results, name):
        assert results[name].result().num_rows == 0

    @pytest.mark.parametrize("name", catalog())
    def test_columns_match_documentation(self, results, name):
        doc_match = re.search(
            rf"^### {name}$.*?^Columns: (.*?)$",
            QUERY_DOCS.read_text(),
            re.MULTILINE | re.DOTALL,
        )
        assert re.findall(r"\w+", doc_match[1]) == results[name].result().column_names
