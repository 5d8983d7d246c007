import os
from urllib.parse import urlparse

import pytest

from grandstand.llm.frames import materialize, materialize_result
from grandstand.llm.minhash_dedup import drop_near_duplicates
from grandstand.llm.passage_dedup import remove_repeated_passages
from tests.llm.corpus import (
    collect_multiset,
    replace_random_words,
    generate_text,
    make_docs_df,
)


def is_there(table) -> bool:
    return all(
        os.path.exists(urlparse(file_uri).path) for file_uri in table.inputFiles()
    )


def test_keeps_only_outermost_result_and_cleans_up_on_failure(spark):
    intermediate_dfs = []

    @materialize_result("inner")
    def inner():
        intermediate_dfs.append(materialize(spark.range(5), "step"))
        return intermediate_dfs[-1].filter("id > 1")

    @materialize_result("outer")
    def outer(condition):
        intermediate_dfs.append(inner())
        return intermediate_dfs[-1].filter(condition)

    existing_df = materialize(spark.range(1), "given")
    result_df = outer("id < 4")
    with pytest.raises(Exception, match="made-up failure"):
        outer("raise_error('made-up failure') IS NULL")
    assert (
        collect_multiset(result_df) == {(2,): 1, (3,): 1}
        and is_there(existing_df)
        and not any(map(is_there, intermediate_dfs))
    )


@pytest.mark.parametrize("operator", [drop_near_duplicates, remove_repeated_passages])
def test_results_survive_shuffle_file_loss(spark, scattered, operator):
    result_df = operator(
        make_docs_df(
            spark,
            [
                (i, replace_random_words(generate_text(i % 9, 200), 1, i))
                for i in range(30)
            ],
        )
    )
    expected = sorted(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected
