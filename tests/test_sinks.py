import json
import os
from contextlib import closing

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from grandstand.folders import Folder
from grandstand.session import create_local_df
from grandstand.sinks.tables import (
    RETENTION_SETTING,
    AppendTable,
    KeyedTable,
    SnapshotTable,
)
from grandstand.sinks.writers import ExportSink, JsonLinesWriter
from grandstand.streaming.drill import FailingWriter
from tests.rows import collect_multiset, of

SCHEMA = "key int, amount bigint"


def make_amounts_df(spark, *rows):
    return create_local_df(spark, rows, SCHEMA)


def make_failing_df(spark):
    """Return a two-partition DataFrame for which one write task succeeds and the other fails."""
    amount = F.when(F.col("id") == 3, F.raise_error("made-up failure")).otherwise(
        F.col("id")
    )
    return spark.range(4, numPartitions=2).select(
        F.col("id").cast("int").alias("key"), amount.alias("amount")
    )


def balances(path) -> KeyedTable:
    def sum_by_key(df):
        return (
            df.groupBy("key").agg(F.sum("amount").alias("amount")).filter("amount <> 0")
        )

    return KeyedTable(str(path), SCHEMA, sum_by_key)


def test_folder_listing_handles_special_characters_and_skips_hidden_entries(
    spark, tmp_path
):
    folder = Folder(spark, f"{tmp_path}/odd, {{place}} 100%/")
    assert folder.names() == folder.create().names() == []
    for name in ("b,", "a, b", "é %20}", "_hidden", ".hidden"):
        (folder / name).create()
    assert folder.names() == ["a, b", "b,", "é %20}"]


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(f"{tmp_path}/table")
    assert table.read(spark, SCHEMA).count() == 0
    for label, row in [("a", (1, 1)), ("b", (2, 2)), ("a", (1, 1))]:
        table.append(make_amounts_df(spark, row), label)
    assert collect_multiset(table.read(spark)) == of((1, 1), (2, 2))


@pytest.mark.parametrize("label", ["../up", "_hidden", "a/b", "x=1", ""])
def test_append_rejects_labels_that_are_unsafe_directory_names(spark, tmp_path, label):
    with pytest.raises(ValueError):
        AppendTable(f"{tmp_path}/table").append(make_amounts_df(spark), label)


@pytest.mark.parametrize(
    "kind, method",
    [(AppendTable, "append"), (SnapshotTable, "replace"), (balances, "merge")],
)
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, kind, method
):
    table = kind(str(tmp_path))
    write = getattr(table, method)
    write(make_amounts_df(spark, (1, 1)), "first")
    with pytest.raises(Exception, match="made-up failure"):
        write(make_failing_df(spark), "second")
    assert collect_multiset(table.read(spark)) == of((1, 1))
    write(make_amounts_df(spark, (2, 2)), "second")
    assert (2, 2) in collect_multiset(table.read(spark))


def test_snapshot_replace_overwrites_all_partitions_even_with_empty_input(
    spark, tmp_path
):
    table = SnapshotTable(str(tmp_path))
    assert collect_multiset(
        table.replace(make_amounts_df(spark, (1, 1), (2, 2)), partition_by=["key"])
    ) == of((1, 1), (2, 2))
    assert (
        collect_multiset(table.replace(make_amounts_df(spark), partition_by=["key"]))
        == of()
    )


def test_empty_batches_create_no_directories_except_on_first_append(spark, tmp_path):
    append_table = AppendTable(f"{tmp_path}/appended")
    keyed_table = balances(tmp_path / "merged")
    for label in "abc":
        append_table.append(make_amounts_df(spark), label)
        keyed_table.merge(make_amounts_df(spark), label)
    assert (os.listdir(append_table.path), os.listdir(keyed_table.path)) == (["a"], [])
    assert (
        append_table.read(spark).columns
        == keyed_table.read(spark).columns
        == ["key", "amount"]
    )


def test_write_amplification_of_small_merges_is_independent_of_table_size(
    spark, tmp_path
):
    def count_rows_written(size: int) -> int:
        table = balances(tmp_path / str(size))
        table.merge(
            spark.range(size).selectExpr("int(id) AS key", "id + 1 AS amount"), "first"
        )
        for label in "abcdefghijj":
            table.merge(make_amounts_df(spark, (9, -1)), label)
        assert (
            table.read(spark).count() == size - 1 and len(table.superseded(spark)) == 8
        )
        return spark.read.parquet(table.path, recursiveFileLookup=True).count() - size

    assert count_rows_written(20_000) == count_rows_written(200_000) == 11


def test_soft_deleted_rows_stay_hidden_after_compaction(spark, tmp_path):
    def min_by_key(df):
        return df.groupBy("key").agg(F.min("amount").alias("amount"))

    table = KeyedTable(str(tmp_path), SCHEMA, min_by_key, live="amount > 0")
    table.merge(
        spark.range(20_000).selectExpr("int(id) AS key", "id + 1 AS amount"), "first"
    )
    for key in range(9):
        table.merge(make_amounts_df(spark, (key, 0)), f"removal-{key}")
    assert table.superseded(spark) and table.read(spark).count() == 20_000 - 9


@pytest.mark.parametrize(
    "kind, method", [(SnapshotTable, "replace"), (balances, "merge")]
)
def test_sweep_respects_retention_and_deletes_only_own_superseded_versions(
    spark, settings, tmp_path, kind, method
):
    getattr(kind(str(tmp_path)), method)(make_amounts_df(spark, (1, 1)), "earlier")
    table, snapshots = kind(str(tmp_path)), []
    for trigger in range(11):
        getattr(table, method)(make_amounts_df(spark, (2, 1)), f"trigger-{trigger}")
        table.sweep(spark)
        snapshots.append(table.read(spark))
    assert (2, 1) in collect_multiset(snapshots[0])
    latest_rows = collect_multiset(snapshots[-1])
    settings(RETENTION_SETTING, "0")
    table.sweep(spark)
    assert (
        table.superseded(spark)[0] == "0000000001-earlier"
        and len(table.superseded(spark)) <= 2
    )
    assert collect_multiset(table.read(spark)) == latest_rows


def test_writer_is_opened_once_per_partition_and_closed_even_on_failure(
    spark, tmp_path
):
    close_log = tmp_path / "journal"

    class CloseTrackingWriter(JsonLinesWriter):
        def write(self, row):
            if row["id"] < 0:
                raise OSError("made-up failure")
            super().write(row)

        def close(self):
            super().close()
            with closing(close_log.open("a")) as log_file:
                log_file.write("closed\n")

    sink = ExportSink(f"{tmp_path}/export", CloseTrackingWriter)
    sink.append(spark.range(8, numPartitions=4).filter("id < 6"), "good")
    assert close_log.read_text().count("closed") == 3
    with pytest.raises(PySparkException, match="made-up failure"):
        sink.append(spark.range(1, -2, -1, numPartitions=1), "bad")
    assert close_log.read_text().count("closed") == 4
    exported_rows = [
        json.loads(row)
        for path in tmp_path.glob("export/*/part-*")
        for row in path.read_text().splitlines()
    ]
    assert sorted(row["id"] for row in exported_rows) == list(range(6))


def test_partial_export_is_never_visible(spark, tmp_path):
    with pytest.raises(PySparkException):
        ExportSink(str(tmp_path), FailingWriter).append(spark.range(9), "batch")
    assert spark.read.text(str(tmp_path), recursiveFileLookup=True).count() == 0
