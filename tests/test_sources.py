import json
import math
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from grandstand.analytics.logs import find_offset_gaps
from grandstand.operators.events import timed_log_events
from grandstand.operators.gateway import encode_event_messages
from grandstand.operators.offsets import POSITIONS
from grandstand.queries import ingest
from grandstand.schemas import LISTED_TYPES, LOG
from grandstand.session import create_local_df, new_scratch_path, get_shared_folder
from grandstand.sources.logs import (
    LATEST,
    ParquetLog,
    KafkaLog,
    from_kafka_records,
    open_log,
    to_kafka_records,
)
from grandstand.sources.synthetic import LoadProfile, generate_events
from grandstand.sources.tables import read_table
from tests.rows import datetime_at, collect_multiset, client_time_at, values


def test_parquet_log_assigns_unique_contiguous_offsets(spark, tmp_path):
    log = ParquetLog(str(tmp_path))
    for producer in ("one", "two"):
        log.append(
            spark.range(10, numPartitions=3).select(
                F.col("id").cast("string").alias("msg_value")
            ),
            producer,
        )
    messages = log.read(spark)
    assert len(collect_multiset(messages, "log_partition", "log_offset")) == 20
    assert find_offset_gaps(log=messages).count() == 0


def test_open_log_parses_uris():
    assert open_log("kafka://a:9092,b:9092/events", 7) == KafkaLog(
        "a:9092,b:9092", "events", 7
    )
    assert open_log("hdfs://cluster/logs/events") == ParquetLog(
        "hdfs://cluster/logs/events"
    )
    with pytest.raises(ValueError):
        open_log("kafka://a:9092")


def test_kafka_reader_supports_earliest_latest_or_explicit_offsets_and_tolerates_data_loss(
    spark, monkeypatch
):
    topic = KafkaLog("broker:9092", "events")
    assert topic.reader_options()["startingOffsets"] == "earliest"
    latest_options = topic.reader_options(LATEST)
    assert (latest_options["startingOffsets"], latest_options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    monkeypatch.setattr(KafkaLog, "_end_offsets", lambda *_: {0: 90, 1: 80})
    start_offsets = create_local_df(spark, [(1, 70), (5, 3)], POSITIONS)
    assert json.loads(topic.starting_offsets(spark, start_offsets)) == {
        "events": {"0": -2, "1": 70}
    }


def test_uri_query_parameters_become_kafka_reader_options():
    options = open_log(
        "kafka://a:9092/events?security.protocol=SSL&ssl.truststore.location=/etc/ca"
    ).reader_options()
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "a:9092",
        "events",
    )
    assert (
        options["kafka.security.protocol"],
        options["kafka.ssl.truststore.location"],
    ) == ("SSL", "/etc/ca")


def test_messages_map_to_and_from_kafka_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = from_kafka_records(
        create_local_df(spark, [(None, b"{}", "events", 2, 9, datetime_at(1))], schema)
    )
    assert messages.dtypes == create_local_df(spark, [], LOG).dtypes
    record = to_kafka_records(
        messages.select("msg_value", F.col("log_offset").alias("source_offset"))
    ).first()
    assert (record.key, record.value, [tuple(h) for h in record.headers]) == (
        None,
        b"{}",
        [("source_offset", b"9")],
    )


@pytest.mark.parametrize(
    "query, source",
    [(ingest.load_test_events, "submissions"), (ingest.generate_events, "reactions")],
)
def test_synthetic_load_matches_source_row_count_and_is_uniform(
    spark, tables, query, source
):
    arrival_times = values(read_table(spark, tables, source), "received_at")
    start_ms = math.floor(round(min(arrival_times)[0] * 1000, 3))
    events = sorted(values(query(spark, tables)))
    assert [(row[0], row[3]) for row in events] == [
        (n, client_time_at((start_ms + 5 * n) / 1000))
        for n in range(len(arrival_times))
    ]
    users = range(1, 101)
    for frequencies, choices in [
        (Counter(row[1] for row in events), set(users)),
        (Counter(row[2] for row in events), set(LISTED_TYPES)),
        (
            Counter(row[1:3] for row in events),
            {(user, emoji_type) for user in users for emoji_type in LISTED_TYPES},
        ),
    ]:
        mean = len(events) / len(choices)
        assert set(frequencies) == choices
        assert all(
            abs(count - mean) <= 6 * math.sqrt(mean * (1 - 1 / len(choices)))
            for count in frequencies.values()
        )


def test_synthetic_load_is_deterministic_per_seed_and_round_trips_through_log(
    spark, settings, tmp_path
):
    columns = ("user_id", "emoji_type", "client_time")
    baseline = collect_multiset(generate_events(spark, 200, 0), *columns)
    settings("spark.sql.leafNodeDefaultParallelism", "3")
    log = ParquetLog(str(tmp_path))
    log.append(
        encode_event_messages(generate_events(spark, 200, 0), F.current_timestamp()),
        "load",
    )
    assert (
        collect_multiset(timed_log_events(log.read(spark), with_user=True), *columns)
        == baseline
    )
    assert (
        collect_multiset(generate_events(spark, 200, 0, LoadProfile(seed=1)), *columns)
        != baseline
    )


def mock_cluster_session(folder):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": folder})


def test_cluster_scratch_path_requires_and_uses_checkpoint_dir():
    assert new_scratch_path(mock_cluster_session("hdfs:///shared/"), "job").startswith(
        "hdfs:///shared/grandstand/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))
