"""Test message delivery from the count log to subscribers. Malformed messages are synthetic."""

import json
from datetime import UTC, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from grandstand.analytics.logs import compute_consumer_group_lag
from grandstand.jobs.broadcast import broadcast_frames
from grandstand.jobs.end_to_end import run_end_to_end
from grandstand.jobs.relay_resume import resume_relay
from grandstand.operators import connections, offsets
from grandstand.sinks.tables import AppendTable, SnapshotTable
from grandstand.sources.logs import ParquetLog
from grandstand.streaming.broadcast import ConnectionState, start_broadcast
from grandstand.streaming.consumers import OffsetStore
from grandstand.streaming.relay import (
    RELAY_GROUP,
    ClusterFeeds,
    build_publisher,
    build_relay,
    run_consumer_groups,
)
from grandstand.streaming.runner import RunConfig, await_all, stopping
from tests.rows import (
    StreamInput,
    datetime_at,
    collect_multiset,
    event,
    make_connection_event,
    message,
    of,
    submission,
    make_table_df,
    to_payload,
    make_count_message,
    values,
)


class FailingSink(AppendTable):
    def append(self, df, label):
        raise OSError("made-up outage")


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInput(spark, tmp_path, "count_log")


@pytest.fixture
def log(inbox):
    return ParquetLog(str(inbox.path))


@pytest.fixture
def commits(tmp_path):
    return OffsetStore(f"{tmp_path}/commits")


def test_relay_forwards_count_fields_unchanged_and_rejects_malformed_messages(
    spark, tmp_path, run, inbox, log, commits
):
    target = ParquetLog(f"{tmp_path}/target")
    rejects = AppendTable(f"{tmp_path}/rejects")
    valid_payloads = [
        make_count_message(0, None, 2),
        make_count_message(0, {"k": [1]}, "3"),
        make_count_message(0, "sad", 5.0),
    ]
    invalid_payloads = [
        "{oops",
        None,
        b'"\xff"',
        "[1]",
        {"window_end": None, "COUNT": 1},
    ]
    for payloads in (
        [valid_payloads[0] | {"batch": 1}, *invalid_payloads],
        valid_payloads[1:],
        [],
    ):
        inbox.put(*map(message, payloads))
        await_all(build_relay(spark, log, target, rejects, commits).start(run))
    assert collect_multiset(target.read(spark), "msg_value") == of(
        *((to_payload(payload).encode(),) for payload in valid_payloads)
    )
    assert collect_multiset(
        rejects.read(spark), "reason", "missing_keys", "value"
    ) == of(
        ("invalid_json", None, "{oops"),
        ("invalid_json", None, None),
        ("invalid_json", None, '"�"'),
        ("not_object", None, "[1]"),
        (
            "missing_keys",
            "window_start,emoji_type,count",
            to_payload(invalid_payloads[-1]),
        ),
    )


@pytest.mark.parametrize(
    "filtered", [200, 0], ids=["bounds in the scan", "bounds joined in"]
)
def test_resumed_relay_forwards_exactly_once_after_crash_and_new_messages(
    spark, tmp_path, run, inbox, log, monkeypatch, filtered
):
    monkeypatch.setattr(offsets, "FILTERED_PARTITIONS", filtered)
    imported_commits = [
        (RELAY_GROUP, 0, 9, datetime_at(1)),
        (RELAY_GROUP, 0, 3, datetime_at(2)),
        (RELAY_GROUP, 0, 1, datetime_at(2)),
        ("1", 1, 99, datetime_at(3)),
    ]
    offset_store = OffsetStore(
        f"{tmp_path}/commits", make_table_df(spark, "offset_commits", imported_commits)
    )
    target = ParquetLog(f"{tmp_path}/target")
    rejects = AppendTable(f"{tmp_path}/rejects")

    def resume(rejects=rejects):
        return collect_multiset(
            resume_relay(
                spark,
                log,
                target,
                rejects,
                offset_store,
                SnapshotTable(f"{tmp_path}/report"),
            )
        )

    inbox.put(
        *[message(make_count_message(0, "sad", n), offset=n) for n in (1, 2, 5, 6)],
        message("{", offset=4, partition=1),
    )
    with pytest.raises(OSError):
        resume(FailingSink(rejects.path))
    inbox.put(message(make_count_message(0, "sad", 7), offset=7))
    assert resume() == of((0, 3, 2, 0, 7), (1, None, 0, 1, 5))
    assert resume() == of((0, 7, 1, 0, 8), (1, 5, 0, 0, 5))
    assert resume() == of((0, 8, 0, 0, 8), (1, 5, 0, 0, 5))
    inbox.put(message(make_count_message(0, "sad", 8), offset=8))
    await_all(build_relay(spark, log, target, rejects, offset_store).start(run))
    assert sorted(
        json.loads(value)["count"]
        for (value,) in values(target.read(spark), "msg_value")
    ) == [5, 6, 7, 8]
    assert rejects.read(spark).count() == 1


def test_per_cluster_offsets_allow_adding_cluster_after_crash(
    spark, tmp_path, run, inbox, log, commits
):
    feeds = ClusterFeeds(f"{tmp_path}/feeds")
    rejects = AppendTable(f"{tmp_path}/rejects")
    clusters_df = make_table_df(
        spark,
        "delivery_clusters",
        [(1, datetime_at(0)), (2, datetime_at(5)), (3, datetime_at(99))],
    )
    inbox.put(message("1", 2), message(" [2] ", 5), message("{", 6))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        await_all(
            build_publisher(
                log, clusters_df.limit(1), feeds, FailingSink(rejects.path), commits
            ).start(run)
        )
    assert collect_multiset(feeds.read(spark), "cluster_id", "payload") == of(
        (1, "1"), (1, " [2] ")
    )
    assert commits.read(spark).isEmpty()
    inbox.put(message("3", 10))
    await_all(build_publisher(log, clusters_df, feeds, rejects, commits).start(run))
    assert collect_multiset(feeds.read(spark, 1), "payload") == of(
        ("1",), (" [2] ",), ("3",)
    )
    assert collect_multiset(feeds.read(spark, 2), "payload") == of((" [2] ",), ("3",))
    assert feeds.read(spark, 3).isEmpty() and collect_multiset(
        rejects.read(spark), "group_name"
    ) == of(("1",), ("2",))


def test_clusters_share_one_streaming_read_and_appear_in_lag_report(
    spark, tmp_path, inbox, log, commits
):
    feeds = ClusterFeeds(f"{tmp_path}/feeds")
    clusters_df = make_table_df(
        spark, "delivery_clusters", [(n, datetime_at(0)) for n in range(100)]
    )
    query = build_publisher(
        log, clusters_df, feeds, AppendTable(f"{tmp_path}/rejects"), commits
    ).start(RunConfig(f"{tmp_path}/state"))
    with stopping([query]):
        inbox.put(message("1"), message("2"))
        query.processAllAvailable()
        assert len(spark.streams.active) == 1
    assert (
        sum(progress.numInputRows for progress in query.recentProgress) == 2
        and feeds.read(spark).count() == 200
    )
    inbox.put(message("3"))
    assert collect_multiset(
        compute_consumer_group_lag(log.read(spark), commits.read(spark)), "unread"
    ) == {(1,): 100}


def test_new_cluster_starts_at_latest_offset_and_manual_commit_rewinds_it(
    spark, tmp_path, run, inbox, log, commits
):
    target = ParquetLog(f"{tmp_path}/log")
    feeds = ClusterFeeds(f"{tmp_path}/feeds")
    rejects = AppendTable(f"{tmp_path}/bad")

    def publish_and_consume(*messages):
        inbox.put(*messages)
        publisher = build_publisher(
            log, spark.range(1, 2).toDF("cluster_id"), feeds, rejects, commits
        )
        run_consumer_groups(
            build_relay(spark, log, target, rejects, commits), publisher, run
        )
        return sorted(offset for (offset,) in values(feeds.read(spark), "log_offset"))

    payload = make_count_message(0, "sad", 2)
    assert publish_and_consume(message(payload, offset=4)) == []
    assert collect_multiset(commits.read(spark), "group_name", "next_offset") == of(
        ("1", 5), (RELAY_GROUP, 5)
    )
    assert (
        publish_and_consume(
            message(payload, offset=9), message(payload, offset=1, partition=7)
        )
        == publish_and_consume()
        == [1, 9]
    )
    rewind_commit_df = make_table_df(
        spark, "offset_commits", [("1", 0, 0, datetime.now(UTC))]
    )
    AppendTable(commits.path).append(rewind_commit_df, "by-hand")
    assert publish_and_consume() == [1, 4, 9, 9] and target.read(spark).count() == 3


def test_broadcast_delivers_to_connections_open_at_send_time_and_is_idempotent(
    spark, tmp_path
):
    timed_payloads = [(2, "{}"), (5, "42"), (10, "{}"), (6, "{oops")]
    frames = [
        (10 * cluster + n, cluster, datetime_at(t), payload)
        for cluster in (1, 2, 3)
        for n, (t, payload) in enumerate(timed_payloads)
    ]
    connection_events = [
        make_connection_event("a", "connect", 0),
        make_connection_event("a", "error", 1),
        make_connection_event("a", "close", 10),
        make_connection_event("b", "connect", 5),
    ]
    connection_events += [
        make_connection_event("a", "connect", 10, cluster=2),
        make_connection_event("c", "close", 9),
    ]
    connection_events += [
        make_connection_event("d", "close", 1),
        make_connection_event("d", "connect", 1),
    ]
    input_dfs = make_table_df(spark, "socket_frames", frames), make_table_df(
        spark, "connection_log", connection_events
    )
    deliveries = SnapshotTable(f"{tmp_path}/deliveries")
    rejects = SnapshotTable(f"{tmp_path}/rejects")
    for _ in range(2):
        broadcast_frames(*input_dfs, deliveries, rejects)
    delivered = collect_multiset(
        deliveries.read(spark), "cluster_id", "connection_id", "sent_at"
    )
    assert delivered == of(
        (1, "a", 2), (1, "a", 5), (1, "b", 5), (1, "b", 10), (2, "a", 10)
    )
    assert collect_multiset(rejects.read(spark), "frame_id") == of((13,), (23,), (33,))


def test_streaming_broadcast_delivers_to_new_connections_without_replay(
    spark, tmp_path
):
    frame_input = StreamInput(spark, tmp_path, "socket_frames")
    connection_input = StreamInput(spark, tmp_path, "connection_log")
    deliveries = AppendTable(f"{tmp_path}/deliveries")
    rejects = AppendTable(f"{tmp_path}/rejects")
    batches = [
        (
            [make_connection_event("a", "connect", 0)],
            [(1, 1, datetime_at(1), "{}"), (2, 1, datetime_at(2), "{oops")],
        ),
        (
            [
                make_connection_event("b", "connect", 0.5),
                make_connection_event("a", "close", 3),
            ],
            [(3, 1, datetime_at(3), "{}")],
        ),
    ]
    query = start_broadcast(
        frame_input.put(),
        connection_input.put(),
        deliveries,
        rejects,
        RunConfig(f"{tmp_path}/state"),
    )
    with stopping([query]):
        for connection_events, frames in batches:
            connection_input.put(*connection_events)
            query.processAllAvailable()
            frame_input.put(*frames)
            query.processAllAvailable()
    assert collect_multiset(deliveries.read(spark), "frame_id", "connection_id") == of(
        (1, "a"), (3, "b")
    )
    assert collect_multiset(rejects.read(spark), "frame_id") == of((2,))
    next_frames_df = make_table_df(
        spark, "socket_frames", [(4, 1, datetime_at(4), "{}")]
    )
    assert collect_multiset(
        ConnectionState(f"{tmp_path}/state/connections").for_frames(next_frames_df),
        "connection_id",
    ) == of(("b",))


def test_end_to_end_is_idempotent_and_processes_new_input(spark, tmp_path):
    submission_input = StreamInput(spark, tmp_path, "submissions")
    clusters_df = make_table_df(
        spark, "delivery_clusters", [(1, datetime_at(0)), (2, datetime_at(15))]
    )
    connection_log_df = make_table_df(
        spark,
        "connection_log",
        [
            make_connection_event("a", "connect", 10),
            make_connection_event("b", "connect", 0),
            make_connection_event("b", "close", 15),
        ],
    )
    sad_event = event("sad", 6)
    for bodies, expected_count in [
        ([sad_event, sad_event, sad_event | {"user_id": 0}, "{"], 2),
        ([], 2),
        ([sad_event], 3),
    ]:
        delivered_df = run_end_to_end(
            submission_input.put(*map(submission, bodies)),
            clusters_df,
            connection_log_df,
            f"{tmp_path}/system",
        )
        assert collect_multiset(delivered_df) == of(
            (1, 0, 10, "sad", expected_count, 2),
            (1, 5, 15, "sad", expected_count, 1),
            (2, 5, 15, "sad", expected_count, 0),
        )


def test_end_to_end_reads_clusters_once_and_aggregates_connections_per_second(
    spark, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda cluster_id: rows_read.add(1) or cluster_id, "bigint"
    ).asNondeterministic()
    cluster_rows = [
        (1, datetime_at(0)),
        (1, datetime_at(0)),
        (2, datetime_at(10.000001)),
        (3, None),
        (None, datetime_at(0)),
    ]
    clusters_df = make_table_df(spark, "delivery_clusters", cluster_rows).withColumn(
        "cluster_id", count_reads_udf("cluster_id")
    )
    intervals = {
        "a": (9.999999, 10),
        "b": (10, 10.000001),
        "c": (10.000001, 15.000001),
        "d": (14.2, 14.7),
        "e": (15, 9),
    }
    connection_events = [
        make_connection_event(connection_id, event_type, t)
        for connection_id, interval in intervals.items()
        for event_type, t in zip(("connect", "close"), interval)
    ]
    connection_events += [
        *connection_events,
        make_connection_event("f", "close", 3),
        make_connection_event(None, "connect", 14.5),
        make_connection_event("g", "connect", 1, cluster=None),
    ]
    connection_events += [
        ("h", 1, None, "connect", None),
        make_connection_event("before 1970", "connect", -2e9 - 0.5),
    ]
    connection_events += [
        make_connection_event(f"crowd {number}", "connect", number / 100)
        for number in range(1, 201)
    ]
    submissions_df = StreamInput(spark, tmp_path, "submissions").put(
        *map(submission, [event("sad", 6)] * 2 + [None, ""])
    )
    with patch.object(
        connections, "scan_instants", wraps=connections.scan_instants
    ) as scan_spy:
        delivered_df = run_end_to_end(
            submissions_df,
            clusters_df,
            make_table_df(spark, "connection_log", connection_events),
            f"{tmp_path}/system",
        )
    assert collect_multiset(delivered_df) == of(
        (1, 0, 10, "sad", 2, 202), (1, 5, 15, "sad", 2, 203), (2, 5, 15, "sad", 2, 0)
    )
    assert rows_read.value == len(cluster_rows)
    assert scan_spy.call_args.args[0].count() < 20
