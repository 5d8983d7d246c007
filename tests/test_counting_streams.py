"""Test the streaming count queries one micro-batch at a time, with restarts between triggers."""

import json
import threading
import time
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from grandstand.cli import main
from grandstand.operators.counts import Windows, above_threshold, reported_counts
from grandstand.operators.events import timed_events, timed_log_events
from grandstand.operators.published import current_counts
from grandstand.operators.slots import Surge
from grandstand.queries import live
from grandstand.queries.playback import split_batch_loads
from grandstand.sinks.tables import AppendTable, SnapshotTable
from grandstand.sinks.writers import ExportSink
from grandstand.sources.logs import LATEST, ParquetLog
from grandstand.streaming import counting
from grandstand.streaming.alerts import start_surge_alerts
from grandstand.streaming.drill import FailingWriter
from grandstand.streaming.processor import Outputs, run_processor
from grandstand.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    StateKind,
    RunConfig,
    await_all,
    get_state_settings,
    stopping,
)
from tests.rows import (
    StreamInput,
    datetime_at,
    collect_multiset,
    window_bound_at,
    event,
    message,
    of,
    make_reaction,
    make_count_message,
    values,
)

COUNT = ("window_start", "emoji_type", "count")

# Input events and expected published totals for each trigger. In the last trigger, one event is
# too late for both of its windows and the other is too late for only one.
TRIGGERS = [
    ([("happy", 1), ("happy", 2), ("sad", 3)], [(-5, "happy", 2), (0, "happy", 2)]),
    ([("sad", 4), ("happy", 6)], [(-5, "sad", 2), (0, "happy", 3), (0, "sad", 2)]),
    ([(None, 16)], []),
    ([(None, 17)], [(10, None, 2), (15, None, 2)]),
    ([("happy", 2), ("happy", 7)], [(5, "happy", 2)]),
]


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInput(spark, tmp_path, "event_log")


@pytest.fixture
def reactions(spark, tmp_path):
    return StreamInput(spark, tmp_path, "reactions")


def append_log_events(stream_input, *events):
    return timed_log_events(
        stream_input.put(*([message([event(*e) for e in events])] if events else []))
    )


def test_running_totals_survive_restarts_and_drop_late_events(
    spark, tmp_path, inbox, run
):
    log = ParquetLog(f"{tmp_path}/counts")
    expected = []
    for events, expected_updates in [*TRIGGERS, ([], [])]:
        query = counting.start_count_updates(
            append_log_events(inbox, *events), log, run
        )
        query.awaitTermination()
        expected += [make_count_message(*update) for update in expected_updates]
        actual = [
            json.loads(value) for (value,) in values(log.read(spark), "msg_value")
        ]
        assert sorted(actual, key=str) == sorted(expected, key=str)
        assert sum(progress.numInputRows for progress in query.recentProgress) == (
            1 if events else 0
        )


def test_closed_windows_are_evicted_from_state(tmp_path, inbox, run):
    events_df = append_log_events(inbox, *(("sad", second) for second in range(600)))
    query = counting.start_count_updates(
        events_df, ParquetLog(f"{tmp_path}/counts"), run
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3


def test_snapshot_includes_late_events(spark, tmp_path, inbox, run):
    snapshot = SnapshotTable(f"{tmp_path}/snapshot")
    for events, _ in TRIGGERS:
        counting.start_count_snapshot(
            append_log_events(inbox, *events), snapshot, run
        ).awaitTermination()
    assert collect_multiset(snapshot.read(spark), *COUNT) == of(
        (-5, "happy", 3),
        (-5, "sad", 2),
        (0, "happy", 5),
        (0, "sad", 2),
        (5, "happy", 2),
        (10, None, 2),
        (15, None, 2),
    )


def test_batch_replay_after_crash_is_idempotent_and_preserves_state(
    spark, tmp_path, inbox, run
):
    class CrashAfterWriteLog(ParquetLog):
        def append(self, messages_df, label):
            super().append(messages_df, label)
            raise OSError("made-up crash")

    log = ParquetLog(f"{tmp_path}/counts")
    tumbling_windows = Windows(size=10, slide=10, threshold=0)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        await_all(
            counting.start_count_updates(
                append_log_events(inbox, ("sad", 1)),
                CrashAfterWriteLog(log.path),
                run,
                tumbling_windows,
            )
        )
    for events in ([], [("sad", 2)]):
        await_all(
            counting.start_count_updates(
                append_log_events(inbox, *events), log, run, tumbling_windows
            )
        )
    assert sorted(
        json.loads(value)["count"] for (value,) in values(log.read(spark), "msg_value")
    ) == [1, 2]


def test_live_job_starts_at_latest_and_catches_up_after_restart(spark, tmp_path, inbox):
    def publish_events(*events):
        inbox.put(message([event(*e) for e in events]))

    source = ParquetLog(str(inbox.path))
    sink = ParquetLog(f"{tmp_path}/counts")
    run_config = RunConfig(f"{tmp_path}/state", interval="100 milliseconds")

    def start_query():
        return counting.start_live_counts(spark, source, sink, run_config)

    publish_events(("old", 6), ("old", 6))
    with stopping([query := start_query()]):
        publish_events(("new", 6))
        query.processAllAvailable()
    publish_events(("new", 7))
    with stopping([query := start_query()]):
        query.processAllAvailable()
    assert collect_multiset(current_counts(sink.read(spark)), *COUNT) == of(
        (window_bound_at(0), "new", 2), (window_bound_at(5), "new", 2)
    )


def test_live_restart_after_drain_processes_backlog_with_old_timestamps(
    spark, tmp_path, inbox, run
):
    source = ParquetLog(str(inbox.path))
    sink = ParquetLog(f"{tmp_path}/counts")
    append_log_events(inbox, ("sad", 6), ("sad", 6))
    main(
        [
            "count",
            "--source",
            source.path,
            "--sink",
            sink.path,
            "--state",
            run.state,
            "--drain",
        ],
        spark,
    )
    inbox.put(message([event("sad", 7)] * 3, seconds=-9_000))
    with stopping(
        [
            query := counting.start_live_counts(
                spark, source, sink, RunConfig(run.state), start=LATEST
            )
        ]
    ):
        query.processAllAvailable()
    assert collect_multiset(current_counts(sink.read(spark)), *COUNT) == of(
        (window_bound_at(0), "sad", 5), (window_bound_at(5), "sad", 5)
    )


def test_first_batch_drops_no_events_as_late(spark, tmp_path, inbox, run):
    days = ["0001-01-02", "1969-12-31", "1970-01-01", "2025-05-18", "9999-12-30"]
    events = [
        event("sad", 0, user) | {"timestamp": f"{day}T00:00:00.000Z"}
        for day in days
        for user in (1, 2)
    ]
    messages_df = inbox.put(message(events))
    events_df = timed_log_events(messages_df, with_user=True)
    windows = Windows(size=22, slide=11)
    history_table, closed_table, distinct_users_table = (
        AppendTable(f"{tmp_path}/{name}") for name in ("history", "closed", "reactors")
    )
    dedup_table = counting.window_count_table(f"{tmp_path}/once")
    await_all(
        counting.start_count_history(events_df, history_table, run, windows),
        counting.start_closed_windows(events_df, closed_table, run, windows),
        counting.start_deduplicated_counts(messages_df, dedup_table, run, windows),
        counting.start_window_distinct_users(
            events_df, distinct_users_table, run, windows
        ),
    )
    batch_counts = sorted(
        values(
            reported_counts(
                timed_log_events(ParquetLog(str(inbox.path)).read(spark)), windows
            )
        )
    )
    assert len(batch_counts) == 10 and collect_multiset(
        history_table.read(spark)
    ) == collect_multiset(dedup_table.read(spark)) == Counter(batch_counts)
    assert collect_multiset(closed_table.read(spark)) == Counter(batch_counts[:-2])
    assert collect_multiset(distinct_users_table.read(spark)) == Counter(
        (row[0], 2, 2) for row in batch_counts
    )


def test_deduplicated_counts_match_plain_counts_without_duplicates(
    spark, tmp_path, inbox, run
):
    log = ParquetLog(f"{tmp_path}/counts")
    dedup_table = counting.window_count_table(f"{tmp_path}/once")
    for events in ([("sad", 9, 1), ("sad", 11, 2)], [("sad", 3, 3), ("sad", 5, 4)]):
        messages_df = inbox.put(message([event(*e) for e in events]))
        plain_query = counting.start_count_updates(
            timed_log_events(messages_df), log, run
        )
        await_all(
            plain_query,
            counting.start_deduplicated_counts(messages_df, dedup_table, run),
        )
    assert collect_multiset(above_threshold(dedup_table.read(spark)), *COUNT) == of(
        (0, "sad", 3), (5, "sad", 3)
    )
    assert collect_multiset(current_counts(log.read(spark)), *COUNT) == of(
        (window_bound_at(0), "sad", 3), (window_bound_at(5), "sad", 3)
    )


def test_progress_table_reports_watermark_in_event_time(spark, tmp_path, inbox, run):
    outputs = Outputs.under(str(tmp_path))
    run_processor(inbox.put(message(event("sad", 60))), outputs, run)
    assert collect_multiset(
        outputs.progress.read(spark).dropna(subset="watermark"), "output", "watermark"
    ) == of(("updates", 55))


def test_export_retry_after_partial_failure_writes_exactly_once(
    spark, tmp_path, inbox, run
):
    events_df = append_log_events(inbox, ("sad", 1), ("sad", 2), (None, 6), (None, 7))
    export_dir = f"{tmp_path}/export"
    with pytest.raises(StreamingQueryException, match="recovery drill"):
        await_all(
            counting.start_count_export(
                events_df, ExportSink(export_dir, FailingWriter), run
            )
        )
    assert spark.read.text(export_dir, recursiveFileLookup=True).count() == 0
    await_all(counting.start_count_export(events_df, ExportSink(export_dir), run))
    actual = [
        json.loads(row.value)
        for row in spark.read.text(export_dir, recursiveFileLookup=True).collect()
    ]
    expected = [
        make_count_message(-5, "sad", 2),
        make_count_message(0, "sad", 2),
        make_count_message(0, None, 2),
        make_count_message(5, None, 2),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("store", [{}, ROCKSDB_STATE_SETTINGS], ids=["heap", "disk"])
def test_deduplicates_across_triggers_and_evicts_expired_state(
    spark, settings, tmp_path, inbox, run, store
):
    for name, value in store.items():
        settings(name, value)
    counts_table = counting.window_count_table(f"{tmp_path}/counts")
    batches = [
        [
            [
                event("sad", 6),
                event("sad", 6),
                event("sad", 6, None),
                event("sad", 6, None),
            ],
            event("sad", 6),
        ],
        [[event("sad", 6), event("sad", 6, 2), event("sad", 6, "1")]],
        [event("sad", 100)],
        [event("sad", 6)],
    ]
    for payloads in batches:
        query = counting.start_deduplicated_counts(
            inbox.put(*map(message, payloads)), counts_table, run
        )
        query.awaitTermination()
    assert collect_multiset(above_threshold(counts_table.read(spark)), *COUNT) == of(
        (0, "sad", 5), (5, "sad", 5)
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize("size, slide", [(10, 5), (10, 3), (5, 5)])
def test_event_is_stored_once_in_state_and_counted_in_each_open_window(
    spark, tmp_path, inbox, run, size, slide
):
    counts_table = counting.window_count_table(f"{tmp_path}/counts")
    windows = Windows(size, slide)
    initial_events = [("sad", 20, user) for user in range(1, 51)]
    out_of_order_events = [
        (emoji_type, half_seconds / 2, user)
        for emoji_type in ("sad", None, "")
        for half_seconds in range(43)
        for user in (1, None)
    ]

    def process_with_duplicates(events):
        payload = [event(*e) for e in events]
        messages_df = inbox.put(
            message(payload), message([None, *payload]), message([]), message(None)
        )
        query = counting.start_deduplicated_counts(
            messages_df, counts_table, run, windows
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    assert (
        process_with_duplicates(initial_events) <= len(initial_events) + size // slide
    )
    process_with_duplicates(out_of_order_events)
    counted_events = [
        *{*initial_events, *out_of_order_events},
        *[e for e in out_of_order_events if e[2] is None],
    ]
    expected = Counter(
        (start, emoji_type)
        for emoji_type, second, _ in counted_events
        for start in range(-30, 30, slide)
        if start <= second < start + size and start + size > 20 - windows.lateness
    )
    assert collect_multiset(counts_table.read(spark), *COUNT) == Counter(
        (*key, count) for key, count in expected.items()
    )


def test_quarantine_prevents_future_timestamps_from_advancing_watermark(
    spark, tmp_path, reactions, run
):
    log = ParquetLog(f"{tmp_path}/counts")
    quarantine = AppendTable(f"{tmp_path}/quarantine")
    invalid_time_row = (0, 3, "sad", "junk", datetime_at(1))
    first_batch = [
        make_reaction(1, "sad", 6, received=1),
        make_reaction(2, "sad", 9999, received=1),
        invalid_time_row,
    ]
    for batch in (
        first_batch,
        [make_reaction(1, "sad", 7), make_reaction(4, "sad", 7.001, received=2)],
    ):
        await_all(
            *counting.start_counts_with_quarantine(
                reactions.put(*batch), log, quarantine, run
            )
        )
    assert collect_multiset(current_counts(log.read(spark)), *COUNT) == of(
        (window_bound_at(0), "sad", 2), (window_bound_at(5), "sad", 2)
    )
    quarantined = collect_multiset(quarantine.read(spark), "user_id", "reason")
    assert quarantined == of(
        (2, "future_stamped"), (3, "untimed"), (4, "future_stamped")
    )


def test_window_is_written_once_on_close(spark, tmp_path, reactions, run):
    history_table = AppendTable(f"{tmp_path}/history")
    expected = Counter()
    for seconds, closed_windows in [
        ([1, 2, 9.999], []),
        ([10], [(-5, "sad", 2)]),
        ([3, 15], [(0, "sad", 4)]),
        ([], []),
    ]:
        events_df = timed_events(
            reactions.put(*(make_reaction(1, "sad", second) for second in seconds))
        )
        counting.start_closed_windows(events_df, history_table, run).awaitTermination()
        expected.update(closed_windows)
        assert collect_multiset(history_table.read(spark), *COUNT) == expected


def test_surge_alert_is_emitted_once_on_slot_close_using_baseline_from_earlier_runs(
    spark, tmp_path, reactions, run
):
    alerts_table = AppendTable(f"{tmp_path}/alerts")
    surge = Surge(baseline_slots=2, factor=2, at_least=3)
    batches = [
        ([1, 2, 6, 11, 12, 13], []),
        ([14, 16, 17, 18, 20], [(10, 4, 1.5)]),
        ([100], [(10, 4, 1.5)]),
    ]
    for seconds, expected in batches:
        events_df = timed_events(
            reactions.put(*(make_reaction(1, "sad", second) for second in seconds))
        )
        start_surge_alerts(events_df, alerts_table, run, surge).awaitTermination()
        assert collect_multiset(alerts_table.read(spark)) == of(*expected)


@pytest.mark.parametrize("partitions, stores", [(None, 4), (3, 3)])
def test_window_state_uses_few_partitions_and_preserves_session_conf(
    spark, settings, tmp_path, inbox, partitions, stores
):
    settings("spark.sql.shuffle.partitions", "5000")
    run_config = RunConfig(f"{tmp_path}/state", drain=True, partitions=partitions)
    query = counting.start_count_updates(
        append_log_events(inbox, ("sad", 1)),
        ParquetLog(f"{tmp_path}/counts"),
        run_config,
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == stores
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_row_state_uses_rocksdb_on_cluster_unless_provider_is_configured():
    def get_cluster_settings(state_kind, conf):
        context = SimpleNamespace(master="yarn", defaultParallelism=8000)
        return get_state_settings(
            SimpleNamespace(sparkContext=context, conf=conf),
            RunConfig("state"),
            state_kind,
        )

    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert "RocksDB" in get_cluster_settings(StateKind.ROWS, {})[provider_key]
    assert (
        get_cluster_settings(StateKind.ROWS, {provider_key: "own.Store"})
        == get_cluster_settings(StateKind.NOTHING, {})
        == {}
    )
    assert get_cluster_settings(StateKind.WINDOWS, {}) == {
        "spark.sql.shuffle.partitions": "125"
    }


def test_distinct_user_estimates_accumulate_across_triggers(
    spark, tmp_path, reactions, run
):
    updates_table = AppendTable(f"{tmp_path}/updates")
    for users in ([1, 2, 2, None], [2, 3]):
        events_df = timed_events(
            reactions.put(*(make_reaction(user, "sad", 6) for user in users))
        )
        counting.start_window_distinct_users(
            events_df, updates_table, run
        ).awaitTermination()
    assert collect_multiset(
        counting.get_latest_distinct_users(updates_table.read(spark))
    ) == of((0, 5, 3), (5, 5, 3))


def test_count_sink_failure_stops_all_processor_queries(spark, tmp_path, inbox):
    class FailingLog(ParquetLog):
        def append(self, messages_df, label):
            raise OSError("made-up outage")

    outputs = Outputs.under(str(tmp_path), FailingLog(f"{tmp_path}/counts"))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_processor(
            inbox.put(message(event("sad", 1))), outputs, RunConfig(f"{tmp_path}/state")
        )
    assert spark.streams.active == []


def test_stopping_one_count_query_stops_all_processor_queries(spark, tmp_path, inbox):
    outputs = Outputs.under(str(tmp_path))
    processor_args = (
        inbox.put(message(event("sad", 1))),
        outputs,
        RunConfig(f"{tmp_path}/state"),
    )
    processor_thread = threading.Thread(
        target=run_processor, args=processor_args, daemon=True
    )
    processor_thread.start()
    deadline = time.monotonic() + 120
    while (
        len([query for query in spark.streams.active if query.lastProgress]) < 3
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    next(
        query for query in spark.streams.active if query.name.endswith("snapshot")
    ).stop()
    processor_thread.join(120)
    assert not processor_thread.is_alive() and spark.streams.active == []
    input_counts = collect_multiset(
        outputs.progress.read(spark).filter("input_rows > 0"), "output", "input_rows"
    )
    assert input_counts == of(("tap", 1), ("updates", 1), ("snapshot", 1))


def test_each_output_reports_every_message_once(spark, small_tables):
    first_count, second_count = (
        batch_df.count()
        for batch_df in split_batch_loads(spark, small_tables, "event_log").values()
    )
    report_df = live.stream_progress_report(spark, small_tables)
    assert collect_multiset(
        report_df, "output", "delivery", "input_rows", "total_rows"
    ) == Counter(
        (output, *row)
        for output in ("tap", "updates", "snapshot")
        for row in [
            (1, first_count, first_count),
            (2, second_count, first_count + second_count),
        ]
    )


@pytest.mark.parametrize("wrong", [{"slide": 0}, {"slide": 11}, {"lateness": -1}])
def test_rejects_invalid_window_config(wrong):
    with pytest.raises(ValueError):
        Windows(**wrong)
