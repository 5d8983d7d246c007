"""Tests for tables updated incrementally by streaming triggers or batch loads. Malformed messages are synthetic."""

import json
import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from grandstand.jobs.backfill import backfill_files, load_window_counts
from grandstand.jobs.profiles import load_profiles, profile_table, type_count_table
from grandstand.operators.counts import above_threshold
from grandstand.operators.events import timed_events
from grandstand.sinks.tables import AppendTable, SnapshotTable
from grandstand.sources.json_files import read_whole_files
from grandstand.streaming import serving
from grandstand.streaming.counting import window_count_table
from grandstand.streaming.latency import start_ingest_latency
from grandstand.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    StateKind,
    RunConfig,
    get_state_settings,
)
from grandstand.streaming.sessions import SessionTable, start_user_sessions
from tests.rows import (
    StreamInput,
    collect_multiset,
    window_bound_at,
    event,
    make_connection_event,
    message,
    of,
    make_reaction,
    submission,
    make_table_df,
    make_count_message,
    values,
)


def test_count_upserts_ignore_stale_and_replayed_totals(spark, tmp_path, run):
    source = StreamInput(spark, tmp_path, "count_log")
    counts = serving.current_count_table(f"{tmp_path}/counts")
    quarantine = AppendTable(f"{tmp_path}/quarantine")
    first_batch = [
        message(make_count_message(0, "sad", 5), 3),
        message(make_count_message(0, None, 2), 3),
        message(make_count_message(0, "sad", "9"), offset=0),
    ]
    second_batch = [
        message(make_count_message(0, "sad", 4), 4),
        message(make_count_message(0, "sad", 5), 5),
        message(make_count_message(0, None, 3), 6),
    ]
    for batch in (first_batch, second_batch, first_batch[:2]):
        serving.start_count_upserts(
            source.put(*batch), counts, quarantine, run
        ).awaitTermination()
    assert collect_multiset(
        counts.read(spark), "emoji_type", "count", "reached_at"
    ) == of(("sad", 5, 3), (None, 3, 6))
    assert collect_multiset(quarantine.read(spark), "log_offset", "msg_value") == of(
        (0, first_batch[2][4])
    )


def test_late_event_updates_stored_window_leader(spark, tmp_path, run):
    source = StreamInput(spark, tmp_path, "reactions")
    leaders = serving.leader_table(f"{tmp_path}/leaders")
    batches = [
        (
            [("sad", 6), ("sad", 7), ("heart", 8), ("fire", 8), ("happy", 9000)],
            ("sad", 2, 3, 2 / 3),
        ),
        ([("heart", 6)], ("heart", 2, 4, 0.5)),
    ]
    for rows, expected_leader in batches:
        events = timed_events(source.put(*(make_reaction(1, *row) for row in rows)))
        serving.start_window_leaders(events, leaders, run).awaitTermination()
        assert collect_multiset(serving.shown_leaders(leaders.read(spark))) == of(
            (0, *expected_leader), (5, *expected_leader)
        )


def test_subscriber_list_upserts_connections_and_permanently_removes_closed_ones(
    spark, tmp_path, run
):
    source = StreamInput(spark, tmp_path, "connection_log")
    subscribers = serving.subscriber_table(f"{tmp_path}/list")
    batches = [
        (
            [
                make_connection_event("a", "connect", 1),
                make_connection_event("a", "connect", 1, cluster=2, user=9),
                make_connection_event("b", "close", 2),
            ],
            [(1, "a", None, 1, None), (2, "a", 9, 1, None)],
        ),
        (
            [
                make_connection_event("a", "close", 3),
                make_connection_event("b", "connect", 4),
                make_connection_event("a", "error", 5, cluster=2, user=7),
            ],
            [(2, "a", 7, 1, 5)],
        ),
        (
            [
                make_connection_event("a", "close", 6, cluster=2),
                make_connection_event("a", "connect", 7),
            ],
            [],
        ),
    ]
    for connection_events, expected in batches:
        serving.start_subscriber_list(
            source.put(*connection_events), subscribers, run
        ).awaitTermination()
        assert collect_multiset(subscribers.read(spark).drop("closed_at")) == of(
            *expected
        )


def test_sessionization_is_independent_of_arrival_order(spark, tmp_path, run):
    rng = random.Random(7)
    activity = [(1, 60 * n) for n in range(70)] + [
        (2, 0),
        (2, 60.001),
        (2, 60.001),
        (None, 5),
    ]
    activity += [(3, rng.randrange(0, 5000, 10)) for _ in range(120)]
    expected = []
    for user, second in sorted(row for row in activity if row[0]):
        if expected and expected[-1][0] == user and second - expected[-1][2] <= 60:
            expected[-1] = user, expected[-1][1], second, expected[-1][3] + 1
        else:
            expected.append((user, second, second, 1))
    rng.shuffle(activity)
    source = StreamInput(spark, tmp_path, "reactions")
    sessions = SessionTable(f"{tmp_path}/sessions")
    early = [row for row in activity[60:] if row[1] < 2700]
    late = [row for row in activity[60:] if row[1] >= 2700]
    for batch in (early, activity[:60], late):
        rows = [make_reaction(user, "sad", second) for user, second in batch]
        start_user_sessions(source.put(*rows), sessions, run).awaitTermination()
    assert collect_multiset(sessions.read(spark)) == Counter(expected)


@pytest.mark.parametrize("store", [{}, ROCKSDB_STATE_SETTINGS], ids=["heap", "disk"])
def test_latency_join_matches_across_triggers_within_time_bound_and_evicts_state(
    spark, settings, tmp_path, run, store
):
    for name, value in store.items():
        settings(name, value)
    submissions = StreamInput(spark, tmp_path, "submissions")
    log = StreamInput(spark, tmp_path, "event_log")
    matches = AppendTable(f"{tmp_path}/matches")
    sad_event = event("sad", 1)
    batches = [
        (
            [submission(sad_event, 290, seq=1), submission(sad_event, 291, seq=2)],
            [message([3, sad_event], 290, offset=1)],
        ),
        (
            [],
            [
                message([sad_event], 351, offset=2),
                message(sad_event, 300, offset=3),
                message([json.dumps(sad_event)], 300, offset=4),
            ],
        ),
        ([submission(event("a", 0), 9100)], [message([event("b", 0)], 9100)]),
    ]
    for submitted, logged in batches:
        query = start_ingest_latency(
            submissions.put(*submitted), log.put(*logged), matches, run, salts=3
        )
        query.awaitTermination()
    actual = collect_multiset(
        matches.read(spark), "seq", "log_offset", "position", "latency_ms"
    )
    assert actual == of((1, 1, 1, 0), (2, 2, 0, 60_000))
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1 + 3


def test_latency_join_bundles_backlog_into_few_state_rows_and_matches_all_pairs(
    spark, monkeypatch, tmp_path, run
):
    monkeypatch.setattr("grandstand.streaming.latency.BUNDLE_EVENTS", 40)
    rng = random.Random(6)
    events = [
        event(emoji_type, second, user)
        for emoji_type in ("sad", "é")
        for second in (0.1, 0.2)
        for user in (1, 2)
    ]
    submitted = [
        (seq, rng.choice(events), rng.randrange(-40, 40) * 10) for seq in range(500)
    ]
    submitted += submitted[:20]
    logged = [
        (offset, rng.choices(events, k=2), rng.randrange(-40, 46) * 10)
        for offset in range(250)
    ]
    submissions = StreamInput(spark, tmp_path, "submissions").put(
        *[submission(e, received_at, seq=seq) for seq, e, received_at in submitted]
    )
    log = StreamInput(spark, tmp_path, "event_log").put(
        *[
            message(payload, appended_at, offset)
            for offset, payload, appended_at in logged
        ]
    )
    matches = AppendTable(f"{tmp_path}/matches")
    query = start_ingest_latency(submissions, log, matches, run)
    query.awaitTermination()
    assert collect_multiset(
        matches.read(spark), "seq", "log_offset", "position", "latency_ms"
    ) == Counter(
        (seq, offset, position, (appended_at - received_at) * 1000)
        for seq, submitted_event, received_at in submitted
        for offset, payload, appended_at in logged
        for position, logged_event in enumerate(payload)
        if logged_event == submitted_event and 0 <= appended_at - received_at <= 60
    )
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        < len(submitted) / 10
    )


def test_latency_join_matches_edge_cases_exactly_without_post_join_shuffle(
    spark, tmp_path, run
):
    plans = []

    class PlanCapturingTable(AppendTable):
        def append(self, df, label):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            super().append(df, label)

    sad_event = event("sad", 0.12)
    invalid_time_event = sad_event | {"timestamp": "junk"}
    short_fraction_event = sad_event | {"timestamp": "2025-05-18T00:00:00.12Z"}
    malformed = [
        None,
        "",
        sad_event | {"user_id": None},
        sad_event | {"emoji_type": None},
        sad_event | {"emoji_type": ""},
    ]
    submitted = [
        submission(body, 1, seq=seq)
        for seq, body in enumerate(
            [sad_event, invalid_time_event, short_fraction_event, *malformed]
        )
    ]
    submissions = StreamInput(spark, tmp_path, "submissions").put(
        *submitted,
        submitted[0],
        (None, *submitted[0][1:]),
        (9, 1, None, json.dumps(sad_event)),
    )
    log = StreamInput(spark, tmp_path, "event_log").put(
        message(
            [
                sad_event,
                invalid_time_event,
                sad_event | {"emoji_type": "Sad"},
                *malformed,
            ],
            2,
            offset=1,
        ),
        message([invalid_time_event], 3, offset=2, partition=None),
        message([]),
        message(None),
        (0, 3, None, None, json.dumps([sad_event]).encode()),
    )
    matches = PlanCapturingTable(f"{tmp_path}/matches")
    start_ingest_latency(submissions, log, matches, run).awaitTermination()
    assert collect_multiset(matches.read(spark)) == of(
        (0, 0, 1, 0, 1000),
        (0, 0, 1, 0, 1000),
        (None, 0, 1, 0, 1000),
        (1, 0, 1, 1, 1000),
        (1, None, 2, 0, 2000),
    )
    assert plans and not any("Exchange" in plan for plan in plans)


@pytest.mark.parametrize("store", [{}, ROCKSDB_STATE_SETTINGS], ids=["heap", "disk"])
def test_latency_join_repartitions_only_hot_keys_and_recovers_without_data_loss(
    spark, monkeypatch, settings, tmp_path, run, store
):
    for name, value in store.items():
        settings(name, value)
    monkeypatch.setattr("grandstand.streaming.latency.BUNDLE_EVENTS", 10)
    monkeypatch.setattr("grandstand.streaming.latency.HOT_ROWS", 200)

    class FailingTable(AppendTable):
        def append(self, df, label):
            if label.endswith("-hot"):
                raise OSError("made-up crash")
            super().append(df, label)

    hot_key_events = [event("sad", 1)] * 40
    distinct_events = [event(f"type {number}", 2) for number in range(50)]
    events = [*hot_key_events, *distinct_events, event("sad", 3)]
    submissions = StreamInput(spark, tmp_path, "submissions")
    log = StreamInput(spark, tmp_path, "event_log").put(message(events, 5))
    matches = AppendTable(f"{tmp_path}/matches")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        submitted = submissions.put(
            *[submission(body, 4, seq=seq) for seq, body in enumerate(events)]
        )
        start_ingest_latency(
            submitted, log, FailingTable(matches.path), run
        ).awaitTermination()
    resubmitted = submissions.put(submission(hot_key_events[0], 4, seq=len(events)))
    start_ingest_latency(resubmitted, log, matches, run).awaitTermination()
    assert collect_multiset(matches.read(spark), "seq", "position") == Counter(
        (seq, position)
        for seq, submitted_event in enumerate([*events, hot_key_events[0]])
        for position, logged_event in enumerate(events)
        if logged_event == submitted_event
    )
    rows_per_task = [
        spark.read.parquet(str(part_file)).count()
        for part_file in tmp_path.glob("matches/*-hot/*.parquet")
    ]
    assert (
        sum(rows_per_task) == len(hot_key_events) ** 2 + len(distinct_events)
        and max(rows_per_task) < len(hot_key_events) ** 2
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,4,1024]"])
def test_join_state_store_defaults_to_rocksdb_on_clusters(master):
    def resolve_settings(conf):
        session = SimpleNamespace(
            sparkContext=SimpleNamespace(master=master, defaultParallelism=12),
            conf=conf,
        )
        return get_state_settings(
            session, RunConfig("state", partitions=12), StateKind.JOIN_INPUTS
        )

    assert ROCKSDB_STATE_SETTINGS.items() <= resolve_settings({}).items()
    assert (
        not ROCKSDB_STATE_SETTINGS.keys()
        & resolve_settings(
            {"spark.sql.streaming.stateStore.providerClass": "own.Store"}
        ).keys()
    )


@pytest.mark.parametrize("written", [False, True])
def test_latency_join_retains_events_while_gateway_is_idle_and_recovers_without_duplicates(
    spark, tmp_path, run, written
):
    submissions = StreamInput(spark, tmp_path, "submissions")
    log = StreamInput(spark, tmp_path, "event_log")
    matches = AppendTable(f"{tmp_path}/matches")
    sad_event = event("sad", 1)

    class FailingTable(AppendTable):
        def append(self, df, label):
            if written:
                super().append(df, label)
            raise OSError("made-up crash")

    def run_query(submitted=(), logged=(), output=matches):
        start_ingest_latency(
            submissions.put(*submitted), log.put(*logged), output, run
        ).awaitTermination()

    run_query(logged=[message([sad_event], 2), message([event("later", 0)], 5000)])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_query([submission(sad_event, 1, seq=1)], output=FailingTable(matches.path))
    run_query([submission(sad_event, 1.5, seq=2)])
    assert collect_multiset(matches.read(spark), "seq", "latency_ms") == of(
        (1, 1000), (2, 500)
    )


def test_incremental_loads_update_counts_and_profiles_idempotently(spark, tmp_path):
    duplicate = make_reaction(1, "sad", 106)
    loads = {
        "first": [
            make_reaction(1, "heart", 6),
            duplicate,
            duplicate,
            make_reaction(2, None, 50),
            make_reaction(None, "sad", 70),
        ],
        "second": [
            make_reaction(1, "heart", 7, received=900),
            make_reaction(1, "Sad", 300),
        ],
    }
    for load_id in ("first", "second", "first", "second"):
        reactions = make_table_df(spark, "reactions", loads[load_id])
        counts = window_count_table(f"{tmp_path}/counts")
        load_window_counts(reactions, load_id, counts)
        profiles = load_profiles(
            reactions,
            load_id,
            type_count_table(f"{tmp_path}/tallies"),
            profile_table(f"{tmp_path}/profiles"),
        )
    actual_counts = collect_multiset(
        above_threshold(counts.read(spark)), "window_start", "emoji_type", "count"
    )
    assert actual_counts == of(
        (0, "heart", 2), (5, "heart", 2), (100, "sad", 2), (105, "sad", 2)
    )
    assert collect_multiset(profiles) == of(
        (1, 4, 6, 900, 3, "heart"), (2, 1, 50, 50, 0, None)
    )


def test_backfill_counts_or_quarantines_whole_files_and_overwrites_on_rerun(
    spark, tmp_path
):
    plain_event = {
        "user_id": 1,
        "emoji_type": "sad",
        "timestamp": "2025-05-18 00:00:06",
    }
    text = json.dumps([plain_event, event("sad", 7), event("sad", 8)], indent=4)
    (tmp_path / "files").mkdir()
    for name, content in {
        "whole": text.replace("\n", "\r\n"),
        "single": json.dumps(plain_event),
        "cut": text[:-3],
    }.items():
        (tmp_path / "files" / f"{name}.json").write_text(content)
    (tmp_path / "files" / "empty.json").touch()
    (tmp_path / "files" / "_hidden.json").write_text(text)
    files = read_whole_files(spark, f"{tmp_path}/files")
    counts = SnapshotTable(f"{tmp_path}/counts")
    quarantine = SnapshotTable(f"{tmp_path}/quarantine")
    for formats, expected in [(["standard", "plain"], 4), (["standard"], 2)]:
        backfill_files(files, counts, quarantine, formats)
        assert collect_multiset(counts.read(spark), "window_start", "count") == of(
            (window_bound_at(0), expected), (window_bound_at(5), expected)
        )
        quarantined_files = sorted(
            name.rpartition("/")[2] for (name,) in values(quarantine.read(spark))
        )
        assert quarantined_files == ["_hidden.json", "cut.json", "empty.json"]
