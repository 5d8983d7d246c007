"""Tests for reports and maintenance jobs on small, hand-verifiable inputs. Malformed messages are synthetic."""

import pytest

from grandstand.analytics import crowd, gateways, heartbeats, logs, subscribers, viewers
from grandstand.jobs.compaction import compact_count_log
from grandstand.jobs.purge import ReactionStore
from grandstand.sinks.tables import SnapshotTable
from tests.conditions import override_hot_key_threshold
from tests.rows import (
    datetime_at,
    collect_multiset,
    event,
    make_connection_event,
    message,
    of,
    make_reaction,
    submission,
    make_table_df,
    make_count_message,
)


def test_cohort_retention_spans_inactive_periods(spark):
    activity = [(1, 0), (1, 599), (1, 1200), (2, 10), (3, 600), (3, 1799), (None, 1800)]
    retention = viewers.compute_cohort_retention(
        make_table_df(
            spark, "reactions", [make_reaction(user, "sad", t) for user, t in activity]
        )
    )
    assert collect_multiset(retention) == of(
        (0, 0, 2, 2, 1.0), (0, 2, 2, 1, 0.5), (600, 0, 1, 1, 1.0), (600, 1, 1, 1, 1.0)
    )


def test_trending_ranks_growing_type_above_larger_stable_type(spark):
    rows = [("sad", 1)] * 4 + [("sad", 16)] * 5 + [("heart", 17)] * 2 + [("happy", 18)]
    trends = crowd.rank_trending_types(
        make_table_df(spark, "reactions", [make_reaction(1, *row) for row in rows])
    )
    second_window = collect_multiset(
        trends.filter(trends.window_start == datetime_at(10))
    )
    assert second_window == of(
        (10, "heart", 2, 0.25, 0, 2, 1), (10, "sad", 5, 0.625, 4, 1, 2)
    )


def test_survival_treats_open_connections_as_censored(spark):
    connection_events = [
        make_connection_event(name, "connect", 0) for name in "abc"
    ] + [make_connection_event("d", "connect", 60)]
    connection_events += [
        make_connection_event("a", "close", 59),
        make_connection_event("b", "close", 125),
        make_connection_event("c", "error", 130),
    ]
    curve = subscribers.estimate_connection_survival(
        make_table_df(spark, "connection_log", connection_events)
    )
    assert collect_multiset(curve) == of(
        (1, 0, 4, 1, 0, 0.75), (1, 1, 3, 0, 1, 0.75), (1, 2, 2, 1, 1, 0.375)
    )


def test_egress_multiplies_each_message_by_subscriber_count(spark):
    count_log = make_table_df(
        spark,
        "count_log",
        [message("1", 1), message("22", 10), message("{", 11), message("333", 60)],
    )
    connection_log = make_table_df(
        spark,
        "connection_log",
        [
            make_connection_event("a", "connect", 5),
            make_connection_event("b", "connect", 10),
            make_connection_event("a", "close", 60),
        ],
    )
    egress = subscribers.compute_egress(
        count_log,
        make_table_df(
            spark, "delivery_clusters", [(1, datetime_at(0)), (2, datetime_at(60))]
        ),
        connection_log,
    )
    assert collect_multiset(egress) == of(
        (1, 0, 2, 2, 4, 1), (1, 60, 1, 1, 3, 0), (2, 60, 1, 0, 0, 1)
    )


def test_watch_time_merges_overlapping_connections_and_only_gaps_miss_messages(spark):
    intervals = [("a", 1, 0, 10), ("b", 2, 5, 20), ("c", 1, 30, 35), ("d", 1, 35, 40)]
    connect_events = [
        make_connection_event(name, "connect", start, cluster, user=7)
        for name, cluster, start, _ in intervals
    ]
    connection_log = make_table_df(
        spark,
        "connection_log",
        connect_events
        + [
            make_connection_event(name, "close", end, cluster)
            for name, cluster, _, end in intervals
        ],
    )
    assert collect_multiset(subscribers.compute_watch_time(connection_log)) == of(
        (7, 4, 2, 30_000, 20_000, 35_000)
    )
    count_log = make_table_df(
        spark, "count_log", [message("1", second) for second in (9, 10, 29, 30)]
    )
    assert collect_multiset(
        subscribers.find_reconnect_gaps(connection_log, count_log)
    ) == of((7, 1, 10, 30, 2))


def test_concurrency_forward_fills_minutes_without_events(spark):
    connection_events = [
        make_connection_event("a", "connect", 10),
        make_connection_event("b", "connect", 20),
        make_connection_event("b", "close", 30),
        make_connection_event("a", "close", 125),
    ]
    concurrency = subscribers.compute_concurrency(
        make_table_df(spark, "connection_log", connection_events)
    )
    assert collect_multiset(concurrency) == of(
        (1, 0, 0, 2, 20), (1, 60, 1, 1, 60), (1, 120, 1, 1, 120)
    )


def test_transitions_exclude_unlisted_types_and_top_fans_exclude_bots(spark):
    rows = [
        (1, "sad", 0),
        (1, "fire", 1),
        (1, "heart", 2),
        (2, "sad", 5),
        (2, "sad", 6),
        (2, "heart", 10),
    ]
    reactions = make_table_df(spark, "reactions", [make_reaction(*row) for row in rows])
    assert collect_multiset(viewers.compute_type_transitions(reactions)) == of(
        ("sad", "heart", 2, 2, 2 / 3, 3), ("sad", "sad", 1, 1, 1 / 3, 1)
    )
    fans = viewers.rank_top_fans(
        reactions, make_table_df(spark, "user_labels", [(1, 1), (2, 0)])
    )
    assert collect_multiset(fans) == of(("sad", 1, 2, 2, 5), ("heart", 1, 2, 1, 10))


def test_audit_classifies_lost_duplicated_and_unknown_events(spark):
    submitted = [
        submission(event(emoji_type, 0))
        for emoji_type in ("fine", "lost", "lost", "doubled")
    ]
    logged = [
        message(
            [
                event(emoji_type, 0)
                for emoji_type in ("fine", "lost", "doubled", "doubled", "unknown")
            ]
        )
    ]
    audit = gateways.audit_event_loss(
        make_table_df(spark, "submissions", submitted),
        make_table_df(spark, "event_log", logged),
    )
    actual = collect_multiset(
        audit.filter("emoji_type = verdict"), "verdict", "submitted", "logged"
    )
    assert (
        actual == of(("lost", 2, 1), ("doubled", 1, 2), ("unknown", 0, 1))
        and audit.count() == 3
    )


def test_consumer_lag_counts_stored_messages_and_ignores_offset_gaps(spark):
    log = make_table_df(
        spark,
        "count_log",
        [message("1", second, offset) for second, offset in [(1, 4), (2, 5), (3, 9)]],
    )
    assert collect_multiset(logs.find_offset_gaps(counts=log)) == of(
        ("counts", 0, 6, 8, 3, 2, 3)
    )
    commits = make_table_df(
        spark,
        "offset_commits",
        [
            ("a", 0, 10, datetime_at(0)),
            ("a", 0, 7, datetime_at(1)),
            ("b", 3, 1, datetime_at(0)),
        ],
    )
    assert collect_multiset(logs.compute_consumer_group_lag(log, commits)) == of(
        ("a", 0, 7, 10, 1, 3), ("b", 0, None, 10, 3, 1)
    )


def test_connection_times_out_only_if_open_without_pong_at_deadline(spark):
    pongs = {"prompt": 10, "slow": 39.999, "late": 40, "early": 9.999}
    names = [*pongs, "closing", "unborn"]
    heartbeat_events = [(name, 1, "ping", datetime_at(10)) for name in names] + [
        (name, 1, "pong", datetime_at(t)) for name, t in pongs.items()
    ]
    heartbeat_events += [
        ("early", 1, "ping", datetime_at(40)),
        ("prompt", 1, "ping", datetime_at(41)),
        ("slow", 1, "other", datetime_at(70)),
    ]
    connection_events = [
        make_connection_event(name, "connect", 11 if name == "unborn" else 10)
        for name in names
    ] + [make_connection_event("closing", "close", 40)]
    messages = [
        message("1", 10),
        message("22", 20),
        message("{", 21),
        message("333", 39),
        message("4444", 40),
    ]
    inputs = {
        "heartbeat_log": heartbeat_events,
        "connection_log": connection_events,
        "count_log": messages,
        "delivery_clusters": [(1, datetime_at(20))],
    }
    timed_out = heartbeats.find_timed_out_connections(
        *[make_table_df(spark, name, rows) for name, rows in inputs.items()]
    )
    assert collect_multiset(timed_out) == of(
        (1, "late", 10, 40, 2, 5), (1, "early", 10, 40, 2, 5)
    )


@pytest.mark.parametrize("hot_rows", [1, 10**6], ids=["in blocks", "whole"])
def test_ingest_latency_matches_each_submission_to_earliest_eligible_logged_event(
    spark, scattered, hot_rows
):
    sad_event = event("sad", 1)
    submissions = make_table_df(
        spark,
        "submissions",
        [
            submission(sad_event, second, seq=seq)
            for seq, second in enumerate([1, 5, 6, 9001])
        ],
    )
    log_entries = [
        ([sad_event], 0, 1),
        ([7, sad_event, sad_event], 5, 3),
        ([sad_event], 5, 4),
        (sad_event, 7, 5),
        ([sad_event], 9000.0009, 2),
    ]
    with override_hot_key_threshold(hot_rows):
        actual = collect_multiset(
            gateways.compute_ingest_latency(
                submissions,
                make_table_df(
                    spark, "event_log", [message(*entry) for entry in log_entries]
                ),
            )
        )
    assert actual == of(
        (0, 0, 3, 1, 4_000),
        (1, 0, 3, 1, 0),
        (2, 0, 2, 0, 8_994_000),
        (3, None, None, None, None),
    )


def test_purge_decrements_and_retracts_counts_idempotently(spark, tmp_path):
    rows = [
        (1, "sad"),
        (2, "sad"),
        (9, "sad"),
        (9, None),
        (None, None),
        (1, "heart"),
        (3, "heart"),
        (9, "lone"),
    ]
    store = ReactionStore.under(str(tmp_path))
    store.fill(
        make_table_df(
            spark,
            "reactions",
            [
                *(make_reaction(*row, 6) for row in rows),
                (0, 9, "sad", "junk", datetime_at(0)),
            ],
        )
    )
    for _ in range(2):
        audit = store.purge(
            make_table_df(spark, "user_labels", [(1, 0), (9, 1)]), "first"
        )
    expected = [
        ("sad", 3, 2, "lowered"),
        (None, 2, 1, "withdrawn"),
        ("heart", 2, 2, "unchanged"),
    ]
    assert collect_multiset(audit.drop("window_start", "window_end")) == of(
        *expected * 2
    )
    assert collect_multiset(store.counts.read(spark), "emoji_type", "count") == of(
        *[("sad", 2), ("heart", 2)] * 2
    )
    assert collect_multiset(store.reactions.read(spark), "user_id") == of(
        (1,), (1,), (2,), (3,), (None,)
    )


def test_compaction_keeps_max_counts_and_unread_messages_and_is_idempotent(
    spark, tmp_path
):
    payloads = [
        make_count_message(0, "sad", 2),
        make_count_message(0, "sad", 5),
        make_count_message(0, "sad", 5),
        "{",
        make_count_message(0, "sad", 3),
        "{",
    ]
    messages = [
        message(payload, offset=offset) for offset, payload in enumerate(payloads)
    ] + [message("[]", 0, 0, 1)]
    commits = make_table_df(
        spark,
        "offset_commits",
        [
            ("a", 0, 4, datetime_at(0)),
            ("b", 0, 9, datetime_at(0)),
            ("b", 1, 9, datetime_at(0)),
        ],
    )
    compacted = SnapshotTable(f"{tmp_path}/log")
    summary = SnapshotTable(f"{tmp_path}/summary")
    count_log = make_table_df(spark, "count_log", messages)
    for removed_count in (3, 0):
        count_log = compact_count_log(count_log, commits, compacted, summary)
        unread = [
            (*messages[4], 3, "unread"),
            (*messages[5], None, "unread"),
            (*messages[6], None, "unread"),
        ]
        assert collect_multiset(count_log) == of(
            *[(*row[:2], 0, *row[3:]) for row in [(*messages[1], 5, "keeper"), *unread]]
        )
        assert collect_multiset(summary.read(spark)) == of(
            (0, 3, removed_count), (1, 1, 0)
        )
