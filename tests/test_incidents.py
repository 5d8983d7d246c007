"""Tests for incident and duplicate reports, using synthetic inputs small enough to verify by hand."""

import json

from grandstand.analytics import copies, incidents
from grandstand.analytics.lateness import compute_clock_corrected_counts
from grandstand.analytics.logs import compute_partition_skew
from tests.rows import (
    datetime_at,
    collect_multiset,
    event,
    make_connection_event,
    message,
    of,
    make_reaction,
    make_table_df,
    to_payload,
)


def test_outage_requires_ten_full_seconds_without_events(spark):
    seconds = [*range(60), 69.9, 80]
    reactions_df = make_table_df(
        spark, "reactions", [make_reaction(None, None, second) for second in seconds]
    )
    assert collect_multiset(incidents.detect_ingest_outages(reactions_df)) == of(
        (70, 80, 10, 8.5)
    )


def test_disconnect_storm_counts_only_same_cluster_reconnects_within_window(spark):
    rows = [
        make_connection_event(f"s{user}", "connect", 0, user=user) for user in range(25)
    ]
    rows += [
        make_connection_event(f"s{user}", "close", 101, user=user) for user in range(5)
    ]
    rows += [
        make_connection_event(f"s{user}", "close", 300, user=user)
        for user in range(5, 9)
    ]
    reconnects = [(0, 101, 1), (1, 164.999, 1), (2, 165, 1), (3, 110, 2), (4, 100.5, 1)]
    rows += [
        make_connection_event(f"r{user}", "connect", second, cluster, user)
        for user, second, cluster in reconnects
    ]
    assert collect_multiset(
        incidents.detect_disconnect_storms(make_table_df(spark, "connection_log", rows))
    ) == of((1, 100, 25, 5, 5, 2))


def test_sockets_opened_and_closed_in_same_slot_do_not_trigger_disconnect_storm(spark):
    rows = [
        make_connection_event(f"s{n}", event_type, second)
        for n in range(9)
        for event_type, second in [("connect", 0), ("close", 1)]
    ]
    assert incidents.detect_disconnect_storms(
        make_table_df(spark, "connection_log", rows)
    ).isEmpty()


def test_offset_rewind_counts_only_stored_messages_as_replayed(spark):
    commits = [
        ("relay", 0, offset, datetime_at(second))
        for offset, second in [(9, 1), (2, 2), (3, 2), (3, 3), (20, 4)]
    ]
    messages = [message("{}", offset=offset) for offset in (2, 3, 8, 9)] + [
        message("{}", offset=4, partition=1)
    ]
    rewinds_df = incidents.detect_offset_rewinds(
        make_table_df(spark, "offset_commits", commits),
        make_table_df(spark, "count_log", messages),
    )
    assert collect_multiset(rewinds_df) == of(("relay", 0, 2, 9, 3, 2))


def test_busiest_partition_ties_resolve_to_lowest_id(spark):
    messages = [
        message(None, second, partition=partition)
        for partition, second in [(7, 0), (3, 59), (7, 60)]
    ]
    skew_df = compute_partition_skew(events=make_table_df(spark, "event_log", messages))
    assert collect_multiset(skew_df) == of(
        ("events", 0, 2, 2, 3, 0.5), ("events", 60, 1, 1, 7, 1.0)
    )


def test_resends_are_attributed_to_first_arrival_and_exclude_anonymous_events(spark):
    resent = make_reaction(1, "sad", 1, received=70)
    rows = [
        make_reaction(1, "sad", 1),
        resent,
        resent,
        make_reaction(None, "sad", 61),
        make_reaction(None, "sad", 61),
    ]
    assert collect_multiset(
        copies.compute_resend_rates(make_table_df(spark, "reactions", rows))
    ) == of((0, 1, 1, 1, 3.0), (60, 2, 0, 0, 1.0))


def test_duplicate_files_are_matched_on_parsed_events_not_raw_text(spark):
    events = [event("sad", 1), event("heart", 2)]
    files = {
        "a": to_payload(events),
        "indented": json.dumps([record | {"app": "tv"} for record in events], indent=4),
        "reversed": to_payload(events[::-1]),
        **dict.fromkeys(["empty", "empty too"], "[]"),
        **dict.fromkeys(["cut", "cut too"], to_payload(events)[:-1]),
    }
    assert collect_multiset(
        copies.find_duplicate_files(make_table_df(spark, "event_files", files.items()))
    ) == of(("indented", "a", 2))


def test_corrects_clock_skew_without_shifting_late_events(spark):
    skewed_user_rows = [
        make_reaction(1, "sad", 3600 + second, received=second)
        for second in (6, 200, 300)
    ]
    late_user_rows = [
        make_reaction(2, "sad", 7, received=90),
        make_reaction(2, "sad", 400),
        make_reaction(2, "sad", 500),
    ]
    counts_df = compute_clock_corrected_counts(
        make_table_df(spark, "reactions", skewed_user_rows + late_user_rows)
    )
    assert collect_multiset(counts_df) == of((0, 10, "sad", 2, 1), (5, 15, "sad", 2, 1))
