"""Tests for submission validation and envelope batching. The malformed request bodies are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from grandstand.cli import main
from grandstand.jobs.answers import write_submission_responses
from grandstand.operators import gateway
from grandstand.operators.events import timed_log_events
from grandstand.queries.ingest import gateway_ingest_job
from grandstand.sinks.tables import AppendTable, SnapshotTable
from grandstand.sources.logs import ParquetLog
from grandstand.streaming.ingest import start_archive, start_gateway, start_tap
from tests.rows import (
    StreamInput,
    collect_multiset,
    event,
    message,
    of,
    submission,
    make_table_df,
    to_payload,
    values,
    write_table,
)


def test_response_status_and_message_match_validation_result(spark):
    valid_event = event("sad", 1)
    overrides = [{"user_id": v} for v in ("0", -1, [], {}, 0.5)] + [
        {"emoji_type": " "},
        {"timestamp": "junk"},
        {"x": 0},
    ]
    cases = {
        gateway.RECEIVED: [
            valid_event,
            *(valid_event | override for override in overrides),
        ],
        gateway.MISSING_FIELDS: [
            *(
                valid_event | {name: empty}
                for name in valid_event
                for empty in (None, False, 0, 0.0, -0.0, "")
            ),
            *(
                {key: value for key, value in valid_event.items() if key != name}
                for name in valid_event
            ),
            *(
                to_payload(valid_event).replace(":1,", f":{zero},")
                for zero in ("0e5", "-0", "0.000")
            ),
            *(
                to_payload(valid_event).upper(),
                to_payload(valid_event).replace("}", ',"user_id":0}'),
                None,
                "",
                [valid_event],
                " [] ",
            ),
        ],
        gateway.INVALID_JSON: [
            to_payload(valid_event)[:-1],
            to_payload(valid_event) + "x",
            " ",
            "null",
            "7",
            '"heart"',
            "[1,",
        ],
    }
    bodies = [submission(body) for bodies in cases.values() for body in bodies]
    responses_df = gateway.with_response(
        gateway.validate_submissions(make_table_df(spark, "submissions", bodies))
    )
    assert set(values(responses_df, "body", "status", "message")) == {
        (to_payload(body), 200 if response == gateway.RECEIVED else 400, response)
        for response, bodies in cases.items()
        for body in bodies
    }


def test_rejected_bodies_are_stored_verbatim_and_rerun_is_idempotent(spark, tmp_path):
    rows = [
        submission(body, seq=seq)
        for seq, body in enumerate([event("sad", 1), "{oops", None])
    ]
    responses = SnapshotTable(f"{tmp_path}/answers")
    rejects = SnapshotTable(f"{tmp_path}/rejects")
    for _ in range(2):
        responses_df = write_submission_responses(
            make_table_df(spark, "submissions", rows), responses, rejects
        )
    assert collect_multiset(responses_df, "seq", "status", "emoji_type") == of(
        (0, 200, "sad"), (1, 400, None), (2, 400, None)
    )
    rejected_rows = collect_multiset(rejects.read(spark), "body", "reason")
    assert rejected_rows == of(
        ("{oops", gateway.INVALID_JSON), (None, gateway.MISSING_FIELDS)
    )


def screen_rows(spark, rows):
    return gateway.validate_submissions(make_table_df(spark, "submissions", rows))


def test_envelopes_preserve_arrival_order_and_values_and_drop_extra_fields(spark):
    atypical_event = {
        "user_id": "7",
        "emoji_type": {"z": [1.5, None], "a": 'so "close"'},
        "timestamp": 12.0,
    }
    rows = [
        submission(event("a", 0), 0.499, seq=1),
        submission(atypical_event | {"app": "tv"}, 0.1, seq=9),
        submission(event("b", 0), 0.1, seq=5),
        submission(event("c", 0), 0.5, seq=2),
        submission(event("d", 0), 0.1, gateway=2, seq=3),
        submission("{", 1.0, seq=4),
    ]
    envelopes_df = gateway.batch_envelopes(screen_rows(spark, rows))
    assert collect_multiset(envelopes_df) == of(
        (
            1,
            0.0,
            0.5,
            3,
            5,
            1,
            to_payload([event("b", 0), atypical_event, event("a", 0)]),
        ),
        (1, 0.5, 1.0, 1, 2, 2, to_payload([event("c", 0)])),
        (2, 0.0, 0.5, 1, 3, 3, to_payload([event("d", 0)])),
    )


def test_query_and_cli_batch_burst_into_one_ordered_envelope_despite_rejects(
    spark, tmp_path
):
    events = [event("sad", 0, user) for user in range(1, 12_001)]
    rows = [
        submission(body, seq=seq) for seq, body in enumerate(events + ["{"] * 10_000)
    ]
    write_table(tmp_path / "submissions.parquet", "submissions", rows[::-1])
    paths = {
        "source": "submissions.parquet",
        "sink": "log",
        "rejects": "rejects",
        "state": "state",
    }
    main(
        [
            "gateway",
            "--drain",
            *(f"--{name}={tmp_path / path}" for name, path in paths.items()),
        ],
        spark,
    )
    assert values(ParquetLog(f"{tmp_path}/log").read(spark), "msg_value") == [
        (to_payload(events).encode(),)
    ]
    assert values(gateway_ingest_job(spark, str(tmp_path))) == [
        (1, 0, 12_000, 0, 11_999, to_payload(events))
    ]


def test_max_events_splits_envelopes_into_consecutive_parts(spark):
    rows = [
        submission(event("sad", 0, seq) if seq % 2 else "{", seq=seq)
        for seq in range(10)
    ]
    parts_df = gateway.batch_envelopes(screen_rows(spark, rows[::-1]), max_events=2)
    assert collect_multiset(parts_df, "part", "events", "first_seq", "last_seq") == of(
        (1, 2, 1, 3), (2, 2, 5, 7), (3, 1, 9, 9)
    )


def test_accepted_bodies_do_not_corrupt_shared_envelope(spark):
    adversarial_values = [
        '{"a":{"b":1,"b":2},"a":3}',
        "1e999",
        "9" * 900,
        "9" * 1100,
        '"\\ud800"',
        '"\\u0000"',
    ]
    adversarial_values += ["[" * depth + "]" * depth for depth in range(990, 1002)]
    rows = [
        submission(to_payload(event("x", 1)).replace(":1,", f":{value},"))
        for value in adversarial_values
    ]
    validated_df = screen_rows(spark, [*rows, submission(event("sad", 1))])
    events_df = timed_log_events(
        gateway.encode_envelope_messages(validated_df), with_user=True
    )
    assert events_df.count() == validated_df.filter("accepted").count() > 1


class FailingSink(AppendTable):
    def append(self, df, label):
        raise OSError("made-up outage")


def test_gateway_writes_exactly_once_after_failure_between_sinks(spark, tmp_path, run):
    source = StreamInput(spark, tmp_path, "submissions")
    log = ParquetLog(f"{tmp_path}/log")
    rejects_path = f"{tmp_path}/rejects"
    initial_stream_df = source.put(submission(event("a", 1)), submission("{oops"))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        start_gateway(
            initial_stream_df, log, FailingSink(rejects_path), run
        ).awaitTermination()
    for batch in ([submission(event("b", 2)), submission({})], []):
        start_gateway(
            source.put(*batch), log, AppendTable(rejects_path), run
        ).awaitTermination()
    assert collect_multiset(
        timed_log_events(log.read(spark), ["msg_key"]), "msg_key", "emoji_type"
    ) == of((None, "a"), (None, "b"))
    rejected_rows = collect_multiset(
        AppendTable(rejects_path).read(spark), "body", "reason"
    )
    assert rejected_rows == of(
        ("{oops", "Invalid JSON"), ("{}", "Missing required fields")
    )


def test_tap_emits_all_messages_and_archive_quarantines_unparseable_ones(
    spark, tmp_path, run
):
    source = StreamInput(spark, tmp_path, "event_log")
    tap, archive, quarantine = (
        AppendTable(f"{tmp_path}/{name}") for name in ("tap", "archive", "quarantine")
    )
    payloads = [
        [event("a", 1, "7"), None],
        event(5, 2),
        b"\xff",
        None,
        "",
        [],
        [event("a", 1), 3],
        "x" * 50_000,
    ]
    messages = [
        message(payload, offset=offset) for offset, payload in enumerate(payloads)
    ]
    for batch in (messages[:3], messages[3:], []):
        stream_df = source.put(*batch)
        start_tap(stream_df, tap, run).awaitTermination()
        start_archive(stream_df, archive, quarantine, run).awaitTermination()
    assert collect_multiset(tap.read(spark), "value") == of(
        *(("�" if p == b"\xff" else to_payload(p),) for p in payloads)
    )
    archived_rows = collect_multiset(
        archive.read(spark),
        "log_offset",
        "position",
        "user_id",
        "emoji_type",
        "event_time",
    )
    assert archived_rows == of(
        (0, 0, None, "a", 1), (0, 1, None, None, None), (1, 0, 1, "5", 2)
    )
    assert collect_multiset(quarantine.read(spark), "log_offset", "msg_value") == of(
        *((n, messages[n][4]) for n in (2, 3, 4, 6, 7))
    )
