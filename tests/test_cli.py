"""Run each CLI command on the recorded tables and compare its output with the matching named query."""

import signal
import threading
import time

import pytest

from grandstand.cli import build_parser, main
from grandstand.jobs.profiles import profile_table
from grandstand.operators.counts import above_threshold
from grandstand.operators.events import timed_log_events
from grandstand.operators.published import current_counts
from grandstand.queries import catalog, sql, stated_sql
from grandstand.queries.playback import HALF_TIME_SETTING
from grandstand.schemas import TABLE_SCHEMAS
from grandstand.sinks.tables import AppendTable, SnapshotTable
from grandstand.sources.tables import table_path
from grandstand.streaming import serving
from grandstand.streaming.counting import window_count_table
from grandstand.streaming.sessions import SessionTable
from tests.compare import assert_matches_sql, connect_duckdb
from tests.rows import to_payload, values

DRAIN_ARGS = "--state {work}/state --drain"
REJECTS_ARGS = "--rejects {work}/rejects"
RECEIVER_ARGS = "--clusters {delivery_clusters} --connections {connection_log}"


def make_sink_reader(table_factory, subpath="", shown=lambda df: df):
    return lambda spark, path: shown(table_factory(path + subpath).read(spark))


def json_lines(spark, path):
    return spark.read.text(path, recursiveFileLookup=True)


COMMANDS = {
    f"gateway --source {{submissions}} --sink {{out}} {REJECTS_ARGS} {DRAIN_ARGS}": (
        "gateway_ingest_job",
        make_sink_reader(AppendTable),
    ),
    f"answers --source {{submissions}} --output {{out}} {REJECTS_ARGS}": (
        "submission_outcomes",
        make_sink_reader(SnapshotTable),
    ),
    f"snapshot --source {{event_log}} --output {{out}} {DRAIN_ARGS}": (
        "count_snapshot_job",
        make_sink_reader(SnapshotTable),
    ),
    f"tap --source {{event_log}} --output {{out}} {DRAIN_ARGS}": (
        "raw_tap_job",
        make_sink_reader(AppendTable),
    ),
    f"processor --source {{event_log}} --sink {{out}} --output {{work}} {DRAIN_ARGS}": (
        "live_counts_job",
        make_sink_reader(AppendTable),
    ),
    f"archive --source {{event_log}} --output {{out}} {REJECTS_ARGS} {DRAIN_ARGS}": (
        "event_archive_job",
        make_sink_reader(AppendTable),
    ),
    f"export --source {{event_log}} --output {{out}} {DRAIN_ARGS}": (
        "live_counts_job",
        json_lines,
    ),
    f"count-once --source {{event_log}} --output {{out}} {DRAIN_ARGS}": (
        "stream_deduplicated_counts",
        make_sink_reader(window_count_table, shown=above_threshold),
    ),
    f"closed-windows --source {{reactions}} --output {{out}} {DRAIN_ARGS}": (
        "stream_closed_windows",
        make_sink_reader(AppendTable),
    ),
    f"deliver --source {{socket_frames}} --connections {{connection_log}} --output {{out}} {REJECTS_ARGS} {DRAIN_ARGS}": (
        "stream_socket_broadcast",
        make_sink_reader(AppendTable),
    ),
    f"surges --source {{reactions}} --output {{out}} {DRAIN_ARGS}": (
        "stream_surge_alerts",
        make_sink_reader(AppendTable),
    ),
    f"leaders --source {{reactions}} --output {{out}} {DRAIN_ARGS}": (
        "stream_window_leader",
        make_sink_reader(serving.leader_table, shown=serving.shown_leaders),
    ),
    f"sessions --source {{reactions}} --output {{out}} {DRAIN_ARGS}": (
        "stream_user_sessions",
        make_sink_reader(SessionTable),
    ),
    f"latency --source {{submissions}} --event-log {{event_log}} --output {{out}} {DRAIN_ARGS}": (
        "stream_ingest_latency",
        make_sink_reader(AppendTable),
    ),
    f"relay --source {{count_log}} --sink {{out}} {REJECTS_ARGS} {DRAIN_ARGS}": (
        "count_relay_job",
        make_sink_reader(AppendTable),
    ),
    f"resume-relay --source {{count_log}} --imported {{offset_commits}} --sink {{work}}/l {REJECTS_ARGS} --state {{out}}": (
        "relay_resume",
        make_sink_reader(SnapshotTable, "/report"),
    ),
    f"groups --source {{count_log}} --sink {{out}} --clusters {{delivery_clusters}} --output {{work}}/f {REJECTS_ARGS} "
    f"{DRAIN_ARGS}": ("count_relay_job", make_sink_reader(AppendTable)),
    "compact --source {count_log} --commits {offset_commits} --output {out}": (
        "count_log_compaction_job",
        make_sink_reader(SnapshotTable, "/log"),
    ),
    "purge --source {reactions} --labels {user_labels} --name first --output {out}": (
        "script_purge_job",
        make_sink_reader(AppendTable, "/audit"),
    ),
    f"publish --source {{count_log}} --clusters {{delivery_clusters}} --output {{out}} {REJECTS_ARGS} {DRAIN_ARGS}": (
        "cluster_publisher_job",
        make_sink_reader(AppendTable),
    ),
    f"serve-counts --source {{count_log}} --output {{out}} {REJECTS_ARGS} {DRAIN_ARGS}": (
        "count_table_upsert",
        make_sink_reader(serving.current_count_table),
    ),
    f"subscribers --source {{connection_log}} --output {{out}} {DRAIN_ARGS}": (
        "stream_open_connections",
        make_sink_reader(serving.subscriber_table),
    ),
    f"broadcast --source {{socket_frames}} --connections {{connection_log}} --output {{out}} {REJECTS_ARGS}": (
        "socket_broadcast_job",
        make_sink_reader(SnapshotTable),
    ),
    f"accounts --source {{count_log}} {RECEIVER_ARGS} --output {{out}}": (
        "subscriber_delivery_job",
        make_sink_reader(SnapshotTable),
    ),
    "load --source {reactions} --name all --output {out}": (
        "user_profile_merge",
        make_sink_reader(profile_table, "/profiles"),
    ),
    f"end-to-end --source {{submissions}} {RECEIVER_ARGS} --output {{out}}": (
        "reactions_to_subscribers_job",
        make_sink_reader(SnapshotTable, "/delivered"),
    ),
    "query trending_emoji --tables {tables} --output {out}": (
        "trending_emoji",
        make_sink_reader(AppendTable),
    ),
}


@pytest.fixture
def command(spark, small_tables, tmp_path):
    table_paths = {name: table_path(small_tables, name) for name in TABLE_SCHEMAS}

    def run_command(line: str) -> str:
        placeholders = {
            "out": tmp_path / "out",
            "work": tmp_path,
            "tables": small_tables,
            **table_paths,
        }
        argv = [arg.format(**placeholders) for arg in line.split()]
        main(argv, spark)
        return f"{tmp_path}/out"

    return run_command


@pytest.mark.parametrize("line", COMMANDS, ids=lambda line: line.split()[0])
def test_command_writes_expected_row_count(spark, small_tables, command, line):
    query_name, read_sink = COMMANDS[line]
    assert (
        read_sink(spark, command(line)).count()
        == len(connect_duckdb(small_tables).sql(stated_sql(query_name)))
        > 0
    )


def test_window_and_threshold_are_configurable(spark, small_tables, command):
    output_path = command(
        f"count --source {{event_log}} --sink {{out}} --window 60 --slide 30 --threshold 4 {DRAIN_ARGS}"
    )
    expected_sql = sql.count_by_window(
        sql.assign_windows(sql.LOGGED_EVENTS, 30 * sql.MICROS_PER_SECOND),
        as_text=True,
        above=4,
    )
    assert (
        assert_matches_sql(
            current_counts(AppendTable(output_path).read(spark)),
            expected_sql,
            small_tables,
        )
        > 0
    )


def test_max_ahead_filters_events_with_future_timestamps(spark, small_tables, command):
    output_path = command(
        f"count --source {{event_log}} --sink {{out}} --max-ahead 5 --threshold 0 {DRAIN_ARGS}"
    )
    valid_events_sql = f"(FROM {sql.LOGGED_EVENTS} WHERE t <= epoch_us(appended_at) + {5 * sql.MICROS_PER_SECOND})"
    filtered_sql, unfiltered_sql = (
        sql.count_by_window(sql.assign_windows(source), True, above=0)
        for source in (valid_events_sql, sql.LOGGED_EVENTS)
    )
    published_count = assert_matches_sql(
        current_counts(AppendTable(output_path).read(spark)), filtered_sql, small_tables
    )
    assert 0 < published_count < len(connect_duckdb(small_tables).sql(unfiltered_sql))


def test_count_guarded_matches_reference_sql(spark, small_tables, command):
    output_path = command(
        f"count-guarded --source {{reactions}} --sink {{out}} {REJECTS_ARGS} {DRAIN_ARGS}"
    )
    expected_sql = sql.count_by_window(
        sql.assign_windows(sql.TRUSTED_REACTIONS), as_text=True
    )
    assert (
        assert_matches_sql(
            current_counts(AppendTable(output_path).read(spark)),
            expected_sql,
            small_tables,
        )
        > 0
    )


def test_lag_lists_every_consumer_group(small_tables, command, capsys):
    command("lag --source {count_log} --commits {offset_commits}")
    first_column = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    groups = (
        connect_duckdb(small_tables)
        .sql("SELECT DISTINCT group_name FROM offset_commits")
        .fetchall()
    )
    assert sorted(first_column[1:]) == sorted(name for (name,) in groups)


def test_reactors_estimates_are_within_bounds(spark, command):
    estimates_df = AppendTable(
        command(f"reactors --source {{reactions}} --output {{out}} {DRAIN_ARGS}")
    ).read(spark)
    assert (
        estimates_df.count()
        == estimates_df.filter("users BETWEEN 1 AND reactions").count()
        > 0
    )


def test_backfill_files_uses_configured_time_formats(spark, tmp_path, command):
    (tmp_path / "export.json").write_text(
        to_payload([{"timestamp": f"2025-05-18T00:00:0{n}Z"} for n in (1, 2)])
    )
    output_path = command(
        f"backfill-files --source {{work}}/export.json --output {{out}} {REJECTS_ARGS} --time-formats iso"
    )
    assert SnapshotTable(output_path).read(spark).count() == 2


def test_load_test_generates_no_future_timestamps(spark, command):
    events_df = timed_log_events(
        AppendTable(command("load-test --sink {out} --events 500")).read(spark),
        ["appended_at"],
    )
    assert events_df.filter("event_time <= appended_at").count() == 500


def test_watch_prints_top_ten_counts(small_tables, command, capsys):
    command(f"watch --source {{event_log}} {DRAIN_ARGS}")
    printed_rows = [
        line.replace("|", " ").split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    expected = (
        connect_duckdb(small_tables)
        .sql(stated_sql("preview_counts"))
        .order("place")
        .fetchall()
    )
    assert printed_rows[1:] == [
        [str(rank), start.isoformat(), end.isoformat(), emoji_type, str(total)]
        for rank, start, end, emoji_type, total in expected
    ]


@pytest.mark.parametrize(
    "line, shown",
    [
        ("echo --source {event_log}", '"timestamp":"2025-'),
        ("subscribe --source {count_log}", "Emoji: "),
    ],
)
def test_rerun_does_not_reprint_log_messages(command, capsys, line, shown):
    command(f"{line} {DRAIN_ARGS}")
    assert shown in capsys.readouterr().out
    command(f"{line} {DRAIN_ARGS}")
    assert shown not in capsys.readouterr().out


@pytest.mark.parametrize(
    "line", ["count --source {event_log} --start earliest", "load-stream --rate 50"]
)
def test_sigint_stops_streaming_job_gracefully(spark, command, line):
    def has_input_rows() -> bool:
        return any(
            progress.numInputRows
            for query in spark.streams.active
            for progress in query.recentProgress
        )

    def interrupt_once_running():
        deadline = time.monotonic() + 120
        while not has_input_rows() and time.monotonic() < deadline:
            time.sleep(0.1)
        signal.raise_signal(signal.SIGINT)

    threading.Thread(target=interrupt_once_running, daemon=True).start()
    output_path = command(f"{line} --sink {{out}} --state {{work}}/state")
    assert (
        spark.streams.active == [] and AppendTable(output_path).read(spark).count() > 0
    )


def test_saved_model_reproduces_training_scores(spark, tmp_path, command):
    command(
        "train-scripts --source {reactions} --labels {user_labels} --output {work}/trained"
    )
    scores_table = SnapshotTable(
        command(
            "score-scripts --source {reactions} --trained {work}/trained --output {out}"
        )
    )
    training_scores_df = SnapshotTable(f"{tmp_path}/trained/scores").read(spark)
    assert dict(values(scores_table.read(spark))) == pytest.approx(
        dict(values(training_scores_df, "user_id", "score"))
    )


@pytest.mark.parametrize(
    "line, results",
    [
        (
            "train-moments --moments {match_moments} --until 2025-05-18",
            ["predictions", "recall"],
        ),
        (
            "train-forecast --until 2025-05-18T02:00+02:00",
            ["predictions", "coefficients"],
        ),
        ("train-next-emoji", ["predictions", "accuracy"]),
        ("segment --segments 3", ["viewers", "segments"]),
    ],
)
def test_training_writes_result_tables(spark, command, line, results):
    output_path = command(f"{line} --source {{reactions}} --output {{out}}")
    assert all(
        SnapshotTable(f"{output_path}/{name}").read(spark).dropna().count() > 0
        for name in results
    )


def test_half_time_is_configurable(spark, settings, command):
    settings(HALF_TIME_SETTING, "2025-05-18T00:59:00")
    forecast_df = spark.read.parquet(
        command("query reaction_volume_forecast --tables {tables} --output {out}")
    )
    assert min(values(forecast_df, "slot_start")) == (59 * 60,)


def test_conf_option_requires_key_value_pairs():
    assert build_parser().parse_args(
        ["--conf", "a=b=c", "--conf", "d=", "list"]
    ).conf == [("a", "b=c"), ("d", "")]
    with pytest.raises(SystemExit):
        build_parser().parse_args(["--conf", "a", "list"])


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(catalog())
