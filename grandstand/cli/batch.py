"""CLI commands that run batch jobs."""

import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from grandstand.analytics.logs import compute_consumer_group_lag
from grandstand.cli.options import (
    CLUSTERS,
    COMMITS,
    CONNECTIONS,
    COUNT_LOG,
    FRAMES,
    GROUP,
    OUTPUT,
    REACTIONS,
    REJECTS,
    STATE,
    SUBMISSIONS,
    EVENT_LOG_SINK,
    RELAY_LOG_SINK,
    WINDOWS,
    Args,
    Commands,
    Option,
    commits_from_args,
    number_option,
    path_option,
    windows_from_args,
)
from grandstand.functions.times import TIME_FORMATS, parse_instant
from grandstand.jobs.answers import write_submission_responses
from grandstand.jobs.backfill import (
    FILE_TIME_FORMATS,
    backfill_files,
    load_window_counts,
)
from grandstand.jobs.broadcast import broadcast_frames
from grandstand.jobs.compaction import compact_count_log
from grandstand.jobs.end_to_end import run_end_to_end
from grandstand.jobs.profiles import load_profiles, profile_table, type_count_table
from grandstand.jobs.purge import ReactionStore
from grandstand.jobs.relay_resume import resume_relay
from grandstand.models.behaviour import classify_users, score_users
from grandstand.models.forecast import forecast_volume
from grandstand.models.moment_kinds import classify_moments
from grandstand.models.next_emoji import predict_next_emoji
from grandstand.models.segments import NUM_SEGMENTS, segment_users
from grandstand.operators.delivery import delivery_totals
from grandstand.operators.gateway import encode_event_messages
from grandstand.queries import catalog
from grandstand.schemas import TABLE_SCHEMAS
from grandstand.sinks.tables import AppendTable, SnapshotTable
from grandstand.sources.json_files import read_whole_files
from grandstand.sources.logs import open_log
from grandstand.sources.synthetic import LoadProfile, generate_events
from grandstand.sources.tables import read_with_schema, stream_parquet
from grandstand.streaming import counting
from grandstand.streaming.consumers import OffsetStore

commands = Commands()

_COMMITTED_OFFSETS = path_option("--commits", "the table of committed offsets")
_LABELS = path_option("--labels", "moderators' verdicts on users")
_UNTIL = Option(
    "--until",
    {
        "required": True,
        "type": parse_instant,
        "metavar": "TIME",
        "help": "train before this time, and test from it",
    },
)


@commands.add("answers", SUBMISSIONS, OUTPUT, REJECTS)
def _answers(spark: SparkSession, args: Args) -> None:
    """Write the gateway's response to each submission."""
    tables = SnapshotTable(args.output), SnapshotTable(args.rejects)
    write_submission_responses(
        read_with_schema(spark, args.source, "submissions"), *tables
    )


@commands.add(
    "resume-relay", COUNT_LOG, GROUP, *COMMITS, RELAY_LOG_SINK, REJECTS, STATE
)
def _resume_relay(spark: SparkSession, args: Args) -> None:
    """Forward pending messages, resuming from the relay consumer group's committed offsets."""
    logs = (open_log(args.source), open_log(args.sink))
    report_table = SnapshotTable(f"{args.state}/report")
    resume_relay(
        spark,
        *logs,
        AppendTable(args.rejects),
        commits_from_args(spark, args),
        report_table,
        args.group,
    ).show()


@commands.add("lag", COUNT_LOG, _COMMITTED_OFFSETS)
def _lag(spark: SparkSession, args: Args) -> None:
    """Show each consumer group's lag on the count log, in messages."""
    lag_df = compute_consumer_group_lag(
        open_log(args.source).backlog(spark, None),
        OffsetStore(args.commits).read(spark),
    )
    totals_df = lag_df.groupBy("group_name").agg(
        F.sum("unread").alias("unread"), F.min("oldest_unread_at").alias("since")
    )
    totals_df.orderBy(F.desc("unread"), "group_name").show()


@commands.add("compact", COUNT_LOG, _COMMITTED_OFFSETS, OUTPUT)
def _compact(spark: SparkSession, args: Args) -> None:
    """Write a compacted copy of the count log, dropping superseded messages that all consumer groups have read."""
    outputs = SnapshotTable(f"{args.output}/log"), SnapshotTable(
        f"{args.output}/summary"
    )
    compact_count_log(
        open_log(args.source).backlog(spark, None),
        OffsetStore(args.commits).read(spark),
        *outputs,
    )


@commands.add(
    "purge",
    Option(
        "--source", {"metavar": "PATH", "help": "reactions to fill a new store with"}
    ),
    _LABELS,
    path_option("--name", "a name for this purge; it counts only once", "NAME"),
    OUTPUT,
)
def _purge(spark: SparkSession, args: Args) -> None:
    """Purge users labelled as bots from a reaction store and correct its counts."""
    store = ReactionStore.under(args.output)
    if args.source:
        store.fill(read_with_schema(spark, args.source, "reactions"))
    store.purge(read_with_schema(spark, args.labels, "user_labels"), args.name).groupBy(
        "status"
    ).count().show()


@commands.add("broadcast", FRAMES, CONNECTIONS, OUTPUT, REJECTS)
def _broadcast(spark: SparkSession, args: Args) -> None:
    """Record which connections received each frame."""
    inputs = read_with_schema(spark, args.source, "socket_frames"), read_with_schema(
        spark, args.connections, "connection_log"
    )
    broadcast_frames(*inputs, SnapshotTable(args.output), SnapshotTable(args.rejects))


@commands.add("accounts", COUNT_LOG, CLUSTERS, CONNECTIONS, OUTPUT)
def _accounts(spark: SparkSession, args: Args) -> None:
    """Write per-connection delivery totals for the count log."""
    receivers = read_with_schema(
        spark, args.clusters, "delivery_clusters"
    ), read_with_schema(spark, args.connections, "connection_log")
    SnapshotTable(args.output).replace(
        delivery_totals(open_log(args.source).read(spark), *receivers)
    )


@commands.add(
    "backfill-files",
    path_option("--source", "folder of exported JSON files"),
    OUTPUT,
    REJECTS,
    Option(
        "--time-formats",
        {"nargs": "+", "choices": tuple(TIME_FORMATS), "default": FILE_TIME_FORMATS},
    ),
    *WINDOWS,
)
def _backfill_files(spark: SparkSession, args: Args) -> None:
    """Backfill window counts from exported files."""
    tables = SnapshotTable(args.output), SnapshotTable(args.rejects)
    backfill_files(
        read_whole_files(spark, args.source),
        *tables,
        args.time_formats,
        windows_from_args(args),
    )


@commands.add(
    "load",
    REACTIONS,
    path_option("--name", "a name for this load; it counts only once", "NAME"),
    OUTPUT,
)
def _load(spark: SparkSession, args: Args) -> None:
    """Merge a batch of reactions into the stored window counts and user profiles."""
    reactions_df = read_with_schema(spark, args.source, "reactions")
    output_dir = args.output
    load_window_counts(
        reactions_df,
        args.name,
        counting.window_count_table(f"{output_dir}/window_counts"),
    )
    load_profiles(
        reactions_df,
        args.name,
        type_count_table(f"{output_dir}/tallies"),
        profile_table(f"{output_dir}/profiles"),
    )


@commands.add("end-to-end", SUBMISSIONS, CLUSTERS, CONNECTIONS, OUTPUT, *WINDOWS)
def _end_to_end(spark: SparkSession, args: Args) -> None:
    """Run the full pipeline, from submissions to count delivery."""
    submissions_df = stream_parquet(spark, args.source, TABLE_SCHEMAS["submissions"])
    receivers = read_with_schema(
        spark, args.clusters, "delivery_clusters"
    ), read_with_schema(spark, args.connections, "connection_log")
    deliveries_df = run_end_to_end(
        submissions_df, *receivers, args.output, windows_from_args(args)
    )
    SnapshotTable(f"{args.output}/delivered").replace(deliveries_df)


@commands.add(
    "load-test",
    EVENT_LOG_SINK,
    number_option("--events", 10_000, "events to send"),
    number_option("--users", LoadProfile.users, "distinct users"),
    number_option(
        "--interval-ms",
        LoadProfile.interval_ms,
        "milliseconds between the events' times",
    ),
    number_option("--seed", LoadProfile.seed, "seed of the draws"),
)
def _load_test(spark: SparkSession, args: Args) -> None:
    """Append uniformly distributed synthetic events to the event log, with timestamps ending at the current time."""
    now_ms = time.time_ns() // 1_000_000
    profile = LoadProfile(
        users=args.users, interval_ms=args.interval_ms, seed=args.seed
    )
    events_df = generate_events(
        spark, args.events, now_ms - args.events * args.interval_ms, profile
    )
    open_log(args.sink).append(
        encode_event_messages(events_df, F.current_timestamp()), f"load-test-{now_ms}"
    )


@commands.add("train-scripts", REACTIONS, _LABELS, OUTPUT)
def _train_scripts(spark: SparkSession, args: Args) -> None:
    """Train a bot classifier and save the model, its scores and its holdout metrics."""
    classify_users(
        read_with_schema(spark, args.source, "reactions"),
        read_with_schema(spark, args.labels, "user_labels"),
        args.output,
    )
    SnapshotTable(f"{args.output}/quality").read(spark).show()


@commands.add(
    "score-scripts",
    REACTIONS,
    path_option("--trained", "the output of train-scripts"),
    OUTPUT,
)
def _score_scripts(spark: SparkSession, args: Args) -> None:
    """Score users from another broadcast with a saved bot classifier."""
    SnapshotTable(args.output).replace(
        score_users(read_with_schema(spark, args.source, "reactions"), args.trained)
    )


@commands.add(
    "train-moments",
    REACTIONS,
    path_option("--moments", "the timeline of the match"),
    _UNTIL,
    OUTPUT,
)
def _train_moments(spark: SparkSession, args: Args) -> None:
    """Train a match moment classifier on reactions and save the model, its predictions and its recall."""
    inputs = read_with_schema(spark, args.source, "reactions"), read_with_schema(
        spark, args.moments, "match_moments"
    )
    SnapshotTable(f"{args.output}/predictions").replace(
        classify_moments(*inputs, args.until, args.output)
    )
    SnapshotTable(f"{args.output}/recall").read(spark).show()


@commands.add("train-forecast", REACTIONS, _UNTIL, OUTPUT)
def _train_forecast(spark: SparkSession, args: Args) -> None:
    """Train a model to forecast the next 5 seconds of traffic and save its coefficients and predictions."""
    coefficients_table = SnapshotTable(f"{args.output}/coefficients")
    forecast_df = forecast_volume(
        read_with_schema(spark, args.source, "reactions"),
        args.until,
        coefficients_table,
    )
    SnapshotTable(f"{args.output}/predictions").replace(forecast_df)
    coefficients_table.read(spark).show()


@commands.add("train-next-emoji", REACTIONS, OUTPUT)
def _train_next_emoji(spark: SparkSession, args: Args) -> None:
    """Train a model to predict a user's next emoji and save the model, its predictions and its accuracy."""
    predict_next_emoji(read_with_schema(spark, args.source, "reactions"), args.output)
    SnapshotTable(f"{args.output}/accuracy").read(spark).show()


@commands.add(
    "segment",
    REACTIONS,
    number_option("--segments", NUM_SEGMENTS, "number of segments"),
    OUTPUT,
)
def _segment(spark: SparkSession, args: Args) -> None:
    """Cluster viewers by emoji distribution and save the segment assignments and segment profiles."""
    summary_table = SnapshotTable(f"{args.output}/segments")
    assignments_df = segment_users(
        read_with_schema(spark, args.source, "reactions"), summary_table, args.segments
    )
    SnapshotTable(f"{args.output}/viewers").replace(assignments_df)
    summary_table.read(spark).show()


@commands.add(
    "query",
    Option(
        "name",
        {
            "choices": tuple(catalog()),
            "metavar": "NAME",
            "help": "see the list command",
        },
    ),
    path_option("--tables", "folder with the tables as NAME.parquet"),
    Option(
        "--output",
        {
            "metavar": "PATH",
            "help": "new folder for the result (default: show its first rows)",
        },
    ),
)
def _query(spark: SparkSession, args: Args) -> None:
    """Run a named query against a directory of tables."""
    result_df = catalog()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
