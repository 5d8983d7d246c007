"""CLI commands that run streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
    WINDOW_SHAPE,
    WINDOWS,
    Args,
    Commands,
    Option,
    commits_from_args,
    number_option,
    path_option,
    windows_from_args,
)
from grandstand.operators.events import timed_events, timed_log_events
from grandstand.operators.gateway import FLUSH_MS, encode_event_messages
from grandstand.schemas import TABLE_SCHEMAS
from grandstand.sinks.tables import AppendTable, SnapshotTable
from grandstand.sinks.writers import ExportSink
from grandstand.sources.logs import (
    EARLIEST,
    LATEST,
    MessageLog,
    read_log_stream,
    open_log,
)
from grandstand.sources.synthetic import EVENTS_PER_SECOND, stream_events
from grandstand.sources.tables import read_with_schema, stream_parquet
from grandstand.streaming import console, counting, ingest, serving
from grandstand.streaming.alerts import start_surge_alerts
from grandstand.streaming.broadcast import start_broadcast
from grandstand.streaming.latency import HORIZON_SECONDS, start_ingest_latency
from grandstand.streaming.processor import Outputs, run_processor
from grandstand.streaming.relay import (
    ClusterFeeds,
    build_publisher,
    build_relay,
    run_consumer_groups,
)
from grandstand.streaming.runner import RunConfig, await_all, start_foreach_batch
from grandstand.streaming.sessions import GAP_SECONDS, SessionTable, start_user_sessions

commands = Commands()

_STREAM_OPTIONS = (
    STATE,
    Option(
        "--drain", {"action": "store_true", "help": "process what is there, then stop"}
    ),
    Option("--interval", {"help": 'time between triggers, such as "5 seconds"'}),
    number_option(
        "--per-trigger", None, "most files or offsets that one trigger takes"
    ),
    number_option(
        "--partitions", None, "state stores of a new job (default: to suit the job)"
    ),
)
_START = Option(
    "--start",
    {
        "choices": (EARLIEST, LATEST),
        "help": "where a new job joins (default: latest, or earliest with --drain)",
    },
)
_EVENT_LOG = (path_option("--source", "the event log", "LOG"), _START)
_LOGGED_EVENTS = (
    *_EVENT_LOG,
    number_option(
        "--max-ahead",
        None,
        "skip events stamped more than this many seconds after they were logged",
    ),
)
_COUNT_LOG_SINK = path_option("--sink", "the count log", "LOG")
_CLUSTERS = (
    CLUSTERS,
    Option(
        "--cluster-ids",
        {
            "type": int,
            "nargs": "+",
            "metavar": "ID",
            "help": "clusters to serve (default: all)",
        },
    ),
)
_GAP = number_option("--gap", GAP_SECONDS, "seconds of silence that end a session")


def _build_run_config(args: Args) -> RunConfig:
    return RunConfig(args.state, args.drain, args.interval, args.partitions)


def _read_table_stream(spark: SparkSession, args: Args, table_name: str) -> DataFrame:
    return stream_parquet(
        spark, args.source, TABLE_SCHEMAS[table_name], args.per_trigger
    )


def _source(args: Args) -> MessageLog:
    return open_log(args.source, args.per_trigger)


def _read_log_stream(spark: SparkSession, args: Args) -> DataFrame:
    """Stream the source log from the job's checkpoint, or from ``--start`` for a new job."""
    return read_log_stream(
        spark,
        _source(args),
        args.state,
        args.start or (EARLIEST if args.drain else LATEST),
    )


def _read_clusters(spark: SparkSession, args: Args) -> DataFrame:
    clusters_df = read_with_schema(spark, args.clusters, "delivery_clusters")
    return (
        clusters_df.filter(F.col("cluster_id").isin(*args.cluster_ids))
        if args.cluster_ids
        else clusters_df
    )


def _read_event_stream(spark: SparkSession, args: Args) -> DataFrame:
    return timed_log_events(_read_log_stream(spark, args), max_ahead=args.max_ahead)


@commands.add(
    "gateway",
    SUBMISSIONS,
    EVENT_LOG_SINK,
    REJECTS,
    number_option("--flush-ms", FLUSH_MS, "milliseconds of arrivals per envelope"),
    number_option(
        "--max-events",
        None,
        "cut envelopes into numbered parts of this size (default: never)",
    ),
    *_STREAM_OPTIONS,
)
def _gateway(spark: SparkSession, args: Args) -> None:
    """Validate submissions and append the accepted events to the event log."""
    submissions_df = _read_table_stream(spark, args, "submissions")
    sinks = open_log(args.sink), AppendTable(args.rejects)
    await_all(
        ingest.start_gateway(
            submissions_df,
            *sinks,
            _build_run_config(args),
            args.flush_ms,
            args.max_events,
        )
    )


@commands.add("count", *_LOGGED_EVENTS, _COUNT_LOG_SINK, *WINDOWS, *_STREAM_OPTIONS)
def _count(spark: SparkSession, args: Args) -> None:
    """Count reactions per window and emoji type, and publish updated counts."""
    events_df = _read_event_stream(spark, args)
    await_all(
        counting.start_count_updates(
            events_df,
            open_log(args.sink),
            _build_run_config(args),
            windows_from_args(args),
        )
    )


@commands.add("snapshot", *_LOGGED_EVENTS, OUTPUT, *WINDOWS, *_STREAM_OPTIONS)
def _snapshot(spark: SparkSession, args: Args) -> None:
    """Overwrite a snapshot of all window counts, every 5 seconds by default."""
    events_df = _read_event_stream(spark, args)
    await_all(
        counting.start_count_snapshot(
            events_df,
            SnapshotTable(args.output),
            _build_run_config(args),
            windows_from_args(args),
        )
    )


@commands.add("tap", *_EVENT_LOG, OUTPUT, *_STREAM_OPTIONS)
def _tap(spark: SparkSession, args: Args) -> None:
    """Append every log message to a table as text."""
    await_all(
        ingest.start_tap(
            _read_log_stream(spark, args),
            AppendTable(args.output),
            _build_run_config(args),
        )
    )


@commands.add(
    "processor", *_LOGGED_EVENTS, _COUNT_LOG_SINK, OUTPUT, *WINDOWS, *_STREAM_OPTIONS
)
def _processor(spark: SparkSession, args: Args) -> None:
    """Run the tap, count and snapshot queries together and record their progress."""
    outputs = Outputs.under(args.output, open_log(args.sink))
    run_processor(
        _read_log_stream(spark, args),
        outputs,
        _build_run_config(args),
        windows_from_args(args),
        args.max_ahead,
    )


@commands.add("watch", *_LOGGED_EVENTS, *WINDOWS, *_STREAM_OPTIONS)
def _watch(spark: SparkSession, args: Args) -> None:
    """Print the top ten window counts, every 5 seconds by default."""
    events_df = _read_event_stream(spark, args)
    await_all(
        console.start_count_preview(
            events_df, _build_run_config(args), windows_from_args(args)
        )
    )


@commands.add(
    "echo", path_option("--source", "any log", "LOG"), _START, *_STREAM_OPTIONS
)
def _echo(spark: SparkSession, args: Args) -> None:
    """Print a preview of the raw messages in each micro-batch."""
    await_all(
        console.start_echo(_read_log_stream(spark, args), _build_run_config(args))
    )


@commands.add("archive", *_EVENT_LOG, OUTPUT, REJECTS, *_STREAM_OPTIONS)
def _archive(spark: SparkSession, args: Args) -> None:
    """Parse the event log into a table of typed events."""
    tables = AppendTable(args.output), AppendTable(args.rejects)
    await_all(
        ingest.start_archive(
            _read_log_stream(spark, args), *tables, _build_run_config(args)
        )
    )


@commands.add("export", *_LOGGED_EVENTS, OUTPUT, *WINDOWS, *_STREAM_OPTIONS)
def _export(spark: SparkSession, args: Args) -> None:
    """Export updated counts as JSON Lines files."""
    events_df = _read_event_stream(spark, args)
    await_all(
        counting.start_count_export(
            events_df,
            ExportSink(args.output),
            _build_run_config(args),
            windows_from_args(args),
        )
    )


@commands.add("count-once", *_LOGGED_EVENTS, OUTPUT, *WINDOW_SHAPE, *_STREAM_OPTIONS)
def _count_once(spark: SparkSession, args: Args) -> None:
    """Maintain a table of window counts over deduplicated events."""
    table = counting.window_count_table(args.output)
    windows = windows_from_args(args)
    await_all(
        counting.start_deduplicated_counts(
            _read_log_stream(spark, args),
            table,
            _build_run_config(args),
            windows,
            args.max_ahead,
        )
    )


@commands.add(
    "count-guarded", REACTIONS, _COUNT_LOG_SINK, REJECTS, *WINDOWS, *_STREAM_OPTIONS
)
def _count_guarded(spark: SparkSession, args: Args) -> None:
    """Publish counts of stored reactions, quarantining reactions with future timestamps."""
    sinks = open_log(args.sink), AppendTable(args.rejects)
    await_all(
        *counting.start_counts_with_quarantine(
            _read_table_stream(spark, args, "reactions"),
            *sinks,
            _build_run_config(args),
            windows_from_args(args),
        )
    )


@commands.add("closed-windows", REACTIONS, OUTPUT, *WINDOWS, *_STREAM_OPTIONS)
def _closed_windows(spark: SparkSession, args: Args) -> None:
    """Append each window's count once it is final."""
    events_df = counting.drop_future_events(
        _read_table_stream(spark, args, "reactions")
    )
    await_all(
        counting.start_closed_windows(
            events_df,
            AppendTable(args.output),
            _build_run_config(args),
            windows_from_args(args),
        )
    )


@commands.add("surges", REACTIONS, OUTPUT, *_STREAM_OPTIONS)
def _surges(spark: SparkSession, args: Args) -> None:
    """Append an alert for each 5-second window in which traffic reaches twice the recent baseline."""
    events_df = counting.drop_future_events(
        _read_table_stream(spark, args, "reactions")
    )
    await_all(
        start_surge_alerts(events_df, AppendTable(args.output), _build_run_config(args))
    )


@commands.add("reactors", REACTIONS, OUTPUT, *WINDOW_SHAPE, *_STREAM_OPTIONS)
def _reactors(spark: SparkSession, args: Args) -> None:
    """Append the approximate distinct user count for each window."""
    events_df = counting.drop_future_events(
        _read_table_stream(spark, args, "reactions")
    )
    await_all(
        counting.start_window_distinct_users(
            events_df,
            AppendTable(args.output),
            _build_run_config(args),
            windows_from_args(args),
        )
    )


@commands.add("leaders", REACTIONS, OUTPUT, *_STREAM_OPTIONS)
def _leaders(spark: SparkSession, args: Args) -> None:
    """Maintain a table of the top emoji type in each window."""
    events_df = timed_events(_read_table_stream(spark, args, "reactions"))
    await_all(
        serving.start_window_leaders(
            events_df, serving.leader_table(args.output), _build_run_config(args)
        )
    )


@commands.add("sessions", REACTIONS, OUTPUT, _GAP, *_STREAM_OPTIONS)
def _sessions(spark: SparkSession, args: Args) -> None:
    """Maintain a table of user sessions."""
    await_all(
        start_user_sessions(
            _read_table_stream(spark, args, "reactions"),
            SessionTable(args.output, args.gap),
            _build_run_config(args),
        )
    )


@commands.add(
    "latency",
    SUBMISSIONS,
    path_option("--event-log", "the event log", "LOG"),
    number_option(
        "--horizon", HORIZON_SECONDS, "seconds within which an event must reach the log"
    ),
    OUTPUT,
    *_STREAM_OPTIONS,
)
def _latency(spark: SparkSession, args: Args) -> None:
    """Measure each accepted event's latency from the gateway to the event log."""
    streams = _read_table_stream(spark, args, "submissions"), open_log(
        args.event_log, args.per_trigger
    ).stream(spark)
    await_all(
        start_ingest_latency(
            *streams, AppendTable(args.output), _build_run_config(args), args.horizon
        )
    )


@commands.add(
    "relay", COUNT_LOG, RELAY_LOG_SINK, REJECTS, GROUP, *COMMITS, *_STREAM_OPTIONS
)
def _relay(spark: SparkSession, args: Args) -> None:
    """Forward count messages one-to-one from the group's committed offsets, falling back to the earliest offsets."""
    sinks = open_log(args.sink), AppendTable(args.rejects)
    await_all(
        build_relay(
            spark, _source(args), *sinks, commits_from_args(spark, args), args.group
        ).start(_build_run_config(args))
    )


@commands.add(
    "publish", COUNT_LOG, *_CLUSTERS, OUTPUT, REJECTS, *COMMITS, *_STREAM_OPTIONS
)
def _publish(spark: SparkSession, args: Args) -> None:
    """Fan out the count log to each cluster's feed from its committed offsets, falling back to its join time."""
    sinks = ClusterFeeds(args.output), AppendTable(args.rejects)
    await_all(
        build_publisher(
            _source(args),
            _read_clusters(spark, args),
            *sinks,
            commits_from_args(spark, args),
        ).start(_build_run_config(args))
    )


@commands.add(
    "groups",
    COUNT_LOG,
    RELAY_LOG_SINK,
    GROUP,
    *_CLUSTERS,
    OUTPUT,
    REJECTS,
    *COMMITS,
    *_STREAM_OPTIONS,
)
def _groups(spark: SparkSession, args: Args) -> None:
    """Run the relay and all clusters from their committed offsets. Clusters with none start at the latest offsets."""
    source = _source(args)
    offset_store = commits_from_args(spark, args)
    clusters_df = _read_clusters(spark, args).select("cluster_id")
    relay = build_relay(
        spark,
        source,
        open_log(args.sink),
        AppendTable(f"{args.rejects}/relay"),
        offset_store,
        args.group,
    )
    publisher = build_publisher(
        source,
        clusters_df,
        ClusterFeeds(args.output),
        AppendTable(f"{args.rejects}/feeds"),
        offset_store,
    )
    run_consumer_groups(relay, publisher, _build_run_config(args))


@commands.add("subscribe", COUNT_LOG, _START, *_STREAM_OPTIONS)
def _subscribe(spark: SparkSession, args: Args) -> None:
    """Print the feed lines that a viewer's page would display."""
    await_all(
        console.start_subscriber(_read_log_stream(spark, args), _build_run_config(args))
    )


@commands.add("serve-counts", COUNT_LOG, OUTPUT, REJECTS, *_STREAM_OPTIONS)
def _serve_counts(spark: SparkSession, args: Args) -> None:
    """Upsert the latest count per window and emoji type into a serving table."""
    tables = serving.current_count_table(args.output), AppendTable(args.rejects)
    await_all(
        serving.start_count_upserts(
            _source(args).stream(spark), *tables, _build_run_config(args)
        )
    )


@commands.add(
    "subscribers",
    path_option("--source", "the socket servers' log"),
    OUTPUT,
    *_STREAM_OPTIONS,
)
def _subscribers(spark: SparkSession, args: Args) -> None:
    """Maintain a table of open connections."""
    connection_log_df = _read_table_stream(spark, args, "connection_log")
    await_all(
        serving.start_subscriber_list(
            connection_log_df,
            serving.subscriber_table(args.output),
            _build_run_config(args),
        )
    )


@commands.add("deliver", FRAMES, CONNECTIONS, OUTPUT, REJECTS, *_STREAM_OPTIONS)
def _deliver(spark: SparkSession, args: Args) -> None:
    """Append a delivery record per frame and receiving connection as frames arrive."""
    connection_log_df = stream_parquet(
        spark, args.connections, TABLE_SCHEMAS["connection_log"]
    )
    tables = AppendTable(args.output), AppendTable(args.rejects)
    await_all(
        start_broadcast(
            _read_table_stream(spark, args, "socket_frames"),
            connection_log_df,
            *tables,
            _build_run_config(args),
        )
    )


@commands.add(
    "load-stream",
    EVENT_LOG_SINK,
    number_option("--rate", EVENTS_PER_SECOND, "events per second"),
    STATE,
)
def _load_stream(spark: SparkSession, args: Args) -> None:
    """Stream uniformly distributed synthetic events to the event log at a fixed rate."""
    messages_df = encode_event_messages(
        stream_events(spark, args.rate), F.current_timestamp()
    )
    await_all(
        start_foreach_batch(
            messages_df, open_log(args.sink).append, RunConfig(args.state), "load"
        )
    )
