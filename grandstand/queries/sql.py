"""Shared DuckDB SQL expressions and subqueries. Times are represented as epoch microseconds."""

from grandstand.queries.playback import DEFAULT_HALF_TIME

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_SLOT = 5 * MICROS_PER_SECOND
HALF_TIME_MICROS = f"epoch_us(TIMESTAMP '{DEFAULT_HALF_TIME}')"
LISTED_TYPES_SQL = "('happy', 'neutral', 'pensive', 'heart', 'sad')"

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
STANDARD_TIME_PATTERN = rf"{DATE_PATTERN}T{TIME_OF_DAY_PATTERN}\.\d{{1,3}}Z"
PLAIN_TIME_PATTERN = f"{DATE_PATTERN} {TIME_OF_DAY_PATTERN}"


def floor_to(micros: str, length: int) -> str:
    """Round ``micros`` down to a multiple of ``length`` microseconds."""
    return f"(({micros}) - (({micros}) % {length} + {length}) % {length})"


def micros_to_millis(micros: str) -> str:
    """Convert a duration from microseconds to milliseconds, rounding down."""
    return f"({floor_to(micros, 1000)} // 1000)"


def truncate_to_minute(timestamp: str) -> str:
    """Truncate a timestamp to the minute."""
    return f"make_timestamp({floor_to(f'epoch_us({timestamp})', MICROS_PER_MINUTE)})"


def parse_timestamp(text: str, pattern: str = STANDARD_TIME_PATTERN) -> str:
    """Parse ``text`` to epoch microseconds, or null if it does not fully match ``pattern``."""
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN epoch_us(TRY_CAST({text} AS TIMESTAMP)) END"


def format_window_bound(micros: str) -> str:
    """Format epoch microseconds as a window bound string."""
    return f"strftime(make_timestamp({micros}), '%Y-%m-%dT%H:%M:%S')"


def format_client_time(micros: str) -> str:
    """Format epoch microseconds as a client timestamp string."""
    return f"strftime(make_timestamp({micros}), '%Y-%m-%dT%H:%M:%S.%gZ')"


def extract_json_string(key: str) -> str:
    """Extract ``key`` from ``doc``, or null if its value is not a JSON string."""
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN json_extract_string(doc, '$.{key}') END"


def extract_json_integer(key: str, sql_type: str = "BIGINT") -> str:
    """Extract ``key`` from ``doc``, or null if its value is not a JSON integer that fits ``sql_type``."""
    value = f"TRY_CAST(json_extract_string(doc, '$.{key}') AS {sql_type})"
    return (
        f"CASE WHEN json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT') THEN {value} END"
    )


def parse_json(table: str, text: str) -> str:
    """Add a ``doc`` column to ``table`` with ``text`` parsed as JSON, or null if it is malformed."""
    return f"(SELECT *, CAST(CASE WHEN json_valid({text}) THEN {text} END AS JSON) AS doc FROM {table})"


def with_envelope_items(documents: str) -> str:
    """Add an ``items`` list to ``documents``, null unless ``doc`` is a single object or an array of only objects and nulls."""
    return f"""(
    SELECT *, CASE
        WHEN json_type(doc) = 'OBJECT' THEN [doc]
        WHEN json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$[*]'))
        THEN json_extract(doc, '$[*]') END AS items
    FROM {documents})"""


def explode_events(documents: str, pattern: str = STANDARD_TIME_PATTERN) -> str:
    """Explode ``documents`` into one row per event, with its parsed fields and event time ``t``."""
    return f"""(
    SELECT *, {extract_json_integer("user_id", "INTEGER")} AS user_id,
           json_extract_string(doc, '$.emoji_type') AS emoji_type,
           json_extract_string(doc, '$.timestamp') AS client_time, {parse_timestamp("client_time", pattern)} AS t
    FROM (SELECT * EXCLUDE (doc, items), unnest(items) AS doc,
                 CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position
          FROM {with_envelope_items(documents)}))"""


def assign_windows(events: str, slide: int = MICROS_PER_SLOT) -> str:
    """Assign each timestamped event to its two sliding windows, one row each, with bounds ``ws`` and ``we``."""
    return f"""(
    SELECT *, ws + {2 * slide} AS we
    FROM (SELECT *, {floor_to("t", slide)} - unnest([0, {slide}]) AS ws FROM {events} WHERE t IS NOT NULL))"""


def count_by_window(windows: str, as_text: bool = False, above: int = 1) -> str:
    """Build a query that counts events per window and emoji type, keeping counts greater than ``above``."""
    start, end = (
        format_window_bound(bound) if as_text else f"make_timestamp({bound})"
        for bound in ("ws", "we")
    )
    return f"""
    SELECT {start} AS window_start, {end} AS window_end, emoji_type, count(*) AS count
    FROM {windows} GROUP BY ws, we, emoji_type HAVING count(*) > {above}"""


def with_prior_max_event_time(events: str, delivery: str) -> str:
    """Add ``delivery`` and ``newest``, the maximum event time of all earlier deliveries, to timestamped events."""
    return f"""(
    WITH timed AS (SELECT *, {delivery} AS delivery FROM {events} WHERE t IS NOT NULL)
    SELECT * FROM timed JOIN (
        SELECT delivery, max(max(t)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
        FROM timed GROUP BY delivery) USING (delivery))"""


def assign_open_windows(events: str, delivery: str) -> str:
    """Assign events to windows, excluding windows the watermark had closed before the event's delivery."""
    return f"(SELECT * FROM {assign_windows(with_prior_max_event_time(events, delivery))} WHERE coalesce(we > newest - {MICROS_PER_SLOT}, true))"


def broadcast_half(timestamp: str) -> str:
    """Map a timestamp to its half of the broadcast (1 or 2)."""
    return f"1 + CAST(epoch_us({timestamp}) >= {HALF_TIME_MICROS} AS INTEGER)"


def broadcast_quarter(timestamp: str) -> str:
    """Map a timestamp to its quarter of the broadcast (1 to 4)."""
    cutoff_flags = (
        f"CAST(epoch_us({timestamp}) >= {HALF_TIME_MICROS} + {minutes * MICROS_PER_MINUTE} AS INTEGER)"
        for minutes in (-30, 0, 30)
    )
    return "1 + " + " + ".join(cutoff_flags)


def filter_well_formed(documents: str) -> str:
    """Keep ``documents`` with a non-zero integer user ID and a non-empty emoji type and timestamp."""
    return f"""(
    SELECT *, {extract_json_integer("user_id")} AS user_id, {extract_json_string("emoji_type")} AS emoji_type,
           {extract_json_string("timestamp")} AS client_time
    FROM {documents} WHERE user_id <> 0 AND emoji_type <> '' AND client_time <> '')"""


def _is_truthy(key: str) -> str:
    token = f"CAST(json_extract(doc, '$.{key}') AS VARCHAR)"
    return f"""{token} NOT IN ('null', 'false', '""') AND coalesce(TRY_CAST({token} AS DOUBLE), 1) <> 0"""


EVENT_LOG = parse_json("event_log", "try(decode(msg_value))")
COUNT_LOG = parse_json("count_log", "try(decode(msg_value))")
COMBINED_LOGS = "(SELECT 'event_log' AS log_name, * FROM event_log UNION ALL SELECT 'count_log', * FROM count_log)"
EVENT_FILES = parse_json("event_files", "file_text")
LOGGED_EVENTS = explode_events(EVENT_LOG)

SUBMISSIONS = f"""(
    SELECT *, coalesce({_is_truthy("user_id")} AND {_is_truthy("emoji_type")} AND {_is_truthy("timestamp")}, false) AS accepted,
           CAST(json_object('user_id', doc -> '$.user_id', 'emoji_type', doc -> '$.emoji_type',
                            'timestamp', doc -> '$.timestamp') AS VARCHAR) AS event
    FROM {parse_json("submissions", "body")})"""

SUBMITTED_EVENTS = filter_well_formed(parse_json("submissions", "body"))
FLUSHED_EVENTS = filter_well_formed(
    f"""(
    SELECT log_partition, log_offset, appended_at, unnest(items) AS doc,
           CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position
    FROM (SELECT *, json_extract(doc, '$[*]') AS items FROM {EVENT_LOG} WHERE json_type(doc) = 'ARRAY'))"""
)

TIMED_REACTIONS = f"""(
    SELECT *, epoch_us(received_at) AS r, {parse_timestamp("client_time")} AS t FROM reactions WHERE t IS NOT NULL)"""
TRUSTED_REACTIONS = (
    f"(SELECT * FROM {TIMED_REACTIONS} WHERE t <= r + {5 * MICROS_PER_SECOND})"
)
ARRIVALS = "(SELECT DISTINCT *, epoch_us(received_at) AS r FROM reactions WHERE user_id IS NOT NULL)"
REACTION_JSON = "CAST(json_object('user_id', user_id, 'emoji_type', emoji_type, 'timestamp', client_time) AS VARCHAR)"

COUNT_KEYS = "['window_start', 'window_end', 'emoji_type', 'count']"
COUNT_JSON = """CAST(json_object('window_start', window_start, 'window_end', window_end,
                                 'emoji_type', emoji_type, 'count', count) AS VARCHAR)"""
COUNT_MESSAGES = f"""(
    SELECT *, {extract_json_string("window_start")} AS window_start, {extract_json_string("window_end")} AS window_end,
           {extract_json_string("emoji_type")} AS emoji_type, {extract_json_integer("count")} AS count,
           coalesce(list_has_all(json_keys(doc), {COUNT_KEYS}), false) AS complete
    FROM {COUNT_LOG})"""
USABLE_COUNTS = f"""(
    SELECT * FROM {COUNT_MESSAGES}
    WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND count IS NOT NULL
      AND json_type(doc, '$.emoji_type') IN ('VARCHAR', 'NULL'))"""
COUNT_SERIES = f"""(
    SELECT window_start, window_end, emoji_type, max(count) AS highest, count(*) AS updates,
           first(epoch_us(appended_at) ORDER BY count DESC, appended_at) AS reached
    FROM {USABLE_COUNTS} GROUP BY ALL)"""

GROUP_OFFSETS = """(
    SELECT group_name, log_partition, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
    FROM (SELECT DISTINCT log_partition, unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name
          FROM count_log)
    LEFT JOIN offset_commits USING (group_name, log_partition) GROUP BY ALL)"""

CONNECTIONS = """(
    SELECT cluster_id, connection_id, min(user_id) AS user_id,
           min(epoch_us(logged_at)) FILTER (kind = 'connect') AS opened,
           min(epoch_us(logged_at)) FILTER (kind = 'close') AS closed,
           max(epoch_us(logged_at)) FILTER (kind = 'error') AS failed,
           coalesce(closed, 9000000000000000000) AS ends
    FROM connection_log GROUP BY cluster_id, connection_id)"""
