"""Table schemas and JSON message field names."""

# Reaction types offered in the UI. Clients can still send other values.
LISTED_TYPES = ("happy", "neutral", "pensive", "heart", "sad")

# JSON keys of reaction events and published count messages.
EVENT_FIELDS = ("user_id", "emoji_type", "timestamp")
COUNT_FIELDS = ("window_start", "window_end", "emoji_type", "count")

# Table column names corresponding to EVENT_FIELDS.
EVENT_COLUMNS = ("user_id", "emoji_type", "client_time")

LOG_POSITION_COLUMNS = ("log_partition", "log_offset")
LOG = "log_partition bigint, log_offset bigint, appended_at timestamp, msg_key binary, msg_value binary"

TABLE_SCHEMAS = {
    "submissions": "seq bigint, gateway_id bigint, received_at timestamp, body string",
    "event_log": LOG,
    "event_files": "file_name string, file_text string",
    "reactions": "arrival_id bigint, user_id bigint, emoji_type string, client_time string, received_at timestamp",
    "count_log": LOG,
    "offset_commits": "group_name string, log_partition bigint, next_offset bigint, committed_at timestamp",
    "delivery_clusters": "cluster_id bigint, joined_at timestamp",
    "connection_log": "connection_id string, cluster_id bigint, user_id bigint, kind string, logged_at timestamp",
    "heartbeat_log": "connection_id string, cluster_id bigint, kind string, logged_at timestamp",
    "socket_frames": "frame_id bigint, cluster_id bigint, sent_at timestamp, frame_text string",
    "match_moments": "moment_id bigint, happened_at timestamp, kind string",
    "user_labels": "user_id bigint, automated int",
    # ``ts`` is stored without a time zone; declaring it as ``timestamp`` reads it as UTC.
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string",
}
