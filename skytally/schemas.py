"""Explicit schemas for all inputs, so that schema inference is never needed."""

# Position report fields and their types, in feed order.
STATE_TYPES = {
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "time_position": "bigint",
    "last_contact": "bigint",
    "longitude": "double",
    "latitude": "double",
    "baro_altitude": "double",
    "on_ground": "boolean",
    "velocity": "double",
    "true_track": "double",
    "vertical_rate": "double",
    "sensors": "array<int>",
    "geo_altitude": "double",
    "squawk": "string",
    "spi": "boolean",
    "position_source": "int",
}
STATE_COLUMNS = tuple(STATE_TYPES)
REQUIRED_COLUMNS = ("icao24", "last_contact", "on_ground", "spi")
REPORT_KEY = ("icao24", "last_contact")
COORDINATE_COLUMNS = ("longitude", "latitude")

STATES = ", ".join(f"{name} {data_type}" for name, data_type in STATE_TYPES.items())
REPORTS = f"ingest_seq bigint, {STATES}"
RESPONSES = "response_id bigint, polled_at timestamp_ntz, http_status int, body string"

# msg_suboffset breaks ties between messages with the same offset. It is null where offsets are unique.
MESSAGES = (
    "msg_offset bigint, msg_suboffset int, msg_time timestamp_ntz, "
    "msg_key binary, msg_value binary, msg_partition int"
)
# Unique key and sort order for messages. Higher values mean a later message.
MESSAGE_POSITION = ("msg_offset", "msg_suboffset", "msg_partition")

BOUNDARY_FILES = "file_id bigint, fetched_at timestamp_ntz, body string"
FEATURES = "objectid bigint, feature_pos bigint, ident string, region_name string, geometry_json string"
LAYER_FEATURES = f"{FEATURES}, type_code string, level_code string"

POSITIONS = f"{STATES}, region_name string, ident string"
TRANSITIONS = (
    "icao24 string, last_contact bigint, ident_new string, ident_prev string, "
    "callsign string, time_position bigint, datetime timestamp_ntz"
)
REGION_METRICS = (
    "ident string, objectid bigint, region_name string, area_km2 double, total_events bigint, "
    "entrances_per_hour double, exits_per_hour double, events_per_hour double, "
    "events_per_hour_per_area double, properties map<string, string>"
)
REGION_SCOPES = (
    "selected_ident string, ident string, anchor_time bigint, last_handover bigint"
)
