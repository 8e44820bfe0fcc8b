"""Schemas of the lake's tables, as Spark DDL strings.

Partition columns are always strings: they hold values such as ``01`` and
``unknown`` that must not be inferred as numbers.
"""

MESSAGE = (
    "seq_no bigint, shard_id string, partition_key string, data binary, "
    "sent_ts timestamp, arrival_ts timestamp"
)

PAYLOAD = (
    "track_id string, track_name string, artist string, album string, album_id string, "
    "duration_min double, genres array<string>, album_release_date string"
)

RAW = PAYLOAD + ", year string, month string"

DAILY = (
    "track_id string, track_name string, artist string, album string, album_id string, "
    "duration_min double, rank int, year string, month string, day string"
)

MONTHLY = (
    "total_duration_min double, total_duration_sec double, total_duration_hours double, "
    "year string, month string"
)

SOURCE_COLUMNS = [
    "row_no",
    "track_id",
    "track_name",
    "track_number",
    "track_popularity",
    "explicit",
    "artist_name",
    "artist_popularity",
    "artist_followers",
    "artist_genres",
    "album_id",
    "album_name",
    "album_release_date",
    "album_total_tracks",
    "album_type",
    "track_duration_min",
]

# Source rows as read from CSV: every column is text.
SOURCE_TEXT = ", ".join(f"{c} string" for c in SOURCE_COLUMNS)

# Delivery log: one row per consumed message with its routing outcome.
DELIVERY_LOG = (
    "shard_id string, seq_no bigint, partition_key string, arrival_ts timestamp, "
    "year string, month string, line string, error_type string, data binary"
)
