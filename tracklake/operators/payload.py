"""From source rows to the typed track payload and its messages.

The producer keeps eight fields of each source row, renames four, parses the
duration and splits the genres; the message key is the first seven
characters of the release date. A duration that is not a decimal number
cannot become a payload: such rows are quarantined instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions import dates, genres, numbers

PAYLOAD_FIELDS = [
    "track_id",
    "track_name",
    "artist",
    "album",
    "album_id",
    "duration_min",
    "genres",
    "album_release_date",
]

# Source fields that a short CSV line leaves null.
TRAILING_FIELDS = ["album_total_tracks", "album_type", "track_duration_min"]


def duration_parses():
    return numbers.parses_as_decimal("track_duration_min")


def to_payload(source: DataFrame) -> DataFrame:
    """Payload columns (plus ``row_no``) for the rows whose duration parses."""
    return source.where(duration_parses()).select(
        "row_no",
        "track_id",
        "track_name",
        F.col("artist_name").alias("artist"),
        F.col("album_name").alias("album"),
        "album_id",
        numbers.parse_decimal("track_duration_min").alias("duration_min"),
        genres.split_genres("artist_genres").alias("genres"),
        "album_release_date",
    )


def to_messages(payload: DataFrame) -> DataFrame:
    """Keyed messages: ``key`` is the routing key, ``value`` the JSON payload.

    Null fields are written as JSON null rather than omitted, and an infinite
    duration as the number token that JSON decoders of the stream accept.
    """
    body = F.to_json(
        F.struct(*[F.col(c) for c in PAYLOAD_FIELDS]), {"ignoreNullFields": "false"}
    )
    # Inside a text, these quotes would be escaped.
    for infinity in ("Infinity", "-Infinity"):
        body = F.replace(body, F.lit(f'"duration_min":"{infinity}"'), F.lit(f'"duration_min":{infinity}'))
    return payload.select(
        "row_no",
        dates.routing_key("album_release_date").alias("key"),
        body.alias("value"),
    )


def quarantined(source: DataFrame) -> DataFrame:
    """Source rows whose duration does not parse, tagged ``bad_duration``."""
    return source.where(~duration_parses()).withColumn("error_type", F.lit("bad_duration"))


def release_keys(source: DataFrame) -> DataFrame:
    """Routing key, year/month labels and day label of each source row."""
    d = F.col("album_release_date")
    return source.select(
        "row_no",
        dates.routing_key(d).alias("routing_key"),
        dates.year_label(d).alias("year"),
        dates.month_label(d).alias("month"),
        dates.day_label(d).alias("day"),
    )


def rejection_reasons(source: DataFrame) -> DataFrame:
    """Source rows that cannot become a payload, with their sorted reasons."""
    missing = F.lit(False)
    for c in TRAILING_FIELDS:
        missing = missing | F.col(c).isNull()
    bad_duration = F.col("track_duration_min").isNotNull() & ~duration_parses()
    # Listed in ascending order, so the array is already sorted.
    reasons = F.array_compact(
        F.array(
            F.when(bad_duration, F.lit("bad_duration")),
            F.when(missing, F.lit("missing_fields")),
        )
    )
    return source.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def duplicate_tracks(source: DataFrame) -> DataFrame:
    """Track ids listed in several rows, with the number of distinct versions.

    A version is a distinct combination of every column but ``row_no``
    (nulls equal each other). Spark plans the distinct count as a grouping on
    (track_id, version) first, so repeats collapse map-side.
    """
    others = [c for c in source.columns if c not in ("row_no",)]
    version = F.struct(*[F.col(c) for c in others])
    grouped = source.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(version).alias("n_versions"),
        F.min("row_no").alias("first_row_no"),
    )
    return grouped.where(F.col("n_rows") >= 2)


def first_rows(source: DataFrame, n: int = 10000, order_by: str = "row_no") -> DataFrame:
    """The first ``n`` rows in file order (each task keeps its own top ``n`` first)."""
    return source.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
