"""Recordings that are listed under several track ids, as on a single and its album.

Two listings are of one recording if they share the track id, or if artist and title
agree and the durations differ by little. Durations are not compared pair by pair:
they fall into slots as wide as the tolerance. All listings of a slot agree, and
neighbouring slots are linked if the gap between them is small enough. So a title with
very many listings costs one row for each slot, and never meets on one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions import numbers
from tracklake.operators.components import connected

SLOT = ["artist", "title", "start", "huge"]


def _name(column: str) -> Column:
    """A name without surrounding white space and letter case; null if nothing is left."""
    name = F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))
    return F.when(F.length(name) > 0, name)


def _node(kind: str, value: Column) -> Column:
    return F.concat(F.lit(kind), value)


def _listings(source: DataFrame, tolerance_seconds: float) -> DataFrame:
    """Each listing's track, album and place among equal names; ``slot`` is null if it agrees with no other."""
    # Minutes are kept to nine places, so a slot one such unit wider than the tolerance holds just what agrees.
    tolerance = int(Decimal(str(tolerance_seconds)) * 10**9 // 60)
    width = F.lit(Decimal(tolerance + 1).scaleb(-9)).cast("decimal(28,9)")
    minutes = numbers.parse_decimal("track_duration_min")
    near = F.abs("minutes") <= numbers.LARGEST_EXACT
    placed = source.select("track_id", "album_id", _name("artist_name").alias("artist"), _name("track_name").alias("title"), minutes.alias("minutes"))
    placed = placed.withColumn("place", F.when(near, F.col("minutes")).cast("decimal(28,9)"))
    placed = placed.withColumn("start", (F.col("place") - F.pmod("place", width)).cast("decimal(28,9)"))
    # So large a duration differs by far more than any tolerance from all but its equals.
    placed = placed.withColumn("huge", F.when(~near & numbers.is_finite("minutes"), F.col("minutes")))
    usable = F.col("artist").isNotNull() & F.col("title").isNotNull() & F.coalesce("start", "huge").isNotNull()
    return placed.withColumn("slot", F.when(usable, _slot_node())).withColumn("next_start", (F.col("start") + width).cast("decimal(28,9)"))


def _slot_node() -> Column:
    # Nulls are left out of the JSON, so no two slots share a name.
    return _node("slot ", F.sha2(F.to_json(F.struct(*SLOT)), 256))


def _slot_links(listings: DataFrame, tolerance_seconds: float) -> DataFrame:
    """Links between neighbouring slots whose nearest durations agree."""
    tolerance = F.lit(Decimal(int(Decimal(str(tolerance_seconds)) * 10**9 // 60)).scaleb(-9))
    slots = (
        listings.where("slot is not null and start is not null")
        .groupBy("artist", "title", "start", "next_start", "slot")
        .agg(F.min("place").alias("least"), F.max("place").alias("greatest"))
    )
    upper = slots.select("artist", "title", F.col("start").alias("next_start"), F.col("slot").alias("b"), F.col("least").alias("above"))
    pairs = slots.join(upper, ["artist", "title", "next_start"])
    return pairs.where(F.col("above") - F.col("greatest") <= tolerance).select(F.col("slot").alias("a"), "b")


def same_recordings(source: DataFrame, tolerance_seconds: float = 2.0) -> DataFrame:
    """One row per track id: the recording it belongs to, and that recording's tracks and albums.

    ``recording_id`` is the recording's smallest track id. Names are compared without
    surrounding white space and letter case. A missing name, or a duration that is no
    finite number, agrees with nothing. Listings without a track id can link others and
    add their album, but get no row of their own.
    """
    listings = _listings(source, tolerance_seconds)
    track = _node("id ", F.col("track_id"))  # sorts before "slot ", so a component is named after its least track
    own = listings.where("track_id is not null").select(track.alias("a"), F.coalesce("slot", track).alias("b")).distinct()
    groups = connected(own.unionByName(_slot_links(listings, tolerance_seconds)))
    nodes = listings.select(F.coalesce(track, "slot").alias("node"), "track_id", "album_id").where("node is not null").distinct()
    # A track without any link is a recording of its own.
    placed = nodes.join(groups, "node", "left").withColumn("recording", F.coalesce("component", "node"))
    sizes = placed.groupBy("recording").agg(
        F.count_distinct("track_id").alias("n_tracks"), F.count_distinct("album_id").alias("n_albums")
    )
    tracks = placed.where("track_id is not null").select("track_id", "recording").distinct()
    return tracks.join(sizes, "recording").select(
        "track_id", F.col("recording").substr(F.lit(4), F.length("recording")).alias("recording_id"), "n_tracks", "n_albums"
    )
