"""Artists with similar genres, for lists of related artists.

Similarity depends on an artist's set of genres alone, so sets are compared, not
artists. The search starts with close sets, which must share one of their rarer genres
(prefix filtering); only sets that have not found enough artists look further. Common
genres therefore bring sets together only where nothing rarer does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.genres import clean_genres
from tracklake.session import stored

#: Similarities down to which the search goes, one after the other.
STEPS = (0.6, 0.4, 0.2, 0.0)


def artist_genres(raw: DataFrame) -> DataFrame:
    """``artist``, their sorted distinct ``genres`` and ``n_tracks``; artists without name or genres are left out."""
    named = raw.where(F.length("artist") > 0)
    pairs = named.select("artist", F.explode(clean_genres("genres")).alias("genre")).distinct()
    tracks = named.groupBy("artist").agg(F.count_distinct("track_id").alias("n_tracks"))
    return pairs.groupBy("artist").agg(F.sort_array(F.collect_list("genre")).alias("genres")).join(tracks, "artist")


def _genre_sets(artists: DataFrame, most: int) -> DataFrame:
    """Each distinct set of genres, rarest first as ``ordered``, with its first ``most`` artists."""
    order = Window.partitionBy("genres").orderBy(F.desc("n_tracks"), "artist")
    first = artists.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    sets = first.groupBy("genres").agg(F.collect_list(F.struct("artist", "n_tracks")).alias("artists"))
    sets = stored(sets.withColumn("id", F.monotonically_increasing_id()), "genre-sets")
    members = sets.select("id", F.explode("genres").alias("genre"))
    ranked = members.join(members.groupBy("genre").agg(F.count("*").alias("n")), "genre")
    ordered = ranked.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "genre"))).getField("genre").alias("ordered"))
    return stored(sets.join(ordered, "id"), "genre-sets")


def _nearest(seekers: DataFrame, sets: DataFrame, least: float, most: int) -> DataFrame:
    """For each seeking set, the first ``most`` artists of all sets with a similarity of ``least`` or more."""
    # Two sets this similar share a genre within the first ``reach`` of both; the small term absorbs rounding.
    reach = F.size("ordered") - F.ceil(F.size("ordered") * least - 1e-9).cast("int") + 1
    prefix = F.slice("ordered", 1, F.least(reach, F.size("ordered")))
    left = seekers.select("id", F.col("ordered").alias("mine"), prefix.alias("head")).withColumn("genre", F.explode("head"))
    right = sets.select("artists", F.col("ordered").alias("theirs"), prefix.alias("other_head")).withColumn("genre", F.explode("other_head"))
    mine, theirs = F.size("mine"), F.size("theirs")
    pairs = left.join(right, "genre").where((F.least(mine, theirs) >= F.greatest(mine, theirs) * least - 1e-9))
    # A pair with several common genres counts at the first of them.
    pairs = pairs.where(F.col("genre") == F.element_at(F.array_intersect("head", "other_head"), 1))
    pairs = pairs.withColumn("n_shared", F.size(F.array_intersect("mine", "theirs")).cast("long"))
    pairs = pairs.withColumn("similarity", F.col("n_shared") / (mine + theirs - F.col("n_shared"))).where(F.col("similarity") >= least)
    found = pairs.select("id", "n_shared", "similarity", F.inline("artists"))
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), F.desc("n_tracks"), "artist")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def related_artists(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most similar other artists of every artist, by the share of genres in common.

    Ties go to the artist with more tracks, then to the smaller name. Artists are
    compared exactly; artists with no genre in common are never related.
    """
    artists = stored(artist_genres(raw), "artist-genres")
    most = k + 1  # an artist also finds itself
    sets = _genre_sets(artists, most)
    seekers, lists = sets, []
    for least in STEPS:
        found = stored(_nearest(seekers, sets, least, most), "related-sets")
        full = found.where(F.col("place") == most).select("id")
        if least > 0:
            lists.append(found.join(full, "id", "left_semi"))
            seekers = seekers.join(full, "id", "left_anti")
        else:
            lists.append(found)
    nearest = lists[0]
    for further in lists[1:]:
        nearest = nearest.unionByName(further)
    related = nearest.select("id", "place", F.col("artist").alias("related_artist"), "n_shared", "similarity")
    both = artists.join(sets.select("id", "genres"), "genres").join(related, "id").where("artist <> related_artist")
    rank = F.row_number().over(Window.partitionBy("artist").orderBy("place"))
    return both.withColumn("rank", rank).where(F.col("rank") <= k).select("artist", "rank", "related_artist", "n_shared", "similarity")
