"""The summary tables built from the raw table, and views over them.

* Daily: the ten longest tracks of every release day. Spark plans the
  ``row_number() <= k`` filter as a ``WindowGroupLimit`` on both sides of the
  shuffle, so each map task forwards at most ``k`` rows per day: a hot day
  costs no more shuffle than a quiet one.
* Monthly: total duration per release year and month, with map-side partial
  aggregation. Totals are summed exactly (see ``numbers.exact_sum``) so that
  reruns and incremental refreshes agree bit for bit.

"Daily" and "monthly" refer to the album's release date, not arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions import dates, genres, numbers

DAILY_COLUMNS = [
    "track_id",
    "track_name",
    "artist",
    "album",
    "album_id",
    "duration_min",
    "rank",
    "year",
    "month",
    "day",
]
MONTHLY_COLUMNS = [
    "year",
    "month",
    "total_duration_min",
    "total_duration_sec",
    "total_duration_hours",
]

# Longest first (NaN counts as longest, null as shortest), then a full
# tie-break so equal durations are numbered the same way on every run.
TIE_BREAK = ["track_id", "track_name", "artist", "album", "album_id"]


def longest_first() -> list:
    return [
        F.col("duration_min").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in TIE_BREAK],
    ]


def with_day(raw: DataFrame) -> DataFrame:
    return raw.withColumn("day", dates.day_label("album_release_date"))


def longest_per_day(raw: DataFrame, k: int = 10) -> DataFrame:
    """Rows numbered 1..k per (year, month, day), longest first."""
    window = Window.partitionBy("year", "month", "day").orderBy(*longest_first())
    ranked = with_day(raw).withColumn("rank", F.row_number().over(window))
    return ranked.where(F.col("rank") <= k).select(*DAILY_COLUMNS)


def add_duration_units(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "total_duration_sec": F.col("total_duration_min") * 60,
            "total_duration_hours": F.col("total_duration_min") / 60,
        }
    )


def duration_per_month(raw: DataFrame) -> DataFrame:
    """Total minutes, seconds and hours per (year, month); unsorted."""
    totals = raw.groupBy("year", "month").agg(
        numbers.exact_sum("duration_min").alias("total_duration_min")
    )
    return add_duration_units(totals).select(*MONTHLY_COLUMNS)


def longest_first_key():
    """A struct that sorts ascending in the ``longest_first`` order.

    Usable with ``min_by``, so "first row per group" is one aggregation with
    map-side partial results rather than a window plus a join.
    """
    d = F.col("duration_min")
    parts = [
        d.isNull(),
        F.coalesce(~F.isnan(d), F.lit(True)),
        F.when(~F.isnan(d), -d),
    ]
    for c in TIE_BREAK:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def longest_per_month(raw: DataFrame) -> DataFrame:
    """The single longest track of each release month, with the month's row count."""
    first = F.min_by(
        F.struct("track_id", "track_name", "artist", "album_id", "duration_min"), longest_first_key()
    )
    return raw.groupBy("year", "month").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("n_tracks")
    ).select(
        "year",
        "month",
        *[F.col(f"_first.{c}").alias(c) for c in ["track_id", "track_name", "artist", "album_id", "duration_min"]],
        "n_tracks",
    )


def month_activity(raw: DataFrame) -> DataFrame:
    """Rows, distinct tracks and distinct non-empty artists per month."""
    return raw.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("track_id").alias("n_tracks"),
        F.count_distinct(F.when(F.length("artist") > 0, F.col("artist"))).alias("n_artists"),
    )


def top_artists_by_duration(raw: DataFrame, k: int = 20) -> DataFrame:
    """Artists ranked by total minutes of finite durations; the first ``k`` kept."""
    per_artist = (
        raw.where((F.length("artist") > 0) & numbers.is_finite("duration_min"))
        .groupBy("artist")
        .agg(
            numbers.exact_finite_sum("duration_min").alias("total_min"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    order = [F.round("total_min", 6).desc(), F.col("artist").asc()]
    top = per_artist.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "artist",
        "total_min",
        "n_rows",
    )


def album_totals(raw: DataFrame) -> DataFrame:
    finite = numbers.is_finite("duration_min")
    return (
        raw.where(F.col("album_id").isNotNull())
        .groupBy("album_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("track_id").alias("n_tracks"),
            numbers.exact_finite_sum("duration_min").alias("total_min"),
            F.count_if(~finite & (F.col("duration_min").isNull() | F.isnan("duration_min"))).alias(
                "n_invalid"
            ),
        )
    )


def duration_histogram(raw: DataFrame) -> DataFrame:
    """Rows per whole-minute bucket; null and NaN durations share the null bucket."""
    bucket = F.when(numbers.is_finite("duration_min"), F.floor("duration_min").cast("long"))
    return raw.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def genre_counts(raw: DataFrame) -> DataFrame:
    """Rows and distinct artists per cleaned genre (a row counts once per genre)."""
    exploded = raw.select(
        F.explode(F.array_distinct(genres.clean_genres("genres"))).alias("genre"), "artist"
    )
    return exploded.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(F.length("artist") > 0, F.col("artist"))).alias("n_artists"),
    )


def genre_minutes_by_month(raw: DataFrame) -> DataFrame:
    """Finite minutes and rows per (year, month, cleaned genre); a row counts once per genre."""
    exploded = raw.where(numbers.is_finite("duration_min")).select(
        "year",
        "month",
        F.explode(F.array_distinct(genres.clean_genres("genres"))).alias("genre"),
        "duration_min",
    )
    return exploded.groupBy("year", "month", "genre").agg(
        numbers.exact_finite_sum("duration_min").alias("total_min"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def month_share_of_year(raw: DataFrame) -> DataFrame:
    """Each month's finite minutes and their share of the year's minutes."""
    months = (
        raw.where(numbers.is_finite("duration_min"))
        .groupBy("year", "month")
        .agg(numbers.exact_finite_sum("duration_min").alias("total_min"))
    )
    years = months.groupBy("year").agg(
        F.sum(F.col("total_min").cast(f"decimal(38,{numbers.SUM_SCALE})"))
        .cast("double")
        .alias("year_total_min")
    )
    return months.join(years, "year").select(
        "year",
        "month",
        "total_min",
        "year_total_min",
        F.when(F.col("year_total_min") != 0, F.col("total_min") / F.col("year_total_min")).alias(
            "share"
        ),
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows written more than once (every column equal; null = null, NaN = NaN)."""
    cols = raw.columns
    grouped = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
    return grouped.where(F.col("n_copies") >= 2).select(
        "track_id", "album_release_date", "year", "month", "duration_min", "n_copies"
    )


def artist_daily_appearances(daily: DataFrame) -> DataFrame:
    return (
        daily.where(F.length("artist") > 0)
        .groupBy("artist")
        .agg(
            F.count(F.lit(1)).alias("n_places"),
            F.count_if(F.col("rank") == 1).alias("n_first"),
            F.count_distinct(F.struct("year", "month", "day")).alias("n_days"),
        )
    )


def salt_plan(raw: DataFrame, budget: int = 50000) -> DataFrame:
    """Sub-partitions each (year, month) needs so no write task exceeds ``budget`` rows."""
    counts = raw.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))
    n_buckets = F.greatest(F.ceil(F.col("n") / F.lit(budget)), F.lit(1)).cast("long")
    return counts.withColumn("n_buckets", n_buckets).withColumn(
        "rows_per_bucket", F.ceil(F.col("n") / F.col("n_buckets")).cast("long")
    )
