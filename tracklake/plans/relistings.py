"""Later source listings brought into the lake: one raw row per track, the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.functions import dates
from tracklake.operators import payload
from tracklake.plans import marts as mart_io
from tracklake.plans.lake_tables import LakeTables, build_tables, rewrite_months
from tracklake.session import new_work_dir, read_table, stored


def latest_rows(listings: DataFrame) -> DataFrame:
    """The raw row of each track's last listing among those that can become one."""
    date = F.col("album_release_date")
    rows = payload.to_payload(listings).where("track_id is not null").withColumns(
        {"year": dates.year_label(date), "month": dates.month_label(date)}
    )
    row = F.struct(*(name for name in rows.columns if name != "row_no"))
    # Listings with the same number are told apart by their values.
    last = rows.groupBy("track_id").agg(F.max(F.struct("row_no", row.alias("row")))["row"].alias("row"))
    return last.select("row.*")


def quarantine(listings: DataFrame, path: str) -> None:
    """Write the listings that cannot become raw rows to the new folder ``path``, with the reason."""
    unnamed = listings.where(payload.duration_parses() & F.col("track_id").isNull()).withColumn("error_type", F.lit("no_track_id"))
    payload.quarantined(listings).unionByName(unnamed).write.json(path)


def load_listings(listings: DataFrame, root: str, database: str) -> LakeTables:
    """Fill a new lake under ``root`` with the latest row of each track."""
    quarantine(listings, f"{root}/quarantine")
    return build_tables(latest_rows(listings), root, database)


def apply_listings(spark: SparkSession, tables: LakeTables, listings: DataFrame, root: str) -> int:
    """Let later listings replace their tracks' raw rows, and refresh the summaries; returns the months rewritten.

    A track whose release month changed moves there. Only months that lose or gain
    a row are rewritten, into new folders under ``root``; a month left without tracks
    vanishes. Listings already applied change nothing.
    """
    quarantine(listings, f"{root}/quarantine")
    names = [field.name for field in spark.createDataFrame([], schemas.RAW).schema]
    rows = mart_io.read_raw_table(spark, tables.raw).select(names)
    old = rows.select("track_id", F.struct(*names).alias("old"))
    new = latest_rows(listings).select("track_id", F.struct(*names).alias("new"))
    changed = stored(new.join(old, "track_id", "left").where("not (new <=> old)"), "relisted")
    touched = stored(
        changed.select("new.year", "new.month").union(changed.where("old is not null").select("old.year", "old.month")).distinct(), "months"
    )
    kept = rows.join(touched, ["year", "month"], "left_semi").join(changed, "track_id", "left_anti")
    return rewrite_months(spark, tables, kept.select(names).unionByName(changed.select("new.*")), touched, root)


def tracks_by_month(spark: SparkSession, tables: LakeTables) -> DataFrame:
    """Tracks of each month in the raw table, with the monthly table's duration."""
    counts = mart_io.read_raw_table(spark, tables.raw).groupBy("year", "month").agg(F.count("*").alias("n_tracks"))
    monthly = mart_io.with_empty_labels(spark.table(tables.monthly), mart_io.MONTHLY_PARTITIONS)
    return counts.join(monthly.select("year", "month", "total_duration_min"), ["year", "month"], "left")


def apply_relistings(spark: SparkSession, folder: str, database: str = "tracklake_relistings") -> DataFrame:
    """Fill a lake with the earlier half of the source rows, then apply the later half."""
    source = read_table(spark, folder, "track_source")
    middle = source.agg(F.percentile_approx("row_no", 0.5)).first()[0]
    cut = F.lit(middle if middle is not None else 0)
    root = new_work_dir(spark, "relistings")
    tables = load_listings(source.where(F.col("row_no") <= cut), f"{root}/lake", database)
    apply_listings(spark, tables, source.where(F.col("row_no") > cut), f"{root}/relisted")
    return tracks_by_month(spark, tables)
