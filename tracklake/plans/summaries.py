"""Jobs over the raw table: the daily and monthly marts and views built on them.

Each job takes a table folder holding ``raw_tracks`` and returns a DataFrame;
jobs that produce lake tables also write them under the session's shared
work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.operators import marts, related, sketches
from tracklake.plans import catalog
from tracklake.plans import marts as mart_io
from tracklake.session import new_work_dir, read_table, table_path
from tracklake.sources.store import Store


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_tracks")


def daily_longest_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Ten longest tracks per release day, written partitioned by year, month and day.

    Returns the rows as computed (``''`` day kept): on storage both a null and
    an empty day land in the default partition. The small result (ten rows a
    day) is checkpointed once in the shared folder, so writing and returning
    it scan the raw table only once.
    """
    daily = marts.longest_per_day(_raw(spark, folder)).checkpoint()
    mart_io.write_daily(daily, f"{new_work_dir(spark, 'daily')}/daily_longest_tracks", fresh=True)
    return daily


def monthly_duration_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total duration per release month, written partitioned by year and month."""
    path = f"{new_work_dir(spark, 'monthly')}/monthly_duration"
    mart_io.write_monthly(marts.duration_per_month(_raw(spark, folder)), path, fresh=True)
    return mart_io.sorted_months(mart_io.read_monthly(spark, path))


def _summary_table(spark: SparkSession, folder: str, summary: str) -> str:
    """The registered summary of the raw rows in ``folder``; built first if these rows have none yet."""
    source = table_path(folder, "raw_tracks")
    name = f"{summary}_{Store(spark, source).fingerprint(source)}"
    table = f"{catalog.DEFAULT_DATABASE}.{name}"
    if spark.catalog.databaseExists(catalog.DEFAULT_DATABASE) and spark.catalog.tableExists(table):
        return table
    path = f"{new_work_dir(spark, 'summaries')}/{name}"
    if summary == "monthly_duration":
        mart_io.write_monthly(marts.duration_per_month(_raw(spark, folder)), path, fresh=True)
        schema, keys = schemas.MONTHLY, mart_io.MONTHLY_PARTITIONS
    else:
        mart_io.write_daily(marts.longest_per_day(_raw(spark, folder)), path, fresh=True)
        schema, keys = schemas.DAILY, mart_io.DAILY_PARTITIONS
    columns = catalog.columns_of(spark.createDataFrame([], schema).schema)
    return catalog.register_table(spark, name, path, "parquet", columns, keys)


def monthly_for_year_query(spark: SparkSession, folder: str, year: str = "2025") -> DataFrame:
    """The saved question: monthly totals of one release year, stored as CSV.

    The monthly table is written and registered with string partition
    columns; the filter on ``year`` prunes partitions at planning time.
    """
    root = new_work_dir(spark, "monthly-query")
    table = _summary_table(spark, folder, "monthly_duration")
    result_path = f"{root}/queries/monthly_for_year"
    catalog.run_sql(
        spark,
        f"SELECT year, month, total_duration_min, total_duration_sec, total_duration_hours "
        f"FROM {table} WHERE year = :year ORDER BY year, month",
        args={"year": year},
        save_to=result_path,
    )
    return spark.read.option("header", True).schema(
        "year string, month string, total_duration_min double, "
        "total_duration_sec double, total_duration_hours double"
    ).csv(result_path)


def daily_for_month_query(
    spark: SparkSession, folder: str, year: str = "2025", month: str = "10"
) -> DataFrame:
    """One release month of the registered daily table, read with a partition filter."""
    table = _summary_table(spark, folder, "daily_longest_tracks")
    rows = catalog.run_sql(
        spark,
        f"SELECT * FROM {table} WHERE year = :year AND month = :month",
        args={"year": year, "month": month},
    )
    return rows.withColumn("day", F.coalesce("day", F.lit(""))).select(*marts.DAILY_COLUMNS)


def longest_track_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.longest_per_month(_raw(spark, folder))


def artists_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.month_activity(_raw(spark, folder))


def top_artists_by_duration(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return marts.top_artists_by_duration(_raw(spark, folder), k)


def album_duration_totals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.album_totals(_raw(spark, folder))


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return marts.duration_histogram(_raw(spark, folder))


def genre_track_counts(spark: SparkSession, folder: str) -> DataFrame:
    return marts.genre_counts(_raw(spark, folder))


def genre_duration_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes per cleaned genre and release month, for genre trend dashboards."""
    return marts.genre_minutes_by_month(_raw(spark, folder))


def related_artists(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every artist, the artists with the most similar genres."""
    return related.related_artists(_raw(spark, folder), k)


def monthly_duration_share(spark: SparkSession, folder: str) -> DataFrame:
    return marts.month_share_of_year(_raw(spark, folder))


def raw_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return marts.duplicate_rows(_raw(spark, folder))


def daily_top10_artist_appearances(spark: SparkSession, folder: str) -> DataFrame:
    return marts.artist_daily_appearances(marts.longest_per_day(_raw(spark, folder)))


def approx_distinct_artists_per_month(spark: SparkSession, folder: str) -> DataFrame:
    artist = F.when(F.length("artist") > 0, F.col("artist"))
    return _raw(spark, folder).groupBy("year", "month").agg(
        sketches.approx_distinct(artist).alias("n_estimate")
    )


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_quantiles(_raw(spark, folder), ["year", "month"], "duration_min")


def hot_key_salt_plan(spark: SparkSession, folder: str, budget: int = 50000) -> DataFrame:
    return marts.salt_plan(_raw(spark, folder), budget)


def balanced_partition_ranges(spark: SparkSession, folder: str, k: int = 16) -> DataFrame:
    counts = _raw(spark, folder).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))
    return sketches.balanced_ranges(counts, k)


def salted_raw_layout(spark: SparkSession, folder: str, budget: int = 50000) -> DataFrame:
    """Rewrite the raw table by (year, month) with the hot-key salt plan applied.

    Returns, per month, its rows, the files written for it and the largest
    file's rows, so a reader can see a hot month split into files of about
    ``budget`` rows while quiet months stay one file.
    """
    path = f"{new_work_dir(spark, 'salted-raw')}/raw_tracks"
    mart_io.write_salted(_raw(spark, folder), path, budget)
    written = spark.read.schema(schemas.RAW).parquet(path)
    per_file = written.groupBy("year", "month", F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_file.groupBy("year", "month").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_files"),
        F.max("rows").alias("max_rows_per_file"),
    )
