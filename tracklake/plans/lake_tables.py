"""Jobs on registered tables: the summaries, clean copies, and the removal of an artist.

Jobs name their tables as ``database.table`` and hand changes over by partition: new
files are written beside the old ones, and the table then reads them instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.functions import numbers
from tracklake.operators import marts
from tracklake.plans import catalog
from tracklake.plans import marts as mart_io
from tracklake.session import new_work_dir, read_table, table_path
from tracklake.streaming import deliver


@dataclass(frozen=True)
class LakeTables:
    """Qualified names of a raw table and of its two summaries."""

    raw: str
    daily: str
    monthly: str


def _register(spark: SparkSession, name: str, path: str, schema: str, keys: list[str], database: str) -> str:
    columns = catalog.columns_of(spark.createDataFrame([], schema).schema)
    return catalog.register_table(spark, name, path, "parquet", columns, keys, database)


def store_raw_table(rows: DataFrame, path: str, database: str, name: str = "raw_tracks") -> str:
    """Store raw rows in a new partitioned folder and register it; returns the table's name."""
    mart_io.write_raw(rows, path)
    return _register(rows.sparkSession, name, path, schemas.RAW, mart_io.MONTHLY_PARTITIONS, database)


def daily_job(spark: SparkSession, database: str, table: str, output: str, fresh: bool = False) -> str:
    """Write the longest tracks of each release day of a registered raw table to ``output`` and register them."""
    mart_io.daily_from_table(spark, f"{database}.{table}", output, fresh)
    return _register(spark, "daily_longest_tracks", output, schemas.DAILY, mart_io.DAILY_PARTITIONS, database)


def monthly_job(spark: SparkSession, database: str, table: str, output: str, fresh: bool = False) -> str:
    """Write the monthly durations of a registered raw table to ``output`` and register them."""
    mart_io.monthly_from_table(spark, f"{database}.{table}", output, fresh)
    return _register(spark, "monthly_duration", output, schemas.MONTHLY, mart_io.MONTHLY_PARTITIONS, database)


def build_tables(rows: DataFrame, root: str, database: str) -> LakeTables:
    """Store raw rows under ``root`` as a table and build both summaries from it."""
    spark = rows.sparkSession
    raw = store_raw_table(rows, f"{root}/raw_tracks", database)
    name = raw.rpartition(".")[2]
    return LakeTables(
        raw,
        daily_job(spark, database, name, f"{root}/daily_longest_tracks", fresh=True),
        monthly_job(spark, database, name, f"{root}/monthly_duration", fresh=True),
    )


def top10_share(spark: SparkSession, tables: LakeTables) -> DataFrame:
    """How much of each month's duration its daily top tens hold."""
    daily = mart_io.with_empty_labels(spark.table(tables.daily), mart_io.MONTHLY_PARTITIONS)
    top = daily.groupBy("year", "month").agg(
        F.count("*").alias("n_top10"), numbers.exact_sum("duration_min").alias("top10_duration_min")
    )
    monthly = mart_io.with_empty_labels(spark.table(tables.monthly), mart_io.MONTHLY_PARTITIONS)
    total = F.when(F.col("total_duration_min") != 0, F.col("total_duration_min"))
    return top.join(monthly.select("year", "month", "total_duration_min"), ["year", "month"], "left").withColumn(
        "share", F.col("top10_duration_min") / total
    )


def catalog_table_summaries(spark: SparkSession, folder: str, database: str = "tracklake_summaries") -> DataFrame:
    """Register the raw rows as a table, build both summaries from it by name, and ask for the top tens' share."""
    root = new_work_dir(spark, "table-summaries")
    return top10_share(spark, build_tables(read_table(spark, folder, "raw_tracks"), root, database))


def register_raw_folder(spark: SparkSession, folder: str, database: str = "tracklake_delivered") -> DataFrame:
    """Deliver the message stream and register the raw folder; one row per column found in its lines."""
    folders = deliver.LakeFolders(new_work_dir(spark, "register-raw"))
    deliver.deliver(spark, table_path(folder, "track_messages"), folders)
    _, columns = catalog.register_json_folder(spark, folders.raw, database)
    return columns


@dataclass(frozen=True)
class CleanTable:
    """A table without copies, its rows and the number of copies left out."""

    table: str
    rows: int
    copies: int


def store_without_copies(rows: DataFrame, path: str, database: str, name: str = "clean_tracks") -> CleanTable:
    """Store the distinct raw rows in a new partitioned folder and register it.

    Rows are copies if all columns are equal; null equals null and NaN equals NaN.
    The number of copies is also kept as the table's property ``copies_removed``.
    """
    spark = rows.sparkSession
    table = store_raw_table(rows.distinct(), path, database, name)
    kept = spark.table(table).count()
    copies = rows.count() - kept
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('copies_removed' = '{copies}')")
    return CleanTable(table, kept, copies)


def clean_columnar_tracks(spark: SparkSession, folder: str, database: str = "tracklake_clean") -> DataFrame:
    """The raw table as a columnar table without the copies that repeated delivery left."""
    rows = read_table(spark, folder, "raw_tracks")
    clean = store_without_copies(rows, f"{new_work_dir(spark, 'clean')}/clean_tracks", database)
    return mart_io.read_raw_table(spark, clean.table).select(rows.columns)


def _replace_months(spark: SparkSession, table: str, path: str, months: set[tuple[str, str]]) -> None:
    """Let ``months`` of a table hold just the partitions written to ``path``."""
    new = set(catalog.swap_partitions(spark, table, path))
    held = catalog.registered_partitions(spark, table)
    gone = [folder for folder in held if folder not in new and catalog.partition_values(folder)[:2] in months]
    catalog.drop_partitions(spark, table, gone)


def rewrite_months(spark: SparkSession, tables: LakeTables, rows: DataFrame, touched: DataFrame, root: str) -> int:
    """Let the ``touched`` months hold just ``rows`` in all three tables; returns the number of months.

    The new files go to new folders under ``root``. The old ones are no longer part of any table.
    """
    months = {tuple(row) for row in touched.collect()}
    if not months:
        return 0
    mart_io.write_raw(rows, f"{root}/raw")
    # The summaries come from the rewritten months alone.
    left = mart_io.with_empty_labels(spark.read.schema(schemas.RAW).parquet(f"{root}/raw"), mart_io.MONTHLY_PARTITIONS)
    mart_io.write_daily(marts.longest_per_day(left), f"{root}/daily", fresh=True)
    mart_io.write_monthly(marts.duration_per_month(left), f"{root}/monthly", fresh=True)
    for table, name in ((tables.raw, "raw"), (tables.daily, "daily"), (tables.monthly, "monthly")):
        _replace_months(spark, table, f"{root}/{name}", months)
    return len(months)


def remove_artist(spark: SparkSession, tables: LakeTables, artist: str, root: str) -> DataFrame:
    """Remove an artist's rows from the raw table and refresh both summaries.

    Only the months with such rows are rewritten, into new folders under ``root``;
    months left without rows vanish from all tables. The artist is compared exactly.
    Returns ``year``, ``month``, ``n_removed`` and ``n_kept`` of all months. The old files are no
    longer part of any table; who must erase them removes them from storage.
    """
    rows = mart_io.read_raw_table(spark, tables.raw)
    theirs = F.col("artist").eqNullSafe(F.lit(artist))
    counts = rows.groupBy("year", "month").agg(F.count_if(theirs).alias("n_removed"), F.count_if(~theirs).alias("n_kept")).checkpoint()
    touched = counts.where("n_removed > 0").select("year", "month")
    left = rows.join(touched, ["year", "month"], "left_semi").where(~theirs)
    rewrite_months(spark, tables, left, touched, root)
    return counts


def remove_artist_from_lake(
    spark: SparkSession, folder: str, artist: str = "Lumo Varekai", database: str = "tracklake_takedown"
) -> DataFrame:
    """Take an artist out of the lake's three tables; every month's rows removed and kept, and its new total."""
    root = new_work_dir(spark, "takedown")
    tables = build_tables(read_table(spark, folder, "raw_tracks"), root, database)
    counts = remove_artist(spark, tables, artist, f"{root}/without-artist")
    monthly = mart_io.with_empty_labels(spark.table(tables.monthly), mart_io.MONTHLY_PARTITIONS)
    return counts.join(monthly.select("year", "month", "total_duration_min"), ["year", "month"], "left")
