"""The daily and monthly jobs: compute, write partitioned Snappy Parquet, read back.

Writes overwrite only the partitions present in the output (dynamic
partition overwrite), so a rerun over the same input is idempotent and a
rerun over part of the input leaves the other partitions alone. The day
label ``''`` is written by Spark as the default (null) partition and comes
back as null; readers restore ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.operators import marts

DAILY_PARTITIONS = ["year", "month", "day"]
MONTHLY_PARTITIONS = ["year", "month"]


def write_partitioned(
    df: DataFrame, path: str, partition_cols: list[str], fresh: bool = False
) -> None:
    """Replace the partitions of ``df`` under ``path``, one file per partition.

    With ``fresh`` the folder must not exist yet (the job just chose it): the
    write then skips the staging and renames of a partition overwrite, and
    fails rather than touch existing data.

    The marts hold at most ten rows per day, so rows are clustered by the
    partition columns into as many tasks as the cluster runs at once: each
    partition is one file, and partitions are written in parallel. (A
    clustering without an explicit task count would let adaptive execution
    merge the small output into one task that writes every file in turn.)
    """
    writers = df.sparkSession.sparkContext.defaultParallelism
    writer = df.repartition(writers, *partition_cols).write.option("compression", "snappy")
    if fresh:
        writer = writer.mode("errorifexists")
    else:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path)


def write_daily(daily: DataFrame, path: str, fresh: bool = False) -> None:
    write_partitioned(daily.select(*marts.DAILY_COLUMNS), path, DAILY_PARTITIONS, fresh)


def with_empty_labels(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """``df`` with ``''`` for partition values that read as null, as partition folders cannot hold ``''``."""
    return df.withColumns({name: F.coalesce(name, F.lit("")) for name in partition_cols})


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(schemas.DAILY).parquet(path)
    return with_empty_labels(df, DAILY_PARTITIONS).select(*marts.DAILY_COLUMNS)


def write_monthly(monthly: DataFrame, path: str, fresh: bool = False) -> None:
    write_partitioned(monthly.select(*marts.MONTHLY_COLUMNS), path, MONTHLY_PARTITIONS, fresh)


def read_monthly(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(schemas.MONTHLY).parquet(path)
    return with_empty_labels(df, MONTHLY_PARTITIONS).select(*marts.MONTHLY_COLUMNS)


def write_raw(rows: DataFrame, path: str) -> None:
    """Write raw rows to a new folder as Snappy Parquet by (year, month).

    Adaptive execution splits large months and joins small ones, by their bytes.
    """
    rows.hint("rebalance", "year", "month").write.option("compression", "snappy").partitionBy("year", "month").parquet(path)


def read_raw_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a registered raw table."""
    return with_empty_labels(spark.table(table), MONTHLY_PARTITIONS)


def daily_from_table(spark: SparkSession, table: str, path: str, fresh: bool = False) -> None:
    """Write the daily top tracks of a registered raw table to ``path``."""
    write_daily(marts.longest_per_day(read_raw_table(spark, table)), path, fresh)


def monthly_from_table(spark: SparkSession, table: str, path: str, fresh: bool = False) -> None:
    """Write the monthly durations of a registered raw table to ``path``."""
    write_monthly(marts.duration_per_month(read_raw_table(spark, table)), path, fresh)


def sorted_months(monthly: DataFrame) -> DataFrame:
    """Monthly totals in year, month order (string order: ``unknown`` after digits)."""
    return monthly.orderBy("year", "month")


def write_salted(df: DataFrame, path: str, budget: int = 50_000) -> None:
    """Write ``df`` partitioned by (year, month) with about ``budget`` rows per task.

    The salt plan (``marts.salt_plan``) gives each month its number of
    buckets; rows get a bucket from a hash of their values, and the rows are
    range-partitioned on (year, month, bucket) into ``rows / budget`` tasks.
    A hot month is therefore split over many tasks, while quiet months share
    a task. The plan is materialized in the shared checkpoint folder; adaptive
    execution picks the join from its measured size.
    """
    plan = marts.salt_plan(df, budget).select("year", "month", "n", "n_buckets").checkpoint()
    total = plan.agg(F.sum("n")).first()[0] or 0
    keyed = df.alias("d").join(
        plan.alias("p"),
        F.col("d.year").eqNullSafe(F.col("p.year")) & F.col("d.month").eqNullSafe(F.col("p.month")),
    )
    bucket = F.pmod(F.xxhash64(*[F.col(f"d.{c}") for c in df.columns]), F.col("p.n_buckets"))
    salted = keyed.select(*[F.col(f"d.{c}") for c in df.columns], bucket.alias("_bucket"))
    tasks = max(1, -(-total // budget))
    (
        salted.repartitionByRange(tasks, "year", "month", "_bucket")
        .drop("_bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy("year", "month")
        .parquet(path)
    )
