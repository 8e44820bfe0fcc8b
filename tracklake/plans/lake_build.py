"""The whole lake, from source CSV files to the registered daily and monthly tables.

Stages the CSV as NDJSON, publishes keyed messages (quarantining rows whose
duration does not parse), delivers the topic as a stream into raw
``year=/month=`` folders, registers the raw table, builds both summary
tables from it and registers them. Every stage reads what the previous stage
wrote, as separate jobs on a shared lake would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.operators import marts
from tracklake.plans import catalog, publishing
from tracklake.plans import marts as mart_io
from tracklake.sources import staging
from tracklake.streaming import deliver


@dataclass(frozen=True)
class Lake:
    root: str

    @property
    def staged(self) -> str:
        return f"{self.root}/staged/tracks"

    @property
    def topic(self) -> str:
        return f"{self.root}/topic/tracks"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/tracks"

    @property
    def daily(self) -> str:
        return f"{self.root}/processed/daily_longest_tracks"

    @property
    def monthly(self) -> str:
        return f"{self.root}/processed/monthly_duration"

    @property
    def delivery(self) -> deliver.LakeFolders:
        return deliver.LakeFolders(self.root)


def topic_as_messages(spark: SparkSession, topic: str) -> DataFrame:
    """The topic folder read as a message stream (the topic is a single shard)."""
    return spark.readStream.schema("row_no bigint, key string, value string").json(topic).select(
        F.col("row_no").alias("seq_no"),
        F.lit("topic-0").alias("shard_id"),
        F.col("key").alias("partition_key"),
        F.encode("value", "UTF-8").alias("data"),
        F.lit(None).cast("timestamp").alias("sent_ts"),
        F.current_timestamp().alias("arrival_ts"),
    )


def build_lake(spark: SparkSession, csv_path: str, root: str, database: str = catalog.DEFAULT_DATABASE):
    """Run every stage; returns the publishing report and the registered table names."""
    lake = Lake(root)
    staging.stage_csv(spark, csv_path, lake.staged)
    staged = staging.read_ndjson(spark, lake.staged, schemas.SOURCE_COLUMNS).withColumn(
        "row_no", F.col("row_no").cast("long")
    )
    report = publishing.publish(staged, lake.topic, lake.quarantine)
    deliver.deliver_stream(spark, topic_as_messages(spark, lake.topic), lake.delivery)

    raw_columns = catalog.columns_of(spark.createDataFrame([], schemas.RAW).schema)
    raw_table = catalog.register_table(
        spark, "raw_tracks", lake.delivery.raw, "json", raw_columns, mart_io.MONTHLY_PARTITIONS, database
    )
    raw = spark.table(raw_table)
    mart_io.write_daily(marts.longest_per_day(raw), lake.daily, fresh=True)
    mart_io.write_monthly(marts.duration_per_month(raw), lake.monthly, fresh=True)
    daily_table = catalog.register_table(
        spark,
        "daily_longest_tracks",
        lake.daily,
        "parquet",
        catalog.columns_of(spark.read.schema(schemas.DAILY).parquet(lake.daily).schema),
        mart_io.DAILY_PARTITIONS,
        database,
    )
    monthly_table = catalog.register_table(
        spark,
        "monthly_duration",
        lake.monthly,
        "parquet",
        catalog.columns_of(spark.read.schema(schemas.MONTHLY).parquet(lake.monthly).schema),
        mart_io.MONTHLY_PARTITIONS,
        database,
    )
    return report, {"raw": raw_table, "daily": daily_table, "monthly": monthly_table}


def monthly_from_catalog(spark: SparkSession, table: str) -> DataFrame:
    return mart_io.sorted_months(spark.table(table).select(*marts.MONTHLY_COLUMNS))
