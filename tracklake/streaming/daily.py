"""The daily top-10 kept current from the message stream.

``row_number`` cannot run on a stream, so each micro-batch is ranked as a
static DataFrame: the batch's own top ``k`` per day is merged with the rows
already kept for the days it touches, re-ranked, and those months'
partitions are replaced. At most ``k`` rows per day are ever carried, so the
state is the daily table itself. Replaying a batch gives the same table:
rows of that batch already kept are removed before the batch is merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.operators import marts
from tracklake.sources.files import read_parquet_or_none
from tracklake.streaming import aggregates, sinks

STATE_SCHEMA = (
    "track_id string, track_name string, artist string, album string, album_id string, "
    "duration_min double, album_release_date string, batch_id long, year string, month string"
)


def _top_k(rows: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("year", "month", "day").orderBy(*marts.longest_first())
    return rows.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") <= k).drop(
        "_rank"
    )


def merge_batch(state_path: str, k: int = 10):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = marts.with_day(
            batch.select(
                "track_id", "track_name", "artist", "album", "album_id", "duration_min",
                "album_release_date", "year", "month",
            )
        ).withColumn("batch_id", F.lit(batch_id).cast("long"))
        fresh_top = _top_k(fresh, k)
        months = fresh_top.select("year", "month").distinct()
        kept = read_parquet_or_none(spark, state_path, STATE_SCHEMA)
        if kept is not None:
            kept = (
                marts.with_day(kept.join(months, ["year", "month"], "left_semi"))
                .where(F.col("batch_id") != batch_id)
            )
            merged = _top_k(kept.unionByName(fresh_top), k).checkpoint()
        else:
            merged = fresh_top
        sinks.replace_partitions(state_path, ["year", "month"])(merged.drop("day"), batch_id)

    return sink


def run(stream: DataFrame, state_path: str, checkpoint: str, k: int = 10) -> None:
    payloads = aggregates.delivered_payloads(stream)
    sinks.run_available(payloads.writeStream.foreachBatch(merge_batch(state_path, k)), checkpoint)


def read_daily(spark: SparkSession, state_path: str, k: int = 10) -> DataFrame:
    """The daily top-``k`` from the kept rows (day labels derived from the dates)."""
    return marts.longest_per_day(spark.read.schema(STATE_SCHEMA).parquet(state_path), k)
