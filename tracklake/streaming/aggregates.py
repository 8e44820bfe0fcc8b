"""Running aggregates over the message stream.

Small key spaces (routing keys, months, outcomes) keep their running totals
in Spark's state store and rewrite the whole result table after every
micro-batch (complete output mode): the table is always consistent, and a
restart resumes from the checkpoint without double counting.

Throughput per shard and minute grows without bound and must not drop late
rows, so it is kept as per-batch partial aggregates on storage instead of in
the state store (see ``sinks.partial_aggregates``) and summed when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions import numbers
from tracklake.operators import delivery, marts, sketches
from tracklake.streaming import sinks


def routing_key_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy("shard_id", "partition_key").agg(
        F.count(F.lit(1)).alias("n"), F.max("arrival_ts").alias("last_arrival_ts")
    )


def outcome_counts(messages: DataFrame) -> DataFrame:
    return delivery.outcome_counts(delivery.classify(messages))


def delivered_payloads(messages: DataFrame) -> DataFrame:
    """Delivered rows with their typed payload fields (JSON numbers only as duration)."""
    classified = delivery.classify(messages).where(F.col("error_type").isNull())
    body = F.col(delivery.BODY)
    return classified.select(
        "shard_id",
        "seq_no",
        "partition_key",
        "arrival_ts",
        *[body[c].alias(c) for c in ["track_id", "track_name", "artist", "album", "album_id"]],
        body["duration_min"].alias("duration_min"),
        body["album_release_date"].alias("album_release_date"),
        "year",
        "month",
    )


def monthly_duration(messages: DataFrame) -> DataFrame:
    totals = delivered_payloads(messages).groupBy("year", "month").agg(
        numbers.exact_sum("duration_min").alias("total_duration_min")
    )
    return marts.add_duration_units(totals).select(*marts.MONTHLY_COLUMNS)


def approx_distinct_tracks(messages: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct track ids per routing key (bounded state per key)."""
    payloads = delivered_payloads(messages).where(F.col("track_id").isNotNull())
    return payloads.groupBy("partition_key").agg(
        sketches.approx_distinct("track_id").alias("n_estimate")
    )


def minute_partials(messages: DataFrame) -> DataFrame:
    minute = F.date_trunc("minute", F.col("arrival_ts"))
    return messages.groupBy("shard_id", minute.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("data")).cast("long").alias("n_bytes")
    )


def run_complete(aggregate: DataFrame, table: str, checkpoint: str) -> None:
    """Keep ``table`` equal to the aggregate over all input consumed so far."""
    sinks.run_available(
        aggregate.writeStream.outputMode("complete").foreachBatch(sinks.snapshot_table(table)),
        checkpoint,
    )


def run_partials(stream: DataFrame, partial, table: str, checkpoint: str) -> None:
    """Store per-batch partial aggregates of the stream (stateless, exactly once)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.partial_aggregates(table)(partial(batch), batch_id)

    sinks.run_available(stream.writeStream.foreachBatch(sink), checkpoint)


def read_minute_counts(spark: SparkSession, table: str) -> DataFrame:
    parts = spark.read.schema(
        "shard_id string, window_start timestamp, n long, n_bytes long, batch_id long"
    ).parquet(table)
    return parts.groupBy("shard_id", "window_start").agg(
        F.sum("n").alias("n"), F.sum("n_bytes").alias("n_bytes")
    )


def dedupe_stream(messages: DataFrame, table: str, checkpoint: str) -> None:
    """Store each (shard, sequence) pair of the stream once, however late it comes.

    Redeliveries repeat the original's arrival time, so a micro-batch only has to
    look into the stored arrival hours that it touches itself.
    """
    columns = ["shard_id", "seq_no", "partition_key", "arrival_ts"]
    hour = F.date_format("arrival_ts", "yyyy-MM-dd-HH")

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*columns, hour.alias("arrival_hour")).dropDuplicates(["shard_id", "seq_no"])
        if batch_id:
            before = read_deduped(batch.sparkSession, table).where(F.col("batch_id") < batch_id)
            hours = F.broadcast(fresh.select("arrival_hour").distinct())
            stored = before.join(hours, "arrival_hour", "left_semi").select("shard_id", "seq_no")
            fresh = fresh.join(stored, ["shard_id", "seq_no"], "left_anti")
        (
            fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .repartition("arrival_hour")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("arrival_hour", "batch_id")
            .parquet(table)
        )

    sinks.run_available(messages.writeStream.foreachBatch(sink), checkpoint)


def read_deduped(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(
        "shard_id string, seq_no long, partition_key string, arrival_ts timestamp, arrival_hour string, batch_id long"
    ).parquet(table)
