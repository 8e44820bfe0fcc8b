"""Jobs over the message stream (``track_messages``) and the transform batches.

Stream jobs read the message table as a file stream and run with an
``availableNow`` trigger: they consume everything present, commit, and stop;
run again later, they resume from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.functions import numbers
from tracklake.operators import audit, delivery, envelopes, sketches
from tracklake.session import new_work_dir, read_table, stored, table_path
from tracklake.sources.files import stream_parquet
from tracklake.streaming import aggregates, daily, deliver
from tracklake.streaming.sinks import read_latest, run_available


def _messages_path(folder: str) -> str:
    return table_path(folder, "track_messages")


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_parquet(spark, _messages_path(folder), schemas.MESSAGE)


def deliver_messages_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the stream to raw year/month folders and error folders; return the outcomes.

    Months with many rows are written by several tasks each; other months by one.
    """
    folders = deliver.LakeFolders(new_work_dir(spark, "deliver"))
    deliver.deliver(spark, _messages_path(folder), folders)
    return deliver.delivery_outcomes(spark, folders)


def custom_transform_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery through a user transform that files records by their arrival month."""
    folders = deliver.LakeFolders(new_work_dir(spark, "deliver-by-arrival"))
    deliver.deliver(spark, _messages_path(folder), folders, route=delivery.route_by_arrival_month)
    return deliver.delivery_outcomes(spark, folders)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed track rows from delivered JSON lines (``value``) and their folders."""
    body = delivery.inspect(lines.withColumn("data", F.encode("value", "UTF-8")))
    b = F.col(delivery.BODY)
    duration = F.coalesce(b["duration_min"], numbers.parse_decimal(b["duration_text"]))
    return body.select(
        *[b[c].alias(c) for c in ["track_id", "track_name", "artist", "album", "album_id"]],
        duration.alias("duration_min"),
        b["genres"].alias("genres"),
        b["album_release_date"].alias("album_release_date"),
        "year",
        "month",
    )


def parse_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the stream, then read the raw folders back as typed rows."""
    folders = deliver.LakeFolders(new_work_dir(spark, "parse-delivered"))
    deliver.deliver(spark, _messages_path(folder), folders)
    return parse_lines(deliver.read_raw_lines(spark, folders.raw))


def message_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "error-counts")
    aggregates.run_complete(
        aggregates.outcome_counts(_stream(spark, folder)), f"{root}/table", f"{root}/_checkpoint"
    )
    counts = read_latest(spark, f"{root}/table", "outcome string, n long")
    # The delivered row is always reported, zero included.
    delivered = spark.createDataFrame([("delivered", 0)], "outcome string, n long")
    return counts.unionByName(delivered).groupBy("outcome").agg(F.sum("n").alias("n"))


def stream_routing_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "routing-counts")
    aggregates.run_complete(
        aggregates.routing_key_counts(_stream(spark, folder)), f"{root}/table", f"{root}/_checkpoint"
    )
    return read_latest(
        spark, f"{root}/table", "shard_id string, partition_key string, n long, last_arrival_ts timestamp"
    )


def stream_monthly_duration(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "stream-monthly")
    aggregates.run_complete(
        aggregates.monthly_duration(_stream(spark, folder)), f"{root}/table", f"{root}/_checkpoint"
    )
    return read_latest(
        spark,
        f"{root}/table",
        "year string, month string, total_duration_min double, "
        "total_duration_sec double, total_duration_hours double",
    )


def stream_approx_distinct_tracks(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "stream-distinct")
    aggregates.run_complete(
        aggregates.approx_distinct_tracks(_stream(spark, folder)),
        f"{root}/table",
        f"{root}/_checkpoint",
    )
    return read_latest(spark, f"{root}/table", "partition_key string, n_estimate long")


def stream_daily_longest(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "stream-daily")
    daily.run(_stream(spark, folder), f"{root}/daily_state", f"{root}/_checkpoint")
    return daily.read_daily(spark, f"{root}/daily_state")


def dedupe_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "dedupe")
    aggregates.dedupe_stream(_stream(spark, folder), f"{root}/messages", f"{root}/_checkpoint")
    return aggregates.read_deduped(spark, f"{root}/messages").drop("arrival_hour", "batch_id")


def arrival_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "arrival-minutes")
    aggregates.run_partials(
        _stream(spark, folder), aggregates.minute_partials, f"{root}/partials", f"{root}/_checkpoint"
    )
    return aggregates.read_minute_counts(spark, f"{root}/partials")


def heavy_hitter_routing_keys(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    messages = read_table(spark, folder, "track_messages")
    return sketches.heavy_hitters(messages, "partition_key", threshold)


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.reconcile(delivery.classify(read_table(spark, folder, "track_messages")))


def late_messages(spark: SparkSession, folder: str, threshold_seconds: float = 300.0) -> DataFrame:
    return delivery.late(read_table(spark, folder, "track_messages"), threshold_seconds)


def producer_retry_report(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.producer_retries(read_table(spark, folder, "track_messages"))


def publish_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the stream and count, per producer run, the records that reached the raw table once.

    The records to send again are written to the job's folder, one row each.
    """
    root = new_work_dir(spark, "publish-audit")
    folders = deliver.LakeFolders(f"{root}/lake")
    deliver.deliver(spark, _messages_path(folder), folders)
    runs = read_table(spark, folder, "publish_runs").select("run_id", "n_records").distinct()
    origins = read_table(spark, folder, "message_origins")
    records = stored(audit.record_lines(runs, origins, deliver.delivery_outcomes(spark, folders)), "run-records")
    audit.to_send_again(records).write.parquet(f"{root}/send_again")
    return audit.audit_runs(runs, records)


def transform_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.transform_records(read_table(spark, folder, "envelope_batches"))


def partition_volume_forecast(
    spark: SparkSession, folder: str, horizon_weeks: int = 4
) -> DataFrame:
    """Weekly message forecast per routing key from a linear trend of daily arrivals.

    Days are counted from the first arrival day of the history; days without
    messages count as zero.
    """
    messages = read_table(spark, folder, "track_messages")
    day = F.to_date(F.to_utc_timestamp("arrival_ts", F.current_timezone()))
    daily_counts = messages.groupBy("partition_key", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    span = messages.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    if span["first"] is None:
        return spark.createDataFrame(
            [],
            "partition_key string, week_ahead int, forecast_n double, "
            "history_daily_mean double, daily_trend double",
        )
    days = (span["last"] - span["first"]).days + 1
    indexed = daily_counts.withColumn(
        "day_index", F.datediff("day", F.lit(span["first"])).cast("long")
    )
    return sketches.linear_forecast(indexed, "partition_key", days, horizon_weeks)
