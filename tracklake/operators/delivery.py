"""Classification and routing of stream messages into the raw table.

Each message body is decoded once (see ``functions.bodies``). A *route*
then decides, per row, the partition labels and whether the row is diverted:

* ``route_by_release_date`` (the default): year and month come from the
  body's ``album_release_date`` (``unknown`` when absent or shorter than
  seven characters); a date that is present but not a JSON string, JSON null
  included, is diverted as ``bad_date``.
* ``route_by_arrival_month``: a user-level alternative that files each
  record under the UTC year and month of its arrival and ignores the date.

Delivered rows carry the body as one line (CR and LF replaced by spaces);
diverted rows keep their original bytes and an ``error_type``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions import bodies, dates

Route = Callable[[DataFrame], DataFrame]

BODY = "_body"


def inspect(messages: DataFrame, data: str = "data") -> DataFrame:
    return bodies.with_inspected_body(messages, data, BODY)


def route_by_release_date(inspected: DataFrame) -> DataFrame:
    body = F.col(BODY)
    error = F.coalesce(
        body["error_type"], F.when(body["date_kind"] == "other", F.lit("bad_date"))
    )
    d = body["album_release_date"]
    return inspected.withColumns(
        {
            "error_type": error,
            "year": F.when(error.isNull(), dates.year_label(d)),
            "month": F.when(error.isNull(), dates.month_label(d)),
        }
    )


def route_by_arrival_month(inspected: DataFrame, ts: str = "arrival_ts") -> DataFrame:
    utc = F.to_utc_timestamp(F.col(ts), F.current_timezone())
    error = F.col(BODY)["error_type"]
    return inspected.withColumns(
        {
            "error_type": error,
            "year": F.when(error.isNull(), F.date_format(utc, "yyyy")),
            "month": F.when(error.isNull(), F.date_format(utc, "MM")),
        }
    )


def classify(messages: DataFrame, route: Route = route_by_release_date) -> DataFrame:
    """Messages with ``error_type``, ``year``, ``month``, ``line`` and the inspected body."""
    routed = route(inspect(messages))
    line = F.when(
        F.col("error_type").isNull(), bodies.single_line(F.decode(F.col("data"), "UTF-8"))
    )
    return routed.withColumn("line", line)


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Rows per outcome: each error type, and ``delivered``."""
    outcome = F.coalesce(F.col("error_type"), F.lit("delivered"))
    return classified.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def reconcile(classified: DataFrame) -> DataFrame:
    """Per routing key: messages, delivered, diverted and delivered-to-unknown."""
    delivered = F.col("error_type").isNull()
    return classified.groupBy("partition_key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(delivered).alias("n_delivered"),
        F.count_if(~delivered).alias("n_diverted"),
        F.count_if(delivered & (F.col("year") == "unknown")).alias("n_unknown"),
    )


def late(messages: DataFrame, threshold_seconds: float = 300.0) -> DataFrame:
    """Messages whose arrival lags their send time by more than the threshold."""
    lag = (F.unix_micros("arrival_ts") - F.unix_micros("sent_ts")) / F.lit(1_000_000.0)
    return (
        messages.where(F.col("sent_ts").isNotNull())
        .withColumn("lag_seconds", lag)
        .where(F.col("lag_seconds") > threshold_seconds)
        .select("shard_id", "seq_no", "partition_key", "sent_ts", "arrival_ts", "lag_seconds")
    )


def producer_retries(messages: DataFrame) -> DataFrame:
    """Bodies sent more than once (same bytes and send time) under several sequence numbers.

    Exact redeliveries repeat a (shard, sequence) pair and add no copy. The
    first copy is the earliest arrival, then the smallest shard and sequence.
    """
    # One shuffle on the body's digest and send time serves both groupings below.
    copies = (
        messages.where(F.col("sent_ts").isNotNull())
        .withColumn("body", F.sha2("data", 256))
        .repartition("body", "sent_ts")
        .groupBy("body", "sent_ts", "shard_id", "seq_no")
        .agg(F.min("arrival_ts").alias("arrival_ts"), F.min("partition_key").alias("partition_key"),
             F.max("arrival_ts").alias("_last"))
    )
    first = F.min_by(
        F.struct("shard_id", "seq_no", "partition_key"),
        F.struct("arrival_ts", "shard_id", "seq_no"),
    )
    grouped = copies.groupBy("body", "sent_ts").agg(
        F.count(F.lit(1)).alias("n_copies"),
        first.alias("_first"),
        F.max("_last").alias("last_arrival_ts"),
    )
    return grouped.where(F.col("n_copies") >= 2).select(
        F.col("_first.shard_id").alias("first_shard_id"),
        F.col("_first.seq_no").alias("first_seq_no"),
        F.col("_first.partition_key").alias("partition_key"),
        "n_copies",
        "last_arrival_ts",
    )
