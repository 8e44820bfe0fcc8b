"""Delivery of the message stream into the raw table.

One streaming query handles each micro-batch in three steps:

1. Its messages are decoded once and written, with their outcome, to a staging
   folder; from there the lines go to ``year=/month=`` folders and the diverted
   records to ``error_type=`` folders beside it.
2. The staging folder gets the name of the batch. From then on the batch is decided.
3. Its files move to the raw folder, the error folder and the delivery log.

A batch that is cut off before step 2 starts anew; one that is cut off later moves
the files that are left. So every message is delivered or diverted exactly once,
and the raw folder holds plain partition folders that any table can be laid over.
The delivery log keeps what happened to each message, by batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracklake import schemas
from tracklake.operators import delivery
from tracklake.sources.files import stream_parquet
from tracklake.sources.store import Store
from tracklake.streaming.sinks import run_available


@dataclass(frozen=True)
class DeliveryReport:
    """Rows consumed, delivered and diverted by one delivery run."""

    rows: int
    delivered: int
    diverted: int


@dataclass(frozen=True)
class LakeFolders:
    """Folders of one delivery: its outputs, its checkpoint and its staging area."""

    root: str

    @property
    def log(self) -> str:
        return f"{self.root}/delivery_log"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw/tracks_by_release_date"

    @property
    def errors(self) -> str:
        return f"{self.root}/errors"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/delivery"

    @property
    def staging(self) -> str:
        return f"{self.root}/_staging"


def log_rows(messages: DataFrame, route: delivery.Route) -> DataFrame:
    """Messages with their outcome, as the delivery log keeps them."""
    return delivery.classify(messages, route).select(
        "shard_id", "seq_no", "partition_key", "arrival_ts", "year", "month", "line", "error_type", "data"
    )


def clustered_for_write(delivered: DataFrame, rows_per_file: int) -> DataFrame:
    """Cluster rows by (year, month) for the partitioned raw write.

    A month is split over as many tasks as it has ``rows_per_file`` rows here, so a
    hot month does not land on one task, and any other month is written as one file.
    """
    sizes = delivered.groupBy("year", "month").agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    tasks = max(delivered.sparkSession.sparkContext.defaultParallelism, -(-total // rows_per_file))
    split = sizes.where(F.col("n") > rows_per_file).select(
        "year", "month", F.ceil(F.col("n") / rows_per_file).alias("writers")
    )
    salt = F.pmod(F.xxhash64("shard_id", "seq_no"), F.coalesce("writers", F.lit(1)))
    return delivered.join(split, ["year", "month"], "left").repartition(tasks, "year", "month", salt)


def write_lines(delivered: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write delivered rows as text lines under ``year=/month=`` folders of a new folder."""
    clustered = clustered_for_write(delivered, rows_per_file)
    clustered.select("line", "year", "month").write.partitionBy("year", "month").text(path)


def write_errors(diverted: DataFrame, path: str) -> None:
    """Write diverted records with their original bytes under ``error_type=`` folders of a new folder."""
    columns = ["shard_id", "seq_no", "partition_key", "arrival_ts", "data", "error_type"]
    diverted.select(*columns).write.partitionBy("error_type").json(path)


def _batch_delivery(
    spark: SparkSession, folders: LakeFolders, route: delivery.Route, rows_per_file: int, done: list[int]
) -> Callable[[DataFrame, int], None]:
    store = Store(spark, folders.root)
    finished: list[str] = []

    def deliver_batch(batch: DataFrame, batch_id: int) -> None:
        decided = f"{folders.staging}/batch-{batch_id}"
        if not store.exists(decided):
            part = LakeFolders(f"{folders.staging}/{uuid.uuid4().hex}")
            log_rows(batch, route).write.parquet(f"{part.log}/batch_id={batch_id}")
            log = spark.read.schema(schemas.DELIVERY_LOG).parquet(part.log)
            fine = F.col("error_type").isNull()
            write_lines(log.where(fine), part.raw, rows_per_file)
            write_errors(log.where(~fine), part.errors)
            store.move(part.root, decided)
        store.move_data_files(decided, folders.root)
        # The batch before is committed, so nothing asks for its emptied folder again.
        while finished:
            store.remove_own_folder(finished.pop())
        finished.append(decided)
        done.append(batch_id)

    return deliver_batch


def start_delivery(
    spark: SparkSession,
    messages: DataFrame,
    folders: LakeFolders,
    route: delivery.Route = delivery.route_by_release_date,
    rows_per_file: int = 500_000,
    interval: str | None = "60 seconds",
    done: list[int] | None = None,
) -> StreamingQuery:
    """Deliver a streaming DataFrame of messages (``schemas.MESSAGE`` columns).

    The query keeps running with a micro-batch at each ``interval``, until it is
    stopped; with an interval of None it delivers what is there and ends. The
    stream's reader sets the size of a batch (see ``sources.files.stream_parquet``).
    A later start resumes where this one stopped. The ids of finished batches are
    appended to ``done``.
    """
    store = Store(spark, folders.root)
    for folder in (folders.raw, folders.errors, folders.log):
        store.make_folder(folder)
    sink = _batch_delivery(spark, folders, route, rows_per_file, [] if done is None else done)
    return run_available(messages.writeStream.foreachBatch(sink), folders.checkpoint, interval)


def deliver_stream(
    spark: SparkSession,
    messages: DataFrame,
    folders: LakeFolders,
    route: delivery.Route = delivery.route_by_release_date,
    rows_per_file: int = 500_000,
) -> DeliveryReport:
    """Deliver everything that a stream of messages holds now; the report counts this run's batches."""
    done: list[int] = []
    start_delivery(spark, messages, folders, route, rows_per_file, None, done)
    if not done:
        return DeliveryReport(0, 0, 0)
    fine = F.col("error_type").isNull()
    ours = read_log(spark, folders).where(F.col("batch_id").between(min(done), max(done)))
    delivered, diverted = ours.agg(F.count_if(fine), F.count_if(~fine)).first()
    return DeliveryReport(delivered + diverted, delivered, diverted)


def deliver(
    spark: SparkSession,
    messages_path: str,
    folders: LakeFolders,
    route: delivery.Route = delivery.route_by_release_date,
    max_files_per_trigger: int | None = None,
    rows_per_file: int = 500_000,
    max_bytes_per_trigger: int | None = None,
) -> DeliveryReport:
    """Deliver all message files available now, resuming from the checkpoint."""
    messages = stream_parquet(spark, messages_path, schemas.MESSAGE, max_files_per_trigger, max_bytes_per_trigger)
    return deliver_stream(spark, messages, folders, route, rows_per_file)


def read_log(spark: SparkSession, folders: LakeFolders) -> DataFrame:
    """The delivery log, with the ``batch_id`` of every row."""
    return spark.read.schema(f"{schemas.DELIVERY_LOG}, batch_id bigint").parquet(folders.log)


def delivery_outcomes(spark: SparkSession, folders: LakeFolders) -> DataFrame:
    """One row per delivered or diverted input row, read back from the delivery log."""
    return read_log(spark, folders).select("shard_id", "seq_no", "year", "month", "line", "error_type")


def read_raw_lines(spark: SparkSession, raw_path: str) -> DataFrame:
    """Delivered lines with their partition folders as text (``01`` stays ``01``)."""
    return spark.read.schema("value string, year string, month string").text(raw_path)


def read_errors(spark: SparkSession, errors_path: str) -> DataFrame:
    """Diverted records with their original bytes."""
    return spark.read.schema(
        "shard_id string, seq_no bigint, partition_key string, arrival_ts timestamp, "
        "data binary, error_type string"
    ).json(errors_path)


def delivered_and_diverted(spark: SparkSession, folders: LakeFolders) -> DataFrame:
    """What the raw and error folders hold: a row for each line and each diverted record."""
    none = F.lit(None)
    lines = read_raw_lines(spark, folders.raw).select(
        none.cast("string").alias("shard_id"), none.cast("long").alias("seq_no"), "year", "month",
        F.col("value").alias("line"), none.cast("string").alias("error_type"),
    )
    errors = read_errors(spark, folders.errors).select(
        "shard_id", "seq_no", *(none.cast("string").alias(c) for c in ("year", "month", "line")), "error_type"
    )
    return lines.unionByName(errors)
