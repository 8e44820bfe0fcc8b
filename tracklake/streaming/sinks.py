"""Idempotent table sinks for ``foreachBatch``.

Micro-batches may be replayed after a failure, so every sink here gives the
same table whether a batch runs once or twice:

* ``snapshot_table``: the batch is the whole current result (complete
  output mode, small key spaces); it is stored as the snapshot of its batch
  id, and readers take the newest snapshot (``read_latest``).
* ``replace_partitions``: the batch holds new totals for some partitions;
  only those partitions are rewritten (dynamic partition overwrite).
* ``partial_aggregates``: each batch's partial aggregates are stored under
  their own ``batch_id`` partition, overwritten on replay; readers add the
  batches up. State stays on storage rather than in executor memory, so no
  record has to be dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def snapshot_table(path: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return sink


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest snapshot of a ``snapshot_table`` (pruned to one partition)."""
    snapshots = spark.read.schema(f"{schema}, batch_id long").parquet(path)
    newest = snapshots.agg(F.max("batch_id")).scalar()
    return snapshots.where(F.col("batch_id") == newest).drop("batch_id")


def replace_partitions(path: str, partition_cols: list[str]) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(path)
        )

    return sink


def partial_aggregates(path: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return sink


def run_available(
    stream_writer,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint.

    By default it consumes all input available now and stops (backfills,
    scheduled runs, tests). With ``processing_time`` (for example
    ``"60 seconds"``) it keeps running, one micro-batch per interval, and the
    running query is returned.
    """
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
