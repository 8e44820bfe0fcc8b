"""End-to-end audit of producer runs: did each record reach the raw table exactly once?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_records(runs: DataFrame, block: int = 100_000) -> DataFrame:
    """(run_id, record_no) of all records that the runs had to send.

    A run is cut into blocks first, so one with very many records is listed by many tasks.
    """
    last = F.col("n_records")
    starts = F.explode(F.sequence(F.lit(1).cast("long"), last, F.lit(block).cast("long"))).alias("start")
    blocks = runs.where(last >= 1).select("run_id", "n_records", starts).repartition("run_id", "start")
    return blocks.select("run_id", F.explode(F.sequence("start", F.least(last, F.col("start") + block - 1))).alias("record_no"))


def record_lines(runs: DataFrame, origins: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every record with ``n_lines`` in the raw table: 0 if all its messages were diverted, null without messages.

    ``outcomes`` has a row for each consumed message, with a null ``error_type`` if it was
    delivered. Messages without a record, and records outside a run, are ignored.
    """
    messages = outcomes.groupBy("shard_id", "seq_no").agg(F.count_if(F.col("error_type").isNull()).alias("lines"))
    sent = origins.select("shard_id", "seq_no", "run_id", "record_no").distinct().join(messages, ["shard_id", "seq_no"])
    lines = sent.groupBy("run_id", "record_no").agg(F.sum("lines").alias("n_lines"))
    return run_records(runs).join(lines, ["run_id", "record_no"], "left")


def to_send_again(records: DataFrame) -> DataFrame:
    """Records without a line, with the ``reason``: ``missing`` or ``diverted``."""
    reason = F.when(F.col("n_lines").isNull(), "missing").otherwise("diverted")
    return records.where("coalesce(n_lines, 0) = 0").select("run_id", "record_no", reason.alias("reason"))


def audit_runs(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Per run, how many of its records have one line, several, none, or not even a message."""
    n = F.col("n_lines")
    tests = {"n_once": n == 1, "n_repeated": n > 1, "n_diverted": n == 0, "n_missing": n.isNull()}
    counts = records.groupBy("run_id").agg(*(F.count_if(test).alias(name) for name, test in tests.items()))
    return runs.join(counts, "run_id", "left").select(
        "run_id", "n_records", *(F.coalesce(name, F.lit(0)).alias(name) for name in tests)
    )
