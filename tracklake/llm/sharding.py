"""Contiguous shards of equal bytes from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.session import stored


def balanced_shards(rows: DataFrame, order: list[str], size: Column, shards: int) -> DataFrame:
    """Cut ``rows`` in the order of ``order`` into ``shards`` contiguous shards of near-equal size.

    Returns the columns of ``rows`` with ``size``, ``shard`` (0 to ``shards`` - 1)
    and ``slot`` (place in the shard, gapless from 0); columns of these names are
    replaced. Totals per range partition are summed to offsets, so only one row
    per partition meets in one place. A row goes to the shard that holds the
    middle of its byte range; shards then differ from the mean by at most the
    size of one row. Equal order keys and repeated rows keep the order in which
    they were read; null keys come first, null sizes count as 0. With less rows
    than shards, some shards are empty; no rows give no shards.
    """
    kept = [c for c in rows.columns if c not in ("size", "shard", "slot")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept])
    # The reading position splits even a key that most rows share.
    keyed = rows.select(
        F.struct(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(order)],
                 F.monotonically_increasing_id().alias("read")).alias("key"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        row.alias("row"),
    )
    parts = max(shards, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = stored(
        keyed.repartitionByRange(parts, "key").withColumn("part", F.spark_partition_id()), "shards"
    )
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("key")
    middle = F.col("bytes_before") + F.col("end") - F.col("size") / 2
    placed = stored(
        ranged.select(
            "*",
            F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
            F.row_number().over(inside).alias("number"),
        )
        .join(F.broadcast(offsets), "part")
        .select(
            "row",
            "size",
            F.least(
                F.lit(shards - 1),
                F.coalesce(F.floor(middle * shards / F.nullif("all_bytes", F.lit(0))), F.lit(0)),
            ).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("number") - 1).alias("place"),
        ),
        "shards",
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "row.*", "size", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
