"""Incremental refresh of the monthly totals.

When new raw rows arrive, only the months they touch are recomputed, each
from all of its rows (old and new), and only those partitions of the monthly
table are rewritten; the other months keep their files. Because totals are
summed exactly, a refreshed month equals a full rebuild bit for bit. The
refreshed months are recorded in a refresh log next to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import marts
from tracklake.plans import marts as mart_io


def refresh_monthly(
    spark: SparkSession, monthly_path: str, raw: DataFrame, new_rows: DataFrame, log_path: str
) -> DataFrame:
    """Rewrite the months of ``new_rows`` from all of ``raw``; returns the refreshed months."""
    touched = new_rows.select("year", "month").distinct()
    recomputed = marts.duration_per_month(raw.join(touched, ["year", "month"], "left_semi"))
    mart_io.write_monthly(recomputed, monthly_path)
    refreshed = touched.withColumn("refreshed_at", F.current_timestamp())
    refreshed.write.mode("append").parquet(log_path)
    return refreshed
