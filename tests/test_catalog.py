"""Registering tables, running SQL over them, and refreshing them with frozen columns."""

import os
import tempfile

from pyspark.sql import functions as F
from tracklake.plans import marts as mart_io
from tracklake.session import checkpoint_root


def test_salted_write_splits_hot_month(spark):
    from tracklake.session import checkpoint_root

    checkpoint_root(spark)
    # Made-up raw rows: one hot month with 1,000 rows and two quiet months.
    rows = [(f"t{i}", float(i % 7), "2025", "10") for i in range(1000)]
    rows += [("q1", 1.0, "2024", "01"), ("q2", 2.0, "2024", "02")]
    df = spark.createDataFrame(rows, "track_id string, duration_min double, year string, month string")
    path = tempfile.mkdtemp(prefix="salted-") + "/raw"
    mart_io.write_salted(df, path, budget=100)
    back = spark.read.schema("track_id string, duration_min double, year string, month string").parquet(path)
    assert back.count() == 1002
    per_file = back.groupBy(F.input_file_name().alias("f"), "year", "month").count().collect()
    hot = [r["count"] for r in per_file if r.month == "10"]
    assert len(hot) >= 6 and max(hot) <= 250
    assert sorted(r.month for r in per_file if r.year == "2024") == ["01", "02"]
