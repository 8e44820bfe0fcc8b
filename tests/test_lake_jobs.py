"""Whole-lake jobs: incremental refresh equals a rebuild; the lake builds from CSV."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.operators import marts
from tracklake.plans import lake_build, refresh
from tracklake.plans import marts as mart_io
from tracklake.session import checkpoint_root


def test_incremental_refresh_equals_full_rebuild(spark, tiny):
    checkpoint_root(spark)
    raw = spark.read.parquet(os.path.join(tiny, "raw_tracks.parquet"))
    first = raw.where(F.col("year") < "2010")
    second = raw.where(~(F.col("year") < "2010"))
    root = tempfile.mkdtemp(prefix="refresh-lib-")
    mart_io.write_monthly(marts.duration_per_month(first), f"{root}/monthly", fresh=True)
    untouched_before = {
        (r.year, r.month): r.total_duration_min
        for r in mart_io.read_monthly(spark, f"{root}/monthly").collect()
    }
    refreshed = refresh.refresh_monthly(spark, f"{root}/monthly", raw, second, f"{root}/log")
    got = {(r.year, r.month): tuple(r)[2:] for r in mart_io.read_monthly(spark, f"{root}/monthly").collect()}
    full = {(r.year, r.month): tuple(r)[2:] for r in marts.duration_per_month(raw).collect()}
    # Exact sums make the refreshed table identical to a rebuild, bit for bit.
    assert got.keys() == full.keys()
    for key, values in full.items():
        assert all((a == b) or (a != a and b != b) for a, b in zip(got[key], values)), key
    touched = {(r.year, r.month) for r in refreshed.collect()}
    assert touched == {(r.year, r.month) for r in second.select("year", "month").distinct().collect()}
    for key, total in untouched_before.items():
        if key not in touched:
            assert got[key][0] == total or (total != total and got[key][0] != got[key][0])


def test_build_lake_from_csv(spark):
    checkpoint_root(spark)
    root = tempfile.mkdtemp(prefix="lake-")
    csv_dir = f"{root}/source"
    os.makedirs(csv_dir)
    header = ",".join(schemas.SOURCE_COLUMNS)
    # Made-up source rows: a quoted comma, a month-only and a year-only date,
    # an unparsable duration and a repeated row.
    lines = [
        header,
        '1,t1,"Song, Pt. 1",1,50,False,Ana,1,1,"folk, indie folk",a1,Album,2025-01-05,10,album,3.5',
        "2,t2,Two,2,50,False,Ana,1,1,,a1,Album,2025-01-05,10,album,4.25",
        "3,t3,Three,3,50,False,,1,1,\"pop,\",a2,Other,2025-01,10,album,3",
        "4,t4,Four,4,50,False,Bo,1,1,rock,a3,Old,1987,10,album,4",
        "5,t5,Five,5,50,False,Bo,1,1,rock,a3,Old,1987,10,album,\"3,07\"",
        "6,t6,Six,6,50,False,Bo,1,1,jazz,a4,Late,2024-12-31,10,album,1.5",
        "7,t6,Six,6,50,False,Bo,1,1,jazz,a4,Late,2024-12-31,10,album,1.5",
    ]
    with open(f"{csv_dir}/part-0.csv", "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    report, tables = lake_build.build_lake(spark, csv_dir, root, database="lake_test")
    assert (report.rows_read, report.rows_published, report.rows_quarantined) == (7, 6, 1)
    monthly = [tuple(r) for r in lake_build.monthly_from_catalog(spark, tables["monthly"]).collect()]
    assert [m[:2] for m in monthly] == [("2024", "12"), ("2025", "01"), ("unknown", "unknown")]
    assert [m[2] for m in monthly] == pytest.approx([3.0, 10.75, 4.0])
    daily = spark.table(tables["daily"]).collect()
    assert sorted((r.track_id, r.rank) for r in daily if r.year == "2025" and r.day == "05") == [("t1", 2), ("t2", 1)]
    assert spark.sql(f"SELECT count(*) FROM {tables['daily']} WHERE year = '2024'").first()[0] == 2
