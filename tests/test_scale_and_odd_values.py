"""Jobs at sizes and with values that ordinary fixtures do not have."""

import datetime
import json

from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.functions import bodies, numbers
from tracklake.operators import profile, sketches
from tracklake.streaming import aggregates, deliver


def test_report_lines_are_numbered_once_for_many_keys(spark):
    rows = spark.range(120_000).select(F.lit("artist").alias("section"), F.sha2(F.col("id").cast("string"), 256).alias("key"), F.lit(1).alias("n"))
    lines = profile.key_report(rows).cache()
    assert lines.agg(F.count("*"), F.count_distinct("line_no"), F.min("line_no"), F.max("line_no")).first() == (120_000, 120_000, 1, 120_000)
    assert [r.key for r in lines.orderBy("line_no").limit(50).collect()] == [r.key for r in rows.orderBy("key").limit(50).collect()]


def _messages(spark, rows, path):
    at = datetime.datetime(2025, 10, 1, 12)
    table = [(n, s, "2025-10", b"{}", at, at - datetime.timedelta(hours=h)) for n, s, h in rows]
    spark.createDataFrame(table, "seq_no long, shard_id string, partition_key string, data binary, sent_ts timestamp, arrival_ts timestamp").coalesce(1).write.mode("append").parquet(path)


def test_late_first_deliveries_survive_the_dedupe(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in ([(1, "a", 0), (2, "a", 0), (2, "a", 0)], [(3, "a", 5), (1, "a", 0), (1, "b", 0)]):
        _messages(spark, rows, source)
        stream = spark.readStream.schema(schemas.MESSAGE).parquet(source)
        aggregates.dedupe_stream(stream, table, str(tmp_path / "checkpoint"))
    got = sorted((r.shard_id, r.seq_no) for r in aggregates.read_deduped(spark, table).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]


def test_no_body_stops_the_decoder(spark):
    # Deliberately odd bodies made up for this test.
    deep = b'{"genres":' + b"[" * 100_000 + b"]" * 100_000 + b"}"
    texts = [deep, b'{"artist": "\\ud800"}', b'{"track_id": "t", "plays": ' + b"9" * 5000 + b"}"]
    df = spark.createDataFrame([(i, bytearray(t)) for i, t in enumerate(texts)], "i int, data binary")
    got = [r.b for r in bodies.with_inspected_body(df, "data", "b").orderBy("i").collect()]
    assert [b.error_type for b in got] == ["bad_json", None, None]
    assert (got[1].artist, got[2].track_id) == ("�", "t")


def test_huge_durations_do_not_stop_sums(spark):
    df = spark.createDataFrame([(1e30,), (0.1,), (0.2,), (None,)], "x double")
    assert df.agg(numbers.exact_sum("x"), numbers.exact_finite_sum("x")).first() == (1e30, 1e30)


def test_heavy_hitters_hold_their_bound_at_small_thresholds(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") % 50 == 0, "hot").otherwise((F.col("id") % 9973).cast("string")).alias("key"))
    assert [r.key for r in sketches.heavy_hitters(rows, "key", threshold=0.01).collect()] == ["hot"]


def test_hot_months_are_split_by_their_size(spark, tmp_path):
    source, folders = str(tmp_path / "in"), deliver.LakeFolders(str(tmp_path / "lake"))
    at = datetime.datetime(2025, 10, 1)
    body = lambda month: bytearray(json.dumps({"album_release_date": f"2025-{month}-01"}).encode())
    rows = [(i, "a", "k", body("10" if i % 10 else "11"), at, at) for i in range(1000)]
    spark.createDataFrame(rows, "seq_no long, shard_id string, partition_key string, data binary, sent_ts timestamp, arrival_ts timestamp").write.parquet(source)
    report = deliver.deliver(spark, source, folders, rows_per_file=200)
    assert (report.rows, report.delivered) == (1000, 1000)
    files = lambda month: len(list((tmp_path / "lake").glob(f"raw*/**/month={month}/part-*")))
    assert files("11") == 1 and 2 <= files("10") <= 5
