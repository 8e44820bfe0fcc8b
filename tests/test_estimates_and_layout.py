"""Estimates against exact answers, and layout planners against brute force."""

import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tracklake.operators import sketches
from tracklake.plans import profiling, streams, summaries


def test_heavy_hitters_bounds(spark):
    # Made-up skewed keys: one key holds a third of the rows.
    rnd = random.Random(7)
    keys = ["hot"] * 3000 + ["warm"] * 600 + [f"k{rnd.randint(0, 400)}" for _ in range(5400)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "partition_key string").repartition(8)
    got = {r.partition_key: r.n_estimate for r in sketches.heavy_hitters(df, "partition_key", 0.05, k=20).collect()}
    total = len(keys)
    exact = {k: keys.count(k) for k in set(keys)}
    for k, n in exact.items():
        if n >= 0.05 * total:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.8 * 0.05 * total
        assert exact[k] - total / 21 <= est <= exact[k]


def test_heavy_hitter_query_on_messages(spark, tiny):
    messages = spark.read.parquet(os.path.join(tiny, "track_messages.parquet"))
    total = messages.count()
    exact = {r.partition_key: r["count"] for r in messages.groupBy("partition_key").count().collect()}
    got = {r.partition_key: r.n_estimate for r in streams.heavy_hitter_routing_keys(spark, tiny).collect()}
    assert all(k in got for k, n in exact.items() if n >= 0.05 * total)
    assert all(exact[k] >= 0.04 * total and abs(exact[k] - est) <= 0.01 * total for k, est in got.items())


def test_approx_distinct_within_five_percent(spark, tiny):
    est = profiling.approx_distinct_artists(spark, tiny).first().n_estimate
    exact = profiling.distinct_artists(spark, tiny).first().n
    assert abs(est - exact) <= 0.05 * exact
    per_month = summaries.approx_distinct_artists_per_month(spark, tiny)
    raw = spark.read.parquet(os.path.join(tiny, "raw_tracks.parquet"))
    exact_m = raw.groupBy("year", "month").agg(
        F.count_distinct(F.when(F.length("artist") > 0, F.col("artist"))).alias("x")
    )
    for r in per_month.join(exact_m, ["year", "month"]).collect():
        assert abs(r.n_estimate - r.x) <= 0.05 * r.x


def test_quantile_ranks_within_one_percent(spark, tiny):
    raw = spark.read.parquet(os.path.join(tiny, "raw_tracks.parquet"))
    values = {}
    for r in raw.where("duration_min IS NOT NULL AND NOT isnan(duration_min)").collect():
        values.setdefault((r.year, r.month), []).append(r.duration_min)
    for r in summaries.approx_duration_quantiles(spark, tiny).collect():
        xs = sorted(values[(r.year, r.month)])
        n = len(xs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert min(abs(k - want) for k in ranks) <= max(1, 0.01 * n)


def brute_min_largest(counts, k):
    best = None
    for cuts in range(0, min(k, len(counts))):
        for positions in itertools.combinations(range(1, len(counts)), cuts):
            bounds = [0, *positions, len(counts)]
            largest = max(sum(counts[a:b]) for a, b in zip(bounds, bounds[1:]))
            best = largest if best is None else min(best, largest)
    return best


def test_balanced_ranges_minimal(spark):
    rnd = random.Random(3)
    for _ in range(20):
        counts = [rnd.randint(1, 50) for _ in range(rnd.randint(1, 8))]
        k = rnd.randint(1, 4)
        assert sketches.min_largest_range(counts, k) == brute_min_largest(counts, k)


def test_balanced_ranges_laws(spark, tiny):
    ranges = summaries.balanced_partition_ranges(spark, tiny).collect()
    raw = spark.read.parquet(os.path.join(tiny, "raw_tracks.parquet"))
    assert sum(r.n for r in ranges) == raw.count()
    assert len(ranges) <= 16 and [r.range_no for r in ranges] == list(range(1, len(ranges) + 1))
    counts = [r["count"] for r in raw.groupBy("year", "month").count().orderBy("year", "month").collect()]
    assert max(r.n for r in ranges) == sketches.min_largest_range(counts, 16)


def test_forecast_recovers_a_linear_trend(spark):
    # Made-up daily counts on a straight line: 10 + 2 * day.
    rows = [("k", d, 10 + 2 * d) for d in range(14)]
    df = spark.createDataFrame(rows, "partition_key string, day_index long, n long")
    got = {r.week_ahead: r.forecast_n for r in sketches.linear_forecast(df, "partition_key", 14, 2).collect()}
    assert got[1] == pytest.approx(sum(10 + 2 * d for d in range(14, 21)))
    assert got[2] == pytest.approx(sum(10 + 2 * d for d in range(21, 28)))


def test_salted_raw_layout_laws(spark, tiny):
    raw = spark.read.parquet(os.path.join(tiny, "raw_tracks.parquet"))
    budget = 200
    layout = {(r.year, r.month): r for r in summaries.salted_raw_layout(spark, tiny, budget).collect()}
    exact = {(r.year, r.month): r["count"] for r in raw.groupBy("year", "month").count().collect()}
    assert {k: r.n_rows for k, r in layout.items()} == exact
    for key, r in layout.items():
        assert r.max_rows_per_file <= max(3 * budget, 1)
        if exact[key] <= budget // 4:
            assert r.n_files == 1
