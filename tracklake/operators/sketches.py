"""One-pass estimates with bounded memory, for lakes too large to count exactly.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, Apache
  DataSketches): small sets are kept as exact coupon lists and large ones
  as a fixed array of 2^16 registers (relative error about 0.4%), and the
  sketches merge across tasks and micro-batches.
* Quantiles use Spark's mergeable quantile summaries (``percentile_approx``).
* Heavy hitters use Misra-Gries summaries: each task keeps at most ``k``
  counters, the summaries add up across tasks, and every count is
  underestimated by at most ``rows / (k + 1)``.
* Sampling keeps each row independently (Bernoulli) with a fixed seed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions import numbers

# log2 of the number of HyperLogLog registers per sketch.
DISTINCT_LG_K = 16
# Accuracy of the quantile summaries (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10000


def approx_distinct(values, lg_k: int = DISTINCT_LG_K):
    """Estimated number of distinct non-null values (0 when there are none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_k)), F.lit(0)).cast("long")


def approx_quantiles(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Row count, median and 95th percentile of the finite values per group."""
    finite = df.where(numbers.is_finite(value))
    q = F.percentile_approx(value, [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        finite.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(*keys, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def _misra_gries(counts: dict, k: int) -> dict:
    """Shrink a counter map to at most ``k`` entries (Misra-Gries decrement)."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _partition_summaries(column: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict = {}
        for batch in batches:
            for key, c in batch[column].value_counts(dropna=False).items():
                summary[key] = summary.get(key, 0) + int(c)
            summary = _misra_gries(summary, k)
        keys = list(summary.keys())
        yield pd.DataFrame(
            {
                "key": pd.Series(keys, dtype=object),
                "n": pd.Series([summary[x] for x in keys], dtype="int64"),
            }
        )

    return summarize


def heavy_hitters(df: DataFrame, column: str, threshold: float = 0.05, k: int | None = None) -> DataFrame:
    """Keys holding at least ``threshold`` of the rows, with estimated counts.

    Every key at or above the threshold is reported; estimates are at most
    ``rows / (k + 1)`` below the true count, so no key below
    ``threshold - 1 / (k + 1)`` of the rows is reported. The row total is a
    plain count, which a Parquet scan answers without reading column data.
    By default ``k`` follows from the threshold, so that no key below 0.8 times
    the threshold is reported.
    """
    k = k or max(100, math.ceil(5 / threshold))
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _partition_summaries(column, k), "key string, n long"
    )
    merged = summaries.groupBy("key").agg(F.sum("n").alias("n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    reported = merged.where(
        (F.col("n") > 0) & (F.col("n") >= F.lit(threshold) * total - total / F.lit(k + 1))
    )
    return reported.select(F.col("key").alias(column), F.col("n").alias("n_estimate"))


def sampled_counts(df: DataFrame, key, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Counts per key over a Bernoulli sample, scaled back up by ``1 / fraction``."""
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (
        sample.select(key.alias("key"))
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_sample"))
        .withColumn("n_estimate", F.col("n_sample") / F.lit(fraction))
    )


def min_largest_range(counts: list[int], k: int) -> int:
    """Smallest L such that the ordered counts split into at most k runs of sum <= L."""
    if not counts:
        return 0

    def runs_needed(limit: int) -> int:
        runs, acc = 1, 0
        for c in counts:
            if acc + c > limit:
                runs, acc = runs + 1, c
            else:
                acc += c
        return runs

    lo, hi = max(counts), sum(counts)
    while lo < hi:
        mid = (lo + hi) // 2
        if runs_needed(mid) <= k:
            hi = mid
        else:
            lo = mid + 1
    return lo


def _balanced_ranges(k: int):
    def plan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["year", "month"], key=lambda s: s.map(_code_points))
        counts = pdf["n"].astype("int64").tolist()
        limit = min_largest_range(counts, k)
        out, acc, start = [], 0, 0
        years, months = pdf["year"].tolist(), pdf["month"].tolist()
        for i, c in enumerate(counts):
            if i > start and acc + c > limit:
                out.append((len(out) + 1, years[start], months[start], years[i - 1], months[i - 1], acc))
                start, acc = i, 0
            acc += c
        if counts:
            out.append((len(out) + 1, years[start], months[start], years[-1], months[-1], acc))
        return pd.DataFrame(
            out, columns=["range_no", "first_year", "first_month", "last_year", "last_month", "n"]
        )

    return plan


def _code_points(s):
    return tuple(ord(ch) for ch in s) if isinstance(s, str) else ()


def balanced_ranges(month_counts: DataFrame, k: int = 16) -> DataFrame:
    """Cut the ordered (year, month) counts into at most ``k`` contiguous ranges.

    The largest range is as small as possible (binary search on the limit,
    greedy check), and ranges are then formed greedily under that limit.
    The input is one row per month, so the single group holds one row per
    distinct month rather than the raw rows.
    """
    return (
        month_counts.withColumn("_all", F.lit(0))
        .groupBy("_all")
        .applyInPandas(
            _balanced_ranges(k),
            "range_no int, first_year string, first_month string, "
            "last_year string, last_month string, n long",
        )
    )


def linear_forecast(daily_counts: DataFrame, key: str, days: int, horizon_weeks: int = 4):
    """Least-squares trend per key over days ``0..days-1`` (missing days are zero).

    ``daily_counts`` has one row per (key, day_index, n) with n > 0; days absent
    from it count as zero without being materialized, because the regression
    sums over d and d^2 depend only on the number of days.
    """
    d = float(days)
    sum_d = d * (d - 1) / 2
    sum_d2 = (d - 1) * d * (2 * d - 1) / 6
    denom = d * sum_d2 - sum_d * sum_d
    stats = daily_counts.groupBy(key).agg(
        F.sum("n").cast("double").alias("_sc"),
        F.sum(F.col("n") * F.col("day_index")).cast("double").alias("_sdc"),
    )
    slope = (F.lit(d) * F.col("_sdc") - F.lit(sum_d) * F.col("_sc")) / F.lit(denom if denom else math.inf)
    intercept = (F.col("_sc") - slope * F.lit(sum_d)) / F.lit(d)
    weeks = F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("week_ahead")
    with_fit = stats.select(
        key,
        (F.col("_sc") / F.lit(d)).alias("history_daily_mean"),
        slope.alias("daily_trend"),
        intercept.alias("_intercept"),
        weeks,
    )
    first_day = F.lit(d) + (F.col("week_ahead") - 1) * 7
    # Sum of the fitted line over the seven days of the week ahead.
    week_sum = F.lit(7) * F.col("_intercept") + F.col("daily_trend") * (7 * first_day + 21)
    return with_fit.select(
        key,
        F.col("week_ahead").cast("int").alias("week_ahead"),
        F.greatest(week_sum, F.lit(0.0)).alias("forecast_n"),
        "history_daily_mean",
        "daily_trend",
    )
