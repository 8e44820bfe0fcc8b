"""Document quality by Bradley-Terry ranking.

A good document should outscore a bad one: weights are learnt from all pairs of a
good and a bad document by logistic loss on the difference of their measures.
The cut between good and bad is the quantile of the scores that the share of
bad documents gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm import words
from tracklake.llm.lines import measure
from tracklake.llm.storage import likely_members
from tracklake.session import stored

#: Distance of the scores at which sums over documents are kept.
_GRID = 0.25


@dataclass(frozen=True)
class Ranking:
    """Weights of document measures and the score at which documents count as good."""

    weights: np.ndarray
    cut: float

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability-like scores: 0.5 at the cut."""
        return 1 / (1 + np.exp(-np.clip(measures @ self.weights - self.cut, -30, 30)))


def document_measures(part: words.Slice) -> np.ndarray:
    """Mean over words and greatest value over lines of every line measure; zeros without words."""
    lines = measure(part)
    n = len(lines.first) - 1
    table = np.zeros((n, 2 * lines.measures.shape[1]))
    filled = np.flatnonzero(np.diff(lines.first))
    if len(filled):
        at = lines.first[:-1][filled]
        weight = lines.n_words[:, None]
        table[filled] = np.hstack(
            (np.add.reduceat(lines.measures * weight, at) / np.add.reduceat(weight, at), np.maximum.reduceat(lines.measures, at))
        )
    return table


def _labelled_measures(docs: DataFrame, labels: DataFrame, usable: Column | None) -> DataFrame:
    """(good, measures) of all labelled documents; labels without a key or value are left out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = [row for part in words.slices(batch.column(1)) for row in document_measures(part)]
            yield pa.record_batch([batch.column(0), pa.array(table, pa.list_(pa.float64()))], ["doc_id", "measures"])

    known = F.col("doc_id").isNotNull() & F.col("quality").isNotNull()
    chosen = labels.where(known if usable is None else known & usable).select("doc_id", (F.col("quality") > 0.5).alias("good"))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    key = F.xxhash64(F.col("doc_id").cast("string"))
    measured = likely_members(texts, key, chosen, key).mapInArrow(
        read, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, measures array<double>"
    )
    return stored(measured.join(chosen, "doc_id").select("good", "measures"), "measures")


def _table(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _moments(measured: DataFrame, weights: np.ndarray) -> dict[bool, tuple[np.ndarray, ...]]:
    """For good and bad documents: grid points of the score, and the number, sum and products of measures at each.

    A document counts at the two points around its score, in proportion to its
    nearness. The size does not depend on the number of documents.
    """
    width = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[bool, int], np.ndarray] = {}
        for batch in batches:
            good, rows = batch.column(0).to_numpy(zero_copy_only=False), _table(batch.column(1), width)
            score = np.clip(rows @ weights, -100, 100) / _GRID
            point = np.floor(score).astype(int)
            rows = np.hstack((np.ones((len(rows), 1)), rows))
            for kind, at in {*zip(good.tolist(), point.tolist())}:
                here = (good == kind) & (point == at)
                upper = (score[here] - at)[:, None]
                for place, share in ((at, 1 - upper), (at + 1, upper)):
                    total[kind, place] = total.get((kind, place), 0) + rows[here].T @ (rows[here] * share)
        if total:
            kinds, points = zip(*total)
            sums = pa.array([t.ravel() for t in total.values()], pa.list_(pa.float64()))
            yield pa.record_batch([pa.array(kinds), pa.array(points, pa.int32()), sums], ["good", "point", "sums"])

    def merge(part: pa.Table) -> pa.Table:
        sums = _table(part["sums"].combine_chunks(), (width + 1) ** 2).sum(axis=0)
        return part.slice(0, 1).set_column(2, "sums", pa.array([sums], pa.list_(pa.float64())))

    kind = "good boolean, point int, sums array<double>"
    found = measured.mapInArrow(add, kind).groupBy("good", "point").applyInArrow(merge, kind).orderBy("point").toArrow()
    sides = {}
    for good in (True, False):
        side = found.filter(pa.compute.equal(found["good"], good))
        sums = np.array(side["sums"].to_pylist(), np.float64).reshape(-1, width + 1, width + 1)
        sides[good] = side["point"].to_numpy() * _GRID, sums[:, 0, 0], sums[:, 0, 1:], sums[:, 1:, 1:]
    return sides


def _newton_step(measured: DataFrame, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Step towards the least mean loss over all pairs of a good and a bad document."""
    sides = _moments(measured, weights)
    (up, n, x, xx), (down, m, y, yy) = sides[True], sides[False]
    wrong = 1 / (1 + np.exp(np.clip(up[:, None] - down, -30, 30)))
    curve, pairs = wrong * (1 - wrong), n.sum() * m.sum()
    slope = ((wrong @ m) @ x - (n @ wrong) @ y) / pairs - penalty * weights
    cross = x.T @ curve @ y
    bend = np.tensordot(curve @ m, xx, 1) + np.tensordot(n @ curve, yy, 1) - cross - cross.T
    return np.linalg.solve(bend / pairs + penalty * np.eye(len(weights)), slope)


def _cut(scores: DataFrame, rank: int) -> float:
    """The middle between the ``rank`` lowest scores and the others, found in ever smaller ranges."""
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    under, before = 0, low
    while low < high:
        place = F.least(F.floor((F.col("score") - low) / (high - low) * 1000), F.lit(999))
        ranges = (
            scores.where(F.col("score").between(low, high))
            .groupBy(place.alias("place"))
            .agg(F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high"))
        )
        for part in sorted(ranges.collect(), key=lambda r: r["place"]):
            if under + part["n"] > rank:
                low, high = part["low"], part["high"]
                break
            under, before = under + part["n"], part["high"]
    return (low + (low if under < rank else before)) / 2


def learn_ranking(docs: DataFrame, labels: DataFrame, usable: Column | None = None, penalty: float = 1e-3) -> Ranking:
    """Fit on all labelled documents (``quality`` 1: good, 0: bad) by Newton steps over all pairs of a good and a bad one.

    Without both kinds there is nothing to rank: all documents then score alike,
    as good if there are no bad ones.
    """
    measured = _labelled_measures(docs, labels, usable)
    weights = np.zeros(document_measures(next(words.slices(pa.array([""])))).shape[1])
    goods, bads = measured.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not goods or not bads:
        return Ranking(weights, 1.0 if bads else -1.0)
    for _ in range(12):
        step = _newton_step(measured, weights, penalty)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    weights = weights.round(6)  # sums depend on the order of rows in the last digits

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(_table(batch.column(0), len(weights)) @ weights)], ["score"])

    return Ranking(weights, _cut(stored(measured.select("measures").mapInArrow(score, "score double"), "scores"), bads))


def score_quality(docs: DataFrame, ranking: Ranking, text: str = "text") -> DataFrame:
    """Adds ``quality_score`` (0 to 1; documents from 0.5 on count as good), replacing a column of that name.

    Null, empty and wordless texts have measures of 0 and are scored by them;
    equal texts score alike.
    """

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        column = pa.array(texts, pa.large_string(), from_pandas=True)
        found = [ranking.score(document_measures(part)) for part in words.slices(column)]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn("quality_score", score(F.col(f"`{text}`").cast("string")))
