"""Exact Jaccard self-join of word n-gram sets by partitioning the universe of n-grams.

Sets are joined in bands of similar size. In a band two linked sets differ in at
most ``reach`` n-grams. Their hash range is cut into segments with a total
allowance above ``reach``, so some segment must differ by less than its
allowance: an allowance of 1 asks for equal segments, one of 2 also finds
segments equal but for one n-gram through one-deletion neighbourhoods. Which
mix a band uses follows from the estimated cost. Small segments, which
unrelated sets share most easily, are left out as far as spare allowance lets
them. Sets that share a segment are compared exactly.

Within a segment's bucket every set is compared with one hub only. Further pairs
come from a second index, on the few n-grams in which sets differ from their
hub, so the comparisons in a large group of near copies grow with its size and
not with its square.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm import words
from tracklake.llm.storage import likely_members, places, tally
from tracklake.operators.components import connected
from tracklake.session import stored

_GROWTH = 1.35
#: One segment in so many is spare. Few segments left are then small enough to be equal by a common passage alone.
_SPARE = 4


@dataclass(frozen=True)
class Band:
    """Layout for pairs whose smaller set has ``low`` to ``high - 1`` n-grams."""

    low: int
    high: int
    edges: np.ndarray
    double: int
    spare: int
    salt: np.ndarray


def reach(a: int, b: int, percent: int) -> int:
    """Most n-grams in which sets of sizes ``a`` and ``b`` differ with a Jaccard index of ``percent``."""
    return (a + b) * (100 - percent) // (100 + percent)


def _layout(size: float, total: int) -> int:
    """How many of the segments get an allowance of 2: the cheapest choice for sets of ``size``.

    A cost is the number of keys and the likely number of unrelated sets found.
    Short texts may largely be passages of some eight n-grams that many texts share.
    """
    common = min(0.5, 8 / size)

    def cost(double: int) -> float:
        single = total - 2 * double
        share = size / (single + 2 * double)
        wrong = 128 * (single * common**share + double * 2 * share * common ** (2 * share - 1))
        return single + double * (2 * share + 1) + wrong

    return min(range(total // 2 + 1), key=cost)


@lru_cache(maxsize=4096)
def band(number: int, percent: int) -> Band:
    low, high = 1, 2
    if number:
        low = band(number - 1, percent).high
        high = max(low + 1, int(low * _GROWTH))
    needed = reach(high - 1, (high - 1) * 100 // percent, percent) + 1
    total = needed + needed // _SPARE
    double = _layout((low + high) / 2, total)
    shares = np.array([2] * double + [1] * (total - 2 * double), np.float64)
    edges = (np.cumsum(shares)[:-1] / shares.sum() * 2.0**64).astype(np.uint64)
    salt = words.mix(np.arange(len(shares), dtype=np.uint64) + np.uint64(number << 32) + np.uint64(1))
    return Band(low, high, edges, double, total - needed, salt)


def bands_of(size: int, percent: int) -> Iterator[Band]:
    """The bands in which a set of ``size`` can meet sets that are no larger."""
    least, number = -(-size * percent // 100), _first_band(percent, -(-size * percent // 100))
    while (layout := band(number, percent)).low <= size:
        if layout.high > least:
            yield layout
        number += 1


def _first_band(percent: int, size: int) -> int:
    lows = _lows(percent, max(16, size.bit_length()))
    return max(0, bisect_right(lows, size) - 1)


@lru_cache(maxsize=256)
def _lows(percent: int, bits: int) -> list[int]:
    lows = []
    while not lows or lows[-1] < 1 << bits:
        lows.append(band(len(lows), percent).low)
    return lows


def segment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set given as sorted distinct hashes; linked sets have one in common."""
    spread = words.mix(grams)
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(spread, out=sums[1:])
    keys = []
    for layout in bands_of(len(grams), percent):
        cuts = np.concatenate(([0], np.searchsorted(grams, layout.edges), [len(grams)]))
        found = words.mix(sums[cuts[1:]] - sums[cuts[:-1]] + layout.salt)
        if layout.double:
            last = cuts[layout.double]
            segment = np.repeat(np.arange(layout.double), np.diff(cuts[: layout.double + 1]))
            rest = (sums[cuts[1:]] - sums[cuts[:-1]] + layout.salt)[segment] - spread[:last]
            keys.append(words.mix(rest))
        if layout.spare:
            single = found[layout.double :]
            order = np.lexsort((single, np.diff(cuts)[layout.double :]))
            found = np.concatenate((found[: layout.double], single[order[layout.spare :]]))
        keys.append(found)
    return np.concatenate(keys)


def gram_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's set of ``size``-word shingles as sorted hashes."""
    for part in words.slices(column):
        found = words.split(part, words.SPACED)
        for first, last in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
            yield words.shingle_set(found.hashes[first:last], size)


def _name(grams: np.ndarray) -> int:
    """One 64-bit name for a whole set."""
    return int(words.mix(words.mix(grams + np.uint64(7)).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _parity(grams: np.ndarray) -> bytes:
    """A bit for the parity of each hash bucket: two sets differ in at least as many n-grams as bits."""
    bits = 1 << max(6, min(14, (len(grams) - 1).bit_length()))
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc, n, node, parity): size and name of each document's set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(g), _name(g), _parity(g)) if len(g) else (0, None, None) for g in gram_sets(batch.column(1), size)]
            new = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))]
            if rows:
                yield pa.record_batch([batch.column(0), *new], ["doc", "n", "node", "parity"])

    return docs.mapInArrow(read, f"doc {docs.schema['doc'].dataType.simpleString()}, n long, node long, parity binary")


def _keys(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(key, node) of all sets; a task lists each different set once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, keys, held = [], [], 0
            for grams in gram_sets(batch.column(0), size):
                if len(grams) and (name := _name(grams)) not in seen:
                    seen.add(name)
                    keys.append(segment_keys(grams, percent))
                    nodes.append(np.full(len(keys[-1]), name))
                    held += len(keys[-1])
                if held > 200_000:
                    yield _key_batch(keys, nodes)
                    nodes, keys, held = [], [], 0
            if held:
                yield _key_batch(keys, nodes)

    return docs.select("text").mapInArrow(read, "key long, node long")


def _key_batch(keys: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], ["key", "node"])


def _merged(shared: DataFrame) -> DataFrame:
    """(bucket, node, held, keys): buckets of the same sets as one, with their size and number.

    Near copies have most of their keys in common, so this leaves few rows of the
    distinct (key, node) in ``shared``.
    """
    bucket = Window.partitionBy("key")
    named = shared.select(
        F.bit_xor(F.xxhash64("node")).over(bucket).alias("bucket"), "node", F.count("*").over(bucket).alias("held")
    )
    return named.groupBy("bucket", "node").agg(F.max("held").alias("held"), F.count("*").alias("keys"))


def _near_enough(percent: int):
    """Whether two sets' sizes and parities allow a link; never refuses a linked pair."""

    @F.pandas_udf("boolean")
    def allowed(n: pd.Series, m: pd.Series, p: pd.Series, q: pd.Series) -> pd.Series:
        found = []
        for a, b, x, y in zip(n, m, p, q):
            x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
            if len(x) != len(y):  # fold the longer one; its buckets merge in pairs
                x, y = sorted((x, y), key=len)
                y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
            found.append(100 * min(a, b) >= percent * max(a, b) and int(np.bitwise_count(x ^ y).sum()) <= reach(a, b, percent))
        return pd.Series(found)

    return allowed


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (a, b, doc_a, doc_b, ...) with the texts of both documents."""
    wanted = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc"))
    texts = likely_members(docs, F.xxhash64("doc"), wanted, F.xxhash64("doc"))
    return pairs.join(texts.select(F.col("doc").alias("doc_a"), F.col("text").alias("text_a")), "doc_a").join(
        texts.select(F.col("doc").alias("doc_b"), F.col("text").alias("text_b")), "doc_b"
    )


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int, also: str = "false") -> DataFrame:
    """``pairs`` that sizes and parities allow, or that fulfil ``also``, with their documents."""
    of = {
        s: nodes.select(
            F.col("node").alias(s), F.col("doc").alias(f"doc_{s}"), F.col("n").alias(f"n_{s}"), F.col("parity").alias(f"p_{s}")
        )
        for s in "ab"
    }
    allowed = _near_enough(percent)("n_a", "n_b", "p_a", "p_b")
    return stored(
        pairs.join(of["a"], "a").join(of["b"], "b").where(F.expr(also) | allowed).drop("n_a", "n_b", "p_a", "p_b"), "pairs"
    )


def _is_linked(a: int, b: int, common: int, percent: int) -> bool:
    return 100 * common >= percent * (a + b - common)


def _compared(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of sets whose Jaccard index reaches the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [
                _is_linked(len(a), len(b), len(np.intersect1d(a, b, assume_unique=True)), percent)
                for a, b in zip(gram_sets(batch.column(2), size), gram_sets(batch.column(3), size))
            ]
            yield pa.record_batch([c.filter(pa.array(kept, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    return _with_texts(pairs, docs).select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


@dataclass(frozen=True)
class Differences:
    """N-grams in which a set differs from a hub, and how many of them find its links past the hub.

    Two sets that differ from the hub in E and F differ from each other in
    |E| + |F| - 2 |E and F| n-grams. So sets that are linked with each other, but not
    both with the hub, have many differences in common, and by the prefix filter
    one of the ``first`` few in a fixed order. Up to ``last`` go the marks of a set not
    linked with the hub, whose partners may have fewer differences.
    """

    linked: bool
    own: np.ndarray
    gone: np.ndarray
    first: int
    last: int


def differences(grams: np.ndarray, hub: np.ndarray, percent: int) -> Differences:
    own, gone = np.setdiff1d(grams, hub, assume_unique=True), np.setdiff1d(hub, grams, assume_unique=True)
    linked = _is_linked(len(grams), len(hub), len(grams) - len(own), percent)
    differ = len(own) + len(gone)
    widest = reach(len(grams), len(grams) * 100 // percent, percent)
    larger = -(-max(0, len(grams) - len(hub)) * (100 - percent) // (100 + percent))
    least = max(1, differ - widest)
    first = differ - max(least, -(-(differ + 1 - larger) // 2)) + 1
    return Differences(linked, own, gone, max(0, first), max(0, first if linked else differ - least + 1))


def _stars(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``pairs`` of sets (a) and hubs (b) with ``linked`` and, where others are near, their differences."""

    kinds = (pa.bool_(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.int32())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch, rows = whole.slice(at, 500), []
                for a, b, others in zip(gram_sets(batch.column(3), size), gram_sets(batch.column(4), size), batch.column(2).to_pylist()):
                    d = differences(a, b, percent)
                    rows.append((d.linked, len(a), *((d.own.view(np.int64), d.gone.view(np.int64), d.first, d.last) if others else [None] * 4)))
                yield pa.record_batch(
                    [*batch.columns[:2], *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                    ["a", "b", "linked", "n", "own", "gone", "first", "last"],
                )

    return _with_texts(pairs, docs).select("a", "b", "others", "text_a", "text_b").mapInArrow(
        compare, "a long, b long, linked boolean, n int, own array<long>, gone array<long>, first int, last int"
    )


def _marks(stars: DataFrame) -> DataFrame:
    """(a, b, component, linked, n, further, differ, left, mark): each set's marks, rare n-grams first.

    ``differ`` counts all of a set's differences from the hub, ``left`` those from the mark on.
    N-grams that the hub lacks come before those that only the hub has. Passages
    that many texts share thus hardly ever serve as marks.
    """
    stars = stars.where("own is not null")
    grams = stars.select(F.explode(F.concat("own", "gone")).alias("gram"))
    frequency = stars.sparkSession.sparkContext.broadcast(tally(grams, F.col("gram")))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, held = [], []
            own, gone = batch.column(5), batch.column(6)
            for i, (first, last) in enumerate(zip(batch.column(7).to_pylist(), batch.column(8).to_pylist())):
                marks = np.concatenate([_rarest_first(c[i].values.to_numpy(), frequency.value) for c in (own, gone)])
                chosen.append(marks[:last])
                held.append((len(chosen[-1]), first, len(marks)))
            if chosen:
                count, first, differ = np.array(held).T
                row = np.repeat(np.arange(len(count)), count)
                place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                counts = (place >= first[row], differ[row], differ[row] - place, np.concatenate(chosen))
                yield pa.record_batch(
                    [*(c.take(pa.array(row)) for c in batch.columns[:5]), *map(pa.array, counts)],
                    ["a", "b", "component", "linked", "n", "further", "differ", "left", "mark"],
                )

    return stars.select("a", "b", "component", "linked", "n", "own", "gone", "first", "last").mapInArrow(
        choose, "a long, b long, component long, linked boolean, n int, further boolean, differ long, left long, mark long"
    )


def _rarest_first(grams: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    return grams[np.lexsort((grams, frequency[places(grams.view(np.uint64), frequency)]))]


def _past_hubs(marks: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets around one hub that may be linked and whose components are still apart.

    Two such sets can't both lie in the largest component that has the mark, so
    the members of a large group of near copies are never paired with each other.
    At the first mark that two sets share, those left bound how many they share.
    """
    spread = (
        marks.groupBy("b", "mark", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("b", "mark")
        .agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("components"))
        .where("components > 1")
        .drop("components")
    )
    marks = stored(marks.join(spread, ["b", "mark"]), "marks")
    met = marks.where("component <> largest").alias("l").join(
        marks.alias("r"),
        (F.col("l.mark") == F.col("r.mark"))
        & (F.col("l.b") == F.col("r.b"))
        & (F.col("l.component") != F.col("r.component"))
        & F.expr("(not l.further or r.linked) and (not r.further or l.linked)")
        & F.expr(
            "greatest(abs(l.n - r.n), l.differ + r.differ - 2 * least(l.left, r.left))"
            f" * {100 + percent} <= (l.n + r.n) * {100 - percent}L"
        ),
    )
    return met.select(F.least("l.a", "r.a").alias("a"), F.greatest("l.a", "r.a").alias("b")).distinct()


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents chained by links of at least ``percent`` Jaccard similarity.

    A document's set holds its distinct ``size``-word shingles without regard to
    ASCII case; a text of fewer words counts as one shingle. Returns ``key``,
    ``n_shingles`` and ``component``, the least key reachable by links. Null and
    wordless texts have no shingles and stand alone. Equal texts always share a
    component. Keys should be unique; rows with null keys stand alone too.
    """
    docs = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").cast("string").alias("text"))
    sets = stored(_sets(docs, size), "sets")
    nodes = stored(
        sets.where("node is not null and doc is not null")
        .groupBy("node")
        .agg(F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("parity").alias("parity")),
        "nodes",
    )
    bucket = Window.partitionBy("key")
    shared = (
        _keys(docs.where("doc is not null"), size, percent)
        .select("key", "node", F.min("node").over(bucket).alias("first"), F.max("node").over(bucket).alias("last"))
        .where("first < last")
        .select("key", "node")
        .distinct()
    )
    sized = stored(_merged(shared), "buckets")
    # The set with the most company is the likeliest origin of its near copies, so it differs least from each.
    bucket = Window.partitionBy("bucket")
    company = sized.groupBy("node").agg(F.sum(F.col("held") * F.col("keys")).alias("company"))
    met = stored(
        sized.join(company, "node").withColumn("hub", F.max(F.struct("company", "node")).over(bucket)), "buckets"
    )
    # Where all sets of a bucket know one better hub from their other buckets, that one serves them here too.
    best = met.groupBy("node").agg(F.max("hub").alias("best"))
    one = F.min("best").over(bucket) == F.max("best").over(bucket)
    pairs = (
        met.join(best, "node")
        .select(
            F.col("node").alias("a"),
            F.when(one, F.col("best.node")).otherwise(F.col("hub.node")).alias("b"),
            ((F.col("held") > 2) | (one & (F.col("best") != F.col("hub")))).alias("others"),
        )
        .where("a <> b")
        .groupBy("a", "b")
        .agg(F.max("others").alias("others"))
    )
    stars = stored(_stars(_likely(stored(pairs, "hubs"), nodes, percent, "others"), docs, size, percent), "stars")
    near = connected(stars.where("linked").select("a", "b"))
    placed = stars.join(near.withColumnRenamed("node", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    past = _compared(_likely(_past_hubs(stored(_marks(placed), "marks"), percent), nodes, percent), docs, size, percent)
    found = connected(near.toDF("a", "b").unionByName(past))
    # Components are named by their least document.
    named = nodes.join(found, "node", "left").select("node", "doc", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("doc").alias("least_doc"))
    of_node = named.join(least, "component").select("node", "least_doc")
    return sets.join(of_node, "node", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least_doc", "doc").alias("component")
    )
