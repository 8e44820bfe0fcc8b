"""Benchmark passages in training text, found through a positional inverted index.

The index holds (word, document, position) for the corpus. Each benchmark item
is looked up by its rarest words: every phrase of the shortest wanted length
contains one of them. A posting of such a word fixes where the item would have
to stand in the document; the postings of the item's other words, shifted by
their offsets, are intersected there.

The index leaves out words that can be in no match: those outside runs of word
pairs that the benchmark has as well. The pairs are kept in a bitmap of fixed
size, so the benchmark may be large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm import words
from tracklake.llm.storage import bitmap, in_bitmap
from tracklake.session import stored


def _item_words(items: DataFrame, item: str, text: str) -> DataFrame:
    """(item, n, place, word, pair) for all words of the items; pair is null at the last word."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch.column(1)):
                found = words.split(part, words.ALNUM)
                counts = np.diff(found.first)
                row = np.repeat(np.arange(len(counts)), counts)
                place = np.arange(len(row)) - found.first[row]
                pairs = np.zeros(len(row), np.int64)
                pairs[:-1] = words.runs(found.hashes, 2).view(np.int64)
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(row + part.row)),
                        pa.array(counts[row]),
                        pa.array(place),
                        pa.array(found.hashes.view(np.int64)),
                        pa.array(pairs, mask=place == counts[row] - 1),
                    ],
                    ["item", "n", "place", "word", "pair"],
                )

    return items.select(F.col(f"`{item}`").cast("string").alias("item"), F.col(f"`{text}`").cast("string")).mapInArrow(
        read, "item string, n long, place long, word long, pair long"
    )


def index_words(
    docs: DataFrame, key: str, text: str, pairs: np.ndarray, singles: np.ndarray, shortest: int
) -> DataFrame:
    """(doc, n_words, places, words) for each document: the postings that can be in a match.

    A posting lies in ``shortest`` or more consecutive words whose pairs all are in
    the bitmap ``pairs``, or is itself in the bitmap ``singles``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((pairs, singles))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, singles = shared.value
        for batch in batches:
            for part in words.slices(batch.column(1)):
                found = words.split(part, words.ALNUM)
                n = len(found.hashes)
                linked = np.zeros(n + 1, bool)  # linked[i]: words i - 1 and i are a known pair
                linked[1:n] = in_bitmap(pairs, words.runs(found.hashes, 2))
                linked[found.first] = False
                starts = np.flatnonzero(~linked[:n])
                length = np.diff(np.append(starts, n))
                kept = np.repeat(length >= shortest, length)
                if singles.any():
                    kept |= in_bitmap(singles, found.hashes)
                at = np.flatnonzero(kept)
                ends = np.searchsorted(at, found.first)
                row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
                yield pa.record_batch(
                    [
                        batch.column(0).slice(part.row, len(ends) - 1),
                        pa.array(np.diff(found.first)),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(at - found.first[row])),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found.hashes[at].view(np.int64))),
                    ],
                    ["doc", "n_words", "places", "words"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").cast("string")).mapInArrow(
        read, f"doc {kind}, n_words long, places array<long>, words array<long>"
    )


def find_items(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    phrase: int = 10,
    fragment: int = 5,
    gap: int = 3,
) -> tuple[DataFrame, DataFrame]:
    """Where passages of ``items`` stand in ``docs``: (words per document, matches).

    The first table has ``doc`` and ``n_words`` of every document. The second has
    ``doc``, ``item``, ``start`` and ``length`` (in document words) and ``kind``:
    ``phrase`` for ``phrase`` or more consecutive words of an item (all its words, if
    it has fewer), ``near`` for fragments of at least ``fragment`` words that
    follow each other with at most ``gap`` other words between them and make up
    ``phrase`` words together.

    Null and wordless texts match nothing, and null item keys are left out.
    Repeated items and documents match like single ones; document keys should be
    unique, as matches name documents by them.
    """
    known = stored(_item_words(items.where(F.col(f"`{item}`").isNotNull()), item, item_text), "items")
    fragment = min(fragment, phrase)
    least = known.agg(F.min(F.when(F.col("n") > 1, F.col("n")))).first()[0] or fragment
    posted = stored(
        index_words(
            docs, key, text,
            bitmap(known.where("pair is not null"), F.col("pair")),
            bitmap(known.where("n = 1"), F.col("word"), bits=20),
            int(min(least, fragment)),
        ),
        "postings",
    )
    postings = posted.where(F.size("words") > 0).select(
        "doc", F.explode(F.arrays_zip("places", "words")).alias("p")
    ).select("doc", F.col("p.places").alias("at"), F.col("p.words").alias("word"))
    frequency = postings.groupBy("word").agg(F.count("*").alias("frequency"))
    # The rarest word of every run of `fragment` words; a word that no document has ends all runs over it.
    span = Window.partitionBy("item").orderBy("place").rowsBetween(0, fragment - 1)
    ranked = known.distinct().join(frequency, "word", "left").withColumn(
        "rank", F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "place", "word")
    )
    anchors = (
        ranked.select("item", "n", "place", F.min("rank").over(span).alias("rank"))
        .where(F.col("rank.frequency") > 0)
        .where(F.col("place") <= F.greatest(F.col("n") - fragment, F.lit(0)))
        .select("item", F.col("rank.place").alias("place"), F.col("rank.word").alias("word"))
        .distinct()
    )
    lined_up = anchors.join(postings, "word").select("doc", "item", (F.col("at") - F.col("place")).alias("shift")).distinct()
    expected = lined_up.join(known.select("item", "n", "place", "word").distinct(), "item").select(
        "doc", "item", "n", "shift", "place", "word", (F.col("shift") + F.col("place")).alias("at")
    )
    met = expected.join(postings, ["doc", "at", "word"], "left_semi")
    line = Window.partitionBy("doc", "item", "shift").orderBy("place")
    fragments = (
        met.withColumn("island", F.col("place") - F.row_number().over(line))
        .groupBy("doc", "item", "n", "shift", "island")
        .agg(F.min("at").alias("start"), F.count("*").alias("length"))
        .where(F.col("length") >= F.least(F.lit(fragment), F.col("n")))
        .withColumn("whole", F.col("length") >= F.least(F.lit(phrase), F.col("n")))
    )
    after = Window.partitionBy("doc", "item").orderBy("start", "shift")
    chained = fragments.withColumn(
        "joined",
        F.coalesce(
            F.col("start") - F.lag(F.col("start") + F.col("length")).over(after) <= gap, F.lit(False)
        ),
    ).withColumn("chain", F.sum(F.when(F.col("joined"), 0).otherwise(1)).over(after))
    near = (
        chained.groupBy("doc", "item", "chain")
        .agg(
            F.min("start").alias("start"),
            (F.max(F.col("start") + F.col("length")) - F.min("start")).alias("length"),
            F.sum("length").alias("words"),
            F.max("whole").alias("whole"),
        )
        .where(~F.col("whole") & (F.col("words") >= phrase))
        .select("doc", "item", "start", "length", F.lit("near").alias("kind"))
    )
    found = stored(
        fragments.where("whole").select("doc", "item", "start", "length", F.lit("phrase").alias("kind")).union(near),
        "matches",
    )
    return posted.select("doc", "n_words"), found


def mark_contaminated(words_of: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per document: words inside phrases, the items found, and near matches.

    Returns ``doc``, ``n_words``, ``n_hit`` (words inside any phrase match),
    ``n_items``, ``items`` (their sorted keys) and ``n_near`` (items with near
    matches only count there).
    """
    before = Window.partitionBy("doc").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = (
        matches.where("kind = 'phrase'")
        .select("doc", "start", "length")
        .distinct()
        .withColumn("from", F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
        .groupBy("doc")
        .agg(F.sum(F.greatest(end - F.col("from"), F.lit(0))).alias("n_hit"))
    )
    named = matches.groupBy("doc").agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") == "phrase", F.col("item")))).alias("items"),
        F.count_distinct(F.when(F.col("kind") == "near", F.col("item"))).alias("n_near"),
    )
    none = F.array().cast("array<string>")
    return (
        words_of.join(covered, "doc", "left")
        .join(named, "doc", "left")
        .select(
            "doc",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
            F.coalesce("items", none).alias("items"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )
