"""How far the sources of each language differ in the terms they use.

Every source has a smoothed share for each kept term of its language; two sources
differ by the sum of the absolute differences of these shares. The work is a cube
of cells: a cell owns two blocks of sources and one block of terms. Each source's
slice of a term block is copied to the cells of its block, a task adds up the
differences within its cell, and the sums of all term blocks are added. So no task
holds more than a few blocks, whatever the numbers of sources and terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.words import LETTERS, slices, spelled, split
from tracklake.session import stored

_SHARE = 1_000_000_000
_CELL = ["lang", "low", "high", "terms"]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every term and its texts, by language and source, for slices of (lang, source, text).

    A row without a term stands for each group of the slice.
    """
    names = ["lang", "source", "term", "n", "texts"]
    for batch in batches:
        for part in slices(batch.column(2)):
            rows = slice(part.row, part.row + len(part.bounds) - 1)
            coded = [batch.column(i)[rows].dictionary_encode() for i in range(2)]
            lang, source = (column.indices.to_numpy(zero_copy_only=False).astype(np.int64) for column in coded)
            groups, group = np.unique(lang << 32 | source, return_inverse=True)

            words = split(part, LETTERS)
            text = np.repeat(np.arange(len(group)), np.diff(words.first))
            order = np.argsort(words.hashes, kind="stable")  # texts stay in order within a term
            hashes, text = words.hashes[order], text[order]
            new_term = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
            new_text = new_term | np.append(True, text[1:] != text[:-1])[: len(hashes)]
            at = np.flatnonzero(new_text)
            often = np.diff(np.append(at, len(hashes)))
            which = (np.cumsum(new_term) - 1)[at]
            keys, place = np.unique(which * len(groups) + group[text[at]], return_inverse=True)

            sample = order[new_term][keys // max(1, len(groups))]
            owner = np.concatenate([groups, groups[keys % max(1, len(groups))]])
            terms = spelled(part, words.starts[sample], words.ends[sample])
            columns = [
                coded[0].dictionary.take(pa.array(owner >> 32)),
                coded[1].dictionary.take(pa.array(owner & 0xFFFFFFFF)),
                pa.concat_arrays([pa.nulls(len(groups), pa.string()), terms]),
                *(
                    pa.array(np.append(np.zeros(len(groups)), np.bincount(place, weight, len(keys))).astype(np.int64))
                    for weight in (often, None)
                ),
            ]
            yield pa.record_batch(columns, names)


def count_terms(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the number of ``texts`` with it.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z in lower case.
    Nulls count as empty. Each group also has a row without a term. Repeated rows count each time.
    """
    columns = [F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")) for name in (lang, source, text)]
    counted = docs.select(*columns).mapInArrow(_counted, "lang string, source string, term string, n long, texts long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def _share(n: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """Smoothed share of a term in billionths, plus one, in exact whole numbers."""
    wide = "decimal(38,0)"
    part = F.lit(_SHARE).cast("decimal(10,0)") * (n + smoothing).cast("decimal(20,0)")
    whole = (total + smoothing * terms).cast("decimal(20,0)")
    return F.call_function("div", part.cast(wide), F.nullif(whole, F.lit(0)).cast(wide)) + 1


def _cell_sums(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Differences of all pairs of a cell's sources, over its terms.

    Rows without a term give each source's share of terms that it lacks; the first
    block of terms adds that difference for all terms of the language, and every
    term that one of the sources has then replaces it by the real one.
    """
    lang, low, high, terms = (value.as_py() for value in key)
    table = table.combine_chunks()
    header = table.filter(pc.is_null(table["term"])).sort_by("source")
    names, block = header["source"], header["block"].to_numpy()
    lacking = header["share"].to_numpy()
    present = table.filter(pc.is_valid(table["term"]))
    term = present["term"].combine_chunks().dictionary_encode() if len(present) else pa.array([], pa.string()).dictionary_encode()
    shares = np.repeat(lacking[:, None], len(term.dictionary), axis=1)
    shares[pc.index_in(present["source"], names).to_numpy(), term.indices.to_numpy()] = present["share"].to_numpy()
    known = header["kept"].to_numpy() if terms == 0 else np.zeros(len(names), np.int64)
    first, second, sums = [], [], []
    for i in range(len(names)):
        others = np.arange(i + 1, len(names)) if low == high else np.flatnonzero(block == high)
        if low != high and block[i] != low:
            continue
        base = np.abs(lacking[others] - lacking[i])
        sums.append(np.abs(shares[others] - shares[i]).sum(axis=1) + base * (known[i] - shares.shape[1]))
        first.append(np.full(len(others), i))
        second.append(others)
    if not first:
        first = second = sums = [np.zeros(0, np.int64)]
    one, other = (names.take(pa.array(np.concatenate(side))) for side in (first, second))
    value = pa.array(np.concatenate(sums).astype(np.int64))
    return pa.table({"lang": pa.array([lang] * len(value), pa.string()), "one": one, "other": other, "value": value})


def compare_sources(
    counts: DataFrame, min_texts: int = 30, smoothing: int = 5, top_terms: int = 50, source_block: int = 64, term_block: int = 4096
) -> DataFrame:
    """Differences between the sources of each language, and the terms that mark each source.

    ``counts`` comes from ``count_terms``. A language keeps the terms that at least
    ``min_texts`` of its texts have. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank`` (from 1, greatest value first, then by item):

    * ``pair``: every other source of the language, with the sum of the absolute
      differences of the shares of all kept terms, in billionths.
    * ``term``: up to ``top_terms`` terms that the source uses more than its language.

    Sources without terms have even shares. A language with one source has no pairs;
    one without kept terms has differences of 0.
    """
    counts = stored(counts, "term-counts")
    vocabulary = (
        counts.where("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("texts").alias("texts"))
        .where(F.col("texts") >= min_texts)
        .select("lang", "term", "lang_n")
    )
    kept = stored(counts.drop("texts").join(vocabulary, ["lang", "term"]), "kept-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    sizes = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_total"))
    langs = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(sizes, "lang", "left").fillna(0, ["kept", "lang_total"])
    groups = stored(
        groups.join(langs, "lang").select(
            "lang", "source", "total", "kept", "lang_total",
            F.ceil(F.col("sources") / source_block).cast("int").alias("blocks"),
            F.greatest(F.lit(1), F.ceil(F.col("kept") / term_block)).cast("int").alias("slices"),
            F.coalesce(_share(F.lit(0), F.col("total"), F.col("kept"), smoothing), F.lit(0)).alias("lacking"),
        ).withColumn("block", F.expr("int(pmod(xxhash64(source), blocks))")),
        "sources",
    )
    shares = kept.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("kept"), smoothing))

    common = ["lang", "source", "term", "share", "block", "blocks", "kept", "terms"]
    slices_ = shares.withColumn("terms", F.expr("int(pmod(xxhash64(term), slices))")).select(common).unionByName(
        groups.select(
            "lang", "source", F.lit(None).cast("string").alias("term"), F.col("lacking").alias("share"), "block", "blocks", "kept",
            F.explode(F.expr("sequence(0, slices - 1)")).alias("terms"),
        )
    )
    cells = slices_.withColumn("mate", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "lang", F.least("block", "mate").alias("low"), F.greatest("block", "mate").alias("high"), "terms",
        "source", "term", "share", "block", "kept",
    )
    sums = cells.groupBy(*_CELL).applyInArrow(_cell_sums, "lang string, one string, other string, value long")
    pairs = sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = F.explode(F.expr("array(struct(one as source, other as item), struct(other as source, one as item))"))
    pairs = pairs.select("lang", both.alias("pair"), "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")

    usual = _share(F.col("lang_n"), F.col("lang_total"), F.col("kept"), smoothing)
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - usual).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        rows.withColumn("rank", F.row_number().over(order))
        for rows in (pairs, terms.where("value > 0"))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
