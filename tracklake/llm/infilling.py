"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at white space into units, and its units into a prefix, a middle and
a suffix. All texts of a batch pass through the same few ``pyarrow.compute`` steps:
split into lists of units, flatten them beside the index of their text, number them
within it, select each part's units, rebuild lists and join each to a piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.words import slices

#: A unit is a word with the white space before it; white space at the end is one of its own.
UNIT = rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A byte that UTF-8 never uses, so it can stand before each unit.
_CUT = b"\xff"


def _pieces(units: pa.ListArray, begin: pa.Array, end: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The joined units before ``begin``, from there to ``end``, and after; the numbers belong to the lists."""
    parent = pc.list_parent_indices(units)
    unit = pc.list_flatten(units)
    first = pc.take(units.offsets, parent)
    number = pc.subtract(pa.array(np.arange(len(unit))), pc.subtract(first, units.offsets[0]).cast(pa.int64()))
    in_prefix = pc.less(number, pc.take(begin, parent))
    before_suffix = pc.less(number, pc.take(end, parent))
    found = []
    for inside in (in_prefix, pc.and_not(before_suffix, in_prefix), pc.invert(before_suffix)):
        # Running counts of the selected units, read at the lists' ends, are the new offsets.
        counts = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(inside.cast(pa.int64()))])
        offsets = pc.take(counts, pc.subtract(units.offsets, units.offsets[0])).cast(pa.int32())
        found.append(pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(unit, inside)), b""))
    return tuple(found)


def _text(pieces: pa.Array) -> pa.Array:
    """Joined units as text; cuts at white space leave every character whole."""
    return pieces.cast(pa.string(), safe=False)


def _rearranged(text: pa.Array, draws: list[pa.Array], fim_percent: int, spm_percent: int) -> pa.RecordBatch:
    """The transformed texts of one slice."""
    marked = pc.replace_substring_regex(text.cast(pa.binary()), UNIT, _CUT + rb"\0")
    units = pc.split_pattern(marked, _CUT)
    n = pc.subtract(pc.list_value_length(units), 1).cast(pa.int64())
    free = pc.invert(pc.match_substring_regex(text, "|".join((PREFIX, SUFFIX, MIDDLE))))
    chosen = pc.and_(pc.and_(free, pc.greater(n, 0)), pc.less(_remainder(draws[2], 100), fim_percent))
    spm = pc.less(_remainder(draws[3], 100), spm_percent)
    form = pc.if_else(chosen, pc.if_else(spm, "spm", "psm"), "plain")

    at = pc.indices_nonzero(chosen)
    cuts = [_remainder(pc.take(draw, at), pc.add(pc.take(n, at), 1)) for draw in draws[:2]]
    # Each list begins with the empty text before its first mark, so units count from 1.
    begin, end = (pc.add(pick(*cuts), 1) for pick in (pc.min_element_wise, pc.max_element_wise))
    prefix, middle, suffix = map(_text, _pieces(pc.take(units, at), begin, end))
    joined = pc.if_else(
        pc.take(spm, at),
        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
    )
    # Where each text's row lies among the rearranged ones; null where it stays plain.
    row = pc.if_else(chosen, pc.subtract(pc.cumulative_sum(chosen.cast(pa.int64())), 1), pa.scalar(None, pa.int64()))
    return pa.record_batch(
        [
            n,
            form,
            pc.take(pc.utf8_length(prefix).cast(pa.int64()), row),
            pc.take(pc.utf8_length(middle).cast(pa.int64()), row),
            pc.coalesce(pc.take(joined, row), text),
        ],
        ["n_units", "form", "prefix_chars", "middle_chars", "output"],
    )


def _remainder(value: pa.Array, divisor: pa.Array | int) -> pa.Array:
    """Remainders of numbers that are not negative."""
    return pc.subtract(value, pc.multiply(pc.divide(value, divisor), divisor))


def draws(key: Column, seed: int = 42) -> list[Column]:
    """Four numbers below 2 to the 32nd that depend on ``seed`` and a document's key (null: empty) only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def rearrange_for_infilling(
    docs: DataFrame, key: str = "doc_id", text: str = "text", fim_percent: int = 50, spm_percent: int = 80, seed: int = 42
) -> DataFrame:
    """Rearrange ``fim_percent`` of the documents for fill-in-the-middle training.

    Returns ``key`` with ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` (null if
    plain) and ``output``. Of the rearranged documents ``spm_percent`` have the form ``spm``
    (suffix, prefix, middle), the others ``psm`` (prefix, suffix, middle). Both cuts are
    drawn evenly from all places between units. Empty and null texts and those that
    hold one of the marks ``<P>``, ``<S>`` and ``<M>`` stay ``plain``. Choices follow from the
    seed and the key, so runs agree, and repeated rows are rearranged alike.
    """
    kind = docs.schema[key].dataType.simpleString()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = batch.column(1).fill_null("")
            for part in slices(content):
                rows = slice(part.row, part.row + len(part.bounds) - 1)
                random = [batch.column(2 + i)[rows] for i in range(4)]
                done = _rearranged(content[rows].cast(pa.string()), random, fim_percent, spm_percent)
                yield pa.record_batch([batch.column(0)[rows], *done.columns], ["doc", *done.schema.names])

    drawn = [column.alias(f"h{i}") for i, column in enumerate(draws(F.col(f"`{key}`"), seed))]
    rows = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").cast("string").alias("text"), *drawn)
    schema = f"doc {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(transform, schema).withColumnRenamed("doc", key)


def restored_text(output: Column, form: Column) -> Column:
    """The text from which ``rearrange_for_infilling`` made ``output``."""
    pieces = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    spm = F.concat(pieces[2], pieces[3], pieces[1])
    psm = F.concat(pieces[1], pieces[3], pieces[2])
    return F.when(form == "spm", spm).when(form == "psm", psm).otherwise(output)
