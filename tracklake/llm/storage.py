"""Bitmaps and counters of fixed size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bitmap_words(hashes: DataFrame, column: Column, bits: int) -> DataFrame:
    """(word, bits): the words of a bitmap of 64-bit hashes that have a bit set."""
    place = F.shiftrightunsigned(column, 64 - bits)
    return (
        hashes.select(place.alias("place"))
        .groupBy(F.shiftright("place", 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits"))
    )


def likely_members(rows: DataFrame, column: Column, members: DataFrame, member: Column, bits: int = 25) -> DataFrame:
    """``rows`` whose 64-bit ``column`` is probably one of ``members``; none that is one gets lost.

    The members are broadcast as a bitmap of at most ``2 ** bits`` bits, however many they are.
    """
    place = F.shiftrightunsigned(column, 64 - bits)
    words = F.broadcast(_bitmap_words(members, member, bits).withColumnsRenamed({"word": "_word", "bits": "_bits"}))
    found = rows.withColumn("_place", place).join(words, F.shiftright("_place", 6) == F.col("_word"))
    return found.where("shiftrightunsigned(_bits, int(_place & 63)) & 1 = 1").select(rows.columns)


def bitmap(hashes: DataFrame, column: Column, bits: int = 25) -> np.ndarray:
    """A set of 64-bit hashes as a bitmap of ``2 ** bits`` bits (32 MiBit by default).

    Its size does not depend on the number of rows, so it can always be
    broadcast. It may take a missing hash for a member, never the reverse.
    """
    found = np.zeros(1 << (bits - 6), np.uint64)
    table = _bitmap_words(hashes, column, bits).toArrow()
    found[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return found


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``hashes`` may be members."""
    bits = len(bitmap).bit_length() + 5
    place = hashes >> np.uint64(64 - bits)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def tally(hashes: DataFrame, column: Column, bits: int = 20) -> np.ndarray:
    """How often 64-bit hashes occur, by their first ``bits`` bits.

    Hashes that share these bits share a counter, so a count is never too low and
    the size (8 MB by default) does not depend on the number of rows.
    """
    table = hashes.groupBy(F.shiftrightunsigned(column, 64 - bits).alias("place")).agg(F.count("*").alias("n")).toArrow()
    found = np.zeros(1 << bits, np.int64)
    found[table["place"].to_numpy()] = table["n"].to_numpy()
    return found


def places(hashes: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Where ``tally`` counts the unsigned 64-bit ``hashes``."""
    return hashes >> np.uint64(65 - len(counters).bit_length())
