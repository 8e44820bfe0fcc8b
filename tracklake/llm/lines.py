"""Measures of text lines, and the labelled documents that models learn from."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm import words

#: One column per measure of a line.
MEASURES = ("constant", "symbols", "shouts", "capitals", "digits", "repeats", "copies", "word_length", "words", "bars")


def _bytes(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters, np.uint8))


_COUNTED = {
    "symbols": _bytes(b"#*$%&<>{}[]\\^~=@"),
    "shouts": _bytes(b"!?"),
    "capitals": _bytes(bytes(range(65, 91))),
    "digits": _bytes(b"0123456789"),
    "bars": _bytes(b"|"),
}
_LETTERS = _bytes(bytes([*range(65, 91), *range(97, 123), *range(0xC3, 0x100)]))


@dataclass(frozen=True)
class Lines:
    """Lines with a word: measures, numbers of words, and those of text ``i`` at ``first[i]:first[i + 1]``."""

    measures: np.ndarray
    n_words: np.ndarray
    first: np.ndarray


def measure(part: words.Slice) -> Lines:
    """Measures of all lines of a slice of texts that have a word."""
    lines, found = words.split(part, words.LINES), words.split(part, words.SPACED)
    inner = np.searchsorted(found.starts, np.stack((lines.starts, lines.ends)))
    n_words = inner[1] - inner[0]
    kept = n_words > 0
    starts, ends, n_words, inner = lines.starts[kept], lines.ends[kept], n_words[kept], inner[:, kept]
    first = np.append(0, np.cumsum(kept))[lines.first]

    def count(member: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(member[part.data], dtype=np.int64))
        return total[ends] - total[starts]

    length = np.maximum(ends - starts, 1)
    same = np.zeros(len(found.hashes) + 1, np.int64)
    same[2:] = np.cumsum(found.hashes[1:] == found.hashes[:-1]) if len(found.hashes) else 0
    repeats = same[inner[1]] - same[np.minimum(inner[0] + 1, inner[1])]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((lines.hashes[kept], text))
    equal = np.zeros(len(order), bool)
    equal[order[1:]] = (text[order[1:]] == text[order[:-1]]) & (lines.hashes[kept][order[1:]] == lines.hashes[kept][order[:-1]])
    letters = np.maximum(count(_LETTERS), 1)
    columns = {name: count(member) / (letters if name == "capitals" else length) for name, member in _COUNTED.items()}
    columns |= {
        "constant": np.ones(len(length)),
        "repeats": repeats / np.maximum(n_words, 1),
        "copies": equal,
        "word_length": np.minimum((ends - starts) / np.maximum(n_words, 1) / 20, 2),
        "words": np.log1p(n_words) / 5,
    }
    table = np.stack([np.sqrt(columns[name]) if name in (*_COUNTED, "repeats") else columns[name] for name in MEASURES], axis=1)
    return Lines(table.astype(np.float64), n_words, first)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column | None, bound: int) -> DataFrame:
    """(text, label) of up to ``bound`` labelled documents, the same ones on every run.

    Labels with a null key or value are left out, and so are those that
    ``usable`` does not admit.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & (F.lit(True) if usable is None else usable))
        .select("doc_id", F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(bound)
    )
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")
