"""Genre lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_genres(text) -> Column:
    """Split at every comma, keeping pieces untrimmed; null or empty gives []."""
    c = _col(text)
    return F.when(F.length(c) > 0, F.split(c, ",", -1)).otherwise(
        F.array().cast("array<string>")
    )


def clean_genres(genres) -> Column:
    """Genres trimmed of surrounding white space, without empty or null entries.

    The producer's split leaves a leading space on every genre after the
    first; trimming joins the two spellings again. Any Unicode white space counts,
    as for artists. Case is kept.
    """
    trimmed = F.transform(_col(genres), lambda g: F.regexp_replace(g, r"(?U)^\s+|\s+$", ""))
    return F.filter(trimmed, lambda g: g.isNotNull() & (F.length(g) > 0))
