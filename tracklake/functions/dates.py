"""Release-date text rules.

The release date is kept as text and never validated or parsed as a date.
Four slicing rules exist, one per consumer, and they deliberately differ:

* routing key: characters 1-7, whatever the length;
* year/month labels: characters 1-4 and 6-7 when the text has at least seven
  characters, else ``unknown`` for both (null included);
* day label: characters 9-10 (``''`` when shorter, null when null);
* profile keys: only dates of at least seven characters count.

Positions count characters, not bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Date shapes, in the order they are tested; digits are ASCII only.
SHAPE_PATTERNS = [
    ("day", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("month", r"^[0-9]{4}-[0-9]{2}\z"),
    ("year", r"^[0-9]{4}\z"),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def routing_key(d) -> Column:
    """Stream routing key: the first seven characters (all when shorter)."""
    return F.substring(_col(d), 1, 7)


def has_month(d) -> Column:
    """True when the text is long enough to carry a year and a month."""
    return F.coalesce(F.length(_col(d)) >= 7, F.lit(False))


def year_label(d) -> Column:
    return F.when(has_month(d), F.substring(_col(d), 1, 4)).otherwise(F.lit(UNKNOWN))


def month_label(d) -> Column:
    return F.when(has_month(d), F.substring(_col(d), 6, 2)).otherwise(F.lit(UNKNOWN))


def day_label(d) -> Column:
    """Characters 9-10: ``''`` for shorter text, null for a null date."""
    return F.substring(_col(d), 9, 2)


def profile_year(d) -> Column:
    """Year key of the profile: null (skipped) unless the date has a month."""
    return F.when(has_month(d), F.substring(_col(d), 1, 4))


def profile_year_month(d) -> Column:
    return F.when(has_month(d), F.substring(_col(d), 1, 7))


def date_shape(d) -> Column:
    """One of null, empty, day, month, year or other."""
    c = _col(d)
    expr = F.when(c.isNull(), F.lit("null")).when(c == "", F.lit("empty"))
    for name, pattern in SHAPE_PATTERNS:
        expr = expr.when(c.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("other"))
