"""Duration text parsing and order-independent sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after trimming white space: optional sign, digits with an
# optional fraction, optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Scale of the exact intermediate sum; inputs are rounded to this many places.
SUM_SCALE = 9
# Larger values do not fit into such sums and are added as doubles.
LARGEST_EXACT = 1e18


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parses_as_decimal(text) -> Column:
    """True when the text is a plain decimal number; false for null."""
    return F.coalesce(_col(text).rlike(DECIMAL_TEXT), F.lit(False))


def parse_decimal(text) -> Column:
    """The number a decimal text holds, or null when it does not parse."""
    c = _col(text)
    return F.when(parses_as_decimal(c), F.regexp_replace(c, r"^\s+|\s+$", "").try_cast("double"))


def is_finite(x) -> Column:
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _finite_sum(c: Column) -> Column:
    """Sum of finite values: ordinary ones as decimals, huge ones as doubles; null without any."""
    finite = F.when(is_finite(c), c)
    ordinary = F.sum(F.when(F.abs(finite) <= LARGEST_EXACT, finite).cast(f"decimal(38,{SUM_SCALE})")).cast("double")
    huge = F.sum(F.when(F.abs(finite) > LARGEST_EXACT, finite))
    return F.coalesce(ordinary + huge, ordinary, huge)


def exact_sum(x) -> Column:
    """Sum of a double column that does not depend on row order.

    Finite values (up to 1e18) are added as decimals, so reruns, repartitioning and
    incremental refreshes give bit-identical totals; the result is then turned
    back into a double. Like a double sum: nulls are ignored, any NaN (or both
    infinities) gives NaN, an infinity wins over finite values, and a group of
    nulls only gives null.
    """
    c = _col(x)
    n_nan = F.sum(F.when(F.isnan(c), 1).otherwise(0))
    n_pos = F.sum(F.when(c == F.lit(float("inf")), 1).otherwise(0))
    n_neg = F.sum(F.when(c == F.lit(float("-inf")), 1).otherwise(0))
    n_values = F.count(c)
    return (
        F.when(n_values == 0, F.lit(None).cast("double"))
        .when((n_nan > 0) | ((n_pos > 0) & (n_neg > 0)), F.lit(float("nan")))
        .when(n_pos > 0, F.lit(float("inf")))
        .when(n_neg > 0, F.lit(float("-inf")))
        .otherwise(F.coalesce(_finite_sum(c), F.lit(0.0)))
    )


def exact_finite_sum(x) -> Column:
    """Order-independent sum of the finite values only; null when there are none."""
    return _finite_sum(_col(x))
