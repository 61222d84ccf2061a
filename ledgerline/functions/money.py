"""Rounding and exact arithmetic for money and rating columns.

Row values are doubles rounded to cents. Totals and means must not depend on
the order Spark happens to add rows in, so aggregates cast each double to a
decimal (Spark casts from the double's shortest decimal text, so 1.15 becomes
exactly 1.15), add exactly, and round once at the end, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept when a double becomes an exact decimal. Order values
# carry at most cents (ratings tenths); six places leaves room for finer data.
EXACT_SCALE = 6
# Precision of one exact value: 20 integer digits.
EXACT_PRECISION = 26


def r2(c: Column) -> Column:
    """Round a double half away from zero to 2 places, from its shortest
    decimal text (1.005 gives 1.01)."""
    return F.round(c, 2)


def to_exact(c: Column) -> Column:
    """The exact decimal value of a double column."""
    return c.cast(f"decimal({EXACT_PRECISION},{EXACT_SCALE})")


def exact_sum(c: Column) -> Column:
    """Order-independent sum of a double column as a decimal aggregate."""
    return F.sum(to_exact(c))


def rounded_sum(c: Column) -> Column:
    """Exact sum rounded half up to 2 places, returned as a double."""
    return F.round(exact_sum(c), 2).cast("double")


def rounded_ratio(a: Column, b: Column) -> Column:
    """a / b for whole decimals, rounded half away from zero to a whole number
    in integers, so that no quotient is rounded twice; NULL where b is 0."""
    whole = "decimal(38,0)"
    top, bottom = F.abs(a).cast(whole), F.abs(b).cast(whole)
    nearest = F.call_function("div", (top * 2 + bottom).cast(whole), F.nullif(bottom * 2, F.lit(0)).cast(whole))
    return F.when((a < 0) != (b < 0), -nearest).otherwise(nearest)


def rounded_mean(c: Column) -> Column:
    """Exact arithmetic mean over non-null values, rounded half up to 2 places
    once, whatever the number of rows."""
    units = (exact_sum(c) * 10**EXACT_SCALE).cast("decimal(38,0)")
    return rounded_ratio(units, F.count(c) * 10 ** (EXACT_SCALE - 2)) / F.lit(100.0)
