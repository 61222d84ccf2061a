"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import ORDER_DATE_FORMAT

# Text shape of an M/d/yyyy date: one or two digit month and day, four digit
# year, nothing around it.
_MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

_MICROS_PER_DAY = 86_400_000_000


def parse_order_date(c: Column, fmt: str = ORDER_DATE_FORMAT) -> Column:
    """Parse order date text, giving NULL (never an error) for anything that is
    not exactly a real calendar day in the given format.

    The default format also requires the exact M/d/yyyy shape, so padded,
    two-digit-year or five-digit-year text is NULL whatever the parser's
    leniency.
    """
    parsed = F.try_to_date(c, fmt)
    if fmt == ORDER_DATE_FORMAT:
        return F.when(c.rlike(_MDY_SHAPE), parsed)
    return parsed


def parse_known_date(c: Column) -> Column:
    """Parse order date text in any format that exporters are known to write:
    M/d/yyyy, or MM-dd-yyyy and yyyy-MM-dd with all digits and no spaces."""
    us = F.when(c.rlike("^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), F.try_to_date(c, "MM-dd-yyyy"))
    iso = F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    return F.coalesce(parse_order_date(c), us, iso)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
