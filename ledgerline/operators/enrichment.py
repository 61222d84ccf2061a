"""Enrichment: parsed date, pricing, tax, margin and delivery band per row.

Every amount is rounded to cents and each step reads the rounded result of
the step before, so row values are reproducible from the printed inputs.
All expressions are built-in and run inside one whole-stage-codegen stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_order_date
from ledgerline.functions.money import r2
from ledgerline.schema import CURATED, FAST_DAYS, GST_RATE, MEDIUM_DAYS, ORDER_DATE_FORMAT


def delivery_band(days: F.Column, fast: int = FAST_DAYS, medium: int = MEDIUM_DAYS) -> F.Column:
    """Fast up to ``fast`` days, Medium up to ``medium``, Slow otherwise (NULL too)."""
    return F.when(days <= fast, F.lit("Fast")).when(days <= medium, F.lit("Medium")).otherwise(F.lit("Slow"))


def enrich(
    clean: DataFrame,
    tax_rate: float = GST_RATE,
    date_format: str = ORDER_DATE_FORMAT,
    fast: int = FAST_DAYS,
    medium: int = MEDIUM_DAYS,
    carry: tuple[str, ...] = (),
    parse: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Curated rows: the order fields with ``order_date`` parsed (NULL when it
    does not parse; the row stays) and the nine derived columns, after any
    ``carry`` columns passed through unchanged (an object id, say). ``parse``
    reads dates instead of ``date_format`` where given."""
    c = F.col
    out = clean.withColumns({"order_date": parse(c("order_date")) if parse else parse_order_date(c("order_date"), date_format)})
    out = out.withColumns({"gross_amount": r2(c("quantity") * c("unit_price"))})
    out = out.withColumns({"discount_amount": r2(c("gross_amount") * c("discount"))})
    out = out.withColumns({"net_amount": r2(c("gross_amount") - c("discount_amount"))})
    out = out.withColumns({"gst": r2(c("net_amount") * F.lit(float(tax_rate)))})
    out = out.withColumns(
        {
            "final_amount": r2(c("net_amount") + c("gst")),
            "profit_margin": F.when(
                c("gross_amount") != 0, r2(c("revenue") / c("gross_amount") * F.lit(100.0))
            ).otherwise(F.lit(0.0)),
            "delivery_category": delivery_band(c("delivery_days"), fast, medium),
            "year": F.year(c("order_date")),
            "month": F.month(c("order_date")),
        }
    )
    return out.select(*carry, *CURATED.fieldNames())
