"""Column expressions shared by the jobs; all are built-in Spark functions."""

from ledgerline.functions.dates import parse_order_date, utc_day
from ledgerline.functions.money import exact_sum, r2, rounded_mean, rounded_sum, to_exact
from ledgerline.functions.text import csv_fields, csv_values, is_utf8, strip_bom_and_cr

__all__ = [
    "csv_fields",
    "csv_values",
    "exact_sum",
    "is_utf8",
    "parse_order_date",
    "r2",
    "rounded_mean",
    "rounded_sum",
    "strip_bom_and_cr",
    "to_exact",
    "utc_day",
]
