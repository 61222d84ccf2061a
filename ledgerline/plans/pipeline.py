"""The batch pipeline as lazily composed DataFrames.

``build`` wires intake, admission, cleaning and enrichment over the listing
and the order rows without running anything; callers pick the frame they
need and Catalyst prunes the rest (a revenue report never reads
``bad_line`` from the data rows, for example).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.cleaning import clean_rows, tag_rows
from ledgerline.operators.enrichment import enrich
from ledgerline.operators.intake import admit_rows, validate_objects
from ledgerline.sources.tables import read_landing_objects, read_order_rows


@dataclass(frozen=True)
class Pipeline:
    """The frames of one pipeline run, from verdicts to curated rows."""

    objects: DataFrame
    rows: DataFrame
    verdicts: DataFrame
    raw: DataFrame
    tagged: DataFrame
    clean: DataFrame
    curated: DataFrame


def build(objects: DataFrame, rows: DataFrame) -> Pipeline:
    verdicts = validate_objects(objects, rows)
    raw = admit_rows(rows, verdicts)
    tagged = tag_rows(raw)
    clean = clean_rows(tagged)
    return Pipeline(objects, rows, verdicts, raw, tagged, clean, enrich(clean))


def from_tables(spark: SparkSession, folder: str) -> Pipeline:
    """The pipeline over ``landing_objects`` and ``order_rows`` in ``folder``."""
    return build(read_landing_objects(spark, folder), read_order_rows(spark, folder))
