"""CSV landing folders with awkward files, and means rounded once."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.functions.money import rounded_mean, rounded_ratio
from ledgerline.functions.text import csv_fields
from ledgerline.plans.file_jobs import run_files_pipeline
from ledgerline.schema import ORDER_FIELDS
from ledgerline.sources.csv_files import list_files
from ledgerline.sources.zones import Zones


def test_folder_with_space_empty_file_and_invalid_bytes(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    header = ",".join(ORDER_FIELDS.fieldNames())
    line = "{},5/1/2024,5,Books,North,2,10.0,0.1,Card,3,4.5,18.0"
    (folder / "with space+1.csv").write_text("\n".join([header, line.format(1), line.format(2)]))
    (folder / "zero.csv").write_bytes(b"")
    # Made-up corrupt byte in a text field.
    (folder / "bytes.csv").write_bytes(f"{header}\n{line.format(3)}\n{line.format(4)}".encode().replace(b"4,5/1/2024,5,Books", b"4,5/1/2024,5,Bo\xffks"))
    zones = Zones(str(tmp_path / "zones"))
    summary = run_files_pipeline(list_files(spark, str(folder)), str(folder), zones)
    verdicts = {r.object_key: r.reason for r in spark.read.parquet(zones.verdicts).collect()}
    assert set(verdicts) == {"landing/with space+1.csv", "landing/zero.csv", "landing/bytes.csv"}
    assert verdicts["landing/with space+1.csv"] == "accepted"
    assert verdicts["landing/zero.csv"] != "accepted" and verdicts["landing/bytes.csv"] != "accepted"
    got = summary.select("region", "year", "month", "total_orders", "total_quantity_sold", "total_revenue", "average_customer_rating").collect()
    assert [tuple(r) for r in got] == [("North", 2024, 5, 2, 4, 36.0, 4.5)]


def test_very_long_quoted_header_name(spark):
    text = 'a,"' + "x" * 200_000 + '",b'
    fields = spark.createDataFrame([(text,)], "t string").select(csv_fields(F.col("t")).alias("f")).first().f
    assert [len(f) for f in fields] == [1, 200_000, 1]


def test_mean_just_below_half_a_cent(spark):
    # The mean is 0.0049999975: half up to cents it is 0.00, not 0.01.
    rows = spark.range(2_000_001).select(F.when(F.col("id") < 1_000_000, 0.01).otherwise(0.0).alias("x"))
    assert rows.agg(rounded_mean(F.col("x")).alias("m")).first().m == 0.0
    signs = spark.createDataFrame([(-0.01,), (0.0,)], "x double").agg(rounded_mean(F.col("x")).alias("m"))
    assert signs.first().m == -0.01


def test_growth_just_below_half_a_hundredth(spark):
    # From 10000.03 to 10000.53 is 0.004999985 percent.
    a, p = F.lit("10000.53").cast("decimal(28,2)"), F.lit("10000.03").cast("decimal(28,2)")
    assert int(spark.range(1).select(rounded_ratio((a - p) * 1_000_000, p * 100)).first()[0]) == 0
