"""Intake verdicts for every kind of landing object."""

from __future__ import annotations

from ledgerline.operators.intake import admit_rows, validate_objects
from ledgerline.schema import REQUIRED_COLUMNS
from tests.helpers import STANDARD_HEADER, landing, landing_df, order, order_df

NO_REGION_REVENUE = (
    b"order_id,order_date,customer_id,product_category,quantity,unit_price,discount,payment_method,"
    b"delivery_days,customer_rating"
)
REORDERED_QUOTED_EXTRA = (
    b'"revenue",notes,order_date,"order_id",customer_id,product_category,region,quantity,unit_price,'
    b'discount,payment_method,delivery_days,customer_rating'
)


def verdicts(spark, objects, rows=()):
    out = validate_objects(landing_df(spark, objects), order_df(spark, list(rows)))
    return {r.object_id: r for r in out.collect()}


def test_each_outcome(spark):
    objects = [
        landing(1, "other/a.csv"),
        landing(2, "landing/a.txt", header=None),
        landing(3, "landing/empty.csv", header=None),
        landing(4, "landing/bad_line.csv"),
        landing(5, "landing/missing.csv", header=NO_REGION_REVENUE),
        landing(6, "landing/upper.csv", header=STANDARD_HEADER.replace(b"order_id", b"Order_ID")),
        landing(7, "landing/newline.csv", header=b"", size=1),
        landing(8, "landing/header_only.csv"),
        landing(9, "landing/reordered.csv", header=REORDERED_QUOTED_EXTRA),
        landing(10, "landing/2022/A.CSV"),
        landing(11, "landing/bom.csv", header=b"\xef\xbb\xbf" + STANDARD_HEADER),
        landing(12, "landing/crlf.csv", header=STANDARD_HEADER + b"\r"),
        landing(13, "landing/spaced.csv", header=STANDARD_HEADER.replace(b",region", b", region")),
        landing(14, "landing/bad_header.csv", header=STANDARD_HEADER.replace(b"region", b"reg\xff\xfeion")),
        landing(15, "Landing/a.csv"),
        landing(16, "landing/a.csv.gz"),
    ]
    # A made-up unsplittable line with bytes that are not valid UTF-8.
    rows = [order(object_id=4, bad_line=bytearray(b"10001,\xff\xfe,broken")), order(object_id=8)]
    v = verdicts(spark, objects, rows)
    got = {k: (r.status, r.reason) for k, r in v.items()}
    assert got == {
        1: (200, "ignored"),
        2: (400, "wrong_type"),
        3: (400, "empty"),
        4: (500, "unreadable"),
        5: (400, "missing_columns"),
        6: (400, "missing_columns"),
        7: (400, "missing_columns"),
        8: (200, "accepted"),
        9: (200, "accepted"),
        10: (200, "accepted"),
        11: (200, "accepted"),
        12: (200, "accepted"),
        13: (400, "missing_columns"),
        14: (500, "unreadable"),
        15: (200, "ignored"),
        16: (400, "wrong_type"),
    }
    assert v[5].missing_columns == ["region", "revenue"]
    assert v[6].missing_columns == ["order_id"]
    assert v[7].missing_columns == list(REQUIRED_COLUMNS)
    assert v[13].missing_columns == ["region"]
    assert v[10].raw_key == "raw/A.CSV"
    assert v[8].raw_key == "raw/header_only.csv"
    assert v[1].raw_key is None and v[1].missing_columns == []


def test_valid_bad_line_does_not_make_unreadable(spark):
    rows = [order(object_id=1, bad_line=bytearray(b"10001,oops"))]
    assert verdicts(spark, [landing(1, "landing/x.csv")], rows)[1].reason == "accepted"


def test_admit_keeps_rows_of_accepted_objects_only(spark):
    objects = [landing(1, "landing/a/x.csv"), landing(2, "landing/b/x.csv"), landing(3, "tmp/x.csv"),
               landing(4, "landing/header_only.csv")]
    rows = [order(object_id=1)] * 2 + [order(object_id=2), order(object_id=3)]
    lo, rd = landing_df(spark, objects), order_df(spark, rows)
    admitted = admit_rows(rd, validate_objects(lo, rd)).collect()
    assert sorted(r.object_id for r in admitted) == [1, 1, 2]
    assert {r.raw_key for r in admitted} == {"raw/x.csv"}


def test_csv_fields_keep_empty_and_quoted_fields(spark):
    from pyspark.sql import functions as F

    from ledgerline.functions.text import csv_fields

    cases = {
        ",a,,b,": ["", "a", "", "b", ""],
        '"x, y",z': ["x, y", "z"],
        '"say ""hi""",2': ['say "hi"', "2"],
        "": [""],
        " a , b": [" a ", " b"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.f for r in df.select("t", csv_fields(F.col("t")).alias("f")).collect()}
    assert got == cases


def test_csv_fields_round_trip_random_records(spark):
    import random

    from pyspark.sql import functions as F

    from ledgerline.functions.text import csv_fields

    rng = random.Random(11)
    alphabet = ["a", "b", "Z", " ", ",", '"', "é", "1", "_"]

    def encode(field):
        if any(ch in field for ch in ',"') or (field.startswith(" ") and rng.random() < 0.5):
            return '"' + field.replace('"', '""') + '"'
        return field

    records = []
    for _ in range(300):
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(1, 8))]
        records.append((",".join(encode(f) for f in fields), fields))
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(records)], "i int, t string")
    got = {r.i: r.f for r in df.select("i", csv_fields(F.col("t")).alias("f")).collect()}
    for i, (_, fields) in enumerate(records):
        assert got[i] == fields, records[i]
