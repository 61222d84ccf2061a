"""CSV exports as files: verdicts from bytes, binding by name, clean rows."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile

import pytest

from ledgerline.operators.intake import verdicts
from ledgerline.operators.summary import monthly_summary
from ledgerline.plans import file_jobs, queries
from ledgerline.plans.pipeline import build
from ledgerline.schema import LANDING_FILES, ORDER_FIELDS
from ledgerline.sources.csv_files import land_files, list_files, read_heads, read_rows
from ledgerline.sources.tables import read_landing_files, read_landing_objects, read_order_rows
from ledgerline.sources.zones import Zones
from tests.conftest import assert_same_rows

NAMES = ORDER_FIELDS.fieldNames()
HEADER = ",".join(NAMES)
ROW = "10001,1/15/2022,1102,Beauty,East,2,100.0,0.1,Card,3,4.5,180.0"
CLEAN = (10001, "1/15/2022", 1102, "Beauty", "East", 2, 100.0, 0.1, "Card", 3, 4.5, 180.0)


def landed(spark, *contents, key="landing/orders.csv"):
    """The given bytes as files, all under one key, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="landing-files-")
    rows = [(i, key, bytearray(content)) for i, content in enumerate(contents)]
    return land_files(spark.createDataFrame(rows, LANDING_FILES), folder), folder


def rows_of(spark, *contents):
    files, folder = landed(spark, *contents)
    return read_rows(read_heads(files, folder), folder)


def write(folder, rel, text):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_a_folder_of_uploads(spark):
    folder = tempfile.mkdtemp(prefix="landing-files-")
    # Made-up order exports for the test.
    write(folder, "2024/01/plain.csv", f"{HEADER}\n{ROW}\n{ROW}\n")
    others = [n for n in NAMES if n != "revenue"]
    values = dict(zip(NAMES, ROW.split(",")))
    line = '180.0,"a note, quoted",' + ",".join(values[n] for n in others)
    write(folder, "2024/01/re ordered+1.csv", f'"revenue",notes,{",".join(others)}\r\n{line}\r\n')
    write(folder, "2024/02/bom é.CSV", f"﻿{HEADER}\n{ROW}\n")
    write(folder, "2024/02/header_only.csv", f"{HEADER}\n")
    write(folder, "2024/02/notes.txt", f"{HEADER}\n{ROW}\n")
    write(folder, "2024/03/missing.csv", HEADER.replace(",region", "") + "\n")
    write(folder, "2024/03/empty.csv", "")
    write(folder, "top.csv", f"{HEADER}\n{ROW}\n10002,only,three\n")

    files = list_files(spark, folder)
    assert {r.rel: r.size_bytes for r in files.collect()}["2024/03/empty.csv"] == 0
    zones = Zones(tempfile.mkdtemp(prefix="zones-"))
    judged, good = file_jobs.validate_files_job(files, folder, zones)
    assert {r.object_key: r.reason for r in judged.collect()} == {
        "landing/2024/01/plain.csv": "accepted",
        "landing/2024/01/re ordered+1.csv": "accepted",
        "landing/2024/02/bom é.CSV": "accepted",
        "landing/2024/02/header_only.csv": "accepted",
        "landing/2024/02/notes.txt": "wrong_type",
        "landing/2024/03/missing.csv": "missing_columns",
        "landing/2024/03/empty.csv": "empty",
        "landing/top.csv": "accepted",
    }
    assert read_rows(good, folder).count() == 6
    cleaned = file_jobs.clean_files_job(files, folder, zones)
    assert [tuple(r) for r in cleaned.processed.collect()] == [CLEAN]
    report = cleaned.report.first()
    assert (report.rows_read, report.duplicate_rows_removed, report.null_rows_removed) == (6, 4, 1)


def test_bytes_land_unchanged(spark):
    contents = [b"", b"a\r\nb", b"\xff\x00\n", b"x\n" * 100_000]
    files, folder = landed(spark, *contents)
    for r in files.collect():
        with open(os.path.join(folder, r.rel), "rb") as f:
            assert f.read() == contents[r.object_id] and r.size_bytes == len(contents[r.object_id])


def test_files_are_judged_by_their_bytes(spark):
    # Made-up damage: bytes that are no UTF-8, in the header, far below it, or cut at the end.
    good = f"{HEADER}\n{ROW}\n".encode()
    files, folder = landed(
        spark, good, b"\xff" + good, good * 3000 + b"\xc3\x28\n", good + "é".encode()[:1], b"", b"\n" + good, HEADER.encode(), f"{HEADER}\r".encode()
    )
    got = {r.object_id: r.reason for r in verdicts(read_heads(files, folder)).collect()}
    assert got == dict(enumerate(["accepted", "unreadable", "unreadable", "unreadable", "empty", "missing_columns", "accepted", "accepted"]))


@pytest.mark.parametrize(
    "line, changed",
    [
        (ROW + ",surplus,,more", {}),
        (ROW.replace("Beauty", '""'), {3: ""}),
        (ROW.replace("Beauty", ""), {3: None}),
        (ROW.replace("Beauty", ' "" '), {3: ' "" '}),
        (ROW.replace("Beauty", '"a ""b"", c"'), {3: 'a "b", c'}),
        (ROW.replace("Beauty", " a\rb "), {3: " a\rb "}),
        (ROW.replace(",2,", ",two,"), {5: None}),
        (ROW.replace(",2,", ",2.5,"), {5: None}),
        (ROW.replace(",Card,3,4.5,180.0", ""), {8: None, 9: None, 10: None, 11: None}),
        (ROW.replace("Beauty", '"Beauty'), {3: '"Beauty,East,2,100.0,0.1,Card,3,4.5,180.0', **dict.fromkeys(range(4, 12))}),
    ],
)
def test_fields_of_a_line(spark, line, changed):
    expected = tuple(changed.get(i, v) for i, v in enumerate(CLEAN))
    got = rows_of(spark, f"{HEADER}\n{line}\n".encode(), f"{HEADER}\r\n\r\n{line}".encode()).select(*NAMES).collect()
    assert [tuple(r) for r in got] == [expected, expected]


def test_shuffled_headers_and_extra_columns(spark):
    rng = random.Random(7)
    contents, expected = [], []
    for i in range(6):
        header = [*NAMES, "note", "shop", "note", "region"]  # repeated names: the first counts
        keep = dict(zip(NAMES, CLEAN)) | {"order_id": i, "product_category": 'say "x", ' * i}
        first = header[:14]
        rng.shuffle(first)
        values = [keep.get(n, {"note": f"n{i}", "shop": ""}.get(n)) for n in first] + ["later", "later"]
        out = io.StringIO()
        writer = csv.writer(out, quoting=csv.QUOTE_ALL if i % 2 else csv.QUOTE_MINIMAL, lineterminator="\n")
        writer.writerows([first + header[14:], values])
        contents.append(out.getvalue().encode())
        shop = [("shop", "")] if i % 2 else []  # quoted empty text is a value
        empty = keep["product_category"] or (None if i % 2 == 0 else "")
        expected.append((*(keep | {"product_category": empty}).values(), sorted([("note", f"n{i}"), *shop])))
    got = [(*r[:12], sorted(tuple(e) for e in r.extra)) for r in rows_of(spark, *contents).select(*NAMES, "extra").collect()]
    assert sorted(got) == sorted(expected)


def test_first_copy_gives_the_extra_values(spark):
    line = lambda note, row=ROW: f"{row},{note}\n"
    header = f"{HEADER},note\n"
    second = ROW.replace("10001", "10002")
    files, folder = landed(
        spark,
        (HEADER.replace("region", "area") + ",note\n" + line("rejected")).encode(),
        (header + line("") + line("late") + line("b", second)).encode(),
        (header + line("later") + line("c", second) + line("b", second.replace("East", "West"))).encode(),
    )
    got = file_jobs.extra_columns_job(files, folder, Zones(tempfile.mkdtemp(prefix="zones-"))).collect()
    assert [tuple(r) for r in got] == [("note", "b", 2, 360.0)]


def test_same_result_as_from_the_tables(spark, sf001):
    ids = read_landing_files(spark, sf001).select("object_id")
    objects = read_landing_objects(spark, sf001).join(ids, "object_id", "left_semi")
    rows = read_order_rows(spark, sf001).join(ids, "object_id", "left_semi")
    tables = build(objects, rows)
    verdict = queries.validate_csv_files(spark, sf001)
    assert_same_rows(verdict.collect(), tables.verdicts.collect(), verdict.columns)
    assert_same_rows(queries.csv_landing_intake(spark, sf001).collect(), tables.clean.collect(), NAMES)
    assert_same_rows(queries.csv_landing_to_summary(spark, sf001).collect(), monthly_summary(tables.curated).collect())
