"""Every named query with a SQL statement returns the statement's rows, over
the regular tables and over the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import queries, sql_checks, streams
from tests.conftest import assert_same_rows, data_root, duck_for

NAMES = sorted(sql_checks.STATEMENTS)
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    folder = os.path.join(data_root(), request.param)
    con = duck_for(folder)
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, tables, name):
    folder, duck = tables
    fn = getattr(queries, name, None) or getattr(streams, name)
    df = fn(spark, folder)
    expected = duck.execute(sql_checks.STATEMENTS[name])
    expected_cols = [d[0] for d in expected.description]
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)
