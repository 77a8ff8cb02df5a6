"""Each query with reference SQL returns exactly the rows its SQL states."""

from __future__ import annotations

import os

import pytest

from docshift.plans import managed_queries, queries
from docshift.plans.reference_sql import REFERENCE_SQL
from tests.conftest import canonical_rows

QUERY_FUNCTIONS = {name: getattr(queries, name, None) or getattr(managed_queries, name) for name in REFERENCE_SQL}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder_name", os.environ.get("REFERENCE_SQL_FOLDERS", "sf0.01,odd").split(","))
def test_query_matches_reference_sql(spark, duck, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    result = QUERY_FUNCTIONS[name](spark, folder)
    columns = result.columns
    got = canonical_rows(result.collect(), columns)
    con = duck(folder)
    rel = con.sql(REFERENCE_SQL[name])
    want_rows = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    want = canonical_rows(want_rows, columns)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    mismatch = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatch, f"{name}: first differing rows {mismatch[:3]}"
