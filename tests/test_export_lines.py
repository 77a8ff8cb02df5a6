"""Export-line queries against a brute-force version written with Python's json module.

The brute force reads every line of the table on the test process and applies the key rules
literally; the Spark operators must agree with it line for line.
"""

from __future__ import annotations

import json
import os
import re

import duckdb
import pytest

from docshift.plans import queries as q

WS = " \t\n\r\f\x0b"


def _lines(folder):
    con = duckdb.connect()
    rows = con.sql(f"SELECT DISTINCT file, line_no, line, exported_at "
                   f"FROM read_parquet('{folder}/profile_export.parquet')").fetchall()
    return rows


def classify_line(line):
    """(reason, key_type, id, raw_form) for one line, by the documented rules."""
    text = line.strip(WS)
    if text == "":
        return "blank", None, None, None
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None, None, None
    if not isinstance(doc, dict):
        return "not_object", None, None, None
    if "_id" not in doc:
        return "missing_key", None, None, None
    key = doc["_id"]
    raw = json.dumps(key, separators=(",", ":"), ensure_ascii=False)
    if isinstance(key, bool) or key is None or isinstance(key, (list, float)):
        return "bad_key", None, None, None
    if isinstance(key, int):
        return None, "integer", str(key), raw
    if isinstance(key, str):
        return None, "string", key, raw
    if list(key) == ["$oid"] and isinstance(key["$oid"], str):
        return None, "objectid", key["$oid"].lower(), raw
    if list(key) == ["$numberLong"] and isinstance(key["$numberLong"], str):
        return None, "integer", key["$numberLong"], raw
    return None, "compound", _sorted_json(key), raw


def _reject_constant(name):
    raise ValueError(name)


def _sorted_json(value):
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


@pytest.fixture(scope="module",
                params=os.environ.get("EXPORT_LINE_FOLDERS", "sf0.01,odd").split(","))
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _json_type(value, _raw_values, _name, _text):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "number"
    if len(value) == 1 and next(iter(value)) in ("$oid", "$date", "$numberLong", "$numberDecimal"):
        return next(iter(value))[1:]
    return "object"


def test_inferred_schema_reads_every_object_line(spark, folder):
    objects = {}
    for f, n, line, _e in _lines(folder):
        reason = classify_line(line)[0]
        if reason in (None, "missing_key", "bad_key"):
            objects[(f, n)] = json.loads(line.strip(WS))
    df = q.infer_document_schema(spark, folder)
    fields = set().union(*[set(d) for d in objects.values()])
    assert set(df.columns) == {"file", "line_no"} | fields
    rows = {(r["file"], r["line_no"]): r for r in df.collect()}
    assert set(rows) == set(objects)
    text_fields = [f.name for f in df.schema.fields
                   if f.dataType.typeName() == "string" and f.name not in ("file",)]
    for pos, doc in objects.items():
        for name in text_fields:
            value = doc.get(name)
            got = rows[pos][name]
            if isinstance(value, str):
                assert got == value, (pos, name)
            elif value is None:
                assert got is None, (pos, name)
            elif isinstance(value, (dict, list)):
                assert json.loads(got) == value, (pos, name)
