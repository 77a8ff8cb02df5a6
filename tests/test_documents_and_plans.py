"""Document rendering against a brute-force version, and the shape of the physical plans."""

from __future__ import annotations

import base64
import datetime as dt
import json

import duckdb
import pytest

from docshift.plans import queries as q

UTC = dt.timezone.utc


def _iso(ts):
    if ts is None:
        return None
    ts = ts.astimezone(UTC)
    text = ts.strftime("%Y-%m-%dT%H:%M:%S")
    if ts.microsecond == 0:
        return text + "Z"
    if ts.microsecond % 1000 == 0:
        return f"{text}.{ts.microsecond // 1000:03d}Z"
    return f"{text}.{ts.microsecond:06d}Z"


def _load_form(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value.replace("\x00", "")
    if isinstance(value, dt.datetime):
        return _iso(value)
    if isinstance(value, (bytes, bytearray)):
        return base64.b64encode(bytes(value)).decode()
    if isinstance(value, dict):
        return {k: _load_form(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_load_form(v) for v in value]
    return value


def _source_rows(folder):
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM read_parquet('{folder}/txn_docs.parquet')")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


@pytest.fixture(scope="module")
def source(sf_dir):
    return {r["_id"]: r for r in _source_rows(sf_dir)}


def test_nested_json_columns_match_brute_force(spark, sf_dir, source):
    for r in q.nested_to_json(spark, sf_dir).collect():
        row = source[r["_id"]]
        for c in ("items", "shipping", "tags"):
            want = _load_form(row[c])
            assert (None if r[c] is None else json.loads(r[c])) == want, (r["_id"], c)


def test_flat_with_remainder_matches_brute_force(spark, sf_dir, source):
    rest = ["currency", "updatedAt", "channel", "items", "shipping", "tags", "note", "payload",
            "legacy_ref"]
    for r in q.flat_with_remainder(spark, sf_dir).collect():
        row = source[r.id]
        assert json.loads(r.doc) == {k: _load_form(row[k]) for k in rest}, r.id


def test_render_text_matches_brute_force(spark, sf_dir, source):
    for r in q.render_text(spark, sf_dir).collect():
        row = source[r["_id"]]
        assert r.createdAt == _iso(row["createdAt"]) and r.updatedAt == _iso(row["updatedAt"])
        assert r.payload == (None if row["payload"] is None else base64.b64encode(row["payload"]).decode())
        assert r.customerId == (None if row["customerId"] is None else str(row["customerId"]))
        if row["orderTotal"] is not None:
            assert float(r.orderTotal) == row["orderTotal"]
            assert ("E" in r.orderTotal) == (not (1e-3 <= abs(row["orderTotal"]) < 1e7)
                                              and row["orderTotal"] != 0)
        assert r.note == row["note"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_source_filter_and_projection_reach_the_scan(spark, sf_dir):
    df = q.source_filter(spark, sf_dir).select("_id")
    text = _plan(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,PAID)]" in text
    assert "ReadSchema: struct<_id:string,status:string>" in text


@pytest.mark.parametrize("name", ["render_text", "nested_to_json", "flat_with_remainder",
                                  "normalize_timestamps", "encode_binary", "scrub_nul_text",
                                  "cast_columns", "constant_columns"])
def test_mapping_plans_have_no_shuffle_and_no_python(spark, sf_dir, name):
    text = _plan(getattr(q, name)(spark, sf_dir))
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_replace_merge_shuffles_only_on_the_key(spark, sf_dir):
    from docshift.operators import merge

    target = spark.read.parquet(f"{sf_dir}/target_txn.parquet")
    batch = spark.read.parquet(f"{sf_dir}/txn_delta.parquet").withColumnRenamed("_id", "id")
    kept = merge.keep_one_per_key(batch.select("id", "exportedAt", "status"), ["id"],
                                  ["exportedAt"], "last")
    plan = merge.replace_merge(target.select("id", "status"),
                               kept.select("id", "status"), ["id"])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text
    for line in text.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "hashpartitioning(id" in line


@pytest.mark.parametrize("name", ["key_sample", "slowest_partitions"])
def test_top_k_reports_limit_before_the_shuffle(spark, sf_dir, name):
    text = _plan(getattr(q, name)(spark, sf_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
