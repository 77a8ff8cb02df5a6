"""Operator semantics on small hand-built rows, including odd values."""

from __future__ import annotations

import base64
import datetime as dt
import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.functions.text import csv_field, iso_utc_text
from docshift.operators import encoding, mapping, merge
from docshift.spec import FlatSpec, SpecError, parse_constant

UTC = dt.timezone.utc


def _one(spark, expr, value, dtype):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("v", dtype)]))
    return df.select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("value, field", [
    (None, ""), ("", '""'), ("plain text", "plain text"), ("  ", '"  "'), (" x", '" x"'),
    ("x ", '"x "'), ("a,b", '"a,b"'), ('q"r', '"q""r"'), ("a\n", '"a\n"'), ("a\tb", '"a\tb"'),
    ("é", '"é"'), ("a\\b", "a\\b"), ("a\x00b", '"ab"'), ("\x00", '""'), ("NULL", "NULL"),
    ("\\N", "\\N"), ("1e3", "1e3"),
])
def test_csv_field(spark, value, field):
    assert _one(spark, csv_field, value, T.StringType()) == field


def _parse_csv_line(line):
    """A strict reader of the encoded form, used to check the round trip."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j] if j > i else None)
            i = j
        if i >= n:
            return fields
        i += 1


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=4))
def test_csv_round_trip(spark, values):
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(values))])
    df = spark.createDataFrame([tuple(values)], schema)
    line = encoding.export_copy_csv(df.withColumn("k", F.lit(1)), "k", df.columns).first().line
    expected = [None if v is None else v.replace("\x00", "") for v in values]
    assert _parse_csv_line(line) == expected


@pytest.mark.parametrize("ts, text", [
    (dt.datetime(2024, 1, 1, tzinfo=UTC), "2024-01-01T00:00:00Z"),
    (dt.datetime(2024, 1, 1, 0, 0, 7, 120000, tzinfo=UTC), "2024-01-01T00:00:07.120Z"),
    (dt.datetime(2024, 1, 1, 0, 0, 7, 123456, tzinfo=UTC), "2024-01-01T00:00:07.123456Z"),
    (dt.datetime(2024, 1, 1, 0, 0, 7, 1000, tzinfo=UTC), "2024-01-01T00:00:07.001Z"),
    (None, None),
])
def test_iso_utc_text(spark, ts, text):
    assert _one(spark, iso_utc_text, ts, T.TimestampType()) == text


def test_iso_utc_text_ignores_session_zone(spark):
    ts = dt.datetime(2024, 3, 10, 7, 30, 0, 5, tzinfo=UTC)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, iso_utc_text, ts, T.TimestampType()) == "2024-03-10T07:30:00.000005Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_render_text_by_type(spark):
    schema = T.StructType([
        T.StructField("d", T.DoubleType()), T.StructField("m", T.DecimalType(18, 2)),
        T.StructField("b", T.BinaryType()), T.StructField("a", T.ArrayType(T.IntegerType())),
        T.StructField("s", T.StructType([T.StructField("x", T.StringType())])),
        T.StructField("t", T.BooleanType())])
    df = spark.createDataFrame([(1e7, Decimal("1.5"), bytes([1, 2]), [1, 2], (None,), True),
                                (4.0, None, None, [], None, None)], schema)
    rows = encoding.render_text(df).collect()
    assert tuple(rows[0]) == ("1.0E7", "1.50", "AQI=", "[1,2]", '{"x":null}', "true")
    assert tuple(rows[1]) == ("4.0", None, None, "[]", None, None)


def test_base64_has_no_line_breaks(spark):
    payload = bytes(range(256)) * 2
    text = _one(spark, lambda c: encoding.base64_text(c), payload, T.BinaryType())
    assert "\n" not in text and base64.b64decode(text) == payload


@pytest.mark.parametrize("text, kind, value", [
    ("LOADER", "string", "LOADER"), ("2024-12-16", "string", "2024-12-16"),
    ("1702732800000", "bigint", 1702732800000), ("007", "bigint", 7), ("'007'", "string", "007"),
    ("-1.50", "double", -1.5), ("1e3", "string", "1e3"),
    ("99999999999999999999", "string", "99999999999999999999"), ("TRUE", "boolean", True),
    (" false ", "boolean", False), ('"quoted text"', "string", "quoted text"),
])
def test_parse_constant(text, kind, value):
    c = parse_constant("c", text)
    assert (c.spark_type, c.value) == (kind, value)


@pytest.mark.parametrize("text", ["CURRENTTIMESTAMP", "'current_timestamp'", "Current_Timestamp"])
def test_parse_constant_load_time(text):
    assert parse_constant("c", text).is_load_time


def test_constants_share_one_load_time_and_refuse_clashes(spark):
    df = spark.range(50).withColumnRenamed("id", "k")
    now = dt.datetime(2024, 1, 1, tzinfo=UTC)
    out = mapping.constant_columns(df, {"at": "CURRENT_TIMESTAMP", "n": "007"}, now)
    assert out.select("at").distinct().count() == 1
    with pytest.raises(SpecError):
        mapping.constant_columns(df, {"k": "1"}, now)


def test_flat_rename_once_and_refuse_duplicates(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = mapping.flat_rename(df, {"a": "b", "b": "c2"})
    assert out.columns == ["b", "c2", "c"] and tuple(out.first()) == (1, 2, 3)
    with pytest.raises(SpecError):
        mapping.flat_rename(df, {"a": "x", "b": "x"})
    with pytest.raises(SpecError):
        mapping.flat_rename(df, {"a": "c"})
    with pytest.raises(SpecError):
        mapping.flat_rename(df, {"zz": "a"})


def test_cast_columns_keeps_rows_with_bad_values(spark):
    df = spark.createDataFrame([(" 12 ", "1.9"), ("x", "+5"), (None, "99999999999")], "a string, b string")
    out = mapping.cast_columns(df, {"a": "INT", "b": "INT", "nope": "INT"}).collect()
    assert [tuple(r) for r in out] == [(12, None), (None, 5), (None, None)]


def test_document_keys(spark):
    # made-up export documents covering ObjectId, number, compound and nested keys
    schema = T.StructType([
        T.StructField("_id", T.StructType([T.StructField("b", T.StringType()),
                                            T.StructField("a", T.LongType())])),
        T.StructField("items", T.ArrayType(T.StructType([T.StructField("sku", T.StringType())]))),
        T.StructField("a.b", T.LongType())])
    df = spark.createDataFrame([(("x", 1), [("A\x00",)], 1)], schema)
    row = mapping.to_document_table(df).first()
    assert row.id == '{"a":1,"b":"x"}'
    assert json.loads(row.doc) == {"_id": {"b": "x", "a": 1}, "items": [{"sku": "A"}], "a.b": 1}


def _fixture_frames(spark):
    schema = "id string, v string, o int"
    target = spark.createDataFrame([("1", "old", 0), ("2", "old", 0)], schema)
    batch = spark.createDataFrame([("2", "a", 1), ("3", "b", 2), ("3", "c", 3)], schema)
    return target, batch


def test_write_modes(spark):
    target, batch = _fixture_frames(spark)
    last = merge.keep_one_per_key(batch, ["id"], ["o"], "last")
    first = merge.keep_one_per_key(batch, ["id"], ["o"], "first")
    replaced = merge.replace_merge(target, last, ["id"])
    assert sorted((r.id, r.v) for r in replaced.collect()) == [("1", "old"), ("2", "a"), ("3", "c")]
    inserted = merge.insert_if_absent(target, first, ["id"])
    assert sorted((r.id, r.v) for r in inserted.collect()) == [("1", "old"), ("2", "old"), ("3", "b")]
    conflicts = merge.key_conflicts(target, batch, ["id"])
    assert sorted(r.id for r in conflicts.collect()) == ["2", "3"]
    appended = merge.append_rows(target, batch)
    assert appended.count() == 5
    # loading the same batch again changes nothing
    again = merge.replace_merge(replaced, last, ["id"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, replaced.collect()))
    assert merge.insert_if_absent(inserted, first, ["id"]).count() == inserted.count()


def test_keep_one_per_key_nulls_lowest(spark):
    df = spark.createDataFrame([("k", None, "x"), ("k", 1, None), ("k", 1, "a")], "id string, o int, s string")
    assert merge.keep_one_per_key(df, ["id"], ["o", "s"], "last").first().s == "a"
    assert merge.keep_one_per_key(df, ["id"], ["o", "s"], "first").first().o is None


def test_flat_map_requires_fields(spark):
    df = spark.createDataFrame([("a",)], "_id string")
    spec = FlatSpec(renames={"_id": "id", "missing": "m"})
    with pytest.raises(SpecError, match="missing"):
        mapping.flat_map(df, spec, dt.datetime.now(UTC))


def test_scan_collection_names_missing_or_retyped_fields(spark, tmp_path):
    from docshift.sources.collection import TRANSACTIONS_SCHEMA, scan_collection

    missing = str(tmp_path / "missing")
    spark.createDataFrame([("a",)], "_id string").write.parquet(missing)
    with pytest.raises(SpecError, match="customerId"):
        scan_collection(spark, missing, schema=TRANSACTIONS_SCHEMA)
    retyped = str(tmp_path / "retyped")
    full = spark.createDataFrame([], TRANSACTIONS_SCHEMA).withColumn("orderTotal", F.lit("x"))
    full.write.parquet(retyped)
    with pytest.raises(SpecError, match="orderTotal"):
        scan_collection(spark, retyped, schema=TRANSACTIONS_SCHEMA)


def test_epoch_millis_render_like_instants(spark):
    df = spark.createDataFrame([(1704067207120, dt.datetime(2024, 1, 1, 0, 0, 7, 120000, tzinfo=UTC))],
                               "ms long, ts timestamp")
    row = encoding.normalize_timestamps(df, epoch_millis=["ms"]).first()
    assert row.ms == row.ts == "2024-01-01T00:00:07.120Z"


def test_parse_constants_from_delimited_settings():
    from docshift.spec import parse_constants

    parsed = parse_constants("created_by, run_ref ,flag", "LOADER,42,true")
    assert [(c.name, c.spark_type, c.value) for c in parsed] == [
        ("created_by", "string", "LOADER"), ("run_ref", "bigint", 42), ("flag", "boolean", True)]
    with pytest.raises(SpecError):
        parse_constants("a,b", "1")


def test_constant_columns_query(spark, sf_dir):
    from docshift.plans import queries as q

    df = q.constant_columns(spark, sf_dir)
    assert df.columns == ["_id", "created_by", "migration_date", "run_ref", "code", "is_migrated",
                          "weight", "big", "sci", "loaded_at"]
    values = df.drop("_id").distinct().collect()
    assert len(values) == 1
    v = values[0]
    assert (v.created_by, v.migration_date, v.run_ref, v.code, v.is_migrated, v.weight, v.big,
            v.sci) == ("LOADER", "2024-12-16", 1702732800000, "007", True, -1.5,
                       "99999999999999999999", "1e3")
    assert df.count() == spark.read.parquet(f"{sf_dir}/txn_docs.parquet").count()
