"""COPY lines and order-independent checksums against a brute-force Python encoder."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from docshift.plans import queries as q

UTC = dt.timezone.utc


def _field(value):
    if value is None:
        return ""
    if value == "":
        return '""'
    if re.search(r'[,"]|[^\x20-\x7e]', value) or value.startswith(" ") or value.endswith(" "):
        return '"' + value.replace('"', '""').replace("\x00", "") + '"'
    return value


def _iso(ts):
    ts = ts.astimezone(UTC)
    text = ts.strftime("%Y-%m-%dT%H:%M:%S")
    if ts.microsecond == 0:
        return text + "Z"
    if ts.microsecond % 1000 == 0:
        return f"{text}.{ts.microsecond // 1000:03d}Z"
    return f"{text}.{ts.microsecond:06d}Z"


def _total(x):
    if x is None:
        return None
    d = Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None if abs(d) >= Decimal(10) ** 16 else d


def _text(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return _iso(v)
    return str(v)


def _line(values):
    return ",".join(_field(_text(v)) for v in values)


def _rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.sql(sql.format(folder=folder)).fetchall()


def test_copy_lines_match_brute_force(spark, sf_dir):
    src = _rows(sf_dir, "SELECT _id, customerId, orderTotal, status, createdAt "
                        "FROM read_parquet('{folder}/txn_docs.parquet')")
    want = {r[0]: _line([r[0], r[1], _total(r[2]), r[3], r[4], "LOADER", "2024-12-16",
                         "DOCSTORE_PROD"]) for r in src}
    got = {r.id: r.line for r in q.export_copy_csv(spark, sf_dir).collect()}
    assert got == want


def _bucket(key):
    if key is not None and re.fullmatch(r"[0-9a-fA-F]{24}", key):
        return int(key[:8], 16) * 16 // 2 ** 32
    return -1


def _digest(line):
    return int(hashlib.md5(line.encode("utf-8")).hexdigest()[:15], 16)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_checksums_match_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    src = _rows(folder, "SELECT _id, customerId, orderTotal, status, createdAt "
                        "FROM read_parquet('{folder}/txn_docs.parquet')")
    tgt = _rows(folder, "SELECT id, customer_id, order_total, status, created_at "
                        "FROM read_parquet('{folder}/target_txn.parquet')")
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for r in src:
        s = sums[_bucket(r[0])]
        s[0] += 1
        s[2] += _digest(_line([r[0], r[1], _total(r[2]), r[3], r[4]]))
    for r in tgt:
        s = sums[_bucket(r[0])]
        s[1] += 1
        s[3] += _digest(_line([r[0], r[1], r[2], r[3], r[4]]))
    want = sorted((b, sr, tr, ss, ts, sr == tr and ss == ts) for b, (sr, tr, ss, ts) in sums.items())
    got = sorted((r.bucket, r.source_rows, r.target_rows, int(r.source_sum), int(r.target_sum),
                  r.match) for r in q.checksum_compare(spark, folder).collect())
    assert got == want


def test_checksums_ignore_order_and_partitioning_but_catch_one_cell(spark, sf_dir):
    from pyspark.sql import functions as F

    from docshift.operators import validate

    source = q._flat_source(spark, sf_dir)
    reshuffled = source.repartition(7, "status").orderBy(F.rand(3))
    same = validate.checksum_compare(source, reshuffled, "id", q.FLAT_COLUMNS).collect()
    assert all(r.match for r in same)
    first_id = source.agg(F.min("id")).first()[0]
    changed = source.withColumn(
        "status", F.when(F.col("id") == first_id, F.concat(F.coalesce("status", F.lit("")), F.lit("x")))
        .otherwise(F.col("status")))
    diff = validate.checksum_compare(source, changed, "id", q.FLAT_COLUMNS).collect()
    assert sum(not r.match for r in diff) == 1
