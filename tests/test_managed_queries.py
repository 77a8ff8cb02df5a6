"""Jobs on profile exports against plain Python versions, and typed fields of invented documents."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from docshift.plans import managed_queries as m

UTC = dt.timezone.utc


class Number(str):
    """A JSON number as it was written."""


def _key(value):
    if isinstance(value, dict):
        if list(value) in (["$oid"], ["$numberLong"]) and type(value[list(value)[0]]) is str:
            text = value[list(value)[0]]
            return text.lower() if "$oid" in value else text
        return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    if isinstance(value, Number):
        return str(value) if re.fullmatch(r"-?\d+", value) else None
    return value if type(value) is str else None


def _latest(rows):
    """id -> (document, line) of the last accepted line."""
    found = {}
    for r in sorted(rows, key=lambda r: (r.exported_at, r.file, r.line_no)):
        try:
            doc = json.loads(r.line.strip(" \t\r\n\f\v"), parse_int=Number, parse_float=Number)
        except ValueError:
            continue
        if isinstance(doc, dict) and "_id" in doc:
            value = doc["_id"]
            plain = json.loads(r.line.strip(" \t\r\n\f\v"))["_id"]
            key = _key(plain) if isinstance(value, dict) else _key(value)
            if key is not None:
                found[key] = (doc, r.line)
    return found


def _typed(doc):
    def one(value, wrapper):
        return value[wrapper] if isinstance(value, dict) and list(value) == [wrapper] and type(value[wrapper]) is str else None

    def integer(value):
        text = value if isinstance(value, Number) else one(value, "$numberLong")
        return int(text) if text and re.fullmatch(r"-?\d+", text) and -2 ** 63 <= int(text) < 2 ** 63 else None

    def decimal(value):
        plain = one(value, "$numberDecimal") if isinstance(value, dict) else value if type(value) is str else None
        text = value if isinstance(value, Number) else plain if plain and re.fullmatch(r"-?\d+(\.\d+)?", plain) else None
        rounded = None if text is None else Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if rounded is not None and abs(rounded) < 10 ** 16 else None

    def instant(value):
        if not isinstance(value, dict) or list(value) != ["$date"]:
            return None
        inner = value["$date"]
        if type(inner) is str:
            try:
                at = dt.datetime.fromisoformat(inner)
            except ValueError:
                return None
            return at if at.tzinfo else at.replace(tzinfo=UTC)
        millis = integer(inner)
        return None if millis is None else dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=millis)

    text = lambda value: str(value) if type(value) is str else None
    return (integer(doc.get("customerId")), text(doc.get("name")), text(doc.get("email")), decimal(doc.get("balance")), instant(doc.get("createdAt")),
            doc["addresses"] if isinstance(doc.get("addresses"), list) else None)


def _seconds(row):
    """A comparable row: instants as microseconds, JSON parsed."""
    return tuple(v if not isinstance(v, dt.datetime) else round(v.timestamp() * 1_000_000) for v in row)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_profiles_get_typed_columns(spark, data_root, name):
    folder = f"{data_root}/{name}"
    want = {k: _seconds(_typed(doc)) for k, (doc, _) in _latest(spark.read.parquet(f"{folder}/profile_export.parquet").collect()).items()}
    found = m.migrate_profiles_flat(spark, folder).collect()
    parsed = {r.id: _seconds((*r[1:6], None if r.addresses is None else json.loads(r.addresses, parse_int=Number, parse_float=Number))) for r in found}
    assert len(found) == len(want) and parsed == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_range_resume_loads_the_unfinished_ranges(spark, data_root, name):
    folder = f"{data_root}/{name}"
    ranges = [r for r in spark.read.parquet(f"{folder}/ledger_ranges.parquet").collect() if r.table_name == "profiles_doc"]
    last = max((r.run_id for r in ranges), default=None)
    pending = [r for r in ranges if r.run_id == last and r.status != "PASS"]
    want = []
    for key, (_, line) in _latest(spark.read.parquet(f"{folder}/profile_export.parquet").collect()).items():
        parts = [p.partition_id for p in pending if (p.lower_bound or "") <= key and (p.upper_bound is None or key < p.upper_bound)]
        if parts or last is None:
            want.append((key, line, "DOCSTORE_PROD", min(parts, default=None)))
    assert sorted(map(tuple, m.range_resume(spark, folder).collect())) == sorted(want)
