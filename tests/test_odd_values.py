"""Values that are rare in exports and logs but must not stop a report or change a key (all made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from docshift.functions.text import iso_utc_text
from docshift.operators import logs
from docshift.sources.documents import read_documents


def test_fields_named_like_types(spark):
    rows = read_documents(spark.createDataFrame([('{"VARIANT": 1, "VOID": "x", "n": null}',)], "line string"))
    assert rows.columns == ["VARIANT", "VOID", "n"] and tuple(rows.first()) == (1, "x", None)


def test_utc_text_in_the_missing_hour_of_another_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp()
        frame = spark.createDataFrame([(int(seconds * 1e6) + m,) for m in (0, 120_000, 7)], "m long")
        texts = [r[0] for r in frame.select(iso_utc_text(F.timestamp_micros("m"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert texts == ["2024-03-10T02:30:00Z", "2024-03-10T02:30:00.120Z", "2024-03-10T02:30:00.000007Z"]
