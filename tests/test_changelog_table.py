"""The change-log target used by the streaming jobs."""

from __future__ import annotations

import os
import tempfile

from docshift.streaming.versioned import ChangeLogTable


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upserts_replays_and_compaction(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="docshift-changelog-"), "t")
    base = spark.createDataFrame([("1", "old"), ("2", "old")], "id string, v string")
    table = ChangeLogTable(spark, path, ["id"], base=base)
    table.upsert(spark.createDataFrame([("2", "a"), ("3", "b")], "id string, v string"), 0)
    table.upsert(spark.createDataFrame([("3", "c")], "id string, v string"), 1)
    table.upsert(spark.createDataFrame([("3", "c")], "id string, v string"), 1)  # replayed
    assert _rows(table.current()) == [("1", "old"), ("2", "a"), ("3", "c")]

    # a change set written without its commit marker is never read
    spark.createDataFrame([("1", "lost", 2)], "id string, v string, _batch long") \
        .write.parquet(os.path.join(path, "changes", "batch=2"))
    assert _rows(table.current()) == [("1", "old"), ("2", "a"), ("3", "c")]

    table.compact()
    after = ChangeLogTable(spark, path, ["id"])
    assert _rows(after.current()) == [("1", "old"), ("2", "a"), ("3", "c")]
    after.upsert(spark.createDataFrame([("1", "new")], "id string, v string"), 3)
    assert _rows(after.current()) == [("1", "new"), ("2", "a"), ("3", "c")]


def test_rows_with_an_order_win_by_it_in_any_batch_and_after_compaction(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="docshift-changelog-"), "t")
    base = spark.createDataFrame([("1", "old"), ("2", "old")], "id string, v string")
    table, schema = ChangeLogTable(spark, path, ["id"], base=base), "id string, v string, _order struct<at:int>"
    table.upsert(spark.createDataFrame([("2", "late", (5,)), ("3", "b", (1,))], schema), 0)
    table.upsert(spark.createDataFrame([("2", "early", (4,)), ("3", "c", (2,))], schema), 1)
    want = [("1", "old"), ("2", "late"), ("3", "c")]
    assert _rows(table.current()) == want
    table.compact()
    assert _rows(table.current()) == want
    table.upsert(spark.createDataFrame([("1", "new", (0,)), ("2", "earlier", (3,)), ("3", "d", (3,))], schema), 2)
    assert _rows(table.current()) == [("1", "new"), ("2", "late"), ("3", "d")]


def test_stream_compacts_on_schedule(spark):
    from docshift.streaming import jobs as stream_jobs

    root = tempfile.mkdtemp(prefix="docshift-stream-")
    landing = os.path.join(root, "landing")
    # made-up log lines arriving as three files
    for i in range(3):
        spark.createDataFrame(
            [("logs/migration-t-1.log", i * 10 + j, f"2026-05-01 00:00:0{j} INFO  [x] A:1 - "
              f"Partition {j} completed (COPY mode) with {j} rows") for j in range(3)],
            "run string, line_no long, line string").coalesce(1).write.mode("append").parquet(landing)
    done = stream_jobs.stream_log_diagnostics(spark, landing, os.path.join(root, "target"),
                                              os.path.join(root, "checkpoint"),
                                              files_per_trigger=1, compact_every=2)
    assert os.path.isdir(os.path.join(root, "target", "table", "base", "v=1"))
    row = done.table.current().first()
    assert (row.copy_completions, row.verdict) == (9, "PROGRESSING")
