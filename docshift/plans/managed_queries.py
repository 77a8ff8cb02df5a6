"""Named jobs on tables that a ledger manages: resumes, appends, replaces and repairs over a folder of exports.

As in ``docshift.plans.queries``, each function takes a SparkSession and the folder with the Parquet tables, writes below a
fresh folder of the session's shared folder and returns what it reads back from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.functions.jsonkeys import parse_lines
from docshift.operators import ledger as ledger_ops, mapping, merge, profiles
from docshift.operators.repair import repair_rows, table_digest
from docshift.operators.typed_fields import typed_fields
from docshift.plans import table_loads
from docshift.plans.ledger_store import RunLedger
from docshift.plans.sinks import write_parquet
from docshift.session import new_run_folder
from docshift.sources import collection
from docshift.spec import SOURCE_SYSTEM, TRANSACTIONS_FLAT, utc_now

FLAT_COLUMNS = list(TRANSACTIONS_FLAT.output_columns())
PROFILE_COLUMNS = {"customer_id": ("customerId", "long"), "name": ("name", "string"), "email": ("email", "string"),
                   "balance": ("balance", "decimal(18,2)"), "created_at": ("createdAt", "timestamp"), "addresses": ("addresses", "json")}


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    docs = collection.scan_collection(spark, f"{folder}/txn_docs.parquet", schema=collection.TRANSACTIONS_SCHEMA)
    return mapping.flat_map(docs, TRANSACTIONS_FLAT, utc_now())


def _new_run(spark: SparkSession, name: str) -> tuple[str, str, RunLedger]:
    run = new_run_folder(spark, name)
    return run, os.path.join(run, "target"), RunLedger(spark, os.path.join(run, "ledger"))


def _report(spark: SparkSession, run: str, **counts: int) -> None:
    write_parquet(spark.createDataFrame([tuple(counts.values())], ", ".join(f"{c} long" for c in counts)), os.path.join(run, "report"))


def range_resume(spark: SparkSession, folder: str, table: str = "profiles_doc") -> DataFrame:
    """Finish the latest as-is load of the profiles, whose ledger keeps partitions as ranges of the key's text.

    Only documents in its unfinished ranges are loaded, each as its latest export, under a new run that
    registers the same ranges; rejected lines are kept with their reasons.
    """
    run, target, ledger = _new_run(spark, "range_resume")
    history = collection.read_table(spark, folder, "ledger_ranges").filter(F.col("table_name") == table)
    previous = history.agg(F.max("run_id")).first()[0] or 0
    unfinished = history.filter((F.col("run_id") == previous) & F.col("status").isin(*ledger_ops.PENDING))
    parts = [r.asDict() for r in unfinished.select("partition_id", "lower_bound", "upper_bound").orderBy("partition_id").collect()]
    lines = profiles.parsed_lines(collection.read_table(spark, folder, "profile_export"))
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    staged = os.path.join(run, "lines")  # the rejected part is the quarantine
    write_parquet(lines.select("file", "line_no", "line", "exported_at", "reason", "id", outcome.alias("outcome")), staged, partition_by=["outcome"])
    rows = profiles.latest_per_key(spark.read.parquet(staged).filter("outcome = 'accepted'"), SOURCE_SYSTEM)
    table_loads.resume_ranges(spark, rows, "id", target, ledger, table, previous, parts, previous + 1)
    number = F.col(table_loads.RANGE) if previous else F.lit(None).cast("int")
    return table_loads.read_table(spark, target, ledger, table, rows.schema).select(*rows.columns, number.alias("partition_id"))


def catch_up_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the transactions, then add the change batch's new documents and replace its known ones, in three runs.

    The second and third run touch only key ranges that receive rows.  ``written_by`` tells the run of each row.
    """
    run, target, ledger = _new_run(spark, "catch_up_load")
    table, rows = "transactions_flat", _flat(spark, folder).withColumn("written_by", F.lit("load"))
    table_loads.load_table(spark, rows, "id", target, ledger, table)
    delta = collection.read_table(spark, folder, "txn_delta")
    changes = mapping.flat_map(delta, TRANSACTIONS_FLAT, utc_now())
    exported = mapping.flat_map(delta, TRANSACTIONS_FLAT.with_fields(exportedAt="exportedAt"), utc_now())
    batch = merge.keep_one_per_key(exported, ["id"], ["exportedAt", "order_total", "status", "customer_id", "created_at"]).select(*changes.columns)
    added = table_loads.append_table(spark, batch.withColumn("written_by", F.lit("append")), "id", target, ledger, table, absent_only=True)
    current = lambda: table_loads.read_table(spark, target, ledger, table, rows.schema)
    new = current().filter(F.col(table_loads.RUN) == added.run_id).select("id")
    table_loads.merge_table(spark, batch.join(new, "id", "left_anti").withColumn("written_by", F.lit("replace")), "id", target, ledger, table)
    counts = {r.written_by: r["count"] for r in current().groupBy("written_by").count().collect()}
    _report(spark, run, appended=counts.get("append", 0), replaced=counts.get("replace", 0), untouched=counts.get("load", 0))
    return current().select(*rows.columns)


def load_by_creation_time(spark: SparkSession, folder: str) -> DataFrame:
    """Load the transactions in up to 16 ranges of their creation time, one after the other, oldest first.

    A load that stops leaves complete periods, and ``table_loads.resume_table`` goes on with the next one.
    """
    _, target, ledger = _new_run(spark, "load_by_creation_time")
    rows = _flat(spark, folder)
    table_loads.load_table(spark, rows, "id", target, ledger, "transactions_flat", partitions=16, commits=16, by="created_at")
    found = table_loads.read_table(spark, target, ledger, "transactions_flat", rows.schema)
    return found.select(*rows.columns, F.col(table_loads.RANGE).alias("partition_id"))


def repair_target(spark: SparkSession, folder: str) -> DataFrame:
    """The flat target in line with its source again: only rows that differ are taken from there.

    Rows that the source lacks move to a side table.  The result is checked against the source and the verdict
    recorded with the run.
    """
    run, out, ledger = _new_run(spark, "repair_target")
    source, table = _flat(spark, folder), "transactions_flat"
    target = collection.read_table(spark, folder, "target_txn").select(*source.columns)
    compare = ["customer_id", "order_total", "status", "created_at"]
    run_id = ledger.start_run(table, None, "REPAIR", 0, [{"partition_id": 0}])
    write_parquet(repair_rows(source, target, "id", compare), out, partition_by=["action"])
    schema = target.withColumn("action", F.lit("")).schema
    every = spark.read.schema(schema).parquet(out)
    repaired = every.filter("action <> 'removed'")
    counts = {r.action: r["count"] for r in every.groupBy("action").count().collect()}
    _report(spark, run, **{a: counts.get(a, 0) for a in ("kept", "updated", "inserted", "removed")})
    digests = [df.agg(table_digest(df, ["id", *compare]).alias("d")).first().d for df in (source, repaired)]
    ledger.record_validation(table, run_id, {"counts_match": digests[0].rows == digests[1].rows, "data_match": digests[0] == digests[1]})
    written = digests[1].rows
    ledger.mark_partitions(table, run_id, [{"partition_id": 0, "status": "PASS", "rows_written": written}], flush=False)
    ledger.end_run(table, run_id, "REPAIR", 0, {"rows_read": digests[0].rows, "rows_written": written, "partitions_completed": 1})
    return repaired


def migrate_profiles_flat(spark: SparkSession, folder: str) -> DataFrame:
    """The profile exports as a typed table: per key the latest document, each field in whatever form it came.

    Rejected lines are kept with file, line number and reason; a report tells for each column how many values had no
    form that it takes.
    """
    run, target, ledger = _new_run(spark, "migrate_profiles_flat")
    lines = parse_lines(collection.read_table(spark, folder, "profile_export"), keep_doc=True)
    names = list(PROFILE_COLUMNS)
    typed = typed_fields(lines, PROFILE_COLUMNS, ["file", "line_no", "exported_at", "reason", "id"])
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    write_parquet(typed.withColumn("outcome", outcome), os.path.join(run, "lines"), partition_by=["outcome"])
    accepted = spark.read.parquet(os.path.join(run, "lines")).filter("outcome = 'accepted'")
    latest = accepted.groupBy("id").agg(F.max_by(F.struct(*names, "lost"), F.struct(*profiles.ARRIVAL_ORDER)).alias("last")).select("id", "last.*")
    table_loads.load_table(spark, latest, "id", target, ledger, "profiles_flat", keys=accepted)
    rows = table_loads.read_table(spark, target, ledger, "profiles_flat", latest.schema)
    write_parquet(rows.select(F.explode("lost").alias("column")).groupBy("column").agg(F.count("*").alias("lost_values")), os.path.join(run, "losses"))
    return rows.select("id", *names)


def migration_progress(spark: SparkSession, folder: str) -> DataFrame:
    """For each migration, over all its resumes, whether its table is completely loaded and what is pending."""
    return ledger_ops.migration_progress(collection.read_table(spark, folder, "ledger_runs"), collection.read_table(spark, folder, "ledger_parts"))
