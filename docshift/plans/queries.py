"""The named load, check and report jobs over a folder of collection exports and ledgers.

Each function takes a SparkSession and the folder holding the Parquet tables
(``txn_docs``, ``txn_delta``, ``target_txn``, ``profile_export``, ``ledger_runs``,
``ledger_parts``, ``job_logs``) and returns a DataFrame.  Jobs that write (targets, ledgers,
quarantines, exported files) write under a fresh folder inside the session's shared folder
and return what they read back from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.operators import encoding, logs as log_ops, mapping
from docshift.operators import merge, validate
from docshift.plans import table_loads
from docshift.plans.sinks import write_parquet, write_text_lines
from docshift.session import new_run_folder, path_exists
from docshift.sources import collection, documents
from docshift.spec import SOURCE_SYSTEM, TRANSACTIONS_FLAT, TRANSACTIONS_PAID, FlatSpec, utc_now

FLAT_COLUMNS = ["id", "customer_id", "order_total", "status", "created_at"]
COMPARE_COLUMNS = ["customer_id", "order_total", "status", "created_at"]
TARGET_COLUMNS = FLAT_COLUMNS + ["created_by", "migration_date", "source_system"]
DELTA_ORDER = ["exportedAt", "order_total", "status"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return collection.read_table(spark, folder, name)


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return collection.scan_collection(spark, f"{folder.rstrip('/')}/txn_docs.parquet",
                                      schema=collection.TRANSACTIONS_SCHEMA)


def _flat_source(spark: SparkSession, folder: str) -> DataFrame:
    """txn_docs under the flat mapping's five columns (no audit constants)."""
    docs = _docs(spark, folder)
    return mapping.cast_columns(
        docs.select(*[mapping.col_of(s).alias(t) for s, t in TRANSACTIONS_FLAT.renames.items()]),
        TRANSACTIONS_FLAT.casts)


def _flat_target(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "target_txn").select(*FLAT_COLUMNS)


def _target_with_audit(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "target_txn").select(*TARGET_COLUMNS)


def _read_back(spark: SparkSession, path: str, columns: list[str],
               schema: T.StructType | None = None) -> DataFrame:
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*columns)


# ----------------------------------------------------------------- whole jobs


def _resume_choice(runs: DataFrame, table_name: str) -> tuple[int, int]:
    """(previous run to resume, new run id): the latest crashed run of the table, else its
    latest run; the new id follows every id the table has used."""
    rows = (runs.filter(F.col("table_name") == table_name)
            .select("run_id", "status").collect())  # one row per run of one table
    if not rows:
        return 0, 1
    crashed = [r.run_id for r in rows if r.status == "STARTED"]
    prev = max(crashed) if crashed else max(r.run_id for r in rows)
    return prev, max(r.run_id for r in rows) + 1


RESUME_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("customer_id", T.LongType()),
    T.StructField("order_total", T.DecimalType(18, 2)), T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("created_by", T.StringType()),
    T.StructField("migration_date", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("partition_id", T.IntegerType())])


def _kept_batch(spark: SparkSession, folder: str, pick: str) -> tuple[DataFrame, DataFrame]:
    """(batch rows with exportedAt, one row per id by the pick rule)."""
    batch = _flat_with_export_time(_table(spark, folder, "txn_delta"))
    kept = merge.keep_one_per_key(batch, ["id"], DELTA_ORDER, pick=pick)
    return batch, kept


def _flat_with_export_time(delta: DataFrame) -> DataFrame:
    spec = FlatSpec(renames=dict(TRANSACTIONS_FLAT.renames, exportedAt="exportedAt"),
                    casts=TRANSACTIONS_FLAT.casts, constants=TRANSACTIONS_FLAT.constants)
    return mapping.flat_map(delta, spec, utc_now())


def upsert_delta_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace-mode load: batch rows replace target rows with the same id; new ids inserted.

    Written to a new table folder; inserted and replaced counts come from observed totals.
    """
    run = new_run_folder(spark, "upsert_delta_replace")
    _, kept = _kept_batch(spark, folder, "last")
    kept = kept.select(*TARGET_COLUMNS)
    target = _target_with_audit(spark, folder)
    obs = F.count(F.lit(1))
    k_obs, w_obs = Observation("kept"), Observation("written")
    kept_o = kept.observe(k_obs, obs.alias("kept"))
    merged = merge.replace_merge(target, kept_o, ["id"]).observe(w_obs, obs.alias("written"))
    out = os.path.join(run, "target")
    write_parquet(merged, out)
    t_rows = target.count()
    k, w = k_obs.get.get("kept", 0), w_obs.get.get("written", 0)
    replaced = t_rows + k - w
    write_parquet(spark.createDataFrame([(k - replaced, replaced)], "inserted long, replaced long"),
                  os.path.join(run, "report"))
    return _read_back(spark, out, TARGET_COLUMNS)


def insert_delta_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-if-absent load: existing target rows win; inserted and duplicates counted."""
    run = new_run_folder(spark, "insert_delta_if_absent")
    batch, kept = _kept_batch(spark, folder, "first")
    target = _target_with_audit(spark, folder)
    merged = merge.insert_if_absent(target, kept.select(*TARGET_COLUMNS), ["id"])
    out = os.path.join(run, "target")
    write_parquet(merged, out)
    written = spark.read.parquet(out).count()
    inserted = written - target.count()
    duplicates = batch.count() - inserted
    write_parquet(spark.createDataFrame([(inserted, duplicates)], "inserted long, duplicates long"),
                  os.path.join(run, "report"))
    return _read_back(spark, out, TARGET_COLUMNS)


# ----------------------------------------------------------------- encoding reports

def render_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the transactions as load text by its type, NULL kept distinct."""
    return encoding.render_text(_docs(spark, folder))


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """createdAt and updatedAt as ISO-8601 UTC text with the fewest exact fraction digits."""
    docs = _docs(spark, folder).select("_id", "createdAt", "updatedAt")
    return encoding.normalize_timestamps(docs)


def encode_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Binary payloads as padded Base64 text without line breaks."""
    return encoding.encode_binary(_docs(spark, folder).select("_id", "payload"))


def scrub_nul_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-level text column with U+0000 removed, which the target database rejects."""
    docs = _docs(spark, folder)
    return encoding.scrub_nul_columns(docs.select(*encoding.text_columns(docs)))


def export_copy_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Flat target rows as COPY CSV lines; also written as UTF-8 text files (LF, no header)."""
    run = new_run_folder(spark, "export_copy_csv")
    rows = mapping.flat_map(_docs(spark, folder), TRANSACTIONS_FLAT, utc_now())
    lines = encoding.export_copy_csv(rows, "id", TARGET_COLUMNS)
    path = os.path.join(run, "lines")
    write_parquet(lines, path)
    written = spark.read.parquet(path)
    write_text_lines(written, os.path.join(run, "copy"))
    return written


# ----------------------------------------------------------------- mapping reports

TRANSACTIONS_RENAMES = {"_id": "id", "customerId": "customer_id", "orderTotal": "order_total",
                        "createdAt": "created_at", "updatedAt": "createdAt"}
CAST_MAP = {"order_total": "DECIMAL(18,2)", "created_at": "DATE", "customer_id": "STRING",
            "note": "INT", "missing_col": "INT"}
CONSTANTS = {"created_by": "LOADER", "migration_date": "2024-12-16",
             "run_ref": "1702732800000", "code": "'007'", "is_migrated": "TRUE",
             "weight": "-1.50", "big": "99999999999999999999", "sci": "1e3",
             "loaded_at": "CURRENTTIMESTAMP"}


def flat_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Flat-mode renaming: each field renamed once by source name, others passed through in order."""
    return mapping.flat_rename(_docs(spark, folder), TRANSACTIONS_RENAMES)


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped columns cast by target name; malformed values become NULL and the row stays."""
    renamed = mapping.flat_rename(_docs(spark, folder), TRANSACTIONS_RENAMES)
    cast = mapping.cast_columns(renamed, CAST_MAP)
    return cast.select("id", "order_total", "created_at", "customer_id", "note")


def cast_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the flat cast map would turn into NULL, per column, before loading."""
    renamed = mapping.flat_rename(_docs(spark, folder), TRANSACTIONS_RENAMES)
    return mapping.cast_losses(renamed, CAST_MAP)


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The document key with typed audit constants and one load timestamp for the run."""
    docs = _docs(spark, folder).select("_id")
    return mapping.constant_columns(docs, CONSTANTS, utc_now())


def nested_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Nested array and object columns of the transactions as JSON text."""
    return mapping.nested_to_json(_docs(spark, folder).select("_id", "items", "shipping", "tags"))


def flat_with_remainder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed flat columns for mapped fields, all other fields together in one JSON column."""
    spec = FlatSpec(renames=TRANSACTIONS_FLAT.renames, casts=TRANSACTIONS_FLAT.casts)
    return mapping.flat_with_remainder(_docs(spark, folder), spec)


def scan_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The whole transactions export read with its declared schema, checked field by field."""
    return _docs(spark, folder)


def source_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose status is exactly PAID, filtered at the scan."""
    return collection.source_filter(_docs(spark, folder), F.col("status") == "PAID")


def source_project(spark: SparkSession, folder: str) -> DataFrame:
    """Only the key, customer and total, pruned at the scan."""
    return collection.source_project(_docs(spark, folder), ["_id", "customerId", "orderTotal"])


# ----------------------------------------------------------------- export keys

def infer_document_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that are JSON objects as typed rows under one schema inferred from all."""
    return documents.read_documents(_table(spark, folder, "profile_export"),
                                    keep=["file", "line_no"])


# ----------------------------------------------------------------- validation

def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Source and target row counts per key range, with a MATCH / SURPLUS / SHORTFALL verdict."""
    return validate.reconcile_counts(_docs(spark, folder), "_id",
                                     _table(spark, folder, "target_txn"), "id")


def checksum_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Order-independent row checksums of source and flat target per key range."""
    return validate.checksum_compare(_flat_source(spark, folder), _flat_target(spark, folder),
                                     "id", FLAT_COLUMNS)


def sampled_row_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between source and target on a deterministic sample of 1,000 keys."""
    return validate.sampled_row_diff(_flat_source(spark, folder), _flat_target(spark, folder),
                                     "id", COMPARE_COLUMNS, 1000)


def full_row_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Every key that is missing, extra or changed between source and target, with the columns."""
    return validate.row_diff(_flat_source(spark, folder), _flat_target(spark, folder),
                             "id", COMPARE_COLUMNS)


def key_sample(spark: SparkSession, folder: str, per_bucket: int = 100) -> DataFrame:
    """Per token bucket, the distinct keys with the smallest md5 of their key text."""
    delta = _table(spark, folder, "txn_delta")
    return validate.key_sample(delta, ["_id"], per_bucket)


def resolve_key(spark: SparkSession, folder: str) -> DataFrame:
    """The conflict key of each table, tested on the data for repeated and null keys."""
    tables = [("txn_docs", _docs(spark, folder), ["_id"]),
              ("txn_delta", _table(spark, folder, "txn_delta"), ["_id"]),
              ("target_txn", _table(spark, folder, "target_txn"), ["id"])]
    out = None
    for name, df, key in tables:
        prof = validate.key_profile(df, validate.resolve_key_columns(df.columns, key), name)
        out = prof if out is None else out.unionByName(prof)
    return out


def merge_preview(spark: SparkSession, folder: str) -> DataFrame:
    """What a replace-mode load of the change batch would do to each key: insert, update, unchanged."""
    batch = _flat_with_export_time(_table(spark, folder, "txn_delta"))
    kept = merge.keep_one_per_key(batch, ["id"], DELTA_ORDER, count_as="batch_rows")
    return merge.merge_actions(_flat_target(spark, folder), kept, ["id"], COMPARE_COLUMNS, ["batch_rows"])


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys repeated in the change batch: exact repeats versus competing versions."""
    return validate.duplicate_keys(_table(spark, folder, "txn_delta"), "_id",
                                   ["customerId", "orderTotal", "status", "createdAt", "updatedAt"],
                                   "exportedAt")


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows that arrive after a newer version of the same document was exported."""
    return validate.late_changes(_table(spark, folder, "txn_delta"), "_id", "exportedAt",
                                 "updatedAt")


def approx_distinct_keys_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Rows against a HyperLogLog estimate of distinct keys per key range."""
    return validate.approx_distinct_by_bucket(_table(spark, folder, "txn_delta"), "_id")


# ----------------------------------------------------------------- ledger and logs


def log_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: error classes, completions by mode, last throughput and a health verdict."""
    return log_ops.log_diagnostics(_table(spark, folder, "job_logs"))


def partition_durations(spark: SparkSession, folder: str) -> DataFrame:
    """How long each partition of each run took and how it ended, from the logs."""
    return log_ops.partition_durations(_table(spark, folder, "job_logs"))


def slowest_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten slowest finished partitions per target table."""
    return log_ops.slowest_partitions(log_ops.partition_durations(_table(spark, folder, "job_logs")))


def daily_error_trend(spark: SparkSession, folder: str) -> DataFrame:
    """ERROR log lines per day and cause across all runs."""
    return log_ops.daily_error_trend(_table(spark, folder, "job_logs"))


def ledger_log_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the ledger and the run logs agree on completed and failed partitions."""
    return log_ops.ledger_log_consistency(_table(spark, folder, "ledger_runs"),
                                          _table(spark, folder, "ledger_parts"),
                                          _table(spark, folder, "job_logs"))
