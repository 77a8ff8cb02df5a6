"""Streaming jobs: as-is profile loads, replace-mode delta upserts and live log diagnostics.

Each job reads a folder where Parquet files land (one file per arriving export, change batch
or log chunk) and writes the changed keys of each micro-batch to a change-log target in
``foreachBatch`` (see ``docshift.streaming.versioned``).
Loads keep no state: each micro-batch stores its winner per key with the columns that order it,
and readers take the greatest, so the result does not depend on how rows are split into
micro-batches.  Only the diagnostics keep counters per run in Spark's state store.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docshift.functions.jsonkeys import parse_lines
from docshift.operators import logs as log_ops
from docshift.operators.mapping import flat_map
from docshift.spec import FlatSpec
from docshift.streaming.versioned import ORDER, ChangeLogTable

PROFILE_EXPORT_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("exported_at", T.TimestampType())])

TXN_DELTA_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("customerId", T.LongType()),
    T.StructField("orderTotal", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("createdAt", T.TimestampType()), T.StructField("updatedAt", T.TimestampType()),
    T.StructField("exportedAt", T.TimestampType())])

JOB_LOG_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType())])


def _source(spark: SparkSession, landing: str, schema: T.StructType,
            files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_trigger))
            .parquet(landing))


@dataclass
class StreamRun:
    """The started queries and the target they keep current."""

    queries: list[StreamingQuery]
    table: ChangeLogTable


def _maybe_compact(table: ChangeLogTable, batch_id: int, every: int | None) -> None:
    """Fold the change sets into a new base after every ``every`` micro-batches; by default another job does."""
    if every and (batch_id + 1) % every == 0:
        table.compact()


def _run(query_builder, available_now: bool) -> StreamingQuery:
    q = query_builder.trigger(availableNow=True).start() if available_now \
        else query_builder.start()
    if available_now:
        q.awaitTermination()
    return q


def stream_profile_exports(spark: SparkSession, landing: str, target: str, checkpoint: str,
                           source_system: str, files_per_trigger: int = 100,
                           available_now: bool = True, compact_every: int | None = None) -> StreamRun:
    """Continuous as-is load: per key the last accepted line by (exported_at, file, line_no).

    Two queries over the landing folder, each with its own checkpoint: rejected lines go to
    a Parquet quarantine through the exactly-once file sink, and the last accepted line per key
    of each micro-batch is upserted into the target.
    """
    lines = _source(spark, landing, PROFILE_EXPORT_SCHEMA, files_per_trigger)
    parsed = parse_lines(lines).select("file", "line_no", "line", "exported_at", "reason", "id")
    quarantine = (parsed.filter(F.col("reason").isNotNull())
                  .select("file", "line_no", "reason", "line")
                  .writeStream.format("parquet").outputMode("append")
                  .option("path", os.path.join(target, "quarantine"))
                  .option("checkpointLocation", os.path.join(checkpoint, "quarantine")))
    accepted = parsed.filter(F.col("reason").isNull())
    table = ChangeLogTable(spark, os.path.join(target, "table"), ["id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        winners = batch.groupBy("id").agg(F.max(F.struct("exported_at", "file", "line_no", "line")).alias("w"))
        table.upsert(winners.select("id", F.col("w.line").alias("doc"), F.lit(source_system).alias("source_system"),
                                    F.struct("w.exported_at", "w.file", "w.line_no").alias(ORDER)), batch_id)
        _maybe_compact(table, batch_id, compact_every)

    loads = (accepted.writeStream.foreachBatch(sink)
             .option("checkpointLocation", os.path.join(checkpoint, "table")))
    return StreamRun([_run(quarantine, available_now), _run(loads, available_now)], table)


def stream_delta_upsert(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        base: DataFrame, spec: FlatSpec, load_time: datetime,
                        files_per_trigger: int = 100, available_now: bool = True,
                        compact_every: int | None = None) -> StreamRun:
    """Replace-mode upsert of a change stream into a copy of the flat target.

    Per id the row with the latest exportedAt wins (ties: greatest order_total, then status,
    nulls lowest) over the whole stream; each micro-batch upserts its own winners.
    """
    delta = _source(spark, landing, TXN_DELTA_SCHEMA, files_per_trigger)
    rows = flat_map(delta, FlatSpec(renames=dict(spec.renames, exportedAt="exportedAt"),
                                    casts=spec.casts, constants=spec.constants), load_time)
    columns = spec.output_columns()
    rest = [c for c in columns if c not in ("id", "order_total", "status")]
    table = ChangeLogTable(spark, os.path.join(target, "table"), ["id"], base=base)

    def sink(batch: DataFrame, batch_id: int) -> None:
        winners = batch.groupBy("id").agg(F.max(F.struct("exportedAt", "order_total", "status", *rest)).alias(ORDER))
        table.upsert(winners.select("id", *[F.col(f"{ORDER}.{c}").alias(c) for c in columns if c != "id"], ORDER), batch_id)
        _maybe_compact(table, batch_id, compact_every)

    builder = (rows.writeStream.foreachBatch(sink)
               .option("checkpointLocation", checkpoint))
    return StreamRun([_run(builder, available_now)], table)


def stream_log_diagnostics(spark: SparkSession, landing: str, target: str, checkpoint: str,
                           files_per_trigger: int = 100, available_now: bool = True,
                           compact_every: int | None = None) -> StreamRun:
    """Per-run log diagnostics kept current as log lines arrive.

    Each line arrives once (the checkpoint keeps a restart from reading a file again); the
    per-run counters and the last throughput line live in the aggregation state.
    """
    lines = _source(spark, landing, JOB_LOG_SCHEMA, files_per_trigger)
    flags = log_ops.line_flags(lines)
    agg = flags.groupBy("run").agg(*log_ops.diagnostics_aggregates())
    diagnostics = log_ops.diagnostics_verdict(agg)
    table = ChangeLogTable(spark, os.path.join(target, "table"), ["run"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)
        _maybe_compact(table, batch_id, compact_every)

    builder = (diagnostics.writeStream.outputMode("update").foreachBatch(sink)
               .option("checkpointLocation", checkpoint))
    return StreamRun([_run(builder, available_now)], table)
