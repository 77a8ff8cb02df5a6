"""Reports over the job's log files, read as a table of ``(run, line_no, line)`` rows.

``run`` is the log file name ``logs/migration-<table_name>-<run_id>.log``; lines follow
``yyyy-MM-dd HH:mm:ss LEVEL [thread] Class:line - message``, with unprefixed continuation
lines.  ``(run, line_no)`` identifies a line; a log table holds no row twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.functions.classify import ERROR_LINE_PREFIX, error_class, line_time
from docshift.operators.ledger import partition_counts

LOG_KEY = ["run", "line_no"]
_RUN_NAME = r"logs/migration-(.*)-(\d+)\.log$"
_THROUGHPUT_LINE = r"(?i)throughput.*rows/sec"
_THROUGHPUT_NUMBER = r"(?i)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)\s*rows/sec"
_START = r"Partition (\d+): Starting execution"
_DONE = r"Partition (\d+) completed"
_FAILED = r"Error executing partition (\d+):"


def run_table_name(run: Column) -> Column:
    """Target table of a log file name: the text between 'logs/migration-' and '-<run_id>.log'."""
    return F.regexp_extract(run, _RUN_NAME, 1)


def line_flags(logs: DataFrame) -> DataFrame:
    """Per line: the 0/1 indicators and the throughput value the diagnostics aggregate."""
    staged = logs.select("run", "line_no", "line", F.lower("line").alias("_low"),
                         F.col("line").rlike(_THROUGHPUT_LINE).alias("_tp"))
    line, low, is_tp = F.col("line"), F.col("_low"), F.col("_tp")
    number = F.regexp_extract(line, _THROUGHPUT_NUMBER, 1)

    def has(*needles: str):
        cond = None
        for n in needles:
            c = low.contains(n)
            cond = c if cond is None else (cond | c)
        return cond

    return staged.select(
        "run", "line_no",
        has("error", "failed", "exception").alias("is_error"),
        line.contains("completed (INSERT mode)").alias("is_insert"),
        line.contains("completed (COPY mode)").alias("is_copy"),
        has("snapshot too old").alias("is_snapshot"),
        has("serialization", "concurrent update").alias("is_serialization"),
        low.rlike(r"(?s)connection.*(timeout|refused)").alias("is_connection"),
        F.when(is_tp, F.col("line_no")).alias("tp_line_no"),
        F.when(is_tp & (number != ""), number.cast("double")).alias("tp_value"),
    )


def diagnostics_aggregates() -> list[Column]:
    """Per-run aggregates; all are mergeable, so they run map-side and in streaming state."""
    return [
        F.count_if("is_error").alias("error_lines"),
        F.count_if("is_insert").alias("insert_completions"),
        F.count_if("is_copy").alias("copy_completions"),
        F.count_if("is_snapshot").alias("snapshot_too_old"),
        F.count_if("is_serialization").alias("serialization_conflicts"),
        F.count_if("is_connection").alias("connection_errors"),
        F.max(F.when(F.col("tp_line_no").isNotNull(),
                     F.struct(F.col("tp_line_no"), F.col("tp_value")))).alias("_last_tp"),
    ]


def diagnostics_verdict(agg: DataFrame) -> DataFrame:
    done = F.col("insert_completions") + F.col("copy_completions")
    verdict = (F.when(done == 0, "NO_COMPLETIONS").when(done < 5, "FEW_COMPLETIONS")
               .when(F.col("error_lines") > 10, "HIGH_ERRORS").otherwise("PROGRESSING"))
    return agg.select("run", "error_lines", "insert_completions", "copy_completions",
                      "snapshot_too_old", "serialization_conflicts", "connection_errors",
                      F.col("_last_tp").getField("tp_value").alias("last_throughput"),
                      verdict.alias("verdict"))


def log_diagnostics(logs: DataFrame) -> DataFrame:
    """One row per log file: error classes, completions by mode, last throughput, verdict."""
    flags = line_flags(logs)
    return diagnostics_verdict(flags.groupBy("run").agg(*diagnostics_aggregates()))


def partition_durations(logs: DataFrame) -> DataFrame:
    """Each 'Partition N: Starting execution' line with how and when partition N next ended.

    The end is the first later line of the same run reporting 'Partition N completed' or
    'Error executing partition N:'.  The window runs per (run, N), a handful of lines.
    """
    line = F.col("line")
    found = logs.select("run", "line_no", line_time(line).alias("ts"),
                        F.regexp_extract(line, _START, 1).alias("_s"),
                        F.regexp_extract(line, _DONE, 1).alias("_d"),
                        F.regexp_extract(line, _FAILED, 1).alias("_f"))
    # one pass: each line yields its start and end events (usually none, at most three)
    kinds = [("_s", None), ("_d", "completed"), ("_f", "failed")]
    candidates = F.array(*[F.struct(F.when(F.col(c) != "", F.col(c).cast("int")).alias("n"),
                                    F.lit(outcome).cast("string").alias("outcome"))
                           for c, outcome in kinds])
    both = (found.select("run", "line_no", "ts",
                         F.explode(F.filter(candidates, lambda e: e["n"].isNotNull())).alias("e"))
            .select("run", F.col("e.n").alias("n"), "line_no", "ts", F.col("e.outcome").alias("outcome")))
    w = (Window.partitionBy("run", "n").orderBy("line_no")
         .rowsBetween(1, Window.unboundedFollowing))
    nxt = F.min(F.when(F.col("outcome").isNotNull(),
                       F.struct("line_no", "ts", "outcome"))).over(w)
    marked = both.withColumn("_end", nxt).filter(F.col("outcome").isNull())
    end = F.col("_end")
    seconds = F.when(end.isNotNull(),
                     (F.unix_seconds(end.getField("ts")) - F.unix_seconds(F.col("ts"))).cast("long"))
    return marked.select("run", F.col("n").cast("int").alias("partition_id"),
                         F.col("ts").alias("started"),
                         F.coalesce(end.getField("outcome"), F.lit("unfinished")).alias("outcome"),
                         seconds.alias("seconds"))


def slowest_partitions(durations: DataFrame, top: int = 10) -> DataFrame:
    """Per target table, the ``top`` longest finished partitions, ranked.

    Spark plans the rank-and-filter as a window group limit: each task keeps its ``top``
    rows per table before the shuffle, so a table with most of the runs is never sorted
    whole in one task.
    """
    finished = (durations.filter(F.col("outcome") != "unfinished")
                .filter(F.col("seconds").isNotNull())
                .withColumn("table_name", run_table_name(F.col("run"))))
    order = [F.col("seconds").desc(), F.col("run"), F.col("partition_id"), F.col("started")]
    ranked = finished.withColumn("rank", F.row_number().over(
        Window.partitionBy("table_name").orderBy(*order)))
    return ranked.filter(F.col("rank") <= top).select(
        "table_name", F.col("rank").cast("int").alias("rank"), "run", "partition_id", "seconds")


def daily_error_trend(logs: DataFrame) -> DataFrame:
    """ERROR lines per day and error class, with the number of runs they came from."""
    errors = logs.filter(F.col("line").rlike(ERROR_LINE_PREFIX))
    return (errors.select(F.try_to_timestamp(F.substring("line", 1, 10), F.lit("yyyy-MM-dd")).cast("date").alias("day"),
                          error_class(F.col("line")).alias("error_class"), "run")
            .groupBy("day", "error_class")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("run").alias("runs")))


def ledger_log_consistency(runs: DataFrame, parts: DataFrame, logs: DataFrame) -> DataFrame:
    """Per ledger run: PASS/FAIL partitions against the log's completions/failures."""
    counts = partition_counts(parts).select("table_name", "run_id", "passed", "failed")
    per_log = (logs
               .select("run",
                       (F.col("line").contains("completed (COPY mode)")
                        | F.col("line").contains("completed (INSERT mode)")).alias("c"),
                       F.col("line").contains("Error executing partition").alias("f"))
               .groupBy("run").agg(F.count_if("c").alias("log_completions"),
                                   F.count_if("f").alias("log_failures")))
    r = runs.select(
        "table_name", "run_id",
        F.concat(F.lit("logs/migration-"), F.col("table_name"), F.lit("-"),
                 F.col("run_id").cast("string"), F.lit(".log")).alias("run"))
    j = (r.join(counts, on=["table_name", "run_id"], how="left")
         .join(per_log.withColumn("has_log", F.lit(True)), on="run", how="left"))
    lp = F.coalesce(F.col("passed"), F.lit(0)).cast("long")
    lf = F.coalesce(F.col("failed"), F.lit(0)).cast("long")
    lc = F.coalesce(F.col("log_completions"), F.lit(0)).cast("long")
    lfl = F.coalesce(F.col("log_failures"), F.lit(0)).cast("long")
    has = F.coalesce(F.col("has_log"), F.lit(False))
    return j.select("table_name", "run_id", lp.alias("ledger_pass"), lf.alias("ledger_fail"),
                    lc.alias("log_completions"), lfl.alias("log_failures"), has.alias("has_log"),
                    (has & (lp == lc) & (lf == lfl)).alias("consistent"))
