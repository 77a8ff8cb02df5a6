"""Tables that a ledger manages: full loads, resumes, appends and keyed merges of any mapping.

A table is cut into ranges of its key, or of another field such as a time.  Every run writes below a folder of
its own and nothing is overwritten: the ledger says which run's files a range consists of.

* A load replaces the table.  Each of its ranges counts as soon as it is marked PASS, so after a crash a resume
  adds only the missing ones.
* An append or a merge counts as a whole once its run has ended.  A merge rewrites the ranges that receive rows.

Each write takes row counts and an order-independent checksum on the way and compares them with what the
files hold afterwards, so a lost, repeated or changed row fails the run without another scan of the source.
"""

from __future__ import annotations

from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.functions.keys import bound_literal, in_range, range_number
from docshift.operators.mapping import col_of
from docshift.operators.merge import insert_if_absent, replace_merge
from docshift.plans.jobs import LoadReport
from docshift.plans.ledger_store import LedgerError, RunLedger
from docshift.plans.sinks import write_parquet
from docshift.session import path_exists
from docshift.sources.partitioning import sample_bounds

RUN, RANGE = "_run_id", "_partition_id"  # columns that the loads add; rows may not have them
WHOLE = ("APPEND", "MERGE")  # run types that count only once they have ended
PART = ("partition_id", "lower_bound", "upper_bound", "range_column")


class LoadMismatch(RuntimeError):
    """The files of a load don't hold the rows that were written."""


def load_table(spark: SparkSession, rows: DataFrame, key: str, target_path: str, ledger: RunLedger,
               table_name: str, run_id: int | None = None, partitions: int = 16, commits: int = 1,
               rejects_path: str | None = None, restart: bool = False,
               keys: DataFrame | None = None, by: str | None = None) -> LoadReport:
    """Replace the contents of a table with ``rows``, in ``partitions`` ranges.

    Rows without a key are counted as rejected and go to ``rejects_path`` if that is given.  The ranges are
    written in ``commits`` steps, lowest first; each step reads ``rows`` again, so several pay off only if the source
    can skip what a step doesn't need.  ``by`` names the field to cut into ranges, else the key; rows without it
    come first.  ``keys`` may name a cheaper table to sample from.  While the table's latest load is unfinished,
    only ``restart=True`` empties the table; otherwise it is to be resumed.
    """
    _check_columns(rows, key, by)
    if not restart and pending_parts(ledger, table_name):
        raise LedgerError(f"{table_name} has an unfinished run: resume it, or restart to empty the table")
    bounds = [None, *dict.fromkeys(sample_bounds(rows if keys is None else keys, key, partitions, by=by).bounds), None]
    parts = [{"partition_id": i, "lower_bound": low, "upper_bound": high}
             for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
    parts = [p | {"range_column": by or key} for p in parts]
    run_id = _start(ledger, table_name, run_id, "MIGRATE", 0, parts)
    return _load(spark, rows, key, target_path, ledger, table_name, run_id, "MIGRATE", 0, parts, commits, rejects_path)


def resume_table(spark: SparkSession, rows: DataFrame, key: str, target_path: str, ledger: RunLedger,
                 table_name: str, run_id: int | None = None, commits: int = 1, rejects_path: str | None = None) -> LoadReport:
    """Load the ranges that the table's latest load left unfinished; ``rows`` is the whole mapped source."""
    _check_columns(rows, key, None)
    previous = _latest_load(ledger, table_name)
    if previous is None:
        raise LedgerError(f"{table_name} has no run to resume")
    parts = pending_parts(ledger, table_name)
    run_id = _start(ledger, table_name, run_id, "RESUME", previous, parts)
    return _load(spark, rows, key, target_path, ledger, table_name, run_id, "RESUME", previous, parts, commits, rejects_path)


def resume_ranges(spark: SparkSession, rows: DataFrame, key: str, target_path: str, ledger: RunLedger, table_name: str,
                  previous: int, parts: list[dict], run_id: int, rejects_path: str | None = None) -> LoadReport:
    """Load the key ranges ``parts`` that run ``previous`` of another ledger left unfinished.

    ``parts`` have partition_id, lower_bound and upper_bound and may overlap: a key goes to the lowest partition that
    holds it.  Their ids and bounds are registered again.  Without a previous run (0), all rows are loaded as one range.
    """
    _check_columns(rows, key, None)
    parts = [p | {"range_column": key} for p in (parts if previous else [{"partition_id": 0, "lower_bound": None, "upper_bound": None}])]
    run_id = _start(ledger, table_name, run_id, "RESUME", previous, parts)
    return _load(spark, rows, key, target_path, ledger, table_name, run_id, "RESUME", previous, parts, 1, rejects_path)


def append_table(spark: SparkSession, rows: DataFrame, key: str, target_path: str, ledger: RunLedger, table_name: str,
                 run_id: int | None = None, absent_only: bool = False) -> LoadReport:
    """Add ``rows`` to a loaded table, all of them or with ``absent_only`` those whose key it lacks (one row per key).

    The files that are there stay as they are, and the new rows appear together when the run ends.
    """
    return _change(spark, rows, key, target_path, ledger, table_name, run_id, "APPEND", absent_only)


def merge_table(spark: SparkSession, rows: DataFrame, key: str, target_path: str, ledger: RunLedger, table_name: str,
                run_id: int | None = None) -> LoadReport:
    """Put ``rows`` (one per key) in place of a loaded table's rows with the same keys, and add new keys.

    Only the key ranges that receive rows are read and written again; they change together when the run ends.
    """
    return _change(spark, rows, key, target_path, ledger, table_name, run_id, "MERGE", False)


def pending_parts(ledger: RunLedger, table_name: str) -> list[dict]:
    """The ranges that the table's latest load hasn't loaded, one row for each; a run has tens to thousands."""
    run_id = _latest_load(ledger, table_name)
    if run_id is None:
        return []
    rows = ledger.parts().filter((F.col("table_name") == table_name) & (F.col("run_id") == run_id) & (F.col("status") != "PASS"))
    return [r.asDict() for r in rows.select(*PART).orderBy("partition_id").collect()]


def read_table(spark: SparkSession, target_path: str, ledger: RunLedger, table_name: str, schema: T.StructType,
               ranges: list[int] | None = None) -> DataFrame:
    """The table's current rows, or those of some ``ranges``, with the run and range that wrote them (``RUN``, ``RANGE``)."""
    full = T.StructType([*schema.fields, T.StructField(RUN, T.LongType()), T.StructField(RANGE, T.IntegerType())])
    by_run: dict[int, list[int]] = {}
    for part, runs in _contents(ledger, table_name).items():
        for run in runs if ranges is None or part in ranges else ():
            by_run.setdefault(run, []).append(part)
    if not by_run or not path_exists(spark, target_path):
        return spark.createDataFrame([], full)
    current: Column = F.lit(False)
    for run, parts in by_run.items():
        current = current | ((F.col(RUN) == run) & F.col(RANGE).isin(parts))
    return spark.read.schema(full).parquet(target_path).filter(current)


def _contents(ledger: RunLedger, table_name: str) -> dict[int, list[int]]:
    """For each range, the runs whose files make it up."""
    runs = ledger.runs().filter(F.col("table_name") == table_name).select("run_id", "run_type", "status").orderBy("run_id").collect()
    done = (ledger.parts().filter((F.col("table_name") == table_name) & (F.col("status") == "PASS"))
            .groupBy("run_id").agg(F.collect_list("partition_id").alias("parts")).collect())
    parts, current = {r.run_id: r.parts for r in done}, {}
    for run in runs:
        if run.run_type == "MIGRATE":
            current = {}
        if run.run_type in WHOLE and run.status != "ENDED":
            continue
        for part in parts.get(run.run_id, ()):
            current[part] = [run.run_id] if run.run_type == "MERGE" else [*current.get(part, ()), run.run_id]
    return current


def _latest_load(ledger: RunLedger, table_name: str) -> int | None:
    loads = ledger.runs().filter((F.col("table_name") == table_name) & ~F.col("run_type").isin(*WHOLE))
    return loads.agg(F.max("run_id")).first()[0]


def _check_columns(rows: DataFrame, key: str, by: str | None) -> None:
    taken = {RUN.lower(), RANGE.lower()} & {c.lower() for c in rows.columns}
    if taken:
        raise LedgerError(f"the loads use columns of these names themselves: {sorted(taken)}")
    missing = [c for c in (key, by) if c and c not in rows.columns]
    if missing:
        raise LedgerError(f"no such column: {missing[0]}")


def _start(ledger: RunLedger, table_name: str, run_id: int | None, run_type: str, previous: int, parts: list[dict]) -> int:
    latest = ledger.latest_run(table_name)
    if run_id is not None and latest is not None and run_id <= latest:
        raise LedgerError(f"run id {run_id} of {table_name} is used or older than run {latest}")
    return ledger.start_run(table_name, run_id, run_type, previous, parts)


def _numbered(rows: DataFrame, parts: list[dict]) -> DataFrame:
    """``rows`` with the number of their range, without the rows of other ranges; nulls are in an open first range."""
    if not parts:
        return rows.filter("false").withColumn(RANGE, F.lit(0))
    column = parts[0]["range_column"]
    value, kind = col_of(column), rows.schema[column].dataType
    literal = lambda bound: bound_literal(bound, kind)
    cuts = [None, *sorted({b for p in parts for b in (p["lower_bound"], p["upper_bound"]) if b is not None}, key=_order(kind))]
    place = {b: i for i, b in enumerate(cuts)}
    opening, closing, number = {}, {}, {}
    for p in parts:
        opening.setdefault(place[p["lower_bound"]], []).append(p["partition_id"])
        closing.setdefault(place[p["upper_bound"]] or len(cuts), set()).add(p["partition_id"])
    open_parts: list[int] = []  # a heap; ranges may overlap, and the lowest partition takes what they share
    closed: set[int] = set()
    for i in range(len(cuts)):
        closed |= closing.get(i, set())
        for part in opening.get(i, ()):
            heappush(open_parts, part)
        while open_parts and open_parts[0] in closed:
            heappop(open_parts)
        number[i] = open_parts[0] if open_parts else None
    here = range_number(value, [(cuts[i], part) for i, part in number.items()], literal)
    tagged = F.when(value.isNull(), F.lit(number[0])).otherwise(here).cast("int")
    if None not in number.values():
        return rows.withColumn(RANGE, tagged)
    wanted = in_range(value, [(cuts[i], cuts[i + 1] if i + 1 < len(cuts) else None) for i, part in number.items() if part is not None], literal)
    return rows.filter(wanted if number[0] is None else wanted | value.isNull()).withColumn(RANGE, tagged)


def _order(kind: T.DataType):
    return (lambda bound: bound) if isinstance(kind, (T.StringType, T.DateType)) else float if isinstance(kind, T.FractionalType) else int


def _checksum(columns: list[str], schema: T.StructType, counted: Column) -> Column:
    """The sum of a hash of every ``counted`` row, whatever their order; maps are hashed as JSON."""
    plain = [F.to_json(col_of(c)) if "map<" in schema[c].dataType.simpleString() else col_of(c) for c in columns]
    return F.coalesce(F.sum(F.when(counted, F.xxhash64(*plain).cast("decimal(20,0)"))).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))


def _write(spark: SparkSession, rows: DataFrame, key: str, target_path: str, run_id: int, ranges: list[int]) -> tuple[dict[int, int], int, int]:
    """Write numbered ``rows`` and compare the files with them: (rows in each of ``ranges``, rows read, those without a key)."""
    columns = [c for c in rows.columns if c != RANGE]
    keyed, seen = col_of(key).isNotNull(), Observation()
    # observed behind the shuffle: only there is every row counted once if an executor is lost
    dealt = rows.hint("rebalance", F.col(RANGE)).observe(
        seen, F.count_if(keyed).alias("rows"), F.count_if(~keyed).alias("rejected"),
        _checksum(columns, rows.schema, keyed).alias("checksum"))
    folder = f"{target_path.rstrip('/')}/{RUN}={run_id}"
    write_parquet(dealt.filter(keyed), folder, mode="append", partition_by=[RANGE])
    stored = spark.read.schema(T.StructType([*(rows.schema[c] for c in columns), T.StructField(RANGE, T.IntegerType())])).parquet(folder)
    found = (stored.filter(F.col(RANGE).isin(ranges)).groupBy(RANGE)
             .agg(F.count("*").alias("rows"), _checksum(columns, rows.schema, F.lit(True)).alias("checksum")).collect())
    counts, total = dict.fromkeys(ranges, 0) | {r[RANGE]: r.rows for r in found}, seen.get
    if (total["rows"], total["checksum"]) != (sum(counts.values()), sum(r.checksum for r in found)):
        raise LoadMismatch(f"run {run_id} wrote {total['rows']} rows, its files hold {sum(counts.values())}"
                           + " with other values" * (total["rows"] == sum(counts.values())))
    return counts, total["rows"] + total["rejected"], total["rejected"]


def _load(spark: SparkSession, rows: DataFrame, key: str, target_path: str, ledger: RunLedger, table_name: str, run_id: int,
          run_type: str, previous: int, parts: list[dict], commits: int, rejects_path: str | None) -> LoadReport:
    report = LoadReport(table_name, run_id, target_path, rejects_path)
    size = max(1, -(-len(parts) // commits))
    group: list[dict] = []
    try:
        for group in [parts[i:i + size] for i in range(0, len(parts), size)]:
            ids = [p["partition_id"] for p in group]
            counts, read, rejected = _write(spark, _numbered(rows, group), key, target_path, run_id, ids)
            report.rows_read += read
            report.rows_rejected += rejected
            report.partition_rows |= counts
            report.partitions_completed += len(group)
            ledger.mark_partitions(table_name, run_id, [dict(p, status="PASS", rows_written=counts[p["partition_id"]]) for p in group],
                                   flush=len(group) < len(parts))
        if rejects_path and report.rows_rejected:
            lost = _numbered(rows, parts).drop(RANGE).filter(col_of(key).isNull())
            write_parquet(lost.withColumn("reject_reason", F.lit("null_key")), rejects_path, mode="append")
    except Exception as error:
        left = [p for p in parts if p["partition_id"] not in report.partition_rows]
        failed = {p["partition_id"] for p in group}
        ledger.mark_partitions(table_name, run_id, [dict(p, status="FAIL" if p["partition_id"] in failed else "NOT_STARTED",
                                                         message=str(error) if p["partition_id"] in failed else None) for p in left], flush=False)
        report.partitions_failed = len(left)
        _close(ledger, report, run_type, previous, str(error))
        raise
    _close(ledger, report, run_type, previous, None)
    return report


def _change(spark: SparkSession, rows: DataFrame, key: str, target_path: str, ledger: RunLedger, table_name: str,
            run_id: int | None, run_type: str, absent_only: bool) -> LoadReport:
    _check_columns(rows, key, None)
    base = _latest_load(ledger, table_name)
    if base is None or pending_parts(ledger, table_name):
        raise LedgerError(f"{table_name} isn't completely loaded: load or resume it first")
    every = _ranges(ledger, table_name)
    if every[0]["range_column"] != key and (absent_only or run_type == "MERGE"):
        raise LedgerError(f"{table_name} is cut into ranges of {every[0]['range_column']}, so a merge can't find its keys")
    tagged = _numbered(rows, every)
    touched = {r[RANGE] for r in tagged.filter(col_of(key).isNotNull()).select(RANGE).distinct().collect()}  # one row for each range
    parts = [p for p in every if p["partition_id"] in touched]
    run_id = _start(ledger, table_name, run_id, run_type, base, parts)
    report = LoadReport(table_name, run_id, target_path, None)
    try:
        if run_type == "MERGE" or absent_only:
            current = read_table(spark, target_path, ledger, table_name, rows.schema, sorted(touched)).drop(RUN)
            tagged = (replace_merge(current, tagged.filter(col_of(key).isNotNull()), [key]) if run_type == "MERGE"
                      else tagged.join(current.select(key), key, "left_anti").select(*tagged.columns))
        if parts:
            report.partition_rows, report.rows_read, report.rows_rejected = _write(spark, tagged, key, target_path, run_id, sorted(touched))
        report.partitions_completed = len(parts)
        ledger.mark_partitions(table_name, run_id, [dict(p, status="PASS", rows_written=report.partition_rows[p["partition_id"]]) for p in parts],
                               flush=False)
    except Exception as error:
        report.partitions_failed = len(parts)
        ledger.mark_partitions(table_name, run_id, [dict(p, status="FAIL", message=str(error)) for p in parts], flush=False)
        _close(ledger, report, run_type, base, str(error))
        raise
    _close(ledger, report, run_type, base, None)
    return report


def _ranges(ledger: RunLedger, table_name: str) -> list[dict]:
    """The key ranges of the table's latest full load."""
    loads = ledger.runs().filter((F.col("table_name") == table_name) & (F.col("run_type") == "MIGRATE"))
    first = loads.agg(F.max("run_id")).first()[0]
    own = ledger.parts().filter((F.col("table_name") == table_name) & (F.col("run_id") == first))
    return [r.asDict() for r in own.select(*PART).orderBy("partition_id").collect()]


def _close(ledger: RunLedger, report: LoadReport, run_type: str, previous: int, message: str | None) -> None:
    report.rows_written = sum(report.partition_rows.values())
    ledger.end_run(report.table_name, report.run_id, run_type, previous, report.totals(), failed=message is not None, message=message)
