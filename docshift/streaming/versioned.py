"""A keyed target kept current from a stream: a base table plus per-micro-batch change sets.

Each micro-batch writes only its changed keys, to ``changes/batch=<id>``, and then a commit
marker.  Structured Streaming checkpoints the source offsets and the aggregation state; a
micro-batch replayed after a crash rewrites the same change set from the same inputs, so a
restart neither loses nor reapplies changes, and a change set without its marker is never
read.  The current table is the base without the changed keys plus, per key, the row of the
latest committed change set: one anti join and one aggregate over the change sets, which
``compact`` folds into a new base when they grow.  Folders are listed through the Hadoop
FileSystem API, so the same code runs on a local disk, HDFS or an object store.

Rows may carry their own order in a column ``_order``: then the greatest one wins for each key,
whichever micro-batch it came in, and the stream needs no state to know a key's latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.session import path_exists

_COMMITTED = "_COMMITTED"
_BATCH = "_batch"
ORDER = "_order"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Ids of the sub-folders ``<prefix><id>`` of ``folder`` that carry a commit marker."""
    jvm, fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), _COMMITTED)):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def _mark(spark: SparkSession, path: str) -> None:
    jvm, fs, _ = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(path, _COMMITTED), True).close()


class ChangeLogTable:
    """A keyed table under ``path``: ``base/v=<n>`` snapshots and ``changes/batch=<id>`` sets."""

    def __init__(self, spark: SparkSession, path: str, key: list[str],
                 base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.initial = base

    def _changes_dir(self, batch_id: int) -> str:
        return f"{self.path}/changes/batch={batch_id}"

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Record ``rows`` (one per key) as the change set of micro-batch ``batch_id``."""
        out = self._changes_dir(batch_id)
        rows.withColumn(_BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(out)
        _mark(self.spark, out)

    def _base(self) -> tuple[DataFrame | None, int]:
        snapshots = _committed(self.spark, f"{self.path}/base", "v=")
        if snapshots:
            v = snapshots[-1]
            return self.spark.read.parquet(f"{self.path}/base/v={v}"), v
        return self.initial, -1

    def current(self) -> DataFrame | None:
        """Base rows whose key has no later change, plus each key's latest change."""
        rows = self._merged()
        return None if rows is None else rows.drop(ORDER)

    def _merged(self) -> DataFrame | None:
        base, upto = self._base()
        batches = [b for b in _committed(self.spark, f"{self.path}/changes", "batch=") if b > upto]
        if not batches:
            return base
        changes = self.spark.read.parquet(*[self._changes_dir(b) for b in batches])
        columns = [c for c in changes.columns if c != _BATCH]
        rest = [c for c in columns if c not in self.key]
        latest = (changes.groupBy(*self.key)
                  .agg(F.max_by(F.struct(*rest), F.col(ORDER if ORDER in rest else _BATCH)).alias("_w"))
                  .select(*self.key, *[F.col(f"_w.{c}").alias(c) for c in rest]))
        if base is None:
            return latest.select(*columns)
        if ORDER in base.columns and ORDER in rest:
            both = base.select(*columns).unionByName(latest.select(*columns))
            return (both.groupBy(*self.key).agg(F.max_by(F.struct(*rest), F.struct(F.col(ORDER))).alias("_w"))
                    .select(*self.key, *[F.col(f"_w.{c}").alias(c) for c in rest]))
        kept = base.join(latest.select(*self.key), on=self.key, how="left_anti")
        return kept.select(*base.columns).unionByName(latest.select(*base.columns, *{ORDER} & set(rest)), allowMissingColumns=True)

    def compact(self) -> None:
        """Fold every committed change set into a new base snapshot."""
        batches = _committed(self.spark, f"{self.path}/changes", "batch=")
        if not batches:
            return
        out = f"{self.path}/base/v={batches[-1]}"
        if path_exists(self.spark, f"{out}/{_COMMITTED}"):
            return
        self._merged().write.mode("overwrite").parquet(out)
        _mark(self.spark, out)
