"""Session helpers: a sensibly configured SparkSession and the shared work folder.

Jobs that write (target tables, the run ledger, quarantines, streaming checkpoints) put their
output under the folder the cluster names in ``spark.checkpoint.dir``.  When the setting is
absent, as in local tests, a fresh temporary folder is created and registered as the
checkpoint directory so every later write in the session shares it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_WORKSPACE_KEY = "docshift.workspace"


def build_session(master: str | None = None, app_name: str = "docshift",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession tuned for load jobs.

    UTC session time zone (load text is rendered in UTC), AQE with skew-join handling and
    partition coalescing on, RocksDB for streaming state, and the web UI off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # streaming state (per-key winners, per-run counters) can outgrow the JVM heap
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` when set, else a new temp folder.

    The fallback is only for local runs; on a cluster, a missing setting is an error.
    """
    cached = spark.conf.get(_WORKSPACE_KEY, None)
    if cached:
        return cached
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = current
    if not base:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="docshift-")
        spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    spark.conf.set(_WORKSPACE_KEY, base)
    return base


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one run of job ``name``."""
    return os.path.join(shared_folder(spark), "docshift", name, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
