"""Sinks: Parquet target tables, COPY text files and database tables.

File targets are written to a new folder per table version; a table being read is never
overwritten in place.  Partitioned targets use dynamic partition overwrite, so reloading a
partition replaces exactly that partition and a replayed load cannot duplicate rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_text_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text column as UTF-8 files with LF line ends and no header."""
    lines.select(column).write.mode("errorifexists").option("lineSep", "\n").text(path)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _jdbc_connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    driver = properties.get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def database_sink(df: DataFrame, url: str, table: str, mode: str = "append",
                  key: list[str] | None = None, batch_size: int = 1000,
                  isolation_level: str = "READ_COMMITTED", num_partitions: int | None = None,
                  properties: dict[str, str] | None = None,
                  string_type: str | None = None) -> dict[str, int]:
    """Write a DataFrame to a database table through JDBC, in one of the load modes.

    * ``append``            batched INSERTs, one connection and transaction per task;
    * ``overwrite``         empty the table (TRUNCATE, keeping its keys and grants), then append;
    * ``replace``           rows replace target rows with the same ``key``, new keys are added;
    * ``insert_if_absent``  only rows whose ``key`` is not in the target are added.

    The keyed modes load the rows into a staging table in parallel, then run one set-based
    statement pair inside the database in a single transaction, so conflicts are resolved by
    the database against its committed rows and a failed load leaves the target unchanged.
    Identifiers are quoted.  Returns the affected row counts of the keyed statements.
    """
    props = dict(properties or {})
    if mode not in ("append", "overwrite", "replace", "insert_if_absent"):
        raise ValueError(f"unknown database load mode: {mode}")

    def writer(frame: DataFrame, target: str, write_mode: str, truncate: bool = False):
        w = (frame.write.format("jdbc").mode(write_mode).option("url", url)
             .option("dbtable", target).option("batchsize", str(batch_size))
             .option("isolationLevel", isolation_level)
             .option("truncate", "true" if truncate else "false"))
        if num_partitions:
            w = w.option("numPartitions", str(num_partitions))
        if string_type:
            strings = [f.name for f in frame.schema.fields if f.dataType.typeName() == "string"]
            if strings:
                w = w.option("createTableColumnTypes",
                             ", ".join(f"`{c}` {string_type}" for c in strings))
        for k, v in props.items():
            w = w.option(k, v)
        return w

    if mode == "append":
        writer(df, table, "append").save()
        return {}
    if mode == "overwrite":
        writer(df, table, "overwrite", truncate=True).save()
        return {}
    if not key:
        raise ValueError(f"mode {mode} needs a key")
    stage = f"{table}_STAGE_{uuid.uuid4().hex[:8].upper()}"
    writer(df, stage, "overwrite").save()
    cols = ", ".join(_quote(c) for c in df.columns)
    match = " AND ".join(f"t.{_quote(k)} = s.{_quote(k)}" for k in key)
    conn = _jdbc_connection(df.sparkSession, url, props)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        counts = {}
        if mode == "replace":
            counts["replaced"] = st.executeUpdate(
                f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {stage} s WHERE {match})")
            counts["written"] = st.executeUpdate(
                f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage}")
            counts["inserted"] = counts["written"] - counts["replaced"]
        else:
            counts["inserted"] = st.executeUpdate(
                f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage} s "
                f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {match})")
        conn.commit()
        st.executeUpdate(f"DROP TABLE {stage}")
        conn.commit()
        return counts
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
