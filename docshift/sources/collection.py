"""Reading a collection: exports in Parquet, JSON Lines or text, or a live connector.

A collection is read with a declared schema when one is known, so no inference pass runs over
the data and a drifted export fails fast, naming the field.  Filters and projections are
plain DataFrame operations applied before any mapping, so Catalyst pushes them into the scan
(``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.spec import SpecError

# The transactions collection as the source connector exports it.
TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("customerId", T.LongType()),
    T.StructField("orderTotal", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("updatedAt", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("price", T.DoubleType())]))),
    T.StructField("shipping", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("line1", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("zip", T.StringType())])),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("note", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("legacy_ref", T.StringType()),
])


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType))
                             for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType))
    return dtype


def check_schema(df: DataFrame, declared: T.StructType) -> None:
    """Fail naming the first declared field that is missing or has another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for f in declared.fields:
        if f.name not in actual:
            raise SpecError(f"declared field missing from the source: {f.name}")
        if _strip_nullability(actual[f.name]) != _strip_nullability(f.dataType):
            raise SpecError(f"field {f.name} has type {actual[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")


def scan_collection(spark: SparkSession, path: str, fmt: str = "parquet",
                    schema: T.StructType | None = None,
                    options: dict[str, str] | None = None) -> DataFrame:
    """Read a whole collection export (or connector source) as a batch table.

    For Parquet the file schema is checked against ``schema`` and the declared fields are
    selected in declared order; for JSON and connector sources ``schema`` is passed to the
    reader so no inference pass runs.  ``options`` pass through to the reader unchanged
    (connection, read preference, cursor batch size, aggregation pipeline, ...).
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt in ("parquet", "orc"):
        df = reader.load(path)
        if schema is not None:
            check_schema(df, schema)
            df = df.select(*[F.col(f"`{f.name}`") for f in schema.fields])
        return df
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def source_filter(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep documents matching ``predicate`` before any mapping (a ``$match`` stage)."""
    return df.filter(predicate)


def source_project(df: DataFrame, fields: list[str]) -> DataFrame:
    """Keep only ``fields`` before any mapping (a ``$project`` stage); pruned at the scan."""
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise SpecError(f"projected field not in the source: {missing[0]}")
    return df.select(*[F.col(f"`{f}`") for f in fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
