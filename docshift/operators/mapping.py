"""Mapping operators: documents to flat typed rows or to (id, JSON document) rows.

Every operator is a ``DataFrame -> DataFrame`` function made of one ``select`` or
``withColumns``, so Catalyst collapses a chain of them into a single projection over the scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.functions.deep import is_nested, json_text, load_form
from docshift.functions.text import utc_date
from docshift.spec import Constant, FlatSpec, SpecError, parse_constant

_INTEGRAL = {"tinyint", "smallint", "int", "integer", "bigint", "long", "short", "byte"}
_WS = "[ \t\n\r\f\u000B]"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col_of(name: str) -> Column:
    """A column by its exact top-level name; dots are part of the name, not a path."""
    return F.col(_quoted(name))


def require_fields(df: DataFrame, names: list[str]) -> None:
    """Fail naming the first field that the frame does not have."""
    present = set(df.columns)
    for n in names:
        if n not in present:
            raise SpecError(f"source field not found: {n}")


def flat_rename(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename top-level fields once, by source name; unmapped fields pass through in order.

    A mapping whose targets repeat, or that would clash with a passed-through field, is refused.
    """
    require_fields(df, list(renames))
    targets = list(renames.values())
    if len(set(targets)) != len(targets):
        raise SpecError(f"rename targets repeat: {targets}")
    out_names = [renames.get(c, c) for c in df.columns]
    if len(set(out_names)) != len(out_names):
        dup = sorted({n for n in out_names if out_names.count(n) > 1})
        raise SpecError(f"renaming yields duplicate columns: {dup}")
    return df.select(*[col_of(c).alias(renames.get(c, c)) for c in df.columns])


def cast_expr(c: Column, source: T.DataType, target: str) -> Column:
    """Cast that turns malformed values into NULL instead of failing the load.

    Text to an integer type accepts an optionally signed integer after trimming white space;
    an instant to a date takes its UTC calendar date.
    """
    t = target.strip().lower()
    if isinstance(source, T.StringType) and t in _INTEGRAL:
        trimmed = F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")
        return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast(t))
    if isinstance(source, T.TimestampType) and t == "date":
        return utc_date(c)
    return c.try_cast(t)


def cast_columns(df: DataFrame, casts: dict[str, str]) -> DataFrame:
    """Cast columns, named by target column, to Spark SQL types; unknown names are ignored."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = {name: t for name, t in casts.items() if name in types}
    if not present:
        return df
    return df.withColumns({name: cast_expr(col_of(name), types[name], t)
                           for name, t in present.items()})


def constant_column(c: Constant, load_time: datetime) -> Column:
    if c.is_load_time:
        return F.lit(load_time).cast("timestamp")
    return F.lit(c.value).cast(c.spark_type)


def constant_columns(df: DataFrame, constants: dict[str, str] | list[Constant],
                     load_time: datetime) -> DataFrame:
    """Append typed audit constants; every load-time constant carries the same instant.

    A constant named like an existing column is refused.
    """
    parsed = (list(constants) if isinstance(constants, list)
              else [parse_constant(n, v) for n, v in constants.items()])
    clash = [c.name for c in parsed if c.name in df.columns]
    if clash:
        raise SpecError(f"constant named like a source column: {clash}")
    return df.withColumns({c.name: constant_column(c, load_time) for c in parsed})


def conform_to_target(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select the target's columns in order, failing on the first missing one."""
    present = set(df.columns)
    for c in columns:
        if c not in present:
            raise SpecError(f"target column not produced by the mapping: {c}")
    return df.select(*[col_of(c) for c in columns])


def flat_map(df: DataFrame, spec: FlatSpec, load_time: datetime) -> DataFrame:
    """Rename, cast, keep the mapped target columns, then append the constants."""
    require_fields(df, list(spec.renames))
    mapped = df.select(*[col_of(s).alias(t) for s, t in spec.renames.items()])
    mapped = cast_columns(mapped, spec.casts)
    mapped = conform_to_target(mapped, spec.mapped_columns())
    return constant_columns(mapped, spec.parsed_constants(), load_time)


# ---------------------------------------------------------------- keys and documents

def sorted_struct(c: Column, dtype: T.StructType) -> Column:
    """Rebuild a struct with fields sorted by name at every level (canonical key form)."""
    fields = []
    for f in sorted(dtype.fields, key=lambda f: f.name):
        sub = c.getField(f.name)
        if isinstance(f.dataType, T.StructType):
            sub = sorted_struct(sub, f.dataType)
        fields.append(sub.alias(f.name))
    return F.when(c.isNotNull(), F.struct(*fields))


def sorted_type(dtype: T.StructType) -> T.StructType:
    """The struct type ``sorted_struct`` produces."""
    return T.StructType([T.StructField(f.name, sorted_type(f.dataType)
                                       if isinstance(f.dataType, T.StructType) else f.dataType)
                         for f in sorted(dtype.fields, key=lambda f: f.name)])


def normalize_key(c: Column, dtype: T.DataType) -> Column:
    """Text form of a document key by its type.

    Text stays as it is, numbers print their digits, an ObjectId struct (``$oid`` or ``oid``)
    gives its hex lower-cased, and any other compound key is compact JSON with sorted fields.
    """
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.StructType):
        names = [f.name for f in dtype.fields]
        if names in (["$oid"], ["oid"]):
            return F.lower(c.getField(names[0]))
        if names == ["$numberLong"]:
            return c.getField(names[0]).cast("string")
        return F.to_json(load_form(sorted_struct(c, dtype), sorted_type(dtype)),
                         {"ignoreNullFields": "false"})
    if is_nested(dtype):
        return F.to_json(c)
    return c.cast("string")


def document_column(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object of the given (default: all) columns under their exact names, load form."""
    names = columns if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = [load_form(col_of(n), types[n]).alias(n) for n in names]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def to_document_table(df: DataFrame, key: str = "_id", id_col: str = "id",
                      doc_col: str = "doc") -> DataFrame:
    """(id, doc): the key as text and the whole document, key included, as JSON."""
    require_fields(df, [key])
    key_type = df.schema[key].dataType
    return df.select(normalize_key(col_of(key), key_type).alias(id_col),
                     document_column(df).alias(doc_col))


def nested_to_json(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Render every nested column as JSON text; other columns pass through.

    ``keep`` limits the output to those columns plus the nested ones, in source order.
    """
    out = []
    for f in df.schema.fields:
        if is_nested(f.dataType):
            out.append(F.when(col_of(f.name).isNotNull(),
                              json_text(col_of(f.name), f.dataType)).alias(f.name))
        elif keep is None or f.name in keep:
            out.append(col_of(f.name))
    return df.select(*out)


def flat_with_remainder(df: DataFrame, spec: FlatSpec, doc_col: str = "doc") -> DataFrame:
    """Flat typed columns for the mapped fields, every other field together in one JSON column."""
    require_fields(df, list(spec.renames))
    rest = [c for c in df.columns if c not in spec.renames]
    mapped = df.select(*[col_of(s).alias(t) for s, t in spec.renames.items()],
                       document_column(df, rest).alias(doc_col))
    return cast_columns(mapped, spec.casts)


def cast_losses(df: DataFrame, casts: dict[str, str]) -> DataFrame:
    """Per cast column: rows, non-null source values, values the cast turns into NULL, share.

    A malformed value becomes NULL and its row still loads, so this report shows what a cast
    map would silently lose before the load runs.  One pass: every column's counts are
    aggregated together and then unpivoted to one row per column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [(name, t) for name, t in casts.items() if name in types]
    if not present:
        schema = ("column string, source_type string, target_type string, rows long, "
                  "non_null long, lost long, lost_share double")
        return df.sparkSession.createDataFrame([], schema)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (name, t) in enumerate(present):
        src = col_of(name)
        aggs.append(F.count_if(src.isNotNull()).alias(f"n{i}"))
        aggs.append(F.count_if(src.isNotNull() & cast_expr(src, types[name], t).isNull())
                    .alias(f"l{i}"))
    totals = df.agg(*aggs)
    parts = [F.struct(F.lit(name).alias("column"),
                      F.lit(types[name].simpleString()).alias("source_type"),
                      F.lit(t.strip().lower()).alias("target_type"),
                      F.col(f"n{i}").alias("non_null"), F.col(f"l{i}").alias("lost"))
             for i, (name, t) in enumerate(present)]
    exploded = totals.select("rows", F.explode(F.array(*parts)).alias("c"))
    return exploded.select(
        F.col("c.column").alias("column"), F.col("c.source_type").alias("source_type"),
        F.col("c.target_type").alias("target_type"), F.col("rows").cast("long").alias("rows"),
        F.col("c.non_null").cast("long").alias("non_null"), F.col("c.lost").cast("long").alias("lost"),
        F.when(F.col("c.non_null") > 0, F.col("c.lost") / F.col("c.non_null"))
        .otherwise(F.lit(0.0)).alias("lost_share"))
