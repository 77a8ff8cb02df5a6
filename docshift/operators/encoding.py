"""Encoding operators: whole tables rendered as load text, by schema.

Each operator derives one ``select`` from the schema on the driver; the per-value work is a
built-in expression (no Python UDF), so the plan stays one codegen stage after the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.functions.deep import is_nested, json_text
from docshift.functions.text import (base64_text, csv_line, epoch_millis_iso_text, iso_utc_text,
                                     scrub_nul)
from docshift.operators.mapping import col_of


def value_text(c: Column, dtype: T.DataType) -> Column:
    """One value as load text by its type; NULL stays NULL.

    Text is unchanged, numbers and booleans print as Spark/Java print them (1.0E7 for a large
    double, 1.50 for decimal(18,2)), instants are ISO-8601 UTC, dates yyyy-MM-dd, bytes Base64
    and nested values JSON.
    """
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampType):
        return iso_utc_text(c)
    if isinstance(dtype, T.TimestampNTZType):
        return iso_utc_text(c.cast("timestamp"))
    if isinstance(dtype, T.BinaryType):
        return base64_text(c)
    if is_nested(dtype):
        return json_text(c, dtype)
    return c.cast("string")


def render_text(df: DataFrame) -> DataFrame:
    """Every column as text under its own name, by type."""
    return df.select(*[value_text(col_of(f.name), f.dataType).alias(f.name)
                       for f in df.schema.fields])


def normalize_timestamps(df: DataFrame, columns: list[str] | None = None,
                         epoch_millis: list[str] | None = None) -> DataFrame:
    """Instants (all, or the named ones) as ISO-8601 UTC text; other columns pass through.

    ``epoch_millis`` names integer columns that hold epoch milliseconds, as documents often
    store times; they are rendered the same way.
    """
    millis = set(epoch_millis or [])
    out = []
    for f in df.schema.fields:
        is_ts = isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
        if f.name in millis:
            out.append(epoch_millis_iso_text(col_of(f.name)).alias(f.name))
        elif is_ts and (columns is None or f.name in columns):
            out.append(value_text(col_of(f.name), f.dataType).alias(f.name))
        else:
            out.append(col_of(f.name))
    return df.select(*out)


def encode_binary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Binary columns (all, or the named ones) as Base64 text with no line breaks."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BinaryType) and (columns is None or f.name in columns):
            out.append(base64_text(col_of(f.name)).alias(f.name))
        else:
            out.append(col_of(f.name))
    return df.select(*out)


def scrub_nul_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Remove U+0000 from every (or every named) top-level text column."""
    return df.withColumns({f.name: scrub_nul(col_of(f.name)) for f in df.schema.fields
                           if isinstance(f.dataType, T.StringType)
                           and (columns is None or f.name in columns)})


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def with_copy_csv_line(df: DataFrame, columns: list[str] | None = None, keep: list[str] | None = None,
                       line_col: str = "line", delimiter: str = ",", quote: str = '"') -> DataFrame:
    """``keep`` columns plus the bulk-load CSV line of each row over ``columns`` (default all).

    The fields are rendered as text in one projection and encoded in the next, so each value
    is formatted once even though the encoder looks at it several times.
    """
    names = columns if columns is not None else df.columns
    keep = keep or []
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = df.select(*[col_of(k) for k in keep],
                      *[value_text(col_of(n), types[n]).alias(f"_f{i}") for i, n in enumerate(names)])
    line = csv_line([F.col(f"_f{i}") for i in range(len(names))], delimiter, quote)
    return texts.select(*[col_of(k) for k in keep], line.alias(line_col))


def export_copy_csv(df: DataFrame, key: str, columns: list[str] | None = None,
                    delimiter: str = ",", quote: str = '"') -> DataFrame:
    """(key, line) pairs: each row encoded as one COPY-format CSV line."""
    return with_copy_csv_line(df, columns, [key], "line", delimiter, quote)
