"""Schema-driven rewrites of nested values, used before JSON rendering.

Document stores keep text, instants and bytes at any depth.  Before a struct, array or map is
rendered as JSON for a text or JSONB column, every nested value is brought to its load form:
text loses U+0000, instants become ISO-8601 UTC text and bytes become Base64.  The rewrite is
computed from the schema on the driver and runs as ordinary expressions on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.functions.text import base64_text, iso_utc_text, scrub_nul


def _needs_rewrite(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.StringType, T.TimestampType, T.TimestampNTZType, T.BinaryType)):
        return True
    if isinstance(dtype, T.ArrayType):
        return _needs_rewrite(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_needs_rewrite(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.MapType):
        return _needs_rewrite(dtype.keyType) or _needs_rewrite(dtype.valueType)
    return False


def load_form(c: Column, dtype: T.DataType) -> Column:
    """Rewrite ``c`` of type ``dtype`` so that its JSON rendering is load-ready at every depth."""
    if not _needs_rewrite(dtype):
        return c
    if isinstance(dtype, T.StringType):
        return scrub_nul(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return iso_utc_text(c.cast("timestamp") if isinstance(dtype, T.TimestampNTZType) else c)
    if isinstance(dtype, T.BinaryType):
        return base64_text(c)
    if isinstance(dtype, T.ArrayType):
        element = dtype.elementType
        return F.transform(c, lambda x: load_form(x, element))
    if isinstance(dtype, T.StructType):
        fields = [load_form(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.MapType):
        out = c
        if _needs_rewrite(dtype.valueType):
            vt = dtype.valueType
            out = F.transform_values(out, lambda _k, v: load_form(v, vt))
        if _needs_rewrite(dtype.keyType):
            kt = dtype.keyType
            out = F.transform_keys(out, lambda k, _v: load_form(k, kt))
        return out
    return c


JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_text(c: Column, dtype: T.DataType) -> Column:
    """Compact JSON of a nested value in load form; nulls inside are kept as JSON null."""
    return F.to_json(load_form(c, dtype), JSON_OPTIONS)


def is_nested(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StructType, T.ArrayType, T.MapType))
