"""Reading schema-less JSON documents as typed rows, with one schema inferred from all of them.

The schema is the merge of every document's own structure, computed as a single aggregate
(``schema_of_variant_agg``) so only the schema text reaches the driver.  A field whose type
differs between documents, or that is always null, is read as text (JSON for objects and
arrays), the way Spark's JSON reader widens conflicting types.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.functions.jsonkeys import trim_ws


def _struct_ddl(variant_schema: str) -> str:
    """The schema as a STRUCT type; field names stay as they are."""
    types = {"OBJECT<": "STRUCT<", "VOID": "STRING", "VARIANT": "STRING"}
    return re.sub(r"`(?:[^`]|``)*`|OBJECT<|\b(?:VOID|VARIANT)\b(?!:)", lambda m: types.get(m[0], m[0]), variant_schema)


def infer_document_schema(df: DataFrame, line_col: str = "line") -> str | None:
    """The merged schema (a STRUCT type string) of the JSON objects in ``line_col``."""
    v = F.try_parse_json(trim_ws(F.col(line_col)))
    objects = df.select(v.alias("_v")).filter(
        F.col("_v").isNotNull() & F.schema_of_variant("_v").startswith("OBJECT<"))
    schema = objects.agg(F.schema_of_variant_agg("_v").alias("s")).first().s
    if schema is None or not schema.startswith("OBJECT<"):
        return None
    return _struct_ddl(schema)


def read_documents(df: DataFrame, line_col: str = "line", schema: str | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """JSON object lines as typed rows: ``keep`` columns, then one column per top-level field.

    ``schema`` defaults to the one inferred from all lines; lines that are not JSON objects
    are left out.
    """
    schema = schema or infer_document_schema(df, line_col)
    keep = keep or []
    if schema is None:
        return df.select(*keep).filter(F.lit(False))
    v = F.try_parse_json(trim_ws(F.col(line_col)))
    parsed = df.select(*keep, v.alias("_v")).filter(
        F.col("_v").isNotNull() & F.schema_of_variant("_v").startswith("OBJECT<"))
    return parsed.select(*keep, F.try_variant_get("_v", "$", schema).alias("_doc")) \
        .select(*keep, "_doc.*")
