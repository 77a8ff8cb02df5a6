"""Typed columns from documents without a schema, whatever JSON type each document gave a field.

A field's type is read from the document as a VARIANT and its value from the text as it was written, so digits
are neither lost nor rounded twice.  A form that the column doesn't take becomes NULL and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.functions.jsonkeys import trim_ws

INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INSTANT = _DATE + r"(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
_LONGEST = 9_223_372_036_854_775  # milliseconds that a timestamp can hold


def _wrapped(kind: Column, name: str) -> Column:
    return kind == f"OBJECT<`{name}`: STRING>"


def as_long(kind: Column, text: Column, inner: Column) -> Column:
    """An integer, or ``{"$numberLong": text}``."""
    number = F.when(_wrapped(kind, "$numberLong"), inner).when(_is_number(kind), text)
    return F.when(number.rlike(INTEGER), number.try_cast("long"))


def as_decimal(kind: Column, text: Column, inner: Column, target: str) -> Column:
    """A number, ``{"$numberDecimal": text}`` or plain decimal text, rounded half up by its written digits."""
    plain = F.when(kind == "STRING", text).when(_wrapped(kind, "$numberDecimal"), inner)
    return F.when(_is_number(kind), text.try_cast(target)).when(plain.rlike(DECIMAL), plain.try_cast(target))


def as_instant(kind: Column, inner: Column, innermost: Column) -> Column:
    """``{"$date": ..}`` of ISO-8601 text, in UTC if it names no zone, or of epoch milliseconds."""
    whole = F.when(F.length(inner) == 10, F.concat(inner, F.lit("T00:00:00Z"))).when(inner.rlike(r"(Z|T.*[+-][0-9:]+)$"), inner).otherwise(
        F.concat(inner, F.lit("Z")))
    whole = F.regexp_replace(F.regexp_replace(whole, ",", "."), r"(T.*[+-][0-9]{2})$", "$1:00")
    millis = F.when(kind == "OBJECT<`$date`: OBJECT<`$numberLong`: STRING>>", innermost).when(
        kind.rlike(r"^OBJECT<`\$date`: (TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|DOUBLE)>$"), inner)
    millis = F.when(millis.rlike(INTEGER), millis.try_cast("long"))
    return (F.when((kind == "OBJECT<`$date`: STRING>") & inner.rlike(_INSTANT), whole.try_cast("timestamp"))
            .when(millis.between(-_LONGEST, _LONGEST), F.timestamp_millis(F.when(millis.between(-_LONGEST, _LONGEST), millis))))


def _is_number(kind: Column) -> Column:
    return kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")


def typed_fields(parsed: DataFrame, columns: dict[str, tuple[str, str]], keep: list[str], line: str = "line") -> DataFrame:
    """``keep`` and one column for each of ``columns``: target name -> (field, type), with ``lost``, the names of columns
    whose value became NULL.

    Types: long, string, timestamp, json (arrays as JSON text) or decimal(p,s).  ``parsed`` has the document as
    ``_doc``, as ``parse_lines`` gives it.
    """
    names = list(columns)
    fields = [columns[n][0] for n in names]
    quoted = [f"`{f}`" for f in fields]
    wrapper = {"long": "$numberLong", "timestamp": "$date"}
    inner_of = {n: wrapper.get(t, "$numberDecimal" if t.startswith("decimal") else None) for n, (_, t) in columns.items()}
    outer = ", ".join(f"{q} string" for q in quoted)
    inner = ", ".join(f"{q} struct<`{inner_of[n]}`: string>" for n, q in zip(names, quoted, strict=True) if inner_of[n])
    text = trim_ws(F.col(line))
    staged = parsed.select(*keep, text.alias("_text"), "_doc").select(
        *keep, F.from_json("_text", outer).alias("_raw"), F.from_json("_text", inner).alias("_inner"),
        *[F.schema_of_variant(F.try_variant_get("_doc", f"$['{f}']", "variant")).alias(f"_kind{i}") for i, f in enumerate(fields)])
    out = []
    for i, name in enumerate(names):
        field, kind_of = columns[name]
        kind, raw = F.col(f"_kind{i}"), F.col("_raw")[field]
        within = F.col("_inner")[field][inner_of[name]] if inner_of[name] else None
        if kind_of == "long":
            value = as_long(kind, raw, within)
        elif kind_of == "timestamp":
            value = as_instant(kind, within, F.get_json_object(within, "$['$numberLong']"))
        elif kind_of.startswith("decimal"):
            value = as_decimal(kind, raw, within, kind_of)
        elif kind_of in ("string", "json"):
            value = F.when(kind == "STRING" if kind_of == "string" else kind.startswith("ARRAY"), raw)
        else:
            raise ValueError(f"no such column type: {kind_of}")
        out.append(value.alias(name))
    typed = staged.select(*keep, *out, *[f"_kind{i}" for i in range(len(names))])
    lost = [F.when((F.col(f"_kind{i}") != "VOID") & F.col(f"`{n}`").isNull(), F.lit(n)) for i, n in enumerate(names)]
    return typed.select(*keep, *names, F.array_compact(F.array(*lost)).alias("lost"))
