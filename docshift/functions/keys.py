"""Key expressions: ObjectId tokens, key-range buckets and order-independent digests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN_SPACE = 1 << 32  # ObjectId creation seconds are a 32-bit unsigned number


def objectid_token(key: Column) -> Column:
    """First 8 hex digits of a 24-hex-digit ObjectId text as an unsigned number; null otherwise."""
    return F.when(key.rlike("^[0-9a-fA-F]{24}$"),
                  F.conv(F.substring(key, 1, 8), 16, 10).cast("long"))


def token_hex(token: int) -> str:
    """A token bound as 8 lower-case hex digits (2^32 and above compare after every prefix)."""
    return format(token, "08x") if token < TOKEN_SPACE else "~"


def token_bucket(token: Column, buckets: int = 16) -> Column:
    """floor(token * buckets / 2^32), or -1 for keys without a token."""
    return F.coalesce(F.floor(token * F.lit(buckets) / F.lit(TOKEN_SPACE)).cast("int"),
                      F.lit(-1))


def key_bucket(key: Column, buckets: int = 16) -> Column:
    """Equal-width token bucket of an ObjectId key; -1 for keys that are not ObjectIds."""
    return token_bucket(objectid_token(key), buckets)


def md5_prefix_number(text: Column, digits: int = 15) -> Column:
    """The first ``digits`` hex digits of md5(text) as a non-negative decimal(38,0).

    15 hex digits fit a long, so sums of many digests stay exact in decimal(38,0) and do not
    cancel out for repeated rows the way XOR would.
    """
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("decimal(38,0)")


def key_text(columns: list[str], values: list[Column]) -> Column:
    """'a=1|b=NULL' rendering of a (possibly composite) key, for duplicate hunting."""
    parts = [F.concat(F.lit(f"{name}="), F.coalesce(v.cast("string"), F.lit("NULL")))
             for name, v in zip(columns, values)]
    return F.concat_ws("|", *parts)


def bound_text(value: Column, kind: T.DataType) -> Column:
    """A bound of a range as a ledger keeps it: timestamps as microseconds since 1970, other values as text."""
    return (F.unix_micros(value) if isinstance(kind, T.TimestampType) else value).cast("string")


def bound_literal(text: str, kind: T.DataType) -> Column:
    """The value that ``bound_text`` gave ``text`` for."""
    if isinstance(kind, T.TimestampType):
        return F.timestamp_micros(F.lit(int(text)))
    return F.lit(text) if isinstance(kind, T.StringType) else F.lit(text).cast(kind)


def in_range(value: Column, ranges: list[tuple[str | None, str | None]], literal: Callable[[str], Column] = F.lit) -> Column:
    """Whether a value lies in one of the [lower, upper) ranges, ordered; touching ranges are joined.

    A missing bound is open, and plain comparisons reach the Parquet scan.  ``literal`` gives the value of a bound.
    """
    joined: list[tuple[str | None, str | None]] = []
    for lower, upper in ranges:
        if joined and joined[-1][1] is not None and joined[-1][1] == lower:
            joined[-1] = (joined[-1][0], upper)
        else:
            joined.append((lower, upper))
    found = F.lit(False)
    for lower, upper in joined:
        above = F.lit(True) if lower is None else value >= literal(lower)
        found = found | (above if upper is None else above & (value < literal(upper)))
    return found


def range_number(value: Column, ranges: list[tuple[str | None, int | None]], literal: Callable[[str], Column] = F.lit) -> Column:
    """The number of the last of the ordered (lower bound, number) ranges that begins at or before a value.

    The comparisons form a balanced tree, so thousands of ranges take a dozen comparisons a row.
    """
    if len(ranges) == 1:
        return F.lit(ranges[0][1])
    middle = len(ranges) // 2
    below, above = (range_number(value, half, literal) for half in (ranges[:middle], ranges[middle:]))
    return F.when(value < literal(ranges[middle][0]), below).otherwise(above)
