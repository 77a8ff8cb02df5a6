"""Table specs: how a collection maps onto a target table.

A spec is plain Python configuration, resolved on the driver into Catalyst expressions.  It
names the renames (source field -> target column), casts by target column, typed audit
constants, the conflict key and the target's column order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1

_TIMESTAMP_WORDS = {"CURRENT_TIMESTAMP", "CURRENTTIMESTAMP"}


class SpecError(ValueError):
    """A spec or its input cannot be used as configured."""


@dataclass(frozen=True)
class Constant:
    """One audit constant: its column name, Spark type and Python value (None = load time)."""

    name: str
    spark_type: str
    value: object
    is_load_time: bool = False


def parse_constant(name: str, text: str) -> Constant:
    """Type one configured constant text by fixed rules, first match wins.

    After trimming: CURRENT_TIMESTAMP / CURRENTTIMESTAMP in any case, even quoted, is the run's
    load time; text in matching single or double quotes is the text inside; true/false in any
    case is a boolean; an optionally signed integer is a long, or text when it overflows; an
    optionally signed decimal with digits on both sides of the dot is a double; anything else
    is text.
    """
    value = text.strip()
    unquoted = value
    if len(value) >= 2 and value[0] == value[-1] and value[0] in "'\"":
        unquoted = value[1:-1]
    if unquoted.strip().upper() in _TIMESTAMP_WORDS:
        return Constant(name, "timestamp", None, is_load_time=True)
    if unquoted is not value:
        return Constant(name, "string", unquoted)
    if value.lower() in ("true", "false"):
        return Constant(name, "boolean", value.lower() == "true")
    if re.fullmatch(r"-?\d+", value):
        number = int(value)
        if LONG_MIN <= number <= LONG_MAX:
            return Constant(name, "bigint", number)
        return Constant(name, "string", value)
    if re.fullmatch(r"-?\d+\.\d+", value):
        return Constant(name, "double", float(value))
    return Constant(name, "string", value)


def parse_constants(names: list[str] | str, values: list[str] | str,
                    split_regex: str = ",") -> list[Constant]:
    """Parse parallel name and value lists (or delimited strings); their lengths must match."""
    if isinstance(names, str):
        names = [n.strip() for n in re.split(split_regex, names) if n.strip()]
    if isinstance(values, str):
        values = re.split(split_regex, values) if values.strip() else []
    if len(names) != len(values):
        raise SpecError(f"{len(names)} constant names but {len(values)} values")
    return [parse_constant(n, v) for n, v in zip(names, values)]


@dataclass(frozen=True)
class FlatSpec:
    """Flat mapping of a collection onto a typed target table."""

    renames: dict[str, str]                           # source field -> target column
    casts: dict[str, str] = field(default_factory=dict)  # target column -> Spark SQL type
    constants: dict[str, str] = field(default_factory=dict)  # name -> configured text
    key: tuple[str, ...] = ("id",)
    target_columns: tuple[str, ...] | None = None     # mapped target columns, in order

    def mapped_columns(self) -> list[str]:
        return list(self.target_columns) if self.target_columns else list(self.renames.values())

    def parsed_constants(self) -> list[Constant]:
        return [parse_constant(n, v) for n, v in self.constants.items()]

    def output_columns(self) -> list[str]:
        return self.mapped_columns() + list(self.constants)

    def with_fields(self, **renames: str) -> FlatSpec:
        """This mapping with further source fields and their target columns."""
        return replace(self, renames=self.renames | renames)


# The bundled flat job for the transactions collection.
TRANSACTIONS_FLAT = FlatSpec(
    renames={"_id": "id", "customerId": "customer_id", "orderTotal": "order_total",
             "status": "status", "createdAt": "created_at"},
    casts={"order_total": "decimal(18,2)"},
    constants={"created_by": "LOADER", "migration_date": "2024-12-16",
               "source_system": "DOCSTORE_PROD"},
    key=("id",),
)

# The documented filter-and-project run: key, customer and total only.
TRANSACTIONS_PAID = FlatSpec(
    renames={"_id": "id", "customerId": "customer_id", "orderTotal": "order_total"},
    casts={"order_total": "decimal(18,2)"},
    key=("id",),
)

SOURCE_SYSTEM = "DOCSTORE_PROD"


def utc_now() -> datetime:
    """One load timestamp for a run, truncated to microseconds, in UTC."""
    return datetime.now(timezone.utc)
