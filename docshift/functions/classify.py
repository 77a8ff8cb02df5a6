"""Classification rules for error messages and log lines of load runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error classes, first match wins, case-insensitive:
#   snapshot_too_old  'snapshot too old'
#   serialization     'serialization' or 'concurrent update'
#   connection        'connection' followed later by 'refused' or 'timeout'
#   duplicate_key     'duplicate key'
#   other             anything else, and a missing message
ERROR_CLASS_RULES = [
    ("snapshot_too_old", "(?is)snapshot too old"),
    ("serialization", "(?is)serialization|concurrent update"),
    ("connection", "(?is)connection.*(refused|timeout)"),
    ("duplicate_key", "(?is)duplicate key"),
]

# Log line prefix written by the job's logger: 'yyyy-MM-dd HH:mm:ss LEVEL ...'
LOG_PREFIX = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) "
ERROR_LINE_PREFIX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} ERROR"


def error_class(message: Column) -> Column:
    """Cause of a failure message as one of the error classes above."""
    expr = F.lit("other")
    for name, pattern in reversed(ERROR_CLASS_RULES):
        expr = F.when(message.rlike(pattern), F.lit(name)).otherwise(expr)
    return F.when(message.isNull(), F.lit("other")).otherwise(expr)


def line_time(line: Column) -> Column:
    """The leading 'yyyy-MM-dd HH:mm:ss' of a log line as a UTC instant; null on other lines."""
    stamp = F.substring(line, 1, 19)
    return F.when(line.rlike(LOG_PREFIX),
                  F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
