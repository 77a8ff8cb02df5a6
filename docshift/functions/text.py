"""Load-text rendering of single values, as Catalyst expressions.

Everything here is built from ``pyspark.sql.functions`` so it stays inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"

# Characters that force a CSV field into quotes: comma, double quote, or anything outside
# printable ASCII 0x20-0x7E (tabs, CR, LF, NUL, non-ASCII).  Leading/trailing spaces also quote.
_CSV_QUOTE_TRIGGER = '[,"]|[^\\x20-\\x7E]'


def scrub_nul(c: Column) -> Column:
    """Remove every U+0000; null stays null and a text of only NULs becomes ''."""
    return F.replace(c, F.lit(NUL), F.lit(""))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant as TIMESTAMP_NTZ, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts),
                           F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 UTC text with 'Z' and 0, 3 or 6 fraction digits, the fewest that are exact.

    2024-01-01T00:00:00Z, 2024-01-01T00:00:07.120Z, 2024-01-01T00:00:07.123456Z.
    """
    # the cast keeps the wall clock; date_format would take it through the session's time zone
    whole = F.split_part(utc_wall_clock(ts).cast("string"), F.lit("."), F.lit(1))
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = (F.when(micros == 0, "").when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("int").cast("string"), 3, "0")))
                .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))))
    return F.concat(F.replace(whole, F.lit(" "), F.lit("T")), fraction, F.lit("Z"))


def epoch_millis_iso_text(millis: Column) -> Column:
    """ISO-8601 UTC text of an epoch-milliseconds long."""
    return iso_utc_text(F.timestamp_millis(millis))


def base64_text(b: Column) -> Column:
    """Standard Base64 with '=' padding and no line breaks at any length."""
    return F.replace(F.base64(b), F.lit("\r\n"), F.lit(""))


def csv_field(text: Column, delimiter: str = ",", quote: str = '"') -> Column:
    """Encode one text value as a bulk-load CSV field.

    NULL is an empty unquoted field, '' is a pair of quotes, and other text is quoted when it
    holds the delimiter, the quote or a character outside 0x20-0x7E, or starts or ends with a
    space.  Inner quotes are doubled.  U+0000 is removed after the quoting decision.
    """
    trigger = _CSV_QUOTE_TRIGGER if (delimiter, quote) == (",", '"') else \
        "[" + _regex_escape(delimiter) + _regex_escape(quote) + "]|[^\\x20-\\x7E]"
    needs_quotes = text.rlike(trigger) | text.startswith(" ") | text.endswith(" ")
    quoted = F.concat(F.lit(quote),
                      scrub_nul(F.replace(text, F.lit(quote), F.lit(quote + quote))),
                      F.lit(quote))
    return (F.when(text.isNull(), F.lit(""))
            .when(text == "", F.lit(quote + quote))
            .when(needs_quotes, quoted)
            .otherwise(scrub_nul(text)))


def csv_line(fields: list[Column], delimiter: str = ",", quote: str = '"') -> Column:
    """Join already-rendered text fields into one CSV line (no line terminator)."""
    return F.concat_ws(delimiter, *[csv_field(f, delimiter, quote) for f in fields])


def _regex_escape(ch: str) -> str:
    return "\\" + ch if ch in r"\^$.|?*+()[]{}-" else ch
