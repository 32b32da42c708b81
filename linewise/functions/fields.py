"""Field functions for delimited lines.

Lines are split by position. Commas inside a plain split are never quoted;
the quoted CSV variant follows the usual rule that a field starting with a
double quote runs to the matching closing quote and a doubled quote inside
stands for one quote. Numbers are checked with patterns before they are cast,
so a bad value is reported instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A count: optional minus sign, ASCII digits (no plus sign).
COUNT_PATTERN = r"^-?[0-9]+\z"
# A decimal number: digits with an optional fraction, or a bare fraction, with
# an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A calendar date written YYYY-MM-DD.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# One CSV field per match in a line that a comma was put before: after a comma,
# either a complete quoted field followed by a comma or the line end, or any run
# of non-comma characters. Possessive quantifiers keep long titles from
# backtracking and from using up the stack.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
# A field whose opening quote is closed, and one that is quoted as a whole.
CLOSED_QUOTE_PATTERN = r'^"(?:[^"]++|"")*+"'
QUOTED_FIELD_PATTERN = CLOSED_QUOTE_PATTERN + r"\z"
# Seconds since 1970 of the years 1 to 9999, which timestamps can hold everywhere.
TIMESTAMP_SECONDS = (-62135596800, 253402300799)


def text_or_empty(line: Column) -> Column:
    """The line's text, with a missing (NULL) line read as an empty line."""
    return F.coalesce(line, F.lit(""))


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split at every separator, keeping empty fields (also trailing ones)."""
    return F.split(line, sep, -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position`` of a field array, NULL when the line is short."""
    return F.get(fields, position - 1)


def first_field(line: Column, sep: str = ",") -> Column:
    """Text before the first separator, or the whole line if it has none."""
    return F.substring_index(line, sep, 1)


def is_integer(text: Column) -> Column:
    """Whole number after trimming blanks, within the 64-bit range."""
    t = F.trim(text)
    return F.coalesce(t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull(),
                      F.lit(False))


def is_count(text: Column) -> Column:
    """Count value after trimming blanks: ``-?digits`` within the 64-bit range."""
    t = F.trim(text)
    return F.coalesce(t.rlike(COUNT_PATTERN) & t.try_cast("bigint").isNotNull(),
                      F.lit(False))


def is_decimal(text: Column) -> Column:
    """Decimal number after trimming blanks."""
    return F.coalesce(F.trim(text).rlike(DECIMAL_PATTERN), F.lit(False))


def to_long(text: Column) -> Column:
    """The text, blanks trimmed, as a 64-bit integer; NULL when it is not one."""
    return F.trim(text).try_cast("bigint")


def to_double(text: Column) -> Column:
    """The text, blanks trimmed, as a double; NULL when it is not a number."""
    return F.trim(text).try_cast("double")


def epoch_seconds_to_timestamp(text: Column) -> Column:
    """Epoch seconds written as text to a UTC timestamp; NULL outside the years
    1 to 9999."""
    seconds = to_long(text)
    return F.when(seconds.between(*TIMESTAMP_SECONDS), F.timestamp_seconds(seconds))


def cut_first(line: Column, sep: str = "\t") -> tuple[Column, Column]:
    """(text before the first ``sep``, text after it); '' after when absent."""
    parts = F.split(line, sep, 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def cut_last(line: Column, sep: str = "\t") -> tuple[Column, Column]:
    """(text before the last ``sep``, text after it); '' before when absent."""
    tail = F.substring_index(line, sep, -1)
    return line.substr(F.lit(1), F.length(line) - F.length(tail) - len(sep)), tail


def csv_fields(line: Column) -> Column:
    """Raw CSV fields of a line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)


def has_unclosed_quote(raw_fields: Column) -> Column:
    """True when a field opens a quote that is never closed. A field with text
    after its closing quote is closed, and read as written."""
    return F.exists(raw_fields,
                    lambda x: x.startswith('"') & ~x.rlike(CLOSED_QUOTE_PATTERN))


def unquote(raw: Column) -> Column:
    """Strip a field's enclosing quotes and undo doubled quotes inside."""
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw.rlike(QUOTED_FIELD_PATTERN), inner).otherwise(raw)


def join_tab(*cols: Column) -> Column:
    """Tab-joined text line; NULL fields are written as empty text."""
    return F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def render_pair(first: Column, second: Column) -> Column:
    """A pair as text: ``first, second``."""
    return F.concat_ws(", ", first, second)
