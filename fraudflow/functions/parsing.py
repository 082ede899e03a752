"""Column expressions that type the text cells of a delivered feed line.

Every rule is a built-in Spark expression (regular expressions, ``try_cast``)
so typing stays inside whole-stage code generation; a cell that does not
follow its rule becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudflow import schema

# A plain decimal number: optional sign, digits with at most one decimal
# point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Special floating point spellings accepted in any case.
NOT_A_NUMBER = "nan"
POSITIVE_INFINITY = "infinity"
NEGATIVE_INFINITY = "-infinity"

# Wall-clock timestamp: date, a space or T, time, up to six fraction digits,
# then an optional offset (Z or +hh:mm) that is dropped.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)"
    r"(Z|z|[+-][0-9]{2}:?[0-9]{2})?$"
)

# The same without an offset, which Spark reads as it is.
PLAIN_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Spellings of a fraud label, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

# White space removed around a cell: space, tab, line breaks, form feeds.
EDGE_SPACE = " \t\n\r\x0b\x0c"

# Offset suffix of a timestamp, dropped to keep the wall clock.
OFFSET_SUFFIX = r"(Z|z|[+-][0-9]{2}:?[0-9]{2})$"


def strip_space(cell: Column) -> Column:
    """Removes surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(cell, F.lit(EDGE_SPACE))


def parse_number(text: Column) -> Column:
    """Trimmed text to double; NaN and infinities by name; anything else is null."""
    named = F.lower(text).isin(NOT_A_NUMBER, POSITIVE_INFINITY, NEGATIVE_INFINITY)
    return F.when(text.rlike(NUMBER_PATTERN) | named, text.try_cast(T.DoubleType()))


def parse_timestamp(text: Column) -> Column:
    """Trimmed text to a wall-clock ``timestamp_ntz``; an offset is dropped, not applied."""
    wall = F.regexp_replace(text, OFFSET_SUFFIX, "")
    clock = F.concat(F.substring(wall, 1, 10), F.lit(" "), F.substring(wall, 12, 32))
    plain = F.when(text.rlike(PLAIN_TIMESTAMP), text.try_cast(T.TimestampNTZType()))
    return plain.when(text.rlike(TIMESTAMP_PATTERN), clock.try_cast(T.TimestampNTZType()))


def parse_flag(text: Column) -> Column:
    """Trimmed text to boolean by the accepted true and false spellings."""
    word = F.lower(text)
    return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))


def needs_trim(name: str) -> bool:
    """Whether a raw field is parsed from its trimmed text."""
    return name == "transaction_id" or not isinstance(schema.RAW_TYPES[name], T.StringType)


def parse_cell(name: str, text: Column) -> Column:
    """Types one raw field from its trimmed text (text fields: the cell as is)."""
    data_type = schema.RAW_TYPES[name]
    if isinstance(data_type, T.DoubleType):
        return parse_number(text)
    if isinstance(data_type, T.TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(data_type, T.BooleanType):
        return parse_flag(text)
    return text
