"""Column expressions for strict CSV parsing.

Spark's built-in reader repairs stray quotes and casts ``1d`` or ``Infinity`` to numbers. These expressions
reject such input, so that a malformed line is quarantined instead of being parsed into plausible values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType

# Tokens treated as missing values, matching the defaults of pandas' CSV reader.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# In a record, text may follow the closing quote, and a quote that does not start its field is a literal character.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_RECORD_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'
_CLOSED_RECORD = rf"\A{_RECORD_FIELD}(?:,{_RECORD_FIELD})*+\z"
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_ISO_DAY = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if quotes do not enclose a whole field."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def ends_in_quotes(line: Column, begins_in_quotes: bool) -> Column:
    """Return whether a line of a record ends inside a quoted field."""
    from_field_start = F.concat(F.lit('"'), line) if begins_in_quotes else line
    return F.when(
        line.contains('"'), ~from_field_start.rlike(_CLOSED_RECORD)
    ).otherwise(begins_in_quotes)


def record_fields(record: Column | str) -> Column:
    """Split a record into raw fields, keeping their quotes. All quoted fields must be closed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_RECORD_FIELD}),")
    )
    return F.when(F.contains(record, F.lit('"')), quoted_fields).otherwise(
        F.split(record, ",")
    )


def record_values(record: Column | str) -> Column:
    """Return the :func:`record_fields` with enclosing quotes stripped and doubled quotes unescaped."""

    def unquote_field(field: Column) -> Column:
        inner = F.regexp_extract(field, rf"\A{_QUOTED}", 1)
        unquoted = F.concat(
            F.replace(inner, F.lit('""'), F.lit('"')),
            F.substr(field, F.length(inner) + 3),
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    fields = record_fields(record)
    return F.when(
        F.contains(record, F.lit('"')), F.transform(fields, unquote_field)
    ).otherwise(fields)


def normalize_quoting(record: Column) -> Column:
    """Requote a record so that :func:`split_fields` accepts it, preserving its values."""
    escaped = F.transform(
        record_values(record), lambda value: F.replace(value, F.lit('"'), F.lit('""'))
    )
    return F.when(record.rlike(_LINE), record).otherwise(
        F.concat(F.lit('"'), F.array_join(escaped, '","'), F.lit('"'))
    )


def nullify_missing_tokens(text: Column) -> Column:
    """Replace text that exactly matches a missing-value token with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces. Return null if invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < math.inf), number)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as the given type, returning null if invalid. Dates must use the ``yyyy-MM-dd`` format."""
    if isinstance(data_type, DoubleType):
        return parse_number(text)
    if isinstance(data_type, DateType):
        return F.when(text.rlike(_ISO_DAY), text.try_cast("date"))
    return text.try_cast(data_type)
