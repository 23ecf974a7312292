"""Strict string parsers. Malformed values become null instead of raising an error or being coerced."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    trim,
    when,
)

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONEY_PATTERN = r"^[+-]?[0-9]++(\.[0-9]{1,2})?\z"
# Matches a field and its trailing comma. Possessive quantifiers prevent a stack overflow on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def whole_number(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint, or return null if it overflows 64 bits."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. A plain cast would also accept ``12d`` and ``NaN``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def published_number(text: Column | str) -> Column:
    """Parse a finite number as formatted in statistical tables, allowing thousands separators and padding."""
    number = decimal_number(trim(replace(text, lit(","))))
    return when(F.abs(number) < math.inf, number)


def iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def date_or_month(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, or a ``yyyy-MM`` month as the first day of that month."""
    return iso_date(when(length(text) == 7, concat(text, lit("-01"))).otherwise(text))


def money(text: Column) -> Column:
    """Parse an optionally signed amount with up to two decimal places as an exact decimal."""
    return when(text.rlike(_MONEY_PATTERN), text.try_cast("decimal(21,2)"))


# Parsers for non-string CSV columns, keyed by type name.
PARSERS = {
    "bigint": whole_number,
    "double": decimal_number,
    "date": iso_date,
    "month": date_or_month,
    "money": money,
}


def split_csv_line(line: Column | str) -> Column:
    """Split a CSV line into a variable-length array of raw fields. Use ``field_text`` to unquote the ones needed."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def field_text(field: Column) -> Column:
    """Return a CSV field's untrimmed text, or null if empty. Only correctly quoted fields are unescaped."""
    quote = lit('"')
    escaped_quote = lit('""')
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith(quote) & field.endswith(quote) & (field != quote)
    return (
        when(field.isin("", '""'), None)
        .when(
            is_quoted & ~replace(inner, escaped_quote).contains(quote),
            replace(inner, escaped_quote, quote),
        )
        .otherwise(field)
    )
