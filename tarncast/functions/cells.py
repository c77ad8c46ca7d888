"""Strict parsers for CSV cells. Whitespace is not trimmed, and malformed cells return null instead of raising.

The patterns use possessive quantifiers, so invalid input of any length is rejected in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarncast.functions.values import as_column

MISSING = "NA"

_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = _DATE_PATTERN + r"(?:T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)?"
_HOUR_MINUTE_PATTERN = r"[0-9]{2}:[0-9]{2}"
_ISO_TIME_PATTERN = rf"{_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-9]{{2}}(?:\.[0-9]++)?+(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?+)?+)?+"
_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Accepted formats per data type. Spark's casts are more lenient, accepting `2025` as a date and `1d` as a number.
_PATTERNS_BY_TYPE = {
    "double": rf"(?:{_NUMBER_PATTERN}|NaN|[+-]?+Inf(?:inity)?+)",
    "int": "[+-]?+[0-9]++",
    "bigint": "[+-]?+[0-9]++",
    "boolean": "(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _ISO_TIME_PATTERN,
}


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse(cell: Column | str, pattern: str, data_type: str) -> Column:
    cell = as_column(cell)
    return F.when(_matches(cell, pattern), cell.try_cast(data_type))


def is_missing(cell: Column | str) -> Column:
    """Check whether a cell is null, empty or NA."""
    cell = as_column(cell)
    return cell.isNull() | cell.isin("", MISSING)


def null_if_missing(cell: Column | str) -> Column:
    """Return the cell's text, or null if it is missing."""
    return F.when(~is_missing(cell), as_column(cell))


def is_malformed(cell: Column | str, data_type: str) -> Column:
    """Check whether a cell is present but invalid for the given non-string data type."""
    is_valid = _matches(as_column(cell), _PATTERNS_BY_TYPE[data_type])
    # A well-formed double always casts successfully, but a well-formed date or integer can be out of range.
    if data_type != "double":
        is_valid &= as_column(cell).try_cast(data_type).isNotNull()
    return ~is_missing(cell) & ~is_valid


def parse_number(cell: Column | str) -> Column:
    """Parse an ASCII decimal with optional sign and exponent. Special values such as NaN and Inf return null."""
    return _parse(cell, _NUMBER_PATTERN, "double")


def parse_date(cell: Column | str) -> Column:
    """Parse a valid calendar date in the form 2025-03-04."""
    return _parse(cell, _DATE_PATTERN, "date")


def parse_time(cell: Column | str) -> Column:
    """Parse a valid UTC timestamp in the form 2025-03-04T00:00:00Z. Date-only values are parsed as midnight."""
    return _parse(cell, _TIME_PATTERN, "timestamp_ntz")


def split_cells(line: Column | str, n_columns: int) -> Column:
    """Split a CSV line into cells, preserving quotes. Return null unless it has `n_columns` cells and valid quoting.

    `from_csv` silently repairs stray quotes, which would let malformed lines through.
    """
    line = as_column(line)
    is_well_formed = _matches(
        line, f"{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{{n_columns - 1}}}"
    )
    return F.when(
        is_well_formed,
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),")),
    )


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a cell returned by `split_cells` and unescape doubled quotes."""
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
