"""Conversions between delimited lines of decimal numbers and ``array<double>``."""

from pyspark.sql import Column
from pyspark.sql.functions import array, btrim, concat_ws, lit, split, when

# Text format: whitespace characters, number syntax and the output field separator.
# Quantifiers are possessive so that a line of thousands of fields needs no backtracking stack.
WHITESPACE_CHARS = " \t\r"
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?+[0-9]++"
SEPARATOR = ", "

# Supported input separator names and their regex patterns.
SEPARATORS = {
    "comma": ",",
    "semicolon": ";",
    "tab": "\t",
    "blanks": f"[{WHITESPACE_CHARS}]++",
}

_PADDING_PATTERN = f"[{WHITESPACE_CHARS}]*+"
_WHITESPACE_PATTERN = SEPARATORS["blanks"]
_WHITESPACE_DELIMITED_PATTERN = rf"\A{_PADDING_PATTERN}{NUMBER_PATTERN}(?:{_WHITESPACE_PATTERN}{NUMBER_PATTERN})*+{_PADDING_PATTERN}\z"


def _comma_delimited_pattern(last: str = NUMBER_PATTERN) -> str:
    return rf"\A{_PADDING_PATTERN}(?:{NUMBER_PATTERN}{_PADDING_PATTERN},{_PADDING_PATTERN})*+{last}{_PADDING_PATTERN}\z"


def _get_separator_pattern(separator: str) -> str:
    if separator not in SEPARATORS:
        raise ValueError(
            f"separator must be one of {list(SEPARATORS)}, not {separator!r}"
        )
    return SEPARATORS[separator]


def split_fields(line: Column, separator: str | None = None) -> Column:
    """Split a line on one of the ``SEPARATORS``. A blank line produces an empty array.

    If no separator is given, split on commas if the line has any, otherwise on whitespace.
    """
    trimmed = btrim(line, lit(WHITESPACE_CHARS))
    fields = when(
        trimmed != "", split(trimmed, _get_separator_pattern(separator or "blanks"))
    )
    fields = fields.otherwise(array().cast("array<string>"))
    return (
        fields
        if separator
        else when(line.contains(","), split(line, ",")).otherwise(fields)
    )


def is_numeric_line(line: Column, separator: str | None = None) -> Column:
    """Check that all ``split_fields`` values are decimal numbers; a cast is too permissive."""
    if separator is None:
        comma_match = when(line.contains(","), line.rlike(_comma_delimited_pattern()))
        return comma_match.otherwise(line.rlike(_WHITESPACE_DELIMITED_PATTERN))
    if (delimiter := _get_separator_pattern(separator)) == _WHITESPACE_PATTERN:
        return line.rlike(_WHITESPACE_DELIMITED_PATTERN)
    padding = f"[{WHITESPACE_CHARS.replace(delimiter, '')}]*+"
    line_pattern = (
        rf"\A{NUMBER_PATTERN}(?:{padding}{delimiter}{padding}{NUMBER_PATTERN})*+\z"
    )
    return btrim(line, lit(WHITESPACE_CHARS)).rlike(line_pattern)


def parse_csv_numbers(line: Column, last: str = NUMBER_PATTERN) -> Column:
    """Parse a numeric CSV line whose final field matches ``last``; return null otherwise."""
    return when(
        line.rlike(_comma_delimited_pattern(last)),
        split(line, ",").try_cast("array<double>"),
    )


def format_line(numbers: Column, label: Column | None = None) -> Column:
    """Format numbers and the label, if non-null, as a delimited line that round-trips exactly."""
    label_fields = [] if label is None else [label.cast("string")]
    return concat_ws(SEPARATOR, numbers.cast("array<string>"), *label_fields)
