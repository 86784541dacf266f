"""Expressions for parsing and formatting numbers, lists and timestamps.

Parsers return null unless the input matches the format exactly. The patterns use possessive
quantifiers, so a list of any length is matched without backtracking or deep recursion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PADDING_PATTERN = r"[ \t\r]*+"
NUMBER_PATTERN = r"-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]{0,8}+)"
_DECIMAL_PATTERN = r"-?[0-9]++\.[0-9]++"
_PAIR_PATTERN = rf"\[ *+{_DECIMAL_PATTERN} *+, *+{_DECIMAL_PATTERN} *+\]"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(text, F.lit(" \t\r"))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches the regular expression."""
    return text.rlike(rf"^(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether `text` is empty or contains only spaces, tabs and carriage returns."""
    return is_full_match(text, PADDING_PATTERN)


def _is_list_of(text: Column, item_pattern: str) -> Column:
    return is_full_match(
        text, rf"\[ *+(?:{item_pattern}(?: *+, *+{item_pattern})*+ *+)?\]"
    )


def read_integer_list(text: Column) -> Column:
    """Parse a list such as `[0, 1, 1]` as `array<int>`."""
    return F.when(_is_list_of(text, _INTEGER_PATTERN), F.from_json(text, "array<int>"))


def read_pair_list(text: Column) -> Column:
    """Read a list such as `[[0.25, 0.75], [1.0, 0.0]]` as `array<array<double>>`."""
    parsed = F.from_json(
        text, "array<array<double>>", {"allowNumericLeadingZeros": "true"}
    )
    return F.when(_is_list_of(text, _PAIR_PATTERN), parsed)


def read_time(text: Column) -> Column:
    """Parse a valid `YYYY-MM-DD HH:MM:SS` timestamp as `timestamp_ntz`."""
    return F.when(
        is_full_match(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS`, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def write_probability(value: Column) -> Column:
    """Format a finite number with 1 to 4 decimals and no exponent, such as `1.0` or `0.0001`."""
    decimal_str = value.try_cast("decimal(18, 4)").cast("string")
    return F.regexp_replace(
        F.coalesce(decimal_str, F.format_string("%.4f", value)), "0{1,3}$", ""
    )


def format_list_items(items: Column) -> Column:
    """Format an array as a comma-separated string, such as `0, 1, 1`."""
    return F.array_join(items.cast("array<string>"), ", ")


def format_list(items: Column) -> Column:
    """Format an array as a bracketed list, such as `[0, 1, 1]`."""
    return F.concat(F.lit("["), format_list_items(items), F.lit("]"))
