"""Strict parsers for raw input text. Malformed values become null and are never coerced."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_DECIMAL_PATTERN = r"\A[+-]?+(\d++\.?+\d*+|\.\d++)([eE][+-]?+\d++)?+\z"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
_JSON_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_UNQUOTED_NAN_PATTERN = rf'\G((?:[^"N]++|"{_JSON_STRING_BODY_PATTERN}")*+)NaN'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_STRING_MARKER = "~"


def non_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strict_timestamp(text: Column) -> Column:
    """Parse a valid date and time separated by ``T`` or a space, with up to six fractional digits."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def strict_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def strict_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, case-insensitively."""
    return when(text.rlike(r"(?i)\A(true|false)\z"), text.try_cast("boolean"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Return null if the quoting is malformed."""
    quoted_split = regexp_extract_all(
        concat(lit(","), line), lit(f",({_CSV_FIELD_PATTERN})")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), quoted_split
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a field returned by ``split_csv_line``."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_json_values(line: Column, keys: Sequence[str]) -> Column:
    """Parse the values of ``keys`` into a struct of strings. Return null unless the line is exactly one JSON object.

    This works around two leniencies in ``from_json``. It does not distinguish 7 from "7", so every string is prefixed
    with a marker, which ``extract_json_string`` strips. It also ignores trailing content, so the line is wrapped in an
    array with its own hash as a sentinel: the sentinel is the second element only if the line is a single object.
    """
    sentinel = xxhash64(line).cast("string")
    sanitized = when(
        line.contains("NaN"), regexp_replace(line, _UNQUOTED_NAN_PATTERN, "$1null")
    ).otherwise(line)
    marked = regexp_replace(
        sanitized, f'"({_JSON_STRING_BODY_PATTERN})"', f'"{_STRING_MARKER}$1"'
    )
    wrapped = concat(lit('{"pair":['), marked, lit(',{"seal":'), sentinel, lit("}]}"))
    fields = ", ".join(f"`{_STRING_MARKER}{key}` string" for key in keys)
    parsed = from_json(
        wrapped,
        f"pair array<struct<{fields}, seal string>>, damaged string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(result: Column) -> Column:
        first = get(result["pair"], 0)
        second = get(result["pair"], 1)
        is_valid = (
            result["damaged"].isNull()
            & first.isNotNull()
            & (second["seal"] == sentinel)
        )
        return when(
            is_valid, struct(*[first[_STRING_MARKER + key].alias(key) for key in keys])
        )

    return transform(array(parsed), extract_single_object)[0]


def extract_json_string(value: Column) -> Column:
    """Strip the marker from a ``parse_json_values`` field. Return null if the value was not a JSON string."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))
