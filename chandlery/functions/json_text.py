"""Strict, lossless JSON parsing on top of ``from_json``.

By default, ``from_json`` ignores trailing content after the first value and converts numbers to
strings via a double. Neither is acceptable for price data.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    when,
    xxhash64,
)

from chandlery.functions.columns import ColumnOrName, as_column, evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# From the end of the last match, skip strings and punctuation to the next number that is not a key.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*+:)'
)
# Matches a string, capturing its content only if it is an object key.
_KEY_OR_VALUE_PATTERN = r'"(?:((?:[^"\\]++|\\.)*+)"(?=\s*+:)|(?:[^"\\]++|\\.)*+")'
_MAYBE_QUOTED_JSON_PATTERN = r'"\s*+[\[{\\]'


def quote_numbers(text: ColumnOrName) -> Column:
    """Wrap each number in the JSON text in quotes, preserving its exact representation."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def blank_string_values(text: ColumnOrName) -> Column:
    """Replace every string value in the JSON text with an empty string, leaving keys intact.

    This distinguishes nested values from JSON-encoded strings, which look alike when read as text.
    """
    return regexp_replace(text, _KEY_OR_VALUE_PATTERN, '"$1"')


def may_contain_quoted_json(text: ColumnOrName) -> Column:
    """Cheaply detect string-encoded arrays or objects. Allows false positives, never negatives."""
    return as_column(text).rlike(_MAYBE_QUOTED_JSON_PATTERN)


def parse_json_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse the text as ``data_type``; null unless it is exactly one JSON value of that type."""
    return _parse_with_sentinel(as_column(text), data_type)["value"]


def is_json(text: ColumnOrName) -> Column:
    """Return whether the entire text is a single JSON value."""
    return _parse_with_sentinel(as_column(text), "string").isNotNull()


def _parse_with_sentinel(text: Column, data_type: str) -> Column:
    """Parse the text as the first entry of a wrapper object, followed by a sentinel key.

    The sentinel is parsed as the second key only if the text is exactly one value. The sentinel is
    a hash of the text, so trailing content cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit('{"document":'), text, lit(',"'), sentinel, lit('":null}'))
    entries = map_entries(
        from_json(wrapped, f"map<string,{data_type}>", _STRICT_JSON_OPTIONS)
    )
    return evaluate_once(
        entries, lambda parsed: when(get(parsed, 1)["key"] == sentinel, parsed[0])
    )
