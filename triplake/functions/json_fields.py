"""Strict JSON object parsing, where a type mismatch in one field does not affect the others.

Every field is parsed as a string, which works for any JSON value. To distinguish ``"7"`` from ``7``, every string
literal, including keys, is prefixed with a marker before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from triplake.functions.parsing import parse_time
from triplake.schemas import TIMESTAMP, STRING

_STRING_MARKER = "~"
_UNLIMITED = str(2**31 - 1)
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}

# The closing quote is optional so that truncated input is scanned only once.
_REST_OF_STRING = r'([^"\\]*+(?s:\\.[^"\\]*+)*+"?)'
# The parser's key length limit is not configurable, so long well-formed keys, which no schema uses, are blanked out.
_LONG_NAME_THRESHOLD = 4096
_LONG_NAME_PATTERN = rf'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}}){{{_LONG_NAME_THRESHOLD},}}+(?="\s*+:)'


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON string for use with ``is_complete_object`` and ``object_field``.

    Fields outside ``schema`` may have any size and nesting depth.

    Spark ignores anything after the first JSON value. To detect trailing content, the input is wrapped in an array
    whose second element must be a sentinel. The input cannot spoof the sentinel because its key has no marker.
    """
    envelope = F.concat(
        F.lit('{"items":['), _mark_strings(text), F.lit(',{"seal":true}]}')
    )
    fields_ddl = ", ".join(f"`{_STRING_MARKER}{name}`: string" for name in schema.names)
    return F.from_json(
        envelope,
        f"items array<struct<{fields_ddl}, seal: boolean>>, error string",
        _JSON_OPTIONS,
    )


def is_complete_object(parsed: Column) -> Column:
    """Check whether the input was exactly one well-formed JSON object."""
    payload, sentinel = (F.get(parsed["items"], index) for index in range(2))
    return parsed["error"].isNull() & payload.isNotNull() & sentinel["seal"].isNotNull()


def object_field(parsed: Column, name: str, data_type: DataType) -> Column:
    """Return a field's value, or null if it is missing or has the wrong JSON type, such as a quoted number."""
    value = F.get(parsed["items"], 0)[_STRING_MARKER + name]
    if data_type not in (STRING, TIMESTAMP):
        # The parser renders a number that overflows a double as "Infinity", including the quotes.
        return F.btrim(value, F.lit('"')).try_cast(data_type)
    string_value = F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    )
    return string_value if data_type == STRING else parse_time(string_value, "T")


def _mark_strings(text: Column) -> Column:
    def add_markers(skip_pattern: str) -> Column:
        return F.regexp_replace(
            text, f'"{skip_pattern}{_REST_OF_STRING}', f'"{_STRING_MARKER}$1'
        )

    return F.when(
        F.octet_length(text) < _LONG_NAME_THRESHOLD, add_markers("")
    ).otherwise(add_markers(f"(?:{_LONG_NAME_PATTERN})?+"))
