"""CSV parsing for shop exports: a header row, optional double quotes escaped by doubling, and literal backslashes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from enum import IntFlag

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_as,
    parse_iso_time,
)
from triplake.schemas import STRING, quote_identifier, schema_of

DIALECT = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
MALFORMED = "malformed_line"

# The parser preallocates space for this many fields per line and fails on lines that have more.
MAX_FIELDS = 1_000_000

_PREVIEW_ROWS = 1000
_FIELD_AND_COMMA = r'(?:"(?:[^"]++|"")*+")?+[^,]*+,'


class ValueType(IntFlag):
    """Bit flags for the types that a string value can be parsed as."""

    WHOLE = 1
    LONG_WHOLE = 2
    DECIMAL = 4
    TIME = 8
    TEXT = 16


NUMERIC_TYPES = ValueType.WHOLE | ValueType.LONG_WHOLE | ValueType.DECIMAL
PARSERS: dict[ValueType, Callable[[Column], Column]] = {
    ValueType.WHOLE: lambda text: parse_as(text, INTEGER_PATTERN, "bigint"),
    ValueType.LONG_WHOLE: lambda text: parse_as(
        text, INTEGER_PATTERN, "decimal(38, 0)"
    ),
    ValueType.DECIMAL: lambda text: parse_as(text, DECIMAL_PATTERN, "double"),
    ValueType.TIME: parse_iso_time,
    ValueType.TEXT: lambda text: text,
}


def read_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read CSV files with a header row. Missing fields are null and extra fields are ignored.

    With ``infer_types``, an initial full scan infers each column's narrowest type. Spark's schema
    inference isn't used because it alters values: it reads the code ``12D`` as the number 12.
    """
    df = spark.read.options(header=True, maxColumns=MAX_FIELDS, **DIALECT).csv(path)
    if not infer_types or not df.columns:
        return df
    # Inferred types only widen, so the full scan can skip any type that the first rows rule out.
    observed = _update_observed_types(
        df.limit(_PREVIEW_ROWS), dict.fromkeys(df.columns, ValueType(0))
    )
    observed = _update_observed_types(df, observed)
    return df.select(
        [
            PARSERS[_resolve_common_type(types)](_column(name)).alias(name)
            for name, types in observed.items()
        ]
    )


def split_line(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of strings, setting ``malformed_line`` if the field count is wrong.

    Lines long enough to exceed the parser's field limit are truncated after the last expected field and its comma.
    """
    schema = schema_of(**dict.fromkeys([*field_names, MALFORMED], STRING))
    truncated_line = F.regexp_substr(
        line, F.lit(rf"\A(?:{_FIELD_AND_COMMA}){{{len(field_names)}}}")
    )
    options = {
        **DIALECT,
        "maxColumns": str(MAX_FIELDS),
        "columnNameOfCorruptRecord": MALFORMED,
    }
    parser_input = F.coalesce(
        F.when(F.octet_length(line) >= MAX_FIELDS, truncated_line), line
    )
    return F.from_csv(parser_input, schema.simpleString(), options)


def _column(name: str) -> Column:
    return F.col(quote_identifier(name))


def _update_observed_types(
    df: DataFrame, observed: Mapping[str, ValueType]
) -> dict[str, ValueType]:
    """Return ``observed`` merged with the value types in ``df``, skipping columns already resolved to text."""
    unresolved = {
        name: types
        for name, types in observed.items()
        if _resolve_common_type(types) != ValueType.TEXT
    }
    if not unresolved:
        return dict(observed)
    masks = df.agg(
        *[
            F.bit_or(_infer_value_type(_column(name), types))
            for name, types in unresolved.items()
        ]
    ).first()
    return {
        **observed,
        **{
            name: observed[name] | ValueType(mask or 0)
            for name, mask in zip(unresolved, masks, strict=True)
        },
    }


def _infer_value_type(text: Column, observed: ValueType) -> Column:
    """Infer a value's narrowest type that is compatible with its column's observed types. Null input gives null."""
    candidates = [
        value_type
        for value_type in ValueType
        if _resolve_common_type(observed | value_type) == value_type
    ]
    return F.coalesce(
        *[
            F.when(PARSERS[value_type](text).isNotNull(), int(value_type))
            for value_type in candidates
        ]
    )


def _resolve_common_type(observed: ValueType) -> ValueType:
    if observed in NUMERIC_TYPES:
        return max(observed, default=ValueType.WHOLE)
    return ValueType.TIME if observed == ValueType.TIME else ValueType.TEXT
