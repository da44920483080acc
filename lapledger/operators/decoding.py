"""Strict JSON decoding with ``from_json``.

On its own, ``from_json`` is permissive in ways that would accept a malformed response as valid data:

- It stops after the first value, and reads a single object as a one-element array. The text is therefore
  parsed as the first element of a two-element array. The second (a sentinel) and the array's field name
  contain a random secret, so input that escapes its brackets displaces the sentinel and can't forge it.
- It coerces any value to a string where the schema declares one. The rare row with an ambiguous string
  such as ``5`` or ``true`` is therefore parsed again, with a marker prefixed to every quoted string.
"""

import secrets
from collections.abc import Callable
from functools import reduce
from json import dumps
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    explode,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from lapledger.schemas import TEXT, struct_of

STRING_MARKER = "s"

_SECRET = secrets.randbits(52)
_VALUES_FIELD = f"values_{_SECRET}"

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Matches an array, object, boolean or number that has been coerced to a string.
_NON_STRING_JSON_PATTERN = r"\A(?:[\[{]|(?:true|false|-?[\d.]++(?:[eE][+-]?\d+)?)\z)"

ColumnPredicate = Callable[[Column], Column]


def mark_strings(text: Column) -> Column:
    """Prefix every key and string in the JSON text with ``STRING_MARKER``. Malformed text stays malformed."""
    return regexp_replace(text, r'(?s)"((?:[^"\\]++|\\.)*+"?)', f'"{STRING_MARKER}$1')


def _build_sentinel(schema: DataType) -> tuple[object, list[str | int]]:
    """Return a value matching the schema with the secret in its first field, and the path to that field."""
    if isinstance(schema, ArrayType):
        value, path = _build_sentinel(schema.elementType)
        return [value], [0, *path]
    if isinstance(schema, StructType):
        value, path = _build_sentinel(schema[0].dataType)
        return {schema[0].name: value}, [schema[0].name, *path]
    return _SECRET, []


def _parse_enveloped(text: Column, schema: DataType) -> Column:
    envelope = concat(
        lit(f'{{"{_VALUES_FIELD}":['),
        text,
        lit(f",{dumps(_build_sentinel(schema)[0])}]}}"),
    )
    return from_json(
        envelope,
        struct_of(**{_VALUES_FIELD: ArrayType(schema)}, corrupt=TEXT),
        _JSON_OPTIONS,
    )


def _unwrap_envelope(envelope: Column) -> Column:
    return get(envelope[_VALUES_FIELD], 0)


def _has_single_value(envelope: Column, schema: DataType) -> Column:
    value = envelope[_VALUES_FIELD]
    for segment in [1, *_build_sentinel(schema)[1]]:
        value = get(value, segment) if isinstance(segment, int) else value[segment]
    return envelope["corrupt"].isNull() & value.try_cast("long").eqNullSafe(_SECRET)


def _mark_field_names(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return struct_of(
            **{
                STRING_MARKER + field.name: _mark_field_names(field.dataType)
                for field in schema
            }
        )
    return (
        ArrayType(_mark_field_names(schema.elementType))
        if isinstance(schema, ArrayType)
        else schema
    )


def _has_strings(schema: DataType) -> bool:
    if isinstance(schema, StructType):
        return any(_has_strings(field.dataType) for field in schema)
    return (
        _has_strings(schema.elementType)
        if isinstance(schema, ArrayType)
        else schema == TEXT
    )


def _all_strings_satisfy(
    value: Column, schema: DataType, predicate: ColumnPredicate
) -> Column:
    """Check that every non-null string satisfies the predicate. The schema must contain a string type."""
    if isinstance(schema, StructType):
        fields = [field for field in schema if _has_strings(field.dataType)]
        all_match = reduce(
            and_,
            [
                _all_strings_satisfy(value[field.name], field.dataType, predicate)
                for field in fields
            ],
        )
    elif isinstance(schema, ArrayType):
        all_match = forall(
            value,
            lambda element: _all_strings_satisfy(
                element, schema.elementType, predicate
            ),
        )
    else:
        all_match = predicate(value)
    return value.isNull() | all_match


def _strings_are_quoted(text: Column, schema: DataType) -> Column:
    def is_quoted(string: Column) -> Column:
        return string.startswith(STRING_MARKER)

    marked_schema = _mark_field_names(schema)
    parsed = array(_parse_enveloped(mark_strings(text), marked_schema))
    return exists(
        parsed,
        lambda envelope: _all_strings_satisfy(
            _unwrap_envelope(envelope), marked_schema, is_quoted
        ),
    )


def _with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a generator to block predicate pushdown, so filters don't re-evaluate it."""
    return explode(array(value))


def decode_json(
    df: DataFrame,
    text: Column,
    schema: DataType,
    output_col: str,
    validator: ColumnPredicate = lambda value: lit(True),
    raw_strings: bool = False,
) -> DataFrame:
    """Parse JSON into ``output_col``, which is null unless the entire text is one value matching the schema.

    Missing fields decode to null and undeclared fields are ignored. ``validator`` can reject additional values.
    With ``raw_strings``, a string field accepts any value as its JSON text.
    """
    envelope = col(output_col)
    is_valid = _has_single_value(envelope, schema) & validator(
        _unwrap_envelope(envelope)
    )
    if _has_strings(schema) and not raw_strings:
        is_unambiguous = _all_strings_satisfy(
            _unwrap_envelope(envelope),
            schema,
            lambda string: ~string.rlike(_NON_STRING_JSON_PATTERN),
        )
        is_valid &= is_unambiguous | _strings_are_quoted(text, schema)
    return (
        df.withColumn(
            output_col, _with_pushdown_barrier(_parse_enveloped(text, schema))
        )
        .withColumn(output_col, when(is_valid, _unwrap_envelope(envelope)))
        .withColumn(output_col, _with_pushdown_barrier(col(output_col)))
    )


def is_json(text: Column) -> Column:
    """Check whether the entire text is a single well-formed JSON value of any type."""
    return exists(
        array(_parse_enveloped(text, TEXT)),
        lambda envelope: _has_single_value(envelope, TEXT),
    )
