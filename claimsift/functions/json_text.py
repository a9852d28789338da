"""Strict parsing of JSON strings with an unknown schema.

Spark's JSON parsers stop after the first value, so they parse '2 points: {...}' as the number 2.
To detect this, the input is wrapped as ``[text, checksum]``, where the checksum is the input's
hash. The checksum is parsed as the second element only if the input is exactly one JSON value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    substr,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from claimsift.functions.evaluation import let, evaluate_once
from claimsift.functions.text import concat_text

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A cheap check on the first character filters out plain text and avoids parser exceptions.
_VALUE_START_PATTERN = r'\A[ \t\r\n]*+[{\["0-9tfn-]'

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Type tag prefixed to strings. No other JSON value starts with this letter.
_TAG = "s"


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_checksum(text: Column) -> Column:
    return when(
        text.rlike(_VALUE_START_PATTERN),
        concat_text("[", text, ",", _checksum(text), "]"),
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one standard JSON value. Returns false for null."""
    elements = from_json(
        _wrap_with_checksum(text), "array<string>", _STRICT_JSON_OPTIONS
    )
    return get(elements, 1).eqNullSafe(_checksum(text))


def with_parsed(rows: DataFrame, name: str, text: Column) -> DataFrame:
    """Add the parsed JSON as column ``name``, to be read with ``read_as``.

    The column is null unless the text is exactly one JSON value without duplicate keys. This takes
    a DataFrame because within a single expression Spark would run the parser twice.
    """
    wrapped = col(name)
    checksum_matches = try_variant_get(wrapped, "$[1]", "bigint") == xxhash64(text)
    parsed = rows.withColumn(
        name, evaluate_once(try_parse_json(_wrap_with_checksum(text)))
    )
    return parsed.withColumn(name, when(checksum_matches, wrapped))


def read_as(parsed: Column, data_type: str) -> Column:
    """Cast parsed JSON to the given type. Parts that do not match the schema become null.

    ``variant`` leaves keep their JSON type, so ``as_string`` and ``as_number`` can distinguish them.
    """
    return try_variant_get(parsed, "$[0]", data_type)


def as_string(value: Column) -> Column:
    """Return the decoded JSON string, or null for any other type.

    Every value can be cast to string, but only a string can be cast to binary.
    """
    return value.try_cast("binary").cast("string")


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def with_tagged_json(rows: DataFrame, name: str, text: Column) -> DataFrame:
    """Add column ``name`` with a type tag prefixed to each JSON string, or null for invalid JSON.

    Unlike ``with_parsed``, this accepts duplicate keys and uses the last value. The parsers that
    allow duplicates return every value as a string, so the tag is needed to distinguish "1" from 1.
    """
    tagged = regexp_replace(text, _STRING_PATTERN, f'"{_TAG}$1"')
    return rows.withColumn(name, evaluate_once(when(is_json(text), tagged)))


def tagged_elements(tagged: Column) -> Column:
    """Return the elements of a tagged array, or null if the value is not an array."""
    array_json = let(tagged, lambda text: when(text.rlike(r"\A\s*\["), text))
    return from_json(array_json, "array<string>")


def tagged_members(
    tagged: Column,
    field_names: Sequence[str],
    transform: Callable[[dict[str, Column]], Column],
) -> Column:
    """Apply ``transform`` to a tagged object's named fields, which are all null for non-objects."""
    schema = ", ".join(f"{_TAG}{name} string" for name in field_names)
    parsed = from_json(when(tagged.rlike(r"\A\s*\{"), tagged), schema)
    return let(
        parsed,
        lambda fields: transform({name: fields[_TAG + name] for name in field_names}),
    )


def tagged_string(tagged: Column) -> Column:
    """Return a tagged element or field as an untagged string, or null for any other type."""
    return when(tagged.startswith(_TAG), substr(tagged, lit(2)))


def tagged_boolean(tagged: Column) -> Column:
    """Return a tagged element or field as a boolean, or null for any other type."""
    return when(tagged.isin("true", "false"), tagged == "true")
