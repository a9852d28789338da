"""Parse CSV records into fields and validate them against their declared types.

``from_csv`` is not suitable here. It cannot distinguish a missing field from an empty one, drops
some control characters, and fails the whole job on a single record with too many fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from claimsift.functions.json_text import is_json
from claimsift.functions.text import concat_text
from claimsift.schema import Field

# Strings that represent null in claim files, whether quoted or not.
NULL_TOKENS = ("NULL", "null", "None", "")

_FIELD_PATTERN = r'\G((?:"[^"]*")++|(?!")[^,]*),'

# Spark's casts also accept padding, 'NaN', '1d' or '2024-1', so values must match these first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)?",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r"([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?",
}


def extract_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, keeping quotes and stopping at the first malformed quoting."""
    return regexp_extract_all(concat_text(record, ","), lit(_FIELD_PATTERN))


def unquote(cell: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    content = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )


def normalize_null(text: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def is_valid_value(text: Column, field: Field) -> Column:
    """Check whether a non-null string is valid for the field's declared type."""
    if field.kind == "text":
        return length(text) <= field.width
    if field.kind == "json":
        return is_json(text)
    value = text.try_cast(field.spark_type)
    in_range = (
        F.abs(value) < float("inf") if field.kind == "double" else value.isNotNull()
    )
    return text.rlike(rf"\A{_TYPE_PATTERNS[field.kind]}\z") & in_range
