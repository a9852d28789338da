"""Parse CSV records into typed claims and validate them against the declared schema.

Records are rows with ``file_name``, ``record_no`` and ``record_text``; other columns pass through.
A record contains either the input columns or all columns of the claims table, in schema order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    expr,
    get,
    lit,
    size,
    transform,
    when,
)

from claimsift.functions import csv_text
from claimsift.functions.evaluation import evaluate_once
from claimsift.schema import CLAIM_COLUMNS, CLAIM_FIELDS, INPUT_COLUMNS, Field


def is_header() -> Column:
    """Return a predicate that matches each file's header record."""
    return col("record_no") == 1


def split_fields(records: DataFrame) -> DataFrame:
    """Split non-header records into a ``fields`` array and add a ``complete`` flag.

    Null tokens are normalized to null. A record is complete if its entire text parses into the
    expected number of fields.
    """
    has_valid_field_count = size("cells").isin(len(INPUT_COLUMNS), len(CLAIM_COLUMNS))
    is_fully_parsed = array_join("cells", ",") == col("record_text")
    unquoted = transform("cells", csv_text.unquote)
    return (
        records.filter(~is_header())
        .withColumn(
            "cells", evaluate_once(csv_text.extract_raw_fields(col("record_text")))
        )
        .withColumn("fields", transform(unquoted, csv_text.normalize_null))
        .withColumn("complete", has_valid_field_count & is_fully_parsed)
        .drop("cells")
    )


def _validation_errors() -> Column:
    """What is wrong with a split record, as in 'age: bad_bigint, auto_make: too_long', or ''."""

    def field_error(index: int, field: Field) -> Column:
        text = expr(f"get(fields, {index})")
        error_code = "too_long" if field.kind == "text" else f"bad_{field.kind}"
        return when(
            text.isNotNull() & ~csv_text.is_valid_value(text, field),
            f"{field.name}: {error_code}",
        )

    errors = concat_ws(", ", *(field_error(*item) for item in enumerate(CLAIM_FIELDS)))
    return when(col("complete"), errors).otherwise("*: field_count")


def _with_validation_errors(records: DataFrame) -> DataFrame:
    return split_fields(records).withColumn(
        "findings", evaluate_once(_validation_errors())
    )


def schema_violations(records: DataFrame) -> DataFrame:
    """Return one row per invalid field, or per record with the wrong number of fields."""
    index = array_position(lit(list(CLAIM_COLUMNS)), col("column_name")).cast("int") - 1
    return (
        _with_validation_errors(records)
        .filter(col("findings") != "")
        .select(
            "*",
            expr("explode(str_to_map(findings, ', ', ': ')) AS (column_name, problem)"),
        )
        .select(
            "file_name",
            "record_no",
            "column_name",
            get("fields", 0).alias("claim_id"),
            "problem",
            get("fields", index).alias("raw_value"),
        )
    )


def validate_records(records: DataFrame, require_id: bool = False) -> DataFrame:
    """Validate non-header records and cast the valid ones to typed claim columns.

    Invalid records keep their raw text and get a ``reject_reason`` listing every invalid field,
    e.g. 'age: bad_bigint, auto_make: too_long'.
    """
    reason = when(col("findings") != "", col("findings"))
    if require_id:
        reason = reason.when(get("fields", 0).isNull(), "claim_id: missing")
    is_accepted = col("reject_reason").isNull()
    cast_exprs = (
        f"try_cast(get(fields, {index}) AS {field.spark_type}) AS {field.name}"
        for index, field in enumerate(CLAIM_FIELDS)
    )
    metadata_columns = (name for name in records.columns if name != "record_text")
    return (
        _with_validation_errors(records)
        .withColumn("reject_reason", reason)
        .withColumn("fields", when(is_accepted, col("fields")))
        .withColumn("record_text", when(~is_accepted, col("record_text")))
        .selectExpr(*cast_exprs, *metadata_columns, "record_text", "reject_reason")
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return valid records as typed claims with their source metadata columns."""
    return validated.filter(col("reject_reason").isNull()).drop(
        "record_text", "reject_reason"
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return invalid records with their raw text and reject reason."""
    return validated.filter(col("reject_reason").isNotNull()).drop(*CLAIM_COLUMNS)
