"""Helpers to avoid repeated evaluation of Spark expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit, transform


def evaluate_once(value: Column) -> Column:
    """Evaluate an expression once per row, regardless of how it is used downstream.

    The optimizer inlines a column's expression into every filter on that column, which repeats
    expensive parsing. Emitting the value from a generator acts as an optimization barrier. Use it
    as a top-level column expression, as in ``df.withColumn("parsed", evaluate_once(...))``.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every element, and may inline a column's
    definition there. Binding the value to a lambda variable avoids both.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def typed_literal(value: object, spark_type: str) -> Column:
    """Build a single literal of the given type from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value)), spark_type)
