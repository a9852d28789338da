"""Array expressions that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from claimsift.functions.evaluation import let


def index_range(start: Column | int, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``, or an empty array if ``stop <= start``."""
    start = lit(start)
    return when(stop > start, sequence(start, stop - 1)).otherwise(array())


def between(values: Column, start: Column, stop: Column) -> Column:
    """Return the elements at indices ``[start, stop)``, with null for out-of-bounds indices.

    Avoids Spark's built-in ``slice``, which copies the whole array on each call inside a lambda.
    """
    return transform(index_range(start, stop), lambda i: get(values, i))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan by doubling the stride; appending one by one would be quadratic."""
    passes = index_range(0, ceil(log2(size(values))).cast("int"))
    return aggregate(
        transform(passes, lambda power: F.pow(lit(2), power).cast("int")),
        values,
        lambda acc, stride: transform(
            acc, lambda value, i: combine(value, get(acc, i - stride))
        ),
    )


def running_sum(values: Column) -> Column:
    """Return the inclusive cumulative sum of the array."""
    return _prefix_scan(values, lambda value, prev: value + coalesce(prev, lit(0)))


def running_max(values: Column) -> Column:
    """Return the inclusive cumulative maximum of the array."""
    return _prefix_scan(values, greatest)


def transform_with_prev_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(span, prev_max_end)`` to each span. Spans must be sorted by ``start``.

    ``prev_max_end`` is the maximum ``end`` of the preceding spans, or 0 for the first span.
    """
    return let(
        running_max(spans["end"]),
        lambda max_ends: transform(
            spans, lambda span, i: func(span, coalesce(get(max_ends, i - 1), lit(0)))
        ),
    )


def total(values: Column, spark_type: str = "bigint") -> Column:
    """Return the sum of the elements, or 0 for an empty array."""
    return aggregate(values, lit(0).cast(spark_type), lambda acc, value: acc + value)


def comma_join_distinct(values: Column) -> Column:
    """Return the distinct non-null values as a comma-separated string in lexicographic order."""
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")
