"""Binary search over a sorted array column."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def partition_point(
    values: Column, size: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the elements matching ``predicate`` in an array of length ``size`` by binary search.

    All matching elements must precede the non-matching ones.
    """

    def advance(offset: Column, step: Column) -> Column:
        return when(predicate(get(values, offset + step - 1)), offset + step).otherwise(
            offset
        )

    step_sizes = [2**power for power in reversed(range(size.bit_length() or 1))]
    return aggregate(lit(step_sizes), lit(0), advance)
