"""Distributed ranks and running aggregates over groups of any size.

Spark processes each window partition in a single task. These operators range-partition the rows
into slices of roughly equal size, run the window within each slice, and combine the result with the
other slices' totals, taken from a summary with a few rows per slice. The range bounds are sampled
and embedded in the plan as a literal, so slicing is deterministic across task retries. The bounds
affect only load balancing, never the result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)

from claimsift.functions.search import partition_point
from claimsift.operators.keyed import join_on
from claimsift.sources.scratch import materialize

ROWS_PER_SLICE = 500_000
MAX_SLICES = 20_000
# Slices are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 20
_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _slice(keyed: DataFrame) -> tuple[DataFrame, Column]:
    """Add ``_slice``, the number of range bounds below ``_key``, and also return the bounds.

    There are at most about ``MAX_SLICES`` bounds. A hot key appears among them several times,
    which only leaves some slices empty.
    """
    row_count = keyed.count()
    num_partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        max(row_count // ROWS_PER_SLICE, _SLICES_PER_TASK * num_partitions), MAX_SLICES
    )
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample = (
        keyed.select("_key")
        .sample(sample_size / max(row_count, sample_size), seed=0)
        .limit(2 * sample_size)
    )
    boundary_keys = F.filter(
        sort_array(collect_list("_key")), lambda _, i: i % _SAMPLES_PER_SLICE == 0
    )
    bounds_df = sample.agg(boundary_keys.alias("cuts"))
    bounds_json, num_bounds = bounds_df.select(
        to_json("cuts", _EXACT_TIMES), size("cuts")
    ).first()
    bounds = sort_array(
        from_json(lit(bounds_json), bounds_df.schema["cuts"].dataType, _EXACT_TIMES)
    )
    slice_index = partition_point(bounds, num_bounds, lambda bound: bound < col("_key"))
    return keyed.withColumn("_slice", slice_index), bounds


def sort_with_salt(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort the rows, salting with the source partition id to spread ties across tasks."""
    salted = rows.withColumn("_origin", spark_partition_id())
    return salted.orderBy(*order_by, "_origin").drop("_origin")


def with_global_rank(
    rows: DataFrame, order_by: Sequence[Column], rank: str
) -> DataFrame:
    """Sort the rows ascending by ``order_by`` and add their rank; ties share a rank.

    Rows equal to a range bound get their own bucket (``_band``). They all have the same rank, so a
    key frequent enough to be sampled can be salted across tasks. The input is read several times,
    so materialize it first.
    """
    sort_key = struct(*(value.alias(f"by_{i}") for i, value in enumerate(order_by)))
    sliced, bounds = _slice(rows.withColumn("_key", sort_key))
    equals_bound = get(bounds, col("_slice")).eqNullSafe(col("_key"))
    bucketed = sliced.withColumn("_band", col("_slice") * 2 + equals_bound.cast("int"))

    sizes = dict(bucketed.groupBy("_band").count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(bucket, 0) for bucket in range(max(sizes, default=0))),
    ]
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), col("_band"))

    salt = when(col("_band") % 2 == 1, spark_partition_id()).otherwise(0)
    bucket_window = Window.partitionBy("_band", "_lane").orderBy("_key")
    return (
        bucketed.withColumn("_lane", salt)
        .repartitionByRange("_band", "_lane")
        .withColumn(rank, offset + F.rank().over(bucket_window))
        .sortWithinPartitions("_band", "_lane", "_key")
        .select(rank, *rows.columns)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows in a group, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]

    def window(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        window_spec = Window.partitionBy(*partition_by).orderBy(
            *map(self.direction, order_by)
        )
        return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(near: Column, far: Column) -> Column:
    return zeroifnull(near) + zeroifnull(far)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows, or 0 for the first row."""
    return RunningAggregate(value, F.sum, _null_safe_add, asc)


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over following rows, or 0 for the last row."""
    return RunningAggregate(value, F.sum, _null_safe_add, desc)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum non-null value over preceding rows."""
    return RunningAggregate(value, F.max, greatest, asc)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum non-null value over following rows."""
    return RunningAggregate(value, F.min, least, desc)


def with_running_aggregates(
    rows: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``group_col`` and sorted ascending by ``order_by``.

    ``order_by`` should be unique within each group; pre-aggregate any ties.
    """
    sliced, bounds = _slice(
        materialize(rows, "ordered").withColumn("_key", struct(group_col, *order_by))
    )

    # A group spans multiple slices only if it contains a range bound. That leaves at most two
    # groups per slice, which limits the broadcast size.
    def group_contains_bound(index: Column) -> Column:
        return get(bounds, index)[group_col].eqNullSafe(col(group_col))

    slice_totals = (
        sliced.filter(
            group_contains_bound(col("_slice") - 1)
            | group_contains_bound(col("_slice"))
        )
        .groupBy(group_col, "_slice")
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )
    cross_slice_totals = slice_totals.withColumns(
        {
            name: spec.aggregate(col(name)).over(spec.window([group_col], ["_slice"]))
            for name, spec in aggregates.items()
        }
    )
    slice_keys = [group_col, "_slice"]
    joined = join_on(
        sliced, broadcast(cross_slice_totals), slice_keys, "left", nulls_match=True
    )
    combined_cols = {
        name: spec.combine(
            spec.aggregate(spec.value).over(spec.window(slice_keys, order_by)),
            col(name),
        )
        for name, spec in aggregates.items()
    }
    return joined.withColumns(combined_cols).drop("_key", "_slice")
