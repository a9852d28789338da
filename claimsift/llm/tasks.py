"""Utilities for applying Python functions to Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from types import ModuleType

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimsift.session import set_default_conf


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a module's code with the tasks so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(module)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``mapInArrow``, setting the session's Arrow batch limit to 4 MB if not configured.

    Several copies of each batch are held off-heap, in both the JVM and Python. When rows contain
    full documents, Spark's 64 MB default can make a small executor run out of memory.
    """
    set_default_conf(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
    )
    return df.mapInArrow(func, schema)


def derive_columns(
    df: DataFrame,
    row_func: Callable[..., tuple],
    input_cols: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Apply ``row_func`` to each row, replacing ``input_cols`` with the ``output_ddl`` columns.

    Other columns stay in Arrow buffers. Inputs are converted to Python objects in small chunks.
    """
    derived_schema = StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(derived_schema)
    passthrough_cols = [name for name in df.columns if name not in input_cols]
    schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *derived_schema]
    )
    column_names, chunk_size = schema.names, 256

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                results = map(
                    row_func, *(chunk[name].to_pylist() for name in input_cols)
                )
                columns = pa.array(list(results), arrow_type).flatten()
                yield pa.record_batch(
                    [*(chunk[name] for name in passthrough_cols), *columns],
                    column_names,
                )

    return map_batches(df, process_batches, schema)
