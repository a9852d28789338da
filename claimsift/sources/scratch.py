"""Scratch space on shared storage that all executors can access and that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimsift.sources.filesystem import (
    create_temp_folder,
    escape_glob,
    temporary_folder,
    generate_unique_path,
)

Materializer = Callable[[DataFrame, str], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimsift-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return generate_unique_path(get_checkpoint_dir(spark), f"claimsift-{label}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the checkpoint directory that is deleted when the application exits."""
    return create_temp_folder(spark, get_checkpoint_dir(spark), f"claimsift-{label}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a temporary folder and read it back.

    This truncates lineage in a way that survives executor loss, and gives downstream steps column
    pruning and accurate size statistics for join planning.
    """
    return _write_and_read_back(create_scratch_folder(df.sparkSession, label), df)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits."""
    with ExitStack() as stack:

        def materialize_scoped(df: DataFrame, label: str) -> DataFrame:
            folder = temporary_folder(
                spark, get_checkpoint_dir(spark), f"claimsift-{label}"
            )
            return _write_and_read_back(stack.enter_context(folder), df)

        yield materialize_scoped


def _write_and_read_back(folder: str, df: DataFrame) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))
