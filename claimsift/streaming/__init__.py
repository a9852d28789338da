"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output destination, and returns a ``DataStreamWriter``.
Pass it to ``run_available_now`` to process the available input and stop, or to ``start`` to keep it
running. Every job resumes from its checkpoint without losing or duplicating rows, and late rows are
dropped only if ``max_lateness`` is set.
"""

from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE_CONF = {
    # Streams without a watermark accumulate more state than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> StreamingQuery:
    """Start a streaming query with a RocksDB state store and one state partition per core.

    Explicit session settings take precedence. AQE does not repartition state, and the partition
    count is fixed after the first run. Spark's default of 200 suits neither a single machine nor a
    large cluster.
    """
    partition_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    defaults = _STATE_STORE_CONF | partition_conf
    # A query copies the session config when it starts.
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return writer.option("checkpointLocation", checkpoint_dir).start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Process all available input since the last checkpoint, blocking until the query finishes."""
    query = start(spark, writer.trigger(availableNow=True), checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
