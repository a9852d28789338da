"""SparkSession setup and default job configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Hash join when each partition's updates fit in memory, so merges avoid sorting wide claim rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a Python call site per expression costs more than planning a 60-column query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("claimsift").config(
        map={**SPARK_CONF, **(extra_conf or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def set_default_conf(spark: SparkSession, key: str, value: str) -> None:
    """Set a config value that an operator relies on, unless the session already sets it."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
