"""Collect shuffle and broadcast metrics from the Spark session's SQL status store."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class DataMovementMetrics:
    """Row count and uncompressed bytes per shuffle, and row count and columns per broadcast."""

    shuffled_rows: list[int] = field(default_factory=list)
    shuffled_bytes: list[float] = field(default_factory=list)
    broadcast_rows: list[int] = field(default_factory=list)
    broadcast_columns: list[str] = field(default_factory=list)

    def broadcast_tables(self) -> list[str]:
        """Return the columns of each broadcast, excluding Bloom filter broadcasts."""
        return [columns for columns in self.broadcast_columns if "_bits" not in columns]


def _iter_scala_seq(sequence) -> Iterator:
    return (sequence.apply(index) for index in range(sequence.size()))


def _parse_bytes(formatted_size: str) -> float:
    number, unit = re.search(r"([\d.]+) (\w*B)", formatted_size).groups()
    return float(number) * 1024 ** ("B", "KiB", "MiB", "GiB").index(unit)


def measure_data_movement(
    spark: SparkSession, action: Callable[[], object]
) -> DataMovementMetrics:
    """Run the action and return shuffle and broadcast metrics for the queries it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_latest_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    baseline_id = get_latest_execution_id()
    metrics = DataMovementMetrics()
    action()
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        metric_entries = (
            status_store.executionMetrics(execution_id).mkString("|").split("|")
        )
        metric_values = dict(entry.split(" -> ") for entry in metric_entries if entry)
        for node in _iter_scala_seq(status_store.planGraph(execution_id).allNodes()):
            if node.name() == "Exchange":
                metrics.shuffled_rows += (
                    int(
                        metric_values.get(str(metric.accumulatorId()), "0").replace(
                            ",", ""
                        )
                    )
                    for metric in _iter_scala_seq(node.metrics())
                    if metric.name() == "shuffle records written"
                )
                metrics.shuffled_bytes += (
                    _parse_bytes(metric_values.get(str(metric.accumulatorId()), "0 B"))
                    for metric in _iter_scala_seq(node.metrics())
                    if metric.name() == "data size"
                )
            if node.name() == "BroadcastExchange":
                metrics.broadcast_rows += (
                    int(
                        metric_values.get(str(metric.accumulatorId()), "0").replace(
                            ",", ""
                        )
                    )
                    for metric in _iter_scala_seq(node.metrics())
                    if metric.name() == "number of output rows"
                )
        plan_lines = (
            status_store.execution(execution_id)
            .get()
            .physicalPlanDescription()
            .splitlines()
        )
        metrics.broadcast_columns += (
            inputs
            for line, inputs in zip(plan_lines, plan_lines[1:])
            if line.endswith(") BroadcastExchange")
        )
    return metrics
