"""Connected components by randomised contraction.

The method is from Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration relabels every vertex with the minimum hash of itself and its neighbours, then drops
self-loops. The graph shrinks by a constant factor in expectation, so the number of iterations is
logarithmic even for a long chain. Hashing a single 64-bit integer is a permutation, so labels of
different components never collide.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    xxhash64,
)

from claimsift.operators.keyed import join_on
from claimsift.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the undirected bigint edges ``(a, b)`` with its ``component``."""
    edges = materialize(edges.select("a", "b"), "edges")
    label_maps = []
    while not label_maps or not edges.isEmpty():
        label_maps.append(materialize(_min_neighbours(edges), "renaming"))
        edges = materialize(_contract_edges(edges, label_maps[-1]), "edges")
    return _propagate_labels(label_maps)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    min_hash = least(xxhash64("a"), xxhash64("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("vertex"), min_hash.alias("renamed")
    )
    return endpoints.groupBy("vertex").agg(F.min("renamed").alias("renamed"))


def _contract_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_on(edges, label_map.toDF(endpoint, f"new_{endpoint}"), [endpoint])
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def _propagate_labels(label_maps: list[DataFrame]) -> DataFrame:
    """Propagate the final labels back through the earlier label maps, smallest first.

    A component that converges early is absent from later iterations. Its label is rehashed once per
    skipped iteration, like an isolated vertex's, to avoid collisions with other components.
    """
    labels = label_maps[-1].toDF("vertex", "component")
    converged_label = col("renamed")
    for label_map in reversed(label_maps[:-1]):
        converged_label = xxhash64(converged_label)
        labels = join_on(
            label_map, labels.toDF("renamed", "component"), ["renamed"], "left"
        ).select("vertex", coalesce("component", converged_label).alias("component"))
    return labels
