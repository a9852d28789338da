"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical sets collapse into one *node*, so exact duplicates add no further cost.
2. Nodes are assigned to LSH buckets by the bands of a one-permutation MinHash.
3. Each bucket member is compared only with the bucket's centre, using their full sets. This star
   graph has fewer edges than the bucket has members, regardless of bucket size.
4. Two members may match each other even if neither matches the centre. For buckets that still span
   several groups, an exact prefix filter finds the edges that the star graph missed.

A match is missed only if the two sets share no band. With the default bands, this affects about
two in 100,000 pairs exactly at the threshold, and far fewer above it. Step 4 is cheap unless a
bucket has very many members whose pairwise similarities are all just below the threshold.
"""

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
)

from claimsift.llm import shingles
from claimsift.llm.joins import DOCUMENT_KEY, update_documents, text_hash
from claimsift.llm.shingles import MinHashSketcher, shingle_set
from claimsift.llm.tasks import derive_columns, register_pickle_by_value
from claimsift.operators.components import connected_components
from claimsift.operators.keyed import join_on, bloom_semi_join
from claimsift.sources.scratch import materialize

register_pickle_by_value(shingles)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words, minimum Jaccard similarity in ``percent``, and LSH banding."""

    width: int = 5
    percent: int = 75
    bands: int = 40
    rows_per_band: int = 5

    def __post_init__(self):
        if (
            min(self.width, self.bands, self.rows_per_band) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent from 1 to 100")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute ``n_shingles`` for each row, plus ``digest`` and ``buckets`` for non-empty sets."""
    width = config.width
    sketcher = MinHashSketcher(config.bands, config.rows_per_band)

    def compute_sketch(text: bytes | None) -> tuple:
        shingle_hashes = shingle_set(text, width)
        if not len(shingle_hashes):
            return 0, None, None
        return (
            len(shingle_hashes),
            xxhash.xxh3_128_digest(shingle_hashes),
            sketcher.buckets(shingle_hashes).view(np.int64),
        )

    return derive_columns(
        docs.select("doc_id", text_hash(), col("text").cast("binary")),
        compute_sketch,
        ["text"],
        "n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Deduplicate by shingle set, keeping the lowest ``doc_id``, and assign ``node`` ids."""
    representative = struct(
        col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY, "buckets"
    )
    return (
        sketches.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min(representative).alias("first"))
        .select("digest", "first.*", monotonically_increasing_id().alias("node"))
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``members`` count and ``node`` rows for buckets with multiple nodes."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").agg(count("*").alias("members"))
    shared_buckets = materialize(bucket_sizes.filter(col("members") > 1), "buckets")
    return join_on(
        bloom_semi_join(node_buckets, shared_buckets, "bucket"),
        shared_buckets,
        ["bucket"],
    )


def _stars(members: DataFrame) -> DataFrame:
    """Pair each bucket member ``a`` with its bucket's centre ``b``.

    The centre is the member with the most collisions across all its buckets. That text is the most
    representative of a duplicate group, so its edges are the most likely to pass verification, and
    the group's buckets usually pick the same centre.
    """
    collision_counts = members.groupBy("node").agg(
        F.sum(col("members") - 1).alias("company")
    )
    centres = (
        join_on(members, collision_counts, ["node"])
        .groupBy("bucket")
        .agg(F.max(struct("company", "node"))["node"].alias("b"))
    )
    edges = join_on(members, centres, ["bucket"]).select(col("node").alias("a"), "b")
    return edges.filter(col("a") != col("b")).distinct()


def _candidate_shingle_sets(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, width: int
) -> DataFrame:
    """Compute ``shingles`` for each ``node`` in a shared bucket. Other texts are not shuffled."""
    candidates = materialize(
        nodes.select("node", *DOCUMENT_KEY).join(
            members.select("node").distinct(), "node"
        ),
        "candidates",
    )
    texts = (
        bloom_semi_join(docs.select("doc_id", "text"), candidates, "doc_id")
        .select("doc_id", text_hash(), col("text").cast("binary"))
        .dropDuplicates(list(DOCUMENT_KEY))
    )
    return derive_columns(
        join_on(texts, candidates, DOCUMENT_KEY, nulls_match=True).select(
            "node", "text"
        ),
        lambda text: (shingle_set(text, width).view(np.int64),),
        ["text"],
        "shingles array<bigint>",
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the node pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold."""
    joined = pairs
    for endpoint in ("b", "a"):
        joined = join_on(joined, sets.toDF(endpoint, f"of_{endpoint}"), [endpoint])
    overlap = F.size(array_intersect("of_a", "of_b")).cast("bigint")
    total_size = F.size("of_a").cast("bigint") + F.size("of_b")
    return joined.filter((100 + percent) * overlap >= percent * total_size).select(
        *pairs.columns
    )


def _unresolved_nodes(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``(node, group)`` rows from buckets where the star graph may have missed an edge."""
    labelled = join_on(members.filter(col("members") > 2), groups, ["node"], "left")
    labelled = labelled.withColumn("group", coalesce("group", "node"))
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("is_spread")
    )
    unresolved = join_on(
        labelled, bucket_flags.filter("is_spread"), ["bucket"], "left_semi"
    )
    return unresolved.select("node", "group").distinct()


def _prefix_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: its rarest shingles, of which any similar set must contain one.

    With shingles in a global order, the overlap of two sets is bounded by the number of shingles
    remaining from their first common one onwards (Xiao et al., 2008). ``room`` is the size of the
    largest set that could still match given that overlap.
    """
    size = F.size("shingles").cast("bigint").alias("size")
    node_shingles = sets.select("node", "group", size, "shingles").select(
        "node", "group", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = node_shingles.groupBy("shingle").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    max_overlap = row_number().over(frequency_window).cast("bigint")
    return (
        join_on(node_shingles, shared_shingles, ["shingle"])
        .withColumn(
            "room", floor(max_overlap * (100 + percent) / percent) - col("size")
        )
        .filter(100 * col("room") >= percent * col("size"))
        .select("shingle", "group", "node", "size", "room")
    )


def _cross_group_candidates(prefixes: DataFrame) -> DataFrame:
    """Return the pairs of nodes from different groups that pass the prefix filter.

    Each node is first joined to per-group bounds, then to a group's members only if one of them
    could match. This avoids generating same-group pairs, even as intermediate rows.
    """
    smaller_side = prefixes.filter(col("room") >= col("size")).toDF(
        "shingle", "other_group", "other_node", "other_size", "other_room"
    )
    group_bounds = smaller_side.groupBy("shingle", "other_group").agg(
        F.min("other_size").alias("other_size"), F.max("other_room").alias("other_room")
    )
    within_bounds = (col("other_size") <= least("size", "room")) & (
        col("size") <= col("other_room")
    )
    candidate_groups = (
        join_on(prefixes, group_bounds, ["shingle"])
        .filter((col("group") != col("other_group")) & within_bounds)
        .drop("other_size", "other_room")
    )
    return (
        join_on(candidate_groups, smaller_side, ["shingle", "other_group"])
        .filter(within_bounds)
        .select(
            col("node").alias("a"), col("other_node").alias("b"), "group", "other_group"
        )
        .distinct()
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its connected component's lowest node as ``group``."""
    labels = materialize(connected_components(edges), "components")
    min_nodes = labels.groupBy("component").agg(F.min("vertex").alias("group"))
    node_groups = join_on(labels, min_nodes, ["component"]).select(
        col("vertex").alias("node"), "group"
    )
    return materialize(node_groups, "groups")


def _group_nodes(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``digest``, ``doc_id`` and final ``group`` of each node."""
    percent = config.percent
    members = materialize(_shared_buckets(nodes), "members")
    sets = materialize(
        _candidate_shingle_sets(docs, nodes, members, config.width), "sets"
    )
    groups = _label_components(_confirmed(_stars(members), sets, percent))

    unresolved_sets = sets.join(
        materialize(_unresolved_nodes(members, groups), "unsettled"), "node"
    )
    pairs = _cross_group_candidates(
        materialize(_prefix_shingles(unresolved_sets, percent), "prefixes")
    )
    group_edges = (
        _confirmed(pairs, sets, percent).select("group", "other_group").toDF("a", "b")
    )
    merged_groups = _label_components(group_edges).toDF("group", "merged")

    labelled = join_on(
        nodes.select("node", "digest", "doc_id"), groups, ["node"], "left"
    )
    labelled = labelled.withColumn("group", coalesce("group", "node"))
    return join_on(labelled, merged_groups, ["group"], "left").select(
        "digest", "doc_id", coalesce("merged", "group").alias("group")
    )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the lowest ``doc_id`` in the connected component, and that document is kept.
    The similarity threshold is inclusive. Texts that are null or have no words never match. Each
    row is grouped by its own text, so duplicate rows produce duplicate results. Null ids sort last.
    Empty input returns an empty result.
    """
    sketches = materialize(_compute_sketches(docs, config), "sketches")
    nodes = materialize(_build_nodes(sketches), "nodes")
    node_groups = materialize(_group_nodes(docs, nodes, config), "grouped-nodes")
    min_doc_ids = node_groups.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    components = join_on(node_groups, min_doc_ids, ["group"]).select(
        "digest", "component_id"
    )
    component_id = coalesce("component_id", "doc_id")
    return join_on(sketches, components, ["digest"], "left").select(
        *DOCUMENT_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the ``docs`` marked ``kept`` in ``groups``, with one arbitrary row per id and text."""
    duplicates = (
        groups.groupBy(*DOCUMENT_KEY, "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )

    def deduplicate(affected_docs: DataFrame, changes: DataFrame) -> DataFrame:
        dropped = changes.filter(~col("kept"))
        retained = join_on(
            affected_docs, dropped, DOCUMENT_KEY, "left_anti", nulls_match=True
        )
        return retained.dropDuplicates(list(DOCUMENT_KEY))

    return update_documents(docs, duplicates, deduplicate)
