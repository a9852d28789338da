"""Depth-first ordering of reply trees of any size and shape, using Euler tour list ranking.

An Euler tour enters and exits each message once. Each step's predecessor depends only on the
message's parent, previous sibling and last child. Pointer jumping then counts the steps before
each one: first within blocks of adjacent turns, then across blocks. The number of joins is
logarithmic in how often a tour crosses a block boundary.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    lit,
    log2,
    map_from_arrays,
    size,
    struct,
    transform,
    when,
)

from claimsift.functions.evaluation import let
from claimsift.llm.arrays import index_range
from claimsift.operators.keyed import join_on
from claimsift.operators.ordered import max_before, with_running_aggregates
from claimsift.sources.scratch import materialize

# A block holds at most two steps per turn. Block size affects performance, not the resulting order.
TURNS_PER_BLOCK = 64


def _tour_step(message_col: str, entering: bool) -> Column:
    step = struct(col(message_col).alias("message"), lit(entering).alias("entering"))
    return when(col(message_col).isNotNull(), step)


def _build_link(
    step: Column, predecessor: Column, n_entered: Column, n_exited: Column
) -> Column:
    """Link a step to a predecessor, with entry and exit counts over ``(predecessor, step]``."""
    return struct(
        step.alias("step"),
        predecessor.alias("before"),
        n_entered.cast("bigint").alias("entered"),
        n_exited.cast("bigint").alias("left"),
    )


def _extend_link(link: Column, prev_link: Column) -> Column:
    """Point ``link`` at the predecessor of ``prev_link`` and sum their counts."""
    counts = (link[name] + prev_link[name] for name in ("entered", "left"))
    return _build_link(link["step"], prev_link["before"], *counts)


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Build a ``link`` from each Euler tour step to its immediate predecessor."""
    keyed_replies = replies.withColumn("family", struct("conv_id", "parent"))
    siblings = with_running_aggregates(
        keyed_replies, "family", ["message"], elder=max_before(col("message"))
    )
    last_children = replies.groupBy("conv_id", "parent").agg(F.max("message"))
    last_children = last_children.toDF("conv_id", "message", "youngest")
    entry_predecessor = coalesce(_tour_step("elder", False), _tour_step("parent", True))
    exit_predecessor = coalesce(
        _tour_step("youngest", False), _tour_step("message", True)
    )
    links = array(
        _build_link(_tour_step("message", True), entry_predecessor, lit(1), lit(0)),
        _build_link(_tour_step("message", False), exit_predecessor, lit(0), lit(1)),
    )
    nodes = join_on(
        siblings, last_children, ["conv_id", "message"], "left", nulls_match=True
    )
    return nodes.select("conv_id", explode(links).alias("link"))


def _jump_within_blocks(tour: DataFrame, turns_per_block: int) -> DataFrame:
    """Extend each link until it leaves its block. Blocks with a complete tour are ``settled``."""

    def jump_pointers(links: Column, _: Column) -> Column:
        def extend(link: Column, prev_link: Column) -> Column:
            return when(prev_link.isNull(), link).otherwise(
                _extend_link(link, prev_link)
            )

        return let(
            map_from_arrays(links["step"], links),
            lambda links_by_step: transform(
                links,
                lambda link: let(
                    links_by_step[link["before"]], lambda prev: extend(link, prev)
                ),
            ),
        )

    def is_complete_tour(link: Column) -> Column:
        return link["before"].isNull() & (link["entered"] == link["left"])

    block_id = expr(f"link.step.message div {turns_per_block:d}")
    iterations = index_range(0, ceil(log2(size("links"))).cast("int"))
    return (
        tour.groupBy("conv_id", block_id)
        .agg(collect_list("link").alias("links"))
        .withColumn("links", aggregate(iterations, "links", jump_pointers))
        .withColumn("settled", exists("links", is_complete_tour))
        .select("conv_id", explode("links").alias("link"), "settled")
    )


def _jump_across_blocks(steps: DataFrame) -> DataFrame:
    """Run one iteration of pointer jumping, doubling how far back each step points.

    A step is *settled* once it reaches the start of the tour and no other step points to it. Later
    iterations skip it, so short conversations are not reprocessed while long ones converge. All
    ``followers`` pointing to the same step come from a single block.
    """
    link = col("link")
    followers = col("followers")
    reached_start = link["before"].isNull()
    followers_by_step = (
        steps.filter(~reached_start)
        .groupBy("conv_id", link["before"].alias("step"))
        .agg(collect_list(link).alias("followers"))
    )
    extended_links = transform(followers, lambda follower: _extend_link(follower, link))
    new_links = concat(
        array(when(reached_start, link)), coalesce(extended_links, array())
    )
    keyed_steps = steps.select("conv_id", "link.step", link)
    return (
        join_on(
            keyed_steps,
            followers_by_step,
            ["conv_id", "step"],
            "left",
            nulls_match=True,
        )
        .select(
            "conv_id",
            explode(new_links).alias("link"),
            followers.isNull().alias("settled"),
        )
        .filter(link.isNotNull())
    )


def depth_first_order(
    replies: DataFrame, turns_per_block: int = TURNS_PER_BLOCK
) -> DataFrame:
    """Compute zero-based ``position`` and ``depth`` for ``replies(conv_id, message, parent)``.

    Each conversation must be a single tree of distinct messages whose root has a null parent.
    Siblings are visited in ascending order.
    """
    steps = materialize(
        _jump_within_blocks(_build_euler_tour(replies), turns_per_block), "tour"
    )
    settled_dfs = []
    while not steps.filter(col("link.before").isNotNull()).isEmpty():
        settled_dfs.append(steps.filter("settled"))
        steps = materialize(_jump_across_blocks(steps.filter(~col("settled"))), "tour")
    return (
        reduce(DataFrame.unionByName, settled_dfs, steps)
        .select("conv_id", "link.*")
        .filter("step.entering")
        .select(
            "conv_id",
            "step.message",
            (col("entered") - 1).alias("position"),
            (col("entered") - col("left") - 1).alias("depth"),
        )
    )
