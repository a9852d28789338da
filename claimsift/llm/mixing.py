"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source has a target word count. Every document gets ``floor(target / source_size)`` guaranteed
copies. The remainder is sampled without replacement: each document has an inclusion probability
proportional to its priority, and is ranked by its random odds divided by its inclusion odds.
Documents are selected in rank order until the sample size is reached. That size is measured in
words rather than documents, so a source misses its target by at most half a document.

Random values are derived from document hashes, so reruns and task retries are deterministic. No
step collects a whole source, or the list of sources, into a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from claimsift.llm.arrays import index_range
from claimsift.llm.joins import (
    DOCUMENT_KEY,
    broadcast_if_small,
    pack_documents,
    text_hash,
)
from claimsift.llm.text import words
from claimsift.operators.keyed import join_on
from claimsift.operators.ordered import sum_after, sum_before, with_running_aggregates
from claimsift.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns(
            {"mix": lit("one"), "unnamed": col("source").isNull()}
        )
        indexed = with_running_aggregates(
            keyed, "mix", ["unnamed", "source"], place=sum_before(lit(1))
        )
        weight = get(lit(list(weights)), (col("place") % len(weights)).cast("int"))
        return indexed.select(*sources.columns, weight.alias("weight"))

    return add_weights


def listed_weights(weights: DataFrame) -> Weighting:
    """Look up weights in a ``(source, weight)`` table. Unlisted sources are left out of the mix."""
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    return lambda sources: join_on(
        sources, source_weights, ["source"], "left", nulls_match=True
    )


def _sampling_units(docs: DataFrame, priority: Column | None) -> DataFrame:
    """Return distinct documents with ``size``, ``priority``, ``rows`` count and total ``words``."""
    size = F.size(words("text")).cast("bigint").alias("size")
    input_priority = nanvl(lit(priority).cast("double"), lit(0.0)).alias("given")
    effective_priority = (
        ceil(log2(col("size") + 1)) if priority is None else F.max("given")
    )
    return (
        docs.select("doc_id", text_hash(), "source", size, input_priority)
        .groupBy(*DOCUMENT_KEY, "source", "size")
        .agg(
            count("*").alias("rows"),
            greatest(effective_priority, lit(0)).alias("priority"),
        )
        .withColumn("words", col("size") * col("rows"))
    )


def _water_filling_levels(demands: DataFrame) -> DataFrame:
    """Solve ``sum(min(cap, level * weight)) == budget`` for ``level`` in each ``group``.

    ``full_at`` orders the rows by ``cap / weight``. Capping each prefix of that order gives a
    candidate level. No candidate exceeds the true level, which is therefore their maximum.
    """
    breakpoints = (
        demands.filter(col("weight") > 0)
        .groupBy("group", "budget", "full_at")
        .agg(F.sum("cap").alias("cap"), F.sum("weight").alias("weight"))
    )
    running_totals = with_running_aggregates(
        breakpoints,
        "group",
        ["full_at"],
        used=sum_before(col("cap")),
        later=sum_after(col("weight")),
    )
    level = (col("budget") - col("used")) / (col("weight") + col("later"))
    return running_totals.groupBy("group").agg(F.max(level).alias("level"))


def _compute_source_targets(
    units: DataFrame, weighting: Weighting, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, ``target``, guaranteed copies and ``remainder`` to sample."""
    source_sizes = units.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = materialize(weighting(source_sizes), "sources")
    (total_words,) = sources.agg(F.sum("source_size")).first()
    cap = max_copies * col("source_size")
    weight = greatest("weight", lit(0))
    demands = sources.select(
        lit("mix").alias("group"),
        lit(float(share * (total_words or 0))).alias("budget"),
        cap.alias("cap"),
        "weight",
        try_divide(cap, weight).alias("full_at"),
    )
    level_row = _water_filling_levels(demands).first()
    target = least(
        cap.cast("double"), weight * (level_row["level"] if level_row else 0.0)
    )
    guaranteed_copies = floor(target / greatest("source_size", lit(1)))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        guaranteed_copies.alias("certain"),
        (target - guaranteed_copies * col("source_size")).alias("remainder"),
    )


def _with_inclusion_probabilities(units: DataFrame) -> DataFrame:
    """Add probabilities, capped at 1, whose expected word count is the source's remainder."""
    demands = units.select(
        col("source").alias("group"),
        col("remainder").alias("budget"),
        col("words").alias("cap"),
        (col("words") * col("priority")).alias("weight"),
        (-col("priority")).alias("full_at"),
    )
    levels = broadcast_if_small(
        _water_filling_levels(demands).toDF("source", "level"), "levels"
    )
    inclusion = least(zeroifnull(col("level") * col("priority")), lit(1.0))
    joined = join_on(units, levels, ["source"], "left", nulls_match=True)
    return joined.withColumn("inclusion", inclusion).drop("level")


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` and words ``taken`` for each row of ``docs(doc_id, source, text)``.

    The word budget is ``share`` times the corpus word count. Each source's ``target`` is capped at
    ``max_copies`` times its ``source_size``; the excess is redistributed to the others by weight.
    ``inclusion`` is the probability of one copy beyond the guaranteed ones. ``priority`` is an
    expression over ``docs``, such as a quality score. It defaults to the bit length of the
    document's ``size``, which slightly favours texts with more context.

    Texts that are null or have no words are never selected, and documents with a null or
    non-positive priority get only the guaranteed copies. A null source is treated like any other.
    Rows with the same id, source and text are sampled together and get identical results. Rank ties
    are broken by id. Empty input returns an empty result.
    """
    units = materialize(_sampling_units(docs, priority), "sizes")
    targets = broadcast_if_small(
        _compute_source_targets(units, weighting, share, max_copies), "targets"
    )
    candidates = _with_inclusion_probabilities(
        join_on(units, targets, ["source"], nulls_match=True)
    )

    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), *DOCUMENT_KEY), 12) + 0.5
    ) / 2.0**52
    inclusion = col("inclusion")
    ranked = candidates.withColumns(
        {
            "excluded": inclusion <= 0,
            "rank": try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion),
        }
    )
    order_cols = ["excluded", "rank", *DOCUMENT_KEY]
    running_totals = with_running_aggregates(
        ranked, "source", order_cols, ahead=sum_before(col("words"))
    )
    is_sampled = ~col("excluded") & (col("ahead") + col("words") / 2 < col("remainder"))
    copies = when(col("size") > 0, col("certain") + is_sampled.cast("int")).otherwise(0)
    return running_totals.withColumn(
        "row", explode(index_range(0, col("rows")))
    ).select(
        *DOCUMENT_KEY,
        "source",
        "size",
        "source_size",
        "target",
        "inclusion",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to ``plan``, with a zero-based ``copy_no``.

    An existing ``copy_no`` column is replaced.
    """
    join_keys = [*DOCUMENT_KEY, "source"]
    selected = plan.filter(col("copies") > 0).select(*join_keys, "copies").distinct()
    return join_on(
        pack_documents(docs.drop("copy_no"), "source"),
        selected,
        join_keys,
        nulls_match=True,
    ).select("document.*", explode(index_range(0, col("copies"))).alias("copy_no"))
