"""Skew-tolerant joins, deduplication and top-N selection by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from claimsift.session import set_default_conf

_LANES = 512
_FILTER_WORDS = 1 << 19
_FEWEST_WORDS = 1 << 10
_KEYS_PER_WORD = 3


def lane() -> Column:
    """Return a salt that spreads a hot key across tasks when added to the key columns.

    The salt is constant within a partition, so map-side aggregation stays effective.
    """
    return spark_partition_id() % _LANES


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on ``keys`` so that adaptive query execution can split skewed keys in ``rows``.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which is not
    the case when ``other`` was just aggregated by the join key. Also joining on the key's hash
    gives each side its own shuffle, and lets the sort compare one number for ids that share a
    long prefix. No join hint is set, so Spark broadcasts a side only if it is small enough.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    # Otherwise Spark skips skew handling if the next operator could reuse the join's partitioning.
    set_default_conf(
        rows.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"
    )
    key_aliases = {key: f"_other_{key}" for key in keys}
    same_hash = xxhash64(*key_aliases) == xxhash64(*key_aliases.values())
    same_key = [
        col(key).eqNullSafe(col(alias)) if nulls_match else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    joined = rows.join(
        other.withColumnsRenamed(key_aliases), [same_hash, *same_key], how
    )
    return joined.drop(*key_aliases.values())


def without_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the next join is broadcast.

    Spark estimates a side's size from its compressed files and the fraction of columns selected.
    For parsed or repetitive text the estimate is so low that it may broadcast gigabytes.
    """
    return rows.hint("merge")


def _bit_mask(key_hash: Column, shift: int) -> Column:
    bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def _bloom_word_count(key_count: int | None) -> int:
    if key_count is None:
        return _FILTER_WORDS
    return min(max(key_count // _KEYS_PER_WORD, _FEWEST_WORDS), _FILTER_WORDS)


def _apply_bloom_filter(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    key_count: int | None = None,
) -> DataFrame:
    """Apply a Bloom filter with three bits per key in one word; broadcast at most 2^19 words."""
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 18), lit(_bloom_word_count(key_count)))
    mask = (
        _bit_mask(key_hash, 0)
        .bitwiseOR(_bit_mask(key_hash, 6))
        .bitwiseOR(_bit_mask(key_hash, 12))
    )
    bitmap = other.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bitmap), might_contain, how)


def bloom_semi_join(
    rows: DataFrame, other: DataFrame, *keys: str, key_count: int | None = None
) -> DataFrame:
    """Return all rows whose ``keys`` occur in ``other``, plus some false positives.

    This does not shuffle ``rows``, so use it to prefilter the large side of an exact join. Beyond
    about ten million keys, the false positive rate rises and leaves more work to that join. An
    estimated ``key_count`` for ``other`` allows a smaller broadcast filter; a wrong estimate never
    causes false negatives.
    """
    return _apply_bloom_filter(rows, other, keys, "left_semi", key_count)


def bloom_anti_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows that ``bloom_semi_join`` filters out when called without ``key_count``."""
    return _apply_bloom_filter(rows, other, keys, "left_anti")


def exact_semi_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Semi join wide rows, shuffling their keys but very few full rows.

    A second Bloom filter is built from the false positives of ``bloom_semi_join``, and only rows
    that pass both filters need the exact join. Both sides are read several times, so materialize
    nondeterministic inputs first.
    """
    candidates = bloom_semi_join(rows, other, *keys)
    right = without_broadcast(other)
    false_positives = join_on(candidates.select(*keys), right, keys, "left_anti")
    confirmed = join_on(
        bloom_semi_join(candidates, false_positives, *keys), right, keys, "left_semi"
    )
    return confirmed.unionByName(bloom_anti_join(candidates, false_positives, *keys))


def left_join_changes(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Left join wide rows to ``changes``, skipping the shuffle for rows that cannot match.

    Both sides are read twice, so materialize nondeterministic inputs first.
    """
    candidates = bloom_semi_join(rows, changes, *keys)
    joined = join_on(candidates, without_broadcast(changes), keys, "left", nulls_match)
    return joined.unionByName(
        bloom_anti_join(rows, changes, *keys), allowMissingColumns=True
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(agg_func(payload, struct(*order_by)).alias("row"))
        .select(*keys, "row.*")
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``.

    Unlike a window function, this shuffles only one row per key from each task.
    """
    return _deduplicate_by_key(rows, keys, order_by, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``.

    Unlike a window function, this shuffles only one row per key from each task.
    """
    return _deduplicate_by_key(rows, keys, order_by, max_by)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key by ``order_by``, numbered from 1 in column ``rank``.

    Rows are first ranked per salted key, so the final window sees only the top rows of each salt.
    """

    def keep_top_n(df: DataFrame, *partition_by: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return df.withColumn(rank, row_number).filter(col(rank) <= limit)

    salted = rows.withColumn("_lane", lane())
    top_per_salt = keep_top_n(salted, *keys, "_lane").drop("_lane", rank)
    return keep_top_n(top_per_salt, *keys).withColumn(rank, col(rank).cast("bigint"))
