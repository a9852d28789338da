"""Merge scoring results into the claims table.

``claim_id`` has no unique or not-null constraint. A result updates every row with its id, so a
claim can be merged only if its id matches exactly one unscored row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, first, struct

from claimsift.operators.keyed import join_on, without_broadcast, left_join_changes
from claimsift.operators.scoring import unscored
from claimsift.schema import RESULT_COLUMNS, SCORE


def _count_rows_by_id(claims: DataFrame) -> DataFrame:
    return (
        claims.filter(col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(
            count("*").alias("table_rows"),
            count_if(col(SCORE).isNull()).alias("waiting"),
        )
    )


def eligible_claims(claims: DataFrame) -> DataFrame:
    """Return the unscored rows whose result can be merged.

    ``table_rows`` is the number of rows that each result would update.
    """
    backlog = unscored(claims).filter(col("claim_id").isNotNull())
    duplicate_ids = _count_rows_by_id(claims).filter(col("table_rows") > 1)
    return (
        join_on(backlog, duplicate_ids, ["claim_id"], "left")
        .fillna({"table_rows": 1, "waiting": 1})
        .filter(col("waiting") == 1)
        .drop("waiting")
    )


def next_batch(claims: DataFrame, batch_size: int | None = 10) -> DataFrame:
    """Return the eligible claims with the smallest ids, or all if ``batch_size`` is None."""
    if batch_size is None:
        return eligible_claims(claims)
    batch_ids = (
        _count_rows_by_id(claims)
        .filter(col("waiting") == 1)
        .orderBy("claim_id")
        .limit(batch_size)
    )
    return join_on(unscored(claims), batch_ids.drop("waiting"), ["claim_id"])


def results_by_id(results: DataFrame) -> DataFrame:
    """Deduplicate results by claim id, recording the original row count in ``source_rows``."""
    return (
        results.groupBy("claim_id")
        .agg(
            count("*").alias("source_rows"),
            first(struct(*RESULT_COLUMNS)).alias("result"),
        )
        .select("claim_id", "source_rows", "result.*")
    )


def is_unambiguous() -> Column:
    """Return whether a ``results_by_id`` row has exactly one source row and can be merged."""
    return col("source_rows") == 1


def merge_results(claims: DataFrame, results: DataFrame) -> DataFrame:
    """Update matching claims from ``results`` (one row per id) and add the ``updated`` flag.

    Nulls in a result also overwrite existing values. No rows are inserted or deleted.
    """
    changes = results.select("claim_id", struct(*RESULT_COLUMNS).alias("result"))
    assignments = {
        name: expr(f"IF(result IS NULL, {name}, result.{name})")
        for name in RESULT_COLUMNS
    }
    return (
        left_join_changes(claims, changes, ["claim_id"])
        .withColumns({**assignments, "updated": col("result").isNotNull()})
        .drop("result")
    )


def merged_row_count(claims: DataFrame, results: DataFrame) -> DataFrame:
    """Return a single-row count of the rows updated by merging ``results`` (one row per id)."""
    result_ids = without_broadcast(results.select("claim_id"))
    matched = join_on(claims, result_ids, ["claim_id"], "left_semi")
    return matched.agg(count("*").alias("rows_updated"))
