"""Check the documents submitted with a claim against the checklist of key documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    transform,
    when,
)

from claimsift.functions import json_text
from claimsift.functions.numbers import sum_or_zero
from claimsift.functions.text import or_default
from claimsift.rulebook import KEY_DOCUMENTS
from claimsift.schema import AMOUNT


def with_documents(
    claims: DataFrame, checklist: Sequence[str] = KEY_DOCUMENTS
) -> DataFrame:
    """Add arrays ``documents`` and ``missing``, and strings ``docs_list`` and ``missing_docs``.

    ``documents`` holds the string elements of the JSON array in ``submitted_docs``; any other
    content is ignored. Names must match exactly, and ``missing`` preserves the checklist order.
    """
    doc_names = transform(
        json_text.tagged_elements(col("documents")), json_text.tagged_string
    )
    return (
        json_text.with_tagged_json(claims, "documents", col("submitted_docs"))
        .withColumn("documents", coalesce(array_compact(doc_names), array()))
        .withColumn("missing", array_except(lit(list(checklist)), "documents"))
        .withColumns(
            {
                "docs_list": or_default(array_join("documents", ", "), "None"),
                "missing_docs": array_join("missing", ", "),
            }
        )
    )


def document_gap_report(
    claims: DataFrame, checklist: Sequence[str] = KEY_DOCUMENTS
) -> DataFrame:
    """Report the count and total amount of claims missing each key document, by status."""
    totals_by_missing_docs = (
        with_documents(claims, checklist)
        .groupBy("processing_status", "missing")
        .agg(count("*").alias("claims"), F.sum(AMOUNT).alias("amount"))
    )
    is_missing = array_contains("missing", col("document_name"))
    is_only_missing = is_missing & (size("missing") == 1)
    return (
        totals_by_missing_docs.withColumn(
            "document_name", explode(lit(list(checklist)))
        )
        .groupBy("processing_status", "document_name")
        .agg(
            F.sum("claims").alias("claim_count"),
            sum_or_zero(when(is_missing, col("claims"))).alias("missing_count"),
            sum_or_zero(when(is_only_missing, col("claims"))).alias(
                "only_missing_count"
            ),
            (sum_or_zero(when(is_missing, col("claims"))) / F.sum("claims")).alias(
                "missing_rate"
            ),
            sum_or_zero(when(is_missing, col("amount"))).alias("waiting_amount_usd"),
        )
    )
