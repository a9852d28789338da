"""Data quality checks for the claims table: column profiling, key integrity and consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from claimsift.functions.numbers import differs, sum_or_zero
from claimsift.functions.problems import explode_problems
from claimsift.operators.documents import with_documents
from claimsift.schema import AMOUNT, SCORE

_DIGEST_LENGTH = 64


def profile_table(table: DataFrame) -> DataFrame:
    """Return each column's position, type, null count, exact distinct count and max string length.

    The table is unpivoted and grouped by column and value, so common values are aggregated before
    the shuffle and one scan covers all columns. Long strings are shuffled as SHA-256 digests.
    """
    # Adding zero normalizes -0.0 to 0.0; they are equal but would cast to different strings.
    stringified = table.selectExpr(
        *(
            f"string(`{name}`{' + 0' if data_type == 'double' else ''}) AS `{position}`"
            for position, (name, data_type) in enumerate(table.dtypes, start=1)
        )
    )
    value = col("value")
    value_or_digest = when(octet_length(value) < _DIGEST_LENGTH, value).otherwise(
        sha2(value, 256)
    )
    profile = (
        stringified.unpivot([], stringified.columns, "place", "value")
        .groupBy("place", value_or_digest.alias("value"))
        .agg(count("*").alias("cells"), F.max(length(value)).alias("length"))
        .groupBy(col("place").cast("bigint").alias("column_no"))
        .agg(
            F.sum("cells").alias("row_count"),
            sum_or_zero(when(value.isNull(), col("cells"))).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max("length").cast("bigint").alias("max_length"),
        )
    )
    names, types = zip(*table.dtypes)
    schema_df = table.sparkSession.range(1, len(names) + 1, numPartitions=1).select(
        lit(list(names))[col("id") - 1].alias("column_name"),
        col("id").alias("column_no"),
        lit(list(types))[col("id") - 1].alias("data_type"),
    )
    count_cols = ["row_count", "null_count", "distinct_count"]
    max_string_length = when(col("data_type") == "string", col("max_length"))
    return (
        schema_df.join(profile, "column_no", "left")
        .fillna(0, count_cols)
        .select(*schema_df.columns, *count_cols, max_string_length.alias("max_length"))
    )


def _row_fingerprint(columns: list[str]) -> Column:
    """Return a 128-bit row hash. ``xxhash64`` skips nulls, so null flags are hashed as well."""
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return expr(f"struct(xxhash64(1, {hash_inputs}), xxhash64(2, {hash_inputs}))")


def claim_key_audit(claims: DataFrame) -> DataFrame:
    """Report null and duplicate claim ids, classifying duplicates as exact or conflicting."""
    is_null_id = col("claim_id").isNull()
    version_count = count("*")
    problem = (
        when(is_null_id, "null_id")
        .when(version_count == 1, "exact_copies")
        .otherwise("conflicting")
    )
    return (
        claims.groupBy("claim_id", _row_fingerprint(claims.columns).alias("version"))
        .agg(
            count("*").alias("copies"), count_if(col(SCORE).isNull()).alias("unscored")
        )
        .groupBy("claim_id")
        .agg(
            problem.alias("problem"),
            F.sum("copies").alias("row_count"),
            version_count.alias("version_count"),
            F.sum("unscored").alias("unscored_count"),
        )
        .filter(is_null_id | (col("row_count") > 1))
    )


def consistency_problems(claims: DataFrame) -> DataFrame:
    """Return one row per claim and failed consistency check. Checks on null values are skipped."""
    component_sum = (
        col("injury_claim_usd") + col("property_claim_usd") + col("vehicle_claim_usd")
    )
    doc_count_mismatch = col("num_docs_submitted") != size("documents")
    checks = {
        "amount_sum": differs(col(AMOUNT), component_sum),
        "doc_count": col("submitted_docs").isNotNull() & doc_count_mismatch,
        "before_cover": col("incident_date") < col("policy_bind_date"),
        "hour_range": ~col("incident_hour_of_the_day").between(0, 23),
        "police_flag": ~col("police_report_available").isin("YES", "NO", "?"),
    }
    return with_documents(claims).select(
        "claim_id", "policy_number", explode_problems(checks)
    )
