"""Report on uploaded files and upsert their claims into an existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    nullif,
    sha2,
    struct,
    substring,
)

from claimsift.operators.keyed import (
    join_on,
    last_per_key,
    bloom_semi_join,
    bloom_anti_join,
    left_join_changes,
)
from claimsift.operators.ordered import sum_before, with_running_aggregates
from claimsift.operators.records import validate_records
from claimsift.schema import ADJUSTER_COLUMNS, INPUT_COLUMNS, SCORING_COLUMNS
from claimsift.sources.scratch import materialize

_HEX_DIGITS_PER_WORD = 15
_DIGEST_WORDS = 4


def compute_file_digests(records: DataFrame) -> DataFrame:
    """Return each file's latest ``uploaded_at`` and a 240-bit ``digest`` of its ordered records.

    Each record is hashed with its position and the hashes are combined with XOR, so tasks can
    compute partial digests without shuffling an entire file into one partition.
    """
    hashed = records.select(
        "file_name",
        "record_no",
        "uploaded_at",
        sha2("record_text", 256).alias("text_hash"),
    )
    indexed = with_running_aggregates(
        hashed, "file_name", ["record_no", "text_hash"], place=sum_before(lit(1))
    ).withColumn("hash", sha2(concat_ws(":", "place", "text_hash"), 256))
    words = (
        substring("hash", 1 + word_index * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD)
        for word_index in range(_DIGEST_WORDS)
    )
    digest = array(*(bit_xor(conv(word, 16, 10).cast("bigint")) for word in words))
    return indexed.groupBy("file_name").agg(
        F.max("uploaded_at").alias("uploaded_at"), digest.alias("digest")
    )


def build_upload_file_report(records: DataFrame) -> DataFrame:
    """Report each file's accepted and rejected counts, and the earliest file it duplicates."""
    files = materialize(compute_file_digests(records), "files")
    originals = files.groupBy("digest").agg(
        F.min(struct("uploaded_at", "file_name"))["file_name"].alias("original")
    )
    counts = (
        validate_records(records)
        .groupBy("file_name")
        .agg(count("*").alias("sent"), count("reject_reason").alias("refused"))
    )
    joined = join_on(
        join_on(files, originals, ["digest"]), counts, ["file_name"], "left"
    )
    return joined.fillna({"sent": 0, "refused": 0}).select(
        "file_name",
        "uploaded_at",
        col("sent").alias("record_count"),
        (col("sent") - col("refused")).alias("accepted_count"),
        col("refused").alias("rejected_count"),
        nullif(col("original"), col("file_name")).alias("copy_of"),
    )


def get_latest_uploads(uploads: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the input columns of each claim's latest upload, as determined by ``order_by``.

    Claims uploaded only once bypass the deduplication shuffle. This scans ``uploads`` several
    times, so materialize it first.
    """
    inputs = uploads.select(*INPUT_COLUMNS, *order_by)
    duplicate_ids = inputs.groupBy("claim_id").count().filter(col("count") > 1)
    latest = last_per_key(
        bloom_semi_join(inputs, duplicate_ids, "claim_id"), ["claim_id"], order_by
    )
    return latest.unionByName(
        bloom_anti_join(inputs, duplicate_ids, "claim_id")
    ).select(*INPUT_COLUMNS)


def upsert_claims(claims: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert ``uploads`` (one row per claim id) into ``claims`` and add each row's ``outcome``.

    Changed rows take the uploaded values and have their scoring columns cleared, which returns them
    to the backlog; adjuster columns are preserved. Change detection ignores ``processing_status``,
    because scoring updates it while upstream sources keep sending the original value.
    """
    matched_ids = bloom_semi_join(
        claims.select("claim_id"), uploads, "claim_id"
    ).distinct()
    known_ids = materialize(matched_ids, "known-ids").withColumn("known", lit(True))
    staged = materialize(left_join_changes(uploads, known_ids, ["claim_id"]), "uploads")
    updates = staged.filter("known").select(
        "claim_id", struct(*INPUT_COLUMNS).alias("sent")
    )
    compare_columns = [name for name in INPUT_COLUMNS if name != "processing_status"]
    unchanged_expr = " AND ".join(f"{name} <=> sent.{name}" for name in compare_columns)
    existing = (
        left_join_changes(claims, updates, ["claim_id"])
        .withColumn("changed", expr(f"sent IS NOT NULL AND NOT ({unchanged_expr})"))
        .selectExpr(
            *(f"IF(changed, sent.{name}, {name}) AS {name}" for name in INPUT_COLUMNS),
            *(f"IF(changed, NULL, {name}) AS {name}" for name in SCORING_COLUMNS),
            *ADJUSTER_COLUMNS,
            "IF(changed, 'updated', 'unchanged') AS outcome",
        )
    )
    inserts = staged.filter(col("known").isNull()).drop("known")
    return existing.unionByName(
        inserts.withColumn("outcome", lit("inserted")), allowMissingColumns=True
    )
