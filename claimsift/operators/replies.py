"""Parse raw language model replies and report on their quality.

A reply log has ``reply_id``, ``claim_id``, ``model_name``, ``replied_at`` and the text ``ai_raw``.
Ids increase in arrival order, and redelivered replies appear as exact duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)

from claimsift.functions import json_text
from claimsift.functions.times import month_start
from claimsift.operators.keyed import first_per_key, without_broadcast
from claimsift.schema import SCORE

# Strings interpreted as a true verdict (case-insensitive).
TRUE_WORDS = ("true", "t", "yes", "y", "1")

# Reply columns used by scoring.
VERDICT_COLUMNS = (
    "narrative_inconsistent",
    "ai_initial_notes",
    "ai_recommended_action",
)

_REPLY_SCHEMA = """struct<
    narrative_inconsistent: variant, fraud_score: variant, triage_category: variant,
    ai_initial_notes: string, ai_recommended_action: string>"""


def with_reply_json(replies: DataFrame) -> DataFrame:
    """Parse ``ai_raw`` as JSON, adding ``reply_json``, a ``parsed`` flag and ``parsed_by``.

    Models may wrap their JSON in code fences or prose. The full text is tried first ('direct'),
    then the substring from the first '{' to the last '}' ('fallback'). If both fail,
    ``parsed_by`` is 'none'.
    """
    raw = col("ai_raw")
    direct = col("_whole")
    fallback = col("_part")
    json_substring = when(
        direct.isNull(), regexp_extract(raw, r"(?s)\A[^{]*+(\{.*\})", 1)
    )
    method = when(direct.isNotNull(), "direct").when(fallback.isNotNull(), "fallback")
    return (
        replies.transform(json_text.with_parsed, "_whole", raw)
        .withColumn("_braced", json_substring)
        .transform(json_text.with_parsed, "_part", col("_braced"))
        .withColumns(
            {
                "reply_json": coalesce(direct, fallback),
                "parsed": direct.isNotNull() | fallback.isNotNull(),
                "parsed_by": method.otherwise("none"),
            }
        )
        .drop("_whole", "_braced", "_part")
    )


def _is_affirmative(value: Column) -> Column:
    return coalesce(
        json_text.as_number(value) != 0,
        value.try_cast("string").rlike(rf"(?i)\A({'|'.join(TRUE_WORDS)})\z"),
        lit(False),
    )


def with_reply_fields(replies: DataFrame) -> DataFrame:
    """Replace ``reply_json`` with the verdict columns, ``model_score`` and ``model_tier``.

    All are null if the reply failed to parse. The model's score and tier are for monitoring
    only; the stored score and tier always come from the rules.
    """
    reply = col("reply_json")
    verdict = _is_affirmative(reply.narrative_inconsistent)
    fields = {
        "narrative_inconsistent": when(col("parsed"), verdict),
        "ai_initial_notes": reply.ai_initial_notes,
        "ai_recommended_action": reply.ai_recommended_action,
        "model_score": json_text.as_number(reply.fraud_score),
        "model_tier": json_text.as_string(reply.triage_category),
    }
    typed_replies = replies.withColumn(
        "reply_json", json_text.read_as(reply, _REPLY_SCHEMA)
    )
    return typed_replies.withColumns(fields).drop("reply_json")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse ``ai_raw`` and add the extracted fields and parse status."""
    return with_reply_fields(with_reply_json(replies))


def first_parsed_replies(replies: DataFrame, *columns: str) -> DataFrame:
    """Return the id and given columns of each claim's earliest successfully parsed reply."""
    parsed_replies = parse_replies(replies.filter(col("claim_id").isNotNull())).filter(
        "parsed"
    )
    projected = parsed_replies.select("claim_id", "reply_id", *columns)
    return first_per_key(projected, ["claim_id"], ["reply_id"])


def unanswered_claims(claims: DataFrame, replies: DataFrame) -> DataFrame:
    """Return unscored claims with no parseable reply, with their attempt count and last reply."""
    unparsed_text = when(~col("parsed"), col("ai_raw"))
    attempts = (
        parse_replies(replies.filter(col("claim_id").isNotNull()))
        .select("claim_id", "reply_id", "parsed", unparsed_text.alias("raw"))
        .distinct()
        .groupBy("claim_id")
        .agg(
            bool_or("parsed").alias("answered"),
            count("*").alias("attempts"),
            F.max(struct("reply_id", "raw")).alias("last"),
        )
    )
    backlog = claims.filter(col(SCORE).isNull()).select("claim_id").dropna().distinct()
    reason = when(col("attempts").isNull(), "never_answered").otherwise("unparsed")
    return (
        backlog.join(without_broadcast(attempts), "claim_id", "left")
        .filter(~col("answered").eqNullSafe(True))
        .select(
            "claim_id",
            reason.alias("reason"),
            zeroifnull("attempts").alias("attempts"),
            col("last.reply_id").alias("last_reply_id"),
            col("last.raw").alias("last_raw"),
        )
    )


def reply_quality(replies: DataFrame) -> DataFrame:
    """Count parse outcomes, incomplete replies and retries per model and month."""
    group_keys = ["model_name", "reply_month"]
    with_month = replies.withColumn("reply_month", month_start(col("replied_at")))
    has_claim = col("claim_id").isNotNull()
    is_missing_text = (
        col("ai_initial_notes").isNull() | col("ai_recommended_action").isNull()
    )
    counts = (
        parse_replies(with_month)
        .withColumns(
            {"incomplete": col("parsed") & is_missing_text, "has_claim": has_claim}
        )
        .select("reply_id", *group_keys, "parsed_by", "incomplete", "has_claim")
        .distinct()
        .groupBy(group_keys)
        .agg(
            count("*").alias("reply_count"),
            count_if(col("parsed_by") == "direct").alias("direct_count"),
            count_if(col("parsed_by") == "fallback").alias("fallback_count"),
            count_if(col("parsed_by") == "none").alias("unparsed_count"),
            count_if("incomplete").alias("incomplete_count"),
            count_if("has_claim").alias("for_claims"),
        )
    )
    # Every reply after a claim's first is a retry, so subtracting first replies avoids a self-join.
    first_replies = first_per_key(
        with_month.filter(has_claim).select("claim_id", "reply_id", *group_keys),
        ["claim_id"],
        ["reply_id"],
    )
    first_reply_counts = first_replies.groupBy(group_keys).agg(
        count("*").alias("firsts")
    )
    return (
        counts.join(first_reply_counts, group_keys, "left")
        .withColumns(
            {
                "retry_count": col("for_claims") - zeroifnull("firsts"),
                "unparsed_rate": col("unparsed_count") / col("reply_count"),
            }
        )
        .drop("for_claims", "firsts")
    )
