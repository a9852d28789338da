"""Check a claim's text against its incident type using cue phrases instead of a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, lower, size

from claimsift.functions.evaluation import typed_literal, let

# The cue list is serialized with every task, so longer lists are rejected.
MAX_CUES = 100_000


def _cues_literal(cues: DataFrame) -> Column:
    cue_rows = (
        cues.select("incident_type", lower("cue").alias("cue"))
        .limit(MAX_CUES + 1)
        .collect()
    )
    if len(cue_rows) > MAX_CUES:
        raise ValueError(f"there are more than {MAX_CUES} cue phrases")
    entries = [row.asDict() for row in cue_rows]
    return typed_literal(entries, "array<struct<incident_type: string, cue: string>>")


def with_narrative_check(claims: DataFrame, cues: DataFrame) -> DataFrame:
    """Add match counts ``own_cues`` and ``other_cues``, and the ``narrative_inconsistent`` flag.

    A cue matches if the narrative or police report contains it, ignoring case. A claim is flagged
    only if its incident type has cues, none of them match, and a cue for another type does.

    The cues are inlined as an array literal to avoid shuffling the claims.
    """
    cue_array = _cues_literal(cues)
    lowercase_texts = array(lower("claim_narrative"), lower("police_report_text"))

    def is_same_type(entry: Column) -> Column:
        return entry.incident_type.eqNullSafe(col("incident_type"))

    def contains_cue(texts: Column, entry: Column) -> Column:
        found = texts[0].contains(entry.cue) | texts[1].contains(entry.cue)
        return (found & (entry.cue != "")).eqNullSafe(True)

    def count_matches(same_type: bool) -> Column:
        def find_matches(texts: Column) -> Column:
            return F.filter(
                cue_array,
                lambda entry: (is_same_type(entry) == same_type)
                & contains_cue(texts, entry),
            )

        return size(let(lowercase_texts, find_matches)).cast("bigint")

    # Avoid the counts so the check short-circuits on the first cue that supports the stated type.
    def contradicts_type(texts: Column) -> Column:
        supported = exists(
            cue_array, lambda entry: is_same_type(entry) & contains_cue(texts, entry)
        )
        return ~supported & exists(cue_array, lambda entry: contains_cue(texts, entry))

    return claims.withColumns(
        {
            "own_cues": count_matches(same_type=True),
            "other_cues": count_matches(same_type=False),
            "narrative_inconsistent": exists(cue_array, is_same_type)
            & let(lowercase_texts, contradicts_type),
        }
    )
