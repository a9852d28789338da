"""Parse stored decision paths and validate that the audit trail explains each score.

The current format is a JSON object with a ``rules_fired`` array. Legacy rule sets wrote top-level
arrays, some with different field names, and manually edited paths may contain anything.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    explode_outer,
    least,
    lit,
    posexplode,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from claimsift.functions import json_text
from claimsift.functions.evaluation import evaluate_once
from claimsift.functions.json_text import (
    as_number,
    read_as,
    tagged_boolean,
    tagged_string,
)
from claimsift.functions.numbers import differs
from claimsift.functions.problems import explode_problems
from claimsift.functions.text import map_lookup, or_default
from claimsift.operators.scoring import scored
from claimsift.operators.workload import is_override_without_reason
from claimsift.rulebook import TIERS
from claimsift.schema import SCORE, TIER

# Accepted JSON keys for a rule's name, weight and outcome, in order of precedence.
_NAME_KEYS = ("rule_name", "rule")
_WEIGHT_KEYS = ("weight", "score")
_FIRED_KEYS = ("fired", "triggered")

# Placeholder shown to reviewers when the decision path is missing.
NO_PATH = "No AI decision path available."

EXPLANATION_COLUMNS = ("rules", "fired_count", "fired_weight", "path_text")

_KIND_BY_FIRST_CHARACTER = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def _parse_rule(members: dict[str, Column]) -> Column:
    names = (tagged_string(members[key]) for key in _NAME_KEYS)
    return struct(
        coalesce(*names, lit("Unknown")).alias("rule_name"),
        coalesce(*(members[key].try_cast("double") for key in _WEIGHT_KEYS)).alias(
            "weight"
        ),
        coalesce(
            *(tagged_boolean(members[key]) for key in _FIRED_KEYS), lit(False)
        ).alias("fired"),
    )


def with_explanation(claims: DataFrame) -> DataFrame:
    """Add ``rules``, ``fired_count`` and ``fired_weight``, parsed from the stored decision path.

    If no rules can be parsed, ``rules`` is empty and ``path_text`` contains the raw path.
    """
    path, rules = col("path"), col("rules")
    nested_rules = json_text.tagged_members(
        path, ["rules_fired"], lambda members: members["rules_fired"]
    )
    parsed_rules = transform(
        json_text.tagged_elements(coalesce(nested_rules, path)),
        lambda entry: json_text.tagged_members(
            entry, (*_NAME_KEYS, *_WEIGHT_KEYS, *_FIRED_KEYS), _parse_rule
        ),
    )
    fired_rules = F.filter(rules, lambda rule: rule.fired)
    total_weight = aggregate(
        array_compact(fired_rules.weight), lit(0.0), lambda acc, x: acc + x
    )
    fallback_text = when(size(rules) == 0, or_default(col("ai_decision_path"), NO_PATH))
    summary = {
        "fired_count": size(fired_rules).cast("bigint"),
        "fired_weight": total_weight,
        "path_text": fallback_text,
    }
    return (
        json_text.with_tagged_json(claims, "path", col("ai_decision_path"))
        .withColumn("rules", evaluate_once(coalesce(parsed_rules, array())))
        .withColumns(summary)
        .drop("path")
    )


def decision_path_rules(claims: DataFrame) -> DataFrame:
    """Explode each claim's stored decision path into one row per rule."""
    return (
        with_explanation(claims.filter(col("ai_decision_path") != ""))
        .select("claim_id", posexplode("rules").alias("place", "rule"))
        .select(
            "claim_id", (col("place").cast("bigint") + 1).alias("rule_no"), "rule.*"
        )
    )


def decision_path_entries(claims: DataFrame) -> DataFrame:
    """Explode decision paths stored as JSON objects into one row per top-level key.

    JSON arrays produce no rows. Any other value is passed through as a single 'raw' row.
    """
    text = col("ai_decision_path")
    key = col("entry_key")
    value = col("value")
    is_array = text.rlike(r"\A\s*\[") & json_text.is_json(text)
    entries = (
        json_text.with_parsed(claims.filter((text != "") & ~is_array), "path", text)
        .withColumn("members", read_as(col("path"), "map<string, variant>"))
        .select(
            "claim_id",
            when(col("members").isNull(), text).alias("raw"),
            explode_outer("members").alias("entry_key", "value"),
        )
        .filter(key.isNotNull() | col("raw").isNotNull())
        .withColumn("value_json", to_json(value))
    )
    first_char = substring("value_json", 1, 1)
    number = when(~first_char.isin("[", "{"), as_number(value))
    kind = when(number.isNotNull(), "number").otherwise(
        map_lookup(first_char, _KIND_BY_FIRST_CHARACTER)
    )
    text_value = when(col("value_kind").isin("string", "boolean"), value.cast("string"))
    return entries.withColumn("value_kind", coalesce(kind, lit("raw"))).select(
        "claim_id",
        key,
        "value_kind",
        coalesce("raw", text_value).alias("text_value"),
        number.alias("number_value"),
        "value_json",
    )


def audit_trail_problems(claims: DataFrame) -> DataFrame:
    """Return one row per scored claim and failed audit trail completeness or consistency check."""

    def is_null_or_empty(name: str) -> Column:
        return col(name).isNull() | (col(name) == "")

    has_rules = size("rules") > 0
    expected_score = least("fired_weight", lit(1.0))
    checks = {
        "missing_stamp": col("ai_model_used").isNull()
        | col("ai_prompt_version").isNull()
        | col("ai_processed_at").isNull(),
        "missing_text": is_null_or_empty("ai_initial_notes")
        | is_null_or_empty("ai_recommended_action"),
        "no_rules": ~has_rules,
        "score_mismatch": has_rules & differs(expected_score, col(SCORE)),
        "unknown_tier": col(TIER).isNull() | ~col(TIER).isin(*TIERS),
        "unexplained_override": is_override_without_reason(),
    }
    return with_explanation(scored(claims)).select(
        "claim_id", explode_problems(checks), SCORE, "ai_prompt_version"
    )
