"""Detect personal identifiers (PII) in text, first by format and then by context.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are the *seeds*. Their
surrounding words are *patterns*. Patterns and candidate strings form a graph that is scored
iteratively, as in Agichtein and Gravano's Snowball (2000): a pattern is trusted if most strings it
matches are known identifiers, and a string is an identifier if trusted patterns match it.
Identifiers discovered in one iteration provide evidence for more patterns in the next.

The texts are scanned once. The graph stores digests of the strings, never the raw values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    product,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    upper,
    when,
)

from claimsift.functions.evaluation import let
from claimsift.llm.arrays import between, transform_with_prev_max_end
from claimsift.llm.joins import DOCUMENT_KEY, update_documents, text_hash
from claimsift.llm.mentions import CANDIDATE, mentions
from claimsift.operators.keyed import join_on
from claimsift.sources.scratch import materialize


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and an iteration cap that limits semantic drift."""

    min_support: int = 5
    min_confidence: float = 0.5
    turns: int = 3


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Compute the one-sided 95% Wilson lower bound, which penalizes patterns with few matches."""
    z = 1.645
    margin = z * sqrt(successes * (trials - successes) / trials + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (trials + z**2)


def bootstrap(
    mentions_df: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> tuple[DataFrame, DataFrame]:
    """Learn trusted patterns and known identifiers from rows of ``kind, instance, patterns``.

    Returns DataFrames of ``(pattern, confidence, turn)`` and ``(instance, confidence)``. Each
    string counts once per pattern, regardless of duplicates. A pattern's confidence is fixed when
    it is accepted, so the identifiers it discovers cannot inflate it.
    """
    edges = mentions_df.select(
        "instance", explode("patterns").alias("pattern")
    ).distinct()
    edges = materialize(edges, "pattern-graph")
    seeds = mentions_df.filter(col("kind") != CANDIDATE).select(
        "instance", lit(0.0).alias("doubt")
    )
    patterns = edges.select(
        "pattern", lit(0.0).alias("confidence"), lit(0).alias("turn")
    )
    patterns = patterns.limit(0)

    def score_identifiers(trusted_patterns: DataFrame) -> DataFrame:
        error_probs = join_on(edges, trusted_patterns, ["pattern"]).select(
            "instance", 1 - col("confidence")
        )
        confidence = (1 - product("doubt")).alias("confidence")
        return materialize(
            seeds.union(error_probs).groupBy("instance").agg(confidence), "identifiers"
        )

    identifiers = score_identifiers(patterns)
    for iteration in range(1, config.turns + 1):
        precision = _wilson_lower_bound(F.sum("confidence"), count("*"))
        new_patterns = materialize(
            join_on(edges, identifiers, ["instance"], "left")
            .groupBy("pattern")
            .agg(
                F.round(precision, 6).alias("precision"),
                count("confidence").alias("support"),
            )
            .filter(col("support") >= config.min_support)
            .filter(col("precision") >= config.min_confidence)
            .join(patterns, "pattern", "left_anti")
            .select("pattern", "precision", lit(iteration).alias("turn")),
            "patterns",
        )
        if new_patterns.isEmpty():
            break
        patterns = patterns.union(new_patterns)
        identifiers = score_identifiers(patterns)
    return patterns, identifiers


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the PII ``spans`` for each row of ``docs(doc_id, text)``.

    Each span has ``start, end, kind, confidence``. Offsets are in code points, and the end is
    exclusive. Spans are sorted by start, then by kind in ``mentions.SEED_RECOGNIZERS`` order. Seeds
    of different kinds may overlap; discovered spans (kind 'identifier') never overlap other spans.

    Null or empty texts have no spans. Null and duplicate ids are supported, duplicate rows produce
    duplicate results, and empty input returns an empty result.
    """
    scanned_docs = materialize(
        docs.select("doc_id", text_hash(), mentions(col("text")).alias("mentions")),
        "mentions",
    )
    mentions_df = scanned_docs.select(*DOCUMENT_KEY, inline("mentions"))
    _, identifiers = bootstrap(mentions_df, config)
    span = struct(
        "start", "rank", "end", "kind", F.round("confidence", 6).alias("confidence")
    )
    spans = (
        join_on(mentions_df, identifiers, ["instance"])
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set(span)).alias("spans"))
    )
    output_spans = transform(
        "spans", lambda ranked_span: ranked_span.dropFields("rank")
    )
    return join_on(
        scanned_docs.select(*DOCUMENT_KEY),
        spans,
        DOCUMENT_KEY,
        "left",
        nulls_match=True,
    ).withColumn("spans", coalesce(output_spans, array()))


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(characters: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            return array_join(between(characters, start, stop), "")

        def redact_segment(span: Column, prev_max_end: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_max_end,
                concat(slice_text(prev_max_end, span["start"]), placeholder),
            )

        suffix = slice_text(array_max(spans["end"]), size(characters))
        return concat(
            array_join(transform_with_prev_max_end(spans, redact_segment), ""), suffix
        )

    return let(split(text, ""), build_redacted_text)


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace each detected span in ``docs`` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans collapse into the first span's
    placeholder. If an ``n_chars`` column exists, it is recomputed for redacted rows. Other rows,
    including those with null text, are unchanged.
    """
    document = col("document")

    def replace_text(text: Column) -> Column:
        updated_doc = document.withField("text", text)
        if "n_chars" in docs.columns:
            updated_doc = updated_doc.withField(
                "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
            )
        return updated_doc

    def apply_redactions(affected_docs: DataFrame, changes: DataFrame) -> DataFrame:
        redacted_doc = let(_redact_spans(document["text"], col("spans")), replace_text)
        return join_on(
            affected_docs, changes, DOCUMENT_KEY, "left", nulls_match=True
        ).select(
            when(col("spans").isNull(), document)
            .otherwise(redacted_doc)
            .alias("document")
        )

    spans = findings.filter(size("spans") > 0).dropDuplicates(list(DOCUMENT_KEY))
    return update_documents(docs, spans, apply_redactions)
