"""Quality filtering with cutoffs calibrated on labelled documents to bound false rejections.

Each rule divides a quality metric by its standard threshold, and a document's *severity* is the
largest of those ratios. The rules are fixed before any label is seen, so all labelled documents
serve as a holdout set. For each stratum and candidate cutoff, an exact binomial test checks that
the false rejection rate is within budget (Angelopoulos et al., "Learn then Test", 2021).

A Bonferroni correction splits the significance level across strata. Within a stratum the candidates
are nested, so they form a fixed sequence of tests that needs no further correction. Any cutoff
that passes is valid; the one with the highest accuracy on the labelled documents is selected.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from claimsift.functions.evaluation import let
from claimsift.llm.arrays import index_range, total
from claimsift.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from claimsift.llm.joins import broadcast_if_small, text_hash
from claimsift.llm.text import WORD_PATTERN, or_empty, words
from claimsift.operators.keyed import join_on
from claimsift.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Geometric grid from 0.25x to 256x the standard thresholds.
CANDIDATE_CUTOFFS = [2 ** (step / 4) for step in range(-8, 33)]


@dataclass(frozen=True)
class RiskBudget:
    """Maximum ``false_rejection`` rate per stratum, with joint confidence ``1 - error``."""

    false_rejection: float = 0.05
    error: float = 0.05

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.error < 1):
            raise ValueError(
                "false_rejection and error must lie strictly between 0 and 1"
            )

    def fewest_good(self, num_tests: int) -> int:
        """Return the minimum number of good documents needed to pass with zero rejections."""
        return math.ceil(
            math.log(self.error / num_tests) / math.log1p(-self.false_rejection)
        )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by trigrams that occur more than once."""
    trigrams = transform(
        index_range(0, size(tokens) - 2),
        lambda start: struct(
            xxhash64(*(get(tokens, start + offset) for offset in range(3))).alias(
                "digest"
            ),
            start.alias("start"),
        ),
    )

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            before, after = (
                get(sorted_trigrams, index + offset)["digest"] for offset in (-1, 1)
            )
            return (trigram["digest"] == before) | (trigram["digest"] == after)

        return sort_array(F.filter(sorted_trigrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts, lambda start, i: least(start - get(starts, i - 1), lit(3))
            )
        )

    return let(let(sort_array(trigrams), find_duplicate_starts), count_covered_words)


def _text_counts(text: Column) -> list[Column]:
    """Return three struct columns holding word, line and character counts."""

    def pack_counts(**counts: Column) -> Column:
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def count_words(tokens: Column) -> Column:
        return pack_counts(
            n_words=size(tokens),
            word_chars=length(array_join(tokens, "")),
            n_repeat_words=_count_repeated_words(tokens),
        )

    def count_lines(lines: Column) -> Column:
        n_duplicates = size(lines) - size(array_distinct(lines))
        return pack_counts(n_lines=size(lines), n_dup_lines=n_duplicates)

    return [
        let(words(text), count_words).alias("words"),
        let(
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            count_lines,
        ).alias("lines"),
        pack_counts(
            n_symbols=regexp_count(text, lit("[#*$%&|<>]")),
            n_capitals=regexp_count(text, lit(r"\p{Lu}")),
        ).alias("characters"),
    ]


def _rule_severities() -> dict[str, Column]:
    """Return each rule's metric as a multiple of its standard threshold."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    mean_word_length = safe_ratio("word_chars", "n_words")
    return {
        "symbols": safe_ratio("n_symbols", "n_words") / 0.1,
        "duplicate_lines": safe_ratio("n_dup_lines", "n_lines") / 0.3,
        "repeated_words": safe_ratio("n_repeat_words", "n_words") / 0.2,
        "capitals": safe_ratio("n_capitals", "word_chars") / 0.15,
        "word_length": greatest(3 - mean_word_length, mean_word_length - 10, lit(0.0))
        / 0.5,
    }


def measure_quality(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute text counts, ``base_failed``, ``severity`` and ``worst_rule`` per row of ``docs``.

    A text fails the base rule if it has fewer than 50 words or over half are in repeated trigrams.
    """
    worst_rule = greatest(
        *(
            struct(ratio.alias("ratio"), lit(name).alias("rule"))
            for name, ratio in _rule_severities().items()
        )
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        docs.select(
            "doc_id",
            text_hash(),
            col(stratum_col).alias("stratum"),
            *_text_counts(or_empty("text"))
        )
        .select("doc_id", "text_hash", "stratum", "words.*", "lines.*", "characters.*")
        .withColumns(
            {
                "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
                "severity": worst_rule["ratio"],
                "worst_rule": worst_rule["rule"],
            }
        )
    )


def _holdout_counts(
    metrics: DataFrame, labels: DataFrame, budget: RiskBudget
) -> DataFrame:
    """Count good and bad documents by stratum and by the number of cutoffs they exceed.

    The binomial test needs independent trials, so rows are deduplicated by ``doc_id`` within each
    stratum, keeping the maximum severity.
    """
    is_good = bool_or(col("quality").cast("boolean")).alias("is_good")
    doc_labels = labels.groupBy("doc_id").agg(is_good).dropna()
    exceeded = F.filter(lit(CANDIDATE_CUTOFFS), lambda cutoff: col("severity") > cutoff)
    histogram = materialize(
        join_on(metrics.filter(~col("base_failed")), doc_labels, ["doc_id"])
        .groupBy("doc_id", "stratum", "is_good")
        .agg(F.max("severity").alias("severity"))
        .groupBy("stratum", size(exceeded).alias("exceeded"))
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad")),
        "holdout",
    )
    good_counts = histogram.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    is_pooled = col("n_good") < budget.fewest_good(max(good_counts.count(), 1))
    return join_on(histogram, good_counts, ["stratum"], nulls_match=True).select(
        is_pooled.alias("pooled"),
        when(~is_pooled, col("stratum")).alias("stratum"),
        "exceeded",
        "good",
        "bad",
    )


def select_cutoffs(
    metrics: DataFrame, labels: DataFrame, budget: RiskBudget = RiskBudget()
) -> DataFrame:
    """Select a ``cutoff`` per stratum and report its holdout rejections and ``risk_bound``.

    ``labels(doc_id, quality)`` should cover a random sample of the documents. Those that fail the
    base rule are excluded, so the guarantee applies only to the rest. Strata with too few good
    labels are tested together, in one row marked ``pooled``. The cutoff is null if no candidate
    both meets the risk budget and rejects more bad documents than good ones. Ties are broken by
    taking the middle cutoff, to leave a margin on either side.
    """
    holdout = _holdout_counts(metrics, labels, budget)
    alpha = budget.error / max(
        holdout.select("pooled", "stratum").distinct().count(), 1
    )
    is_rejected = (col("exceeded") > col("step")).cast("int")
    cutoff_stats = (
        holdout.select("*", posexplode(lit(CANDIDATE_CUTOFFS)).alias("step", "cutoff"))
        .groupBy("pooled", "stratum", "cutoff")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum("bad").alias("n_bad"),
            F.sum(is_rejected * col("good")).alias("good_rejected"),
            F.sum(is_rejected * col("bad")).alias("bad_rejected"),
        )
    )
    good_rejected = col("good_rejected")
    n_good = col("n_good")
    meets_budget = (
        binomial_cdf(good_rejected, n_good, lit(budget.false_rejection)) <= alpha
    )
    gain = col("bad_rejected") - good_rejected
    candidate = struct("cutoff", "good_rejected", "bad_rejected", gain.alias("gain"))
    best_candidates = F.filter(
        "options", lambda x: x["gain"] == array_max("options.gain")
    )
    median_candidate = let(
        best_candidates, lambda ties: get(ties, (size(ties) / 2).cast("int"))
    )
    risk_bound = when(
        col("cutoff").isNotNull(),
        clopper_pearson_upper_bound(good_rejected, n_good, alpha),
    )
    return (
        cutoff_stats.groupBy("pooled", "stratum", "n_good", "n_bad")
        .agg(
            sort_array(collect_list(when((gain > 0) & meets_budget, candidate))).alias(
                "options"
            )
        )
        .withColumn("chosen", median_candidate)
        .select("pooled", "stratum", "n_good", "n_bad", "chosen.*")
        .withColumn("risk_bound", risk_bound)
        .drop("gain")
    )


def apply_quality_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    budget: RiskBudget = RiskBudget(),
) -> DataFrame:
    """Return each row's quality metrics, its stratum's ``cutoff`` and ``risk_bound``, and ``kept``.

    A null or empty text fails the base rule. A severity equal to the cutoff passes. Null is treated
    as a regular stratum, and strata without labels use the pooled cutoff. If there is no cutoff,
    e.g. when there are no labels, only the base rule applies. Label rows containing a null are
    ignored, and a document with conflicting labels counts as good. Duplicate rows are preserved in
    the output but count only once during calibration.
    """
    metrics = materialize(measure_quality(docs, stratum_col), "quality")
    cutoffs = broadcast_if_small(select_cutoffs(metrics, labels, budget), "cutoffs")
    pooled_row = cutoffs.filter("pooled").first()
    stratum_cutoffs = cutoffs.filter(~col("pooled")).select(
        "stratum", "pooled", "cutoff", "risk_bound"
    )

    def with_pooled_fallback(name: str) -> Column:
        return when(col("pooled").isNotNull(), col(name)).otherwise(
            pooled_row and pooled_row[name]
        )

    exceeds_cutoff = coalesce(col("severity") > col("cutoff"), lit(False))
    return (
        join_on(metrics, stratum_cutoffs, ["stratum"], "left", nulls_match=True)
        .withColumns(
            {name: with_pooled_fallback(name) for name in ("cutoff", "risk_bound")}
        )
        .withColumn("kept", ~col("base_failed") & ~exceeds_cutoff)
        .drop("pooled")
    )
