"""Tests for quality rules and their false rejection bound. All low-quality texts are synthetic."""

import math
import re
from collections import Counter
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from claimsift.llm import queries
from claimsift.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from claimsift.llm.quality import RiskBudget, apply_quality_cutoffs, select_cutoffs
from tests.llm.corpus import assert_rows, generate_text, read_rows, table


def reference_quality_metrics(doc: dict) -> dict:
    text = doc["text"] or ""
    words = re.findall(r"[^ \t-\r]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return {
        "doc_id": doc["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def exact_binomial_cdf(events: int, trials: int, rate: float) -> float:
    rate = Fraction(rate).limit_denominator(10**9)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    return float(sum(terms))


def collect_cutoffs(
    spark, holdout: list[tuple[str, float, int]], budget=RiskBudget()
) -> dict:
    strata, severities, quality_labels = zip(*holdout)
    ids = range(len(holdout))
    metrics = pa.table({"doc_id": ids, "stratum": strata, "severity": severities})
    metrics = spark.createDataFrame(metrics).withColumn("base_failed", lit(False))
    labels = table(spark, "labels", list(zip(ids, quality_labels)))
    return {
        row.stratum: row for row in select_cutoffs(metrics, labels, budget).collect()
    }


def test_quality_metrics_match_reference(spark, corpus_dir):
    verdicts = queries.quality_verdicts(spark, corpus_dir)
    assert_rows(
        verdicts,
        [reference_quality_metrics(doc) for doc in read_rows(corpus_dir, "documents")],
    )
    assert verdicts.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_binomial_cdf_and_upper_bound_match_exact_values(spark):
    cases = [(0, 0, 0.5), (0, 59, 0.05), (3, 20, 0.3), (21, 22, 0.9), (80, 2000, 0.05)]
    result = spark.createDataFrame(cases, "k bigint, n bigint, p double").select(
        binomial_cdf(col("k"), col("n"), col("p")),
        clopper_pearson_upper_bound(col("k"), col("n"), 0.01),
    )
    for (events, trials, rate), (cdf, bound) in zip(
        cases, result.collect(), strict=True
    ):
        assert cdf == pytest.approx(exact_binomial_cdf(events, trials, rate), rel=1e-9)
        assert bound == 1 or exact_binomial_cdf(events, trials, bound) == pytest.approx(
            0.01, rel=1e-4
        )


def test_cutoff_selection_corrects_for_multiple_testing_across_strata(spark):
    def make_stratum(name: str) -> list:
        return [(name, 0.1, 1)] * 99 + [(name, 8.0, 1)] + [(name, 4.0, 0)] * 20

    assert 0.025 < exact_binomial_cdf(1, 100, 0.05) < 0.05
    single_stratum = collect_cutoffs(spark, make_stratum("a"))["a"]
    assert (
        single_stratum.cutoff,
        single_stratum.good_rejected,
        single_stratum.bad_rejected,
    ) == (1.0, 1, 20)
    assert 0.04 < single_stratum.risk_bound < 0.05
    two_strata = collect_cutoffs(spark, make_stratum("a") + make_stratum("b"))
    assert {row.cutoff for row in two_strata.values()} == {None}


def test_false_rejection_rate_is_within_budget_for_overlapping_distributions(spark):
    rng = Random(0)
    scales = {f"s{n}": 0.5 + n / 10 for n in range(20)}
    holdout = [
        (name, rng.expovariate(1 / (scale * severity_factor)), quality)
        for name, scale in scales.items()
        for quality, severity_factor in ((1, 1), (0, 4))
        for _ in range(400)
    ]
    cutoffs = collect_cutoffs(spark, holdout, RiskBudget(false_rejection=0.1))
    risks = [math.exp(-cutoffs[name].cutoff / scale) for name, scale in scales.items()]
    assert 0.01 < min(risks) and max(risks) < 0.1


def test_small_null_and_unlabelled_strata_use_pooled_cutoff(spark):
    rows = [(n, generate_text(n), ("a", "b", None)[n % 3]) for n in range(90)]
    rows += [(n, generate_text(n).replace(" ", " | "), "a") for n in range(90, 95)]
    rows += [
        (95, generate_text(95).replace(" ", "$$ "), "new"),
        (96, generate_text(96), "new"),
    ]
    docs = table(spark, "documents", rows)
    labels = [(n, int(n < 90)) for n in range(95)]
    verdicts = apply_quality_cutoffs(docs, table(spark, "labels", labels))
    assert sorted(row.doc_id for row in verdicts.filter("NOT kept").collect()) == [
        *range(90, 96)
    ]
    assert (
        apply_quality_cutoffs(docs, table(spark, "labels", labels[50:]))
        .filter("NOT kept")
        .isEmpty()
    )


def test_duplicate_labelled_documents_do_not_inflate_sample_size(spark):
    rows = [(1, generate_text(1), "a")] * 200 + [
        (2, generate_text(2).replace(" ", " | "), "a")
    ]
    labels = table(spark, "labels", [(1, 1), (2, 0)])
    verdicts = apply_quality_cutoffs(table(spark, "documents", rows), labels)
    assert_rows(verdicts, [{"cutoff": None, "kept": True}] * 201)


def test_accuracy_on_held_out_labels(spark, data_root):
    docs, labels = (
        queries.read_corpus_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    verdicts = apply_quality_cutoffs(docs, labels.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    eval_df = verdicts.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        eval_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
