import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lit

from claimsift.llm import queries
from claimsift.llm.mixing import apply_mix, listed_weights, plan_mix
from tests.llm.corpus import read_rows, table


def count_words(doc: dict) -> int:
    return len(re.findall(r"[^ \t-\r]+", doc["text"] or ""))


def reference_allocation(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        quotas = {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name] for name in quotas if quotas[name] > 3 * sizes[name]
        }
        targets |= capped or quotas
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def make_source_weights(spark, **weights):
    return listed_weights(
        spark.createDataFrame(list(weights.items()), "source string, weight int")
    )


def test_sampled_source_sizes_are_within_half_a_document_of_targets(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents")
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += count_words(doc)
    mix = queries.source_mix(spark, corpus_dir).collect()
    assert Counter(row[:2] for row in mix) == Counter(
        (doc["doc_id"], count_words(doc)) for doc in docs
    )
    for source, target in reference_allocation(sizes).items():
        rows = [row for row in mix if row.source == source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(
            row.target == pytest.approx(float(target), rel=1e-12) for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        min_copies = target // sizes[source]
        assert {row.taken / row.size for row in rows if row.size} <= {
            min_copies,
            min(min_copies + 1, 3),
        }


def test_sampling_rates_match_inclusion_probabilities(spark):
    docs = table(
        spark, "documents", [(n, "one word", "en", "a") for n in range(12_000)]
    )
    priority = get(lit([1, 2, 30, 0]), (col("doc_id") % 4).cast("int"))
    plan = plan_mix(docs, make_source_weights(spark, a=1), share=1.5, priority=priority)
    sampling_rates = plan.groupBy(F.round("inclusion", 3)).agg(avg(col("copies") - 1))
    expected = {0.333: 1 / 3, 0.667: 2 / 3, 1.0: 1.0, 0.0: 0.0}
    assert dict(sampling_rates.collect()) == pytest.approx(expected, abs=0.025)
    assert plan.agg(F.sum("copies")).first()[0] == 18_000


def test_mix_is_independent_of_partitioning(spark, configure):
    rows = [(n, "word " * (n % 9), "en", "abc"[n % 3]) for n in range(300)]
    docs = table(spark, "documents", rows)
    weighting = make_source_weights(spark, a=3, b=1)
    plan = plan_mix(docs, weighting)
    copies = Counter(dict(plan.select("doc_id", "copies").collect()))
    assert not any(copies[doc_id] for doc_id in range(2, 300, 3))
    configure("spark.sql.shuffle.partitions", 3)
    mixed = apply_mix(docs, plan_mix(docs.repartition(7), weighting))
    assert Counter(row.doc_id for row in mixed.collect()) == copies
    assert mixed.columns == [*docs.columns, "copy_no"]
