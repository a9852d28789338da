from itertools import combinations
from random import Random

import numpy as np
import pytest

from claimsift.llm import near_duplicates, queries
from claimsift.llm.near_duplicates import group_near_duplicates
from claimsift.llm.shingles import MinHashSketcher, shingle_set
from tests.llm.corpus import (
    assert_rows,
    documents,
    replace_words,
    generate_text,
    read_rows,
)


def get_shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    }


def reference_near_duplicate_groups(ids: list, texts: list) -> list[dict]:
    shingle_sets = [get_shingles(text) for text in texts]
    groups = [{i} for i in range(len(shingle_sets))]
    for a, b in combinations(range(len(shingle_sets)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if 0 < 3 * max_size <= 4 * min_size and 7 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 3 * (min_size + max_size):
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    min_ids = [
        min({ids[member] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min_id,
            "kept": doc_id == min_id,
        }
        for doc_id, shingles, min_id in zip(ids, shingle_sets, min_ids)
    ]


def assert_groups_match_reference(spark, texts: list[str]) -> list[dict]:
    expected = reference_near_duplicate_groups(range(len(texts)), texts)
    assert_rows(group_near_duplicates(documents(spark, texts)), expected)
    return expected


def test_groups_match_all_pairs_comparison(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents")
    expected = reference_near_duplicate_groups(
        [doc["doc_id"] for doc in docs], [doc["text"] for doc in docs]
    )
    assert_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    boundary_texts = [
        generate_text(0, 104),
        generate_text(0, 79),
        generate_text(1, 104),
        generate_text(1, 78),
    ]
    chain = [
        " ".join(generate_text(2, 500).split()[start : start + 100])
        for start in range(0, 400, 10)
    ]
    component_ids = [
        row["component_id"]
        for row in assert_groups_match_reference(spark, boundary_texts + chain)
    ]
    assert component_ids == [0, 0, 2, 3] + [4] * 40


def test_finds_matches_not_covered_by_star_edges(spark, monkeypatch):
    original_stars = near_duplicates._stars
    monkeypatch.setattr(
        near_duplicates, "_stars", lambda members: original_stars(members).limit(0)
    )
    rng = Random(0)
    texts = [
        replace_words(
            generate_text(seed, rng.randint(90, 110)), *rng.sample(range(90), n_edits)
        )
        for seed in range(4)
        for n_edits in [0, 1, 2, 3, 4] * 12
    ]
    component_ids = {
        row["component_id"] for row in assert_groups_match_reference(spark, texts)
    }
    assert 4 < len(component_ids) < 120


def test_large_group_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_comparisons(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_comparisons)
    duplicates = [
        f"{generate_text(0, 100)} {generate_text(seed, 3)}" for seed in range(1, 1500)
    ]
    duplicates += [generate_text(0, 100)] * 500
    shared_prefix_texts = [
        f"{generate_text(-1, 100)} {generate_text(seed, 25)}"
        for seed in range(2000, 3000)
    ]
    groups = group_near_duplicates(documents(spark, duplicates + shared_prefix_texts))
    assert groups.filter("kept").count() == 1001
    assert sum(pair_counts) < 3 * 3000


@pytest.mark.parametrize("length", [12, 60, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(length):
    sketcher, errors = MinHashSketcher(40, 5), []
    for seed in range(100):
        a, b = (
            shingle_set(generate_text(seed, n).encode(), 5)
            for n in (length, length * 3 // 4)
        )
        estimated_jaccard = np.mean(sketcher.signature(a) == sketcher.signature(b))
        errors.append(estimated_jaccard - len(b) / len(a))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.06
