from collections import defaultdict
from hashlib import sha256

from claimsift.llm import queries
from claimsift.llm.decontamination import build_index, find_contamination, search
from claimsift.llm.joins import BROADCAST_LIMIT_SETTING
from claimsift.sources.scratch import materialize
from tests.llm.corpus import (
    assert_rows,
    documents,
    read_rows,
    table,
    tokenize,
    write_corpus,
)


def reference_decontamination(docs: list[dict], items: list[dict]) -> list[dict]:
    ngram_index = defaultdict(set)
    for item in items:
        words = tokenize(item["text"])
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item["item_id"])
    results = []
    for doc in docs:
        words = tokenize(doc["text"])
        hit_positions = set()
        hit_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    hit_ids |= item_ids - {None}
        results.append(
            {
                "doc_id": doc["doc_id"],
                "n_words": len(words),
                "n_hit": len(hit_positions),
                "n_items": len(hit_ids),
                "items_sha256": sha256(
                    ",".join(sorted(map(str, hit_ids))).encode()
                ).hexdigest(),
                "contaminated": bool(hit_positions),
            }
        )
    return results


def test_overlap_matches_brute_force_search(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents")
    items = read_rows(corpus_dir, "benchmark")
    assert_rows(
        queries.benchmark_overlap(spark, corpus_dir),
        reference_decontamination(docs, items),
    )


def test_distinguishes_proximity_and_exact_matches_without_broadcast(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    cases = {
        "x A, b; c d e f g h i j. x": ([(1, 11)], [7], []),
        "a b c d e x f g h i j": ([], [], [7]),
        "a b c d f e g h i j": ([], [], [7]),
        "a b c d e x x f g h i j": ([], [], []),
        "a b c d e f g h i x x x j": ([], [], []),
    }
    items = table(spark, "benchmark", [(7, "a b c d e f g h i j")])
    rows = sorted(find_contamination(documents(spark, list(cases)), items).collect())
    assert [(row.spans, row.item_ids, row.near_item_ids) for row in rows] == list(
        cases.values()
    )


def test_prebuilt_full_index_supports_new_benchmarks(spark):
    index = materialize(
        build_index(documents(spark, ["to be or not to be", "be to"])), "index"
    )
    items = table(spark, "benchmark", [(1, "To be"), (2, "or not"), (3, "to see")])
    assert sorted(search(index, items).drop("text_hash").collect()) == [
        (0, 1, 0, 2, 0),
        (0, 1, 4, 6, 0),
        (0, 2, 2, 4, 0),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        documents(spark, ["a b"]), table(spark, "benchmark", [])
    )
    assert_rows(result, [{"n_words": 2, "n_hit": 0, "contaminated": False}])


def test_texts_with_duplicate_ids_are_searched_independently(spark, tmp_path):
    partial_matches = ["a b c d e x x x x x", "y y y y y f g h i j"]
    rows = [(doc_id, text) for doc_id in (1, None) for text in partial_matches]
    rows += [(2, "a b c d e f g h i j"), (2, "clean"), (None, "z a b c d e f g h i j")]
    data_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(7, "a b c d e f g h i j")]
    )
    expected = reference_decontamination(
        read_rows(data_dir, "documents"), read_rows(data_dir, "benchmark")
    )
    assert [row["n_hit"] for row in expected] == [0, 0, 0, 0, 10, 0, 10]
    assert_rows(queries.benchmark_overlap(spark, data_dir), expected)
