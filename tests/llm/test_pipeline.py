"""Integration tests for the five-stage pipeline. All low-quality texts and addresses are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from claimsift.llm.queries import read_corpus_table
from claimsift.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_words,
    generate_text,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    texts = {n: generate_text(n) for n in range(100)}
    texts |= {
        100: "Too short.",
        101: generate_text(101).replace(" ", " | "),
        102: generate_text(102).upper(),
    }
    texts |= {103: generate_text(3), 104: replace_words(generate_text(4), 50)}
    texts |= {
        105: f"{generate_text(105)} {generate_text(999, 12)}",
        106: f"{generate_text(106)} me@mail.test",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, "en", "ab"[n % 2], len(text)) for n, text in texts.items()
        ],
        labels=[*((n, 1) for n in range(100)), (101, 0)],
        benchmark=[(1, generate_text(999, 30))],
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    dropped_ids = {
        "quality": (100, 101, 102),
        "near_duplicates": (103, 104),
        "decontamination": (105,),
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        texts = {
            n: text for n, text in texts.items() if n not in dropped_ids.get(name, ())
        }
        if name == "personal_data":
            texts[106] = f"{generate_text(106)} [EMAIL]"
        assert sorted(docs.select("doc_id", "text").collect()) == sorted(texts.items())
    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert all(row.text == texts[row.doc_id] for row in mixed_rows)
    assert Counter(row.source for row in mixed_rows) == {"a": 34, "b": 67}


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality", {0: 0, 1: 0, 11: 1, 12: 2, 13: 1, 16: 2, None: 1}),
        ("near_duplicates", {0: 1, 1: 1, 11: 1, 12: 1, 13: 0, 16: 1, None: 2}),
        ("decontamination", {0: 1, 1: 1, 11: 1, 12: 0, 13: 0, 16: 0, None: 2}),
        ("personal_data", {0: 1, 1: 1, 11: 1, 12: 2, 13: 1, 16: 2, None: 2}),
        ("mixing", {0: 0, 1: 0, 2: 0, 3: 3}),
    ],
)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, odd_corpus, name, rows_left
):
    docs = read_corpus_table(spark, odd_corpus, "documents")
    result = STAGES[name](spark, docs, odd_corpus).drop("copy_no")
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    counts = Counter(row.doc_id for row in rows)
    assert {doc_id: counts[doc_id] for doc_id in rows_left} == rows_left
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"mine"}


def test_decontamination_keeps_clean_rows_with_same_doc_id(spark, tmp_path):
    rows = [(doc_id, generate_text(seed)) for doc_id in (1, None) for seed in (1, 2)]
    data_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(1, generate_text(1, 12))]
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    clean_rows = (
        STAGES["decontamination"](spark, docs, data_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(map(tuple, clean_rows)) == {
        (1, generate_text(2)): 1,
        (None, generate_text(2)): 1,
    }


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
