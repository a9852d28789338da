"""Tests for language identification. The three languages defined here are synthetic."""

from zlib import crc32

import pytest

from claimsift.llm import languages, queries
from claimsift.llm.languages import identify_languages, train_language_model
from tests.llm.corpus import (
    assert_rows,
    documents,
    generate_text,
    read_rows,
    table,
    write_corpus,
)

SYLLABLES = {
    "aa": "ba ke li mo nu ra",
    "bb": "sch ung ei ra ch en",
    "cc": "ка ро ми ту не за",
}


def speak(language: str, n_words: int, seed: int = 0) -> str:
    return generate_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def identify(spark):
    rows = [
        (n, speak(language, 200, n), language)
        for language in SYLLABLES
        for n in range(1, 9)
    ]
    model = train_language_model(table(spark, "documents", rows))
    return lambda texts, **options: sorted(
        identify_languages(documents(spark, texts), model, **options).collect()
    )


def test_estimates_language_proportions_over_entire_text(identify):
    segments = {
        "bb": speak("bb", 9000),
        "aa": speak("aa", 6000),
        "cc": speak("cc", 1000),
    }
    (row,) = identify([" ".join(segments[language] for language in ("aa", "bb", "cc"))])
    proportions = {
        lang: len(text) / sum(map(len, segments.values()))
        for lang, text in segments.items()
    }
    assert [prediction.lang for prediction in row.languages] == list(segments)
    assert dict(row.languages) == pytest.approx(proportions, abs=0.01)
    assert (row.lang_pred, row.score) == (
        "bb",
        pytest.approx(proportions["bb"], abs=0.01),
    )


def test_additional_language_requires_gain_above_penalty(identify):
    single_word, passage = (
        f"{speak('aa', 99)} {speak('bb', n)} {speak('aa', 99)}" for n in (1, 20)
    )
    assert [len(row.languages) for row in identify([single_word, passage])] == [1, 2]
    assert identify([passage], penalty=1e6)[0].languages == [("aa", 1.0)]


def test_ignores_case_digits_and_punctuation(identify):
    (row,) = identify(["12 #!" * 20_000 + speak("cc", 3).upper()])
    assert row.languages == [("cc", 1.0)]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir, "documents")}
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.98 * len(
        held_out
    )


def test_assigns_split_to_all_rows_and_language_to_texts_with_letters(
    spark, corpus_dir
):
    result = queries.document_languages(spark, corpus_dir).selectExpr(
        "doc_id",
        "held_out",
        "lang_pred != 'und' AS known",
        "score BETWEEN 0 AND 1 AS scored",
    )
    expected = [
        {
            "doc_id": doc["doc_id"],
            "held_out": doc["doc_id"] is None
            or crc32(str(doc["doc_id"]).encode()) % 5 == 0,
            "known": any(map(str.isalpha, doc["text"] or "")),
            "scored": True,
        }
        for doc in read_rows(corpus_dir, "documents")
    ]
    assert_rows(result, expected)


def test_held_out_labels_do_not_leak_and_ties_break_alphabetically(spark, tmp_path):
    rows = [
        (n, "same text", "secret" if crc32(str(n).encode()) % 5 == 0 else language)
        for n in range(20)
        for language in "zy"
    ]
    result = queries.document_languages(spark, write_corpus(tmp_path, documents=rows))
    assert {(row.lang_pred, row.score) for row in result.collect()} == {("y", 0.5)}


def test_training_rejects_too_many_languages(spark):
    rows = [(n, "text", str(n)) for n in range(languages.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError):
        train_language_model(table(spark, "documents", rows))
