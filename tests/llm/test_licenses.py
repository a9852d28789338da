import re

import pytest

from claimsift.llm import queries
from claimsift.llm.license_templates import TEMPLATES, Template
from claimsift.llm.licenses import find_licenses, compute_idf
from tests.llm.corpus import assert_rows, documents, generate_text, read_rows, tokenize

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_license_scan(doc: dict) -> dict:
    words = tokenize(doc["text"])
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return {
        "doc_id": doc["doc_id"],
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def collect_license_matches(spark, texts, **options) -> list[list]:
    result = find_licenses(documents(spark, texts), **options)
    return [row.matches for row in sorted(result.collect())]


def test_base_phrases_match_brute_force_search(spark, corpus_dir):
    labelled = queries.license_labels(spark, corpus_dir)
    assert_rows(
        labelled,
        [reference_license_scan(doc) for doc in read_rows(corpus_dir, "documents")],
    )
    for row in labelled.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_each_template_text_matches_only_its_own_label(spark):
    texts = [
        f"{generate_text(0, 7)}\n * {template.wording.upper()} {generate_text(1, 5)}"
        for template in TEMPLATES
    ]
    for template, matches in zip(
        TEMPLATES, collect_license_matches(spark, texts), strict=True
    ):
        assert [match[1:] for match in matches] == [(template.label, 7, 1)]


def test_fuzzy_matching_allows_edits_only_outside_key_phrases(spark):
    notice = re.sub(
        r"[][]",
        "",
        next(template.wording for template in TEMPLATES if template.label == "bsd"),
    )
    inserted, substituted, negated, reordered = collect_license_matches(
        spark,
        [
            notice.replace("with or", "be it with or"),
            notice.replace("following", "listed"),
            notice.replace("are permitted", "are not permitted"),
            " ".join(sorted(notice.split())),
        ],
    )
    assert [(match.label, match.score) for match in inserted] == [("bsd", 1)]
    assert 0.9 < substituted[0].score < 1
    assert negated == reordered == []


def test_idf_is_computed_over_entire_corpus(spark):
    templates = [Template("own", "common rare"), Template("word", "alone")]
    texts = ["common common", "common rare", "common", "alone", None]
    idf = compute_idf(documents(spark, texts), templates)
    assert idf == pytest.approx(
        {"common": 1.405465, "rare": 2.098612, "alone": 2.098612}
    )
    assert [
        len(matches)
        for matches in collect_license_matches(spark, texts, templates=templates)
    ] == [0, 1, 0, 1, 0]


def test_template_rejects_key_phrase_without_words():
    with pytest.raises(ValueError):
        Template("none", "a [?] b")
