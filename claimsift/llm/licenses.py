"""Licence notice detection using a positional index of each template's rarest terms.

The first pass computes the document frequency of each template term. Each template's terms with the
highest inverse document frequency (IDF) are indexed with their offsets. The second pass looks up
each text's tokens in that index, and every posting votes for a start position of its template.
Where enough postings agree, the key phrases are verified and the match is scored.

The index is as small as the templates, so it is sent to the executors and no text is shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    exists,
    explode,
    flatten,
    forall,
    get,
    inline,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from claimsift.functions.evaluation import typed_literal, let
from claimsift.llm.arrays import between, index_range, total
from claimsift.llm.license_templates import TEMPLATES, Template
from claimsift.llm.text import terms

_MIN_MATCHING_POSTINGS = 2
_INDEX_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_CATALOGUE_SCHEMA = """array<struct<
    label: string, terms: array<string>, weights: array<double>, votes: int, slack: int,
    phrases: array<struct<offset: int, terms: array<string>>>>>"""


def compute_idf(docs: DataFrame, templates: Sequence[Template]) -> dict[str, float]:
    """Compute the smoothed IDF of each template term over all documents."""
    vocabulary = sorted({term for template in templates for term in template.terms})
    doc_sentinel = ""
    doc_terms = array_intersect(
        terms("text"), typed_literal(vocabulary, "array<string>")
    )
    exploded = docs.select(explode(array_append(doc_terms, doc_sentinel)).alias("term"))
    doc_freqs = dict(exploded.groupBy("term").count().collect())
    n_docs = doc_freqs.get(doc_sentinel, 0)
    return {
        term: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(term, 0)))
        for term in vocabulary
    }


def _rare_postings(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> dict[str, list]:
    """Map the rarer half of each template's terms to their ``(template, offset)`` postings."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        by_rarity = sorted(enumerate(template.terms), key=lambda pair: -idf[pair[1]])
        for offset, term in by_rarity[
            : max(len(by_rarity) // 2, _MIN_MATCHING_POSTINGS)
        ]:
            postings[term].append({"template": template_id, "offset": offset})
    return postings


def _build_catalogue_entry(
    template: Template, idf: Mapping[str, float], slack: int
) -> dict:
    tokens = template.terms
    total_idf = sum(idf[term] for term in tokens)
    return {
        "label": template.label,
        "terms": tokens,
        "weights": [idf[term] / total_idf for term in tokens],
        "votes": min(_MIN_MATCHING_POSTINGS, len(tokens)),
        "slack": 0 if template.is_exact else slack,
        "phrases": [
            {"offset": offset, "terms": tokens[offset : offset + length]}
            for offset, length in template.key_phrases
        ],
    }


def _candidate_positions(
    tokens: Column, postings: dict[str, list], catalogue: Column
) -> Column:
    """Return the sorted ``(template, start)`` pairs supported by enough postings."""
    index = typed_literal(postings, _INDEX_SCHEMA)
    hit_positions = F.filter(
        index_range(0, size(tokens)), lambda i: get(tokens, i).isin(*postings)
    )

    def get_votes(i: Column) -> Column:
        return transform(
            index[get(tokens, i)],
            lambda posting: struct(
                posting["template"].alias("template"),
                (i - posting["offset"]).alias("start"),
            ),
        )

    def select_candidates(votes: Column) -> Column:
        def has_min_votes(vote: Column, i: Column) -> Column:
            return vote == get(votes, i + get(catalogue, vote["template"])["votes"] - 1)

        return array_distinct(F.filter(votes, has_min_votes))

    return let(
        sort_array(flatten(transform(hit_positions, get_votes))), select_candidates
    )


def _score(tokens: Column, template: Column, start: Column) -> Column:
    """Return the IDF-weighted fraction of terms matched, or null if a key phrase is missing."""
    shifts = sequence(-template["slack"], template["slack"])

    def matches_near(offset: Column, expected: Column) -> Column:
        def matches_at(shift: Column) -> Column:
            position = start + offset + shift
            return between(tokens, position, position + size(expected)) == expected

        return exists(shifts, matches_at)

    def score_term(term: Column, offset: Column) -> Column:
        return matches_near(offset, array(term)).cast("int") * get(
            template["weights"], offset
        )

    return when(
        forall(
            template["phrases"],
            lambda phrase: matches_near(phrase["offset"], phrase["terms"]),
        ),
        F.round(total(transform(template["terms"], score_term), "double"), 6),
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    slack: int = 4,
) -> DataFrame:
    """Return ``n_words`` and the licence ``matches`` for each row of ``docs(doc_id, text)``.

    Each match has a ``template`` index into ``templates``, a ``label``, the implied ``start`` word
    position and a ``score``. Terms of a fuzzy template may be up to ``slack`` positions from their
    expected offsets. Every occurrence of an exact template is listed, with a score of 1.

    Null and empty texts have no words and no matches. Duplicate rows produce duplicate results, and
    empty input produces empty output. Terms with equal IDF are indexed in template order.
    """
    if not templates:
        raise ValueError("at least one template is needed")
    idf = compute_idf(docs, templates)
    postings = _rare_postings(templates, idf)
    catalogue = typed_literal(
        [_build_catalogue_entry(template, idf, slack) for template in templates],
        _CATALOGUE_SCHEMA,
    )

    def deduplicate(matches: Column) -> Column:
        """Drop duplicate matches at nearby starts, caused by an inserted word splitting votes."""

        def is_first(match: Column, i: Column) -> Column:
            prev = get(matches, i - 1)
            is_near = (
                match["start"] - prev["start"]
                <= get(catalogue, match["template"])["slack"]
            )
            return (i == 0) | (prev["template"] != match["template"]) | ~is_near

        return F.filter(matches, is_first)

    def match_templates(tokens: Column) -> Column:
        def score_candidate(candidate: Column) -> Column:
            return let(
                get(catalogue, candidate["template"]),
                lambda template: struct(
                    candidate["template"].alias("template"),
                    template["label"].alias("label"),
                    candidate["start"].alias("start"),
                    _score(tokens, template, candidate["start"]).alias("score"),
                ),
            )

        candidates = transform(
            _candidate_positions(tokens, postings, catalogue), score_candidate
        )
        matches = let(
            F.filter(candidates, lambda match: match["score"] >= min_score), deduplicate
        )
        return struct(
            size(tokens).cast("bigint").alias("n_words"), matches.alias("matches")
        )

    return docs.select("doc_id", inline(array(let(terms("text"), match_templates))))
