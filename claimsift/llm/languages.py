"""Language identification for multilingual texts, based on Lui, Lau and Baldwin (2014).

Character n-grams are counted per language over all labelled texts. Each text is then modelled as a
mixture: expectation-maximisation estimates the language shares, and a penalised likelihood selects
the number of languages.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimsift.llm import language_mixture
from claimsift.llm.language_mixture import (
    BUCKETS,
    selection_confidence,
    ngram_buckets,
    segment_scores,
    select_languages,
)
from claimsift.llm.tasks import derive_columns, map_batches, register_pickle_by_value
from claimsift.llm.text_units import folding_table

register_pickle_by_value(language_mixture)

UNDETERMINED = "und"
# Each language takes 1 MB, so this limits how much data is collected and broadcast.
MAX_LANGUAGES = 256
# Probability mass per language that is spread uniformly to account for unseen n-grams.
_SMOOTHING = 0.01
# Unicode categories that distinguish languages: letters and marks.
_LETTER_CATEGORIES = "LM"


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each hashed n-gram (row) in each of ``languages`` (column)."""

    languages: tuple[str, ...]
    log_chances: np.ndarray


def _count_ngrams(labelled: DataFrame, languages: list[str]) -> DataFrame:
    """Count n-grams per ``language`` and ``bucket``, pre-aggregating within each partition."""
    folding = labelled.sparkSession.sparkContext.broadcast(
        folding_table(_LETTER_CATEGORIES)
    )
    lang_ids = {language: lang_id for lang_id, language in enumerate(languages)}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for buckets in ngram_buckets(text.as_py(), folding.value):
                    np.add.at(counts_by_lang[lang_ids[language]], buckets.ravel(), 1)
        for lang_id, counts in counts_by_lang.items():
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(seen), lang_id),
                    "bucket": seen,
                    "count": counts[seen],
                }
            )

    return (
        map_batches(
            labelled, count_partition, "language bigint, bucket bigint, count bigint"
        )
        .groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a character n-gram model on ``docs(lang, text)``.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = docs.select("lang", "text").dropna().filter(col("text").rlike(r"\p{L}"))
    labels = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = sorted(language for (language,) in labels)
    ngram_counts = _count_ngrams(labelled, languages).toArrow()
    language, bucket, count = (column.to_numpy() for column in ngram_counts.columns)
    counts = np.zeros((BUCKETS, len(languages)), np.float32)
    counts[bucket, language] = count
    counts *= (1 - _SMOOTHING) / counts.sum(axis=0, dtype=np.float64)
    return LanguageModel(
        tuple(languages), np.log(counts + np.float32(_SMOOTHING / BUCKETS))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Return ``lang_pred``, ``score`` and ``languages`` for each row of ``docs(doc_id, text)``.

    ``languages`` lists each ``lang`` with its ``share``, largest first. The score is the largest
    share, discounted when the text is too short for a confident prediction. ``penalty`` is the
    log-likelihood gain required for each additional language.

    Null texts and texts with no letters are labelled 'und' with a score of 0, as is every text if
    the model has no languages. Ties are broken by language name. Duplicate rows produce duplicate
    results, and empty input produces empty output.
    """
    labels = model.languages
    tables = docs.sparkSession.sparkContext.broadcast(
        (folding_table(_LETTER_CATEGORIES), model.log_chances)
    )

    def identify(text: str | None) -> tuple:
        if not labels or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, []
        scores = segment_scores(text, *tables.value)
        mixture = select_languages(scores, penalty)
        primary, share = mixture[0]
        score = min(
            share * selection_confidence(scores, [language for language, _ in mixture]),
            1.0,
        )
        return (
            labels[primary],
            score,
            [(labels[language], share) for language, share in mixture],
        )

    return derive_columns(
        docs.select("doc_id", "text"),
        identify,
        ["text"],
        "lang_pred string, score double, languages array<struct<lang: string, share: double>>",
    )
