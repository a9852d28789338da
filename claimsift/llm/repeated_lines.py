"""Corpus-wide deduplication of lines or paragraphs.

Units are compared by a 128-bit digest of their words, ignoring case, whitespace and punctuation.
The first occurrence of each is found by aggregation, which handles skew: even a line shared by a
third of all documents costs only one row per task.

Line matching misses long passages pasted into the middle of a line, so duplicate sliding windows
of passage length are removed too. To avoid one row per word, adjacent windows are grouped into runs
with content-defined boundaries, which go through the same aggregation as lines. Only runs that
share a seed but differ, e.g. at passage boundaries, are compared window by window.
"""

import re

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from claimsift.llm import text_units
from claimsift.llm.joins import DOCUMENT_KEY, text_hash
from claimsift.llm.tasks import derive_columns, register_pickle_by_value
from claimsift.llm.text_units import TextSplitter, cut_out, folding_table
from claimsift.operators.keyed import join_on, bloom_semi_join, left_join_changes
from claimsift.sources.scratch import Materializer, materialize, workspace

register_pickle_by_value(text_units)

_UNIT_DELIMITERS = {
    "line": re.compile(r"\n"),
    "paragraph": re.compile(r"\n(?:[ \t\r]*+\n)+"),
}
_OCCURRENCE_KEY = (*DOCUMENT_KEY, "start")


def _extract_occurrences(
    ranked_docs: DataFrame, splitter: TextSplitter, folding_bc: Broadcast
) -> DataFrame:
    return derive_columns(
        ranked_docs,
        lambda text: (splitter.units(text or "", folding_bc.value),),
        ["text"],
        "units array<struct<start: int, end: int, is_run: boolean, seed: bigint, digest: binary>>",
    ).select(*DOCUMENT_KEY, "rank", inline("units"))


def _shared_seeds(units: DataFrame) -> DataFrame:
    return units.groupBy("seed").count().filter(col("count") > 1).select("seed")


def _first_occurrences(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Return the ``earliest`` occurrence per key, with ``recurs`` set if it has duplicates."""
    sort_key = struct(
        col("rank").isNull().alias("unranked"),
        "rank",
        col("doc_id").isNull().alias("unnamed"),
        *_OCCURRENCE_KEY,
        "end",
    )
    has_duplicates = count("*") > 1
    return occurrences.groupBy(*keys).agg(
        F.min(sort_key).alias("earliest"), has_duplicates.alias("recurs")
    )


def _duplicate_occurrences(
    occurrences: DataFrame, first_occurrences: DataFrame, *keys: str
) -> DataFrame:
    """Return all but the first occurrence per key, each joined to its ``earliest`` occurrence."""
    is_duplicate = struct(*_OCCURRENCE_KEY) != struct(
        *(f"earliest.{name}" for name in _OCCURRENCE_KEY)
    )
    return join_on(occurrences, first_occurrences.filter("recurs"), keys).filter(
        is_duplicate
    )


def _duplicate_windows(
    ranked_docs: DataFrame,
    first_occurrences: DataFrame,
    splitter: TextSplitter,
    folding_bc: Broadcast,
    store: Materializer,
) -> DataFrame:
    """Find duplicate windows within runs that are not themselves duplicates."""
    distinct_runs = first_occurrences.filter("is_run").select(
        "seed", "digest", "earliest.*"
    )
    candidate_runs = store(
        join_on(distinct_runs, _shared_seeds(distinct_runs), ["seed"], "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(struct("start", "end", "digest")).alias("runs")),
        "unsettled-runs",
    )
    candidate_docs = bloom_semi_join(ranked_docs, candidate_runs, "text_hash")
    windows = derive_columns(
        join_on(candidate_docs, candidate_runs, DOCUMENT_KEY, nulls_match=True),
        lambda text, runs: (splitter.windows(text, runs, folding_bc.value),),
        ["text", "runs"],
        "windows array<struct<start: int, end: int, digest: binary, opens: binary>>",
    )
    windows = store(windows.select(*DOCUMENT_KEY, "rank", inline("windows")), "windows")
    duplicates = _duplicate_occurrences(
        windows, _first_occurrences(windows, "digest"), "digest"
    )
    source = struct("earliest.doc_id").alias("source")
    return duplicates.select(
        *_OCCURRENCE_KEY, "end", lit(True).alias("is_run"), source, "opens"
    )


def _find_repeats(
    ranked_docs: DataFrame, splitter: TextSplitter, store: Materializer
) -> DataFrame:
    """Return the sorted duplicate ``units``, including windows, of each document that has any."""
    spark = ranked_docs.sparkSession
    folding_bc = spark.sparkContext.broadcast(folding_table("LMN"))
    with workspace(spark) as store_temp:
        occurrences = store_temp(
            _extract_occurrences(ranked_docs, splitter, folding_bc), "units"
        )
        shared_seeds = store_temp(_shared_seeds(occurrences), "shared-seeds")
        candidates = store(
            bloom_semi_join(occurrences, shared_seeds, "seed"), "suspect-units"
        )
    first_occurrences = store(
        _first_occurrences(candidates, "seed", "digest", "is_run"), "original-units"
    )
    with workspace(spark) as store_temp:
        duplicates = _duplicate_windows(
            ranked_docs, first_occurrences, splitter, folding_bc, store_temp
        )
        duplicate_windows = store(duplicates, "later-windows")

    # A run's first occurrence may itself start with a duplicate window; use that window's source.
    join_keys = ("digest", "is_run")
    run_sources = duplicate_windows.select(
        col("opens").alias("digest"), "is_run", "source"
    ).dropna()
    recurring_units = first_occurrences.filter("recurs").drop("seed")
    # Materialize, because consecutive joins on the same keys cannot split a skewed partition.
    with_sources = store(
        join_on(recurring_units, run_sources.distinct(), join_keys, "left"),
        "traced-units",
    )
    source = coalesce("source", struct("earliest.doc_id"))
    duplicate_units = _duplicate_occurrences(
        candidates, with_sources, *join_keys
    ).withColumn("source", source)

    removed_span = struct(
        "start", "end", col("source.doc_id").alias("kept_in"), "is_run"
    )
    columns = (*DOCUMENT_KEY, removed_span.alias("unit"))
    return (
        duplicate_units.select(*columns)
        .union(duplicate_windows.select(*columns))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("unit")).alias("units"))
    )


def remove_repeats(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = 1,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Return the deduplicated ``text`` and ``removed`` spans per row of ``docs(doc_id, text)``.

    Each span has ``start`` and ``end`` code point offsets into the original text, and ``kept_in``,
    the document that retains its first unit. The first occurrence is kept, ordered by ``rank``,
    then ``doc_id`` (both nulls last), then offset. Every line containing a word is a unit, unless
    it has fewer than ``min_chars`` normalised characters. Duplicate passages of at least
    ``passage_words`` words are removed from their first word to their last; pass None to remove
    only whole lines or paragraphs. ``n_repeated_units`` counts duplicate lines or paragraphs, and
    ``n_repeated_runs`` counts the contiguous spans covered by duplicate passages.

    Null and empty texts are unchanged. Rows with the same ID and text are one document and get the
    same result; different texts with the same ID are ordered by hash. Empty input returns an empty
    result.
    """
    if unit not in _UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {sorted(_UNIT_DELIMITERS)}")
    splitter = TextSplitter(_UNIT_DELIMITERS[unit], min_chars, passage_words)
    rank = lit(0) if rank is None else rank
    ranked_docs = docs.select("doc_id", text_hash(), rank.alias("rank"), "text")
    with workspace(docs.sparkSession) as store:
        duplicates = materialize(_find_repeats(ranked_docs, splitter, store), "repeats")
    keyed_docs = docs.select("doc_id", text_hash(), "text")
    annotated_docs = left_join_changes(
        keyed_docs, duplicates, DOCUMENT_KEY, nulls_match=True
    ).drop("text_hash")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return derive_columns(
        annotated_docs,
        cut_out,
        ["text", "units"],
        "n_repeated_units bigint, n_repeated_runs bigint, "
        f"text string, removed array<struct<start: int, end: int, kept_in: {id_type}>>",
    )
