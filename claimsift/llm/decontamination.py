"""Benchmark contamination detection using a positional inverted index.

The corpus is read once into a materialized postings table. Each window of a benchmark item is
looked up by its two rarest terms: their posting lists are shifted by the distance between the terms
and intersected. The window's other terms are then verified against the postings around the few
remaining positions. The long posting lists of common terms are therefore scanned, but shuffled only
for candidate documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from claimsift.functions.evaluation import let, evaluate_once
from claimsift.llm.arrays import (
    between,
    index_range,
    total,
    transform_with_prev_max_end,
)
from claimsift.llm.joins import DOCUMENT_KEY, broadcast_if_small, text_hash
from claimsift.llm.text import terms
from claimsift.operators.keyed import join_on, bloom_semi_join
from claimsift.sources.scratch import materialize

WINDOW_WORDS = 10
# Sentinel term appended to every document. Its position equals the document's word count.
END = ""


def build_index(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Build the postings ``(term, doc_id, text_hash, position)`` for the caller to materialize.

    If ``vocabulary(term)`` is given, only those terms are indexed and searchable.
    """
    postings = docs.select("doc_id", text_hash(), "text").select(
        *DOCUMENT_KEY,
        posexplode(array_append(terms("text"), END)).alias("position", "term"),
    )
    if vocabulary is not None:
        sentinel = docs.sparkSession.range(1).select(lit(END))
        index_terms = broadcast_if_small(
            vocabulary.select("term").union(sentinel).distinct(), "vocabulary"
        )
        postings = postings.join(index_terms, "term", "left_semi")
    return postings.select("term", *DOCUMENT_KEY, "position")


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return distinct ``(item_id, phrase)`` windows of ``width`` words; short items stay whole."""

    def build_windows(tokens: Column) -> Column:
        length = least(size(tokens), lit(width))
        starts = index_range(0, when(length > 0, size(tokens) - length + 1))
        return transform(starts, lambda start: between(tokens, start, start + length))

    return benchmark.select(
        "item_id", explode(let(terms("text"), build_windows)).alias("phrase")
    ).distinct()


def _plan_probes(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Assign each phrase a ``probe`` key: a hash of its two rarest terms and the gap between them.

    Overlapping windows usually have the same probe and share one lookup. Phrases containing a term
    that is missing from the corpus cannot match and are dropped.
    """
    frequencies = index.groupBy("term").count()
    phrase_terms = windows.select("phrase").distinct()
    phrase_terms = phrase_terms.select(
        "phrase", posexplode("phrase").alias("offset", "term")
    )
    by_rarity = sort_array(collect_list(struct("count", "term", "offset")))
    rarest = get("by_rarity", 0)
    second_rarest = coalesce(get("by_rarity", 1), rarest)
    return (
        join_on(phrase_terms, frequencies, ["term"])
        .groupBy("phrase")
        .agg(by_rarity.alias("by_rarity"))
        .filter(size("by_rarity") == size("phrase"))
        .select(
            "phrase",
            rarest["offset"].alias("offset"),
            rarest["term"].alias("rarest"),
            second_rarest["term"].alias("second"),
            (second_rarest["offset"] - rarest["offset"]).alias("gap"),
        )
        .withColumn("probe", xxhash64("rarest", "second", "gap"))
    )


def _find_anchors(index: DataFrame, probe_plan: DataFrame, slop: int) -> DataFrame:
    """Find positions of each probe's rarest term with its second term ``gap +/- slop`` away."""
    probes = broadcast_if_small(
        probe_plan.select("probe", "rarest", "second", "gap").distinct(), "probes"
    )
    position = col("position")
    rarest_hits = index.join(probes, col("term") == col("rarest")).select(
        "probe",
        *DOCUMENT_KEY,
        position.alias("anchor"),
        explode(sequence(position - slop, position + slop)).alias("place"),
    )
    second_hits = index.join(probes, col("term") == col("second")).select(
        "probe", *DOCUMENT_KEY, (position - col("gap")).alias("place")
    )
    join_keys = ["probe", *DOCUMENT_KEY, "place"]
    return (
        join_on(rarest_hits, second_hits, join_keys, "left_semi", nulls_match=True)
        .drop("place")
        .distinct()
    )


def _with_nearby_postings(
    index: DataFrame, anchors: DataFrame, radius: int
) -> DataFrame:
    """Add a ``nearby`` column with the postings within ``radius`` words of each anchor."""
    position_range = sequence(col("anchor") - radius, col("anchor") + radius)
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    positions = anchors.withColumn("position", explode(position_range)).hint("merge")
    candidate_postings = bloom_semi_join(index, anchors, "doc_id")
    return (
        join_on(
            positions, candidate_postings, [*DOCUMENT_KEY, "position"], nulls_match=True
        )
        .groupBy(*anchors.columns)
        .agg(collect_set(struct("position", "term")).alias("nearby"))
    )


def search(
    index: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Find every occurrence of a ``benchmark(item_id, text)`` window in a materialized index.

    Returns ``doc_id``, ``text_hash``, ``item_id``, the word span ``[start, end)`` and ``drift``:
    the maximum distance of any word from its expected position relative to the rarest word. A
    drift of 0 is an exact phrase match; up to ``slop`` it is a proximity match, e.g. after an
    insertion or a transposition.
    """
    windows = benchmark_windows(benchmark, width)
    probe_plan = materialize(_plan_probes(index, windows), "phrases")
    anchors = materialize(_find_anchors(index, probe_plan, slop), "anchors")
    start = col("anchor") - col("offset")

    def compute_drift(term: Column, offset: Column) -> Column:
        hits = F.filter("nearby", lambda posting: posting["term"] == term)
        distances = transform(
            hits, lambda posting: F.abs(posting["position"] - start - offset)
        )
        return coalesce(array_min(distances), lit(slop + 1))

    occurrences = (
        join_on(
            _with_nearby_postings(index, anchors, width - 1 + slop),
            probe_plan,
            ["probe"],
        )
        .select(
            *DOCUMENT_KEY,
            "phrase",
            start.alias("start"),
            (start + size("phrase")).alias("end"),
            evaluate_once(array_max(transform("phrase", compute_drift))).alias("drift"),
        )
        .filter(col("drift") <= slop)
    )
    return join_on(occurrences, windows, ["phrase"]).select(
        *DOCUMENT_KEY, "item_id", "start", "end", "drift"
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 1
) -> DataFrame:
    """Report the overlap of each row of ``docs(doc_id, text)`` with ``benchmark(item_id, text)``.

    ``spans`` lists the exact matches and ``item_ids`` their benchmark items. They cover ``n_hit``
    of the document's ``n_words``, and any exact match marks it ``contaminated``. ``near_item_ids``
    lists the items with only proximity matches.

    Null and empty texts have no words in either input. Items with a null id count towards hits but
    are not listed. Each row is evaluated on its own text, even if its id is null or not unique, and
    duplicate rows produce duplicate results. Ties in term frequency are broken alphabetically.
    Empty input produces empty output.
    """
    vocabulary = benchmark.select(explode(terms("text")).alias("term"))
    index = materialize(build_index(docs, vocabulary), "postings")
    is_exact = col("drift") == 0
    doc_matches = (
        search(index, benchmark, width, slop)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set(when(is_exact, struct("start", "end"))).alias("spans"),
            collect_set(when(is_exact, col("item_id"))).alias("item_ids"),
            collect_set("item_id").alias("near_item_ids"),
        )
        .withColumn("near_item_ids", array_except("near_item_ids", "item_ids"))
    )
    doc_lengths = index.filter(col("term") == END).select(
        *DOCUMENT_KEY, col("position").cast("bigint").alias("n_words")
    )
    array_columns = doc_matches.drop(*DOCUMENT_KEY).columns
    sorted_arrays = {
        name: sort_array(coalesce(name, array())) for name in array_columns
    }
    new_word_counts = transform_with_prev_max_end(
        col("spans"),
        lambda span, prev_max_end: greatest(
            span["end"] - greatest(span["start"], prev_max_end), lit(0)
        ),
    )
    return (
        join_on(doc_lengths, doc_matches, DOCUMENT_KEY, "left", nulls_match=True)
        .withColumns(sorted_arrays)
        .withColumns(
            {"n_hit": total(new_word_counts), "contaminated": size("spans") > 0}
        )
    )
