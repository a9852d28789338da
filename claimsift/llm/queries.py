"""Queries that run each operator with its production settings, given ``(spark, data_dir)``.

``data_dir`` contains ``<name>.parquet`` for each table that a query reads:

documents       doc_id, text, lang, source, n_chars
labels          doc_id, quality (1 for good, 0 for bad), for a subset of the documents
benchmark       item_id, text
pages           page_id, url, html
conversations   conv_id, turn, role, text
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from claimsift.llm.arrays import comma_join_distinct, total
from claimsift.llm.decontamination import find_contamination
from claimsift.llm.languages import identify_languages, train_language_model
from claimsift.llm.license_templates import BASE_PHRASES
from claimsift.llm.licenses import find_licenses
from claimsift.llm.mentions import CANDIDATE, SEED_RECOGNIZERS
from claimsift.llm.mixing import cyclic_weights, plan_mix
from claimsift.llm.near_duplicates import group_near_duplicates
from claimsift.llm.personal_data import find_personal_data
from claimsift.llm.quality import apply_quality_cutoffs
from claimsift.llm.quotations import thread_messages
from claimsift.llm.repeated_lines import remove_repeats
from claimsift.llm.site_templates import extract_main_text

SOURCE_WEIGHTS = cyclic_weights((1, 2, 3))


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter for its language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return apply_quality_cutoffs(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "worst_rule",
        "severity",
        "cutoff",
        "risk_bound",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, with separate match stats for the three base phrases."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return find_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        comma_join_distinct(base_matches["label"]).alias("base_labels"),
        comma_join_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item IDs."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(comma_join_distinct(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with quotes stripped, along with its parent turn and thread position."""
    return thread_messages(read_corpus_table(spark, data_dir, "conversations"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts of well-formed identifiers by kind."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    seed_spans = F.filter("spans", lambda span: span["kind"] != CANDIDATE)
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(recognizer.kind).alias(f"n_{recognizer.kind}")
            for recognizer in SEED_RECOGNIZERS
        ),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(CANDIDATE).alias("n_discovered"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and return each document's text and removed spans."""
    lengths = transform("removed", lambda span: span["end"] - span["start"])
    offsets = transform(
        "removed", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        size("removed").cast("bigint").alias("n_removed"),
        total(lengths).alias("removed_chars"),
        array_join(offsets, ",").alias("removed_spans"),
        col("n_repeated_units").alias("n_repeated_lines"),
        "n_repeated_runs",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights 1, 2, 3, 1, 2, ..."""
    return plan_mix(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the canonical copy."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, excluding the 20% marked ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    language_shares = transform(
        "languages",
        lambda entry: format_string("%s:%.3f", entry["lang"], entry["share"]),
    )
    return identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        array_join(language_shares, ",").alias("shares"),
    )
