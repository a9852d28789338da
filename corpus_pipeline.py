"""A five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``. ``docs`` must contain ``doc_id``, ``text``, ``lang``
and ``source``; ``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables.
Extra columns pass through regardless of name, all columns are nullable, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimsift.llm.decontamination import find_contamination
from claimsift.llm.joins import DOCUMENT_KEY, exclude_documents
from claimsift.llm.mixing import apply_mix, plan_mix
from claimsift.llm.near_duplicates import group_near_duplicates, keep_one_per_group
from claimsift.llm.personal_data import find_personal_data, redact
from claimsift.llm.quality import apply_quality_cutoffs
from claimsift.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from claimsift.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows, including null and empty texts. Duplicates get the same result."""
    quality_results = apply_quality_cutoffs(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return exclude_documents(
        docs, quality_results.filter(~col("kept")).select(*DOCUMENT_KEY)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the lowest ID.

    Texts with no words never match other texts, so they are kept unless the ID is also duplicated.
    """
    return keep_one_per_group(docs, group_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage.

    Null and empty texts are kept, as are uncontaminated texts that share an ID with a dropped row.
    """
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), slop=0
    )
    return exclude_documents(
        docs, contamination.filter("contaminated").select(*DOCUMENT_KEY)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without PII are unchanged."""
    return redact(docs, find_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, with up to three copies per row, numbered by ``copy_no``.

    Texts with no words are excluded, null is a separate source, and duplicates are sampled together.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
