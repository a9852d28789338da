"""Join helpers that avoid shuffling the corpus where it is safe to do so."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json, xxhash64

from claimsift.operators.keyed import join_on, bloom_semi_join, bloom_anti_join
from claimsift.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.claimsift.llm.broadcastBytes"
_BROADCAST_BYTES = 32 << 20

# Join key from results to documents. Works even if an id is null or shared by several texts.
DOCUMENT_KEY = ("doc_id", "text_hash")


def text_hash() -> Column:
    """Return the ``text_hash`` column of ``DOCUMENT_KEY``."""
    return xxhash64("text").alias("text_hash")


def broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the limit.

    The limit is 32 MB unless the session sets ``spark.claimsift.llm.broadcastBytes``. Above it,
    ``join_on`` shuffles and adaptive query execution handles skewed keys.
    """
    materialized = materialize(df, label)
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_BROADCAST_BYTES))
    )
    (size_bytes,) = materialized.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return broadcast(materialized) if (size_bytes or 0) <= max_bytes else materialized


def pack_documents(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest the row in a ``document`` struct to avoid name clashes."""
    return docs.select(
        "doc_id", text_hash(), *extra_columns, struct("*").alias("document")
    )


def update_documents(
    docs: DataFrame,
    changes: DataFrame,
    update_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``update_fn(packed_docs, changes)`` to the rows whose ids may appear in ``changes``.

    All other rows bypass the update, so they are scanned but not shuffled.
    """
    changes = materialize(changes, "changes")
    updated = update_fn(
        bloom_semi_join(pack_documents(docs), changes, "doc_id"), changes
    )
    unchanged = bloom_anti_join(pack_documents(docs), changes, "doc_id")
    return unchanged.select("document.*").union(updated.select("document.*"))


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_keys``, which holds ``doc_id`` or ``DOCUMENT_KEY``."""
    return update_documents(
        docs,
        excluded_keys.distinct(),
        lambda df, keys: join_on(df, keys, keys.columns, "left_anti", nulls_match=True),
    )
