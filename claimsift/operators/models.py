"""Query a language model about claims and score them from its replies."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    pandas_udf,
    row_number,
    sort_array,
    struct,
    trim,
)

from claimsift.operators.keyed import join_on, without_broadcast
from claimsift.operators.prompts import PROMPT_PARTS, prompt_from, with_prompt_parts
from claimsift.operators.replies import parse_replies
from claimsift.operators.scoring import with_audit_trail, with_column_rules, with_triage
from claimsift.rulebook import COLUMN_RULE_FLAGS, DEFAULT_RULEBOOK, Rulebook
from claimsift.schema import AMOUNT, RESULT_COLUMNS
from claimsift.sources.backends import Backend

# The columns needed to query the model and score a claim from its reply. The content of
# ``question`` is model-specific.
REQUEST_COLUMNS = ("claim_id", AMOUNT, *COLUMN_RULE_FLAGS, "question")

# A failed batch loses its replies, so paid calls are committed in batches of this many claims.
LIVE_BATCH_SIZE = 100_000


def complete(
    prompts: DataFrame, backend: Backend, model_name: str, calls_in_flight: int = 1
) -> DataFrame:
    """Call the backend with each row's ``prompt``; add ``ai_model_used`` and trimmed ``ai_raw``.

    Each task makes up to ``calls_in_flight`` concurrent calls, so values above 1 require a
    thread-safe backend. Every action on the result calls the model again, so materialize it
    before reuse.
    """

    @pandas_udf("string")
    def complete_batch(batch: pd.Series) -> pd.Series:
        call_model = partial(backend, model_name)
        if calls_in_flight == 1:
            return batch.map(call_model)
        with ThreadPoolExecutor(calls_in_flight) as pool:
            return pd.Series(list(pool.map(call_model, batch)), dtype=object)

    # Spark may evaluate a deterministic UDF twice, which would double the model calls.
    raw_reply = complete_batch.asNondeterministic()("prompt")
    return prompts.withColumns(
        {"ai_model_used": lit(model_name), "ai_raw": trim(raw_reply)}
    )


class Model(Protocol):
    """Interface for getting model replies about claims."""

    # Maximum attempts per request before it must be rebuilt; None for no limit.
    answers_per_request: int | None

    def with_request(
        self,
        claims: DataFrame,
        rulebook: Rulebook,
        reply_offsets: DataFrame | None = None,
    ) -> DataFrame:
        """Add the request columns.

        When the claims are a subset of the backlog or are being retried, ``reply_offsets`` has one
        row per ``claim_id`` with the ``last_reply_id`` it consumed, or null if there is none.
        """

    def answer(self, requests: DataFrame, rulebook: Rulebook) -> DataFrame:
        """Add ``reply_id``, ``ai_model_used`` and ``ai_raw`` (null if there is no reply)."""


@dataclass(frozen=True)
class LiveModel:
    """A model that is called from the executors.

    Calls are distributed evenly across ``tasks`` partitions, which defaults to the greater of the
    cluster's core count and the number of input files. A retried task repeats its calls.
    """

    backend: Backend
    name: str
    calls_in_flight: int = 1
    tasks: int | None = None
    answers_per_request = None

    def ask(self, rows: DataFrame, prompt: Column) -> DataFrame:
        """Add each row's ``prompt`` and the model's reply.

        The prompt is built after repartitioning to avoid shuffling its static text.
        """
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        repartitioned = rows.repartition(
            self.tasks or max(num_cores, len(rows.inputFiles()))
        )
        prompts = repartitioned.withColumn("prompt", prompt)
        return complete(prompts, self.backend, self.name, self.calls_in_flight)

    def with_request(
        self,
        claims: DataFrame,
        rulebook: Rulebook,
        reply_offsets: DataFrame | None = None,
    ) -> DataFrame:
        return with_prompt_parts(claims, rulebook).withColumn(
            "question", struct(*PROMPT_PARTS)
        )

    def answer(self, requests: DataFrame, rulebook: Rulebook) -> DataFrame:
        replies = self.ask(requests, prompt_from(col("question"), rulebook))
        return replies.withColumn("reply_id", lit(None).cast("bigint"))


@dataclass(frozen=True)
class LoggedModel:
    """A model that replays logged replies; each attempt consumes the claim's next reply.

    A request prefetches the claim's next ``answers_per_request`` replies, so the log is read once
    for that many attempts, and an attempt needs no shuffle.
    """

    replies: DataFrame
    answers_per_request: int = 32

    def with_request(
        self,
        claims: DataFrame,
        rulebook: Rulebook,
        reply_offsets: DataFrame | None = None,
    ) -> DataFrame:
        reply_log = self.replies.where(col("claim_id").isNotNull())
        if reply_offsets is not None:
            reply_log = join_on(reply_log, reply_offsets, ["claim_id"])
            reply_log = reply_log.where(
                "last_reply_id IS NULL OR reply_id > last_reply_id"
            )
        reply_cols = ("reply_id", "model_name", "ai_raw")
        # Spark applies this window limit in each task before the shuffle, even for a skewed claim.
        attempt = row_number().over(Window.partitionBy("claim_id").orderBy("reply_id"))
        next_replies = (
            reply_log.select("claim_id", *reply_cols)
            .distinct()
            .withColumn("attempt", attempt)
            .where(col("attempt") <= self.answers_per_request)
            .groupBy("claim_id")
            .agg(sort_array(collect_list(struct(*reply_cols))).alias("question"))
        )
        flagged = with_column_rules(claims, rulebook)
        return flagged.join(without_broadcast(next_replies), "claim_id", "left")

    def answer(self, requests: DataFrame, rulebook: Rulebook) -> DataFrame:
        reply = get("question", 0)
        return requests.withColumns(
            {
                "reply_id": reply.reply_id,
                "ai_model_used": reply.model_name,
                "ai_raw": reply.ai_raw,
                "question": F.slice("question", 2, self.answers_per_request),
            }
        )


def attempt_scoring(
    requests: DataFrame,
    model: Model,
    rulebook: Rulebook = DEFAULT_RULEBOOK,
    now: datetime | None = None,
) -> DataFrame:
    """Query the model once per request and score the claims whose reply can be parsed.

    Adds ``reply_id``, ``ai_raw``, ``parsed``, ``narrative_inconsistent`` and the result columns.
    If parsing fails, the result columns are null and the request can be retried.
    """
    replies = parse_replies(model.answer(requests, rulebook))
    results = with_audit_trail(with_triage(replies, rulebook), rulebook, now)
    return results.selectExpr(
        *(name for name in requests.columns if name != "question"),
        "IF(parsed, NULL, question) AS question",
        *("reply_id", "ai_raw", "parsed", "narrative_inconsistent"),
        *(f"IF(parsed, {name}, NULL) AS {name}" for name in RESULT_COLUMNS),
    )
