"""Reply threading and quote stripping for messages that quote each other with '>'.

A *passage* is a sequence of consecutive lines at one quote level. Its lines and sentences are
normalised and hashed, so it still matches after truncation or rewrapping. Each digest maps to the
earliest message in the conversation that contains it unquoted, which keeps that join many-to-one.

Only digests and turn numbers are shuffled until the final join, and no step needs to collect an
entire conversation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    element_at,
    explode,
    floor,
    get,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from claimsift.functions.evaluation import let
from claimsift.llm.arrays import between, index_range, running_sum
from claimsift.llm.reply_order import depth_first_order
from claimsift.llm.text import normalised
from claimsift.operators.keyed import join_on, bloom_semi_join
from claimsift.operators.ordered import max_before, with_running_aggregates
from claimsift.sources.scratch import materialize

_QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)++[ \t]?"
# Attribution lines that email clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?iu)\b(?:wrote|writes|schrieb[^:]{0,80}|a écrit|escribió)\s?:\s*$"
)
_CODE_FENCE_PATTERN = r"^[ \t]*+`{3,}+[^`]*+$"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+"
_MAX_TURN = 2**63 - 1
_MESSAGE_KEY = ("conv_id", "message")


def _parse_levels(lines: Column) -> Column:
    """Parse each line's quote ``level`` and ``body``. Inside fenced code, '>' is literal text."""

    def parse_line(line: Column, index: Column, fence_counts: Column) -> Column:
        fences_seen = get(fence_counts, index)
        is_code = (fences_seen % 2 == 1) & (fences_seen < element_at(fence_counts, -1))
        is_unquoted = is_code | ~line.contains(">")
        n_markers = regexp_count(
            regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">")
        )
        level = when(is_unquoted, 0).otherwise(n_markers)
        body = when(is_unquoted, line).otherwise(
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "")
        )
        return struct(
            level.alias("level"), body.alias("body"), body.rlike(r"\S").alias("filled")
        )

    def is_fence(line: Column) -> Column:
        return (line.contains("```") & line.rlike(_CODE_FENCE_PATTERN)).cast("int")

    return let(
        running_sum(transform(lines, is_fence)),
        lambda fence_counts: transform(
            lines, lambda line, i: parse_line(line, i, fence_counts)
        ),
    )


def _parse_lines(text: Column) -> Column:
    """Split text into parsed lines, dropping quote attribution lines."""

    def drop_attributions(lines: Column) -> Column:
        def is_content(line: Column, index: Column) -> Column:
            next_line = get(lines, index + 1)
            after_next = get(lines, index + 2)
            next_level = when(next_line["filled"], next_line["level"]).otherwise(
                after_next["level"]
            )
            precedes_quote = coalesce(next_level > line["level"], lit(False))
            return ~(precedes_quote & line["body"].rlike(_ATTRIBUTION_PATTERN))

        return F.filter(lines, is_content)

    return let(let(split(text, "\n"), _parse_levels), drop_attributions)


def strip_quotes(text: Column) -> Column:
    """Remove quotes and attributions, then trim newlines. Text without quotes is unchanged."""

    def drop_quoted_lines(lines: Column) -> Column:
        unquoted = array_join(
            F.filter(lines, lambda line: line["level"] == 0)["body"], "\n"
        )
        return when(
            array_max(lines["level"]) > 0, btrim(unquoted, lit("\r\n"))
        ).otherwise(text)

    return when(
        text.contains(">"), let(_parse_lines(text), drop_quoted_lines)
    ).otherwise(text)


def _split_passages(lines: Column) -> Column:
    """Split lines into ``(level, bodies)`` passages at blank lines and quote level changes."""

    def is_passage_start(index: Column) -> Column:
        prev = get(lines, index - 1)
        return (
            (index == 0)
            | ~prev["filled"]
            | (prev["level"] != get(lines, index)["level"])
        )

    def split_at(starts: Column) -> Column:
        def build_passage(start: Column, index: Column) -> Column:
            stop = coalesce(get(starts, index + 1), size(lines))
            return struct(
                get(lines, start)["level"].alias("level"),
                between(lines, start, stop)["body"].alias("bodies"),
            )

        return transform(starts, build_passage)

    return let(F.filter(index_range(0, size(lines)), is_passage_start), split_at)


def _passage_digests(messages: DataFrame, quoted: bool) -> DataFrame:
    """Return ``digest`` and ``length`` per line and sentence of the quoted or unquoted passages."""
    passages = posexplode(let(_parse_lines(col("text")), _split_passages)).alias(
        "passage", "content"
    )
    bodies = col("content.bodies")
    segments = concat(bodies, split(array_join(bodies, " "), _SENTENCE_END_PATTERN))
    return (
        messages.select(*_MESSAGE_KEY, passages)
        .filter((col("content.level") > 0) == quoted)
        .select(*_MESSAGE_KEY, "passage", "content.level", segments.alias("piece"))
        .withColumn("piece", explode(array_distinct(transform("piece", normalised))))
        .filter(col("piece") != "")
        .select(
            *_MESSAGE_KEY,
            "passage",
            "level",
            xxhash64("conv_id", "piece").alias("digest"),
            length("piece").alias("length"),
        )
    )


def _number_messages(messages: DataFrame) -> DataFrame:
    message_number = coalesce(col("turn").cast("bigint"), lit(_MAX_TURN))
    return messages.select(
        "conv_id", "turn", "role", "text", message_number.alias("message")
    )


def link_quotes(messages: DataFrame) -> DataFrame:
    """Return the ``level`` and ``source`` turn of each quoted ``passage`` in each ``message``.

    The source is the earlier message that originated the largest share of the passage. Ties go to
    the latest message, and the source is null if nothing matches. ``matched`` is the number of
    characters matched to that source.
    """
    numbered = _number_messages(messages)
    quote_candidates = numbered.filter(col("text").contains(">"))
    quote_digests = materialize(
        _passage_digests(quote_candidates, quoted=True), "quotes"
    )
    unquoted_digests = _passage_digests(
        bloom_semi_join(numbered, quote_digests, "conv_id"), quoted=False
    )
    first_occurrences = (
        bloom_semi_join(unquoted_digests, quote_digests, "digest")
        .groupBy("conv_id", "digest")
        .agg(F.min("message").alias("said_in"))
    )
    source = when(col("said_in") < col("message"), col("said_in"))
    return (
        join_on(
            quote_digests,
            first_occurrences,
            ["conv_id", "digest"],
            "left",
            nulls_match=True,
        )
        .groupBy(*_MESSAGE_KEY, "passage", "level", source.alias("source"))
        .agg(
            F.sum(when(source.isNotNull(), col("length")).otherwise(0)).alias("matched")
        )
        .groupBy(*_MESSAGE_KEY, "passage", "level")
        .agg(F.max(struct("matched", "source")).alias("best"))
        .select(*_MESSAGE_KEY, "passage", "level", "best.source", "best.matched")
    )


def _resolve_parents(messages: DataFrame) -> DataFrame:
    """Return each message's ``parent`` and quote statistics."""
    is_linked = col("source").isNotNull()
    parent_priority = struct((-col("level")).alias("shallowness"), "matched", "source")
    quote_stats = (
        link_quotes(messages)
        .groupBy(*_MESSAGE_KEY)
        .agg(
            F.max(when(is_linked, parent_priority))["source"].alias("quoted"),
            count("*").alias("n_quotes"),
            count_if(is_linked).alias("n_linked"),
            F.max("level").cast("bigint").alias("quote_levels"),
        )
    )
    turns = _number_messages(messages).select(*_MESSAGE_KEY).distinct()
    with_previous = with_running_aggregates(
        turns, "conv_id", ["message"], previous=max_before(col("message"))
    )
    return join_on(
        with_previous, quote_stats, _MESSAGE_KEY, "left", nulls_match=True
    ).select(
        *_MESSAGE_KEY,
        coalesce("quoted", "previous").alias("parent"),
        *(
            zeroifnull(name).alias(name)
            for name in ("n_quotes", "n_linked", "quote_levels")
        ),
    )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Assign thread positions to ``messages(conv_id, turn, role, text)`` and strip their quotes.

    A message's ``parent_turn`` is the turn it quotes at the shallowest level, with ties going to
    the longest match. Without a linked quote, it falls back to the previous turn. ``position`` is
    the depth-first order used by email clients: each message follows its parent, its earlier
    siblings and their descendants. Fenced code is never treated as a quote, so prompts such as
    '>>>' are preserved inside it.

    Null texts and roles stay null. Rows with a null ``conv_id`` form one conversation, and a null
    turn sorts last. Rows with the same conversation and turn are parts of one message and get the
    same position. Empty input returns an empty result.
    """
    replies = materialize(_resolve_parents(messages), "replies")
    positions = depth_first_order(replies.select(*_MESSAGE_KEY, "parent"))
    threaded = materialize(
        join_on(replies, positions, _MESSAGE_KEY, nulls_match=True), "places"
    )
    cleaned = _number_messages(messages).withColumn("text", strip_quotes(col("text")))
    return join_on(cleaned, threaded, _MESSAGE_KEY, nulls_match=True).select(
        "conv_id",
        "position",
        "turn",
        col("parent").alias("parent_turn"),
        "depth",
        "role",
        "text",
        "n_quotes",
        "n_linked",
        "quote_levels",
    )


def to_chat_records(
    threaded: DataFrame, messages_per_part: int = 256, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build training records with an ordered ``messages`` array of ``role`` and ``content``.

    Long conversations are split across rows, numbered by ``part``. Messages with null or blank
    text are dropped, and duplicate rows appear once. ``extra_cols`` lists additional columns to
    include in each message.
    """
    part = floor(col("position") / messages_per_part).alias("part")
    message = struct(
        col("position").alias("at"), "role", col("text").alias("content"), *extra_cols
    )
    sorted_messages = sort_array(collect_set(message))
    return (
        threaded.filter(col("text").rlike(r"\S"))
        .groupBy("conv_id", part)
        .agg(
            transform(sorted_messages, lambda msg: msg.dropFields("at")).alias(
                "messages"
            )
        )
    )
