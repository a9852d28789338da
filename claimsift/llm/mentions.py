"""Extraction of known and candidate identifiers, with their offsets and context patterns."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from claimsift.functions.evaluation import let
from claimsift.llm.arrays import index_range, running_max, running_sum, total
from claimsift.llm.text import all_matches

CANDIDATE = "identifier"
_CONTEXT_CHARS = 64


@dataclass(frozen=True)
class Recognizer:
    """A regex and a match validator for one kind of identifier."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_ip(match: Column) -> Column:
    octets = split(match, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card(match: Column) -> Column:
    def luhn_value(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (1 + i % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = total(transform(split(reverse(_extract_digits(match)), ""), luhn_value))
    return length(_extract_digits(match)).between(12, 19) & (checksum % 10 == 0)


def _is_candidate_identifier(match: Column) -> Column:
    """Check that a match is long enough to identify a person and is not a date or decimal."""
    date_or_decimal = (
        r"^(?:\d{4}[-/.]\d\d?[-/.]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{2,4}|\d++\.\d++)$"
    )
    is_distinctive = (length(_extract_digits(match)) >= 4) | match.contains("@")
    return (length(match) >= 6) & is_distinctive & ~match.rlike(date_or_decimal)


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and the stack shallow on very long runs of letters or digits.
SEED_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
    ),
    Recognizer("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    Recognizer("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(9, 15),
    ),
)
# Matches a token containing a digit or an @, plus any trailing digit groups.
_CANDIDATE_RECOGNIZER = Recognizer(
    CANDIDATE,
    r"(?<![\w.@%+/-])(?=[A-Za-z_.%+/-]*+[0-9@])[\w.@%+/-]*\w(?:(?<=[0-9])[\x20-][0-9]{2,}+\b)*+",
    _is_candidate_identifier,
)


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the words around a mention, such as 'write to _' and 'to _ today'."""

    def tokenize(text: Column) -> Column:
        return all_matches(lower(text), r"\p{L}+")

    def build_patterns(context: Column) -> Column:
        prev_word = get(context["left"], 0)
        second_prev_word = get(context["left"], 1)
        next_word = get(context["right"], 0)
        return array(
            concat(prev_word, lit(" _")),
            concat(second_prev_word, lit(" "), prev_word, lit(" _")),
            concat(prev_word, lit(" _ "), next_word),
            concat(lit("_ "), next_word),
        )

    context = struct(
        reverse(tokenize(substring(before, -_CONTEXT_CHARS, _CONTEXT_CHARS))).alias(
            "left"
        ),
        tokenize(substring(after, 1, _CONTEXT_CHARS)).alias("right"),
    )
    return F.filter(let(context, build_patterns), lambda pattern: pattern.isNotNull())


def _extract_mentions(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Extract a recognizer's valid matches, with offsets from cumulative match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            match = get(matches, i)
            return struct(
                (end - length(match)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                xxhash64(lower(match)).alias("instance"),
                _context_patterns(get(gaps, i), get(gaps, i + 1)).alias("patterns"),
            )

        lengths = transform(
            matches, lambda match, i: length(get(gaps, i)) + length(match)
        )
        indices = index_range(0, size(matches))
        valid_indices = F.filter(indices, lambda i: recognizer.accepts(get(matches, i)))
        return let(
            running_sum(lengths),
            lambda ends: transform(
                valid_indices, lambda i: build_mention(get(ends, i), i)
            ),
        )

    def to_mentions(matches: Column) -> Column:
        located = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, located).otherwise(array())

    return let(all_matches(text, recognizer.pattern), to_mentions)


def _drop_candidates_overlapping_seeds(found: Column) -> Column:
    """Drop a candidate if any seed starts before its end and ends after its start."""

    def to_event(mention: Column, i: Column) -> Column:
        is_seed = mention["kind"] != CANDIDATE
        return struct(
            when(is_seed, mention["start"]).otherwise(mention["end"]).alias("at"),
            when(is_seed, mention["end"]).otherwise(0).alias("seed_end"),
            i.alias("place"),
        )

    def sweep(events: Column) -> Column:
        sorted_mentions = transform(events, lambda event: get(found, event["place"]))
        return let(
            running_max(events["seed_end"]),
            lambda max_seed_ends: F.filter(
                sorted_mentions,
                lambda m, i: (m["kind"] != CANDIDATE)
                | (get(max_seed_ends, i) <= m["start"]),
            ),
        )

    return let(sort_array(transform(found, to_event)), sweep)


def mentions(text: Column) -> Column:
    """Return a text's seed mentions and the candidate mentions that do not overlap them.

    Each has a ``start``, an ``end``, a ``kind``, its recognizer's ``rank``, a hash of the
    lowercased match as ``instance``, and its context ``patterns``.
    """
    recognizers = enumerate((*SEED_RECOGNIZERS, _CANDIDATE_RECOGNIZER))
    all_mentions = concat(
        *(_extract_mentions(text, recognizer, rank) for rank, recognizer in recognizers)
    )
    filtered_mentions = let(all_mentions, _drop_candidates_overlapping_seeds)
    return when(text.rlike("[0-9@]"), filtered_mentions).otherwise(array())
