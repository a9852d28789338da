"""Tokenization helpers shared by the operators. Null text produces no tokens."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)


def _negated_class_pattern(characters: Iterable[str]) -> str:
    """Build a regex matching one or more characters not in ``characters``.

    Characters are listed individually because Java matches them several times faster than ranges.
    """
    return (
        "[^"
        + "".join(rf"\x{ord(character):02X}" for character in sorted(characters))
        + "]+"
    )


# One or more characters other than ASCII whitespace.
WORD_PATTERN = _negated_class_pattern(whitespace)
# One or more digits, lowercase ASCII letters or non-ASCII characters.
TERM_PATTERN = _negated_class_pattern(
    set(map(chr, range(128))) - set(digits + ascii_lowercase)
)


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def all_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of the pattern, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Tokenize on whitespace, preserving case and punctuation."""
    return all_matches(or_empty(text), WORD_PATTERN)


def terms(text: Column | str) -> Column:
    """Tokenize on ASCII punctuation and whitespace, lowercasing only A-Z."""
    text = or_empty(text)
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return all_matches(lowercased, TERM_PATTERN)


def normalised(text: Column) -> Column:
    """Lowercase the text, collapse non-alphanumeric sequences to a single space, and trim."""
    return trim(regexp_replace(lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))
