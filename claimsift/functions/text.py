"""String cleaning and formatting helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    format_number,
    format_string,
    lit,
    replace,
    rint,
    split,
    when,
)

# The characters with the Unicode White_Space property. Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def or_default(text: Column, default: str) -> Column:
    """Replace null or empty text with ``default``."""
    return when(text != "", text).otherwise(default)


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and literal strings. Returns null if any column is null."""
    return concat(*map(lit, parts))


def map_lookup(key: Column, mapping: Mapping[str, Column | str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if there is no match."""
    case_expr = when(lit(False), None)
    for map_key, map_value in mapping.items():
        case_expr = case_expr.when(key == map_key, map_value)
    return case_expr


def first_sentence(text: Column) -> Column:
    """Extract the first sentence, ending at a '.', '!' or '?' followed by whitespace.

    Returns the whole trimmed text if there is no such boundary, or null if the text is blank.
    """
    sentences = split(strip(text), r"(?<=[.!?])\p{IsWhite_Space}", 2)
    return when(~is_blank(text), sentences[0])


def _format_exact_amount(number: Column) -> Column:
    """Format a double's binary value with thousands separators and two decimals; exact below 10^35.

    Java prints only enough digits to identify a double, which loses cents from about 10^13.
    Large values are therefore rebuilt as a decimal from exactly representable parts.
    """
    base = 2**56
    remainder = number % float(base)
    quotient = ((number - remainder) / float(base)).cast("bigint").cast("decimal(19,0)")
    integer_part = quotient * lit(base).cast("decimal(17,0)") + remainder.cast("bigint")
    cents = rint(number % 1 * 100).cast("decimal(3,0)") * lit("0.01").cast(
        "decimal(2,2)"
    )
    exact_text = format_number(integer_part.cast("decimal(35,0)") + cents, 2)
    is_large = (F.abs(number) >= 1e12) & (F.abs(number) < 1e35)
    return when(is_large, exact_text).otherwise(format_number(number, 2))


def dollars(amount: Column) -> Column:
    """Format an amount as currency, such as '$1,234.50'. Exact ties round half to even."""
    return concat_text("$", _format_exact_amount(amount))


def two_decimals(number: Column) -> Column:
    """Format a number with two decimals, such as '0.35'. Exact ties round half to even."""
    return replace(_format_exact_amount(number), lit(","))


def plain_amount(amount: Column) -> Column:
    """Format an amount without grouping or exponent, such as '1234.50', rounding half up."""
    overflow_fallback = when(amount.isNotNull(), format_string("%.2f", amount))
    return coalesce(amount.try_cast("decimal(38,2)").cast("string"), overflow_fallback)
