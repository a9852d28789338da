"""Compare column expressions with Python reference results. The malformed JSON is synthetic."""

import json
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
import regex
from pyspark.sql.functions import col

from claimsift.functions import json_text, text
from claimsift.functions.numbers import divide_half_up
from tests.tables import columns, collect_ordered_column


def evaluate(spark, column_fn, *inputs):
    df = columns(spark, **{f"argument_{n}": values for n, values in enumerate(inputs)})
    return collect_ordered_column(
        df.withColumn("result", column_fn(*map(col, df.columns[1:]))), "result"
    )


def test_whitespace_matches_unicode_white_space_property(spark):
    characters = [chr(code) for code in range(0x3100)] + ["\ufeff"]
    expected = [bool(regex.match(r"\p{White_Space}", char)) for char in characters]
    assert evaluate(spark, text.is_blank, characters) == expected
    assert [
        stripped == "" for stripped in evaluate(spark, text.strip, characters)
    ] == expected


def test_first_sentence(spark):
    cases = {
        None: None,
        " \u3000\n": None,
        "One. Two.": "One.",
        "\xa0It cost $3.50 in all!\nNext": "It cost $3.50 in all!",
        "🚗 Wait...what?\u2003No": "🚗 Wait...what?",
        "no end\nin sight ": "no end\nin sight",
        ". leading": ".",
    }
    assert evaluate(spark, text.first_sentence, list(cases)) == list(cases.values())


def test_display_amounts_match_python_float_formatting(spark):
    rng = Random(0)
    amounts = [0.0, -0.001, 0.005, 0.125, 0.375, 1.005, -450.0, 999.995, 12345678.5]
    amounts += [rng.randrange(10 ** rng.randint(1, 14)) / 1000 for _ in range(2000)]
    amounts += [
        1e15 + 0.125,
        -1e15 - 0.375,
        1e12 + 0.999,
        2.0**56,
        2.0**63,
        1e23,
        9.99e34,
    ]
    amounts += [rng.uniform(-1, 1) * 10 ** rng.randint(12, 35) for _ in range(2000)]
    assert evaluate(spark, text.dollars, amounts) == [
        f"${value:,.2f}" for value in amounts
    ]
    assert evaluate(spark, text.two_decimals, amounts) == [
        f"{value:.2f}" for value in amounts
    ]


def test_prompt_amounts_avoid_scientific_notation(spark):
    cases = {None: None, 0.125: "0.13", 1.005: "1.01", 12345678.5: "12345678.50"}
    cases[1e40] = f"{10**40}.00"
    assert evaluate(spark, text.plain_amount, list(cases)) == list(cases.values())


def test_half_up_division_is_exact(spark):
    pairs = [
        (dividend, divisor) for dividend in range(-20, 21) for divisor in range(1, 9)
    ]
    pairs.append((10**17 - 1, 2 * 10**17))
    expected = [
        int((Decimal(dividend) / divisor).quantize(1, ROUND_HALF_UP))
        for dividend, divisor in pairs
    ]
    assert evaluate(spark, divide_half_up, *zip(*pairs)) == expected


def _is_standard(candidate: str, require_unique_keys: bool) -> bool:
    def reject_constant(_constant):
        raise ValueError

    def check_unique_keys(pairs):
        if require_unique_keys and len(dict(pairs)) < len(pairs):
            raise ValueError

    try:
        json.loads(
            candidate,
            parse_constant=reject_constant,
            object_pairs_hook=check_unique_keys,
        )
    except ValueError:
        return False
    return True


@pytest.fixture(scope="module")
def nearly_json():
    """Generate fuzz inputs by applying up to two random mutations to valid JSON strings."""
    rng = Random(0)
    originals = [
        '{"a": [1, -2.5e3, null], "b": {"a": "x\\n", "c": true}}',
        '["é", {}]',
        "12",
        '""',
    ]
    tokens = [*"[]{},:\"'\\ \n\t\f0-.eab", "", "NaN", "/**/", ",1]", "\xa0", "\0"]
    samples = []
    for _ in range(4000):
        candidate = rng.choice(originals)
        for _ in range(rng.randrange(3)):
            offset = rng.randint(0, len(candidate))
            suffix = candidate[offset + rng.randrange(2) :]
            candidate = candidate[:offset] + rng.choice(tokens) + suffix
        samples.append(candidate)
    return samples


def test_is_json_matches_standard_parser(spark, nearly_json):
    results = evaluate(spark, json_text.is_json, nearly_json)
    assert [
        t for t, valid in zip(nearly_json, results) if valid != _is_standard(t, False)
    ] == []


def test_with_parsed_rejects_malformed_json_and_duplicate_keys(spark, nearly_json):
    parsed_df = json_text.with_parsed(
        columns(spark, text=nearly_json), "parsed", col("text")
    )
    results = collect_ordered_column(
        parsed_df.withColumn("valid", col("parsed").isNotNull()), "valid"
    )
    assert [
        t for t, valid in zip(nearly_json, results) if valid != _is_standard(t, True)
    ] == []
