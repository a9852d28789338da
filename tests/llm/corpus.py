"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import re
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_NUMBER, _TEXT = pa.int64(), pa.string()
_SCHEMAS = {
    "documents": dict(
        doc_id=_NUMBER, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_NUMBER
    ),
    "labels": dict(doc_id=_NUMBER, quality=pa.int32()),
    "benchmark": dict(item_id=_NUMBER, text=_TEXT),
    "pages": dict(page_id=_NUMBER, url=_TEXT, html=_TEXT),
    "conversations": dict(conv_id=_NUMBER, turn=_NUMBER, role=_TEXT, text=_TEXT),
}
# Extra columns added to every table to test name collisions with the operators' own columns.
CONFLICTING_COLUMNS = (
    "_bits _word component_id copies count digest document host kept message n_words place "
    "position rank score size spans stratum taken term text_hash with.dot".split()
)


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order. Omitted trailing fields are null."""
    fields = _SCHEMAS[name] | dict.fromkeys(CONFLICTING_COLUMNS, _TEXT)
    records = [
        dict(zip(_SCHEMAS[name], row)) | dict.fromkeys(CONFLICTING_COLUMNS, "mine")
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name, rows))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, "documents", list(enumerate(texts)))


def write_corpus(out_dir: Path, **tables: list[tuple]) -> str:
    """Write all five tables as Parquet. Tables that are not provided are written empty."""
    for name in _SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), out_dir / f"{name}.parquet"
        )
    return str(out_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_rows(result: DataFrame, expected: list[dict]) -> None:
    """Assert that the result matches the expected rows, ignoring row order and extra columns."""
    columns = list(expected[0]) if expected else result.columns
    actual = result.select(*columns).toArrow().to_pylist()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[a-z0-9\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def generate_text(
    seed: int, n_words: int = 80, syllables: str = "ba ke li mo nu ra se ti vo zu"
) -> str:
    """Generate random pseudo-words, deterministically for a given seed."""
    rng, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"new{i}x" if i in positions else word for i, word in enumerate(text.split())
    )


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty and very long texts, ties and duplicates."""
    rng = Random(0)
    fragments = [
        *"aAÉéİ1 9+-.@,\n\t\r\x0b\xa0🚗#|",
        "4111 1111 1111 1111",
        "a@b.c",
        "1.2.3.4",
    ]
    fragments += ["+1 555", "CC BY-NC ", "under the MIT license", "go go "]
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "one",
        "ONE",
        "12 34 !",
        "a\n\na\n \n \nb\na\r\na",
        "go " * 30_000,
        "x" * 300_000,
        "7" * 20_000 + " and " + "1 " * 50_000 + "x@" + "a." * 50_000 + "b",
        "".join(f"é 10.0.0.{i % 300}\n" for i in range(5_000)),
        generate_text(1, 40_000) + " Apache License, Version 2",
        *(generate_text(2) for _ in range(3)),
        replace_words(generate_text(2), 40),
        f"{generate_text(3, 8)}\n{generate_text(4)}\n{generate_text(3, 8).upper()}!",
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(150)),
    ]
    docs = [
        (i, text, (None, "en", "de")[i % 3], (None, "b", "B", "é", "")[i % 5])
        for i, text in enumerate(texts)
    ]
    items = [
        (9, generate_text(2, 14)),
        (10, generate_text(2, 12)),
        (2, "One!"),
        (3, ""),
        (4, None),
        (5, "go go"),
    ]
    pages = [(1, None, None), (2, "", ""), (None, "http://a.test", "<p>x")]
    pages.append((4, "::", "<b>" * 50_000))
    turns = [
        (1, 0, "user", "Hello there."),
        (1, None, None, None),
        (None, 3, "user", ""),
    ]
    return {
        "documents": [
            *docs,
            docs[12],
            docs[16],
            (None, generate_text(5), "en", "b"),
            (None,),
        ],
        "labels": [
            (12, 1),
            (12, 1),
            (12, 0),
            (None, 1),
            (7, None),
            (8, 0),
            (99_999, 1),
        ],
        "benchmark": [*items, items[0], (None, generate_text(4, 11))],
        "pages": [*pages, pages[2]],
        "conversations": [
            *turns,
            turns[0],
            (2, 0, "user", "> " * 20_000 + "deep\n" * 20_000),
        ],
    }
