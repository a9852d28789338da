import re
import unicodedata
from collections import Counter
from itertools import batched
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from claimsift.llm import queries
from claimsift.llm.repeated_lines import remove_repeats
from claimsift.sources.scratch import get_checkpoint_dir
from tests.llm.corpus import (
    assert_rows,
    documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.traffic import measure_data_movement


def normalize_line(line: str) -> str:
    chars = (
        char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
        for char in line
    )
    return " ".join("".join(chars).split())


def sort_by_doc_id(docs: list[dict]) -> list[dict]:
    return sorted(docs, key=lambda doc: (doc["doc_id"] is None, doc["doc_id"] or 0))


def reference_line_deduplication(docs: list[dict]) -> list[dict]:
    first_seen, results = {}, []
    for doc in sort_by_doc_id(docs):
        retained_lines, n_duplicates = [], 0
        for line in re.finditer("[^\n]*\n|[^\n]+", doc["text"] or ""):
            content = normalize_line(line[0])
            location = (doc["doc_id"], line.start())
            if not content or first_seen.setdefault(content, location) == location:
                retained_lines.append(line[0])
            else:
                n_duplicates += 1
        text = doc["text"] and "".join(retained_lines)
        results.append(
            {"doc_id": doc["doc_id"], "text": text, "n_repeated_units": n_duplicates}
        )
    return results


def test_line_deduplication_matches_reference(spark, corpus_dir):
    docs = queries.read_corpus_table(spark, corpus_dir, "documents")
    expected = reference_line_deduplication(read_rows(corpus_dir, "documents"))
    assert_rows(remove_repeats(docs, passage_words=None), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus"])
def test_span_offsets_are_correct_and_no_duplicate_passages_remain(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    originals = {doc["doc_id"]: doc["text"] for doc in read_rows(data_dir, "documents")}
    result = queries.deduplicated_lines(spark, data_dir).dropna().distinct()
    passage_counts = Counter()
    for row in result.collect():
        offsets = [0, *map(int, re.findall(r"\d+", row.removed_spans)), None]
        assert row.text == "".join(
            originals[row.doc_id][start:end] for start, end in batched(offsets, 2)
        )
        assert row.removed_chars == len(originals[row.doc_id]) - len(row.text)
        words = normalize_line(row.text).split()
        passage_counts.update(
            hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)
        )
    assert max(passage_counts.values()) == 1


def test_removes_long_inline_duplicates_and_keeps_short_ones(spark):
    def pad_passage(doc_id: int, passage: str) -> str:
        return f"{generate_text(1000 + doc_id, 30 + doc_id % 7)} {passage} {generate_text(2000 + doc_id, 30)}"

    passages = [generate_text(n, 50) for n in range(100)] + [
        generate_text(n, 22) for n in range(100, 120)
    ]
    texts = [
        pad_passage(doc_id, passage) for doc_id, passage in enumerate(passages * 2)
    ]
    for row in remove_repeats(documents(spark, texts)).collect():
        if 120 <= row.doc_id < 220:
            ((start, end, canonical_id),) = row.removed
            assert (
                canonical_id == row.doc_id - 120
                and texts[row.doc_id][start:end] in texts[canonical_id]
            )
        else:
            assert row.text == texts[row.doc_id]


def test_removed_span_covers_entire_duplicate_passage(spark):
    texts, expected = [], []
    for length in (49, 50, 51, 65, 74, 75, 200):
        passage = generate_text(length, length)
        canonical_id = len(texts)
        for doc_id in range(canonical_id, canonical_id + 60):
            prefix = f"🚗 {generate_text(1000 + doc_id, doc_id % 40)} a{doc_id}, "
            suffix = f"z{doc_id} {generate_text(2000 + doc_id, doc_id % 30)}"
            texts.append(f"{prefix}{passage} {suffix}")
            if length < 50 or doc_id == canonical_id:
                expected.append((texts[-1], [], 0))
            else:
                span = (len(prefix), len(prefix) + len(passage) + 1, canonical_id)
                expected.append((prefix + suffix, [span], 1))
    result = remove_repeats(documents(spark, texts)).orderBy("doc_id")
    assert result.select("text", "removed", "n_repeated_runs").collect() == expected


def test_removed_spans_match_brute_force_reference(spark, corpus_dir):
    first_seen, expected = {}, []
    for doc in sort_by_doc_id(read_rows(corpus_dir, "documents")):
        text = doc["text"] or ""
        words = list(
            re.finditer("[^ ]+", "".join(normalize_line(char) or " " for char in text))
        )
        tokens = [word[0] for word in words]
        starts = [*(word.start() for word in words), len(text)]
        lines = re.finditer("[^\n]*\n|[^\n]+", text)
        segments = [(normalize_line(line[0]), *line.span()) for line in lines]
        for i in range(len(words) - 49):
            last_word = text[starts[i + 49] : starts[i + 50]].split("\n")[0]
            segments.append(
                (tuple(tokens[i : i + 50]), starts[i], starts[i + 49] + len(last_word))
            )
        removal_mask = bytearray(len(text))
        for content, start, end in segments:
            location = (doc["doc_id"], start)
            if content and first_seen.setdefault(content, location) != location:
                removal_mask[start:end] = b"x" * (end - start)
        spans = ",".join(
            f"{span.start()}:{span.end()}" for span in re.finditer(b"x+", removal_mask)
        )
        expected.append({"doc_id": doc["doc_id"], "removed_spans": spans})
    assert_rows(queries.deduplicated_lines(spark, corpus_dir), expected)


def test_keeps_top_ranked_copy_of_duplicate_paragraph(spark):
    shared = f"{generate_text(0, 5)}\n{generate_text(1, 5)}"
    texts = [
        f"🚗\n\n{shared}\n\n\nend",
        f"{shared}\nmore",
        shared.replace("\n", ", ").title(),
    ]
    result = remove_repeats(documents(spark, texts), "paragraph", rank=-col("doc_id"))
    assert sorted(result.select("doc_id", "text", "removed").collect()) == [
        (0, "🚗\n\nend", [(3, len(shared) + 6, 2)]),
        (1, texts[1], []),
        (2, texts[2], []),
    ]


def test_deduplicates_short_lines(spark, tmp_path):
    texts = [
        "All rights reserved\n--\nA",
        "one\nALL rights reserved.\n--\ntwo",
        "a\nthree",
    ]
    data_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    result = queries.deduplicated_lines(spark, data_dir).orderBy("doc_id")
    assert result.select("text", "removed_spans").collect() == [
        (texts[0], ""),
        ("one\n--\ntwo", "4:25"),
        ("three", "0:2"),
    ]


def test_keeps_duplicates_shorter_than_min_chars(spark):
    result = remove_repeats(documents(spark, ["ab\nabc\n--\nab\nabc\n--"]), min_chars=3)
    assert result.first().text == "ab\nabc\n--\nab\n--"


def test_rejects_unknown_unit(spark):
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), "word")


def test_deletes_intermediate_tables_and_does_not_shuffle_unchanged_texts(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = [generate_text(seed, 8) for seed in (*range(200), 0)]
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_paths = set(checkpoint_dir.iterdir())
    result = remove_repeats(documents(spark, texts))
    assert [
        path.name.split("-")[1]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["repeats"]
    assert 0 < max(measure_data_movement(spark, result.collect).shuffled_rows) < 10
    assert [row.text for row in result.orderBy("doc_id").collect()] == [*texts[:-1], ""]
