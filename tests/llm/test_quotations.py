"""Tests for quote-based message threading. All messages are synthetic."""

import textwrap
from collections import defaultdict
from random import Random

import pytest

from claimsift.llm import queries
from claimsift.llm.quotations import (
    to_chat_records,
    link_quotes,
    thread_messages,
    strip_quotes,
)
from claimsift.llm.reply_order import depth_first_order
from tests.llm.corpus import assert_rows, generate_text, read_rows, table

THREAD = [
    "Shall we meet on Monday? I can bring the maps.",
    "Unrelated: who has the key?",
    "On Friday, A wrote:\n\n> shall we MEET on\n> monday?\n\nMonday suits me.",
    "> Unrelated: who has the key?\r\nI do.",
    "Me too.\n\nB wrote:\n> A wrote:\n>> Shall we meet on Monday?\n>\n> Monday suits me.",
    "> Nobody here said this.\nSo 3 > 2, as I wrote:\nfine.",
]


def make_conversation_df(spark, texts):
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    return table(spark, "conversations", rows)


def reference_thread_positions(
    parents: dict[int, int | None],
) -> dict[int, tuple[int, int]]:
    children, positions = defaultdict(list), {}
    for message in sorted(parents, reverse=True):
        children[parents[message]].append(message)
    stack = [(children[None][0], 0)]
    while stack:
        message, depth = stack.pop()
        positions[message] = (len(positions), depth)
        stack += [(child, depth + 1) for child in children[message]]
    return positions


def test_links_nested_and_rewrapped_quotes_to_source_messages(spark):
    links = link_quotes(make_conversation_df(spark, THREAD)).select(
        "message", "level", "source"
    )
    assert sorted(links.collect()) == [
        (2, 1, 0),
        (3, 1, 1),
        (4, 1, 2),
        (4, 2, 0),
        (5, 1, None),
    ]


def test_threading_orders_replies_and_strips_quotes(spark):
    threaded = thread_messages(make_conversation_df(spark, THREAD))
    ordered = threaded.orderBy("position").select(
        "turn", "parent_turn", "depth", "text"
    )
    assert ordered.collect() == [
        (0, None, 0, THREAD[0]),
        (1, 0, 1, THREAD[1]),
        (3, 1, 2, "I do."),
        (2, 0, 1, "Monday suits me."),
        (4, 2, 2, "Me too."),
        (5, 4, 3, "So 3 > 2, as I wrote:\nfine."),
    ]
    first, second = sorted(to_chat_records(threaded, messages_per_part=4).collect())
    assert first.messages[2:] == [("user", "I do."), ("user", "Monday suits me.")]
    assert (second.part, len(second.messages)) == (1, 2)


def test_links_quotes_to_earliest_prior_match_in_same_conversation(spark):
    rows = [
        (1, turn, "user", text)
        for turn, text in enumerate(["> Late", "Hi", "Hi", "Late"])
    ]
    rows += [(1, 4, "user", "> Hi"), (2, 9, "user", "> Hi")]
    links = link_quotes(table(spark, "conversations", rows)).select("message", "source")
    assert sorted(links.collect()) == [(0, None), (4, 1), (9, None)]


def test_quoting_and_threading_round_trip(spark):
    rng = Random(1)
    bodies = []
    messages = []
    parents = {}
    for turn in range(60):
        bodies.append(f"{generate_text(turn, 9)}. {generate_text(-turn - 100, 12)}!")
        parents[turn] = rng.randrange(turn) if turn else None
        quote = (
            textwrap.indent(messages[parents[turn]], "> ", bool) + "\n\n"
            if turn
            else ""
        )
        messages.append(quote + bodies[turn])
    positions = reference_thread_positions(parents)
    assert_rows(
        thread_messages(make_conversation_df(spark, messages)),
        [
            {
                "turn": turn,
                "parent_turn": parent,
                "position": positions[turn][0],
                "text": bodies[turn],
            }
            for turn, parent in parents.items()
        ],
    )


def test_strip_quotes_preserves_repl_prompts_in_fenced_code(spark):
    code = "Try:\n```python\n>>> 1 + 1\n2\n```"
    cases = {
        code: code,
        f"> How?\n\n{code}\n> Why?": code,
        "> ```\n> >>> 1\n> ```\nQuoted code goes.": "Quoted code goes.",
        "```\n> An open fence guards nothing.": "```",
        "```inline```\n> Nor does this.\n```inline```": "```inline```\n```inline```",
    }
    messages = make_conversation_df(spark, list(cases))
    cleaned = messages.select("turn", strip_quotes(messages["text"])).collect()
    assert sorted(cleaned) == list(enumerate(cases.values()))


@pytest.mark.parametrize("turns_per_block", [3, 64])
def test_depth_first_order_on_chain_star_and_random_trees(spark, turns_per_block):
    rng = Random(2)
    parent_fns = [lambda n: n - 1, lambda n: 0, rng.randrange]
    trees = [
        {0: None} | {n: parent_fn(n) for n in range(1, 1500)}
        for parent_fn in parent_fns
    ]
    rows = [
        (conv_id, *edge) for conv_id, tree in enumerate(trees) for edge in tree.items()
    ]
    replies = spark.createDataFrame(
        rows, "conv_id bigint, message bigint, parent bigint"
    )
    assert sorted(depth_first_order(replies, turns_per_block).collect()) == sorted(
        (conv_id, message, *position_and_depth)
        for conv_id, tree in enumerate(trees)
        for message, position_and_depth in reference_thread_positions(tree).items()
    )


def test_conversations_without_quotes_are_unchanged(spark, sample_dir):
    rows = read_rows(sample_dir, "conversations")
    expected = [row | {"position": row["turn"], "n_quotes": 0} for row in rows]
    assert_rows(queries.reply_threads(spark, sample_dir), expected)


def test_handles_edge_case_messages_and_empty_input(spark, odd_corpus, empty_corpus):
    rows = [(1, 0, "Hello there.")] * 2 + [(1, 1, None), (None, 0, "")]
    rows.append((2, 0, "\n".join(["deep"] * 19_999)))
    expected = [dict(zip(("conv_id", "position", "text"), row)) for row in rows]
    assert_rows(queries.reply_threads(spark, odd_corpus), expected)
    assert_rows(queries.reply_threads(spark, empty_corpus), [])
