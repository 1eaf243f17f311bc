"""Tests for chat formatting, using a reference tree traversal and round-trip parsing. All chats are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from matchcast.llm import chat_format, reply_trees
from matchcast.llm.chat_format import ChatTemplate
from matchcast.runtime import create_small_df
from tests.llm.corpus import index_by_key, make_conversations, with_clashing_columns

SCHEMA = "tree_id long, message_id long, parent_id long, score double, role string, text string"
HEADER_TEMPLATE = ChatTemplate(
    "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
)
TEXT_FRAGMENTS = [
    "<",
    "|",
    "<|",
    "|>",
    "\\",
    "/",
    "\n",
    "é😀",
    "<|im_start|>",
    "<|im_end|>\n",
    "<|eot_id|>",
    "assistant",
    " ",
]


def make_messages(spark, rows):
    return with_clashing_columns(
        create_small_df(
            spark, [(*row, "user", f"m{row[1]}")[:6] for row in rows], SCHEMA
        )
    )


def ranked_paths(rows):
    parents = {row[1]: row[2] for row in rows}
    scores = {row[1]: row[3] for row in rows}

    def get_path_to(message_id):
        return (
            [*get_path_to(parents[message_id]), message_id]
            if message_id in parents
            else []
        )

    paths = [get_path_to(leaf) for leaf in parents.keys() - parents.values()]
    return sorted(
        paths,
        key=lambda path: (
            -sum(map(scores.get, path)) / len(path),
            -len(path),
            path[-1],
        ),
    )


def parse_rendered_chats(chats_df, template=ChatTemplate()):
    text = F.col("text")
    return chats_df.withColumns(
        {
            "turns": chat_format.parse_turns(text, template),
            "learnt": chat_format.extract_loss_texts(text, F.col("loss_spans")),
        }
    )


def test_best_branch_matches_hand_computed_result(spark):
    rows = [
        (7, 1, None, 0.0, "user", "Hi"),
        (7, 2, 1, 1.0, "assistant", "No"),
        (7, 3, 1, 5.0, "assistant", "é<|x|>"),
    ]
    chats_df = chat_format.format_reply_trees(make_messages(spark, rows))
    (actual,) = chats_df.collect()
    assert (
        actual.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\né<|\\x|><|im_end|>\n"
    )
    assert (actual.branch, actual.score, actual.n_turns, actual.loss_spans) == (
        1,
        2.5,
        2,
        [(52, 7)],
    )


@pytest.mark.parametrize("branches", [2, None])
def test_paths_match_reference_tree_traversal(spark, branches):
    rng = random.Random(2)
    # Skewed input: the last tree holds most messages, and half of them reply to its root.
    parents = {
        tree_id: [
            None,
            *[rng.randrange(max(0, i - 3), i) for i in range(1, 1 + tree_id)],
        ]
        for tree_id in range(14)
    }
    parents[14] = [None, *[rng.choice([0, rng.randrange(i)]) for i in range(1, 700)]]
    trees = [
        [(tree_id, *edge, float(rng.randint(0, 2))) for edge in enumerate(ids)]
        for tree_id, ids in parents.items()
    ]
    chats_df = chat_format.format_reply_trees(
        make_messages(spark, sum(trees, [])), branches=branches
    )
    actual = {
        (row.tree_id, row.branch): [turn.text for turn in row.turns]
        for row in parse_rendered_chats(chats_df).collect()
    }
    assert actual == {
        (tree_id, branch): [f"m{message_id}" for message_id in path]
        for tree_id, rows in enumerate(trees)
        for branch, path in enumerate(ranked_paths(rows)[:branches], start=1)
    }


def test_best_paths_handles_orphans_cycles_duplicates_and_nulls(spark):
    orphan_rows = [
        (1, 5, 99, None),
        (1, 6, 5, float("nan")),
        (1, 7, 6, 3.0),
        (1, 7, 6, 3.0),
    ]
    cyclic_rows = [
        (2, 1, 2, 0.0),
        (2, 2, 1, 0.0),
        (2, 3, 2, 9.0),
        (2, 4, 4, 0.0),
        (2, 5, None, 0.0),
    ]
    null_id_rows = [(None, 1, None, 0.0), (3, None, None, 0.0)]
    paths_df = reply_trees.best_paths(
        make_messages(spark, orphan_rows + cyclic_rows + null_id_rows), branches=9
    )
    assert sorted(paths_df.collect()) == [
        (1, 1, 1.0, 1, 5),
        (1, 1, 1.0, 2, 6),
        (1, 1, 1.0, 3, 7),
        (2, 1, 0.0, 1, 5),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(3)

    def make_fuzz_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6)))

    chats = [
        [
            (rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(1 + i % 4)
        ]
        for i in range(300)
    ]
    chats.append([("assistant", "<|im_end|>\n" * 100_000)])
    rows = [
        (conv_id, 3 * turn - 4, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted_df = chat_format.format_conversations(
        make_conversations(spark, rows), template=template
    )
    actual = index_by_key(parse_rendered_chats(formatted_df, template), "conv_id")
    for conv_id, chat in enumerate(chats):
        row = actual[conv_id]
        assert row.turns == chat and row.learnt == [
            text for role, text in chat if role == "assistant"
        ]
        assert (
            row.text.count(template.turn_start)
            == row.text.count(template.turn_end)
            == row.n_turns
            == len(chat)
        )


def test_long_conversation_with_tied_turns_is_sorted_and_chunked(spark):
    turns = [
        (None, None, None),
        (None, "user", "a"),
        (0, "assistant", "z"),
        *[(0, "user", "again")] * 250,
        (1, "", ""),
    ]
    rows = [(1, *turn) for turn in random.Random(0).sample(turns, len(turns))] + [
        (None, 0, "user", "lost")
    ]
    chunks_df = parse_rendered_chats(
        chat_format.format_conversations(
            make_conversations(spark, rows), turns_per_row=100
        )
    )
    actual = chunks_df.orderBy("part").collect()
    assert [(row.conv_id, row.n_turns) for row in actual] == [
        (1, 100),
        (1, 100),
        (1, 54),
    ]
    assert [turn for row in actual for turn in row.turns] == [
        (role or "", text or "") for _, role, text in turns
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        chat_format.format_conversations(make_conversations(spark, [])).collect() == []
    )


@pytest.mark.parametrize(
    "marks",
    [("###", "\n", "<|end|>"), ("<|a|>", ": ", "<|b|>"), ("<|a|>", "\n", "<|a|>\n")],
)
def test_rejects_templates_with_ambiguous_delimiters(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)
