"""Tests for the conversation trie, checked against brute-force prefix enumeration. All chats are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from matchcast.llm.prefix_trie import prefix_trie
from matchcast.runtime import create_small_df
from tests.llm.corpus import make_conversations

TURNS = [
    ("user", "one"),
    ("user", "two words"),
    ("assistant", "two words"),
    ("use", "rone"),
]


def brute_force_nodes(chats):
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            members[tuple(chat[:depth])].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].add(node)

    def get_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    def build_node_row(node):
        saved_words = sum(
            (len(members[n]) - 1) * len(n[-1][1].split())
            for n in get_subtree(node)
            if n
        )
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in members[node]
            if len(chats[conv_id]) == len(node)
        )
        position = members[node][0], len(node), members[node[:-1]][0] if node else None
        counts = (
            len(members[node]),
            len(children[node]),
            sum(not children[n] for n in get_subtree(node)),
        )
        return (
            *position,
            *counts,
            saved_words,
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        )

    return sorted(map(build_node_row, members))


def collect_nodes(trie):
    return sorted(trie.with_ending_digests().drop("node").collect())


@pytest.mark.parametrize("shard_rows, band_turns", [(50_000, 32), (60, 2)])
def test_trie_matches_brute_force(spark, shard_rows, band_turns):
    rng = random.Random(6)
    chats = [
        rng.choices(TURNS, [6, 2, 1, 1], k=rng.randint(0, 7)) for _ in range(200)
    ] + [TURNS] * 100
    # Simulate skew: one conversation has about a third of all turns, and another shares a long prefix with it.
    long_chat = rng.choices(TURNS, k=420)
    chats = dict(
        zip(
            rng.sample(range(-500, 500), 302),
            [*chats, long_chat, [*long_chat[:97], ("", "off")]],
        )
    )
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    conv_ids = create_small_df(
        spark, [(conv_id,) for conv_id in [*chats, *chats, None]], "conv_id long"
    )
    trie = prefix_trie(
        make_conversations(spark, rows), conv_ids, shard_rows, band_turns
    )
    assert collect_nodes(trie) == brute_force_nodes(chats)
    assert max(len(row.conv_ids) for row in trie.endings.collect()) < 100


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, None, None),
        (1, 4, "user", long_text),
        (1, 4, "user", long_text),
        (1, 4, "assistant", "a\tb\n"),
    ]
    rows += [
        (2, -9, "", ""),
        (2, 0, "assistant", "a\tb\n"),
        (2, 7, "user", long_text),
        (2, 8, "user", long_text + "x"),
    ]
    prefix = [("", ""), ("assistant", "a\tb\n"), ("user", long_text)]
    chats = {1: [*prefix, ("user", long_text)], 2: [*prefix, ("user", long_text + "x")]}
    assert collect_nodes(
        prefix_trie(make_conversations(spark, [*rows, (None, 0, "user", "lost")]))
    ) == brute_force_nodes(chats)


def test_empty_input_returns_no_nodes(spark):
    assert collect_nodes(prefix_trie(make_conversations(spark, []))) == []
