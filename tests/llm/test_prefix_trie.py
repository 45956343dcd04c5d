"""The trie of conversation beginnings against brute force. All turns are made up."""

import hashlib
import random

import pytest

from basketry.llm import prefix_trie as module
from basketry.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, digest string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations):
    """The trie's rows from {id: [(role, text), ...]}."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        ends = ",".join(str(i) for i in sorted(convs) if len(conversations[i]) == len(node))
        out.append((
            min(convs),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def rows_of(conversations, draw):
    rows = [(i, n, r, t, "clash", None) for i, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("width, chunk", [(1 << 24, 4096), (4, 3)])
def test_trie_equals_brute_force(spark, monkeypatch, width, chunk):
    """Also with a sketch so narrow that nearly every prefix seems shared, and conversations in several chunks."""
    monkeypatch.setattr(module, "WIDEST", width)
    monkeypatch.setattr(module, "CHUNK", chunk)
    draw = random.Random(chunk)
    conversations = {}
    for i in draw.sample(range(-50, 20000), 120):
        source = draw.choice(list(conversations.values()) or [[]])
        turns = source[: draw.randint(0, 12)]
        turns = turns + [(draw.choice(["user", "assistant", ""]), draw.choice(["", "yes", "né", "okay 👍", str(i)])) for _ in range(draw.randint(0, 4))]
        conversations[i] = turns
    for i in range(30):
        conversations[30000 + i] = [("user", "hi"), ("assistant", "hi")]
    frame = spark.createDataFrame(rows_of(conversations, draw), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i, "clash") for i in conversations] + [(None, "clash")], "conv_id long, conv string")
    found = prefix_trie(frame, ids)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(conversations)


def test_nulls_and_repeated_turns(spark):
    rows = [(1, None, None, "b"), (1, 0, "user", None), (2, None, "", "b"), (2, 5, "user", ""), (2, 5, "user", ""), (None, 1, "user", "x")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    expected = brute_force({1: [("", "b"), ("user", "")], 2: [("", "b"), ("user", ""), ("user", "")]})
    assert sorted(map(tuple, found.collect()), key=str) == expected


def test_no_conversations_or_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(none).count() == 0
    found = prefix_trie(none, spark.createDataFrame([(7,), (5,), (7,)], "conv_id long"))
    assert list(map(tuple, found.collect())) == brute_force({5: [], 7: []})
