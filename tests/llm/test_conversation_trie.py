"""The trie of conversation beginnings against one built turn by turn, on chats made up for the test."""

import hashlib
import random

import pytest

from panelfit.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _rows():
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 3, 3, 6])):
            rows.append((conv, turn, ("user", "assistant")[turn % 2], rng.choice(["hi", "é hello", "", "x " * 40]), "clashing name"))
    copies = [(100 + c, t, "user", f"same {t}", None) for c in range(50) for t in range(3)]
    long = [(300, t, "user", "again", None) for t in range(150)] + [(301, t, "user", "again", None) for t in range(149)]
    odd = [(400, None, None, None, None), (400, None, None, None, None), (400, 1, "user", "hi", None), (None, 1, "user", "no conversation", None), (401, 1, "", "", None), (402, 1, "a b", "c", None), (403, 1, "a", "b c", None)]
    return rows + copies + long + odd


def _nodes(rows, turnless=()):
    convs = {c: [] for c in turnless}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    children, leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode())
            above = path[:-1]
            children[above] += 1
            leaves[above] += leaves[path]
            saved[above] += saved[path]
    ends = lambda path: hashlib.sha256(",".join(map(str, sorted(c for c in members[path] if len(paths[c]) == len(path)))).encode()).hexdigest()
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], ends(p)) for p, m in members.items()}


@pytest.mark.parametrize("cells", [1 << 20, 60])
def test_trie_equals_one_built_turn_by_turn(spark, cells):
    rows = _rows()
    turns = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in conversation_trie(turns, cells=cells).collect()]
    assert len(got) == len(set(got)) and set(got) == _nodes(rows)


def test_conversations_without_turns_are_members_of_the_root(spark):
    rows = [(5, 1, "user", "hi", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    named = spark.createDataFrame([(5,), (7,), (2,), (7,)], "conv_id long")
    assert {tuple(r) for r in conversation_trie(turns, named).collect()} == _nodes(rows, (7, 2))
    assert [r.n_leaves for r in conversation_trie(turns.limit(0), named).collect()] == [1]
    assert conversation_trie(turns.limit(0)).count() == 0
