"""The tree of shared openings against plain Python, on small made-up conversations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from millrace.llm import prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, path string"


def all_nodes(conversations):
    """Every node by trying each sequence of first turns of each conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((t and t[0] or "", t and t[1] or "") for t in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        leaves, saved = (0 if children[node] else 1), (len(members[node]) - 1) * (len(WORD.findall(node[-1][1])) if node else 0)
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return sorted((min(members[node]), len(node), min(members[node[:-1]]) if node else -1, len(members[node]), len(children[node]),
                   *below(node), hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node in members)


@pytest.mark.parametrize("run", [prefix_trie.RUN, 3])
def test_equals_every_prefix(spark, monkeypatch, run):
    monkeypatch.setattr(prefix_trie, "RUN", run)
    rng = random.Random(3)
    # Made-up chat turns with few different texts, so that many conversations start alike.
    turns = [("user", "hello there"), ("user", "hello"), ("assistant", "how can I help you"), (None, "x y"), ("user", None), None]
    conversations = [(k, [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 5]))]) for k in range(120)]
    long = [("user", f"line {k}") for k in range(14)]
    conversations += [(200, long), (201, long), (202, long[:9] + [("user", "another way")]), (203, None), (-7, long[:2]), (5, long[:1])]
    rows = [(conv_id, given, "own", "columns") for conv_id, given in conversations] + [(None, long, "no", "id")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(tuple(-1 if v is None else v for v in row) for row in found) == all_nodes(conversations)


def test_turns_are_gathered_in_order(spark):
    # Made-up turns: a null number first, equal numbers by role and text, null texts as empty ones.
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, "user", "b"), (1, 1, "bot", None), (None, 0, "user", "x"), (2, 0, None, "y")]
    found = prefix_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {row.conv_id: [(t.role, t.text) for t in row.turns] for row in found} == {
        1: [("user", "a"), ("bot", ""), ("user", "b"), ("user", "c")], 2: [("", "y")]}


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
