"""The trie of conversation prefixes against plain dictionaries.  All conversations are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from hopdelta.llm.prefix_trie import SlotTable, conversation_trie, gather_turns

TURNS = "conv_id long, turn long, role string, text string, turns string"


def plain(rows):
    """One tuple per prefix, from every conversation's turns as text."""
    said = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: [t[2:] for t in sorted(turns)] for conv, turns in said.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        here = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(here) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(here) if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        sums = len(here), len(children[node]), leaves[node], saved[node]
        out.append((min(here), len(node), parent, *sums, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("top_nodes", [1, 20, 4096])
def test_trie_matches_plain_dictionaries(spark, top_nodes):
    r = random.Random(2)
    rows = []
    for conv in range(-5, 300):
        turns = [(r.choice(["user", None]), r.choice(["hi", "é", "", None])) for _ in range(r.randint(1, 5))]
        rows += [(conv, None if i == 0 and conv % 7 == 0 else i, *turn, "x") for i, turn in enumerate(turns)]
    rows += [(1000 + c, t, "user", "the same " * 3000, "x") for c in range(60) for t in range(3)]
    rows += [(2000, t, "user", str(t), "x") for t in range(400)] + [(None, 1, "user", "of no conversation", "x")]
    rows += [(3000 + c, 1, "user", text, "x") for c in range(4) for text in ("second", "first")]
    r.shuffle(rows)
    got = conversation_trie(gather_turns(spark.createDataFrame(rows, TURNS)), top_nodes)
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    rows = spark.createDataFrame([(3, []), (12, [])], "conv_id long, turns array<struct<digest:binary,size:bigint>>")
    ends = hashlib.sha256(b"3,12").hexdigest()
    assert [tuple(r) for r in conversation_trie(rows).collect()] == [(3, 0, None, 2, 0, 1, 0, ends)]
    assert conversation_trie(rows.limit(0)).isEmpty()


def test_slots_are_minimal_and_strangers_have_none():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000]).tolist()) == list(range(4000))
    assert (table.slots(keys[4000:]) == -1).all() and len(SlotTable(keys[:0]).slots(keys[:3])) == 3
