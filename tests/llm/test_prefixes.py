"""The conversation trie compared with one that lists every prefix."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from riverclimate.llm import jobs, prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def listed(conversations):
    """Rows of the trie from plain lists of turns."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for p in members:
        if p:
            children[p[:-1]].add(p)
    leaves, saved, rows = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        own = len(p[-1][1].split()) * (len(members[p]) - 1) if p else 0
        saved[p] = own + sum(saved[c] for c in children[p])
        ends = ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
        rows.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), leaves[p], saved[p],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize(("shard", "piece"), [(8192, 256), (7, 2)])
def test_trie_equals_listed_prefixes(spark, monkeypatch, shard, piece):
    monkeypatch.setattr(prefixes, "SHARD_CONVERSATIONS", shard)
    monkeypatch.setattr(prefixes, "ENDS", piece)
    rng = random.Random(5)
    # Made-up chats over few turns, so that many openings are shared; a third are copies, one is very long, some have no turns.
    turns = [("user", "a b  c"), ("user", "a b"), ("assistant", ""), ("", "a b\nd"), ("assistant", "é x")]
    conversations = {10 * i + 2 ** 55: [rng.choice(turns) for _ in range(rng.randint(0, 5))] for i in range(90)}
    conversations |= {-i: turns[:3] for i in range(1, 40)} | {5: turns * 100}
    rows = [(c, i or None, r or None, t or None, "x") for c, ts in conversations.items() for i, (r, t) in enumerate(ts)]
    given = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = sorted((tuple(r) for r in jobs.conversation_prefixes(given, ids).collect()), key=str)
    assert got == listed(conversations)


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 0, "user", "hi", "x")] * 2
    got = jobs.conversation_prefixes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["depth"], r["n_convs"]) for r in got) == [(0, 1), (1, 1), (2, 1)]
    assert jobs.conversation_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0
