"""Tries of conversations against plain Python; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from spanscore.llm import conversation_trie as ct

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(whole):
    members, nodes = defaultdict(list), {}
    for conv, turns in whole.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    for path in members:
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in members[path] if len(whole[c]) == len(path))))
        nodes[min(members[path]), len(path)] = (min(members[path[:-1]]) if path else None, len(members[path]), len(children), len(leaves), saved,
                                                hashlib.sha256(ends.encode()).hexdigest() if ends else None)
    return nodes


@pytest.mark.parametrize("shard_turns", [0, 1, 20, 1 << 20])
def test_trie_matches_brute_force(spark, shard_turns):
    draw = random.Random(4)
    rows = [(c, draw.choice([None, *range(6)]), draw.choice(["user", "assistant", None]), draw.choice([None, "", "hi", "hi there", "ünd  so\nweiter"]))
            for c in range(60) for _ in range(draw.randint(0, 5))]
    rows += [(c, t, "user", "the very same words") for c in range(100, 140) for t in range(12)]
    rows += [(-5, t, "user", f"turn {t}") for t in range(300)] + rows[:4]
    whole = {c: [] for c in [*range(60), *range(100, 140), -5, 999]}
    for c, t, role, text in rows:
        whole[c].append((t is not None, t or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in whole.items()}
    turns = spark.createDataFrame([(*r, "old") for r in rows], TURNS)
    nodes, ends = ct.conversation_trie(turns, spark.createDataFrame([(c,) for c in [*range(60), 999, 999]], "conv_id long"), shard_turns)
    got = nodes.join(ct.end_digests(ends), ["high", "low"], "left").collect()
    columns = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    want = brute_force(whole)
    assert len(got) == len(want)
    assert {(r["conv_id"], r["depth"]): tuple(r[c] for c in columns) for r in got} == want


def test_no_conversation_gives_no_node(spark):
    nodes, ends = ct.conversation_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id long"))
    assert nodes.count() == ends.count() == 0


def test_node_table_gives_each_digest_a_slot_of_its_own():
    digests = np.random.default_rng(5).integers(-2**63, 2**63, (5000, 2))
    table = ct.NodeTable(digests)
    assert sorted(table.slots(digests)) == list(range(5000))
    assert (table.slots(digests + 1) == -1).all()
    with pytest.raises(ValueError):
        ct.NodeTable(np.vstack([digests, digests[:1]]))
