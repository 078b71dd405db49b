"""The prefix trie of conversations that the test makes up, against a plain Python version."""

import hashlib
import random

from pyspark.sql import functions as F

from shelfwise.llm.prefix_trie import build_trie, member_digests

TURNS = "conv_id bigint, place int, role string, text string"


def brute_force(conversations):
    members = {}
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        parents = {m[:-1] for m in below if len(m) > len(node)}
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        out.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(m) == len(node) + 1 for m in below), len(set(below) - parents), saved))
    return out


def build(spark, conversations, extra=()):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns, 1)] + list(extra)
    turns = spark.createDataFrame(rows, TURNS).withColumns({c: F.lit("x") for c in ("key", "depth", "bytes", "arc")})
    return build_trie(turns, spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id bigint"))


def test_trie_equals_brute_force(spark):
    r = random.Random(5)
    conversations = {c * 5000 - 90000: [(r.choice(["user", ""]), r.choice(["yes", "nö", ""])) for _ in range(r.randrange(6))] for c in range(60)}
    conversations[7] = [("user", "yes")] * 40
    trie = build(spark, conversations, [(None, 1, "user", "lost")])
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    assert {tuple(x) for x in trie.nodes.select(columns).collect()} == brute_force(conversations)
    nodes = {x.member: (x.conv_id, x.depth) for x in trie.ends.collect()}
    assert {c: d for c, (_, d) in nodes.items()} == {c: len(t) for c, t in conversations.items()}
    ends = {}
    for member, node in sorted(nodes.items()):
        ends.setdefault(node, []).append(str(member))
    digests = {(x.conv_id, x.depth): x.ends_sha256 for x in member_digests(trie.ends).collect()}
    assert digests == {n: hashlib.sha256(",".join(m).encode()).hexdigest() for n, m in ends.items()}


def test_no_conversations_and_only_turnless_ones(spark):
    assert build(spark, {}).nodes.collect() == []
    (root,) = build(spark, {3: [], 2: []}).nodes.collect()
    assert (root.conv_id, root.depth, root.parent_conv_id, root.n_convs, root.n_leaves, root.saved_bytes) == (2, 0, None, 2, 1, 0)
