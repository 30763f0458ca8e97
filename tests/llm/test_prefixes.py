import hashlib
import random

import pytest

from lustra.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    """The trie of {conv_id: [(role, text), ...]}, as sorted rows."""
    members, ends = {}, {}
    for i, own in conversations.items():
        for d in range(len(own) + 1):
            members.setdefault(tuple(own[:d]), []).append(i)
        ends.setdefault(tuple(own), []).append(i)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children.get(n, [])), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest()) for n, m in members.items())


def made_up(n, seed, letters="abc", longest=6):
    # Short turns of few letters, so that many conversations start alike. All are made up.
    rnd = random.Random(seed)
    return {i * 3 + 1: [(rnd.choice(["user", "assistant"]), rnd.choice(letters) * rnd.randint(0, 2)) for _ in range(rnd.randint(0, longest))]
            for i in range(n)}


def trie(spark, conversations, **options):
    rows = [(i, k, *turn) for i, own in conversations.items() for k, turn in enumerate(own)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, **options).collect()
    return sorted(tuple(-1 if v is None else v for v in r) for r in found)


@pytest.mark.parametrize("part_turns, together", [(10**6, 64), (60, 64), (25, 2)])
def test_nodes_equal_brute_force(spark, part_turns, together):
    conversations = made_up(300, part_turns)
    assert trie(spark, conversations, part_turns=part_turns, together=together) == brute_force(conversations)


def test_copies_and_long_conversations_over_many_partitions(spark):
    long = [("user", str(k % 7)) for k in range(150)]
    conversations = {i: long for i in range(60)} | {100 + i: long[: 5 * i] for i in range(30)} | {
        200 + i: [*long[: 7 * i], ("user", "other")] for i in range(20)} | {1000 + i: long[:1] for i in range(5000)}
    assert trie(spark, conversations, part_turns=3000, together=3) == brute_force(conversations)


def test_odd_rows(spark):
    # Made-up turns: nulls, ties, repeated rows and a row without a conversation.
    rows = [(1, None, "user", "x"), (1, 0, None, None), (2, 0, "user", "x"), (2, 1, "", ""), (2, 1, "", ""), (3, 5, "user", "x"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS key", "2 AS chars", "3 AS `a.b`")
    found = sorted(tuple(-1 if v is None else v for v in r) for r in prefixes.prefix_trie(turns).collect())
    assert found == brute_force({1: [("user", "x"), ("", "")], 2: [("user", "x"), ("", ""), ("", "")], 3: [("user", "x")]})
    assert prefixes.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
