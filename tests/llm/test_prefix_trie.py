"""Prefix trie: against a brute-force trie.  All chat turns are made up."""

import hashlib
from collections import Counter, defaultdict

import pytest

from loanlens.llm import prefix_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def brute(conversations):
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for p in members:
        children[p[:-1]] += len(p) > 0
    for p, ids in members.items():
        for d in range(len(p) + 1):
            saved[p[:d]] += (len(ids) - 1) * len(p[-1][1].split()) if p else 0
            leaves[p[:d]] += not children[p]
    return sorted((min(i), len(p), min(members[p[:-1]]) if p else -1, len(i), children[p], leaves[p], saved[p])
                  for p, i in members.items())


def found(spark, conversations):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    paths = prefix_trie.paths(turns, ids)
    nodes = prefix_trie.prefix_trie(paths)
    return paths, sorted(tuple(-1 if r[c] is None else r[c] for c in COLUMNS) for r in nodes.collect())


def turns(letters):
    return [("user" if i % 2 == 0 else "assistant", f"{c} says {c}") for i, c in enumerate(letters)]


def test_matches_a_brute_force_trie(spark):
    long = "abcdefghijklmnopqrstuvwxyz" * 2
    conversations = dict(enumerate(map(turns, [
        "ab", "abc", "abd", "", "ab", "b", long, long[:30] + "a", long[:8], long[:9], long[:16], long, "ba", *["abcd"] * 20])))
    assert found(spark, conversations)[1] == brute(conversations)


def test_ends_are_listed_in_order(spark):
    conversations = {i: turns("ab" if i % 3 else "a") for i in [*range(0, 4000, 7), -5]}
    paths, nodes = found(spark, conversations)
    digests = {r["ends_sha256"] for r in prefix_trie.end_digests(paths).collect()}
    lists = (sorted(i for i in conversations if bool(i % 3) == b) for b in (True, False))
    assert digests == {hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for ids in lists}


def test_nulls_ties_and_extra_columns(spark):
    rows = [(1, None, None, "first"), (1, 5, "user", None), (2, 1, "", "first"), (2, 1, "user", ""), (None, 1, "user", "lost"),
            (3, 2, "user", "b"), (3, 2, "user", "a"), (4, 2, "user", "a"), (4, 2, "user", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS node", "2 AS ids", "3 AS t0")
    nodes = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_trie.prefix_trie(prefix_trie.paths(table)).collect()}
    assert nodes[1, 0] == 4 and nodes[3, 1] == nodes[3, 2] == 2
    assert nodes[1, 1] + nodes.get((2, 1), 0) == 2


@pytest.mark.parametrize("conversations", [{}, {7: []}])
def test_no_turns(spark, conversations):
    assert found(spark, conversations)[1] == brute(conversations)
