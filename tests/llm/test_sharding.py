"""Shards against the best contiguous cut, found by trying every capacity."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from loanlens.llm.sharding import assign_shards


def best_capacity(sizes, shards):
    def needed(capacity):
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        return used

    return next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= shards)


def test_largest_shard_is_as_small_as_the_order_allows(docs):
    rng = random.Random(5)
    texts = ["x" * rng.randrange(200) for _ in range(120)] + ["hot"] * 60 + [None, "", "é" * 40]
    rows = assign_shards(docs(texts), shards=7).withColumn("key", F.xxhash64(F.coalesce("text", F.lit("")))).collect()
    assert len(rows) == len(texts)
    groups, shards, slots, homes = defaultdict(int), defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode()) + 16
        groups[r["key"]] += r["size"]
        shards[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[r["text"] or ""].add(r["shard"])
    assert max(shards.values()) == best_capacity([groups[k] for k in sorted(groups)], 7)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert set(shards) <= set(range(7))


def test_few_rows_no_rows_and_clashing_names(docs):
    few = assign_shards(docs(["a", "a", None]).withColumn("slot", F.lit("old")).withColumn("shard", F.lit("old")), shards=5)
    assert {r["shard"] for r in few.collect()} <= set(range(5))
    assert few.columns.count("slot") == few.columns.count("shard") == 1
    assert assign_shards(docs([]), shards=5).count() == 0


def test_a_very_common_text_leaves_no_shard_empty(docs):
    texts = ["the same text " * 9] * 400 + ["another one " * 9] * 250 + [f"{i} " * 20 for i in range(2000)]
    sizes, homes = defaultdict(int), defaultdict(set)
    for r in assign_shards(docs(texts), shards=12).collect():
        sizes[r["shard"]] += r["size"]
        homes[r["shard"]].add(r["text"])
    rest = [size for shard, size in sizes.items() if len(homes[shard]) > 1]
    assert set(sizes) == set(range(12)) and len(rest) == 10
    assert max(rest) - min(rest) < 0.03 * max(rest)
