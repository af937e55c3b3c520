"""Fingerprints and groups against all pairs."""

import random

from xxhash import xxh64_intdigest

from loanlens.llm import simhash
from loanlens.llm.components import connected_components


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = text.lower().split()
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_no_pair_within_the_distance_is_missed(spark):
    rng = random.Random(2)
    prints = set()
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(8):
            prints.add(value)
            for bit in rng.sample(range(64), rng.choice((1, 2, 3))):
                value ^= 1 << bit
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 2)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = groups(signed, lambda a, b: (signed[a] ^ signed[b]).bit_count() <= 2)
    for a in signed:
        for b in signed:
            assert (expected[a] == expected[b]) == (roots.get(a, a) == roots.get(b, b))


def test_long_chains_and_hubs_become_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(200)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({roots[i] for i in range(201)}) == len({roots[i] for i in range(1000, 1201)}) == 1
    assert len(set(roots.values())) == 2


def test_documents_are_grouped_and_one_stays(docs):
    rng = random.Random(4)
    long = " ".join(rng.choice("abcdefghij") * 3 + str(rng.randrange(90)) for _ in range(900))
    texts = [long, long.upper(), long + " end", "one two", "ONE  two", "", None, " \n", "alone in the table", "x"]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs(texts, 10)).collect()}
    plain = {i: plain_fingerprint(t or "") for i, t in enumerate(texts, 10)}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in rows.items()} == plain
    expected = groups(plain, lambda a, b: (plain[a] ^ plain[b]).bit_count() <= 2)
    assert {i: r["component_id"] for i, r in rows.items()} == expected
    kept = simhash.keep_first_of_group(docs(texts, 10).union(docs(texts[:1], 10)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash.near_duplicates(docs([])).count() == 0


def test_missing_and_shared_ids_lose_no_group(spark):
    rows = [(None, "red apples grow here"), (None, "a boat on the lake"), (None, "A boat on the LAKE"), (7, "seven green bottles"),
            (7, "snow fell all night"), (8, "snow fell all night"), (3, "one more line of words"), (None, "one more line of words")]
    kept = simhash.keep_first_of_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in kept) == [
        (0, "a boat on the lake"), (0, "red apples grow here"), (3, "one more line of words"), (7, "seven green bottles"), (7, "snow fell all night")]
