"""Test phrases against a search of every window in every document."""

import random
import re

from pyspark.sql import functions as F

from loanlens.llm.decontaminate import drop_contaminated, find_test_phrases


def words_of(text):
    """Words as bytes, where only ASCII letters have a lower case."""
    return [w.group().encode().lower() for w in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def expected(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            phrase = own[i:i + window]
            for at in range(len(words) - len(phrase) + 1):
                if words[at:at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(item_id)
    return len(words), len(hit), sorted(found)


def test_hits_equal_a_plain_search(spark, docs):
    rng = random.Random(6)
    items = [(f"q{i}", " ".join(rng.choice("abc") for _ in range(rng.choice((2, 5, 9))))) for i in range(12)]
    items += [("empty", ""), ("null", None), ("twice", items[0][1]), ("long", "What is é, the 2nd? " * 3)]
    texts = [" ".join(rng.choice("abcd") for _ in range(rng.choice((0, 3, 40)))) for _ in range(40)]
    texts += [None, "", "WHAT-is É the 2nd", "so: what is é; the 2nd what is é the 2nd!", "z " * 3000]
    table = spark.createDataFrame([*items, (None, "a b")], "item_id string, text string")
    rows = find_test_phrases(docs(texts), table, window=5, shard_bytes=500).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, n_hit, found = expected(r["text"], items, 5)
        assert (r["n_words"], r["n_hit"], r["item_ids"], r["n_items"]) == (n_words, n_hit, found, len(found))
        assert r["contaminated"] == (n_hit > 0 and 20 * n_hit >= n_words)
        assert sum(len(words_of(r["text"][s["start"]:s["end"]])) for s in r["spans"]) == n_hit


def test_items_searched_in_parts_give_the_same(spark, docs):
    rng = random.Random(8)
    items = [(f"q{i % 25}", " ".join(rng.choice("abc") for _ in range(rng.choice((2, 4, 9))))) for i in range(30)]
    texts = [" ".join(rng.choice("abcdé") for _ in range(rng.choice((0, 3, 60)))) for _ in range(40)] + [None, ""]
    table = spark.createDataFrame(items, "item_id string, text string")
    given = docs(texts).withColumn("N_Hit", F.lit("own"))  # replaced by the result's column
    whole, parts = (sorted(map(tuple, find_test_phrases(given, table, window=4, max_item_chars=n).collect()), key=str) for n in (10000, 60))
    assert whole == parts and sum(r[-1] for r in whole) > 10


def test_clean_documents_stay(spark, docs):
    item = "the quick brown fox jumps over the lazy dog and runs far away home"
    table = spark.createDataFrame([("q", item)], "item_id string, text string")
    kept = drop_contaminated(docs([item, "fine text", None, item[:30]]), table)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3]
    assert drop_contaminated(docs([item]), table.limit(0)).count() == 1
    assert drop_contaminated(docs([]), table).count() == 0
