"""Rule counts against plain loops, and the likelihood ratio's verdict."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from loanlens.llm import rules


def expected(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if count[w] > 1:
            covered.update(range(i, i + 5))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_counts_equal_plain_loops(docs):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("ab") for _ in range(n)) for n in (0, 4, 5, 6, 12, 40)] + ["a b é🙂 # <x>", None, "", " \n\t",
             "a b\na b\n\na b \n", "same five words every time " * 400, " ".join(map(str, range(3000)))]
    rows = rules.apply_rules(docs(texts), [0.0] * 16, threshold=-1.0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = expected(r["text"])
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r["kept"] == (not r["base_failed"])


def test_texts_like_the_trusted_ones_score_higher(docs):
    rng = random.Random(9)
    good, bad = "river stone cloud garden window letter".split(), "zxq vvk qqj kkz wwx jjq".split()
    text = lambda words: " ".join(rng.choice(words) + str(rng.randrange(4)) for _ in range(60))
    table = docs([text(good if i % 2 else bad) for i in range(60)])
    ratios = rules.fit_log_ratios(table, F.col("doc_id") % 2 == 1, buckets=4096)
    held_out = rules.apply_rules(docs([text(good), text(bad)]), ratios, threshold=0.0).orderBy("doc_id").collect()
    assert [r["kept"] for r in held_out] == [True, False]
    assert len(rules.fit_log_ratios(docs([]), F.lit(True), buckets=8)) == 8


def test_scores_equal_plain_counts(spark, docs):
    """Each word and pair is its own bucket here, so the ratio is that of plain counts."""
    from math import log

    texts, buckets = ["a b a", "b c", "c c c a", "", None], 1 << 20
    table = docs(texts)
    ratios = rules.fit_log_ratios(table, F.col("doc_id") < 2, buckets)
    parts = [[*(t or "").split(), *zip((t or "").split(), (t or "").split()[1:])] for t in texts]
    trusted, raw = Counter(p for ps in parts[:2] for p in ps), Counter(p for ps in parts for p in ps)
    ratio = lambda p: log((trusted[p] + 1) / (trusted.total() + buckets)) - log((raw[p] + 1) / (raw.total() + buckets))
    for r in rules.apply_rules(table, ratios, 0.0).collect():
        own = parts[r["doc_id"]]
        assert abs(r["score"] - (sum(map(ratio, own)) / len(own) if own else 0)) < 1e-12


def test_the_threshold_costs_the_stated_share(docs):
    table = docs(["a"] * 5 + ["b"] * 95)
    ratios = rules.fit_log_ratios(table, F.col("text") == "b", buckets=1 << 12)
    low, high = (rules.threshold_for(table, ratios, lost) for lost in (0.04, 0.06))
    assert low < high and rules.threshold_for(docs([]), ratios, 0.1) == float("-inf")


def test_every_good_label_is_trusted(spark, docs):
    from loanlens.llm import jobs

    # More labels than could once be used.  Label rows may repeat.
    labels = spark.range(150_000).selectExpr("id % 120000 as doc_id", "1 as quality", "if(id % 120000 = 7, 1, 0) as toxic")
    table = spark.range(130_000).selectExpr("id as doc_id", "'a' as text")
    assert jobs.trusted_documents(table, labels).count() == 119_999


def test_the_threshold_is_an_exact_rank(spark):
    # Each made-up text has its own share of "b", so all scores differ.
    table = spark.range(400).selectExpr("id as doc_id", "concat(repeat('a ', int(id) + 1), repeat('b ', 400 - int(id))) as text")
    ratios = rules.fit_log_ratios(table, table.filter("doc_id > 300"), buckets=1 << 12)
    for lost in (0.005, 0.1):
        limit = rules.threshold_for(table, ratios, lost)
        assert rules.apply_rules(table, ratios, limit).filter(f"score < {limit!r}D").count() == int(400 * lost)
