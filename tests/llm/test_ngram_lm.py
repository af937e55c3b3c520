"""The language model's probabilities: they sum to one and learn word order."""

import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm import ngram_lm
from loanlens.session import scratch_path


@pytest.fixture
def corpus():
    rng, out = random.Random(3), []
    for _ in range(80):
        words = [rng.choice("abcdefgh")]
        for _ in range(rng.randrange(30)):
            words.append(chr((ord(words[-1]) - 96) % 8 + 97) if rng.random() < 0.7 else rng.choice("abcdefghijklmnop"))
        out.append(" ".join(words))
    return out + ["", None, "A a"]


def test_probabilities_after_any_word_sum_to_one(spark, docs, corpus):
    model = ngram_lm.train(docs(corpus), scratch_path(spark, "lm"), ranges=5)
    words = sorted({w for t in corpus for w in (t or "").lower().split()})
    ids = {w: ngram_lm.token_hashes(w)[0] for w in [*words, "unseen"]} | {"end": ngram_lm.token_hashes("")[0]}
    for first in [*words, "unseen"]:
        chances = [10 ** model.score(np.array([ids[first], i]), np.array([0]))[2][1] for i in ids.values()]
        assert sum(chances) == pytest.approx(1)


def test_scores_of_texts(spark, docs, corpus):
    model = ngram_lm.train(docs(corpus), scratch_path(spark, "lm"))
    counts = Counter(w for t in corpus for w in [*(t or "").lower().split(), "\n"])
    total = sum(counts.values())
    rows = ngram_lm.with_scores(docs(["a b c d", "d a c b", "new A", None]), model).orderBy("doc_id").collect()
    for r in rows:
        tokens = [*(r["text"] or "").lower().split(), "\n"]
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(t in counts for t in tokens))
        assert r["base_score"] == pytest.approx(sum(log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens))
    assert rows[0]["score"] > rows[1]["score"] + 1


def test_no_training_text(spark, docs):
    model = ngram_lm.train(docs([]), scratch_path(spark, "lm"))
    assert np.isfinite(ngram_lm.with_scores(docs(["a b"]), model).first()["score"])


def test_counts_above_32_bits_stay_whole():
    cuts = np.array([-(1 << 63), 5], np.int64)
    parts = [ngram_lm.by_range(np.array([1, 7]), np.array([3_000_000_000, 5_000_000_000]), cuts) for _ in range(3)]
    rows = pa.Table.from_batches(parts)
    keys, counts = ngram_lm.merge(rows)
    assert (keys.tolist(), counts[:, 0].tolist()) == ([1, 7], [9_000_000_000, 15_000_000_000])
