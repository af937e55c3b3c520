"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded as shares of pairs of
character classes and of repeated words; a gated attention layer, learnt from document
labels alone, weighs the passages, and a logistic layer scores their weighted mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a passage.
PASSAGE = 1024
#: Character classes by byte; all other ASCII characters have a class for punctuation.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:", b"!?", b"#*$%&|<>", b"@/\\_=+~^")
_CLASS = np.array([next((i for i, c in enumerate(CLASSES) if b in c), len(CLASSES) + (b >= 128)) for b in range(256)], np.int64)
_N = len(CLASSES) + 2
FEATURES = _N * _N + 2


def encode_passages(text: str) -> np.ndarray:
    """A row of features for every passage; an empty text is one empty passage."""
    raw = text.encode()
    if not raw:
        return np.zeros((1, FEATURES), np.float32)
    kinds = _CLASS[np.frombuffer(raw, np.uint8)]
    count = -(-len(raw) // PASSAGE)
    cell = np.arange(len(raw)) // PASSAGE * _N * _N + kinds * _N + np.append(kinds[1:], kinds[-1])
    pairs = np.bincount(cell, minlength=count * _N * _N).reshape(count, -1)
    words = [raw[i:i + PASSAGE].split() for i in range(0, len(raw), PASSAGE)]
    repeated = [[1 - len(set(w)) / max(1, len(w)), sum(map(bytes.__eq__, w, w[1:])) / max(1, len(w))] for w in words]
    return np.hstack((np.sqrt(pairs / pairs.sum(1, keepdims=True)), repeated)).astype(np.float32)


@dataclass
class AttentionModel:
    """score = sigmoid(out . mean + bias), with passage weights
    softmax(gate . (tanh(V x) * sigmoid(U x)))."""

    centre: np.ndarray
    scale: np.ndarray
    v: np.ndarray
    u: np.ndarray
    gate: np.ndarray
    out: np.ndarray
    bias: float

    def attention(self, passages: np.ndarray) -> np.ndarray:
        x = (passages - self.centre) / self.scale
        e = (np.tanh(x @ self.v) / (1 + np.exp(-np.clip(x @ self.u, -30, 30)))) @ self.gate
        e = np.exp(e - e.max())
        return e / e.sum()

    def score(self, passages: np.ndarray) -> float:
        mean = self.attention(passages) @ ((passages - self.centre) / self.scale)
        return float(1 / (1 + np.exp(-np.clip(mean @ self.out + self.bias, -30, 30))))


def fit_attention(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 16, epochs: int = 30, rate: float = 0.005, decay: float = 1e-3, seed: int = 7) -> AttentionModel:
    """Fit by Adam on the log loss; both classes weigh the same."""
    rng, rows = np.random.default_rng(seed), np.concatenate(bags)
    centre, scale = rows.mean(0), rows.std(0) + 0.02
    rows = (rows - centre) / scale
    sizes = np.array([len(b) for b in bags])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    labels = np.asarray(labels, float)
    positive = labels.mean()
    weight = np.where(labels > 0, 0.5 / max(positive, 1e-9), 0.5 / max(1 - positive, 1e-9))
    d = rows.shape[1]
    p = [rng.normal(0, d ** -0.5, (d, hidden)), rng.normal(0, d ** -0.5, (d, hidden)), rng.normal(0, 0.1, hidden), np.zeros(d), np.zeros(1)]
    m, s, step = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p], 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(bags), 64):
            docs = order[at:at + 64]
            x = np.concatenate([rows[starts[i]:starts[i + 1]] for i in docs])
            n = sizes[docs]
            first, owner = np.concatenate(([0], np.cumsum(n)[:-1])), np.repeat(np.arange(len(docs)), n)
            t, g = np.tanh(x @ p[0]), 1 / (1 + np.exp(-np.clip(x @ p[1], -30, 30)))
            e = (t * g) @ p[2]
            a = np.exp(e - np.maximum.reduceat(e, first)[owner])
            a /= np.add.reduceat(a, first)[owner]
            mean = np.add.reduceat(a[:, None] * x, first)
            guess = 1 / (1 + np.exp(-np.clip(mean @ p[3] + p[4], -30, 30)))
            slope = (guess - labels[docs]) * weight[docs] / len(docs)
            pull = (x @ p[3]) * slope[owner]
            de = a * (pull - np.add.reduceat(a * pull, first)[owner])
            dh = de[:, None] * p[2]
            grads = [x.T @ (dh * g * (1 - t * t)), x.T @ (dh * t * g * (1 - g)), (t * g).T @ de, mean.T @ slope + decay * p[3], np.array([slope.sum()])]
            step += 1
            for i, grad in enumerate(grads):
                m[i] += 0.1 * (grad - m[i])
                s[i] += 0.001 * (grad * grad - s[i])
                p[i] -= rate * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(s[i] / (1 - 0.999 ** step)) + 1e-8)
    return AttentionModel(centre, scale, *p[:4], float(p[4][0]))


def train(docs: DataFrame, labels: DataFrame, most_labels: int = 8000, most_passages: int = 250_000) -> AttentionModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) and every passage of their documents.

    At most ``most_labels`` documents, those of smallest id hash, half of them of
    either class if there are enough, are brought to the driver, fewer if they hold
    over ``most_passages`` passages together.  Without labels of both classes the
    model scores every document 0.5 or the one class it knows.
    """
    known = labels.filter("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = [known.filter(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels // 2) for c in (0, 1)]

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: encode_passages(text).astype(np.float32).tobytes())

    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    bags = sample.select("doc_id", "label", encoded("text").alias("bag")).dropDuplicates(["doc_id"])
    in_order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    sized = bags.withColumn("bytes", F.sum(F.octet_length("bag").cast("long")).over(in_order))
    whole = sized.filter(F.col("bytes") <= most_passages // 2 * FEATURES * 4)
    rows = sorted((r["doc_id"], r["label"], bytes(r["bag"])) for r in whole.collect())
    if len({label for _, label, _ in rows}) < 2:
        flat = np.zeros((FEATURES, 1))
        sure = {0: -5.0, 1: 5.0}[rows[0][1]] if rows else 0.0
        return AttentionModel(flat[:, 0], flat[:, 0] + 1, flat, flat, np.zeros(1), flat[:, 0], sure)
    return fit_attention([np.frombuffer(b, np.float32).reshape(-1, FEATURES) for _, _, b in rows], np.array([r[1] for r in rows]))


def with_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on)
    to every row, from its whole text; a null text counts as empty."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.score(encode_passages(t))).astype(float)

    return docs.withColumn("score", scores(F.coalesce("text", F.lit("")))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
