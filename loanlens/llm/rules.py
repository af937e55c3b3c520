"""Quality rules for documents: simple counts, and a likelihood ratio between a
trusted and the raw corpus.

Words and word pairs are hashed into ``buckets``.  Two smoothed multinomials, one
over trusted documents and one over all, give each bucket a log ratio; a document's
score is its mean over its words and pairs.  One fixed threshold decides on every
document.
"""

from __future__ import annotations

from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.colstats import column_stats
from ..session import stage

SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def windows(words: Column, length: int) -> Column:
    """64-bit hashes of all runs of ``length`` words, from the words' own hashes."""
    starts = F.sequence(F.lit(0), F.size(words) - length)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(length))))
    return F.when(F.size(words) >= length, hashes).otherwise(F.array().cast("array<bigint>"))


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def repeated_words(hashes: Column, length: int) -> Column:
    """Words covered by windows whose hash occurs more than once.

    Only texts with a repeated window pay for ordering them: equal windows are
    neighbours when sorted by hash, and each covers the words up to the next
    repeated window, ``length`` at most."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda s, a, b: F.coalesce(F.get(s, a)["h"] == F.get(s, b)["h"], F.lit(False))
    in_order = lambda s: F.array_sort(F.transform(
        F.filter(F.transform(s, lambda x, j: F.struct(x["i"].alias("i"), (same(s, j, j - 1) | same(s, j, j + 1)).alias("twice"))),
                 lambda x: x["twice"]), lambda x: x["i"]))
    covered = lambda at: F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-length).alias("last")), lambda done, i: F.struct(
        (done["n"] + F.least(F.lit(length), i - done["last"])).alias("n"), i.alias("last")), lambda done: done["n"])
    # A one-element transform names a value once, so that it isn't computed for every use.
    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    slow = once(placed, lambda s: once(in_order(s), covered))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(slow).cast("long")


def with_counts(docs: DataFrame, window: int = 5) -> DataFrame:
    """Add ``hashes`` of the words and the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    split = docs.withColumns({"_words": words_of(F.col("text")), "_lines": lines})
    hashed = split.withColumn("hashes", word_hashes(F.col("_words"))).withColumn("_windows", windows(F.col("hashes"), window))
    return hashed.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_windows"), window),
    }).drop("_words", "_lines", "_windows")


def features(hashes: Column, buckets: int) -> Column:
    """Bucket of every word and every pair of neighbours."""
    return F.transform(F.concat(hashes, windows(hashes, 2)), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def _bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Words and pairs of all these documents in each bucket."""
    hashes = docs.select(word_hashes(words_of(F.col("text"))).alias("hashes"))
    counts = np.zeros(buckets)
    for b, n in hashes.select(F.explode(features(F.col("hashes"), buckets)).alias("b")).groupBy("b").count().collect():
        counts[b] = n
    return counts


def fit_log_ratios(docs: DataFrame, trusted: Column | DataFrame, buckets: int) -> list[float]:
    """Log ratio of each bucket's share in the trusted documents, a table of their own or
    the rows where a condition holds, to its share in all, with one added to each count."""
    trusted = docs.filter(trusted) if isinstance(trusted, Column) else trusted
    shares = [np.log(counts + 1) - log(counts.sum() + buckets) for counts in (_bucket_counts(trusted, buckets), _bucket_counts(docs, buckets))]
    return (shares[0] - shares[1]).tolist()


def likelihood_ratio(hashes: Column, log_ratios: list[float]) -> Column:
    """Mean log ratio over a text's words and pairs; 0 for a text without words."""
    table = F.lit(np.array(log_ratios))  # one literal; a list would make a column of each value
    total = F.aggregate(F.concat(hashes, windows(hashes, 2)), F.lit(0.0),
                        lambda s, h: s + F.get(table, F.pmod(h, F.lit(len(log_ratios))).cast("int")))
    return F.when(F.size(hashes) > 0, total / (2 * F.size(hashes) - 1)).otherwise(0.0)


def threshold_for(trusted: DataFrame, log_ratios: list[float], lost: float) -> float:
    """The highest threshold below which at most the share ``lost`` of these documents
    score, by their exact order; without documents, one that keeps everything."""
    hashed = trusted.select(word_hashes(words_of(F.col("text"))).alias("hashes"))
    scored = stage(hashed.select(likelihood_ratio(F.col("hashes"), log_ratios).alias("score")), trusted.sparkSession, "trusted-scores")
    n = scored.count()
    if not n:
        return float("-inf")
    place = min(int(lost * n), n - 1)
    return column_stats(scored, ["score"], probs=(place / max(n - 1, 1),))[0]["score"].quantiles[0]


def apply_rules(docs: DataFrame, log_ratios: list[float], threshold: float) -> DataFrame:
    """Add the counts, ``base_failed`` (under 10 words, or over a fifth of them in
    repeated windows), ``score`` and ``kept``, false if ``base_failed`` or if the
    score is below ``threshold``."""
    counted = with_counts(docs).withColumn("score", likelihood_ratio(F.col("hashes"), log_ratios)).drop("hashes")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
