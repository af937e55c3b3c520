"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints within ``max_bits`` of each other have a common neighbour within
half of that distance of both.  So every distinct fingerprint is sent to all its
variants within half the distance, and those that meet at a variant are linked.
At most 65 fingerprints can meet at a variant for a distance of 2, so no group
is large however often a text is repeated, and no link is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage
from .components import connected_components

#: Hashes whose bits are counted at once.
BLOCK = 1 << 16


def text_fingerprint(text: str, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit integer; a text
    without words has 0."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(g, seed) for g in grams), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", fingerprints(F.coalesce("text", F.lit(""))))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most
    ``max_bits`` apart; neighbours at a variant are chained, not paired."""
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even: variants reach half of it")
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    flips = [f - (1 << 64) if f >> 63 else f for f in flips]
    variants = prints.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    variants = variants.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"))
    previous = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    met = variants.select(F.col("fingerprint").alias("a"), previous.alias("b")).filter("b is not null")
    return met.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def _first_of_groups(rows: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Each distinct ``fingerprint`` with the smallest ``first`` of its group."""
    prints = stage(rows.groupBy("fingerprint").agg(F.min(first).alias("own")), rows.sparkSession, "distinct-fingerprints")
    roots = connected_components(fingerprint_links(prints, max_bits))
    linked = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("own").alias("first"))
    members = linked.join(smallest, "root").select("fingerprint", "first")
    return prints.join(members, "fingerprint", "left").select("fingerprint", F.coalesce("first", "own").alias("first"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` reachable over links, of every row.

    Texts without words share fingerprint 0 and are linked like any others; a
    component whose ids are all null has a null id.
    """
    rows = with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint")
    rows = stage(rows, docs.sparkSession, "fingerprints")
    named = _first_of_groups(rows, F.col("doc_id"), max_bits).withColumnRenamed("first", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each near-duplicate group: one with the group's smallest id,
    or any if no document of the group has an id.

    Rows are numbered and written first, so ids may be missing or repeated.
    """
    spark = docs.sparkSession
    numbered = stage(docs.withColumn("_row", F.monotonically_increasing_id()), spark, "numbered")
    rows = with_fingerprint(numbered.select("_row", "doc_id", "text"), shingle_words).select("_row", "doc_id", "fingerprint")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = _first_of_groups(stage(rows, spark, "fingerprints"), first, max_bits).select("first._row").distinct()
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns)
