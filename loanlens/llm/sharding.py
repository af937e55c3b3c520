"""Pack documents into shards of near equal size.

Groups of documents that must stay together are ordered by a 64-bit key.  The
smallest capacity at which the groups, taken in order, fit into the wanted number
of shards is found by binary search with a greedy check, and the shards are cut
there.  A group that outweighs a mean shard would leave others empty, so it first gets
a shard to itself and the rest are cut over the remaining shards.

Group sizes stay distributed.  The search sees sums over key ranges, at most
``DETAIL`` of them at a time: they bound the capacity and every cut from both
sides, and only the ranges that may hold a cut are then summed in finer ranges,
until the cuts fall between two groups.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage

#: Key ranges that are summed and brought to the driver at once.
DETAIL = 1 << 15
#: Sub-groups of a shard that number their rows apart.
LANES = 256


def _ranges(groups: DataFrame, spans: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Sums of ``size`` over each span [low, high) of keys, cut into equal pieces:
    (low, high, sum) of the pieces that hold a group, narrowed to its groups."""
    pieces = max(2, DETAIL // len(spans))
    lows = F.array(*(F.lit(a) for a, _ in spans))
    steps = F.array(*(F.lit(max(1, -(-(b - a) // pieces))) for a, b in spans))
    inside = reduce(Column.__or__, (F.col("key").between(a, b - 1) for a, b in spans))
    span = F.size(F.filter(lows, lambda low: low <= F.col("key"))) - 1
    offset = F.col("key").cast("decimal(20,0)") - lows[F.col("span")]
    piece = F.floor(offset / steps[F.col("span")])
    sums = groups.filter(inside).withColumn("span", span).groupBy("span", piece.alias("piece"))
    sums = sums.agg(F.min("key").alias("low"), F.max("key").alias("high"), F.sum("size").alias("size"))
    return sorted((r["low"], r["high"] + 1, r["size"]) for r in sums.collect())


def _shards_needed(ends: list[int], capacity: int, wanted: int, whole: list[bool] | None) -> tuple[bool, list[int]]:
    """Fill shards greedily up to ``capacity``; whether ``wanted`` suffice, and how
    far each reaches.  With ``whole``, a range that isn't one whole group may be
    split anywhere."""
    reach, cuts = 0, []
    for _ in range(wanted):
        i = bisect_right(ends, reach + capacity)
        done = ends[i - 1] if i else 0
        if whole is not None and i < len(ends) and not whole[i]:
            done = reach + capacity
        reach = max(reach, done)
        cuts.append(reach)
        if reach >= ends[-1]:
            return True, cuts + [reach] * (wanted - len(cuts))
    return False, cuts


def _smallest(ends: list[int], low: int, high: int, wanted: int, whole: list[bool] | None) -> int:
    while low < high:
        middle = (low + high) // 2
        if _shards_needed(ends, middle, wanted, whole)[0]:
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """For groups (``key``, ``size``) with distinct keys: the first key of each
    shard but the first.  Fewer groups than shards leave the last shards empty."""
    pieces = _ranges(groups, [(-(1 << 63), (1 << 63) - 1)])
    while pieces:
        ends, total = [], 0
        for _, _, size in pieces:
            ends.append(total := total + size)
        whole = [high - low == 1 for low, high, _ in pieces]
        largest = max([p[2] for p, one in zip(pieces, whole) if one], default=0)
        low = _smallest(ends, max(largest, -(-total // shards)), total, shards, whole)
        high = _smallest(ends, low, total, shards, None)
        least, most = (_shards_needed(ends, c, shards, w)[1] for c, w in ((low, None), (high, whole)))
        unsure = set()
        for a, b in zip(least, most):
            first, last = bisect_right(ends, a), min(bisect_right(ends, b), len(ends) - 1)
            unsure |= {i for i in range(first, last + 1) if not whole[i]}
        if not unsure:
            cuts = _shards_needed(ends, high, shards, None)[1][:-1]
            return [pieces[i][0] for i in (bisect_right(ends, c) for c in cuts) if i < len(pieces)]
        finer = _ranges(groups, _merged([pieces[i][:2] for i in sorted(unsure)]))
        pieces = sorted([p for i, p in enumerate(pieces) if i not in unsure] + finer)
    return []


def _merged(spans: list[tuple[int, int]], most: int = 256) -> list[tuple[int, int]]:
    """At most ``most`` spans that cover the given ones, closing the smallest gaps."""
    gaps = sorted(range(1, len(spans)), key=lambda i: spans[i][0] - spans[i - 1][1], reverse=True)
    starts = [0, *sorted(gaps[:most - 1])]
    return [(spans[a][0], spans[b - 1][1]) for a, b in zip(starts, [*starts[1:], len(spans)])]


def _between(key: Column, cuts: list[int], first: int = 0) -> Column:
    """How many cuts are at most the key, as a tree of comparisons."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(key < cuts[middle], _between(key, cuts[:middle], first)).otherwise(
        _between(key, cuts[middle + 1:], first + middle + 1))


def oversized(groups: DataFrame, shards: int) -> list[int]:
    """Keys of the groups that each outweigh a mean shard of what the larger ones leave."""
    total = groups.agg(F.sum("size")).first()[0] or 0
    keys = []
    for r in groups.orderBy(F.desc("size"), "key").limit(shards - 1).collect():
        if r["size"] * (shards - len(keys)) <= total:
            break
        keys.append(r["key"])
        total -= r["size"]
    return keys


def assign_shards(docs: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of ``text`` plus ``overhead``), ``shard`` (from 0)
    and ``slot`` (gapless from 0 in each shard) to every row.

    Rows of equal text share a shard; null and empty texts count as equal.  Texts
    whose copies outweigh a mean shard have the last shards to themselves; the largest
    of the others is as small as the groups' key order allows.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.withColumns({"size": F.octet_length(text).cast("long") + overhead, "_key": F.xxhash64(text)})
    groups = sized.groupBy(F.col("_key").alias("key")).agg(F.sum("size").alias("size"))
    groups = stage(groups, docs.sparkSession, "group-sizes")
    alone = oversized(groups, shards)
    cuts = minimax_cuts(groups.filter(~F.col("key").isin(alone)), shards - len(alone))
    shard = _between(F.col("_key"), cuts)
    for i, key in enumerate(alone, start=shards - len(alone)):
        shard = F.when(F.col("_key") == key, i).otherwise(shard)
    placed = sized.withColumn("shard", shard).drop("_key")
    return with_slots(placed, "shard")


def with_slots(docs: DataFrame, shard: str) -> DataFrame:
    """Number the rows of each shard from 0 as ``slot``.

    Each shard's rows are dealt into ``LANES`` lanes by their id, numbered lane by
    lane, and shifted by the rows of the lanes before, so no task orders a whole shard.
    """
    laned = docs.withColumn("_lane", F.pmod(F.xxhash64("doc_id"), F.lit(LANES)).cast("int"))
    before = F.sum("count").over(Window.partitionBy(shard).orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1))
    offsets = laned.groupBy(shard, "_lane").count().select(shard, "_lane", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(shard, "_lane").orderBy("doc_id"))
    numbered = laned.withColumn("_within", within).join(offsets, [shard, "_lane"])
    return numbered.withColumn("slot", F.col("_before") + F.col("_within") - 1).select(*docs.drop("slot").columns, "slot")
