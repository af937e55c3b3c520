"""Prefix trie of conversations: which openings they share, and what caching them saves.

Every distinct sequence of first turns (role and text) is a node.  A turn becomes a
short id, a conversation a row of id columns by position, and one ROLLUP over these
columns aggregates all prefixes together.  A conversation longer than ``BLOCK`` turns
goes on in further rows, each keyed by the node at which the row before it ends.

A node belongs to its smallest member, so each conversation owns one unbroken chain of
nodes down to its end.  A second ROLLUP sums what the members own; less the part of the
first member's chain above the node, that is the sum over the node's subtree.

A null role or text is empty, turns without a number come first, equal numbers are
ordered by content, and rows without a conversation id are left out.  An empty table has
no nodes.  Memory grows with the ids of the longest single conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..session import stage

#: Turn positions in a row.
BLOCK = 8
TURNS = [f"t{i}" for i in range(BLOCK)]
#: Length of the hash at the start of a turn's id; the number of its words follows.
HASH = 32
#: Nodes with over this share of all children are this many at most, and joined on their own.
HOT = 1024


def turn_id(role: Column, text: Column) -> Column:
    role, text = (F.coalesce(c, F.lit("")) for c in (role, text))
    words = F.regexp_count(text, F.lit(r"[^ \t-\r]+"))
    return F.concat(F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")), words)


def node_key(start: Column, turns: Column) -> Column:
    """Key of the node that lies some turns below the node ``start``; the root's is empty."""
    return F.when(F.size(turns) > 0, F.md5(F.concat(start, F.array_join(turns, ",")).cast("binary"))).otherwise(start)


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's ``conv_id``, ``n_turns``, ``end`` (key of its last node) and
    rows of turn ids by position: ``block``, ``start`` and ``TURNS``."""
    turn = F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("id"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["id"].alias("ids"))
    part = lambda k: F.slice("ids", k * BLOCK + 1, BLOCK)
    blocks = F.sequence(F.lit(0), F.greatest(F.ceil(F.size("ids") / BLOCK).cast("int") - 1, F.lit(0)))
    starts = F.aggregate(blocks, F.array(F.lit("")), lambda done, k: F.concat(done, F.array(node_key(F.element_at(done, -1), part(k)))))
    keyed = whole.withColumns({"blocks": blocks, "starts": starts})
    placed = keyed.select("conv_id", "starts", "ids", F.explode("blocks").alias("block"))
    return placed.select("conv_id", F.size("ids").alias("n_turns"), F.element_at("starts", -1).alias("end"), "block",
                         F.get("starts", F.col("block")).alias("start"),
                         *(F.get("ids", F.col("block") * BLOCK + i).alias(t) for i, t in enumerate(TURNS)))


def over_prefixes(rows: DataFrame, **sums: str) -> DataFrame:
    """Aggregates over all rows that share a prefix, for every prefix: its ``node`` and
    ``parent`` keys, ``depth``, the ``words`` of its last turn and the given sums."""
    level = f"{BLOCK} - bit_count(grouping_id())"
    given = " + ".join(f"int({t} is not null)" for t in TURNS)
    grouped = rows.sparkSession.sql(f"""
        SELECT block, start, {', '.join(TURNS)}, {level} AS level, {', '.join(f'{e} AS {c}' for c, e in sums.items())}
        FROM {{rows}} GROUP BY block, start, ROLLUP({', '.join(TURNS)})
        HAVING {level} = {given} AND ({level} > 0 OR block = 0)""", rows=rows)
    turns, start = F.array_compact(F.array(*TURNS)), F.col("start")
    last = F.coalesce(*reversed(TURNS))
    above = F.when(F.col("level") > 0, node_key(start, F.slice(turns, 1, F.greatest(F.col("level") - 1, F.lit(0)))))
    return grouped.select(node_key(start, turns).alias("node"), above.alias("parent"), (F.col("block") * BLOCK + F.col("level")).alias("depth"),
                          F.coalesce(F.substring(last, HASH + 1, 20).cast("long"), F.lit(0)).alias("words"), *sums)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  Parents with very many children are joined by broadcast."""
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_n"))
    many = max(1, nodes.count() // HOT)
    hot = F.broadcast(owners.filter(F.col("_n") > many))
    near, far = nodes.join(hot, "parent"), nodes.join(hot, "parent", "left_anti")
    return near.unionByName(far.join(owners.filter(F.col("_n") <= many), "parent", "left")).drop("_n")


def prefix_trie(rows: DataFrame) -> DataFrame:
    """The nodes of the conversations in ``rows``, as ``paths`` gives them (kept in a
    written table, since they are read twice).

    ``node`` and ``parent`` are keys; ``conv_id`` is the smallest member and, with
    ``depth``, names the node too; ``parent_conv_id`` is the parent's.  ``n_convs``
    members start with the node's turns; it has ``n_children`` and, in its subtree,
    ``n_leaves`` childless nodes.  ``saved_tokens`` are the words that a cache of the
    subtree's turns spares: each node's for all its members but one.
    """
    found = over_prefixes(rows, n_convs="count(*)", conv_id="min(conv_id)", deepest="max(n_turns)")
    chain = Window.partitionBy("conv_id").orderBy("depth")
    saved = (F.col("n_convs") - 1) * F.col("words")
    above = F.coalesce(F.sum("saved").over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = stage(found.withColumn("saved", saved).withColumn("above", above), rows.sparkSession, "trie-nodes")

    owned = found.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("deepest") == F.col("depth")).alias("leaves"))
    below = over_prefixes(rows.join(owned, "conv_id"), below="sum(saved)", n_leaves="sum(leaves)")
    parts = found.select("node", "parent", "conv_id", "depth", "n_convs", "above")
    parts = parts.unionByName(found.filter("parent is not null").select(F.col("parent").alias("node"), F.lit(1).alias("child")), True)
    parts = parts.unionByName(below.select("node", "below", "n_leaves"), True)
    nodes = parts.groupBy("node").agg(
        *(F.max(c).alias(c) for c in ("parent", "conv_id", "depth", "n_convs", "n_leaves")),
        F.count("child").alias("n_children"), (F.max("below") - F.max("above")).alias("saved_tokens"))
    return _with_parents(stage(nodes, rows.sparkSession, "trie"))


def end_digests(rows: DataFrame) -> DataFrame:
    """For each ``node`` at which conversations end, the SHA-256 (``ends_sha256``) of
    their ids in ascending order, joined by commas.

    Ids are joined in runs first; one task then hashes a node's runs one after the other.
    """
    ends = rows.filter("block = 0").groupBy(F.col("end").alias("node"), F.shiftright("conv_id", 10).alias("run"))
    runs = ends.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield pa.record_batch([[n for n, _ in done], [d for _, d in done]], schema=DIGESTS)
        if state:
            yield pa.record_batch([[node], [state.hexdigest()]], schema=DIGESTS)

    ordered = runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids")
    return ordered.mapInArrow(digest, "node string, ends_sha256 string")


DIGESTS = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])
