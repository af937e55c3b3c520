"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``) between long node ids: each linked node with the
    id of its component (``node``, ``root``).

    In every round each node joins the neighbour of smallest seeded hash, or
    stays if its own is smaller; links are renamed to those neighbours and
    merged.  The seed changes by round, so even a long chain loses a constant
    share of its nodes each time.  Rounds are written to the shared folder, and
    every aggregate combines before its shuffle, so a hub is no hot group.
    """
    spark = links.sparkSession
    links = stage(links.filter("a <> b").distinct(), spark, "links")
    roots = None
    for seed in range(1, 1000):
        if links.isEmpty():
            break
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(F.lit(seed), c).alias("h"), F.col(c).alias("id"))
        chosen = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("best"))
        chosen = chosen.select("node", F.least("best", order("node"))["id"].alias("next"))
        chosen = stage(chosen, spark, "contraction")
        if roots is None:
            roots = chosen.withColumnRenamed("next", "root")
        else:
            renamed = chosen.withColumnRenamed("node", "root")
            roots = roots.join(renamed, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        roots = stage(roots, spark, "roots")
        for side in ("a", "b"):
            links = links.join(chosen.withColumnRenamed("node", side), side).drop(side).withColumnRenamed("next", side)
        links = stage(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .filter("a <> b").distinct(), spark, "links")
    else:
        raise RuntimeError("the links still connect different nodes after 999 rounds")
    return roots if roots is not None else links.toDF("node", "root")
