"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


#: Tasks that the links of one centre are dealt to.
SALTS = 16


def _with_least(links: DataFrame) -> DataFrame:
    """Each link ``(u, v)`` with the least of ``u`` and all its partners."""
    least = (links.groupBy("u").agg(F.min("v").alias("m"))
             .select("u", F.least("u", "m").alias("m"), F.explode(F.array(
                 *map(F.lit, range(SALTS)))).alias("salt")))
    salt = F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int")
    return links.withColumn("salt", salt).join(least, ["u", "salt"]).drop("salt")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(u, v)``.

    ``component`` is the smallest node reachable. Links are undirected;
    loops and repeats are harmless, NULL ends are ignored. Only minima are
    grouped, and the links of a centre with very many partners are dealt to
    several tasks; each round is stored.
    """
    links = stored(links.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")),
        "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"),
                                              F.col("u").alias("v")))
        large = (_with_least(both).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = stored(large.where("u <> v").distinct(), "large_star")
        small = _with_least(large)
        small = (small.select(F.explode(F.array("u", "v")).alias("u"),
                              F.col("m").alias("v"))
                 .where("u <> v").distinct())
        links = stored(small, "small_star")
        was, state = state, links.agg(
            F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
            F.count_distinct("u")).first()
        if state == was or state[0] == 0:
            return links.select(F.col("u").alias("node"),
                                F.col("v").alias("component"))
