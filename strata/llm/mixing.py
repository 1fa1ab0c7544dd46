"""Mixing sources to target weights, exactly and without a global shuffle.

Each source is dealt into blocks by a hash of its rows. How many blocks a
source gives is fixed by its target, and a splitting tree hands these quotas
down to the output shards: at every node the left half draws its blocks
without replacement, source by source, so the numbers follow the multivariate
hypergeometric distribution and always add up. Each shard then takes the next
blocks of every source in a permuted order and shuffles its own rows.

Everything is built-in functions over small tables; documents are read twice
and, unless the table of blocks is large, never shuffled before they are
written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import SPACE, documents, stored

WEIGHTS = (5.0, 2.0, 1.0)
#: Blocks that a source is dealt into. A target is met to about half a block.
BLOCKS = 1024
#: Rows of the table of blocks up to which it is broadcast (about 100 bytes
#: each); beyond that, documents are shuffled to it.
BROADCAST_ROWS = 200_000


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")),
                      F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
            most: float = 3.0) -> DataFrame:
    """``sizes(source, source_size)`` with a ``target`` for each source.

    Sources in code point order, NULL last, take the weights in turn and share
    the sum of all sizes. A target stops at ``most`` times its source's size;
    the excess goes to the others by weight until none is above. That is the
    level L at which the sum of ``min(most * size, L * weight)`` is the whole.
    """
    every = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(every.orderBy(F.col("source").isNull(),
                                             "source"))
    cap, weight = F.col("cap"), F.col("weight")
    full = every.orderBy(cap / weight, "cap", "source").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = F.sum("source_size").over(every)
    level = ((whole - F.coalesce(F.sum("cap").over(full), F.lit(0.0)))
             / (F.sum("weight").over(every)
                - F.coalesce(F.sum("weight").over(full), F.lit(0.0))))
    # With the k sources that fill up first held at their caps, the others share
    # the rest at some level; no k gives more than the true level.
    return (sizes.withColumn("weight", F.element_at(
                F.array(*map(F.lit, weights)), (rank - 1) % len(weights) + 1))
            .withColumn("cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("level", level)
            .withColumn("target", F.least(
                cap, F.max("level").over(every) * weight))
            .drop("weight", "cap", "level"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series past 8 and by the product below."""
    x = n + F.lit(9.0)
    tail = reduce(lambda a, i: a * (n + F.lit(float(i))), range(2, 9),
                  n + F.lit(1.0))
    return ((x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x)
            - 1 / (360 * x * x * x) - F.log(tail))


def hypergeometric(wanted: Column, drawn: Column, total: Column,
                   chance: Column) -> Column:
    """How many of ``drawn`` from ``total`` are among the ``wanted``.

    Inverse distribution function at ``chance``, over all counts within ten
    standard deviations of the mean; the rest weighs less than rounding.
    """
    mean = wanted * drawn / total
    reach = 10 * F.sqrt(mean * (1 - wanted / total)) + 10
    low = F.greatest(F.lit(0), drawn + wanted - total,
                     F.floor(mean - reach)).cast("long")
    high = F.least(wanted, drawn, F.ceil(mean + reach)).cast("long")
    others = total - wanted - drawn

    def step(state: Column, k: Column) -> Column:
        return let(state["sum"] + state["share"], lambda upto: F.struct(
            (state["share"] * (wanted - k) * (drawn - k)
             / ((k + 1) * (others + k + 1))).alias("share"),
            upto.alias("sum"),
            (state["k"] + (upto < chance).cast("long")).alias("k")))

    def choose(low: Column) -> Column:
        # The logarithm of the share of ``low``; each share follows from the
        # one before.
        terms = F.array(total - wanted, wanted, drawn, total - drawn, total,
                        low, wanted - low, drawn - low, others + low)
        sign = F.array(*map(F.lit, [1.0] * 4 + [-1.0] * 5))
        first = F.aggregate(F.zip_with(terms, sign, lambda n, s:
                                       s * log_factorial(n)),
                            F.lit(0.0), lambda a, x: a + x)
        start = F.struct(F.exp(first).alias("share"), F.lit(0.0).alias("sum"),
                         low.alias("k"))
        return F.aggregate(F.sequence(low, high), start, step,
                           lambda state: F.least(state["k"], high))

    return let(low, choose)


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """``quotas(source, n)`` split over ``2 ** levels`` shards.

    Returns ``source, shard, n``. One row holds a node of the tree: the
    quotas of all sources there, in one array.
    """
    node = quotas.agg(F.sort_array(F.collect_list(F.struct("source", "n")))
                      .alias("q")).select(F.lit(0).cast("long").alias("shard"),
                                          "q")
    for level in range(levels):
        total = F.aggregate("q", F.lit(0).cast("long"), lambda a, x: a + x["n"])

        def draw(state: Column, x: Column) -> Column:
            chance = (F.shiftrightunsigned(F.xxhash64(
                F.lit(seed), F.lit(level), "shard", x["source"]), 11)
                / F.lit(2.0 ** 53))
            taken = F.when(state["total"] > 0, hypergeometric(
                x["n"], state["half"], state["total"], chance)).otherwise(
                    F.lit(0).cast("long"))
            return let(taken, lambda n: F.struct(
                (state["total"] - x["n"]).alias("total"),
                (state["half"] - n).alias("half"),
                F.concat(state["left"], F.array(n)).alias("left")))

        start = F.struct("total", F.floor(F.col("total") / 2).alias("half"),
                         F.array().cast("array<bigint>").alias("left"))
        node = stored(node.withColumn("total", total).withColumn(
            "left", F.aggregate("q", start, draw, lambda s: s["left"])),
            f"split_{level}")
        sides = F.array(
            F.struct((2 * F.col("shard")).alias("shard"), F.zip_with(
                "q", "left", lambda x, n: F.struct(
                    x["source"].alias("source"), n.alias("n"))).alias("q")),
            F.struct((2 * F.col("shard") + 1).alias("shard"), F.zip_with(
                "q", "left", lambda x, n: F.struct(
                    x["source"].alias("source"),
                    (x["n"] - n).alias("n"))).alias("q")))
        node = node.select(F.explode(sides).alias("s")).select("s.*")
    return node.select("shard", F.inline("q"))


def chosen(dealt: str, share: Column, blocks: int) -> Column:
    """``block, again`` for each of a source's blocks: whether the share has it.

    ``dealt`` holds ``words, block``, largest first. A block is chosen if that
    brings the words chosen so far nearer to their share, so smaller blocks make
    up for what larger ones leave over or missing. Blocks without words are
    chosen by number.
    """
    def step(state: Column, x: Column) -> Column:
        upto = state["upto"] + x["words"]
        takes = F.when(x["words"] > 0, state["taken"] + x["words"] / 2
                       <= share * upto).otherwise(x["block"] < share * blocks)
        return let(takes, lambda again: F.struct(
            upto.alias("upto"),
            (state["taken"] + F.when(again, x["words"]).otherwise(0))
            .alias("taken"),
            F.concat(state["list"], F.array(F.struct(
                x["block"].alias("block"), again.alias("again"))))
            .alias("list")))

    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("upto"), zero.alias("taken"), F.array().cast(
        "array<struct<block:bigint,again:boolean>>").alias("list"))
    return F.aggregate(dealt, start, step, lambda state: state["list"])


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
        most: int = 3, levels: int = 4, seed: int = 17,
        blocks: int = BLOCKS) -> DataFrame:
    """``docs`` with the shards that each document goes to.

    Adds ``size`` (words), ``source_size``, ``target`` and ``shards``: one
    shard for each time the mix takes the document, none if it leaves it out,
    never more than ``most``. Columns with these names are replaced.

    A source's words come to its target up to part of one of its small blocks, or
    of a document where a block holds one. Rows without a source form the last source. Rows
    with the same id share their shards; rows without an id count as the same
    id. Reruns give the same shards.
    """
    docs = docs.drop("size", "source_size", "target", "shards")
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(blocks))
    docs = (docs.withColumn("size", word_count(F.col(text_col)))
            .withColumn("__block", block))
    dealt = stored(docs.groupBy(F.col(source_col).alias("source"),
                                F.col("__block").alias("block"))
                   .agg(F.sum("size").alias("words")), "blocks")
    aims = targets(dealt.groupBy("source").agg(
        F.sum("words").alias("source_size")), weights, most)

    # Whole passes over the source, then a share of its blocks.
    passes = F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    share = F.when(F.col("source_size") > 0, F.col("target")
                   / F.col("source_size") - F.col("passes")).otherwise(1.0)
    dealt = (dealt.join(aims, dealt.source.eqNullSafe(aims.source))
             .drop(aims.source).groupBy("source", "source_size", "target")
             .agg(F.sort_array(F.collect_list(F.struct("words", "block")),
                               asc=False).alias("of"))
             .withColumn("passes", passes).withColumn("share", share)
             .select("source", "source_size", "target", "passes",
                     F.inline(chosen("of", F.col("share"), blocks)))
             .withColumn("takes", F.least(F.lit(most), F.col("passes")
                                          + F.col("again").cast("int"))))
    dealt = stored(dealt, "takes")

    # Every taking of a block is one draw, in a permuted order by source.
    draws = (dealt.where("takes > 0")
             .withColumn("copy", F.explode(F.sequence(F.lit(1),
                                                      F.col("takes").cast("int"))))
             .withColumn("place", F.row_number().over(
                 Window.partitionBy("source").orderBy(
                     F.xxhash64(F.lit(seed), "copy", "block"), "copy",
                     "block"))))
    quotas = split_quotas(draws.groupBy("source").agg(
        F.count("*").alias("n")), levels, seed)
    upto = F.sum("n").over(Window.partitionBy("source").orderBy("shard"))
    quotas = (quotas.withColumn("upto", upto).where("n > 0")
              .select(F.col("source").alias("of"), "shard", F.explode(
                  F.sequence(F.col("upto") - F.col("n") + 1, "upto"))
                  .alias("at")))
    shards = (draws.join(quotas, F.col("source").eqNullSafe(F.col("of"))
                         & (F.col("place") == F.col("at")))
              .groupBy("source", "block")
              .agg(F.sort_array(F.collect_list("shard")).alias("shards")))
    plan = stored(
        dealt.select(F.col("source").alias("__source"),
                     F.col("block").alias("__of"), "source_size", "target")
        .join(shards, F.col("__source").eqNullSafe(F.col("source"))
              & (F.col("__of") == F.col("block")), "left")
        .select("__source", "__of", "source_size", "target",
                F.coalesce("shards", F.array().cast("array<bigint>"))
                .alias("shards")), "plan")
    if plan.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    return docs.join(plan, F.col(source_col).eqNullSafe(F.col("__source"))
                     & (F.col("__block") == F.col("__of"))).drop(
                         "__source", "__of", "__block")


def mixed_rows(mixed: DataFrame, columns: list[str],
               id_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """One row for each time a document is taken, shuffled within its shard.

    Rows of a shard lie together, so a partitioned write gives shard files.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_col), "__copy")
    return (mixed.select("*", F.posexplode("shards").alias("__copy", "__shard"))
            .repartitionByRange("__shard", order)
            .sortWithinPartitions("__shard", order).select(columns))


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, against its target."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source")
    return mix(docs).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.size("shards")).alias("taken"))
