"""Approximate nearest neighbours by inner product.

A forest of random-projection trees is fitted on a bounded sample and every
vector is indexed in it. A query visits the leaves that one priority queue over
all trees finds most promising, and the vectors there are ranked exactly. How
many leaves that takes depends on the data, so it is measured on the sample
against brute force before the search.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import sampled, stored
from strata.llm.forest import Forest

#: Vectors that the forest is fitted and measured on, about.
SAMPLE = 8_192
TREES = 4
#: Vectors of a leaf, and queries, that meet in one group (about).
LEAF, BLOCK = 4_096, 8_192
#: Recall on the sample that the number of visits is chosen for.
RECALL = 0.95


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(
        float).reshape(len(column), -1)


def raised(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Points whose distance order is the order of inner products.

    One more coordinate brings every candidate to the length ``longest``;
    queries are scaled to it.
    """
    length = np.linalg.norm(vectors, axis=1)
    if query:
        return np.c_[vectors * (longest / length)[:, None], 0 * length]
    return np.c_[vectors, np.sqrt(np.maximum(longest ** 2 - length ** 2, 0))]


def visits_needed(forest: Forest, sample: np.ndarray, longest: float, k: int,
                  recall: float, queries: int = 200) -> int:
    """Leaves to visit so that ``recall`` of the ``k`` nearest are met."""
    ask = sample[:queries]
    scores = ask @ sample.T
    scores[np.arange(len(ask)), np.arange(len(ask))] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    homes = forest.leaves(raised(sample, longest, False))
    every = homes.shape[1] << forest.depth
    when = []
    for q, near in zip(raised(ask, longest, True), best):
        turn = {leaf: i for i, leaf in enumerate(forest.search(q, every))}
        when += [min(turn[t, leaf] for t, leaf in enumerate(homes[i]))
                 for i in near]
    return int(np.quantile(when, recall, method="higher")) + 1 if when else 1


def usable(vector: str) -> Column:
    """True for vectors that are finite, complete and not zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20,
            id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = RECALL, trees: int = TREES,
            seed: int = 5) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` with ``is_query``.

    Returns ``query_id, rank`` (from 1) ``, vec_id, score``: the inner product
    in double precision, ties to the smaller id. A row is never its own
    neighbour. Vectors that are NULL, zero or hold NULL or non-finite numbers
    take no part, nor do rows without an id or vectors of another length than
    most. Equal vectors are indexed once and all returned. Repeated rows of an
    id count once. Other columns are ignored.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                           F.col(vector_col).cast("array<double>").alias("v"),
                           is_query.alias("asks"))
            .where(usable("v") & F.col("vec_id").isNotNull()))
    width = (rows.groupBy(F.size("v").alias("n")).count()
             .orderBy(F.desc("count"), "n").first())
    if width is None:
        return rows.select(F.col("vec_id").alias("query_id"),
                           F.lit(1).alias("rank"), "vec_id",
                           F.lit(0.0).alias("score"))
    rows = stored(rows.where(F.size("v") == width["n"]), "vectors")

    # Equal vectors share a node; of each, k + 1 ids can be among k nearest.
    nodes = stored(rows.groupBy("v").agg(
        F.min("vec_id").alias("node"), F.max("asks").alias("asks"),
        F.count("*").alias("n")), "nodes")
    total, asking, square, repeats = nodes.agg(
        F.count("*"), F.sum(F.col("asks").cast("int")),
        F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)),
        F.max("n")).first()
    longest = math.sqrt(square)
    sample = matrix(sampled(nodes, SAMPLE, "node").select("node", "v")
                    .toArrow().sort_by("node")["v"])
    depth = min(max(math.ceil(math.log2(total / LEAF)), 1), 10)
    forest = Forest(raised(sample, longest, False), trees, depth, seed)
    visits = visits_needed(forest, sample, longest, k, recall)
    # Beyond the deepest tree, leaves and queries meet in blocks.
    leaf_parts = math.ceil(total / (LEAF << depth))
    query_parts = math.ceil((asking or 0) / BLOCK) or 1
    shared = nodes.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("array<long>")
    def homes(v):
        found = shared.value.leaves(raised(np.stack(v), longest, False))
        return pd.Series((found + (np.arange(trees) << 32)).tolist())

    @F.pandas_udf("array<long>")
    def path(v):
        return pd.Series([[leaf + (t << 32) for t, leaf
                         in shared.value.search(q, visits)]
                        for q in raised(np.stack(v), longest, True)])

    def spread(frame, leaves, own, other):
        """Rows by leaf, own part and each part of the other side."""
        return (frame.withColumn("leaf", F.explode(leaves))
                .withColumn("mine", F.pmod(F.xxhash64("node"), F.lit(own)))
                .withColumn("theirs", F.explode(F.sequence(
                    F.lit(0), F.lit(other - 1)))))

    index = spread(nodes.select("node", "v"), homes("v"), leaf_parts,
                   query_parts).selectExpr(
        "leaf", "mine as part", "cast(theirs as long) as block", "node", "v")
    ask = spread(nodes.where("asks").select("node", "v"), path("v"),
                 query_parts, leaf_parts).selectExpr(
        "leaf", "cast(theirs as long) as part", "mine as block", "node", "v")

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        query, found, score = _best(left, right, k + 1)
        return pa.table({"query": query, "near": [
            [{"far": -s, "node": n} for s, n in zip(a, b)]
            for a, b in zip(score, found)]}, pa.schema(
                [("query", pa.int64()), ("near", pa.list_(pa.struct(
                    [("far", pa.float64()), ("node", pa.int64())])))]))

    key = ["leaf", "part", "block"]
    found = ask.groupBy(key).cogroup(index.groupBy(key)).applyInArrow(
        rank, "query long, near array<struct<far: double, node: long>>")
    found = stored(closest(found, k + 1), "found")

    ids = rows.select("v", "vec_id", "asks").distinct()
    of = Window.partitionBy("v").orderBy("vec_id")
    first = ids.withColumn("at", F.row_number().over(of)).where(
        F.col("at") <= k + 1)
    if repeats == 1:
        members = queries = nodes.select("node", F.col("node").alias("vec_id"),
                                         "asks")
    else:
        members = first.join(nodes.select("v", "node"), "v").select(
            "node", "vec_id")
        queries = ids.join(nodes.select("v", "node"), "v").select(
            "node", "vec_id", "asks")
    best = Window.partitionBy("query_id").orderBy("far", "vec_id")
    return (queries.where("asks")
            .select(F.col("node").alias("query"),
                    F.col("vec_id").alias("query_id"))
            .join(found, "query").join(members.select("node", "vec_id"), "node")
            .where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", (-F.col("far"))
                    .alias("score")))


def closest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest nodes of each query, from its finds in all leaves.

    Several trees find the same nodes. Sorted, equal finds stand side by side, so
    each need only be compared with the one before it.
    """
    finds = found.groupBy("query").agg(
        F.sort_array(F.flatten(F.collect_list("near"))).alias("finds"))
    near = F.filter("finds", lambda find, i: (i == 0)
                    | (find != F.get("finds", i - 1)))
    return finds.select("query", F.inline(F.slice(near, 1, k)))


def _best(ask: pa.Table, index: pa.Table, k: int) -> tuple:
    """For each query of a group its ``k`` best of the leaf, with scores."""
    if not len(ask) or not len(index):
        return [], [], []
    q, v = matrix(ask["v"]), matrix(index["v"])
    nodes = index["node"].to_numpy()
    order = np.argsort(nodes)
    v, nodes = v[order], nodes[order]
    found, score = [], []
    for i in range(0, len(q), 512):
        part = q[i:i + 512]
        near = part @ v.T
        if len(v) > k:
            at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        else:
            at = np.broadcast_to(np.arange(len(v)), near.shape)
        # Summed pair by pair, a score is the same in whatever leaf.
        found.append(nodes[at])
        score.append((part[:, None, :] * v[at]).sum(axis=2))
    return (ask["node"].to_numpy(), np.concatenate(found).tolist(),
            np.concatenate(score).tolist())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 20 == 0)
