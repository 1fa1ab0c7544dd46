import pytest
from pyspark.sql import functions as F

from strata.llm.mixing import hypergeometric, mix, mixed_rows, targets


def slow_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, cap, share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, target = set(), {}
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / free
                  for s in names}
        above = {s for s in names if target[s] > most * sizes[s] + 1e-9}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 500, "c": 30, None: 7},
    {"a": 5}, {"a": 0, "b": 4, "é": 9, "z": 1000, "Z": 3}])
def test_targets_share_the_whole(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()),
                                  "source string, source_size long")
    got = {r.source: r.target for r in targets(table).collect()}
    assert got == pytest.approx(slow_targets(sizes))


def test_draws_follow_the_hypergeometric_distribution(spark):
    n = 4000
    rows = spark.range(n).select(hypergeometric(
        F.lit(6), F.lit(10), F.lit(20), (F.col("id") + 0.5) / n).alias("k"))
    got = {r.k: r["count"] / n for r in rows.groupBy("k").count().collect()}
    from math import comb
    want = {k: comb(6, k) * comb(14, 10 - k) / comb(20, 10) for k in range(7)}
    assert got == pytest.approx(want, abs=1e-3)


def test_mix_meets_targets_and_splits_evenly(spark):
    rows = [(i, "w " * (1 + i % 9), "big" if i % 3 else f"s{i % 4}")
            for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix(docs).cache()
    by = (mixed.groupBy("source").agg(
        F.sum(F.col("size") * F.size("shards")).alias("taken"),
        F.first("target").alias("target"), F.max(F.size("shards")).alias("most")))
    for r in by.collect():
        assert r.taken == pytest.approx(r.target, rel=0.02) and r.most <= 3
    again = {r.doc_id: r.shards for r in mix(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.shards for r in mixed.collect()}
    out = mixed_rows(mixed, ["doc_id"])
    assert out.count() == mixed.agg(F.sum(F.size("shards"))).first()[0]
    blocks = mixed.select(F.explode("shards").alias("s")).groupBy("s").count()
    assert len(sizes := [r["count"] for r in blocks.collect()]) == 16
    assert max(sizes) < 2 * min(sizes)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_one_very_long_document_does_not_spoil_the_target(spark, seed):
    rows = [(i, "w " * 100, "a") for i in range(600)] + [
        (600, "w " * 40_000, "a")]
    rows += [(i, "w " * 100, "b") for i in range(1000, 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix(docs, weights=(0.182, 0.818), seed=seed).groupBy("source").agg(
        F.sum(F.col("size") * F.size("shards")).alias("taken"),
        F.first("target").alias("target")).collect()
    assert len(got) == 2
    for r in got:
        assert r.taken == pytest.approx(r.target, rel=0.01)


def test_texts_without_words_stay_within_the_limit(spark):
    rows = [(i, "" if i < 50 else "w", "a") for i in range(60)]
    rows += [(i, "w " * 50, "b") for i in range(60, 100)]
    got = mix(spark.createDataFrame(
        rows, "doc_id long, text string, source string")).collect()
    assert max(len(r.shards) for r in got) == 3


def test_odd_documents(odd_docs, no_docs):
    got = {r.doc_id: r for r in mix(odd_docs).collect()}
    assert len(got) == odd_docs.count() and got[1].size == got[2].size == 0
    assert got[10].size == 50_000 and len(got[10].shards) <= 3
    assert mix(no_docs).count() == 0
