"""Importance resampling against plain Python, and on odd rows."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import resampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs, target, run, percent, least):
    """The same by the book: one Python list for each text."""
    def found(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = WORD.findall(text)
        return len(words), [
            crc32(" ".join(words[i:i + n]).encode()) % 10000
            for n in range(1, run + 1) for i in range(len(words) - n + 1)]
    rows = {i: found(t) for i, t in docs}
    s = Counter(b for _, f in rows.values() for b in f)
    t = Counter(b for text in target for b in found(text)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + 10000)
                                       / ((s[b] + 1) * (T + 10000))))
            for b in range(10000)]
    out = {}
    for i, (words, f) in rows.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        out[i] = [len(f), weight, weight + noise, None]
    able = sorted((i for i in rows if rows[i][0] >= least),
                  key=lambda i: (-out[i][2], i))
    for n, i in enumerate(able[:len(able) * percent // 100]):
        out[i][3] = n + 1
    return out


@pytest.mark.parametrize("run, percent", [(1, 10), (3, 35)])
def test_matches_plain_python(spark, small, odd_docs, run, percent):
    docs = (spark.read.parquet(f"{small}/documents.parquet")
            .selectExpr("doc_id + 1000 AS doc_id", "text")
            .unionByName(odd_docs.select("doc_id", "text")))
    target = spark.read.parquet(f"{small}/benchmark.parquet")
    got = resampling.resample(docs, target, run=run, percent=percent).collect()
    want = plain([tuple(r) for r in docs.collect()],
                 [r.text for r in target.collect()], run, percent, 20)
    assert {r.doc_id: list(r)[1:] for r in got} == want


def test_kth_key_with_ties(spark):
    rng = np.random.default_rng(4)
    # A third of the keys are equal.
    values = [5 if i % 3 else int(v) for i, v in enumerate(
        rng.integers(-50, 5000, 3000))]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    key = F.struct("v", (F.col("v") % 2).alias("w"))
    for k in (1, 2, 700, 1500, 2999, 3000):
        want = sorted(values)[k - 1]
        assert resampling.kth(rows, key, k, pivots=4)[0] == want
    assert resampling.kth(rows, key, 3001) is None
    assert resampling.kth(rows.limit(0), key, 1) is None


def test_odd_tables(spark, odd_docs, no_docs):
    assert resampling.resample(no_docs, odd_docs).count() == 0
    # Twenty rows of one document: exactly half are drawn.
    same = spark.createDataFrame([(None, "a " * 30)] * 20,
                                 "doc_id long, text string")
    got = resampling.resample(same, no_docs, percent=50).collect()
    assert sorted(r.rank for r in got if r.rank) == list(range(1, 11))
    assert len(got) == 20
