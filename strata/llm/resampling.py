"""Draw the documents that look most like a target text collection.

A document's weight is the mean, over its words and runs of words, of how much
more common each is in the target than in the corpus (hashed importance
weights). Weight plus noise that depends on the document's id alone gives a
score, and the highest scores are a sample without replacement that follows the
weights.

Which scores are drawn is decided without sorting the corpus: random rows serve
as pivots, exact counts of the rows between them tell where the last drawn row
lies, and the search goes on between its two pivots. Only the drawn rows are
sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, stored, utf8
from strata.operators.numbering import numbered

#: Classes that features are counted in, by their hash.
BUCKETS = 10_000
#: Features are runs of 1 to so many words.
RUN = 1
#: Documents with fewer words are never drawn; share drawn of the others, in
#: percent; seed of the noise.
LEAST_WORDS, PERCENT, SEED = 20, 10, 2024
#: Pivots of one round. The rows left shrink about so many times each round.
PIVOTS = 64
#: Distinct features that a task remembers the class of before it starts anew.
REMEMBERED = 1 << 18

_UPPER = bytes(range(65, 91))
_KEPT = {*range(48, 58), *range(97, 123), *range(128, 256)}
#: Upper case to lower case; all but letters, digits and non-ASCII to spaces.
_WORDS = bytes(b + 32 if b in _UPPER else b if b in _KEPT else 32
               for b in range(256))


class Classes(dict):
    """The class of each feature, computed when first asked for."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = found = crc32(feature) % self.buckets
        return found


def features(text: bytes, run: int, classes: Classes
             ) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the class of each of its features."""
    words = text.translate(_WORDS).split()
    runs = [words] + [map(b" ".join, zip(*(words[i:] for i in range(n))))
                      for n in range(2, run + 1)]
    return len(words), np.fromiter(
        map(classes.__getitem__, chain.from_iterable(runs)), np.int64)


def bucket_counts(texts: DataFrame, text_col: str = "text", run: int = RUN,
                  buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, total = Classes(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features(text.as_py(), run, classes)[1],
                                     minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])],
                                         ["bucket", "n"])

    # One row for each class
    found = (texts.select(utf8(text_col).alias("text"))
             .mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio, in thousandths, of each class's shares of target and corpus."""
    size = len(corpus)
    every, wanted = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(
        (t + 1) * (every + size) / ((s + 1) * (wanted + size))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, from the id alone."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scores(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id",
           text_col: str = "text", run: int = RUN, seed: int = SEED
           ) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = Classes(len(gain))
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns):
                words, found = features(text.as_py(), run, classes)
                weight = int(gain[found].sum()) // max(len(found), 1)
                rows.append((words, len(found), weight,
                             weight + noise(doc_id.as_py(), seed)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64())
                                    for c in zip(*rows))],
                ["doc_id", "n_words", "n_features", "weight", "score"]
            ) if rows else batch.slice(0, 0)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       utf8(text_col).alias("text")).mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, "
               "score long")


def kth(rows: DataFrame, key: Column, k: int, pivots: int = PIVOTS
        ) -> tuple | None:
    """The ``k``-th smallest ``key`` (from 1), a struct without NULLs.

    None if there are fewer rows. Each round takes ``pivots`` random keys and
    counts the rows below, at and between them exactly.
    """
    rows, seed = rows.select(key.alias("key")), 0
    while True:
        seed += 1
        marks = sorted({tuple(r.key) for r in rows.orderBy(
            F.xxhash64("key", F.lit(seed))).limit(pivots).collect()})
        if not marks:
            return None
        field = rows.schema["key"].dataType
        lits = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                           for v, f in zip(m, field)]) for m in marks]
        # Of each row, twice the marks below it, and one more if it is a mark.
        place = sum(((F.col("key") > m).cast("int")
                     + (F.col("key") >= m).cast("int") for m in lits[1:]),
                    (F.col("key") > lits[0]).cast("int")
                    + (F.col("key") >= lits[0]).cast("int"))
        counts = dict(rows.groupBy(place.alias("p")).count().collect())
        for p in sorted(counts):
            if k <= counts[p]:
                break
            k -= counts[p]
        else:
            return None
        if p % 2:
            return marks[p // 2]
        if p:
            rows = rows.where(F.col("key") > lits[p // 2 - 1])
        if p // 2 < len(marks):
            rows = rows.where(F.col("key") < lits[p // 2])


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id",
             text_col: str = "text", target_col: str = "text",
             percent: int = PERCENT, least_words: int = LEAST_WORDS,
             run: int = RUN, buckets: int = BUCKETS, seed: int = SEED
             ) -> DataFrame:
    """Score every document, and rank those drawn for the target's likeness.

    Returns ``doc_id, n_features, weight, score, rank``, one row per input row.
    Of the documents with ``least_words`` or more, ``percent`` in a hundred
    (rounded down) with the highest scores are drawn, ties going to the smaller
    id; ``rank`` counts them from 1 and is NULL for all others. NULL counts as
    an empty text, which has no features and weight 0. Rows without an id are
    scored but come last among ties. Repeated rows are drawn one by one. With an
    empty target all weights come from the corpus alone; an empty table gives no
    rows. Other columns are ignored.
    """
    count = partial(bucket_counts, run=run, buckets=buckets)
    gain = gains(count(docs, text_col), count(target, target_col))
    rows = stored(scores(docs, gain, id_col, text_col, run, seed), "scores")
    able = F.col("n_words") >= least_words
    last = F.lit((1 << 63) - 1)
    key = F.struct((-F.col("score")).alias("score"),
                   F.coalesce("doc_id", last).alias("doc_id"))
    k = rows.where(able).count() * percent // 100
    bound = kth(rows.where(able), key, k) if k else None
    columns = ["doc_id", "n_features", "weight", "score"]
    if bound is None:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = able & (key <= F.struct(*[F.lit(v).cast("long") for v in bound]))
    # Rows that repeat the last key may be more than are drawn.
    ranked = numbered(rows.where(drawn), [F.desc("score"),
                                          F.coalesce("doc_id", last)], "rank")
    return (ranked.select(*columns, F.when(F.col("rank") <= k, F.col("rank"))
                          .alias("rank"))
            .unionByName(rows.where(~drawn).select(
                *columns, F.lit(None).cast("long").alias("rank"))))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that is most like the benchmark's texts."""
    return resample(documents(spark, data_dir), spark.read.parquet(
        f"{data_dir.rstrip('/')}/benchmark.parquet"))
