"""Removing lines that other documents already hold.

Documents pass in batches of ascending id. The keys of all lines seen so far
lie in sorted runs of line hashes; each batch is anti-joined with the runs,
keeps the lines that are new, and adds them as a run of its own. When enough
runs of a level have gathered, the next batch first merges them into one of the
next level, so a batch meets few runs however many came before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import documents, stored, utf8

#: Runs of one level that are merged into a run of the next.
FAN_IN = 3
#: Documents of a batch at most; there are at least so many batches.
BATCH, BATCHES = 50_000_000, 4
#: Where rows without an id stand: after all others.
LAST = 2 ** 63 - 1


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without outer white space and ASCII case.

    None for lines with fewer than ``min_chars`` code points.
    """
    line = line.strip().lower()
    if len(line) < min_chars or (
            len(line) < 4 * min_chars and len(line.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line)


class Runs:
    """Sorted runs of ``(key, owner)``, one row per key over all of them."""

    def __init__(self, fan_in: int = FAN_IN):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` whose key is in no run."""
        self.compact()
        for run in (r for level in self.levels for r in level):
            keys = keys.join(run.hint("merge"), "key", "left_anti")
        return keys

    def add(self, keys: DataFrame) -> DataFrame:
        """Store ``keys`` as a run and return it."""
        run = stored(keys.sortWithinPartitions("key"), "run")
        if not self.levels:
            self.levels.append([])
        self.levels[0].append(run)
        return run

    def compact(self) -> None:
        """Merge every full level into one run of the next."""
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan_in:
                merged = reduce(DataFrame.unionByName, runs)
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(stored(
                    merged.repartition("key").sortWithinPartitions("key"),
                    "merged_run"))
                self.levels[level] = []


def _keys(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, keys = [], []
            for owner, text in zip(batch.column(0).to_pylist(),
                                   batch.column(1)):
                found = {line_key(x, min_chars)
                         for x in text.as_py().split(b"\n")} - {None}
                keys += found
                owners += [owner] * len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners, pa.int64()), pa.array(keys, pa.binary())],
                ["owner", "key"])
    return run


def _without(min_chars: int, text_at: int):
    """Drop the lines whose keys stand in the last column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, drops = [], [], []
            for text, gone in zip(batch.column(text_at), batch.column(
                    batch.num_columns - 1)):
                text, gone = text.as_py() or "", gone.as_py()
                count, kept = text.count("\n") + 1, text
                dropped = 0
                if gone:
                    gone = set(gone)
                    rest = [x for x in text.encode().split(b"\n")
                            if line_key(x, min_chars) not in gone]
                    dropped = count - len(rest)
                    kept = b"\n".join(rest).decode()
                texts.append(kept)
                lines.append(count)
                drops.append(dropped)
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(lines, pa.int64()),
                 pa.array(drops, pa.int64())],
                [*batch.schema.names[:-1], "n_lines", "n_dropped"])
    return run


def dedup_lines(docs: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", min_chars: int = 10,
                batches: int | None = None, runs: Runs | None = None) -> DataFrame:
    """``docs`` with each repeated line kept in one document only.

    Lines are compared without outer white space and ASCII case. A line of at
    least ``min_chars`` code points that several documents hold stays where the
    id is smallest, every time it stands there, and goes everywhere else.

    The text column gets the remaining lines; ``n_lines`` (before) and
    ``n_dropped`` are added and replace columns of these names. NULL text
    counts as one empty line and comes back empty. Rows with the same id are
    one document; rows without an id come last and count as one document.
    Pass ``runs`` to keep what was seen for documents with higher ids. The
    number of ``batches`` grows with that of the documents.
    """
    batches = batches or max(BATCHES, math.ceil(docs.count() / BATCH))
    runs = runs or Runs()
    docs = docs.drop("n_lines", "n_dropped")
    owner = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST))
    cuts = docs.agg(F.percentile_approx(
        owner, [i / batches for i in range(batches)], 1000)).first()[0] or [0]
    batch = sum(((F.col("owner") > c).cast("int") for c in cuts[1:]),
                F.lit(0))
    marks = stored(docs.select(owner.alias("owner"), utf8(text_col))
                   .mapInArrow(_keys(min_chars), "owner long, key binary")
                   .withColumn("batch", batch), "line_keys")
    gone = None
    for i in range(batches):
        mine = marks.where(F.col("batch") == i).select("key", "owner")
        first = mine.groupBy("key").agg(F.min("owner").alias("owner"))
        own = runs.add(runs.unseen(first)).withColumnRenamed("owner", "first")
        repeats = (mine.join(own, "key", "left")
                   .where("first is null or first <> owner")
                   .select("owner", "key"))
        gone = repeats if gone is None else gone.unionByName(repeats)
    gone = (gone.groupBy("owner").agg(F.collect_set("key").alias("keys"))
            .select(F.col("owner").alias("__owner"),
                    F.col("keys").alias("__keys")))
    schema = T.StructType([
        *(f if f.name != text_col else T.StructField(text_col, T.StringType())
          for f in docs.schema),
        T.StructField("n_lines", T.LongType()),
        T.StructField("n_dropped", T.LongType())])
    return (docs.withColumn("__owner", owner).join(gone, "__owner", "left")
            .drop("__owner")
            .mapInArrow(_without(min_chars, docs.columns.index(text_col)),
                        schema))


def corpus_without_repeated_lines(spark: SparkSession,
                                  data_dir: str) -> DataFrame:
    """Per document: lines, dropped lines, and a digest of the kept text."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
