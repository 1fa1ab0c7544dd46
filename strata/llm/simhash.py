"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority vote of that bit
over the hashes of the document's word shingles. Documents whose fingerprints
differ in a few bits are linked, and linked documents form groups.

The comparison is exact. Two fingerprints within ``max_bits`` agree wholly in
one of ``max_bits + 1`` slices of their bits, so fingerprints meet by slice.
Those that meet are compared tile against tile with exclusive-or and bit
counts; tiles are in order of population count, and pairs of tiles whose
counts lie further apart than the radius are never formed. A slice value that very
many fingerprints share is cut into tiles that are compared in separate groups
of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import documents, stored, utf8
from strata.llm.components import components

#: Fingerprints that one tile holds at most (about); a group holds two tiles.
TILE = 4096
#: Bytes of a text whose shingles are in memory at once, about.
PIECE = 1 << 20
SPACES = re.compile(rb"[\x20\x09-\x0D]")
#: Side of the blocks that are compared in memory at once.
BLOCK = 1024


def shingles(text: bytes, words: int, piece: int = PIECE
             ) -> Iterator[list[bytes]]:
    """Runs of ``words`` words, in lists for about ``piece`` bytes of text.

    A text with fewer words is one run; one without words gives none.
    """
    held, at, whole = [], 0, True
    while at < len(text):
        gap = SPACES.search(text, at + piece)
        end = gap.start() if gap else len(text)
        held += text[at:end].lower().split()
        at = end
        if len(held) >= words:
            whole = False
            yield list(map(b" ".join, zip(*(held[i:] for i in range(words)))))
            held = held[len(held) - words + 1:]
    if whole and held:
        yield [b" ".join(held)]


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of one text; 0 if it has no word."""
    digest = xxhash.xxh64_intdigest
    votes, total = np.zeros(64, np.int64), 0
    for some in shingles(text, words):
        hashes = np.array([digest(s, 42) for s in some], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(some)
    return int(np.packbits(2 * votes > total, bitorder="little")
               .view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", words: int = 4) -> DataFrame:
    """``(doc_id, bits)``: one row per input row; NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bits, pa.int64())],
                ["doc_id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       utf8(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after uniting the sets of ``a[i]`` and ``b[i]`` for every i."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def compare(bits: np.ndarray, side: np.ndarray, max_bits: int) -> np.ndarray:
    """Set of each fingerprint, as the index of one member.

    ``side`` 0 and 1 mark two tiles to compare with each other; with one side
    only, its fingerprints are compared among themselves.
    """
    root = np.arange(len(bits))
    count = np.bitwise_count(bits)
    first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    one = not len(first) or not len(second)
    if one:
        first = second = np.arange(len(bits))
    first = first[np.argsort(count[first], kind="stable")]
    second = second[np.argsort(count[second], kind="stable")]
    for i in range(0, len(first), BLOCK):
        a = first[i:i + BLOCK]
        for j in range(i if one else 0, len(second), BLOCK):
            b = second[j:j + BLOCK]
            if int(count[b[0]]) - int(count[a[-1]]) > max_bits:
                break
            if int(count[a[0]]) - int(count[b[-1]]) > max_bits:
                continue
            near = np.bitwise_count(bits[a][:, None] ^ bits[b]) <= max_bits
            x, y = np.nonzero(near)
            root = join_roots(root, a[x], b[y])
    return root


def _links(max_bits: int):
    """Links within each group of rows sorted by ``unit``."""

    def links_of(unit, node, bits, side):
        starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
        for s, e in zip(starts, np.r_[starts[1:], len(unit)]):
            if e - s > 1:
                root = compare(bits[s:e], side[s:e], max_bits)
                moved = np.flatnonzero(root != np.arange(e - s))
                yield node[s:e][moved], node[s:e][root[moved]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(new[0]):
                continue
            rows = new if held is None else [
                np.concatenate(p) for p in zip(held, new)]
            cut = np.searchsorted(rows[0], rows[0][-1])
            held = [c[cut:] for c in rows]
            yield from emit([c[:cut] for c in rows])
        if held is not None:
            yield from emit(held)

    def emit(rows):
        if len(rows[0]):
            unit, node, bits, side = rows
            found = list(links_of(unit, node, bits.view("u8"), side))
            if found:
                u, v = (np.concatenate(p) for p in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(u), pa.array(v)], ["u", "v"])

    return run


def near_links(classes: DataFrame, max_bits: int = 4,
               tile: int = TILE) -> DataFrame:
    """Links ``(u, v)`` that connect all fingerprints within ``max_bits``.

    ``classes`` holds distinct fingerprints: ``(node, bits)``. Each group
    gives a spanning forest of its links, never all pairs.
    """
    slices = max_bits + 1
    edge = [64 * i // slices for i in range(slices + 1)]
    keys = [F.shiftrightunsigned("bits", a).bitwiseAND(F.lit((1 << b - a) - 1))
            * slices + i for i, (a, b) in enumerate(zip(edge, edge[1:]))]
    met = classes.select("node", "bits", F.bit_count("bits").alias("ones"),
                         F.explode(F.array(*keys)).alias("slice"))
    # Where each population count starts within its slice value: at most 65
    # rows for each value, and only values with more than a tile are kept.
    by_slice = Window.partitionBy("slice")
    before = by_slice.orderBy("ones").rowsBetween(
        Window.unboundedPreceding, -1)
    # Only tiles that hold counts within the radius can hold a partner.
    within = by_slice.orderBy("ones").rangeBetween(-max_bits, max_bits)
    counts = (met.groupBy("slice", "ones").agg(F.count("*").alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(before),
                                              F.lit(0)))
              .withColumns({"total": F.sum("n").over(by_slice),
                            "low": F.min("start").over(within),
                            "high": F.max(F.col("start") + F.col("n") - 1)
                            .over(within)})
              .where(F.col("total") > tile))
    place = F.col("start") + F.pmod(F.xxhash64("node"), F.col("n"))

    def tile_of(at) -> Column:
        return F.coalesce(F.floor(at / tile), F.lit(0))

    units = (met.join(counts, ["slice", "ones"], "left")
             .withColumn("own", tile_of(place))
             .withColumn("other", F.explode(F.sequence(
                 tile_of(F.col("low")), tile_of(F.col("high")))))
             .select(F.xxhash64("slice", F.least("own", "other"),
                                F.greatest("own", "other")).alias("unit"),
                     "node", "bits",
                     (F.col("own") > F.col("other")).cast("int")
                     .alias("side")))
    return (units.repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(_links(max_bits), "u long, v long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id, fingerprint`` (16 hex digits) ``, component_id``: the
    smallest id reachable over links of at most ``max_bits`` bits. Every input
    row gives one row, repeated rows too. NULL and empty texts share the
    fingerprint 0 and are linked like any other. A row with a NULL id belongs to
    the group of the rows with its fingerprint, or to NULL if it has no such
    row with an id. Other columns are ignored. An empty table gives no rows.
    """
    marks = stored(fingerprints(docs, id_col, text_col, words), "marks")
    classes = stored(marks.groupBy("bits").agg(F.min("doc_id").alias("node")),
                     "classes")
    groups = components(near_links(classes.dropna(), max_bits))
    named = (classes.join(groups, "node", "left")
             .select("bits", F.coalesce("component", "node")
                     .alias("component_id")))
    return (marks.join(named, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0"))
                    .alias("fingerprint"), "component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return near_duplicates(documents(spark, data_dir))
