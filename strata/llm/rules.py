"""Rejecting repetitive and incompressible texts by compression bands.

Text that repeats itself compresses far better than prose, and random strings
or encoded data far worse. A document is compressed as a whole and in fixed
chunks, each with zstandard; the compressed share must lie within limits that
depend on the length, as short texts compress less. Chunks find a bad passage
in an otherwise good document.

Hex digits compress about as well as short prose, and some scripts worse. So
a text must also compress better than its own bytes in random order, or at
least its neighbouring characters must depend on each other.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, utf8

#: From so many bytes on: least compressed bytes a character, and greatest
#: compressed share. Prose in some eighty languages stays below the latter.
BANDS = ((0, 0.45, 1.2), (200, 0.4, 1.1), (300, 0.4, 1.05), (500, 0.36, 0.97),
         (700, 0.36, 0.89), (1_000, 0.33, 0.83), (1_500, 0.33, 0.77),
         (2_000, 0.33, 0.72), (3_000, 0.33, 0.66), (4_000, 0.29, 0.64),
         (6_000, 0.29, 0.59), (8_000, 0.29, 0.57), (16_000, 0.25, 0.5))
#: Longer texts are also checked in equal parts of at most so many bytes.
CHUNK = 1_024
#: Noise compresses to at least this share of its bytes in random order, and
#: its characters meet each other at least this nearly as often as by chance.
SHUFFLED, CHANCE = 0.96, 0.65
#: The latter for texts of the first band, whose few characters meet by accident.
SHORT_CHANCE = 0.8
#: Bytes that zstandard adds to a short text for its header and code table.
OVERHEAD = 25
#: Share of a document's chunks that may lie outside their band.
BAD_CHUNKS = 0.3

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
_MIX = np.random.default_rng(8).integers(1, 2 ** 63, WINDOW, np.uint64) * 2 + 1


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that stand in a window of words found at least twice."""
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number) + 1) for w in words],
                   np.uint64)
    last = len(ids) - window + 1
    mixed = sum(ids[i:i + last] * _MIX[i] for i in range(window))
    in_order = np.sort(mixed)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(mixed, twice))
    edges = np.zeros(len(ids) + 1, int)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def by_chance(text: bytes) -> float:
    """Equal pairs of neighbours expected by chance, over those found.

    About 1 if characters do not depend on the one before, well below in prose.
    """
    points = np.frombuffer(text.decode(errors="ignore").encode("utf-32-le"),
                           np.uint32).astype(np.int64)
    n = len(points)
    if n < 3:
        return 0.0
    one = np.unique(points, return_counts=True)[1]
    two = np.unique(points[:-1] << 32 | points[1:], return_counts=True)[1]
    alike = (one * (one - 1)).sum() / (n * (n - 1))
    return alike ** 2 * (n - 1) * (n - 2) / max((two * (two - 1)).sum(), 1)


def outside(text: bytes, size: int, compress) -> bool:
    """Whether ``text``, of compressed ``size``, is repetitive or noise."""
    length = len(text)
    start, least, most = BANDS[
        bisect_right(BANDS, length, key=lambda b: b[0]) - 1]
    points = length if text.isascii() else len(text.decode(errors="ignore"))
    if size < least * points or size > most * length:
        return True
    # Random hex digits, the plainest encoding, hold half a byte each.
    if size - OVERHEAD <= length / 2:
        return False
    mixed = np.random.default_rng(0).permutation(np.frombuffer(text, np.uint8))
    return (size > SHUFFLED * len(compress(mixed.tobytes()))
            and by_chance(text) > (CHANCE if start else SHORT_CHANCE))


def shares(text: bytes, compress) -> tuple[float, bool, float]:
    """Compressed share, whether it is out of band, and share of such chunks."""
    if not text:
        return 1.0, False, 0.0
    size = len(compress(text))
    whole, count = outside(text, size, compress), -(-len(text) // CHUNK)
    if count == 1:
        return size / len(text), whole, float(whole)
    cuts = [len(text) * i // count for i in range(count + 1)]
    parts = [text[a:b] for a, b in zip(cuts, cuts[1:])]
    bad = sum(outside(p, len(compress(p)), compress) for p in parts)
    return size / len(text), whole, bad / count


def describe(text: bytes, compress) -> tuple:
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    in_words = sum(map(len, words))
    points = len(text) if text.isascii() else len(text.decode())
    repeats = repeated_words(words)
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    share, out, bad = shares(text, compress)
    return (len(words), points - (len(text) - in_words),
            sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)),
            repeats, failed,
            not (failed or out or bad > BAD_CHUNKS), share, bad)


COLUMNS = (("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"),
           ("n_dup_lines", "long"), ("n_repeat_words", "long"),
           ("base_failed", "boolean"), ("kept", "boolean"),
           ("compressed_share", "double"), ("bad_chunks", "double"))


def quality_rules(docs: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", level: int = 3) -> DataFrame:
    """Counts and verdict for every row: ``doc_id`` and ``COLUMNS``.

    ``base_failed`` marks texts of fewer than 20 words, or with over 30 % of
    the words in repeated windows of eight. ``kept`` also needs compressed
    shares within the bands. NULL text counts as empty and fails. Repeated rows
    and NULL ids give rows of their own; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=level).compress
        for batch in batches:
            if batch.num_rows:
                rows = [describe(t.as_py(), compress) for t in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *map(pa.array, zip(*rows))],
                    ["doc_id", *(name for name, _ in COLUMNS)])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       utf8(text_col).alias("text")).mapInArrow(
        run, "doc_id long, " + ", ".join(map(" ".join, COLUMNS)))


def corpus_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict for every document of the corpus."""
    return quality_rules(documents(spark, data_dir))
