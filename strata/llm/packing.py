"""Packing tokenised documents into training sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the longest document that
still fits. Then its smallest document may give way to two unpacked ones that
fill the widened gap more tightly. Documents are packed in groups of bounded
size, so the work spreads over tasks and each group leaves at most a few
sequences part empty.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.common import documents, stored

#: How byte-level BPE splits a text before merging; public with its vocabulary.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
#: Characters of white space in a row beyond which SPLIT may exhaust the stack
#: of tiktoken's pattern matcher; it fails at about a million.
LONG_SPACE = 50_000
#: Pieces that are packed together, about.
GROUP = 50_000


def encoder(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of token ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def has_long_space(text: str) -> bool:
    """Whether more than LONG_SPACE characters of white space stand in a row."""
    return len(text) > LONG_SPACE and any(
        m.end() - m.start() > LONG_SPACE for m in re.finditer(r"\s+", text))


def token_ids(path: str) -> Callable[[str], list[int]]:
    """Encoder of texts, from a file of token ranks.

    Texts with very long white space go through the tokenizer's description,
    the ``.json`` file beside the ranks. It gives the same ids, but slower.
    """
    fast = encoder(path)

    @cache
    def thorough() -> Tokenizer:
        return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")

    def encode(text: str) -> list[int]:
        if has_long_space(text):
            return thorough().encode(text, add_special_tokens=False).ids
        if END_OF_TEXT in text:
            return fast.encode(text, allowed_special="all")
        return fast.encode_ordinary(text)

    return encode


def pieces(docs: DataFrame, ranks: str, id_col: str = "doc_id",
           text_col: str = "text", length: int = 2048, separator: int = 0,
           with_ids: bool = True) -> DataFrame:
    """Token pieces of every document, at most ``length`` tokens each.

    A document's ids end with ``separator``. Only documents that are too long
    are cut; then all pieces but the first are full. Returns ``doc_id, piece,
    start, length, ids_crc32`` and ``ids`` (little-endian 32-bit), which is
    NULL without ``with_ids``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(ranks)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "")
                ids.append(separator)
                data, start = array("I", ids).tobytes(), 0
                end = len(ids) % length or length
                for piece in range(-(-len(ids) // length)):
                    part = data[4 * start:4 * end]
                    rows.append((doc, piece, start, end - start,
                                 zlib.crc32(part), part if with_ids else None))
                    start, end = end, end + length
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                        pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "doc_id long, piece int, start long, length long, "
             "ids_crc32 long, ids binary")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray,
                                                              np.ndarray]:
    """Bin and offset of each item. Lengths lie between 1 and ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    first = np.r_[0, np.cumsum(left)[:-1]]
    sizes = np.arange(capacity + 1)
    # fits[x]: the largest length still unpacked that is at most x, or 0
    fits = np.maximum.accumulate(np.where(left > 0, sizes, 0))
    bins, offsets = np.empty(len(lengths), int), np.empty(len(lengths), int)
    given = first.copy()  # the next item of each length, in ``order``

    def change(size: int, by: int) -> None:
        nonlocal fits
        left[size] += by
        if left[size] == 0 or by > 0 and left[size] == 1:
            fits = np.maximum.accumulate(np.where(left > 0, sizes, 0))

    number, packed = 0, 0
    while packed < len(lengths):
        held, gap = [], capacity
        while size := int(fits[gap]):
            change(size, -1)
            held.append(size)
            gap -= size
        if gap:
            room = gap + held[-1]
            a = np.flatnonzero(left[1:room]) + 1
            b = fits[room - a]
            b = np.where((b == a) & (left[a] < 2), fits[a - 1], b)
            total = np.where(b > 0, a + b, 0)
            if len(a) and total[best := int(total.argmax())] > held[-1]:
                change(held.pop(), 1)
                for size in (int(a[best]), int(b[best])):
                    change(size, -1)
                    held.append(size)
        place = 0
        for size in held:
            item = order[given[size]]
            bins[item], offsets[item] = number, place
            given[size] += 1
            place += size
        number, packed = number + 1, packed + len(held)
    return bins, offsets


def pack(parts: DataFrame, length: int = 2048,
         group: int = GROUP) -> DataFrame:
    """``parts`` with ``sequence_id`` and ``offset``; see ``best_two_fit``.

    ``parts`` needs ``doc_id, piece, length`` and should be a stored table:
    it is counted first. Sequences are filled from offset 0 without gaps.
    """
    names = [*parts.columns, "sequence_id", "offset"]
    at = parts.columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            table = pa.Table.from_batches(rows)
            bins, offsets = best_two_fit(table.column(at).to_numpy(), length)
            bins += TaskContext.get().partitionId() << 32
            table = table.append_column("sequence_id", pa.array(bins))
            yield from table.append_column(
                "offset", pa.array(offsets)).to_batches()

    groups = parts.count() // group + 1
    schema = ", ".join(f"`{n}` {t}" for n, t in parts.dtypes)
    return (parts.repartition(groups, F.xxhash64("doc_id", "piece", "start"))
            .mapInArrow(run, f"{schema}, sequence_id long, offset long")
            .select(names))


def packed_documents(docs: DataFrame, ranks: str | None = None,
                     length: int = 2048) -> DataFrame:
    """Where each piece of each document stands in the training sequences.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    NULL and empty texts are one separator. Repeated rows and rows without an
    id are packed like any other; other columns are ignored. The ids themselves
    are those of ``pieces``. ``ranks`` defaults to the byte-level BPE in the
    folder that TOKENIZER_DIR names; its ``.json`` file lies beside it.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"],
                                  "byte_bpe_50k.tiktoken")
    parts = pieces(docs, ranks, length=length, with_ids=False).drop("ids")
    return pack(stored(parts, "pieces"), length)


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(documents(spark, data_dir))
