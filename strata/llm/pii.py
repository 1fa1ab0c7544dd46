"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Plain patterns with checks find the well-formed cases. A semi-Markov
conditional random field learns from them, and from the same cases written in
looser forms, and adds spans that the patterns miss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, sampled
from strata.llm.segments import Field, Span, luhn

KINDS = ("email", "ip", "card", "phone")
#: Texts that the model learns from (about), and regions of them at most.
SAMPLE, REGIONS = 20_000, 1_200

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
                  "0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SIGN = re.compile("[0-9@]")
#: Neighbouring words that each hold a digit or "@". Never backtracks.
REGION = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
                    r"(?:[ \t][^\s0-9@]*+[0-9@]\S*+)*+")


def pattern_spans(text: str) -> list[Span]:
    """Well-formed cases, in order of start and then of ``KINDS``."""
    spans: list[Span] = []
    last = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            spans.append(("email", start, m.end()))
            last = m.end()
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=in_order)


def in_order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def examples(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Regions of a text with their entities, also in looser forms."""
    spans = pattern_spans(text)
    for m in REGION.finditer(text):
        a, b = m.span()
        if b - a > 200:
            continue
        inside = [(k, s - a, e - a) for k, s, e in spans if a <= s and e <= b]
        yield m[0], inside
        for kind, s, e in inside:
            # A phone number without its country code
            if kind == "phone" and (code := re.match(r"\+[0-9]+ ", m[0][s:e])):
                cut = code.end()
                yield (m[0][:s] + m[0][s + cut:], [
                    (k, x - cut * (x > s), y - cut * (y > s))
                    for k, x, y in inside])


def train(docs: DataFrame, id_col: str = "doc_id",
          text_col: str = "text", sample: int = SAMPLE,
          regions: int = REGIONS) -> Field:
    """A model of the regions in about ``sample`` texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(x, [f"{k}:{s}:{e}" for k, s, e in spans])
                     for t in batch.column(0) for x, spans in examples(t.as_py())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.list_(pa.string()))],
                ["region", "spans"])

    texts = (sampled(docs, sample, id_col)
             .select(F.col(text_col).alias("text"))
             .where(F.col("text").rlike("[0-9@]")))
    rows = (texts.mapInArrow(run, "region string, spans array<string>")
            .distinct().orderBy(F.size("spans") == 0, F.xxhash64("region"))
            .limit(regions).toArrow().to_pylist())
    field = Field(KINDS)
    field.learn([(r["region"], [(k, int(s), int(e)) for k, s, e in (
        x.split(":") for x in r["spans"])]) for r in rows])
    return field


def all_spans(text: str, base: list[Span], field: Field) -> list[Span]:
    """``base`` and what the model finds beside it."""
    spans = list(base)
    for m in REGION.finditer(text):
        for kind, s, e in field.best(m[0]):
            s, e = s + m.start(), e + m.start()
            if all(e <= x or y <= s for _, x, y in base):
                spans.append((kind, s, e))
    return sorted(spans, key=in_order)


def written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def personal_data(docs: DataFrame, field: Field, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Spans of personal data in every row, in code points, end exclusive.

    Returns ``doc_id``, the number of well-formed cases of each kind
    (``n_email, n_ip, n_card, n_phone``), ``base_sha256`` over their list and
    ``spans``, the list with the model's additions. NULL text counts as empty.
    Repeated rows and NULL ids give rows of their own; other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                base = full = []
                if SIGN.search(text):
                    base = pattern_spans(text)
                    full = all_spans(text, base, field)
                rows.append((*(sum(k == s[0] for s in base) for k in KINDS),
                             sha256(written(base).encode()).hexdigest(),
                             written(full)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *map(pa.array, zip(*rows))],
                    ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256",
                     "spans"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(text_col, F.lit("")).alias("text")
                       ).mapInArrow(run, f"doc_id long, {counts}, "
                                         "base_sha256 string, spans string")


def corpus_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    docs = documents(spark, data_dir)
    return personal_data(docs, train(docs))
