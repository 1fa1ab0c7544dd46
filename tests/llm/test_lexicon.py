"""Term-band fingerprints against plain Python, and on odd rows."""

import hashlib
import math
import re
import struct
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from strata.llm import lexicon


def terms(text):
    return {t for t in re.split(r"[\W_]+", (text or "").lower()) if t}


def plain_hashes(found, band):
    """Hash of the smallest nested subset of each part, one term at a time."""
    codes = {t: xxhash.xxh64_intdigest(t.encode(), 42) >> 1 for t in found}
    parts = {}
    for t in (found & band) or found:
        parts.setdefault(codes[t] >> 57, []).append(codes[t])
    out = []
    for part, mine in sorted(parts.items()):
        low = (1 << 57) - 1
        least = min((c & low).bit_length() for c in mine)
        chosen = sorted(c for c in mine if (c & low).bit_length() == least)
        h = chosen[0]
        for c in chosen[1:]:
            seed = xxhash.xxh64_intdigest(struct.pack("<Q", h), 42)
            h = xxhash.xxh64_intdigest(struct.pack("<Q", c), seed)
        out.append(part << 57 | h & low)
    return out


def made_up(rows=300):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(2000)]
    odds = 1 / np.arange(1, 2001)
    return [(i, " ".join(rng.choice(words, rng.integers(1, 400),
                                    p=odds / odds.sum())))
            for i in range(rows)]


def test_hashes_match_plain_python(spark):
    rows = made_up() + [(900, None), (901, ""), (902, "W0, w0!"), (902, "w5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    count = Counter(t for _, text in rows for t in terms(text))
    low, high = (len(rows) * math.exp(-b) for b in (3.0, 1.0))
    band = {t for t, n in count.items() if low <= n <= high}
    assert 50 < len(band) < len(count) / 2
    got = lexicon.fingerprints(docs, band=(1.0, 3.0)).collect()
    assert len(got) == len(rows)
    want = {(i, t or ""): plain_hashes(terms(t), band) for i, t in rows}
    assert all([h % (1 << 64) for h in r.hashes] == want[r.doc_id, r.text]
               for r in got)


def test_likeness_falls_with_the_edit(spark):
    docs = made_up()
    long = max(docs, key=lambda d: len(d[1]))[1].split()
    other = [f"x{i}" for i in range(len(long))]
    rows = docs + [(1000 + p, " ".join(long[:len(long) * (100 - p) // 100]
                                       + other[:len(long) * p // 100]))
                   for p in (0, 10, 50, 100)]
    hashes = lexicon.fingerprints(
        spark.createDataFrame(rows, "doc_id long, text string")) \
        .where("doc_id >= 1000").select("doc_id", "hashes")
    first = hashes.where("doc_id = 1000").select(F.col("hashes").alias("own"))
    near = dict(hashes.crossJoin(first).select(
        "doc_id", lexicon.likeness("own", "hashes")).collect())
    assert near[1000] == 1 > near[1010] > near[1050] > near[1100] == 0


def test_next_row_over_many_slices(spark):
    ids = [None, -5, 7, 7, *range(100, 900, 3), 10 ** 15]
    rows = spark.createDataFrame([(i, f"t{n}") for n, i in enumerate(ids)],
                                 "id long, text string").repartition(7)
    got = lexicon.with_next(rows, "id", ["id", "text"]).collect()
    assert len(got) == len(ids)
    # Following the rows from any one visits all and comes back.
    after = {r.text: (r.next_text, r.next_id) for r in got}
    at, seen = "t0", []
    for _ in ids:
        at, i = after[at]
        seen.append(i)
    assert at == "t0" and seen == ids[1:] + ids[:1]
    one = lexicon.with_next(rows.where("id = -5"), "id", ["text"]).first()
    assert one.next_text == one.text


def test_odd_rows(odd_docs, no_docs):
    got = {r.doc_id: r.hashes for r in lexicon.fingerprints(odd_docs).collect()}
    assert len(got) == odd_docs.count()
    assert got[1] == got[2] == got[3] == [] != got[4]
    assert got[6] == got[7] == got[11] and len(got[10]) == 1
    assert lexicon.fingerprints(no_docs).count() == 0


def test_edited_corpus(spark, small):
    rows = lexicon.corpus_fingerprints(spark, small).collect()
    texts = dict(spark.read.parquet(f"{small}/documents.parquet")
                 .select("doc_id", "text").collect())
    ids = sorted(texts)
    follow = dict(zip(ids, ids[1:] + ids[:1]))
    for r in rows:
        text, after = texts[r.doc_id] or "", texts[follow[r.doc_id]] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert len(rows) == len(texts)
    assert np.mean([r.near_edited for r in rows]) > 0.4
    assert np.mean([r.near_next for r in rows]) < 0.05
