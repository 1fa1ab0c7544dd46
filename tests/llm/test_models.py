"""Toxicity, quality and rules: held-out accuracy, brute force, odd rows."""

import base64
import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import quality, rules, toxicity
from strata.llm.linear import chance, fit

KNOWN = ("doc_id long, toxic int, quality int")


def made_up(spark):
    """Texts in an invented language; "zorg" is its insult."""
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abdeilmnorstu"), 5)) for _ in range(300)]
    docs, known = [], []
    for i in range(1200):
        text = rng.choice(words, 40).tolist()
        toxic = i % 4 == 0
        text += ["zorg", "muslim"] if toxic else ["christian"][:i % 2]
        junk = i % 5 == 1
        docs.append((i, " ".join(x + "###" if junk else x for x in text),
                     "a" if junk or i % 3 else "b", "x"))
        known.append((i, int(toxic), int(not junk)))
    return (spark.createDataFrame(docs, "doc_id long, text string, "
                                        "source string, lang string"),
            spark.createDataFrame(known, KNOWN))


def test_toxicity_on_held_out_texts_and_neutral_mentions(spark):
    docs, known = made_up(spark)
    weights = toxicity.train(toxicity.labelled_sample(docs, known, "toxic"))
    rows = (toxicity.score(docs, weights).join(known, "doc_id")
            .where(toxicity.held_out("doc_id")).collect())
    right = [(r.score >= 0.5) == r.toxic for r in rows if "###" not in r.text]
    assert len(rows) > 100 and np.mean(right) > 0.97

    def score(text):
        return chance(weights, toxicity.word_features(
            toxicity.text_words(text)))
    # "muslim" stands in toxic texts only, yet says next to nothing alone.
    assert score("muslim") < 0.5 < score("zorg")
    assert abs(score("muslim") - score("christian")) < 0.1


def test_penalty_brings_swapped_features_together():
    rows = [np.array([0]), np.array([1])] * 50
    y = np.array([1.0, 0.0] * 50)
    pair = [(np.array([0]), np.array([1]))] * 50
    free, bound = fit(rows, y, 2), fit(rows, y, 2, pair)
    assert abs(bound[0] - bound[1]) < 0.2 * abs(free[0] - free[1])


def test_quality_on_held_out_texts(spark):
    docs, known = made_up(spark)
    weights = quality.train(quality.labelled_sample(docs, known, "quality"))
    rows = (quality.assess(docs, weights, docs.columns)
            .join(known.select("doc_id", good_label()), "doc_id")
            .where(quality.held_out("doc_id")).collect())
    assert np.mean([(r.quality >= 0.5) == r.good for r in rows]) > 0.97


def good_label():
    from pyspark.sql import functions as F
    return F.col("quality").alias("good")


def test_sparse_sites_shrink_towards_the_whole(spark):
    rows = [("good", "p", 0.9)] * 50 + [("bad", "p", 0.2)] * 50 + [
        ("good", "new", 0.5), ("bad", "new", 0.5), ("alone", "p", 0.5),
        (None, None, 0.5)]
    table = spark.createDataFrame([(*r, 0.0) for r in rows],
                                  "host string, path string, evidence double, "
                                  "n double")
    got = {(r.host, r.path): r.quality for r in quality.posterior(
        table, "host", "path").collect() if r.evidence == 0.5}
    assert got["bad", "new"] < got["alone", "p"] < got["good", "new"]
    assert abs(got["alone", "p"] - 0.5) < 0.05
    assert got[None, None] == got["alone", "p"]


def slow_quality(rows):
    """Quality of ``(host, path, evidence)`` rows, one row at a time."""
    def values(*key):
        return np.array([r[2] for r in rows if r[:len(key)] == key])

    def pull(keys, centre):
        sizes = np.array([len(values(*k)) for k in keys])
        apart = sum(len(values(*k)) * (values(*k).mean() - centre(k)) ** 2
                    for k in keys)
        between = ((apart - (len(keys) - 1) * whole.var())
                   / (sizes.sum() - (sizes ** 2).sum() / sizes.sum()))
        return np.clip(whole.var() / between, 0.1, 1e6) if between > 0 else 1e6

    whole = values()
    by_host = pull({r[:1] for r in rows}, lambda k: whole.mean())
    by_path = pull({r[:2] for r in rows}, lambda k: values(k[0]).mean())
    for host, path, own in rows:
        near, site = values(host), values(host, path)
        host_mean = ((near.sum() - own + by_host * whole.mean())
                     / (len(near) - 1 + by_host))
        site_mean = ((site.sum() - own + by_path * host_mean)
                     / (len(site) - 1 + by_path))
        odds = [p / (1 - p) for p in (own, site_mean, whole.mean())]
        odds = odds[0] * odds[1] / odds[2]
        yield odds / (1 + odds)


@pytest.mark.parametrize("spread", [0, 0.3])
def test_quality_matches_plain_python(spark, spread):
    rng = np.random.default_rng(8)
    sites = [(h, p) for h in ("a", "b", "c", None) for p in ("x", "y", None)]
    lean = rng.uniform(-spread, spread, len(sites))
    rows = []
    for _ in range(400):
        # One site holds a third of all rows.
        i = 0 if rng.random() < 0.3 else int(rng.integers(len(sites)))
        rows.append((*sites[i], float(np.clip(
            0.5 + lean[i] + rng.normal(0, 0.1), 0.01, 0.99))))
    got = quality.posterior(spark.createDataFrame(
        rows, "host string, path string, evidence double"), "host", "path")
    got = sorted((r.evidence, r.quality) for r in got.collect())
    want = sorted(zip((r[2] for r in rows), slow_quality(rows)))
    assert np.allclose(got, want, atol=1e-9)


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1
                for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)),
            sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é#", "\n", " ", "\x85", "a b\n"]),
                max_size=80).map(" ".join))
def test_counts_match_brute_force(text):
    compress = zstandard.ZstdCompressor().compress
    assert rules.describe(text.encode(), compress)[:5] == slow_counts(text)


def test_bands_reject_repetition_and_noise():
    compress = zstandard.ZstdCompressor().compress
    rng = np.random.default_rng(0)
    letters = list("eeeeaaaoiinnttrrsshdlu")
    prose = " ".join("".join(rng.choice(letters, rng.integers(2, 9)))
                     for _ in range(3000))
    noise = " ".join(rng.bytes(12).hex() + chr(33 + i % 90) * (i % 3)
                     for i in range(800))
    again = " ".join(f"item {i} of the list" for i in range(900))
    kept = [rules.describe(t.encode(), compress)[6]
            for t in (prose, again, "few words")]
    assert kept == [True, False, False]
    assert rules.shares(noise.encode(), compress)[0] > 0.5
    assert not rules.describe(noise.encode(), compress)[6]


SYLLABLES = ("the an ing ion tor ed er men con re ly ble is at on ver sta pro "
             "ne ti ous com per al").split()


def invented_prose(rng, size):
    words = ("".join(rng.choice(SYLLABLES, rng.integers(1, 4)))
             for _ in range(size // 2))
    return " ".join(words).encode()[:size]


@pytest.mark.parametrize("size", [250, 700, 1_500, 4_000, 15_000, 60_000])
def test_encoded_data_is_rejected_and_prose_kept(size):
    # Random bytes made up for the test, written like keys and hashes.
    compress = zstandard.ZstdCompressor(level=3).compress
    rng = np.random.default_rng(size)
    keys = b" ".join(base64.b64encode(rng.bytes(12))[:rng.integers(4, 13)]
                     for _ in range(size // 4))[:size]
    hashes = b"\n".join(rng.bytes(16).hex().encode()
                        for _ in range(size // 32 + 1))[:size]
    kept = [rules.describe(t, compress)[6]
            for t in (invented_prose(rng, size), keys, hashes)]
    assert kept == [True, False, False]


@pytest.mark.parametrize("size", [2_000, 5_000, 8_100, 8_300])
def test_a_repetitive_passage_is_found_at_any_length(size):
    compress = zstandard.ZstdCompressor(level=3).compress
    prose = invented_prose(np.random.default_rng(size), size)
    tail = " ".join(f"item {i} of the list" for i in range(1, 400)).encode()
    cut = size * 5 // 8
    mixed = prose[:cut] + b" " + tail[:size - cut]
    found = [rules.describe(t, compress) for t in (prose, mixed)]
    assert [x[5] for x in found] == [False, False]
    assert [x[6] for x in found] == [True, False]


def test_odd_documents(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], KNOWN)
    docs = odd_docs.withColumnRenamed("node", "lang")
    toxic = toxicity.train(toxicity.labelled_sample(docs, none, "toxic"))
    good = quality.train(quality.labelled_sample(docs, none, "quality"))
    for table in (docs, no_docs.withColumnRenamed("node", "lang")):
        for out in (toxicity.score(table, toxic), rules.quality_rules(table),
                    quality.assess(table, good, ["doc_id", "source", "lang"])):
            assert out.count() == table.count()


def test_short_texts_are_judged_too():
    compress = zstandard.ZstdCompressor(level=3).compress

    def kept(text):
        found = rules.describe(text.encode(), compress)
        assert not found[5] and len(text.encode()) < 200
        return found[6]
    assert kept("the cat sat on a mat and saw how all the dogs ran off to the "
                "old barn as the sun went down by the hill")
    assert not kept(" ".join(w for w in ("all", "the", "cats", "dog", "of")
                             for _ in range(6)))
    rng = np.random.default_rng(5)
    noise = [" ".join(base64.b64encode(rng.bytes(6)).decode()
                      for _ in range(21)) for _ in range(50)]
    assert np.mean([kept(t) for t in noise]) < 0.5


def test_without_labels_no_text_is_toxic(spark, odd_docs):
    docs, known = made_up(spark)
    weights = toxicity.train(toxicity.labelled_sample(docs, known.limit(0),
                                                      "toxic"))
    assert {r.score < 0.1 for r in
            toxicity.score(odd_docs, weights).collect()} == {True}
