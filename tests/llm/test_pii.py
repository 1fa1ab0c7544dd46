"""All addresses and numbers here are made up for the tests."""

import base64
import random
import re
import time
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import segments
from strata.llm.pii import (KINDS, REGION, all_spans, examples, pattern_spans,
                            personal_data, written)
from strata.llm.segments import Field, luhn

WORDS = ["call", "+1 (017) 555-7713", "a.b@mail.example.com", "x", "10.0.0.1",
         "4111 1111 1111 1111", "4111111111111112", "@", ".", "+", "1", "-",
         " ", "300.1.1.1", "a@b", "@b.c@d.e", "\n", "12", "v2.0"]


def slow_spans(text):
    """The patterns as they are usually written."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    good = {"email": lambda s, d: True, "phone": lambda s, d: 9 <= len(d) <= 15,
            "ip": lambda s, d: max(map(int, s.split("."))) < 256,
            "card": lambda s, d: 12 <= len(d) <= 19 and luhn(d)}
    return sorted(((k, *m.span()) for k in KINDS
                   for m in re.finditer(patterns[k], text)
                   if good[k](m[0], re.sub("[^0-9]", "", m[0]))),
                  key=lambda s: (s[1], KINDS.index(s[0])))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(WORDS), max_size=12).map("".join))
def test_patterns_match_plain_search(text):
    assert pattern_spans(text) == slow_spans(text)


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def taught():
    texts = []
    for i in range(30):
        texts += [f"word +1 (2{i:02}) 555-{1000 + 37 * i} on",
                  f"by joe.{i}@mail{i % 9}.example.com or",
                  f"see version {i}.{i % 4} of", f"was {i * 7919 + 10**15} in",
                  f"at {i + 9}.{i * 3}.7.{i} end"]
    field = Field(KINDS)
    field.learn([e for t in texts for e in examples(t)])
    return field


def test_model_adds_looser_forms_and_keeps_the_rest():
    field = taught()
    text = "ask (345) 555-0199 or +1 (345) 555-0199, version 2.0 of 77 items"
    base = pattern_spans(text)
    spans = all_spans(text, base, field)
    assert set(base) <= set(spans)
    assert [text[s:e] for k, s, e in spans] == [
        "(345) 555-0199", "+1 (345) 555-0199"]
    assert all_spans("no 12 or 3.5 or CC BY-NC 4.0.", [], field) == []


def test_long_texts_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 100_000):
        pattern_spans(text)
        for _ in REGION.finditer(text):
            pass


def test_odd_documents(odd_docs, no_docs):
    field = Field(KINDS)
    rows = personal_data(odd_docs, field).collect()
    assert len(rows) == odd_docs.count()
    assert {r.base_sha256 for r in rows} == {sha256(b"").hexdigest()}
    assert personal_data(no_docs, field).count() == 0
    assert written([("ip", 1, 2), ("card", 3, 4)]) == "ip:1:2,card:3:4"


def test_large_regions_give_the_same_spans(monkeypatch):
    field = taught()
    rng = random.Random(3)
    parts = ["+1 (234) 555-0199", "12.3.4.5", "4111 1111 1111 1111", "é7",
             "a1@b2.com", "x7", "9-8", "(3)", "Zm9vYmFy1", "555-1037", "\n"]
    for size in (1, 2, 30, 400):
        text = " ".join(rng.choice(parts) for _ in range(size))
        monkeypatch.setattr(segments, "LARGE", 10 ** 9)
        plain = field.best(text)
        monkeypatch.setattr(segments, "LARGE", 0)
        monkeypatch.setattr(segments, "STARTS", 64)
        assert field.best(text) == plain


def test_search_finds_the_best_of_all_segmentations():
    field = taught()

    def value(text, spans):
        return sum(field.scores(segments.span_features(text, s, e))[
            KINDS.index(k)] for k, s, e in spans)

    def splits(found, end):
        """Every set of spans that do not overlap."""
        yield []
        for n, span in enumerate(found):
            if span[2] <= end:
                yield from ([*rest, span] for rest in
                            splits(found[:n], span[1]))
    for text in ("(345) 555-0199", "on +1 (2) 5", "7.7.7.7 1", "a1@b.cc 4"):
        bounds = segments.token_bounds(text)
        found = sorted(((k, bounds[i], bounds[j])
                        for i, j, _ in field.candidates(text, bounds)
                        for k in KINDS), key=lambda s: (s[2], s[1]))
        found = [s for s in found if value(text, [s]) > -1]
        best = max(value(text, x) for x in splits(found, len(text)))
        assert abs(value(text, field.best(text)) - best) < 1e-9


def test_a_long_encoded_text_is_searched_in_time():
    noise = base64.b64encode(random.Random(4).randbytes(750_000)).decode()
    start = time.process_time()
    taught().best(noise)
    assert time.process_time() - start < 30
