"""All conversations here are made up for the tests."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.chat import (CONTROL, compile_template, conversation_digests,
                             escape, parse, read_turns, TEMPLATE, unescape)

TEXTS = st.lists(st.sampled_from([*CONTROL, "\\", "[", "a", "/", "\n", " "])
                 ).map("".join)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_escaping_is_reversible_and_hides_marks(text):
    assert unescape(escape(text)) == text
    assert not any(mark in escape(text) for mark in CONTROL)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(
    ["user", "assistant", "system", "", "[TEXT]"]), TEXTS)))
def test_formatted_turns_read_back(turns):
    pieces = compile_template(TEMPLATE)(
        {"messages": [{"role": r, "text": t} for r, t in turns]})
    assert list(read_turns(p for p, _ in pieces)) == turns


def test_constants_fold_and_branches_choose():
    render = compile_template(
        "a{{ 'b' + upper('c') }}{% if 1 == 2 %}x{% elif n > 1 %}{{ n }}"
        "{% generation %}!{% endgeneration %}{% else %}-{% endif %}")
    assert list(render({"n": 2})) == [("abC", False), ("2", False),
                                      ("!", True)]
    assert "".join(p for p, _ in render({"n": 0})) == "abC-"


@pytest.mark.parametrize("bad", [
    "{{ open('x') }}", "{{ m.text() }}", "{{ m[0] }}", "{{ [1] }}",
    "{% for m in messages %}", "{% import os %}", "{{ lambda: 1 }}"])
def test_templates_reach_nothing_else(bad):
    with pytest.raises((ValueError, SyntaxError)):
        compile_template(bad)
    assert parse("plain") == [("text", "plain")]


def test_very_long_texts_read_back(spark):
    # Made-up turns, full of the marks that end a turn.
    asked, said = "</s>[INST] \\ ü\n" * 400_000, "[/INST]</s>" * 500_000
    turns = spark.createDataFrame(
        [(1, 0, "user", asked), (1, 1, "assistant", said)],
        "conv_id long, turn long, role string, text string")
    row = conversation_digests(turns).first()
    assert row.turns_sha256 == sha256(
        f"user\n{asked}\nassistant\n{said}\n".encode()).hexdigest()
    assert row.loss_chars == len(said)
    assert row.loss_sha256 == sha256(said.encode()).hexdigest()


def test_digests_of_odd_conversations(spark):
    rows = [(1, 0, "user", "hi"), (1, 2, "assistant", "B</s>"),
            (1, 1, "assistant", "A\\"), (2, 0, None, None), (2, 0, None, None),
            (3, None, "system", "s\n"), (None, 1, "user", "lost"),
            (-7, 0, "user", "</s>[INST] ok [/INST]"),
            (-7, 1, "assistant", "</s>[INST] ok [/INST]")]
    turns = spark.createDataFrame(
        [(*r, 1) for r in rows],
        "conv_id long, turn long, role string, text string, piece int")
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert len(got) == 5
    for conv, row in got.items():
        mine = sorted((r[1] or -1, r[2] or "", r[3] or "")
                      for r in rows if r[0] == conv)
        said = "".join(f"{r}\n{t}\n" for _, r, t in mine)
        learnt = "".join(t for _, r, t in mine if r == "assistant")
        assert (row.n_turns, row.turns_sha256, row.loss_chars,
                row.loss_sha256) == (
            len(mine), sha256(said.encode()).hexdigest(), len(learnt),
            sha256(learnt.encode()).hexdigest())
    assert conversation_digests(turns.limit(0)).count() == 0
