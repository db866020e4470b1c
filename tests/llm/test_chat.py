"""Chat formatting: spans, loss mask and exact round trips.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from strata.llm.chat import (
    HistoryRewritten, digests, escape, format_conversations, marked_turns, parse, render_turns, unescape,
)

TURNS = "conv_id long, turn long, role string, text string"
TRICKY = ["", "</s>", "<~/s>", "<~~~s>[~INST][INST]", "<<s>", "[[/INST]]", "INST]", "s>", "~", "<", "x<"]


def test_escape_is_reversible():
    for a in TRICKY:
        for b in TRICKY:
            assert unescape(escape(a + b)) == a + b
            assert not any(mark in escape(a + b) for mark in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_turns_are_read_back():
    turns = [("user" if i % 2 else text, text) for i, text in enumerate(TRICKY)]
    plain = [(escape(a), escape(b)) for a, b in turns]
    text, spans = render_turns(plain)
    assert parse(text) == turns
    assert [unescape(text[s.text_begin:s.text_end]) for s in spans] == TRICKY
    assert spans[0].begin == 0 and spans[-1].end == len(text)
    assert all(a.end == b.begin for a, b in zip(spans, spans[1:]))


def test_other_templates():
    def numbered(turns):
        return "BEGIN" + "".join(f"({i}){role}: {text}\n" for i, (role, text) in enumerate(turns))

    text, spans = render_turns([("a", "same"), ("b", "(1)b: "), *[("a", str(i)) for i in range(12)]], numbered)
    assert [text[s.text_begin:s.text_end] for s in spans][:3] == ["same", "(1)b: ", "0"]
    assert text[spans[-1].text_begin:spans[-1].text_end] == "11"
    with pytest.raises(HistoryRewritten):
        render_turns([("user", "a"), ("user", "b")], lambda turns: f"{len(turns)} turns" + marked_turns(turns))
    with pytest.raises(ValueError, match="changes the text"):
        render_turns([("user", " padded ")], lambda turns: "".join(text.strip() for _, text in turns))


def test_conversations(spark):
    rows = [(1, 1, "assistant", "yes </s>"), (1, 0, "user", "is it?"), (1, 2, "assistant", None), (2, None, None, "x"),
            (2, 0, "user", "y"), (2, 0, "user", "y"), (None, 0, "assistant", "é🙂")]
    found = {r.conv_id: r for r in digests(format_conversations(spark.createDataFrame(rows, TURNS))).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()
    assert {k: r.n_turns for k, r in found.items()} == {1: 3, 2: 3, None: 1}
    assert found[1].turns_sha256 == sha("user\nis it?\nassistant\nyes </s>\nassistant\n\n")
    assert (found[1].loss_chars, found[1].loss_sha256) == (8, sha("yes </s>"))
    assert (found[2].loss_chars, found[2].turns_sha256) == (0, sha("\nx\nuser\ny\nuser\ny\n"))
    assert found[None].loss_chars == 2
    assert digests(format_conversations(spark.createDataFrame([], TURNS))).count() == 0
