"""Chat formatting with turn spans and a loss mask.

A template is a black box: a function from a list of turns to one string.
``render_turns`` renders successive prefixes of a conversation and compares
each output with the one before.  What was added is the turn's span.  If the
earlier output is no longer a prefix, the template rewrites history, and spans
would be wrong for training; this raises ``HistoryRewritten``.  Where the text
lies inside a span is found in the same way, by rendering the turn with other
texts in its place.

Control strings inside texts are escaped reversibly before rendering, so a
text can never end or begin a turn.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (role, text) of each turn.
Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

START, TEXT, END = "<s>", "[INST]", "</s>"
CONTROL = re.compile(r"([<\[])(~*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])~(~*)(/?s>|/?INST\])")


class HistoryRewritten(ValueError):
    """The template changed earlier output when a turn was added."""


@dataclass(frozen=True)
class Span:
    """A turn's place in the formatted text, and its text's place, in code points."""
    begin: int
    end: int
    text_begin: int
    text_end: int


def escape(text: str) -> str:
    """Put a tilde inside each control string, and one more where tildes already are."""
    return CONTROL.sub(r"\1~\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def marked_turns(turns: Turns) -> str:
    """The default template: ``<s>role[INST]text</s>`` for each turn."""
    return "".join(f"{START}{role}{TEXT}{text}{END}" for role, text in turns)


def _around(render: Template, turns: Turns, base: int) -> tuple[int, int]:
    """How many characters the template puts before and after the last turn's text.

    Two renderings that differ only in that text differ only there.
    """
    *before, (role, _) = turns
    one, other = (render([*before, (role, probe)])[base:] for probe in ("x", "y"))
    head = len(os.path.commonprefix([one, other]))
    return head, len(one) - head - 1


def render_turns(turns: Turns, render: Template = marked_turns) -> tuple[str, list[Span]]:
    """The formatted conversation and the span of each turn.

    Raises ``HistoryRewritten`` if adding a turn changes what was there, and
    ``ValueError`` if the template does not keep a text as it is.
    """
    output, spans, shape = render([]), [], {}
    for n, (role, text) in enumerate(turns, 1):
        grown = render(turns[:n])
        if not grown.startswith(output):
            raise HistoryRewritten(f"turn {n} changes the output of earlier turns")
        if role not in shape:
            shape[role] = _around(render, turns[:n], len(output))
        for known in (True, False):
            head, tail = shape[role] if known else _around(render, turns[:n], len(output))
            begin, end = len(output) + head, len(grown) - tail
            if grown[begin:end] == text:
                break
        else:
            raise ValueError(f"the template changes the text of turn {n}")
        spans.append(Span(len(output), len(grown), begin, end))
        output = grown
    return output, spans


def parse(formatted: str) -> Turns:
    """Turns of a text in the default template, unescaped."""
    turns = []
    for part in formatted.split(END)[:-1]:
        role, _, text = part.removeprefix(START).partition(TEXT)
        turns.append((unescape(role), unescape(text)))
    return turns


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Turns]]:
    """Whole conversations from rows that are sorted by conversation and turn."""
    current, turns = None, []
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if turns and conv_id != current:
                yield current, turns
                turns = []
            current = conv_id
            turns.append((role or "", text or ""))
    if turns:
        yield current, turns


def format_conversations(turns: DataFrame, render: Template = marked_turns,
                         trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``turns`` (spans) and ``loss`` (text
    spans of the ``trained`` roles), in code points from 0, ends excluded.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are in order of
    ``turn`` (NULL first), then role and text; repeated rows are turns of their own.
    NULL roles and texts count as empty, and a NULL ``conv_id`` is a conversation.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, plain in _conversations(batches):
            formatted, spans = render_turns([(escape(role), escape(text)) for role, text in plain], render)
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv_id, "formatted": formatted,
                "turns": [{"begin": s.begin, "end": s.end} for s in spans],
                "loss": [{"begin": s.text_begin, "end": s.text_end}
                         for s, (role, _) in zip(spans, plain) if role in trained]}], schema=schema)

    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("turns", span), ("loss", span)])
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"), "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, "conv_id bigint, formatted string, turns array<struct<begin:bigint,end:bigint>>, "
                             "loss array<struct<begin:bigint,end:bigint>>"))


def digests(formatted: DataFrame) -> DataFrame:
    """What the default template's output says when it is read back.

    Per conversation: ``n_turns`` and ``turns_sha256`` (role, newline, text, newline
    of each turn), ``loss_chars`` and ``loss_sha256`` (all text under the loss mask,
    unescaped) and ``formatted_chars``.
    """
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = [turn for s in row["turns"] for turn in parse(text[s["begin"]:s["end"]])]
                loss = "".join(unescape(text[s["begin"]:s["end"]]) for s in row["loss"])
                rows.append({"conv_id": row["conv_id"], "n_turns": len(turns),
                             "turns_sha256": digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                             "loss_chars": len(loss), "loss_sha256": digest(loss), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                     "loss_sha256 string, formatted_chars bigint")
