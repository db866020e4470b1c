"""Line dedup: later copies of repeated line runs are deleted.

The corpus is read as sequences of line ids, one sequence per document, in
the order of ``doc_id`` (NULL first), text hash and line number.  A suffix
array over these sequences (``suffixes``) finds the intervals of suffixes that
share a run of lines.  Of each interval the first occurrence stays whole and the
lines of all others are deleted, even where they overlap the first.

A run counts as repeated when it has at least ``min_words`` words, in however
many lines; shorter lines and runs stay, however common.  White space parts words, in
scripts written without it each character is a word, and an empty line counts as one
word.  Runs may repeat within one document.  Rows equal in ``doc_id`` and ``text`` are one
document: they are not copies of each other, and all get the same result.
NULL and empty texts stay as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.llm.common import document_key, stored
from strata.llm.suffixes import INTERVAL, repeated_intervals, shortest_runs

MIN_WORDS = 50

# Thai, Lao, Myanmar, Khmer, kana and Han: scripts written without spaces.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_CHARACTER, _WORD = re.compile(f"[{_UNSPACED}]"), re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")


def count_words(line: str) -> int:
    """Words of a line, at least one."""
    spaced = line.isascii() or not _CHARACTER.search(line)
    return len(line.split() if spaced else _WORD.findall(line)) or 1


def line_weights(lines: list[str], text: str) -> list[int]:
    """Words of each line of ``text``; texts in Latin letters need no look at single characters."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return [count_words(line) for line in lines]
    return [len(line.split()) or 1 for line in lines]


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line with a 128-bit id of its text."""
    def of_text(text):
        lines = text.split("\n")
        ids = [xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass")) for line in lines]
        return ids, np.arange(len(lines)), *shortest_runs(line_weights(lines, text), min_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, pos, ahead, behind = zip(*map(of_text, batch.column("text").to_pylist()))
            seq = batch.column("seq").take(pa.array(np.repeat(np.arange(len(pos)), list(map(len, pos)))))
            yield pa.RecordBatch.from_arrays(
                [seq, *(pa.array(np.concatenate(x), pa.int32()) for x in (pos, ahead, behind)),
                 pa.array([x for line_ids in ids for x in line_ids], pa.binary())],
                names=["seq", "pos", "ahead", "behind", "token"])

    texts = docs.where(F.length("text") > 0).select(document_key().alias("seq"), "text")
    kind = texts.schema["seq"].dataType.simpleString()
    return texts.mapInArrow(run, f"seq {kind}, pos int, ahead int, behind int, token binary")


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines that occurred before: ``seq`` (the document's key), ``start`` and ``length``.

    Runs of one document may overlap.  Of a copy that overlaps the first occurrence, only the
    rest is listed.
    """
    found = repeated_intervals(stored(_lines(docs, min_words), "lines"))
    at = F.struct("seq", "start")
    first = (found.groupBy(*INTERVAL).agg(F.min(at).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    end = F.col("start") + F.col("length")
    begin = F.when(F.col("seq") == F.col("first.seq"), F.greatest("start", F.col("first.start") + F.col("length"))).otherwise(F.col("start"))
    return (found.join(first, INTERVAL).where(at != F.col("first"))
            .select("seq", begin.alias("start"), (end - begin).alias("length")).where("length > 0"))


@F.pandas_udf(StringType())
def _without_runs(text: pd.Series, runs: pd.Series) -> pd.Series:
    def keep(value, spans):
        if value is None or spans is None:
            return None
        lines = value.split("\n")
        change = np.zeros(len(lines) + 1, dtype=np.int64)
        for span in spans:
            change[span["start"]] += 1
            change[span["start"] + span["length"]] -= 1
        return "\n".join(line for line, copies in zip(lines, np.cumsum(change)) if not copies)
    return pd.Series([keep(*pair) for pair in zip(text, runs)], dtype=object)


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``kept``: its text without later copies.

    ``kept`` is an empty string when every line was a later copy, and NULL
    only for a NULL text.
    """
    runs = (later_copies(docs, min_words)
            .groupBy("seq").agg(F.collect_set(F.struct("start", "length")).alias("runs")))
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("seq")).join(runs, "seq", "left")
    changed = _without_runs(F.when(F.col("runs").isNotNull(), F.col("row.text")), F.col("runs"))
    return rows.select("row", F.coalesce(changed, F.col("row.text")).alias("kept"))
