"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import run_folder

# A stored table of at most this many fixed-width rows may be broadcast.
BROADCAST_ROWS = 500_000

# White space as Unicode defines it; Python's own \s also takes the separators U+001C to U+001F.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# A word with the space before it, or a run of white space.  Byte-level tokenizers never
# merge across these borders, so each chunk can be encoded by itself.
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def document_key() -> Column:
    """Identifies a document row: its ``doc_id`` and a hash of its ``text``.

    Ids may repeat or be NULL; rows equal in both columns are one document.
    Structs compare NULL fields as equal, so the key joins on NULL ids too.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared run folder and read back.

    Cuts the lineage: a lost executor costs no recomputation of what came
    before, and random or order-dependent columns keep their values.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """At the end of a task over texts: return memory that Arrow has no more use for.

    Spark keeps Python processes for later tasks, and they would keep it too.
    """
    pa.default_memory_pool().release_unused()


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of fixed-width rows for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df
