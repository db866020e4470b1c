"""Balanced shards from sampled splitters.

Documents are ordered by a hash of their text, and equal texts by a hash of
the rest, so that the order is random and copies lie together.  A sample of
keys, drawn with a chance in proportion to size, gives quantile boundaries that
cut this order into many ranges of about equal size.  A text so common
that it fills several ranges has several equal boundaries; its copies are
subdivided by the second hash.  Ranges that still come out overfull are
subdivided again by a new sample of their own.

Every range is then small enough for one task to sum up.  Its exact size is
added to those before it, which gives each document its exact place in the
whole order and with it its shard and slot.  All shards have the same size to
within a document, or ``TOGETHER`` of a shard where copies are kept together.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

SHARDS = 16
# There are as many ranges as hold about this many documents each, but at least so many.
RANGE_ROWS = 1_000_000
LEAST_RANGES = 256
SAMPLED_PER_RANGE = 80
# Copies of one text stay in one shard if all of them take up at most this share of it.
TOGETHER = 0.01
# A range is subdivided if it holds more than this many times its share.
OVERFULL = 4


def text_size() -> Column:
    """UTF-8 bytes of the text (NULL: none) plus one, so that an empty text takes room too."""
    return F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long")) + F.lit(1)


def _splitters(keys: DataFrame, load: Column, total: float, ranges: int) -> np.ndarray:
    """Boundaries (text hash, row hash) between ``ranges`` ranges of about equal load."""
    # Half of the long's range, so that a chance of one takes every row.
    draw = F.pmod(F.xxhash64("by_text", "by_row", F.lit(7)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = keys.where(draw < load * F.lit(SAMPLED_PER_RANGE * ranges / total)).select("by_text", "by_row").toArrow()
    drawn = np.sort(np.array([tuple(row.values()) for row in sample.to_pylist()],
                             dtype=[("by_text", "i8"), ("by_row", "i8")]))
    if not len(drawn):
        return drawn
    return drawn[(np.arange(1, ranges) * len(drawn)) // ranges]


def _range_of(splitters: np.ndarray):
    """A column function that finds each key's range: the number of boundaries up to it."""
    texts, rows = splitters["by_text"], splitters["by_row"]
    edges, begins = np.unique(texts, return_index=True)
    repeated = edges[np.diff(np.append(begins, len(texts))) > 0]

    @F.pandas_udf("int")
    def find(by_text: pd.Series, by_row: pd.Series) -> pd.Series:
        key, row = by_text.to_numpy(), by_row.to_numpy()
        out = np.searchsorted(texts, key, "left")
        for text in np.intersect1d(key, repeated):
            mine = key == text
            begin, end = np.searchsorted(texts, text, "left"), np.searchsorted(texts, text, "right")
            out[mine] = begin + np.searchsorted(rows[begin:end], row[mine], "right")
        return pd.Series(out.astype(np.int32))
    return find


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    Shards have nearly equal sizes (see ``text_size``); slots count from 0 in
    each.  Rows equal in ``doc_id`` and ``text`` are told apart by nothing and may
    take each other's slot.  A table with fewer documents than shards leaves
    some shards empty.
    """
    text = F.coalesce("text", F.lit(""))
    keys = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_size().alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("by_text"), F.xxhash64("doc_id", text, F.lit(1)).alias("by_row")), "shard-keys")
    total = keys.agg(F.sum("size").alias("size"), F.count("*").alias("rows")).first()
    if not total["rows"]:
        return keys.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    ranges = max(LEAST_RANGES, total["rows"] // RANGE_ROWS)
    # A range is limited in bytes and in rows: many tiny texts are a load as well.
    load = F.col("size") / F.lit(float(total["size"])) + F.lit(1.0 / total["rows"])
    by_range = stored(keys.withColumn(
        "range", _range_of(_splitters(keys, load, 2.0, ranges))("by_text", "by_row")), "ranges")
    loads = by_range.groupBy("range").agg(F.sum(load).alias("load"), F.count("*").alias("n")).collect()
    by_range = by_range.withColumn("part", F.lit(0))
    for row in loads:
        if row["load"] > OVERFULL * 2.0 / ranges and row["n"] > OVERFULL:
            inside = by_range.where((F.col("range") == row["range"]))
            pieces = int(np.ceil(row["load"] * ranges / 2.0))
            find = _range_of(_splitters(inside, load, row["load"], pieces))
            by_range = by_range.withColumn("part", F.when(F.col("range") == row["range"], find("by_text", "by_row"))
                                           .otherwise(F.col("part")))

    place = ["range", "part"]
    sums = (by_range.groupBy(*place).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
            .orderBy(*place).collect())
    before = pd.DataFrame({"range": [r["range"] for r in sums], "part": [r["part"] for r in sums],
                           "size_before": [0, *accumulate(r["size"] for r in sums)][:-1],
                           "rows_before": [0, *accumulate(r["rows"] for r in sums)][:-1]})
    offsets = docs.sparkSession.createDataFrame(before, "range int, part int, size_before long, rows_before long")

    in_order = Window.partitionBy(*place).orderBy("by_text", "by_row").rowsBetween(Window.unboundedPreceding, 0)
    copies = Window.partitionBy(*place, "by_text")
    shard_size = total["size"] / shards
    # The sums of a text's copies reach no further than its range; a subdivided text goes by rows.
    placed = (by_range.withColumn("up_to", F.sum("size").over(in_order))
              .withColumn("row", F.row_number().over(in_order) - 1)
              .withColumn("copies_size", F.sum("size").over(copies))
              .withColumn("copies_up_to", F.max("up_to").over(copies))
              .join(F.broadcast(offsets), place))  # one row per range
    middle = F.when(F.col("copies_size") <= TOGETHER * shard_size,
                    F.col("copies_up_to") - F.col("copies_size") / 2).otherwise(F.col("up_to") - F.col("size") / 2)
    shard = F.least(F.floor((F.col("size_before") + middle) / F.lit(shard_size)), F.lit(shards - 1)).cast("int")
    placed = stored(placed.select("doc_id", "size", "text_crc32", shard.alias("shard"),
                                  (F.col("rows_before") + F.col("row")).alias("number")), "shards")
    first = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return (placed.join(F.broadcast(first), "shard")  # one row per shard
            .select("doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot")))
