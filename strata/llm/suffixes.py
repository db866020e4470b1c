"""A suffix array over many token sequences, built by distributed prefix doubling.

After round r, every suffix whose first 2^r tokens occur more than once holds
the rank of these tokens in sorted order.  Suffixes that share their first n
tokens form a longest-common-prefix interval.  For any n it is named by two
ranks: those of the first and of the last 2^r of the n tokens, with 2^r the
largest power of two up to n.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

INTERVAL = ["length", "head", "tail"]


def shortest_runs(weights: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each token, how many tokens from it on, and how many up to it, weigh ``least`` together.

    0 where the sequence ends first.  Weights are positive.
    """
    n, total = len(weights), np.concatenate([[0], np.cumsum(weights)])
    pos = np.arange(n)
    end = np.searchsorted(total, total[:-1] + least, "left")
    begin = np.searchsorted(total, total[1:] - least, "right") - 1
    return np.where(end <= n, end - pos, 0), np.where(begin >= 0, pos + 1 - begin, 0)


def _ranked(found: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Ranks of the values of ``columns`` that occur more than once, in their sorted order."""
    repeated = found.groupBy(*columns).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return stored(repeated.orderBy(*columns).withColumn("rank", F.monotonically_increasing_id()), name)


def repeated_intervals(tokens: DataFrame) -> DataFrame:
    """The shortest heavy runs of tokens, each with the interval it belongs to.

    ``tokens`` is a stored table with ``seq``, ``pos`` (from 0), ``token`` and the
    two columns of ``shortest_runs``, ``ahead`` and ``behind``.  The runs that
    begin and that end at each token cover exactly the maximal repeated runs of
    at least that weight.  Returns ``seq``, ``start`` and ``length`` with the
    columns of ``INTERVAL``; runs that hold a token or pair of parts that occurs
    only once are left out.  The number of rounds is the logarithm of the longest run.
    """
    first = _ranked(tokens, ["token"], "token-ranks")
    placed = stored(tokens.join(first, "token").select("seq", "pos", "rank", "ahead", "behind").distinct(),
                    "suffixes-1")
    runs = stored(placed.select("seq", F.explode(F.array(
        F.struct(F.col("pos").alias("start"), F.col("ahead").alias("length")),
        F.struct((F.col("pos") - F.col("behind") + 1).alias("start"), F.col("behind").alias("length")))).alias("run"))
        .select("seq", "run.start", "run.length").where("length > 0").distinct(), "runs")
    longest = runs.agg(F.max("length")).first()[0] or 0
    ranks, depth, found = placed.select("seq", "pos", "rank"), 1, None
    while True:
        here = runs.where(F.col("length").between(depth, 2 * depth - 1))
        named = here.join(ranks.select("seq", F.col("pos").alias("start"), F.col("rank").alias("head")),
                          ["seq", "start"])
        if depth == 1:
            named = named.withColumn("tail", F.col("head"))
        else:
            named = (named.withColumn("last", F.col("start") + F.col("length") - depth)
                     .join(ranks.select("seq", F.col("pos").alias("last"), F.col("rank").alias("tail")),
                           ["seq", "last"]))
        named = named.select("seq", "start", *INTERVAL)
        found = named if found is None else found.union(named)
        if 2 * depth > longest:
            return stored(found, "intervals")
        in_order = Window.partitionBy("seq").orderBy("pos")
        pairs = (ranks.select("seq", "pos", F.col("rank").alias("head"),
                              F.lead("rank", depth).over(in_order).alias("tail"),
                              F.lead("pos", depth).over(in_order).alias("next"))
                 .where(F.col("next") == F.col("pos") + depth).drop("next"))
        doubled = _ranked(pairs, ["head", "tail"], "pair-ranks")
        depth *= 2
        ranks = stored(pairs.join(doubled, ["head", "tail"]).select("seq", "pos", "rank"), f"suffixes-{depth}")
