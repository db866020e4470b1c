"""Left joins on folded business keys, surrogate-key lookups and as-of matches."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import fold_key
from strata.session import shared_dir

_KEY = "__join_key"
# Up to so many keys, of eight bytes each, are sent to the rows of a large table, which then stay where they are.
BROADCAST_KEYS = 4_000_000
# The same for the rows of a lookup table.
BROADCAST_ROWS = 2_000_000


def _left_join(left: DataFrame, right: DataFrame, key: str, condition: Column) -> DataFrame:
    """Left join on ``key`` and ``condition``, with one key column in the result."""
    lhs, rhs = left.alias("__l"), right.alias("__r")
    joined = lhs.join(rhs, (F.col(f"__l.{key}") == F.col(f"__r.{key}")) & condition, "left")
    return joined.select(*[F.col(f"__l.{c}") for c in left.columns],
                         *[F.col(f"__r.{c}") for c in right.columns if c != key])


def key_hashes(df: DataFrame, key: Column) -> DataFrame:
    """The distinct hashes of a key, NULL among them, for :func:`with_keys`."""
    return df.select(F.xxhash64(key).alias(_KEY)).distinct()


def with_keys(df: DataFrame, key: Column, hashes: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose key has one of ``hashes``, or with ``left_anti`` all others.

    Other keys may share a hash.  Both kinds use the same hashes, so each row of a table is
    in exactly one of the two results.
    """
    if hashes.count() <= BROADCAST_KEYS:
        hashes = F.broadcast(hashes)
    return df.withColumn(_KEY, F.xxhash64(key)).join(hashes, _KEY, how).drop(_KEY)


def join_totals(totals: DataFrame, dimension: DataFrame, key: str, attributes: Sequence[str],
                measures: Sequence[str]) -> DataFrame:
    """Attach dimension attributes to sums, as joining every summed row would.

    A row that matches several dimension rows counts once for each.  The
    dimension is reduced to its distinct (key, attributes) first, with the number
    of rows behind each, and the sums are multiplied by that number.  A key with
    very many dimension rows thus joins as few rows as it has different attributes.
    """
    copies = (dimension.filter(F.col(key).isNotNull()).groupBy(key, *attributes)
                       .agg(F.count(F.lit(1)).alias("__copies")))
    joined = totals.join(copies, key, "left")
    return joined.withColumns({m: F.col(m) * F.coalesce("__copies", F.lit(1)) for m in measures}).drop("__copies")


def enrich(base: DataFrame, base_key: str,
           sources: Sequence[tuple[DataFrame, str, Sequence[str]]],
           fold_keys: bool = True) -> DataFrame:
    """Left-join several attribute sources to ``base`` on one business key.

    Each source is ``(df, key_column, columns_to_add)``.  Keys match when
    equal after folding (upper case, trailing spaces removed); NULL never
    matches.  Unmatched base rows keep NULL attributes, and a key repeated in
    a source multiplies the base row.  All joins use the same computed key
    column, so the base side is shuffled once and its partitioning is reused
    by every following join.
    """
    k = fold_key(base_key) if fold_keys else F.col(base_key)
    out = base.withColumn(_KEY, k)
    for other, other_key, columns in sources:
        ok = fold_key(other_key) if fold_keys else F.col(other_key)
        right = other.select(ok.alias(_KEY), *[F.col(c) for c in columns]).filter(F.col(_KEY).isNotNull())
        out = out.join(right, _KEY, "left")
    return out.drop(_KEY)


def lookup_keys(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str,
                key: str, fold_keys: bool = False) -> DataFrame:
    """Attach a dimension's surrogate ``key`` to fact rows by business key.

    A miss gives NULL (there is no unknown member); a business key held by
    several dimension rows multiplies the fact row.  Spark chooses broadcast
    or sort-merge from the dimension's measured size, and adaptive execution
    splits skewed fact partitions (one product can hold a tenth of all lines).
    """
    fk = fold_key(fact_key) if fold_keys else F.col(fact_key)
    dk = fold_key(dim_key) if fold_keys else F.col(dim_key)
    right = dim.select(dk.alias(_KEY), F.col(key)).filter(F.col(_KEY).isNotNull())
    return fact.withColumn(_KEY, fk).join(right, _KEY, "left").drop(_KEY)


def lookup_small(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, key: str, fold_keys: bool = False) -> DataFrame:
    """:func:`lookup_keys` that leaves the fact's rows where they are if the dimension, which is counted first, is small enough."""
    if dim.count() <= BROADCAST_ROWS:
        dim = F.broadcast(dim)
    return lookup_keys(fact, fact_key, dim, dim_key, key, fold_keys)


def _key_blocks(dim: DataFrame, dim_key: str, key: str) -> DataFrame:
    """One row for every 64 neighbouring values of ``dim_key``: which of them exist, and their surrogate keys.

    ``first`` is the smallest surrogate key and ``found`` has a bit for each value.  ``more`` lists the values
    with several rows and how many follow the first.  ``in_order`` tells whether the keys run on in the order of the values.
    """
    value = F.col(dim_key).cast("long")
    rows = (dim.where(F.col(dim_key).isNotNull())
            .select(F.shiftright(value, 6).alias("block"), value.bitwiseAND(63).cast("int").alias("slot"), F.col(key).cast("long").alias("key"))
            # Both sums find the rows of a block in one task.
            .repartition("block").groupBy("block", "slot")
            .agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count("key").alias("n")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot"))
    blocks = rows.groupBy("block").agg(
        F.min("first").alias("first"), F.bit_or(bit).alias("found"), F.bool_and(F.expr("last - first + 1 = n")).alias("whole"),
        F.array_sort(F.collect_list(F.struct("slot", "first", "last", "n"))).alias("rows"))
    follows = F.slice("rows.first", F.lit(2), F.size("rows")) == F.transform(
        F.slice("rows.last", F.lit(1), F.size("rows") - 1), lambda last: last + 1)
    more = F.transform(F.filter("rows", lambda r: r["n"] > 1), lambda r: F.struct(r["slot"].alias("slot"), (r["n"] - 1).alias("n")))
    return blocks.select("block", "first", "found", more.alias("more"), (F.col("whole") & follows).alias("in_order"))


def lookup_numbered(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, key: str) -> DataFrame:
    """:func:`lookup_keys` for a dimension numbered in the order of a whole-number business key.

    A row's surrogate key then follows from how many rows come before it, so 64 neighbouring business keys
    fit into one small row.  These are sent to the fact's rows, which stay where they are, even for
    very many dimension rows.  If the keys are in another order or the business keys lie too far apart,
    this is an ordinary join.
    """
    shared_dir(dim.sparkSession)
    blocks = _key_blocks(dim, dim_key, key).checkpoint()
    n, in_order = blocks.agg(F.count("block"), F.bool_and("in_order")).first()
    if n > BROADCAST_ROWS or in_order is False:
        return lookup_keys(fact, fact_key, dim, dim_key, key)
    value = F.col(f"__l.{fact_key}").cast("long")
    slot = value.bitwiseAND(63).cast("int")
    joined = fact.alias("__l").join(F.broadcast(blocks.alias("__r")), F.shiftright(value, 6) == F.col("__r.block"), "left")
    # The bits up to the value's own, which becomes the sign.
    upto = F.call_function("shiftleft", F.col("__r.found"), 63 - slot)

    def further(counts):
        return F.aggregate("__r.more", F.lit(0).cast("long"), lambda n, r: n + F.when(counts(r["slot"]), r["n"]).otherwise(0))
    first = F.col("__r.first") + F.bit_count(upto) - 1 + further(lambda other: other < slot)
    keys = F.when(upto < 0, F.sequence(first, first + further(lambda other: other == slot)))
    return joined.select("__l.*", F.explode_outer(keys).alias(key))


def versions_at(lines: DataFrame, line_key: str, at: str, versions: DataFrame,
                version_key: str, start: str, end: str, columns: Sequence[str],
                fold_keys: bool = True) -> DataFrame:
    """Match each line to every version of its key valid at the line's date.

    A version is valid when ``start <= at`` and ``end`` is NULL or
    ``at <= end``.  A line without a match, or with a NULL date, keeps one
    row with NULL version columns.  This is an equi-join on the key with a
    range condition, so it partitions on the key rather than comparing pairs.
    """
    lk = fold_key(line_key) if fold_keys else F.col(line_key)
    vk = fold_key(version_key) if fold_keys else F.col(version_key)
    v = versions.select(vk.alias(_KEY), F.col(start).alias("__vs"), F.col(end).alias("__ve"),
                        *[F.col(c) for c in columns]).filter(F.col(_KEY).isNotNull())
    left = lines.withColumn(_KEY, lk)
    valid = (F.col("__vs") <= F.col(at)) & (F.col("__ve").isNull() | (F.col(at) <= F.col("__ve")))
    return _left_join(left, v, _KEY, valid).drop(_KEY, "__vs", "__ve")
