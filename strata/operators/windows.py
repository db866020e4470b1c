"""Per-key ranking and next-row values that stay balanced when one key is hot.

A window partitioned by a key evaluates each key's rows in one task.  When
one key holds a large share of a table (a third of all rows is possible),
that task does a third of the work alone.  :func:`within_keys` splits the
rows of hot keys off first.  Those are range-partitioned on the full order
(a random tie-break spreads exact ties too), numbered inside each balanced
partition, and stitched together across partitions with a small table of
one row per partition and key.  All other keys use the ordinary window.
Both paths give the same result; only the work distribution differs.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

# A key with more rows than this is ranked on the hot path.
HOT_ROWS = 2_000_000

_PID, _POS, _R = "__w_part", "__w_pos", "__w_tie"


def hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_ROWS) -> DataFrame:
    """Keys holding more than ``hot_rows`` rows.

    Counted with a partial-then-final aggregation, so a hot key costs one
    row per task in the shuffle.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    return counts.filter(F.col("__rows") > hot_rows).drop("__rows")


def _plain(df: DataFrame, keys, order, rank, leads, last) -> DataFrame:
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    cols = {}
    if rank:
        cols[rank] = F.row_number().over(w)
    for name, c in leads.items():
        cols[name] = F.lead(c).over(w)
    if last:
        cols[last] = F.lead(F.lit(1)).over(w).isNull()
    return df.withColumns(cols)


def _hot(df: DataFrame, keys, order, rank, leads, last, partitions: int) -> DataFrame:
    """The hot-key rows, numbered across balanced range partitions."""
    shared_dir(df.sparkSession)
    key_cols = [F.col(k) for k in keys]
    src = {n: f"__src_{n}" for n in leads}
    # The random tie-break is stored before rows are placed by it: a retried task could draw other values.
    staged = (df.withColumns({src[n]: c for n, c in leads.items()}).withColumn(_R, F.rand(29))
                .checkpoint(eager=True))
    sort = [k.asc_nulls_first() for k in key_cols] + list(order) + [F.col(_R)]
    tagged = (staged.repartitionByRange(partitions, *sort).sortWithinPartitions(*sort)
                    .withColumn(_PID, F.spark_partition_id())
                    .withColumn(_POS, F.monotonically_increasing_id())
                    .checkpoint(eager=True))
    # One row per (partition, key): rows of the key in earlier partitions, and
    # the first values of the key in the next partition that holds it.
    pieces = tagged.groupBy(_PID, *keys).agg(
        F.count(F.lit(1)).alias("__cnt"), F.min(_POS).alias("__first"),
        *[F.min_by(src[n], _POS).alias(f"__first_{n}") for n in leads])
    wk = Window.partitionBy(*key_cols).orderBy(_PID)
    pieces = pieces.select(
        F.col(_PID).alias("__p"), *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], "__first",
        F.coalesce(F.sum("__cnt").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        F.lead(F.lit(1)).over(wk).isNotNull().alias("__more"),
        *[F.lead(f"__first_{n}").over(wk).alias(f"__next_{n}") for n in leads])
    # Inside a partition the rows of a key are contiguous in read position.
    wp = Window.partitionBy(_PID).orderBy(_POS)
    has_next = F.lead(F.lit(1)).over(wp).isNotNull()
    same_next = has_next
    for k in key_cols:
        same_next = same_next & F.lead(k).over(wp).eqNullSafe(k)
    local = tagged.withColumns({"__same_next": same_next,
                                **{f"__lead_{n}": F.lead(src[n]).over(wp) for n in leads}})
    cond = local[_PID] == pieces["__p"]
    for i, k in enumerate(keys):
        cond = cond & local[k].eqNullSafe(pieces[f"__k{i}"])
    # ``pieces`` has at most one row per hot key and partition boundary.
    joined = local.join(F.broadcast(pieces), cond, "inner")
    out = {}
    if rank:
        out[rank] = (F.col("__before") + (F.col(_POS) - F.col("__first")) + F.lit(1)).cast("int")
    for n in leads:
        out[n] = F.when(F.col("__same_next"), F.col(f"__lead_{n}")).otherwise(F.col(f"__next_{n}"))
    if last:
        out[last] = ~F.col("__same_next") & ~F.col("__more")
    return joined.select(*[local[c] for c in df.columns], *[v.alias(k) for k, v in out.items()])


def within_keys(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank: str | None = None,
                leads: dict[str, Column] | None = None, last: str | None = None,
                hot_rows: int = HOT_ROWS, partitions: int | None = None) -> DataFrame:
    """Add, per key in ``order``: a 1-based ``rank``, next-row values and an is-last flag.

    ``leads`` maps output names to columns whose value on the next row of
    the same key is wanted (NULL on the last row).  ``order`` should be a
    total order within a key up to rows that are fully equal.  Keys with
    more than ``hot_rows`` rows are evaluated on the balanced hot path.
    """
    leads = leads or {}
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(df, keys, hot_rows).select(*[F.col(k).alias(f"__h{i}") for i, k in enumerate(keys)],
                                               F.lit(True).alias("__is_hot")).persist()
    try:
        if hot.count() == 0:
            return _plain(df, keys, order, rank, leads, last)
        cond = None
        for i, k in enumerate(keys):
            c = F.col(k).eqNullSafe(F.col(f"__h{i}"))
            cond = c if cond is None else cond & c
        # Spark broadcasts the list if it is small; nothing forces it to.
        flagged = df.join(hot, cond, "left")
        flagged = flagged.select(*df.columns, F.coalesce(F.col("__is_hot"), F.lit(False)).alias("__is_hot"))
        cold = _plain(flagged.filter(~F.col("__is_hot")).drop("__is_hot"), keys, order, rank, leads, last)
        warm = _hot(flagged.filter(F.col("__is_hot")).drop("__is_hot"), keys, order, rank, leads, last, n)
        return cold.unionByName(warm)
    finally:
        hot.unpersist()


def running_max_before(df: DataFrame, order: Sequence[Column], value: str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows strictly earlier in a global ``order``.

    A window over the whole table would run in one task.  Here rows are
    range-partitioned on the order and checkpointed; each partition's
    maximum (one row per partition) gives, by a running maximum over those
    few rows, the maximum of all earlier partitions, and a window inside
    each balanced partition adds the earlier rows of the same partition.
    ``order`` must be total (ties would make "earlier" ambiguous).  NULL
    values are ignored; the first row gets NULL.  ``df`` is checkpointed first,
    so that sampling the range bounds does not run its plan a second time.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.checkpoint(eager=True).repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn(_PID, F.spark_partition_id())
                .withColumn(_POS, F.monotonically_increasing_id())
                .checkpoint(eager=True))
    per_part = tagged.groupBy(_PID).agg(F.max(value).alias("__part_max"))
    # One row per partition, so this window over all of them is small.
    before = per_part.select(
        F.col(_PID).alias("__p"),
        F.max("__part_max").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))
        .alias("__earlier_parts"))
    inside = F.max(value).over(Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1))
    local = tagged.withColumn("__earlier_rows", inside)
    joined = local.join(F.broadcast(before), local[_PID] == before["__p"], "inner")
    return joined.select(*[local[c] for c in df.columns],
                         F.greatest(F.col("__earlier_parts"), F.col("__earlier_rows")).alias(name))
