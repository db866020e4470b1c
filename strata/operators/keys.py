"""Dense surrogate keys 1..N in a global order, computed without one-task windows."""

from __future__ import annotations

from itertools import accumulate
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir

_PID = "__key_part"
_MID = "__key_pos"
_TIE = "__key_tie"


def assign_keys(df: DataFrame, order_by: Sequence[Column], name: str,
                partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in ``order_by`` order, as ``row_number()`` over the whole table would.

    A window without a partition would pull every row into one task.  Instead
    the rows are range-partitioned on the order (Spark samples the bounds),
    sorted within each partition and tagged with their partition and position.
    That tagged copy is checkpointed to the shared checkpoint folder so that
    the per-partition row counts and the final keys come from one and the same
    partitioning.  Only the partition counts -- one number per partition --
    reach the driver, where their prefix sums become each partition's offset.

    The result does not depend on where the bounds fall, only on the order;
    rows that tie on the whole order are equal and may take their keys in
    any order.  The input is checkpointed before the bounds are sampled, so the
    plan feeding it runs once, and a task that is retried after an executor is
    lost sends every row where the first attempt did.  The checkpoints make the
    call eager.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The random last sort key spreads rows that tie on the whole order (exact
    # repeats, which are interchangeable) over several partitions.
    # Its values are stored first, because a retried task could draw others.
    source = df.withColumn(_TIE, F.rand(13)).checkpoint(eager=True)
    tagged = (source.repartitionByRange(n, *order_by, F.col(_TIE))
                    .sortWithinPartitions(*order_by, F.col(_TIE))
                    .withColumn(_PID, F.spark_partition_id())
                    .withColumn(_MID, F.monotonically_increasing_id())
                    .checkpoint(eager=True))
    counts = dict(tagged.groupBy(_PID).count().collect())
    pids = sorted(counts)
    starts = [0] + list(accumulate(counts[p] for p in pids))[:-1]
    before = dict(zip(pids, starts))
    # An array indexed by partition number: one step per row, however many partitions there are.
    offset = F.get(F.lit([before.get(p, 0) for p in range(max(pids) + 1)]), F.col(_PID)) if pids else F.lit(0)
    position = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    key = (offset.cast("long") + position + F.lit(1)).alias(name)
    return tagged.select(key, *[F.col(c) for c in df.columns])


def band_limits(df: DataFrame, column: str, bands: int) -> list:
    """The values above which each higher one of ``bands`` equal bands of ``df``'s rows begins.

    A row is above limit k if at least k / ``bands`` of all rows have a strictly
    smaller value.  ``column`` has no NULLs.  Rows are sorted over range partitions;
    only the limits reach the driver.
    """
    numbered = assign_keys(df.select(column), [F.col(column).asc()], "place")
    n = numbered.count()
    places = [-(-k * n // bands) for k in range(1, bands)]
    at = {r["place"]: r[column] for r in numbered.filter(F.col("place").isin(places)).collect()}
    return [at[p] for p in places if n]
