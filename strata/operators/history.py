"""Version history: newest row per key and validity ranges of versions."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.windows import within_keys


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def rank_versions(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                  name: str = "flag_last", **options) -> DataFrame:
    """Number the rows of each key 1, 2, 3 ... in ``order_by`` order, without gaps.

    Keys with very many rows are numbered over several tasks; ``options`` go to
    :func:`strata.operators.windows.within_keys`.
    """
    return within_keys(df, keys, order_by, rank=name, **options)


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                drop_null_keys: bool = True) -> DataFrame:
    """Keep the first row per key in ``order_by`` order.

    Rows with a NULL key are dropped first when ``drop_null_keys``.  The
    ``row_number() == 1`` shape lets Spark insert a partial per-partition
    top-1 before the shuffle, so only one row per key and map task moves.
    """
    if drop_null_keys:
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
    tmp = "__version_rank"
    w = Window.partitionBy(*_cols(keys)).orderBy(*order_by)
    return df.withColumn(tmp, F.row_number().over(w)).filter(F.col(tmp) == 1).drop(tmp)


def newest_first(date_col: str, tiebreak: Sequence[str] = ()) -> list[Column]:
    """Order newest date first, NULL dates last, then ``tiebreak`` ascending, NULLs first."""
    return [F.col(date_col).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tiebreak]


def derive_validity(df: DataFrame, key: Column, start: str, order: Sequence[Column],
                    start_name: str = "start_date", end_name: str = "end_date") -> DataFrame:
    """Give each version a start date and an inclusive end date.

    Versions are grouped by ``key``; each ends the day before the next one in
    ``order`` starts.  The last version of a key, or one followed by a NULL
    start, gets a NULL (open) end.  Any end date the source states is ignored.
    """
    start_date = F.col(start).cast("date")
    keyed = df.withColumn("__version_key", key)
    ranged = within_keys(keyed, ["__version_key"], order, leads={"__next_start": start_date})
    return (ranged.withColumn(start_name, start_date)
                  .withColumn(end_name, F.date_sub(F.col("__next_start"), 1))
                  .drop("__version_key", "__next_start"))


def current_rows(df: DataFrame, end: str = "end_date") -> DataFrame:
    """Versions whose end is open (NULL)."""
    return df.filter(F.col(end).isNull())
