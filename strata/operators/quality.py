"""Data-quality checks.  Each returns the offending rows as a DataFrame.

An empty result means the rule holds.  A predicate that evaluates to NULL is
not a violation, matching SQL's three-valued logic.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce
from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import fold_key, repaired_measures
from strata.functions.clean import last_date_on_or_before


def _any(conds: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def key_violations(df: DataFrame, keys: Sequence[str], count_name: str = "tot_count") -> DataFrame:
    """Key values held by more than one row, plus the NULL key when any row has it.

    A single NULL key is reported.  Counting is a partial-then-final
    aggregation, so a hot key does not gather its rows in one task.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    null_key = _any(F.col(k).isNull() for k in keys)
    return counted.filter((F.col(count_name) > 1) | null_key)


def padded(c: Column | str, side: str = "both") -> Column:
    """True when a value has leading (``side="leading"``) or leading or trailing spaces."""
    col = F.col(c) if isinstance(c, str) else c
    if side == "leading":
        return col != F.ltrim(col)
    return col != F.trim(col)


def untrimmed(df: DataFrame, cols: Sequence[str], side: str = "both") -> DataFrame:
    """Rows where any listed column carries leading or trailing spaces."""
    return df.filter(_any(padded(c, side) for c in cols))


def value_counts(df: DataFrame, table: str, cols: Sequence[str],
                 keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """``(table_name, column_name, value, row_count)`` for each distinct value.

    All columns are counted in one scan: the row is unpivoted into
    ``(column_name, value)`` pairs and counted with partial aggregation.
    NULL is a value of its own.  ``keep`` maps a column to a predicate; with
    it, rows where no column qualifies are dropped before the unpivot, and
    pairs that do not qualify after it, so clean rows are never expanded.
    """
    if keep is not None:
        df = df.filter(_any(keep(F.col(c)) for c in cols))
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("p")).select("p.column_name", "p.value")
    if keep is not None:
        pairs = pairs.filter(keep(F.col("value")))
    return (pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(table).alias("table_name"), "column_name", "value", "row_count"))


def null_or_below(df: DataFrame, col: str, minimum: int = 0) -> DataFrame:
    """Rows whose ``col`` is NULL or below ``minimum``."""
    return df.filter(F.col(col).isNull() | (F.col(col) < minimum))


def out_of_order(pairs: Sequence[tuple[str, str]]) -> Column:
    """Predicate: any ``earlier`` value lies after its ``later`` partner."""
    return _any(F.col(a) > F.col(b) for a, b in pairs)


def bad_int_date(c: Column | str, lo: int = 19000101, hi: int = 20500101) -> Column:
    """Predicate for a ``yyyyMMdd`` key that is not positive, not 8 characters or out of range."""
    col = F.col(c) if isinstance(c, str) else c
    return (col <= 0) | (F.length(col.cast("string")) != 8) | (col < lo) | (col > hi)


def invalid_int_dates(df: DataFrame, cols: Sequence[str], lo: int = 19000101,
                      hi: int = 20500101) -> DataFrame:
    """``(column_name, bad_value, row_count)`` per column and distinct bad date key; 0 shows as NULL."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))
        for c in cols])).alias("p")).select("p.column_name", "p.v")
    return (pairs.filter(bad_int_date("v", lo, hi))
                 .groupBy("column_name", F.nullif(F.col("v"), F.lit(0)).alias("bad_value"))
                 .agg(F.count(F.lit(1)).alias("row_count")))


def bad_measures(amount: str, quantity: str, price: str) -> Column:
    """Predicate: a NULL or non-positive member, or amount != quantity * price (no abs)."""
    a, q, p = F.col(amount), F.col(quantity), F.col(price)
    return (a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
            | (a != q * p))


def measure_violations(df: DataFrame, amount: str = "sls_sales", quantity: str = "sls_quantity",
                       price: str = "sls_price", only_invalid: bool = True) -> DataFrame:
    """Distinct measure triples beside the values the repair gives them.

    With ``only_invalid`` (the default) only violating triples are listed;
    otherwise every distinct triple is, for reviewing a repaired table.
    """
    triples = df.select(amount, quantity, price)
    if only_invalid:
        triples = triples.filter(bad_measures(amount, quantity, price))
    triples = triples.distinct()
    a_out, p_out = repaired_measures(amount, quantity, price)
    return triples.select(amount, quantity, price, a_out.alias("sales_out"), p_out.alias("price_out"))


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
            null_aware: bool = False, fold_keys: bool = True) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, shown as the child holds them.

    The default is an anti join on the folded keys, which ignores NULL parent
    keys.  ``null_aware=True`` gives SQL ``NOT IN`` semantics: one NULL parent
    key empties the result.  That flag is a relation of at most one row, so
    broadcasting it is safe at any scale; no null-aware anti join (which must
    broadcast the whole parent) is planned.
    """
    ck = fold_key(child_key) if fold_keys else F.col(child_key)
    pk = fold_key(parent_key) if fold_keys else F.col(parent_key)
    keys = child.select(child_key).filter(F.col(child_key).isNotNull()).distinct()
    parents = parent.select(pk.alias("__pk")).filter(F.col("__pk").isNotNull())
    found = keys.join(parents, ck == F.col("__pk"), "left_anti")
    if not null_aware:
        return found
    null_flag = (parent.filter(F.col(parent_key).isNull()).select(F.lit(1).alias("__one"))
                       .limit(1))
    return (found.withColumn("__one", F.lit(1))
                 .join(F.broadcast(null_flag), "__one", "left_anti").drop("__one"))


def out_of_range(col: str, lo: date, as_of: datetime | date) -> Column:
    """Predicate: the date ``col`` lies before ``lo`` or after ``as_of``."""
    c = F.col(col)
    return (c < F.lit(lo)) | (c > F.lit(last_date_on_or_before(as_of)))


def long_text(df: DataFrame, table: str, cols: Sequence[str], limit: int = 50) -> DataFrame:
    """``(table_name, column_name, value, char_length, row_count)`` of values over ``limit`` characters."""
    counted = value_counts(df, table, cols, keep=lambda c: F.length(c) > limit)
    return counted.select("table_name", "column_name", "value",
                          F.length("value").alias("char_length"), "row_count")


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows occurring at least twice (NULL equal to NULL), with their count."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
              .filter(F.col(count_name) > 1))
