"""DataFrame-level forms of the cleaning expressions, for several columns at once."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import repaired_measures, trim_spaces


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces from each listed column; tabs and inner spaces stay."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each column by its default; every other value stays."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def repair_measures(df: DataFrame, amount: str = "sls_sales", quantity: str = "sls_quantity",
                    price: str = "sls_price") -> DataFrame:
    """Repair amount and price in one projection, both rules reading the raw values."""
    amount_out, price_out = repaired_measures(amount, quantity, price)
    return df.withColumns({amount: amount_out, price: price_out})
