"""Column expressions used by the cleaning and checking operators.

Every function takes and returns :class:`pyspark.sql.Column` objects built
from built-in Spark functions, so they stay inside whole-stage codegen.
"""

from strata.functions.clean import (
    COUNTRY_ALIASES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    decode,
    fill_default,
    fold_key,
    int_to_date,
    null_after,
    prefer,
    repaired_measures,
    split_key,
    standardize,
    strip_chars,
    strip_prefix,
    trim_spaces,
)

__all__ = [
    "COUNTRY_ALIASES", "CRM_GENDER", "ERP_GENDER", "MARITAL_STATUS", "PRODUCT_LINE",
    "decode", "fill_default", "fold_key", "int_to_date", "null_after", "prefer",
    "repaired_measures", "split_key", "standardize", "strip_chars", "strip_prefix",
    "trim_spaces",
]
