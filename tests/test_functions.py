"""Edge cases of the cleaning expressions on small hand-built rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from strata.functions import (
    COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, decode, fill_default, int_to_date, null_after, prefer,
    repaired_measures, split_key, standardize, strip_chars, strip_prefix, trim_spaces,
)

AS_OF = datetime(2026, 1, 1)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


MEASURES = [
    # amount, quantity, price -> amount out, price out
    ((50, 2, 25), (50, 25)),
    ((None, 2, 25), (50, 25)),
    ((-50, 2, 25), (50, 25)),
    ((40, 2, 25), (50, 25)),
    ((50, 2, None), (50, 25)),
    ((50, 2, -25), (50, 25)),
    ((40, 2, -25), (50, 20)),
    ((50, 2, 0), (0, 25)),
    ((None, 2, -25), (50, None)),
    ((None, 2, None), (None, None)),
    ((7, 2, None), (7, 3)),
    ((-7, 2, None), (None, -3)),
    ((50, 0, None), (50, None)),
    ((50, 0, 25), (0, 25)),
    ((50, None, 25), (50, 25)),
]


def test_repair_measures_reads_raw_values(spark):
    df = spark.createDataFrame([m for m, _ in MEASURES], "a int, q int, p int")
    amount, price = repaired_measures("a", "q", "p")
    got = [(r[0], r[1], r[2], r[3], r[4]) for r in df.select("a", "q", "p", amount, price).collect()]
    expected = {m: out for m, out in MEASURES}
    for a, q, p, a_out, p_out in got:
        assert (a_out, p_out) == expected[(a, q, p)], (a, q, p)


def test_repair_overflow_raises(spark):
    df = spark.createDataFrame([(1, 2_000_000_000, 2)], "a int, q int, p int")
    amount, _ = repaired_measures("a", "q", "p")
    with pytest.raises(Exception):
        df.select(amount).collect()


def test_decode_crm_and_erp_gender(spark):
    df = one_col(spark, [" f", "M ", "Female", "", None])
    assert values(df, decode("v", CRM_GENDER)) == ["Female", "Male", "n/a", "n/a", "n/a"]
    df = one_col(spark, [" male ", "F", "U", "n/a", "\tF"])
    assert values(df, decode("v", ERP_GENDER)) == ["Male", "Female", "n/a", "n/a", "n/a"]


def test_standardize_country(spark):
    df = one_col(spark, ["DE", "usa", " ", None, " France ", "UK", ""])
    assert values(df, standardize("v", COUNTRY_ALIASES)) == [
        "Germany", "United States", "n/a", "n/a", "France", "UK", "n/a"]


def test_split_key(spark):
    df = one_col(spark, ["AA-BB-X-1", "AA", None, "ÄA-BB-Ü"])
    cat, number = split_key("v")
    assert values(df, cat) == ["AA_BB", "AA", None, "ÄA_BB"]
    assert values(df, number) == ["X-1", "", None, "Ü"]


def test_strip_prefix_and_chars(spark):
    df = one_col(spark, ["NASCU1", "nasCU1", "NASNAS1", "CU1", None, " NASCU1"])
    assert values(df, strip_prefix("v", "NAS")) == ["CU1", "CU1", "NAS1", "CU1", None, " NASCU1"]
    df = one_col(spark, ["CU-0-1", "CU01", None, "A - B"])
    assert values(df, strip_chars("v", "-")) == ["CU01", "CU01", None, "A  B"]


def test_trim_keeps_tabs_and_inner_spaces(spark):
    # Made-up names with odd padding for the test.
    df = one_col(spark, ["  Ann  ", "\tAnn ", "A  nn", "   ", None, " Ann"])
    assert values(df, trim_spaces("v")) == ["Ann", "\tAnn", "A  nn", "", None, " Ann"]


def test_fill_default(spark):
    assert values(one_col(spark, [None, -5, 0], "int"), fill_default("v", 0)) == [0, -5, 0]


def test_int_to_date(spark):
    df = one_col(spark, [20101229, 18991231, 0, 5489, None, 20101332, 20610101, -1234567], "int")
    assert values(df, int_to_date("v")) == [date(2010, 12, 29), date(1899, 12, 31), None, None, None,
                                            None, date(2061, 1, 1), None]


def test_null_after(spark):
    df = one_col(spark, [date(2999, 1, 1), date(2026, 1, 1), date(2026, 1, 2), date(1916, 1, 1), None], "date")
    assert values(df, null_after("v", AS_OF)) == [None, date(2026, 1, 1), None, date(1916, 1, 1), None]


def test_prefer(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "n/a"),
                                (None, None)], "a string, b string")
    assert values(df, prefer("a", "b")) == ["Male", "Female", "n/a", "n/a", "n/a"]


def test_int_to_date_strict_raises_on_impossible_day(spark):
    df = one_col(spark, [20101332], "int")
    with pytest.raises(Exception):
        df.select(int_to_date("v", strict=True)).collect()
    ok = one_col(spark, [20101229, 0, None, 5489], "int")
    assert values(ok, int_to_date("v", strict=True)) == [date(2010, 12, 29), None, None, None]


def test_dataframe_level_cleaning(spark):
    from strata.operators.cleaning import fill_defaults, repair_measures, trim_columns
    df = spark.createDataFrame([(" a ", None, 40, 2, -25)], "t string, c int, a int, q int, p int")
    out = repair_measures(fill_defaults(trim_columns(df, ["t"]), {"c": 0}), "a", "q", "p").collect()[0]
    assert (out.t, out.c, out.a, out.p) == ("a", 0, 50, 20)
