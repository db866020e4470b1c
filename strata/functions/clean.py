"""Cleaning expressions: trimming, code decoding, key surgery, dates, measures.

The code tables below are the warehouse's agreed labels.  Codes are compared
after trimming and upper-casing; anything not listed decodes to ``n/a``.
"""

from __future__ import annotations

from datetime import date, datetime
from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "n/a"

# Marital status codes of the CRM and their labels.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
# CRM gender codes and labels; the full words are not codes here.
CRM_GENDER = {"F": "Female", "M": "Male"}
# ERP gender values and labels; codes and full words both occur.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Product line codes and labels.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country aliases (compared upper-cased) and the names they stand for.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other blanks stay."""
    return F.trim(_col(c))


def fold_key(c: Column | str) -> Column:
    """Comparison form of a business key: upper-cased, trailing spaces removed.

    Joins and duplicate checks on text keys compare this form, so ``'cu1 '``
    and ``'CU1'`` name the same customer.  NULL stays NULL and never matches.
    """
    return F.upper(F.rtrim(_col(c)))


def decode(c: Column | str, mapping: Mapping[str, str], default: str = MISSING) -> Column:
    """Map a code to its label after trimming and upper-casing.

    Unknown codes, blanks and NULL give ``default``.  Several codes may share
    one label.
    """
    norm = F.upper(F.trim(_col(c)))
    expr = None
    for label in dict.fromkeys(mapping.values()):
        codes = [k for k, v in mapping.items() if v == label]
        cond = norm.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def standardize(c: Column | str, aliases: Mapping[str, str], missing: str = MISSING) -> Column:
    """Replace known aliases (case-insensitive) by their names.

    Blank or NULL values become ``missing``; any other value passes through
    trimmed, with its case kept.
    """
    t = F.trim(_col(c))
    expr = F.when(t.isNull() | (t == F.lit("")), F.lit(missing))
    norm = F.upper(t)
    for name in dict.fromkeys(aliases.values()):
        codes = [k.upper() for k, v in aliases.items() if v == name]
        expr = expr.when(norm.isin(codes), F.lit(name))
    return expr.otherwise(t)


def split_key(c: Column | str, category_chars: int = 5, number_from: int = 7) -> tuple[Column, Column]:
    """Cut a composite product key by position.

    Returns ``(category_id, product_number)``: the first ``category_chars``
    characters with hyphens turned into underscores, and the key from
    character ``number_from`` on (empty when the key is shorter).
    """
    k = _col(c)
    cat = F.replace(F.substring(k, 1, category_chars), F.lit("-"), F.lit("_"))
    number = F.substr(k, F.lit(number_from))
    return cat, number


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``, compared ignoring case; other values pass."""
    k = _col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(k, 1, n)) == F.lit(prefix.upper()),
                  F.substr(k, F.lit(n + 1))).otherwise(k)


def strip_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def fill_default(c: Column | str, value) -> Column:
    """Replace NULL by ``value``; every other value, negative ones too, stays."""
    return F.coalesce(_col(c), F.lit(value))


def int_to_date(c: Column | str, strict: bool = False) -> Column:
    """Turn a ``yyyyMMdd`` integer into a date.

    Zero, NULL, a decimal text (minus sign included) of other than eight
    characters, or eight digits that are not a calendar date give NULL.  No
    range test applies.  The date is assembled arithmetically (year, month
    and day by integer division, the day checked against the month's last
    day), which avoids running a text parser on every value.  With
    ``strict=True`` an eight-character value that is not a date raises
    instead.
    """
    v = _col(c)
    year = F.call_function("div", v, F.lit(10000))
    month = F.pmod(F.call_function("div", v, F.lit(100)), F.lit(100))
    day = F.pmod(v, F.lit(100))
    eight = (v >= 10000000) & (v <= 99999999)
    first = F.make_date(year, month, F.lit(1))
    in_month = (month >= 1) & (month <= 12)
    valid = F.when(eight & in_month, (day >= 1) & (day <= F.dayofmonth(F.last_day(first))))
    parsed = F.date_add(first, (day - 1).cast("int"))
    if strict:
        bad = F.raise_error(F.concat(F.lit("not a yyyyMMdd date: "), v.cast("string")))
        return F.when(v.isNull() | ~eight, F.lit(None).cast("date")).when(valid, parsed).otherwise(
            bad.cast("date"))
    return F.when(valid, parsed)


def last_date_on_or_before(as_of: datetime | date) -> date:
    """The last calendar date whose midnight is not after ``as_of``.

    A date column compared with this date gives the same answer as comparing
    its midnight with ``as_of``, and the comparison stays a plain date
    predicate that Parquet scans can push down.
    """
    return as_of.date() if isinstance(as_of, datetime) else as_of


def null_after(c: Column | str, as_of: datetime | date) -> Column:
    """Blank out dates later than ``as_of``; earlier and equal values stay."""
    return F.when(_col(c) <= F.lit(last_date_on_or_before(as_of)), _col(c))


def prefer(c: Column | str, *fallbacks: Column | str, missing: str = MISSING) -> Column:
    """First value that is neither NULL nor ``missing``, trying fallbacks in order.

    The last fallback is taken as it is when not NULL, so an ERP value of
    ``n/a`` still gives ``n/a``.
    """
    firsts = [F.nullif(_col(c), F.lit(missing))]
    firsts += [F.nullif(_col(f), F.lit(missing)) for f in fallbacks[:-1]]
    rest = [_col(f) for f in fallbacks[-1:]]
    return F.coalesce(*firsts, *rest, F.lit(missing))


def repaired_measures(amount: Column | str, quantity: Column | str,
                      price: Column | str) -> tuple[Column, Column]:
    """Repair a sales line's amount and unit price; both rules read raw values.

    The amount becomes ``quantity * abs(price)`` when it is NULL, not
    positive, or differs from that product.  The price becomes
    ``amount / quantity`` (integer division toward zero, NULL for a zero
    quantity) when it is NULL or not positive.  The two results must be
    projected together: feeding one into the other changes the answer.
    Integer overflow raises under ANSI mode.
    """
    a, q, p = _col(amount), _col(quantity), _col(price)
    expected = q * F.abs(p)
    amount_out = F.when(a.isNull() | (a <= 0) | (a != expected), expected).otherwise(a)
    price_out = F.when(p.isNull() | (p <= 0), int_div(a, F.nullif(q, F.lit(0)))).otherwise(p)
    return amount_out.cast("int"), price_out.cast("int")


def int_div(a: Column | str, b: Column | str) -> Column:
    """Integer division truncating toward zero (``a div b``); NULL if either is NULL."""
    return F.call_function("div", _col(a), _col(b))
