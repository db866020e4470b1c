"""Document fingerprints from closed syncmers.

A text is read as a sequence of words, and every run of ``k`` words is a k-mer.  A
k-mer is kept as an anchor if, of its inner runs of ``s`` words, one with the
smallest hash stands at its start or end.  That depends on nothing outside the
k-mer, so a passage keeps its anchors wherever it is moved and whatever is edited
around it.  Neighbouring anchors are at most ``k - s`` words apart: no passage goes
without.

A fingerprint lists the anchors in order.  Each mark holds a 32-bit hash of the
k-mer and, in its last hexadecimal digit, how many words it stands after the anchor
before (or the start), so the places of all anchors can be read from it.  Two texts
are alike as far as they share marks: the same words in the same places to each other.

Words are runs of letters, marks and digits in lower case; in scripts written without
spaces each character is a word.  A text of fewer than ``k`` words has one mark for all
of them, a text without words one for its characters, and an empty or NULL text none.
Everything runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
INNER_WORDS = 2

# Code points of scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"
_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+|[{_UNSPACED}]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` reads it."""
    return F.get(F.transform(F.array(value), body), 0)


def _mark(content: Column, gap: Column) -> Column:
    """A mark from a 64-bit hash and the distance to the anchor before."""
    return F.shiftleft(content.bitwiseAND(0xFFFFFFFF), 4).bitwiseOR(gap.cast("long"))


def _run(items: Column, at: Column, length: int) -> list[Column]:
    return [F.get(items, at + i if i else at) for i in range(length)]


def fingerprint(text: str, k: int = WORDS, s: int = INNER_WORDS) -> Column:
    """The marks of a text column, as an array of longs."""
    if not 0 < s < k - 1 or k > s + 15:
        raise ValueError("anchors need 0 < s < k - 1 and k <= s + 15")
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.transform(F.regexp_extract_all(F.lower(content), F.lit(_WORD), F.lit(0)), lambda word: F.xxhash64(word))

    def anchors(words: Column, inner: Column) -> Column:
        def closed(at):
            first, *middle, last = _run(inner, at, k - s + 1)
            return F.least(first, last) <= (F.least(*middle) if len(middle) > 1 else middle[0])
        places = F.filter(F.sequence(F.lit(0), F.size(words) - k), closed)
        return _let(places, lambda at: F.transform(at, lambda place, i: _mark(
            F.xxhash64(*_run(words, place, k)), place - F.coalesce(F.get(at, i - 1), F.lit(0)))))

    def marks(words: Column) -> Column:
        inner = F.transform(F.sequence(F.lit(0), F.size(words) - s), lambda at: F.xxhash64(*_run(words, at, s)))
        return (F.when(F.size(words) >= k, _let(inner, lambda inner: anchors(words, inner)))
                 .when(F.size(words) > 0, F.array(_mark(F.xxhash64(words), F.lit(0))))
                 .when(content != "", F.array(_mark(F.xxhash64(content), F.lit(0))))
                 .otherwise(F.array().cast("array<bigint>")))
    return _let(words, marks)


def printed(marks: Column) -> Column:
    """A fingerprint as text: nine hexadecimal digits for each mark."""
    return F.array_join(F.transform(marks, lambda mark: F.lpad(F.lower(F.hex(mark)), 9, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Shared marks of two fingerprints as a share of all their marks, from 0 to 1; two empty ones are alike."""
    return F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0).otherwise(
        F.size(F.array_intersect(one, other)) / F.greatest(F.size(F.array_union(one, other)), F.lit(1)))
