"""Benchmark decontamination: test items found inside documents.

An item is contained in a document when the document holds at least
``threshold`` of the item's distinct word shingles.  The search is a
size-partitioned MinHash containment search:

1. Items are partitioned by size (number of shingles, in powers of two).
   Each partition has its own MinHash sketch length: one more than the
   number of shingles an item of that size may miss.  An item's sketch is
   its smallest shingle hashes, those that fewer items hold first, so that a
   phrase common to many items does not tie each of them to every document with it.
2. A document that contains enough of an item must hold at least one hash
   of the item's sketch, however long the document is, because it cannot
   miss them all.  Documents are streamed against the sketches, which are a
   small fraction of the items; no document needs a signature of its own.
3. Each candidate pair is verified by exact containment: the item's shingles
   are compared as text with those of the document.

Everything runs as built-in DataFrame functions.

Words are runs of letters, marks and digits in lower case, so case and
punctuation do not hide a leak.  An item of fewer words than a shingle is
compared with document shingles of its own length, so it is found wherever its words
follow one another.  Items and documents without words, or with
NULL text, match nothing.  Documents equal in ``doc_id`` and ``text`` are one
document, and items equal in ``item_id`` and ``text`` are one item; an empty
table on either side gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import document_key, small, stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def words_of(text: str) -> Column:
    """Lower-case words of a text column, without punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(df: DataFrame, size: int) -> DataFrame:
    """One row per shingle of ``df`` (key, words): key and the shingle as a word array.

    A row with fewer words than ``size`` gives its whole sequence.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.lit(size - 1), F.lit(1)))
    return (df.where(F.size("words") > 0)
            .select("key", "words", F.explode(starts).alias("at"))
            .select("key", F.slice("words", F.col("at"), size).alias("shingle")))


def _sketches(items: DataFrame, threshold: float) -> DataFrame:
    """The smallest hashes of each item, as many as its size partition asks for."""
    hashes = items.select("key", F.xxhash64("shingle").alias("hash")).distinct()
    shared = hashes.groupBy("hash").agg(F.count("*").alias("items"))
    by_hash = F.array_sort(F.collect_set(F.struct("items", "hash")))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    # Rounded first: 1 - threshold is not exact in binary.
    length = F.floor(F.round(largest * F.lit(1.0 - threshold), 6)).cast("int") + F.lit(1)
    return (hashes.join(shared, "hash").groupBy("key").agg(by_hash.alias("hashes"))
            .select("key", F.explode(F.slice("hashes.hash", F.lit(1), length)).alias("hash")))


def find_contained(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
                   threshold: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item it contains.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Returns ``key`` (the document, see ``document_key``),
    ``item_id``, ``found`` and ``shingles`` (distinct shingles of the item in
    the document and in all) and ``containment``, their ratio.
    """
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    item_words = stored(items.select(item_key.alias("key"), words_of("text").alias("words")).where(F.size("words") > 0)
                        .distinct(), "item-words")
    short = [row[0] for row in item_words.select(F.size("words")).where(F.size("words") < shingle_words).distinct().collect()]
    item_shingles = stored(_shingles(item_words.where(F.size("words") >= shingle_words), shingle_words).distinct(), "item-shingles")
    sketch = small(stored(_sketches(item_shingles, threshold).withColumnRenamed("key", "item"),
                          "item-sketches"))

    documents = docs.select(document_key().alias("key"), "text")
    hashes = (_shingles(documents.select("key", words_of("text").alias("words")), shingle_words)
              .select("key", F.xxhash64("shingle").alias("hash")))
    candidates = stored(hashes.join(sketch, "hash").select("key", "item").distinct(), "leak-candidates")

    suspects = (documents.join(small(stored(candidates.select("key").distinct(), "leak-suspects")),
                               "key", "left_semi"))
    inside = _shingles(suspects.select("key", words_of("text").alias("words")), shingle_words)
    wanted = item_shingles.withColumnRenamed("key", "item")
    sizes = wanted.groupBy("item").agg(F.count("*").alias("shingles"))
    # A common shingle meets every item that holds it; only candidate pairs go on.
    found = (inside.join(wanted, "shingle").distinct()
             .join(candidates, ["key", "item"], "left_semi")
             .groupBy("key", "item").agg(F.count("*").alias("found")).join(sizes, "item"))
    for length in sorted(short):
        whole = item_words.where(F.size("words") == length).select(F.col("key").alias("item"), F.col("words").alias("shingle"))
        found = found.unionByName(_shingles(documents.select("key", words_of("text").alias("words")), length)
                                  .join(whole, "shingle").select("key", "item").distinct()
                                  .withColumns({"found": F.lit(1), "shingles": F.lit(1)}))
    return (found.where(F.col("found") >= F.col("shingles") * F.lit(threshold) - F.lit(1e-9))
            .select("key", F.col("item.item_id").alias("item_id"), "found", "shingles",
                    (F.col("found") / F.col("shingles")).alias("containment")))


def remove_contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
                        threshold: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    leaks = stored(find_contained(docs, items, shingle_words, threshold).select("key").distinct(), "leaks")
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    return rows.join(small(leaks), "key", "left_anti").select("row.*")
