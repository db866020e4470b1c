"""Language identification: words first, then shorter and shorter character n-grams.

A known word counts with its log frequency in each language.  A word the
model does not know is scored by its character n-grams: those of the longest
length of which the model knows any, in equal parts, so that each word has one
vote.  A text's languages are compared by the sum over all its words.

The model is fitted on a bounded sample of labelled texts (``TEXTS_PER_LANGUAGE``),
so it can be sent to every task.  Words and n-grams that the sample holds only once in
a language say little about it and are not learned.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import release_memory, stored

TEXTS_PER_LANGUAGE = 2_000
LEAST_COUNT = 2
LONGEST = 4
UNDETERMINED = "und"
# Scores of words seen so far are kept; the store starts anew at this size.
CACHED_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Frequencies:
    """Log frequencies of words or n-grams: one row of ``logs`` for each, one column for each language."""
    rows: dict[str, int]
    logs: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table, languages: tuple[str, ...]) -> Frequencies:
        """From the columns ``lang``, ``key`` and ``n``; half a count is added everywhere."""
        keys = counts.column("key").combine_chunks().dictionary_encode()
        table = np.full((len(keys.dictionary), len(languages)), 0.5)
        place = {language: i for i, language in enumerate(languages)}
        at = np.array([place[language] for language in counts.column("lang").to_pylist()], dtype=int)
        np.add.at(table, (keys.indices.to_numpy(), at), counts.column("n").to_numpy())
        return cls({key: i for i, key in enumerate(keys.dictionary.to_pylist())},
                   np.log(table / np.maximum(table.sum(axis=0), 1)).astype(np.float32))


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language of words and of n-grams, by length, of padded words."""
    languages: tuple[str, ...]
    words: Frequencies
    ngrams: dict[int, Frequencies]

    def score(self, word: str) -> np.ndarray:
        """Log frequency of ``word`` in each language, or its n-grams' mean; zeros if nothing is known."""
        known = self.words.rows.get(word)
        if known is not None:
            return self.words.logs[known]
        padded = f" {word} "
        for length in range(LONGEST, 0, -1):
            rows = self.ngrams[length].rows
            parts = [rows[x] for i in range(len(padded) - length + 1) if (x := padded[i:i + length]) in rows]
            if parts:
                return self.ngrams[length].logs[parts].mean(axis=0)
        return np.zeros(len(self.languages))


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn a model from the rows of ``labelled`` (``text``, ``lang``) that have both.

    Of a language with more than ``texts_per_language`` texts, about that many are
    used, chosen by a hash of the text.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    share = F.coalesce(*[F.when(F.col("lang") == lang, math.ceil(1e6 * texts_per_language / sizes[lang]))
                         for lang in languages], F.lit(0))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
    words = stored(sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("key"))
                   .where("key <> ''").groupBy("lang", "key").agg(F.count("*").alias("n")), "word-counts")

    padded = words.select("lang", F.concat(F.lit(" "), F.col("key"), F.lit(" ")).alias("word"), "n")
    grams = (padded.select("lang", "word", "n", F.explode(F.sequence(F.lit(1), F.lit(LONGEST))).alias("length"))
             .select("lang", "word", "n", "length", F.explode(F.sequence(
                 F.lit(1), F.greatest(F.length("word") - F.col("length") + 1, F.lit(1)))).alias("at"))
             .groupBy("lang", "length", F.substring("word", F.col("at"), F.col("length")).alias("key"))
             .agg(F.sum("n").alias("n")))
    grams = grams.where(F.col("n") >= LEAST_COUNT).toArrow()
    return LanguageModel(
        languages, Frequencies.of(words.where(F.col("n") >= LEAST_COUNT).toArrow(), languages),
        {length: Frequencies.of(grams.filter(pc.field("length") == length), languages) for length in range(1, LONGEST + 1)})


def predictor(model: LanguageModel):
    """A function from a text to its language and the model's probability for it."""
    index: dict[str, int] = {}
    table = np.zeros((1024, len(model.languages)))

    def predict(text: str | None) -> tuple[str, float]:
        nonlocal table
        words = _WORD.findall(text.lower()) if text else []
        if not model.languages or not any(c.isalpha() for word in words for c in word):
            return UNDETERMINED, 0.0
        total, step = np.zeros(len(model.languages)), 100_000
        for at in range(0, len(words), step):
            some = words[at:at + step]
            if len(index) > CACHED_WORDS:
                index.clear()
            for word in set(some).difference(index):
                if len(index) == len(table):
                    table = np.concatenate([table, np.zeros_like(table)])
                table[len(index)] = model.score(word)
                index[word] = len(index)
            total += table[np.fromiter(map(index.__getitem__, some), np.int64, len(some))].sum(axis=0)
        best = int(total.argmax())
        return model.languages[best], float(1 / np.exp(total - total[best]).sum())
    return predict


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``lang_pred`` and ``score``.

    Only ``text`` is read, and all of it.  ``score`` is the model's probability
    of the predicted language, from 0 to 1.  A text that is NULL or has no
    letter gets ``und`` and 0, as does any text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Only texts go to Python, and a few at a time become Python strings.
    @F.arrow_udf("lang_pred string, score double")
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = predictor(shared.value)
        for batch in texts:
            pairs = [predict(text) for at in range(0, len(batch), 128) for text in batch.slice(at, 128).to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([language for language, _ in pairs], pa.string()),
                                              pa.array([score for _, score in pairs], pa.float64())],
                                             names=["lang_pred", "score"])
        release_memory()

    return docs.select(F.struct("*").alias("row"), found("text").alias("found")).select("row", "found.*")
