"""Language identification: held-out accuracy, backoff and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.llm import language
from strata.llm.queries import document_languages
from tests.conftest import data_dir
from tests.llm.conftest import documents


def test_every_word_of_the_sample_that_recurs_is_learned(spark):
    rows = [(" ".join(f"{a}{b}{c}" for b in "abcdefghijklmnopqrstuvwxyz" for c in "abcdefghijklmnopqrstuvwxyz"), "xx")
            for a in ("ka", "ki", "ku", "ke", "ko", "la", "li", "lu", "le", "lo", "ma", "mi", "mu", "me", "mo") * 2]
    assert len(language.fit(spark.createDataFrame(rows, "text string, lang string")).words.rows) == 15 * 26 * 26


def test_held_out_accuracy(spark):
    found = document_languages(spark, data_dir("sf0.01")).where("held_out AND lang_pred <> 'und'")
    truth = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    scored = found.join(truth, "doc_id").where("lang IS NOT NULL").select((F.col("lang") == F.col("lang_pred")).alias("ok"))
    right, n = scored.agg(F.sum(F.col("ok").cast("int")), F.count("*")).first()
    assert n > 150 and right >= 0.97 * n


def test_backoff_and_odd_rows(spark):
    labelled = spark.createDataFrame([("the cat sat on the mat with them", "en")] * 3
                                     + [("der Hund und die Katze schlafen", "de")] * 3 + [(None, "fr"), ("x", None)],
                                     "text string, lang string")
    model = language.fit(labelled)
    assert model.languages == ("de", "en")
    assert model.score("the").argmax() == 1 and "schlaft" not in model.words.rows
    texts = [(1, "schlaft"), (2, "THE other"), (3, None), (4, ""), (5, "12 ² !!"), (6, "the " * 150_000), (6, "the"), (None, "und")]
    docs = documents(spark, texts, extra="lang_pred score row")
    rows = language.identify(docs, model).collect()
    assert rows[0].row.asDict().keys() == set(docs.columns)
    assert {(r.row.doc_id, r.lang_pred) for r in rows} == {
        (1, "de"), (2, "en"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (None, "de")}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    nothing = language.fit(labelled.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0
