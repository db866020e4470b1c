"""A pipeline that prepares documents for training, one corpus operator per stage.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before
kept, and returns the documents it keeps; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, decontaminate, language, line_dedup, simhash
from strata.llm.common import stored
from strata.llm.queries import tokenizer_file

# A text must belong to its language with at least this probability.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language is recognised."""
    found = language.identify(docs, language.fit(docs))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete later copies of repeated passages; a document of which nothing is left goes."""
    found = line_dedup.dedup_lines(docs).where("kept <> '' OR row.text = '' OR row.text IS NULL")
    columns = {"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}
    return found.select(*[columns.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.remove_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every document to byte-level BPE tokens."""
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``; each stage's result is written once."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
