"""One ``(spark, root)`` function per corpus operator, over the tables under ``root``.

Each applies its operator to a whole table and returns the full result.
Tokenizer files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    byte_bpe, decontaminate, language, line_dedup, main_text, neighbours, shards, simhash, token_store,
)
from strata.session import run_folder

END_OF_DOCUMENT = 2
# Documents of this remainder are held out from language training.
HELD_OUT = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A tokenizer file's content, read once where the query is built and sent to the tasks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item found."""
    found = decontaminate.find_contained(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(F.col("key.doc_id").alias("doc_id"), "item_id", "found", "shingles", "containment")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and digest in a token store written from the corpus."""
    path = run_folder(spark, "token-store")
    token_store.write_tokens(_table(spark, root, "documents"), path,
                             tokenizer_file("byte_bpe_50k.json").decode(), END_OF_DOCUMENT)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select(F.col("key.doc_id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language, learned from documents that are not held out."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT, F.lit(False))
    model = language.fit(docs.where(~held_out))
    rows = language.identify(docs.select("text", "doc_id", held_out.alias("held_out")), model)
    return rows.select("row.doc_id", "row.held_out", "lang_pred", "score")


def repeated_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without later copies of repeated line runs, and how many lines went."""
    rows = line_dedup.dedup_lines(_table(spark, root, "documents"))
    return rows.select("row.doc_id", F.col("kept").alias("text"), (F.col("kept") != F.col("row.text")).alias("changed"))


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return byte_bpe.encode_documents(_table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"),
                                     digests=True)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal size."""
    return (shards.assign_shards(_table(spark, root, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return (main_text.extract_main_text(_table(spark, root, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))
