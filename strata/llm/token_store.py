"""Token ids of a corpus in compressed, checksummed blocks.

A token store is a Parquet table.  Each row holds the documents of one stretch
of the corpus, in ascending ``doc_id`` order, as blocks of the range coder
(``range_coder``): ``part`` and ``first`` place the stretch (its partition, and
the ids before it in that partition), ``docs`` lists each document's id and
number of token ids, and ``blocks`` the coded ids.  Any row can be read alone.
The coder takes 16 bits of an id; if a stretch has larger ids, their upper bits are
coded the same way in ``upper``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.common import CHUNKS
from strata.llm.range_coder import decode_blocks, encode_blocks

# A row is closed once it has so many ids; a longer document has a row to itself.
ROW_IDS = 1_000_000
# How many encodings of words are kept.  Frequent words come early, so those found once it is
# full are encoded again where they recur.
KEPT_CHUNKS = 200_000
_BLOCKS = "array<struct<n:int,crc32:bigint,data:binary>>"
_SCHEMA = f"part int, first long, docs array<struct<doc_id:bigint,n:bigint>>, blocks {_BLOCKS}, upper {_BLOCKS}"


def _splits_at_spaces(tokenizer_json: str) -> bool:
    """Whether texts may be encoded word by word: a plain byte-level tokenizer never joins them."""
    spec = json.loads(tokenizer_json)
    split = spec.get("pre_tokenizer") or {}
    return (spec.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space"))


def text_encoder(tokenizer_json: str):
    """A function from texts to their ids, without special tokens, as arrays.

    Words recur, so a byte-level tokenizer encodes each one once and its ids are
    reused; other tokenizers encode every text as a whole.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    known: dict[str, bytes] = {}

    def whole(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def by_words(texts: list[str]) -> list[np.ndarray]:
        split = [CHUNKS.findall(text) for text in texts]
        new = list(set().union(*split).difference(known))
        known.update(zip(new, (ids.tobytes() for ids in whole(new))))
        out = [np.frombuffer(b"".join(map(known.__getitem__, chunks)), "<u4") for chunks in split]
        for chunk in new[:max(0, len(known) - KEPT_CHUNKS)]:
            del known[chunk]
        return out
    return by_words if _splits_at_spaces(tokenizer_json) else whole


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every whole text (NULL: empty), add ``end_id`` to each, and write a token store.

    Documents are in ascending ``doc_id`` order, NULL first, then by text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = text_encoder(shared.value), TaskContext.get().partitionId()
        first, names, waiting, size = 0, [], [], 0

        def coded(ids):
            return [{"n": n, "crc32": crc, "data": data} for n, crc, data in encode_blocks(ids)]

        def row():
            ids = np.concatenate(waiting)
            upper = ids >> 16 if ids.dtype != np.uint16 else ids[:0]
            return pa.RecordBatch.from_pylist([{
                "part": part, "first": first,
                "docs": [{"doc_id": name, "n": len(ids)} for name, ids in zip(names, waiting)],
                "blocks": coded(ids & 0xFFFF), "upper": coded(upper) if upper.any() else []}], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                some = batch.slice(at, 128)
                texts = [text or "" for text in some.column("text").to_pylist()]
                for name, ids in zip(some.column("doc_id").to_pylist(), encode(texts)):
                    names.append(name)
                    waiting.append(np.append(ids, end_id).astype(np.uint16 if end_id < 65_536 and
                                                                 ids.max(initial=0) < 65_536 else np.int64))
                    size += len(waiting[-1])
                    if size >= ROW_IDS:
                        yield row()
                        first, names, waiting, size = first + size, [], [], 0
        if waiting:
            yield row()

    blocks = pa.list_(pa.struct([("n", pa.int32()), ("crc32", pa.int64()), ("data", pa.binary())]))
    schema = pa.schema([
        ("part", pa.int32()), ("first", pa.int64()),
        ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("n", pa.int64())]))), ("blocks", blocks), ("upper", blocks)])
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, _SCHEMA).write.option("compression", "none").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token store: ``doc_id``, ``start`` (the ids of all documents before it),
    ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers.

    Raises if a block's checksum does not match.
    """
    store = spark.read.schema(_SCHEMA).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, docs, *coded = (column[row].as_py() for column in batch.columns)
                ids, upper = (decode_blocks([(b["n"], b["crc32"], b["data"]) for b in blocks]).astype("<u4") for blocks in coded)
                ids = ids | upper << 16 if len(upper) else ids
                ends = np.cumsum([doc["n"] for doc in docs])
                for at in range(0, len(docs), 256):
                    some = range(at, min(at + 256, len(docs)))
                    begins = [int(ends[i]) - docs[i]["n"] for i in some]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([docs[i]["doc_id"] for i in some], pa.int64()),
                        pa.array([part] * len(some), pa.int32()),
                        pa.array([first + begin for begin in begins], pa.int64()),
                        pa.array([docs[i]["n"] for i in some], pa.int64()),
                        pa.array([ids[begin:ends[i]].tobytes() for i, begin in zip(some, begins)], pa.binary())],
                        names=["doc_id", "part", "start", "n_tokens", "ids"])

    sizes = (store.select("part", F.aggregate("docs", F.lit(0).cast("long"), lambda n, doc: n + doc["n"]).alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect())
    before = [0, *accumulate(row["n"] for row in sizes)]
    offsets = spark.createDataFrame([(row["part"], n) for row, n in zip(sizes, before)], "part int, before long")
    docs = store.mapInArrow(run, "doc_id bigint, part int, start bigint, n_tokens bigint, ids binary")
    # One row per partition of the writing job.
    return (docs.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"))
