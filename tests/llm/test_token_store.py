"""Token stores and their range coder: exact round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import token_store
from strata.llm.queries import tokenizer_file
from strata.llm.range_coder import decode_blocks, encode_blocks
from strata.session import run_folder
from tests.llm.conftest import documents, words


@pytest.mark.parametrize("ids", [
    np.zeros(0, int), np.array([65_535]), np.zeros(5_000, int), np.arange(3_000), np.tile([7, 9, 40_000], 1_500)])
def test_round_trip(ids):
    blocks = encode_blocks(ids)
    assert (decode_blocks(blocks) == ids).all()


def test_random_ids_and_repetition():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 65_536, 9_000), rng.zipf(1.3, 20_000) % 50_000):
        blocks = encode_blocks(ids)
        assert (decode_blocks(blocks) == ids).all()
        assert (decode_blocks(blocks[1:2]) == ids[blocks[0][0]:blocks[0][0] + blocks[1][0]]).all()
    assert sum(len(data) for *_, data in encode_blocks(np.tile(ids[:50], 400))) < 5_000


def test_damage_is_noticed():
    n, crc, data = encode_blocks(np.arange(2_000) % 300)[0]
    with pytest.raises(ValueError, match="checksum"):
        decode_blocks([(n, crc, data[:20] + b"\xff\x00" + data[22:])])
    with pytest.raises(ValueError):
        encode_blocks(np.array([70_000]))


def test_store_holds_every_document(spark, rng, monkeypatch):
    monkeypatch.setattr(token_store, "ROW_IDS", 500)
    texts = [(i, " ".join(words(rng, rng.randrange(300)))) for i in range(60)]
    texts += [(7, "again"), (7, "again"), (None, "<|endoftext|> is text"), (80, None), (81, "  two\n\n lines ")]
    path, spec = run_folder(spark, "test-tokens"), tokenizer_file("byte_bpe_50k.json").decode()
    token_store.write_tokens(documents(spark, texts, extra="ids part first"), path, spec, 2)
    rows = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True
    start = 0
    for row, (doc_id, text) in zip(rows, sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")),
                                   strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        start += len(ids)

    broken = spark.read.parquet(path).withColumn("blocks", F.transform(
        "blocks", lambda b: b.withField("crc32", b["crc32"] + 1)))
    damaged = run_folder(spark, "test-damaged")
    broken.write.parquet(damaged)
    with pytest.raises(PySparkException, match="checksum"):
        token_store.read_tokens(spark, damaged).collect()


def test_ids_beyond_16_bits(spark):
    path = run_folder(spark, "test-large-ids")
    token_store.write_tokens(documents(spark, [(1, "one two"), (2, None)]), path, tokenizer_file("byte_bpe_50k.json").decode(), 3_000_000_000)
    rows = token_store.read_tokens(spark, path).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4")[-1] for r in rows] == [3_000_000_000] * 2 and rows[0].n_tokens > 2


def test_empty_table(spark):
    path = run_folder(spark, "test-tokens")
    token_store.write_tokens(documents(spark, []), path, tokenizer_file("byte_bpe_50k.json").decode(), 2)
    assert token_store.read_tokens(spark, path).count() == 0
