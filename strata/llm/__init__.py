"""Operators that prepare text corpora for training language models.

* ``decontaminate`` -- find benchmark items inside documents.
* ``token_store`` -- encode a corpus to token ids kept in compressed blocks.
* ``neighbours`` -- approximate nearest neighbours with a k-means tree.
* ``simhash`` -- near-duplicate documents by SimHash distance.
* ``language`` -- language identification from words and character n-grams.
* ``line_dedup`` -- delete later copies of repeated line runs.
* ``byte_bpe`` -- byte-level BPE encoding, decoding and re-encoding of edits.
* ``chat`` -- chat formatting with turn spans and a loss mask.
* ``shards`` -- balanced shards from sampled splitters.
* ``main_text`` -- the main text of web pages.

``queries`` holds one ``(spark, root)`` function for each of them.
"""
