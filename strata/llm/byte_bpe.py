"""Byte-level BPE encoding and decoding by prefix dynamic programming.

The encoding of any text ends in exactly one token, and so does that of each
of its prefixes.  ``PrefixEncoding`` stores that last token for every byte
prefix.  A token that ends at a byte is the right one if the last token of the
prefix before it may stand next to it, which depends on the two tokens alone.
Encoding is then one pass over the bytes, appending is exact without looking
back further than the longest token, and after an edit only the prefixes near
it are computed anew.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import CHUNKS, SPACE, release_memory

# How a text is split before encoding; no token crosses these borders.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
                      .replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]"))
# How many encodings of words and answers about pairs of tokens are kept.  Frequent ones come
# early, so what is found once these are full is worked out again where it recurs.
KEPT_WORDS = 500_000
KEPT_PAIRS = 1_000_000


class Vocabulary:
    """Byte-level BPE ranks: token bytes to id, where the id is also the merge order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self._parts: dict[int, tuple[int, int] | None] = {}
        self.fits = _Fits(self)

    @classmethod
    def from_tiktoken(cls, lines: bytes) -> Vocabulary:
        """From the contents of a rank file: base64 token and rank on each line."""
        return cls({base64.b64decode(token): int(rank)
                    for token, rank in (line.split() for line in lines.splitlines() if line)})

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for one byte or if no merge does."""
        if token not in self._parts:
            text, found = self.tokens[token], None
            for cut in range(1, len(text)):
                a, b = self.ranks.get(text[:cut]), self.ranks.get(text[cut:])
                if a is not None and b is not None and max(a, b) < token and self.stay(a, b, token):
                    found = a, b
                    break
            self._parts[token] = found
        return self._parts[token]

    def reachable(self, token: int) -> bool:
        return len(self.tokens[token]) == 1 or self.parts(token) is not None

    def stay(self, left: int, right: int, until: int) -> bool:
        """Whether both tokens form side by side before rank ``until``, with no merge across their border.

        Follows the border back in time, from whole tokens to smaller ones.  The
        pieces at the border exist until the merge that makes the next larger
        piece; a merge of the two in that time would have come first.  Of equal
        ranks the one further left is merged first.
        """
        if not (self.reachable(left) and self.reachable(right)):
            return False
        left_until = right_until = until
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < left_until and across <= right_until and across < until:
                return False
            a, b = self.parts(left), self.parts(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and left > right):
                left_until, left = left, a[1]
            else:
                right_until, right = right, b[0]


class _Fits(dict):
    """Whether a token may follow another (or None: begin a text), worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, pair: tuple[int | None, int]) -> bool:
        left, right = pair
        if left is None:
            answer = self.vocabulary.reachable(right)
        else:
            answer = self.vocabulary.stay(left, right, len(self.vocabulary.ranks) + 1 + max(pair))
        if len(self) < KEPT_PAIRS:
            self[pair] = answer
        return answer


class PrefixEncoding:
    """The encoding of a byte string, with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; earlier prefixes keep their tokens."""
        begin = len(self.data)
        self.data += data
        self._extend(begin + 1, len(self.data))

    def _extend(self, first: int, end: int) -> None:
        """Find the last tokens of the prefixes of ``first`` to ``end`` bytes, the next ones to be known."""
        data, last, token_of, fits = self.data, self.last, self.vocabulary.ranks.get, self.vocabulary.fits
        longest = self.vocabulary.longest
        for at in range(first, end + 1):
            for begin in range(at - longest if at > longest else 0, at):
                token = token_of(data[begin:at])
                if token is not None and fits[last[begin - 1] if begin else None, token]:
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token for byte {data[at - 1]}")

    def replace(self, begin: int, end: int, data: bytes) -> int:
        """Replace ``data[begin:end]``; returns how many prefixes were computed anew.

        Stops once as many prefixes in a row as the longest token has bytes
        end as they did before: all later ones then do as well.
        """
        old, rest = self.last[end:], self.data[end:]
        self.data, self.last = self.data[:begin] + data + rest, self.last[:begin]
        after, same = begin + len(data), 0
        for at in range(begin + 1, len(self.data) + 1):
            self._extend(at, at)
            same = same + 1 if at > after and self.last[-1] == old[at - after - 1] else 0
            if same >= self.vocabulary.longest:
                self.last += old[at - after:]
                return at - begin
        return len(self.data) - begin

    def ids(self) -> list[int]:
        """Token ids, read from the end: each prefix names the token before."""
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at - 1])
            at -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class _Words(dict):
    """Encodings of chunks (see ``CHUNKS``) and of the pieces they split into (see ``SPLIT``).

    Each is little-endian 32-bit ids, made when first asked for.  A piece splits only into
    itself, so most words are both and are kept once.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        pieces = SPLIT.findall(word)
        out = self._encoded(word) if len(pieces) == 1 else b"".join(map(self.__getitem__, pieces))
        if len(self) < KEPT_WORDS:
            self[word] = out
        return out

    def _encoded(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        # A piece that is a token is never merged step by step.
        whole = self.vocabulary.ranks.get(data)
        ids = PrefixEncoding(self.vocabulary, data).ids() if whole is None else [whole]
        return struct.pack(f"<{len(ids)}I", *ids)


def encoder(vocabulary: Vocabulary):
    """A function from a text to its ids, as little-endian 32-bit integers."""
    known = _Words(vocabulary)
    return lambda text: b"".join(map(known.__getitem__, CHUNKS.findall(text)))


@lru_cache(maxsize=2)
def _kept(ranks: bytes):
    """Vocabulary and encoder of a rank file, kept with the words they know for later tasks of the same process."""
    vocabulary = Vocabulary.from_tiktoken(ranks)
    return vocabulary, encoder(vocabulary)


def decode(vocabulary: Vocabulary, ids: bytes) -> bytes:
    """The bytes that little-endian 32-bit ids stand for."""
    return b"".join(map(vocabulary.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_documents(docs: DataFrame, ranks: bytes, digests: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (an array) of every row; NULL text counts as empty.

    ``ranks`` is the content of a rank file.  With ``digests``, the ids are also
    decoded, and SHA-256 digests of ids and decoded bytes take the place of ``ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, encode = _kept(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                coded = [encode(text or "") for text in some.column("text").to_pylist()]
                columns = [some.column("doc_id"), pa.array([len(ids) // 4 for ids in coded], pa.int64())]
                if digests:
                    columns += [pa.array([hashlib.sha256(ids).hexdigest() for ids in coded]),
                                pa.array([hashlib.sha256(decode(vocabulary, ids)).hexdigest() for ids in coded])]
                else:
                    columns.append(pa.array([np.frombuffer(ids, "<i4") for ids in coded], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)
        release_memory()

    names = ["doc_id", "n_tokens"] + (["ids_sha256", "decoded_sha256"] if digests else ["ids"])
    kinds = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>"
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, f"doc_id bigint, n_tokens bigint, {kinds}")
