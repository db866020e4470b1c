"""Near-duplicate documents by SimHash distance.

Each text gets a 64-bit fingerprint of its word shingles.  Documents whose
fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form groups.

Pairs are found with the generalised pigeonhole principle.  The 64 bits are
split into partitions, correlated bits together, so that the others stay
selective.  If the thresholds of m partitions add up to ``max_bits - m + 1``,
two fingerprints within ``max_bits`` bits are within the threshold in at least
one partition.  Each fingerprint gets its own thresholds: a dynamic program
picks the split with the fewest estimated candidates, from exact counts of
every partition value.  A fingerprint is then probed under all values within
its threshold, and candidates are verified on all 64 bits.

A probed bucket does not list its pairs.  It emits a spanning forest of the
links inside it, which has fewer rows than the bucket and the same connected
components.  Buckets above ``BUCKET_ROWS`` are split into blocks, and every
pair of blocks is searched, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import document_key, release_memory, small, stored
from strata.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PARTITIONS = 4
BUCKET_ROWS = 100_000
# Buckets up to this size are compared side by side, larger ones by a search that drops what it has linked.
SIDE_BY_SIDE = 128
# What sending one probe costs, in verified candidates.
PROBE_COST = 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Letters A-Z are lowered; words are separated by ASCII white space.  Fewer
    words than ``shingle_words`` make one shingle; no word gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends])[:len(words) - width + 1].tolist()
    ends = (ends[width - 1:] - 1).tolist()
    count, step = np.zeros(64, dtype=np.int64), 1 << 16
    for at in range(0, len(starts), step):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + step], ends[at:at + step])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        count += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` (see ``document_key``) and ``print``, the fingerprint as a signed long, of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints.view(np.int64))],
                                             names=["key", "print"])
        release_memory()
    rows = docs.select(document_key().alias("key"), "text")
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, print bigint")


def _prints(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)


def _values(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The given bits of each fingerprint as one number."""
    out = np.zeros(len(prints), dtype=np.int64)
    for place, bit in enumerate(bits):
        out |= ((prints >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) << place
    return out


def _summed(nodes: DataFrame, count, size: int) -> np.ndarray:
    """Sum over all tasks of what ``count`` makes of a batch: an array of ``size`` numbers."""
    def run(batches):
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += count(_prints(batch))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])
    rows = nodes.mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, dtype=np.int64)
    out[rows.column("at").to_numpy()] = rows.column("n").to_numpy()
    return out


def correlated_bits(nodes: DataFrame, partitions: int) -> list[list[int]]:
    """Split the 64 bits into equal partitions, each grown from the strongest remaining correlation."""
    def together(prints):
        bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        return np.concatenate([[len(bits)], (bits.T @ bits).astype(np.int64).ravel()])
    n, *both = _summed(nodes, together, 1 + 64 * 64)
    both = np.array(both, dtype=float).reshape(64, 64) / max(n, 1)
    share = both.diagonal()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    strength = np.abs(both - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(strength, 0)
    left, groups = list(range(64)), []
    for k in range(partitions, 0, -1):
        inner = strength[np.ix_(left, left)]
        group = [left[int(inner.max(axis=1).argmax())]]
        left.remove(group[0])
        while len(group) < (len(left) + len(group)) // k:
            best = left[int(strength[np.ix_(left, group)].sum(axis=1).argmax())]
            group.append(best)
            left.remove(best)
        groups.append(group)
    return groups


def _masks(bits: int, distance: int) -> np.ndarray:
    """All numbers of ``bits`` bits with exactly ``distance`` bits set."""
    return np.array([sum(1 << b for b in chosen) for chosen in combinations(range(bits), distance)], dtype=np.int64)


def thresholds(near: list[np.ndarray], max_bits: int) -> np.ndarray:
    """Thresholds of each fingerprint and partition with the least total cost.

    ``near[i][t]`` is the cost of threshold t in partition i per fingerprint.
    Thresholds run from -1 (not probed, free of cost) and add up to
    ``max_bits - m + 1``.
    """
    n, m = near[0].shape[1], len(near)
    goal, most = max_bits + 1, near[0].shape[0]  # counted from -1: t + 1 adds up to max_bits + 1
    best = np.full((goal + 1, n), np.inf)
    best[0], picks = 0, []
    for cost in near:
        then, pick = np.full_like(best, np.inf), np.zeros(best.shape, dtype=np.int8)
        for step in range(most + 1):
            for total in range(step, goal + 1):
                with_it = best[total - step] + (cost[step - 1] if step else 0)
                better = with_it < then[total]
                then[total][better] = with_it[better]
                pick[total][better] = step
        best = then
        picks.append(pick)
    out, total = np.zeros((m, n), dtype=np.int8), np.full(n, goal)
    for i in range(m - 1, -1, -1):
        step = picks[i][total, np.arange(n)]
        out[i], total = step - 1, total - step
    return out


def _forest(prints: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, root) that connect what is linked within each run of equal ``group``."""
    begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(begins, len(group)))
    label = np.arange(len(prints))
    size_of = np.repeat(sizes, sizes)
    side = np.flatnonzero(size_of <= SIDE_BY_SIDE)
    links = []
    for lag in range(1, int(size_of[side].max(initial=1))):
        side = side[side + lag < len(prints)]
        side = side[group[side] == group[side + lag]]
        near = side[np.bitwise_count(prints[side] ^ prints[side + lag]) <= max_bits]
        links.append(np.stack([near, near + lag]))
    if links:
        a, b = np.concatenate(links, axis=1)
        while True:
            least = np.minimum(label[a], label[b])
            if (label[a] == least).all() and (label[b] == least).all():
                break
            np.minimum.at(label, a, least)
            np.minimum.at(label, b, least)
            label = label[label]
    for begin, size in zip(begins[sizes > SIDE_BY_SIDE], sizes[sizes > SIDE_BY_SIDE]):
        left = np.arange(begin, begin + size)
        while len(left):
            root, left = left[0], left[1:]
            wave = np.array([root])
            while len(wave) and len(left):
                some, wave = wave[:64], wave[64:]
                hit = (np.bitwise_count(prints[some][:, None] ^ prints[left][None, :]) <= max_bits).any(axis=0)
                label[left[hit]] = root
                wave, left = np.concatenate([wave, left[hit]]), left[~hit]
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return prints[linked], prints[label[linked]]


def links(nodes: DataFrame, max_bits: int = MAX_BITS, partitions: int = PARTITIONS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``) that connect all
    fingerprints within ``max_bits`` bits of each other."""
    groups = correlated_bits(nodes, partitions)
    widths = [len(bits) for bits in groups]
    offsets = np.concatenate([[0], np.cumsum([1 << w for w in widths])])
    counts = _summed(nodes, lambda prints: np.bincount(
        np.concatenate([_values(prints, bits) + at for bits, at in zip(groups, offsets)]),
        minlength=int(offsets[-1])), int(offsets[-1]))
    most = max(2, -(-(max_bits - partitions + 1) // partitions))
    masks = [[_masks(width, t) for t in range(most + 1)] for width in widths]
    cost, rows = [], []
    for i, width in enumerate(widths):
        here, table, around = counts[offsets[i]:offsets[i + 1]], [], 0
        every, probes = np.arange(1 << width), 0
        for t in range(most + 1):
            for mask in masks[i][t]:
                around = around + here[every ^ mask]
            probes += len(masks[i][t])
            table.append(around + PROBE_COST * (probes - 1))
        cost.append(np.array(table, dtype=np.float32))
        rows.append(around)  # at most so many fingerprints meet in a bucket
    shared = nodes.sparkSession.sparkContext.broadcast((cost, rows))

    def probes(batches):
        cost, rows = shared.value
        for batch in batches:
            prints = _prints(batch)
            values = [_values(prints, bits) for bits in groups]
            limit = thresholds([c[:, v] for c, v in zip(cost, values)], max_bits)
            out = []
            for i, value in enumerate(values):
                for t in range(most + 1):
                    # Each fingerprint is also found under its own value, probed or not.
                    who = np.arange(len(prints)) if t == 0 else np.flatnonzero(limit[i] >= t)
                    for mask in masks[i][t]:
                        bucket = value[who] ^ mask
                        blocks = np.maximum(-(-rows[i][bucket] // BUCKET_ROWS), 1)
                        for other in range(int(blocks.max(initial=0))):
                            mine = np.flatnonzero(blocks > other)
                            own = (prints[who[mine]] % blocks[mine].astype(np.uint64)).astype(np.int64)
                            pair = np.minimum(own, other) * blocks[mine] + np.maximum(own, other)
                            out.append((offsets[i] + bucket[mine], pair, prints[who[mine]].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                             names=["bucket", "pair", "print"])

    def verify(batches):
        kept = np.zeros((0, 3), dtype=np.int64)
        for batch in _ended(batches):
            if batch is not None:
                new = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("bucket", "pair", "print")], 1)
                kept = np.concatenate([kept, new])
            if not len(kept):
                continue
            change = np.flatnonzero((kept[1:, :2] != kept[:-1, :2]).any(axis=1)) + 1
            whole = len(kept) if batch is None else (change[-1] if len(change) else 0)
            if not whole:
                continue
            group = np.zeros(whole, dtype=np.int64)
            group[change[change < whole]] = 1
            a, b = _forest(np.ascontiguousarray(kept[:whole, 2]).view(np.uint64), np.cumsum(group), max_bits)
            kept = kept[whole:]
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    buckets = nodes.select("print").mapInArrow(probes, "bucket bigint, pair bigint, print bigint")
    return (buckets.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
            .mapInArrow(verify, "a bigint, b bigint").distinct())


def _ended(batches):
    """The batches, then None."""
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's ``key`` (see ``document_key``), ``print`` (its fingerprint) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` among the documents that can be
    reached over links.  NULL and empty texts have fingerprint zero and are
    linked like any other; a NULL ``doc_id`` is never a smallest one.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("key.doc_id").alias("first")), "distinct-fingerprints")
    found = stored(components(links(nodes, max_bits)), "components")
    labelled = (nodes.join(found, nodes["print"] == found["node"], "left")
                .select("print", "first", F.coalesce("component", "print").alias("component")))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = labelled.join(smallest, "component").select("print", "component", "component_id")
    return prints.join(groups, "print").select("key", "print", "component", "component_id")


def remove_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                           max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest ``doc_id``.

    Of equal ids the smaller text hash stays, and of rows equal in both any one.
    """
    found = near_duplicates(docs, shingle_words, max_bits).groupBy("component", "key").agg(F.count("*").alias("rows"))
    order = F.struct(F.col("key.doc_id").isNull(), "key")
    kept = stored(found.groupBy("component").agg(F.min_by(F.struct("key", "rows"), order).alias("one")).select("one.*"),
                  "kept-documents")
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    single = rows.join(small(kept.where("rows = 1")), "key", "left_semi")
    repeated = rows.join(small(kept.where("rows > 1")), "key", "left_semi").dropDuplicates(["key"])
    return single.unionByName(repeated).select("row.*")
