"""Prefix trie of conversations: which ones begin alike, and what sharing the beginnings saves.

Every distinct sequence of first turns is a node.  The trie is a burst trie.  All
conversations start in one container under the root.  A container that holds more than
``CONTAINER_TURNS`` turns is burst: the turns that all its conversations share become
nodes of the trie's upper part, and the turn after them decides which new container a
conversation moves to.  The other containers are sorted by turn ids and swept once, each
by one task that holds one container at a time.

Equal conversations travel together, in rows of up to 4,096 ids, and never burst a
container by their number.  So any beginning, and any whole conversation, may be shared
by any number of conversations.  Turns are compared by 128-bit digests of role and text;
texts themselves are not moved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import small, stored

CONTAINER_TURNS = 50_000
# Ids of equal conversations are put together in ranges of 2 to this power.
_ID_BITS = 12
_ROWS_AT_ONCE = 500
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns``, with its roles and texts as the array ``turns``.

    Turns are ordered by ``turn``, NULL first, and turns that tie by role and text.  A
    NULL role or text is empty.  Rows without ``conv_id`` belong to no conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def _sequences(convs: DataFrame) -> DataFrame:
    """Equal conversations as one row for each range of ids, with their ids as text."""
    def step(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.struct(F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"),
                        F.length(text).cast("long").alias("size"))
    steps = F.transform(F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")), step)
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    return (convs.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), steps.alias("steps"))
            .groupBy("steps", F.shiftright("conv_id", _ID_BITS).alias("range"))
            .agg(F.min("conv_id").alias("first"), F.count("*").alias("n"), F.array_join(ids, ",").alias("ids")))


def _burst(rows: DataFrame, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """Deal ``rows`` to containers of at most ``limit`` turns; returns them and the bursts of each step.

    Containers have a ``name``, the ``depth`` of their topmost node, the smallest id
    ``above`` it and the names of all bursts on the way down (``under``).  ``ended`` marks
    those whose conversations end with the burst's own last turn.
    """
    full = stored(rows.select("*", F.lit("").alias("name"), F.lit(0).alias("depth"), F.lit(None).cast("long").alias("above"),
                              F.array().cast("array<string>").alias("under"), F.lit(False).alias("ended")), "trie-rows")
    settled, bursts = [], []
    while True:
        sizes = full.groupBy("name", "depth", "above", "under").agg(
            F.sum(F.size("steps") - F.col("depth") + 1).alias("turns"), F.min("steps").alias("low"), F.max("steps").alias("high"),
            F.min("first").alias("least"), F.sum("n").alias("members"))
        # What the first and the last sequence share, all between them share too.
        same = F.zip_with("low", "high", lambda a, b: F.coalesce(a == b, F.lit(False)))
        burst = stored(sizes.where((F.col("turns") > limit) & (F.col("low") != F.col("high")))
                       .withColumn("to", F.array_position(same, False).cast("int") - 1)
                       .withColumn("sizes", F.slice("low.size", F.lit(1), F.col("to"))).drop("low", "high", "turns"), "trie-bursts")
        if burst.isEmpty():
            return reduce(DataFrame.unionByName, settled, full), bursts
        bursts.append(burst)
        settled.append(full.join(small(burst.select("name")), "name", "left_anti"))
        turn = F.get("steps", F.col("to"))
        full = stored(full.drop("depth", "above", "under", "ended").join(small(burst), "name").select(
            "steps", "range", "first", "n", "ids", F.md5(F.concat("name", F.coalesce(F.hex(turn["id"]), F.lit("")))).alias("name"),
            (F.col("to") + turn.isNotNull().cast("int")).alias("depth"), F.col("least").alias("above"),
            F.array_append("under", F.col("name")).alias("under"), turn.isNull().alias("ended")), "trie-rows")


@dataclass
class _Node:
    """A node on the way down to the conversation that is being read."""
    depth: int
    size: int
    first: int | None = None
    n: int = 0
    leaves: int = 0
    saved: int = 0
    ids: object = None
    below: list[list] = field(default_factory=list)

    def add(self, first: int, n: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.n += n

    def end(self, ids: str) -> None:
        if self.ids is None:
            self.ids = sha256(ids.encode())
        else:
            self.ids.update(b"," + ids.encode())


def sweep(rows: Iterable[tuple], depth: int, above: int | None) -> Iterator[list]:
    """The nodes of one container, each after those below it.

    ``rows`` are its conversations (turn ids, sizes, smallest id, number, ids as text), sorted
    by turn ids.  They share ``depth`` turns; ``above`` is the smallest id of the node over them.
    """
    way: list[_Node] = []
    before: list[bytes] = []

    def close() -> Iterator[list]:
        node = way.pop()
        for row in node.below:
            row[2] = node.first
            yield row
        saved = node.saved + (node.n - 1) * node.size
        row = [node.first, node.depth, above, node.n, len(node.below), node.leaves or 1, saved,
               (node.ids or sha256()).hexdigest()]
        if way:
            way[-1].add(node.first, node.n)
            way[-1].leaves += node.leaves or 1
            way[-1].saved += saved
            way[-1].below.append(row)
        else:
            yield row

    for turns, sizes, first, n, ids in rows:
        if not way:
            way.append(_Node(depth, sizes[depth - 1] if depth else 0))
        shared = depth
        while shared < min(len(turns), len(before)) and turns[shared] == before[shared]:
            shared += 1
        while way[-1].depth > shared:
            yield from close()
        way += [_Node(at + 1, sizes[at]) for at in range(way[-1].depth, len(turns))]
        way[-1].add(first, n)
        way[-1].end(ids)
        before = turns
    while way:
        yield from close()


def _sweep_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sweep containers that follow one another; topmost nodes carry the bursts they are under."""
    rows = (tuple(row.values()) for batch in batches for at in range(0, batch.num_rows, _ROWS_AT_ONCE)
            for row in batch.slice(at, _ROWS_AT_ONCE).to_pylist())
    for (_, depth, above, ended), container in groupby(rows, itemgetter(0, 1, 2, 3)):
        under = []

        def content():
            for row in container:
                under[:] = row[4]
                yield row[5:]
        nodes = [[*node, None, ended] for node in sweep(content(), depth, above)]
        nodes[-1][-2] = under
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*nodes), [pa.int64()] * 7 + [pa.string(), pa.list_(pa.string()), pa.bool_()])], names=_SWEPT)


_SWEPT = [column.split()[0] for column in _NODE.split(", ")] + ["under", "ended"]


def prefix_trie(convs: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """Every node of the trie over ``convs`` (``conv_id``, and ``turns`` as an array of role and text).

    A node is named by the smallest ``conv_id`` that begins with its turns, and by their
    number ``depth``.  ``parent_conv_id`` names the node above it (NULL for the root).
    ``n_convs`` conversations begin with it, it has ``n_children`` nodes right below and
    ``n_leaves`` childless ones in its subtree, itself included.  ``saved_tokens`` are the
    characters that need not be processed again if each node of the subtree is processed
    once.  ``ends_sha256`` is a digest of the ids, in order, of conversations that end here.

    Each row is a conversation of its own; NULL turns, roles and texts are empty, rows without
    ``conv_id`` are left out, and an empty table has no nodes, not even a root.
    """
    containers, bursts = _burst(_sequences(convs), container_turns)
    swept = stored(containers.repartition("name").sortWithinPartitions("name", "steps", "range")
                   .select("name", "depth", "above", "ended", "under", "steps.id", "steps.size", "first", "n", "ids")
                   .mapInArrow(_sweep_all, f"{_NODE}, under array<string>, ended boolean"), "trie-nodes")
    nodes = swept.where("NOT ended").drop("under", "ended")
    if not bursts:
        return nodes
    upper = stored(reduce(DataFrame.unionByName, bursts), "trie-upper")

    def saved(depth):
        """What the burst's own nodes save from ``depth`` down."""
        from_turn = F.greatest(depth, F.lit(1))
        return (F.col("members") - 1) * F.aggregate(F.slice("sizes", from_turn, F.greatest(F.col("to") - from_turn + 1, F.lit(0))),
                                                    F.lit(0).cast("long"), lambda a, b: a + b)
    parts = swept.where("under IS NOT NULL").select("under", "ended", "n_leaves", "saved_tokens", "ends_sha256").unionByName(
        upper.select("under", F.lit(False).alias("ended"), F.lit(0).alias("n_leaves"), saved(F.col("depth")).alias("saved_tokens"),
                     F.lit(None).cast("string").alias("ends_sha256")))
    direct = F.col("at") == F.size("under") - 1
    below = (parts.select("*", F.posexplode("under").alias("at", "name")).groupBy("name").agg(
        F.sum(F.when(~F.col("ended"), F.col("n_leaves")).otherwise(0)).alias("n_leaves"),
        F.sum(F.when(~F.col("ended"), F.col("saved_tokens")).otherwise(0)).alias("below"),
        F.count_if(direct & ~F.col("ended")).alias("children"), F.max(F.when(direct & F.col("ended"), F.col("ends_sha256"))).alias("ends")))
    last = F.col("at") == F.col("to")
    return nodes.unionByName(upper.join(below, "name").withColumn("at", F.explode(F.sequence("depth", "to"))).select(
        F.col("least").alias("conv_id"), F.col("at").cast("long").alias("depth"),
        F.when(F.col("at") == F.col("depth"), F.col("above")).otherwise(F.col("least")).alias("parent_conv_id"),
        F.col("members").alias("n_convs"), F.when(last, F.col("children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("below") + saved(F.col("at"))).alias("saved_tokens"),
        F.coalesce(F.when(last, F.col("ends")), F.sha2(F.lit(""), 256)).alias("ends_sha256")))
