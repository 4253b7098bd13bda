"""Count conversations by their shared beginnings, as a trie of turn prefixes.

Every prefix of a conversation gets a digest chained from the digest before it
and the turn's role and text; equal digests are one node.  Nodes are counted
by Spark.  What a node sums up over its subtree is then worked out shard by
shard: a shard holds whole subtrees, its node table gives every digest a slot
of its own (a minimal perfect hash, checked against the digests stored in the
slots), counts lie in flat arrays by slot, and each level is added to its
parents' slots, the deepest first.

Subtrees that hold many turns are split: nodes with more than ``shard_turns``
turns at or below them form the top of the trie, and each subtree under that
top goes to a shard whole.  At most ``turns / shard_turns`` nodes of one depth
can be in the top, so it stays small however many conversations begin alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscore.llm.common import saved
from spanscore.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
#: Digest of the textless beginning of all conversations.
ROOT = hashlib.blake2b(digest_size=16).digest()
NODE = ("high bigint, low bigint, up_high bigint, up_low bigint, depth bigint, conv_id bigint, n_convs bigint, words bigint, "
        "n_children bigint, n_leaves bigint, saved_tokens bigint")
TALLIED = f"{NODE}, parent_conv_id bigint"
#: Odd factors that spread digests differently on each level of a node table.
FACTORS = np.random.default_rng(42).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class NodeTable:
    """Slots ``0 .. n - 1`` for ``n`` distinct digests, one each.

    On every level the digests left over are hashed into twice as many cells;
    those alone in their cell stay there, the others go on to the next level.
    A digest's slot is the number of taken cells before its own.
    """

    def __init__(self, digests: np.ndarray) -> None:
        self.levels, left = [], np.arange(len(digests))
        while len(left):
            if len(self.levels) == len(FACTORS):
                raise ValueError("two different prefixes share a digest")
            cells = self._cells(digests[left], len(self.levels), 2 * len(left))
            alone = np.bincount(cells, minlength=2 * len(left)) == 1
            self.levels.append(alone)
            left = left[~alone[cells]]
        self.starts = np.cumsum([0, *(level.sum() for level in self.levels)])
        self.ranks = [np.cumsum(level) - 1 for level in self.levels]
        self.digests = np.zeros_like(digests)
        self.digests[self._slots(digests)] = digests

    @staticmethod
    def _cells(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0].view(np.uint64) ^ (digests[:, 1].view(np.uint64) >> np.uint64(level % 32))) * FACTORS[level]
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for number, level in enumerate(self.levels):
            cells = self._cells(digests[left], number, len(level))
            here = level[cells]
            found[left[here]] = self.starts[number] + self.ranks[number][cells[here]]
            left = left[~here]
        return found

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for digests that aren't in the table."""
        found = self._slots(digests)
        known = (found >= 0) & (self.digests[found] == digests).all(axis=1)
        return np.where(known, found, -1)


def tallied(nodes: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Add up children, leaves and saved tokens over the subtrees of whole shards."""
    digests = np.column_stack([nodes["high"], nodes["low"]])
    nodes_at = NodeTable(digests)
    own = nodes_at.slots(digests)
    flat = {name: np.empty_like(column) for name, column in nodes.items()}
    for name, column in nodes.items():
        flat[name][own] = column
    parent = nodes_at.slots(np.column_stack([flat["up_high"], flat["up_low"]]))
    inside = parent >= 0
    flat["n_children"] += np.bincount(parent[inside], minlength=len(parent))
    flat["n_leaves"] += flat["n_children"] == 0
    flat["saved_tokens"] += (flat["n_convs"] - 1) * flat["words"]
    order = np.argsort(-flat["depth"], kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(flat["depth"][order])) + 1):
        level = level[inside[level]]
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(flat[name], parent[level], flat[name][level])
    flat["parent_conv_id"] = np.ma.array(flat["conv_id"][parent], mask=~inside)
    return flat


def tallied_shards(nodes: DataFrame, shard: list[str], least_rows: int = 1 << 17) -> DataFrame:
    """Tally ``nodes``, sorted by the columns ``shard``; a task holds few shards at a time."""
    names = [c for c in nodes.columns if c not in shard]
    ship_package(nodes.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(whole: pa.Table) -> pa.RecordBatch:
            flat = tallied({n: whole[n].to_numpy().copy() for n in names})
            return pa.RecordBatch.from_pydict({n: pa.array(np.ma.getdata(c), mask=np.ma.getmaskarray(c)) for n, c in flat.items()})

        waiting, next_try = pa.table({}), least_rows
        for batch in batches:
            batch = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, batch]) if len(waiting) else batch
            if len(waiting) >= next_try:
                keys = np.column_stack([waiting[c].to_numpy() for c in shard])
                last = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
                if len(last):
                    yield made(waiting.slice(0, last[-1] + 1))
                    waiting = waiting.slice(last[-1] + 1)
                next_try = max(least_rows, 2 * len(waiting))  # one large shard isn't looked through again for each batch
        if len(waiting):
            yield made(waiting)

    return nodes.mapInArrow(run, TALLIED)


def turn_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth, with the digests of its prefix and of the one before.

    The turns of a conversation are sorted by Spark and read one after the
    other, so a conversation of any length takes little memory.
    """
    ids = conversations.select("conv_id").union(turns.select("conv_id")).distinct()
    text = F.coalesce("text", F.lit(""))
    rows = ids.select("conv_id", F.lit(0).alias("step"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"),
                      F.lit("").alias("text"), F.lit(0).cast("bigint").alias("words")).unionByName(
        turns.select("conv_id", F.lit(1).alias("step"), F.col("turn").cast("bigint").alias("turn"),
                     F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                     F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words")))
    ship_package(turns.sparkSession)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, depth = None, ROOT, 0
        for batch in batches:
            found, before, depths = [], [], []
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != now:
                    now, digest, depth = conv, ROOT, 0
                    before.append(bytes(16))  # nothing comes before the root
                else:
                    before.append(digest)
                    role = role.encode("utf-8", "replace")
                    digest = hashlib.blake2b(b"%s%d:%s%s" % (digest, len(role), role, text.encode("utf-8", "replace")), digest_size=16).digest()
                    depth += 1
                found.append(digest)
                depths.append(depth)
            own, up = (np.frombuffer(b"".join(d), np.int64).reshape(-1, 2) for d in (found, before))
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch["conv_id"], "depth": np.array(depths, np.int64), "high": own[:, 0], "low": own[:, 1],
                "up_high": up[:, 0], "up_low": up[:, 1], "words": batch["words"]})

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "step", "turn", "role", "text")
            .mapInArrow(chain, "conv_id bigint, depth bigint, high bigint, low bigint, up_high bigint, up_low bigint, words bigint"))


def conversation_trie(turns: DataFrame, conversations: DataFrame, shard_turns: int = 1 << 20) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns``, and for each conversation the node where it ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; NULL roles and
    texts are empty, turns are read in the order of turn (NULL first), role
    and text, and rows that repeat a turn are turns of their own.
    ``conversations`` names further conversations by ``conv_id`` that may have
    no turn; they end at the root.  Other columns are ignored.  Without any
    conversation there is no node.

    A node has ``high`` and ``low`` (its digest), ``depth``, ``conv_id`` (the
    smallest of the conversations that begin with it), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: the words
    that a cache of prefixes saves in the subtree.  The second result has
    ``conv_id``, ``high`` and ``low``.
    """
    paths = saved(turn_prefixes(turns, conversations))
    length = paths.groupBy("conv_id").agg(F.max("depth").alias("length"))
    counted = saved(paths.join(length, "conv_id").groupBy("high", "low").agg(
        F.min("up_high").alias("up_high"), F.min("up_low").alias("up_low"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.max("words").alias("words"), F.sum(F.col("length") - F.col("depth") + 1).alias("turns")))
    in_top = (F.col("turns") > shard_turns) | (F.col("depth") == 0)
    top = counted.filter(in_top)
    # The top's size is bounded, see above, so it may be sent to every task.
    below = paths.join(F.broadcast(top.select("high", "low")), ["high", "low"], "left_anti")
    shards = below.groupBy("conv_id").agg(F.min(F.struct("depth", "high", "low")).alias("s")).select(
        "conv_id", F.col("s.high").alias("shard_high"), F.col("s.low").alias("shard_low"))
    zero = [F.lit(0).cast("bigint").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    columns = ["high", "low", "up_high", "up_low", "depth", "conv_id", "n_convs", "words"]
    shard = ["shard_high", "shard_low"]
    light = (counted.filter(~in_top).join(shards, "conv_id").select(*shard, *columns, *zero)
             .repartition(*shard).sortWithinPartitions(*shard))
    light = saved(tallied_shards(light, shard))
    given = light.filter("parent_conv_id is null").groupBy(F.col("up_high").alias("high"), F.col("up_low").alias("low")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    heavy = saved(tallied_shards(top.select(columns).join(given, ["high", "low"], "left").select(*columns, *sums).coalesce(1), []))
    parents = heavy.select(F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("conv_id").alias("top_conv_id"))
    nodes = (light.join(F.broadcast(parents), ["up_high", "up_low"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id")).drop("top_conv_id").unionByName(heavy))
    ends = paths.join(length, "conv_id").filter("depth = length").select("conv_id", "high", "low")
    return nodes.select("high", "low", "depth", "conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                        "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """``high, low, ends_sha256``: a digest of the sorted, comma-joined ids that end at a node.

    The ids are hashed as they are read, so a node where very many
    conversations end takes no more memory than another.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv, *node in zip(*(batch[c].to_pylist() for c in ("conv_id", "high", "low"))):
                if node != now:
                    if now:
                        done.append((*now, digest.hexdigest()))
                    now, digest = node, hashlib.sha256(b"%d" % conv)
                else:
                    digest.update(b",%d" % conv)
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], schema)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*now, digest.hexdigest())))], schema)

    schema = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])
    names = schema.names
    return (ends.repartition("high", "low").sortWithinPartitions("high", "low", "conv_id")
            .mapInArrow(run, "high bigint, low bigint, ends_sha256 string"))
