"""The trie of turns that conversations start with in common.

A node is a distinct sequence of first turns. Conversations are sorted by their turns, so those that
share a start are neighbours, and the length of the common start of two neighbours is an edge
between them. Edges are taken from the longest to the shortest: each joins two groups of
conversations (union-find) and so gives the node where they part; the nodes between a group's last
joint and this one have a single child.

Each partition of the sorted conversations does this alone. Only nodes on the path of its first or
last conversation can have members elsewhere. These stay open: a partition hands on two paths,
however many conversations it holds, and neighbouring partitions are joined by the same algorithm,
many at a time, until no path is open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lustra.llm.words import ragged
from lustra.session import materialize

#: Turns in a partition of sorted conversations, about; one conversation is never divided.
PART_TURNS = 200_000
#: Neighbouring partitions whose open paths are joined in one task.
TOGETHER = 64
#: Ids in a block of those that end at an open node.
ENDS = 2000
LEFT, RIGHT = 1, 2
_SCHEMA = pa.schema([
    ("kind", pa.string()), ("part", pa.int64()), ("depth", pa.int64()), ("key", pa.binary()), ("parent", pa.binary()),
    ("parent_low", pa.int64()), ("side", pa.int64()), ("chars", pa.int64()), ("low", pa.int64()), ("n", pa.int64()),
    ("kids", pa.int64()), ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string()), ("block", pa.int64())])
_FIELDS = ("kind string, part long, depth long, key binary, parent binary, parent_low long, side long, chars long, "
           "low long, n long, kids long, leaves long, saved long, ends string, block long")


class Forest:
    """Groups of items that are joined from the deepest common start upwards.

    Items are conversations, or open nodes of earlier forests. ``chars(item, depth)`` is the length
    of an item's turn at a depth. ``key(item, depth, side)`` names the node there, None where no
    other forest needs it. While ``has_neighbours``, nodes on the paths of items with a side stay
    open: they are handed on with what lies directly below them, without their open children.
    """

    def __init__(self, part: int, chars: Callable[[int, int], int], key: Callable[[int, int, int], bytes | None], has_neighbours: bool):
        self.part, self.chars, self.key, self.has_neighbours = part, chars, key, has_neighbours
        self.above: list[int] = []
        self.groups: list[dict] = []
        self.nodes: list[dict] = []

    def add(self, depth: int, low: int | None, n: int, side: int, kids: int = 0, leaves: int = 0, saved: int = 0, ends: str | None = None) -> None:
        """An item that ends at ``depth``: ``n`` conversations, of which ``low`` is the smallest id."""
        self.groups.append({"item": len(self.above), "depth": depth, "low": low, "n": n, "side": side, "kids": kids,
                            "leaves": leaves, "saved": saved, "ends": ends, "waiting": []})
        self.above.append(len(self.above))

    def _group(self, item: int) -> int:
        while self.above[item] != item:
            self.above[item] = item = self.above[self.above[item]]
        return item

    def _rise(self, own: dict, depth: int) -> None:
        """Hand out the nodes of a group that lie deeper than ``depth``."""
        while own["depth"] > depth:
            at, item, side = own["depth"], own["item"], own["side"]
            chars = self.chars(item, at) if at else 0
            node = {"part": self.part, "side": side, "chars": chars, "parent": self.key(item, at - 1, side) if at else None,
                    "key": self.key(item, at, side)} | {k: own[k] for k in ("depth", "low", "n", "kids", "leaves", "saved", "ends")}
            self.nodes.append(node)
            own |= {"depth": at - 1, "ends": None}
            if side and self.has_neighbours:
                node["kind"] = "open"
                for child in own["waiting"]:
                    child["parent"] = node["key"]
                own |= {"low": None, "n": 0, "kids": 0, "leaves": 0, "saved": 0, "waiting": []}
            else:
                node |= {"kind": "node", "leaves": max(1, own["leaves"]), "saved": own["saved"] + (own["n"] - 1) * chars}
                for child in own["waiting"]:
                    child["parent_low"] = own["low"]
                own |= {"kids": 1, "leaves": node["leaves"], "saved": node["saved"], "waiting": [node]}

    def join(self, a: int, b: int, depth: int) -> None:
        """Join the groups of two items that have their first ``depth`` turns in common."""
        a, b = self._group(a), self._group(b)
        if a == b:
            return
        if len(self.groups[a]["waiting"]) < len(self.groups[b]["waiting"]):
            a, b = b, a
        x, y = self.groups[a], self.groups[b]
        item = min((x, y), key=lambda g: g["depth"])["item"]  # open nodes know their own turn only
        self._rise(x, depth)
        self._rise(y, depth)
        x["waiting"] += y["waiting"]
        x |= {k: x[k] + y[k] for k in ("n", "kids", "leaves", "saved")}
        x |= {"item": item, "side": x["side"] | y["side"], "ends": x["ends"] or y["ends"],
              "low": min((g["low"] for g in (x, y) if g["low"] is not None), default=None)}
        self.above[b] = a
        self.groups[b] = {}

    def finish(self) -> list[dict]:
        """All nodes, once every edge has been joined."""
        for item, above in enumerate(self.above):
            if item == above:
                self._rise(self.groups[item], -1)
        return self.nodes


def _shared(digests: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each conversation has in common with the one before it."""
    both = np.minimum(lengths[1:], lengths[:-1])
    own, before = (digests[ragged(s, both)] for s in (starts[1:], starts[:-1]))
    first = np.cumsum(both) - both
    apart = np.append(np.flatnonzero((own != before).any(axis=1)), len(own))
    return np.minimum(apart[np.searchsorted(apart, first)] - first, both)


def _partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one partition of sorted conversations, and the ids that end at open ones."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    ids, turns, chars = (c.combine_chunks() for c in pa.Table.from_batches(held).columns)
    part = TaskContext.get().partitionId()
    ids, lengths = ids.to_numpy(), np.diff(turns.offsets.to_numpy()).astype(np.int64)
    digests = np.frombuffer(b"".join(turns.flatten().to_pylist()), "<u8").reshape(-1, 2)
    chars = chars.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    shared = _shared(digests, starts, lengths)
    # Conversations with equal turns are one item.
    first = np.flatnonzero(np.append(True, (shared < lengths[1:]) | (shared < lengths[:-1])))
    last = np.append(first[1:], len(ids)).tolist()
    starts, lengths, shared = starts[first], lengths[first], shared[first[1:] - 1]
    # The start of the last conversation, or the first one itself.
    on_path = np.append(np.minimum.accumulate(shared[::-1])[::-1] >= lengths[:-1], True)
    on_path[0] = True
    paths = {LEFT: [b"\0" * 16], RIGHT: [b"\0" * 16]}

    def key(_: int, depth: int, side: int) -> bytes | None:
        if not side:
            return None
        side = side & LEFT or RIGHT
        path, start = paths[side], starts[0 if side == LEFT else -1]
        while len(path) <= depth:
            path.append(hashlib.blake2b(path[-1] + digests[start + len(path) - 1].tobytes(), digest_size=16).digest())
        return path[depth]

    forest = Forest(part, lambda item, depth: int(chars[starts[item] + depth - 1]), key, True)
    for item, (a, b) in enumerate(zip(first.tolist(), last)):
        side = (item == 0) * LEFT | (item == len(first) - 1) * RIGHT
        ends = None
        if on_path[item]:
            name = key(item, int(lengths[item]), side or RIGHT)
            blocks = range(a, b, ENDS)
            texts = [",".join(map(str, ids[i: min(i + ENDS, b)].tolist())) for i in blocks]
            yield pa.RecordBatch.from_pylist([{"kind": "ends", "part": part, "key": name, "block": i, "ends": t} for i, t in zip(blocks, texts)], _SCHEMA)
        else:
            ends = hashlib.sha256(",".join(map(str, ids[a:b].tolist())).encode()).hexdigest()
        forest.add(int(lengths[item]), int(ids[a]), b - a, side, ends=ends)
    for edge in np.argsort(-shared, kind="stable").tolist():
        forest.join(edge, edge + 1, int(shared[edge]))
    nodes = forest.finish()
    for i in range(0, len(nodes), 10_000):
        yield pa.RecordBatch.from_pylist(nodes[i: i + 10_000], _SCHEMA)


def _neighbours(table: pa.Table, together: int, alone: bool) -> pa.Table:
    """Join the open paths of neighbouring partitions; where these are all, no path stays open."""
    rows = sorted(table.to_pylist(), key=lambda r: (r["part"], r["depth"]))
    parts = sorted({r["part"] for r in rows})
    before = dict(zip(parts[1:], parts))
    at = {(r["part"], r["key"]): i for i, r in enumerate(rows)}
    forest = Forest(parts[0] // together, lambda i, _: rows[i]["chars"],
                    lambda i, depth, _: rows[i]["key" if depth == rows[i]["depth"] else "parent"], not alone)
    edges, deepest = [], {}
    for i, r in enumerate(rows):
        side = (r["part"] == parts[0]) * LEFT | (r["part"] == parts[-1]) * RIGHT
        forest.add(r["depth"], r["low"], r["n"], side & r["side"], r["kids"], r["leaves"], r["saved"])
        if r["depth"]:
            edges.append((r["depth"] - 1, i, at[r["part"], r["parent"]]))
        same = at.get((before.get(r["part"]), r["key"]))
        if same is not None:
            deepest[r["part"]] = (r["depth"], i, same)
    for depth, a, b in sorted([*edges, *deepest.values()], reverse=True):
        forest.join(a, b, depth)
    return pa.Table.from_pylist(forest.finish(), _SCHEMA)


def _joiner(together: int, alone: bool) -> Callable[[pa.Table], pa.Table]:
    return lambda table: _neighbours(table, together, alone)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids that end at each node; blocks arrive in order and are not kept."""
    name, digest = None, None
    for batch in batches:
        done = []
        for key, ends in zip(*(c.to_pylist() for c in batch.columns[:2])):
            if key == name:
                digest.update(b"," + ends.encode())
                continue
            if name is not None:
                done.append({"key": name, "of_open": digest.hexdigest()})
            name, digest = key, hashlib.sha256(ends.encode())
        yield pa.RecordBatch.from_pylist(done, pa.schema([("key", pa.binary()), ("of_open", pa.string())]))
    if name is not None:
        yield pa.RecordBatch.from_pylist([{"key": name, "of_open": digest.hexdigest()}])


def _sorted_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, turns, chars): a digest and a length for every turn of a conversation, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    turn = F.struct(F.col("turn").isNotNull().alias("later"), "turn", digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["t"].dataType)))
    own = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return own.select("conv_id", F.col("t.digest").alias("turns"), F.col("t.chars").alias("chars"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, part_turns: int = PART_TURNS,
                together: int = TOGETHER) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further conv_ids, whose
    conversations have no turns. Turns are ordered by ``turn``, null first, ties by a digest of
    their content. A null role or text counts as empty; rows without a conv_id are left out, other
    columns are ignored. A conversation's digests, about 30 bytes a turn, must fit in one task.

    Returns conv_id (the smallest of those that start so), depth, parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes below, or itself), saved_chars (code points that its
    subtree need not repeat) and ends_sha256, of the comma-joined conv_ids that end here.
    """
    ready = materialize(_sorted_turns(turns, conversations), "turn-digests")
    size = ready.agg(F.sum(F.size("turns") + 1).alias("n")).first().n or 0
    ordered = ready.repartitionByRange(size // part_turns + 1, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    found = materialize(ordered.mapInArrow(_partition, _FIELDS), "trie-parts")
    nodes, paths = [found.where("kind = 'node'")], found.where("kind = 'open'")
    parts = size // part_turns + 1
    while True:
        alone = parts <= together
        joined = materialize(paths.groupBy(F.floor(F.col("part") / together)).applyInArrow(_joiner(together, alone), _FIELDS), "trie-paths")
        nodes.append(joined.where("kind = 'node'"))
        if alone:
            break
        paths, parts = joined.where("kind = 'open'"), -(-parts // together)

    named = nodes[1]
    for more in nodes[2:]:
        named = named.union(more)
    blocks = found.where("kind = 'ends'").select("key", "ends", "part", "block")
    hashed = blocks.repartition("key").sortWithinPartitions("key", "part", "block").mapInArrow(_digests, "key binary, of_open string")
    rows = nodes[0].union(named.drop("ends").join(hashed, "key", "left").withColumnRenamed("of_open", "ends").select(*found.columns))
    parents = named.select(F.col("key").alias("parent"), F.col("low").alias("above"))
    return rows.join(parents, "parent", "left").select(
        F.col("low").alias("conv_id"), "depth", F.coalesce("parent_low", "above").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.col("kids").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_chars"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
