"""Mixing overlapping sources to target weights.

Documents are grouped by membership pattern, the set of sources that hold them, and only the sizes
of these groups reach the planner. Each pattern can supply its words once for free and again at a
growing cost; each source takes up to its target. A minimum-cost flow from patterns to sources meets
the targets with as little repetition as possible. Documents are then chosen within each pattern in
an order set by a seed, so a rerun chooses the same ones.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lustra.llm import frames
from lustra.llm.words import blocks
from lustra.session import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
#: A document is taken at most so many times.
REPEATS = 2
#: Parts of a pattern, by the documents' random order; only sums of parts are put in sequence.
PARTS = 4096
#: Patterns that the planner accepts; their sizes are held in memory.
MOST_PATTERNS = 100_000


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   repeats: int = REPEATS) -> dict[str | None, float]:
    """Words to take from each source. Sources in code point order, null last, have the repeating
    ``weights`` and divide ``share`` times all words. None gets over ``repeats`` times its size; what
    is over goes to the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, targets = share * sum(sizes.values()), list(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * unit > repeats * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_sources}
        for s in full:
            targets[s] = float(repeats * sizes[s])
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def least_repetition(patterns: dict[tuple, int], targets: dict[str | None, int], repeats: int = REPEATS) -> dict[tuple, dict]:
    """Words that each pattern supplies to each of its sources: a flow that meets the targets as far
    as possible at minimum cost, where the k-th repetition of a word costs k."""
    edges: list[list] = []
    at: dict[object, list[int]] = {}

    def link(a, b, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            at.setdefault(x, []).append(len(edges))
            edges.append([y, r, c])

    supply = {}
    for p, size in patterns.items():
        for k in range(repeats):
            link("from", ("pattern", p), size, k)
        for s in p:
            supply[p, s] = len(edges)
            link(("pattern", p), ("source", s), repeats * size, 0)
    for s, target in targets.items():
        link(("source", s), "to", target, 0)
    while True:
        cost, came, queue, queued = {"from": 0}, {}, deque(["from"]), {"from"}
        while queue:
            a = queue.popleft()
            queued.discard(a)
            for e in at.get(a, []):
                b, room, price = edges[e]
                if room > 0 and cost[a] + price < cost.get(b, float("inf")):
                    cost[b], came[b] = cost[a] + price, e
                    if b not in queued:
                        queue.append(b)
                        queued.add(b)
        if "to" not in came:
            return {p: {s: edges[supply[p, s] ^ 1][1] for s in p} for p in patterns}
        path, b = [], "to"
        while b != "from":
            path.append(came[b])
            b = edges[came[b] ^ 1][0]
        room = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= room
            edges[e ^ 1][1] += room


def _count_words(batches):
    for batch in batches:
        for part, words in blocks(batch):
            yield pa.RecordBatch.from_arrays(
                [c for c, f in zip(part.columns, part.schema) if f.name != "text"] + [pa.array(words.counts.astype(np.int64))],
                names=[f.name for f in part.schema if f.name != "text"] + ["size"])


def choose(sized: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
           repeats: int = REPEATS) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to rows of (key, sources, size).

    ``sources`` lists the sources of a document; nulls and repeated names are allowed, no source at
    all counts as the null source. ``key`` sets the random order; rows that share a key and size are
    interchangeable. Size and target are those of the first source in the list.
    """
    listed = F.when(F.size("sources") > 0, F.col("sources")).otherwise(F.array(F.lit(None).cast("string")))
    rows = sized.withColumn("_of", listed).withColumn("_pattern", F.to_json(F.struct(F.array_sort(F.array_distinct("_of")).alias("s")), {"ignoreNullFields": "false"}))
    rows = rows.withColumn("_order", F.xxhash64("key", F.lit(seed)))
    found = rows.groupBy("_pattern").agg(F.first(F.array_sort(F.array_distinct("_of"))).alias("s"), F.sum("size").alias("size")).limit(MOST_PATTERNS + 1).collect()
    if len(found) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} combinations of sources")
    patterns = {tuple(r.s): r["size"] for r in found}
    sizes: dict[str | None, int] = {}
    for p, size in patterns.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + size
    targets = source_targets(sizes, weights, share, repeats) if sizes else {}
    flow = least_repetition(patterns, {s: round(t) for s, t in targets.items()}, repeats)
    spark = sized.sparkSession
    plan = spark.createDataFrame(
        [(r._pattern, sum(flow[tuple(r.s)].values()) // max(1, r["size"]), sum(flow[tuple(r.s)].values()) % max(1, r["size"])) for r in found],
        "_pattern string, _whole long, _rest long")
    about = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "_source string, source_size long, target double")

    part = F.shiftrightunsigned("_order", 52)
    sums = rows.groupBy("_pattern", part.alias("_part")).agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("_pattern").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_earlier", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum").join(plan, "_pattern")
    within = Window.partitionBy("_pattern", "_part").orderBy("_order", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("_part", part).join(sums, ["_pattern", "_part"]).withColumn("_until", F.col("_earlier") + F.sum("size").over(within))
    # A document is in when the middle of its words lies before the cut. What is then missing or
    # too much is mended by moving the one document whose size comes closest to it.
    placed = placed.withColumn("_in", (F.col("size") > 0) & (2 * F.col("_until") - F.col("size") < 2 * F.col("_rest")))
    gap = placed.groupBy("_pattern").agg((F.first("_rest") - F.sum(F.when(F.col("_in"), F.col("size")).otherwise(0))).alias("_gap"))
    placed = placed.join(gap, "_pattern")
    off = F.abs(F.abs("_gap") - F.col("size"))
    movable = placed.where((F.col("_in") == (F.col("_gap") < 0)) & (F.col("size") > 0) & (off < F.abs("_gap")))
    moved = movable.groupBy("_pattern").agg(F.min(F.struct(off.alias("off"), "_order", "size")).alias("_moved"))
    placed = placed.join(moved, "_pattern", "left")
    moves = F.coalesce((F.col("_order") == F.col("_moved._order")) & (F.col("size") == F.col("_moved.size")), F.lit(False))
    once_more = (F.col("_in") != moves).cast("long")
    copies = F.when(F.col("size") > 0, F.least(F.col("_whole") + once_more, F.lit(repeats))).otherwise(0)
    chosen = placed.withColumn("copies", copies.cast("long")).withColumn("_first", F.col("_of")[0])
    return chosen.join(about, F.col("_first").eqNullSafe(F.col("_source"))).select(*sized.columns, "copies", "source_size", "target")


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How many words of each row of (doc_id, text, source) the mix takes: doc_id, size, source_size,
    target and taken. Null texts have no words and are not taken."""
    rows = docs.select("doc_id", F.array("source").alias("sources"), F.col("doc_id").alias("key"), F.col("text").cast("string").alias("text"))
    sized = materialize(rows.mapInArrow(_count_words, frames.with_fields(rows, ["doc_id", "sources", "key"], "size long")), "sizes")
    return choose(sized, seed).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as many times as it is taken, in the columns of ``docs``."""
    key = frames.unused(docs, "_key")
    keyed = docs.withColumn(key, frames.row_key(docs, ["doc_id", "source", "text"]))
    rows = keyed.select(F.array("source").alias("sources"), F.col(key).alias("key"), "text")
    sized = materialize(rows.mapInArrow(_count_words, frames.with_fields(rows, ["sources", "key"], "size long")), "sizes")
    # Repeated rows share a key, so their copies are spread evenly over them.
    times = frames.unused(docs, "_times")
    taken = choose(sized, seed).groupBy(F.col("key").alias(key)).agg(F.ceil(F.sum("copies") / F.count("*")).cast("int").alias(times))
    joined = keyed.join(taken.where(F.col(times) > 0), key)
    return joined.withColumn(times, F.explode(F.sequence(F.lit(1), times))).select(*frames.same_columns(docs))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that their sources share the words by weight."""
    return mix(frames.documents(spark, folder))
