"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles. In each of several independent trees it walks
down a path: at every level it chooses its smallest shingle under that level's hash function, and
documents that chose alike share a node. Two sets of similarity s take the same step with
probability s, so similar documents stay together while others part. Nodes with one document end,
small nodes are compared exhaustively, larger ones branch on. Those still large at the last level
are crowded: they hold many near copies, or documents that share a long template.

Crowded documents get longer sketches and longer paths. Sorted by path, the nodes of a tree are runs
of neighbours, which tasks branch on their own. Every large node is also compared with its most
central member, which joins copies that resemble their original more than each other. Two first
trees join the copies of one text; in the others, nodes whose members are linked already are left
out, and a document meets only the nearest member of each other component. So a group of n copies
costs a multiple of n, not its square.

Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm import frames
from lustra.llm.components import components
from lustra.llm.words import Words, blocks, gram_starts, grams, mix, signed
from lustra.session import materialize

SHINGLE = 5
#: Linked when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
TREES = 16
LEVELS = 3
#: Nodes up to this size are compared exhaustively.
SMALL = 8
#: Of TREES * LEVELS chosen shingles, pairs with fewer in common are not compared in full. A pair
#: at the similarity limit falls short with a probability of about one in a million.
LEAST_ALIKE = 20
#: Crowded sets are sketched by the least shingle of each of so many bins (a power of two), and
#: walk down more and longer paths; nodes up to NODE sets are compared exhaustively.
BINS, CROWD_TREES, CROWD_LEVELS, NODE = 512, 16, 24, 512
#: Trees that join the copies of one text before the others look for what is left.
FIRST_TREES = 2
#: Crowded sets in a task, about.
CROWD_ROWS = 20_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.random.PCG64(75).random_raw(TREES * LEVELS).astype(np.uint64) | np.uint64(1)
_CROWD_STEPS = [np.random.default_rng(tree).permutation(BINS)[:CROWD_LEVELS] for tree in range(CROWD_TREES)]


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, text after text, and the number per text. A text
    with fewer words than a shingle has one, its whole sequence."""
    hashes = words.hashes()
    texts = words.texts()
    starts = gram_starts(words, SHINGLE)
    found, owner = grams(hashes, SHINGLE)[starts] if len(starts) else np.empty(0, np.uint64), texts[starts]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            found = np.concatenate([found, grams(hashes, n)[words.first[short]] ^ np.uint64(n)])
            owner = np.concatenate([owner, short])
    key = mix(found + owner.astype(np.uint64) * _ODD)
    order = np.argsort(key)
    first = np.ones(len(key), dtype=bool)
    first[order[1:][key[order][1:] == key[order][:-1]]] = False
    found, owner = found[first], owner[first]
    by_text = np.argsort(owner, kind="stable")
    return found[by_text], np.bincount(owner, minlength=len(words.counts))


def _sketch(batches):
    for batch in batches:
        for part, words in blocks(batch, lower=True):
            found, n = shingles(words)
            full = np.flatnonzero(n)
            at = np.cumsum(n)[full] - n[full]
            digests = np.zeros((2, len(n)), np.uint64)
            paths = np.zeros((len(n), TREES * LEVELS), np.uint64)
            sketch = np.zeros((len(n), TREES * LEVELS), np.uint8)
            if len(full):
                digests[0, full] = np.add.reduceat(mix(found), at)
                digests[1, full] = np.add.reduceat(mix(found ^ _ODD), at)
                for k, step in enumerate(_STEPS):
                    chosen = mix(np.minimum.reduceat(found * step, at) ^ step)
                    paths[full, k] = chosen if k % LEVELS == 0 else mix(paths[full, k - 1] + chosen)
                    sketch[full, k] = chosen.astype(np.uint8)
            size = TREES * LEVELS
            yield pa.RecordBatch.from_arrays(
                [c for c, f in zip(part.columns, part.schema) if f.name != "text"]
                + [pa.array(n.astype(np.int64)), pa.array(signed(digests[0])), pa.array(signed(digests[1])),
                   pa.array([row.tobytes() for row in sketch], pa.binary()),
                   pa.ListArray.from_arrays(np.arange(0, size * len(n) + 1, size, dtype=np.int32), pa.array(signed(paths.ravel())))],
                names=[f.name for f in part.schema if f.name != "text"] + ["n_shingles", "set1", "set2", "sketch", "paths"])


def _nodes(sets: DataFrame) -> DataFrame:
    """The last node of each set in every tree, as (row, node, size), without sets alone."""
    steps = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)),
                        lambda t: F.struct(*[F.element_at("paths", (t * LEVELS + k + 1).cast("int")).alias(f"p{k}") for k in range(LEVELS)]))
    at = sets.select("row", F.explode(steps).alias("p")).select("row", "p.*").withColumn("size", F.lit(SMALL + 1).cast("long"))
    at = at.withColumn("node", F.lit(0).cast("long"))
    for k in range(LEVELS):
        branching = at.where(F.col("size") > SMALL)
        below = branching.groupBy(f"p{k}").agg(F.count("*").alias("n")).where("n > 1")
        done = at.where(F.col("size") <= SMALL)
        moved = branching.join(below, f"p{k}").withColumns({"node": F.col(f"p{k}"), "size": F.col("n")})
        moved = moved.select(*at.columns)
        at = materialize(moved if k == 0 else done.unionByName(moved), "tree-nodes")
    return at.select("row", "node", "size")


def _long_sketch(batches):
    """A one-permutation sketch of each set, and its path of chosen shingles in every crowd tree."""
    for batch in batches:
        for part, words in blocks(batch, lower=True):
            found, n = shingles(words)
            bins = np.repeat(np.arange(len(n)), n) * BINS + (found >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
            low = np.sort(bins.astype(np.uint64) << np.uint64(32) | found & np.uint64(0xFFFFFFFF))
            first = low[np.flatnonzero(np.append(True, low[1:] >> np.uint64(32) != low[:-1] >> np.uint64(32)))] if len(low) else low
            sketch = np.zeros(len(n) * BINS, np.uint8)
            sketch[(first >> np.uint64(32)).astype(np.int64)] = 1 + (first & np.uint64(0xFFFFFFFF)) % np.uint64(255)
            sketch = sketch.reshape(-1, BINS)
            # A bin that is empty takes the value of the next one that is not.
            twice = np.concatenate([sketch, sketch], axis=1)
            at = np.where(twice > 0, np.arange(2 * BINS), 2 * BINS - 1)
            filled = np.take_along_axis(twice, np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1][:, :BINS], axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column(part.schema.get_field_index("row")), pa.array(n.astype(np.int64)), pa.array([x.tobytes() for x in sketch], pa.binary()),
                 pa.array([[x[steps].tobytes() for steps in _CROWD_STEPS] for x in filled], pa.list_(pa.binary()))],
                names=["row", "n", "sketch", "paths"])


def may_link(same: np.ndarray, empty: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Estimated similarity of sketches with ``same`` equal bins, of which ``empty`` are empty; 0
    where it cannot reach the limit. A set that hardly fills the bins is nearly known from its
    sketch, so the margin narrows."""
    seen = np.maximum(BINS - empty, 1)
    alike = (same - empty) / seen
    limit = SIMILARITY / 100
    union = np.maximum((n_a + n_b) / (1 + limit), seen)
    margin = 2.5 * np.sqrt(limit * (1 - limit) / seen * (1 - seen / union))
    sized = 100 * np.minimum(n_a, n_b) >= SIMILARITY * np.maximum(n_a, n_b)
    return np.where(sized & (alike >= limit - margin), alike, 0)


class _Crowd:
    """One partition of crowded sets of a tree, sorted by path. ``root`` names what links join."""

    def __init__(self, paths: np.ndarray, rows: np.ndarray, root: np.ndarray, n: np.ndarray, sketch: np.ndarray, forest: bool):
        self.paths, self.rows, self.root, self.n, self.sketch, self.forest = paths, rows, root, n, sketch, forest
        self.pairs: list[np.ndarray] = []

    def _add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.pairs.append(np.stack([self.rows[a], self.rows[b]]))

    def branch(self) -> None:
        open_nodes = [(0, len(self.rows), 0)]
        while open_nodes:
            low, high, level = open_nodes.pop()
            if (self.root[low:high] == self.root[low]).all():
                continue
            if high - low <= NODE:
                self.compare(low, high)
                continue
            self.meet_centre(low, high)
            if level == CROWD_LEVELS:
                # All steps chosen alike: these are copies, which their centre has just met.
                open_nodes += [(i, min(i + NODE, high), level) for i in range(low, high, NODE)]
                continue
            steps = self.paths[low:high, level]
            cuts = [low, *(low + 1 + np.flatnonzero(steps[1:] != steps[:-1])).tolist(), high]
            open_nodes += [(a, b, level + 1) for a, b in zip(cuts, cuts[1:]) if b - a > 1]

    def meet_centre(self, low: int, high: int) -> None:
        """Compare a node with the member whose sketch agrees most with all the others."""
        at = self.sketch[low:high].astype(np.int32) + np.arange(BINS, dtype=np.int32) * 256
        held = np.bincount(at.ravel(), minlength=256 * BINS)
        weight = np.where(self.sketch[low:high] > 0, held[at], 0).sum(axis=1) / np.maximum((self.sketch[low:high] > 0).sum(axis=1), 1)
        centre = low + int(weight.argmax())
        same = np.count_nonzero(self.sketch[low:high] == self.sketch[centre], axis=1)
        empty = np.count_nonzero((self.sketch[low:high] | self.sketch[centre]) == 0, axis=1)
        near = may_link(same, empty, self.n[low:high], self.n[centre]) > 0
        met = low + np.flatnonzero(near & (self.root[low:high] != self.root[centre]))
        self._add(met, np.full(len(met), centre))
        if self.forest:
            self.root[met] = self.root[centre]

    def compare(self, low: int, high: int) -> None:
        """Compare a small node exhaustively."""
        own, n, root = self.sketch[low:high], self.n[low:high], self.root[low:high]
        names, place, counts = np.unique(root, return_inverse=True, return_counts=True)
        # Every pair of different components has a member outside the largest one.
        same = np.zeros((high - low, high - low))
        for i in np.flatnonzero(place != counts.argmax()):
            same[i] = same[:, i] = np.count_nonzero(own == own[i], axis=1)
        blank = (own == 0).astype(np.float32)
        alike = may_link(same, blank @ blank.T, n[:, None], n)
        apart = root[:, None] != root
        if self.forest:
            self._spanning(low, np.where(apart, alike, 2))
            return
        # Each set meets the nearest member of every other component.
        single = counts[place] == 1
        a, b = np.nonzero(np.triu((alike > 0) & apart) & single & single[:, None])
        self._add(low + a, low + b)
        for name in names[counts > 1]:
            members = np.flatnonzero(root == name)
            nearest = members[alike[:, members].argmax(axis=1)]
            met = np.flatnonzero((root != name) & (alike[np.arange(high - low), nearest] > 0))
            self._add(low + met, low + nearest[met])

    def _spanning(self, low: int, alike: np.ndarray) -> None:
        """The links of a spanning forest, the most similar first."""
        best, by = alike[0].copy(), np.zeros(len(alike), np.int64)
        best[0] = -1
        links = []
        for _ in range(len(alike) - 1):
            i = int(best.argmax())
            if 0 < best[i] <= 1:
                links.append((i, by[i]))
            best[i] = -1
            closer = (best >= 0) & (alike[i] > best)
            best[closer], by[closer] = alike[i][closer], i
        if links:
            a, b = np.array(links).T
            self._add(low + a, low + b)


def _crowd_pairs(forest: bool):
    def run(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        tree, paths, rows, root, n, sketch = pa.Table.from_batches(held).columns
        tree, rows, root, n = (c.to_numpy() for c in (tree, rows, root, n))
        paths, sketch = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(len(rows), -1) for c in (paths, sketch))
        for own in np.split(np.arange(len(rows)), np.flatnonzero(tree[1:] != tree[:-1]) + 1):
            crowd = _Crowd(paths[own], rows[own], root[own], n[own], sketch[own], forest)
            crowd.branch()
            if crowd.pairs:
                a, b = np.concatenate(crowd.pairs, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return run


def _met_in_trees(crowd: DataFrame, trees: int, forest: bool) -> DataFrame:
    """Pairs of (row, root, n, sketch, paths) that meet in the first ``trees`` trees and may be
    similar enough. Where members of a node already have one root, none is compared."""
    parts = crowd.count() * trees // CROWD_ROWS + 1
    entries = crowd.select(F.posexplode(F.slice("paths", 1, trees)).alias("tree", "path"), "row", "root", "n", "sketch")
    # Sets with one path are dealt anew in each tree, so that copies in different tasks meet later.
    shuffled = entries.withColumn("deal", F.xxhash64("row", "tree"))
    ordered = shuffled.repartitionByRange(parts, "tree", "path", "deal").sortWithinPartitions("tree", "path", "deal").drop("deal")
    return ordered.mapInArrow(_crowd_pairs(forest), "a long, b long").distinct()


def _alike(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs whose sizes and chosen shingles allow the similarity."""
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("row").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"s_{side}")), side)
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(TREES * LEVELS)),
                           lambda i: F.substring(F.col("s_a"), i, F.lit(1)) == F.substring(F.col("s_b"), i, F.lit(1))))
    sized = 100 * F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b")
    return pairs.where(sized).where(same >= LEAST_ALIKE).select("a", "b")


def _confirm(batches):
    for batch in batches:
        names = batch.schema.names
        a, b = (batch.column(names.index(k)).to_numpy(zero_copy_only=False) for k in "ab")
        sets = []
        for side in ("text_a", "text_b"):
            own = []
            for _, words in blocks(batch.select([side]), side, lower=True):
                found, n = shingles(words)
                own += np.split(found, np.cumsum(n)[:-1])
            sets.append(own)
        linked = np.zeros(len(a), dtype=bool)
        for i, (x, y) in enumerate(zip(*sets)):
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked[i] = both > 0 and 100 * both >= SIMILARITY * (len(x) + len(y) - both)
        yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(b[linked])], names=["a", "b"])


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    other = pairs.join(texts.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b")
    both = other.join(texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of (doc_id, text): doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to), kept, and what ``one_of_each_group`` needs: ``id_key`` and ``text_key``,
    which name the row's id and text, and ``stays``, true for the one such pair that stands for
    the group.

    Texts without words, null ones included, have no shingles and no links. Rows that repeat an
    id are judged by their own text. Rows without an id link others; they stand for a group only
    where none of its rows has an id. Other columns are ignored.
    """
    text = docs.select("doc_id", frames.id_key().alias("id_key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    text = text.withColumn("text_key", F.xxhash64("text"))
    rows = text.withColumn("row", F.monotonically_increasing_id())
    fields = "n_shingles long, set1 long, set2 long, sketch binary, paths array<long>"
    found = materialize(rows.mapInArrow(_sketch, frames.with_fields(rows, ["doc_id", "id_key", "text_key", "row"], fields)), "sketches")

    # Equal sets are one vertex, named by its first row.
    same = ["set1", "set2", "n_shingles"]
    classes = materialize(found.where("n_shingles > 0").groupBy(*same).agg(
        F.min(F.struct("row", "id_key", "text_key")).alias("c"),
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "id_key", "text_key")).alias("least")), "shingle-sets")
    sets = found.join(classes.select(F.col("c.row").alias("row")), "row", "left_semi")
    sketches = sets.select("row", "n_shingles", "sketch")

    nodes = _nodes(sets)
    groups = nodes.where(F.col("size") <= SMALL).groupBy("node").agg(F.array_sort(F.collect_set("row")).alias("rows"))
    pairs = groups.select(F.posexplode("rows").alias("i", "a"), "rows").select(
        "a", F.explode(F.slice("rows", F.col("i") + 2, F.size("rows"))).alias("b")).distinct()
    pairs = materialize(_alike(pairs, sketches), "pairs")
    crowded = nodes.where(F.col("size") > SMALL).select("row")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("row"), F.lit(False).alias("crowded")).union(
        crowded.select("row", F.lit(True))).groupBy("row").agg(F.max("crowded").alias("crowded"))
    wanted = classes.select("c.*").join(wanted, "row")
    texts = materialize(text.join(wanted, ["id_key", "text_key"]).dropDuplicates(["row"]).select("row", "text", "crowded"), "compared-texts")
    crowd = materialize(texts.where("crowded").mapInArrow(_long_sketch, "row long, n long, sketch binary, paths array<binary>"), "crowd")
    links = materialize(_confirmed(_met_in_trees(crowd.withColumn("root", F.col("row")), FIRST_TREES, True), texts), "links")
    roots = components(links)

    def rooted(rows: DataFrame, side: str) -> DataFrame:
        named = roots.select(F.col("a").alias(side), F.col("root").alias("_root"))
        return rows.join(named, side, "left").withColumn(f"root_{side}", F.coalesce("_root", side)).drop("_root")

    apart = rooted(rooted(pairs, "a"), "b").where("root_a <> root_b").select("a", "b")
    still = materialize(rooted(crowd, "row").withColumnRenamed("root_row", "root"), "crowd-roots")
    more = _confirmed(apart.union(_met_in_trees(still, CROWD_TREES, False)).distinct(), texts)
    roots = components(roots.select("a", F.col("root").alias("b")).union(more))

    labels = classes.select(*same, "least", F.col("c.row").alias("a")).join(roots, "a", "left").withColumn("root", F.coalesce("root", "a"))
    labels = labels.join(labels.groupBy("root").agg(F.min("least").alias("of_root")), "root").select(*same, "of_root")
    out = found.select("doc_id", "id_key", "text_key", *same).join(labels, same, "left").withColumn(
        "component_id", F.coalesce("of_root.doc_id", "doc_id"))
    stands = (F.col("id_key") == F.col("of_root.id_key")) & (F.col("text_key") == F.col("of_root.text_key"))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                      "id_key", "text_key", F.coalesce(stands, F.lit(True)).alias("stays"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, in the columns of ``docs``.
    Different texts of different groups stay even where they share an id or have none."""
    kept = near_duplicate_groups(docs).where("stays")
    return frames.rows_named(docs, kept.select(F.col("id_key").alias("id"), F.col("text_key").alias("text")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share at least three quarters of their shingles."""
    return near_duplicate_groups(frames.documents(spark, folder)).drop("id_key", "text_key", "stays")
