"""Token counts that follow edits without encoding the text again.

Each document keeps a segment tree. A leaf stands for a few dozen neighbouring pre-tokens and holds
their bytes and token count; every inner node holds the sums of its two children, and the root the
totals. An edit encodes only the pre-tokens that it touches and those at its borders, before and
after the change, and carries the difference up from the leaves.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm import frames
from lustra.llm.bpe import Encoder, encoder, text_slices, vocabulary_file
from lustra.llm.unit_ids import unit_starts
from lustra.llm.words import buffers

#: Units (white space and the word after it) in a leaf.
LEAF_UNITS = 32
#: Bytes before a place that decide whether a unit starts there.
CONTEXT = 3
EDITS = "array<struct<start:int,length:int,replacement:string>>"
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,24}")


class TokenTree:
    """Sums of bytes and tokens over the leaves of one text. Node ``k`` has the children ``2k`` and
    ``2k + 1``; row 0 of ``sums`` is bytes, row 1 tokens."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.width = sums.shape[1] // 2

    @classmethod
    def of_leaves(cls, sizes: np.ndarray, tokens: np.ndarray) -> TokenTree:
        width = 1 << max(0, (len(sizes) - 1).bit_length())
        sums = np.zeros((2, 2 * width), np.int64)
        sums[:, width: width + len(sizes)] = sizes, tokens
        k = width
        while k > 1:
            sums[:, k // 2: k] = sums[:, k: 2 * k: 2] + sums[:, k + 1: 2 * k: 2]
            k //= 2
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds byte ``at`` (the last one for the end), and that leaf's end."""
        node, before = 1, 0
        while node < self.width:
            left = int(self.sums[0, 2 * node])
            right = at >= before + left and int(self.sums[0, 2 * node + 1]) > 0
            before += left if right else 0
            node = 2 * node + right
        return node - self.width, before + int(self.sums[0, node])

    def add(self, leaf: int, size: int, tokens: int) -> None:
        node = self.width + leaf
        while node:
            self.sums[0, node] += size
            self.sums[1, node] += tokens
            node >>= 1


def _array(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8)


def _units(data: bytes, low: int, high: int) -> np.ndarray:
    """Unit starts of a text within ``(low, high)``, decided with the bytes before them."""
    before = max(0, low - CONTEXT)
    found = unit_starts(_array(data[before: high]), np.array([0, high - before])) + before
    return found[found > low]


def _region(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The smallest span around an edit that starts and ends where units do before and after it."""
    reach = 64
    while True:
        low = max(0, start - reach)
        left = _units(data, low, start)
        if len(left) or low == 0:
            first = int(left[-1]) if len(left) else 0
            break
        reach *= 4
    reach = 64
    while True:
        high = min(len(data), end + CONTEXT + reach)
        right = _units(data, end + CONTEXT - 1, high) if end + CONTEXT <= high else np.empty(0, np.int64)
        if len(right) or high == len(data):
            return first, int(right[0]) if len(right) else len(data)
        reach *= 4


def edit(own: Encoder, data: bytes, tree: TokenTree, start: int, end: int, new: bytes) -> tuple[bytes, int]:
    """Replace bytes ``start:end`` by ``new`` and update ``tree``; the new text and the number of
    bytes that were encoded."""
    first, last = _region(data, start, end)
    old, changed = data[first:last], data[first:start] + new + data[end:last]
    starts, counts = own.units.counts(_array(old), np.array([0, len(old)]))
    ends = np.append(starts[1:], len(old)) + first
    target = tree.leaf(first)[0]
    i, changes = 0, []
    while i < len(starts):
        leaf, leaf_end = tree.leaf(int(starts[i]) + first)
        j = max(i + 1, int(np.searchsorted(ends, leaf_end, side="right")))
        changes.append((leaf, -int(ends[j - 1] - first - starts[i]), -int(counts[i:j].sum())))
        i = j
    for change in changes:
        tree.add(*change)
    tree.add(target, len(changed), int(own.units.counts(_array(changed), np.array([0, len(changed)]))[1].sum()) if changed else 0)
    return data[:start] + new + data[end:], len(old) + len(changed)


def _columns(part: pa.RecordBatch, names: list[str]) -> list[pa.Array]:
    return [part.column(part.schema.get_field_index(c)) for c in names]


def with_trees(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``tree array<long>``, the token counts of ``text`` with their sums. Null texts count as
    empty. ``vocabulary`` is the path of a byte-level tokenizer file."""
    content = docs.sparkSession.sparkContext.broadcast(vocabulary_file(vocabulary, "byte_bpe_50k.json"))

    def run(batches):
        own = encoder(content.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = buffers(*_columns(part, ["text"]))
                starts, counts = own.units.counts(data, offsets)
                sizes = np.diff(np.append(starts, len(data)))
                first = np.searchsorted(starts, offsets)
                trees = []
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    at = np.arange(a, b, LEAF_UNITS)
                    leaves = [np.add.reduceat(v[:b], at) if b > a else np.zeros(1, np.int64) for v in (sizes, counts)]
                    trees.append(TokenTree.of_leaves(*leaves).sums.ravel())
                ends = np.concatenate([[0], np.cumsum([len(t) for t in trees])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, pa.array(np.concatenate(trees)))], names=[*part.schema.names, "tree"])

    return docs.mapInArrow(run, frames.with_fields(docs, docs.columns, "tree array<long>"))


def apply_edits(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Apply the column ``edits`` to ``text`` and ``tree`` and add ``encoded_bytes``, what the edits
    made necessary to encode.

    ``edits`` holds non-overlapping spans in characters, in any order; null means none. Spans that
    reach over the end of a text are cut there.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary_file(vocabulary, "byte_bpe_50k.json"))

    def run(batches):
        own = encoder(content.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                text, tree, edits = _columns(part, ["text", "tree", "edits"])
                texts, trees, encoded = text.to_pylist(), tree.to_pylist(), np.zeros(len(text), np.int64)
                for i, changes in enumerate(edits.to_pylist()):
                    if not changes:
                        continue
                    data = (texts[i] or "").encode()
                    place = np.append(np.flatnonzero((_array(data) & 0xC0) != 0x80), len(data))
                    sums = TokenTree(np.array(trees[i], np.int64).reshape(2, -1))
                    for change in sorted(changes, key=lambda c: c["start"], reverse=True):
                        start = min(change["start"], len(place) - 1)
                        end = min(start + change["length"], len(place) - 1)
                        data, more = edit(own, data, sums, int(place[start]), int(place[end]), (change["replacement"] or "").encode())
                        encoded[i] += more
                    texts[i], trees[i] = data.decode(), sums.sums.ravel()
                new = {"text": pa.array(texts, pa.string()), "tree": pa.array(trees, pa.list_(pa.int64()))}
                yield pa.RecordBatch.from_arrays(
                    [new.get(n, c) for n, c in zip(part.schema.names, part.columns)] + [pa.array(encoded)],
                    names=[*part.schema.names, "encoded_bytes"])

    return docs.mapInArrow(run, frames.with_fields(docs, docs.columns, "encoded_bytes long"))


def with_redactions(docs: DataFrame) -> DataFrame:
    """Add ``edits`` that put ``[email]`` in the place of every e-mail address of ``text``."""

    def run(batches):
        for batch in batches:
            found = [[{"start": m.start(), "length": m.end() - m.start(), "replacement": "[email]"} for m in _EMAIL.finditer(t)]
                     if t and "@" in t else None for t in _columns(batch, ["text"])[0].to_pylist()]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("replacement", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "edits"])

    return docs.mapInArrow(run, frames.with_fields(docs, docs.columns, f"edits {EDITS}"))


def tokens_of(tree: str = "tree") -> F.Column:
    """The token count at the root of a tree column."""
    return F.element_at(tree, (F.size(tree) / 2 + 2).cast("int"))


def redacted_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per row of (doc_id, text): n_tokens, the number of e-mail addresses (n_edits), n_tokens_after
    masking them, and encoded_bytes, the bytes encoded for that."""
    text = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    counted = with_trees(with_redactions(text), vocabulary).withColumn("n_tokens", tokens_of())
    return apply_edits(counted, vocabulary).select(
        "doc_id", "n_tokens", F.coalesce(F.size("edits"), F.lit(0)).cast("long").alias("n_edits"),
        tokens_of().alias("n_tokens_after"), "encoded_bytes")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document before and after masking e-mail addresses."""
    return redacted_counts(frames.documents(spark, folder))
