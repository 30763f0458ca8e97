"""Byte-level BPE encoding and decoding.

A text is cut into pre-tokens, and each pre-token is merged by itself. The merge that comes next is
the leftmost adjacent pair of lowest rank. A segment tree over the pairs keeps it at the root: a
merge changes at most three leaves, so each step costs a logarithmic number of updates, however
long the pre-token is. Trees of short pre-tokens are advanced together, one merge each per round.

What recurs is merged once per worker and looked up afterwards (see ``unit_ids``).
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm import frames
from lustra.llm.unit_ids import UnitIds
from lustra.llm.words import BLOCK_BYTES, buffers, ragged, span_hashes

#: The split pattern of byte-level vocabularies.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NONE = np.iinfo(np.int64).max
#: Pre-tokens of more symbols have a tree of their own.
WIDE = 256


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable bytes stand for
    themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer file (its JSON text)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        tokens = [b""] * self.size
        for token, i in ids.items():
            tokens[i] = token.encode() if token in self.special else bytes(letters[c] for c in token)
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.of_byte = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.of_byte[b] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left, right = (np.array([ids[p[k]] for p in pairs], np.int64) for k in range(2))
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = left * self.size + right
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.rank_of = dict(zip(zip(left.tolist(), right.tolist()), range(len(pairs))))
        marks = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, NONE where they do not merge. Ids may be -1."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], NONE)


def merge_long(vocabulary: Vocabulary, symbols: list[int]) -> list[int]:
    """Merge one pre-token of any length with its own segment tree."""
    n = len(symbols)
    width = 1 << max(1, (n - 1).bit_length())
    none = (NONE, 0)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank_of = vocabulary.rank_of

    def leaf(i: int) -> tuple[int, int]:
        j = after[i]
        return (rank_of.get((symbols[i], symbols[j]), NONE), i) if j < n else none

    tree = [none] * width + [leaf(i) for i in range(n)] + [none] * (width - n)
    for k in range(width - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])

    def update(i: int, value: tuple[int, int]) -> None:
        k = width + i
        tree[k] = value
        while k > 1:
            k >>= 1
            tree[k] = min(tree[2 * k], tree[2 * k + 1])

    while tree[1][0] != NONE:
        rank, i = tree[1]
        j = after[i]
        symbols[i] = int(vocabulary.merged[rank])
        symbols[j] = -1
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        update(j, none)
        update(i, leaf(i))
        if before[i] >= 0:
            update(before[i], leaf(before[i]))
    return [s for s in symbols if s >= 0]


def merge_together(vocabulary: Vocabulary, symbols: np.ndarray) -> np.ndarray:
    """Merge many pre-tokens, one per row of ids padded with -1; merged-away ids become -1."""
    rows, width = symbols.shape
    symbols = np.concatenate([symbols, np.full((rows, 1), -1)], axis=1)
    after = np.broadcast_to(np.arange(1, width + 2), (rows, width + 1)).copy()
    before = np.broadcast_to(np.arange(-1, width), (rows, width + 1)).copy()
    place = np.arange(width)

    def keyed(rank: np.ndarray, i: np.ndarray) -> np.ndarray:
        return np.where(rank == NONE, NONE, rank * width + i)

    tree = np.full((rows, 2 * width), NONE)
    tree[:, width:] = keyed(vocabulary.rank(symbols[:, :-1], symbols[:, 1:]), place)
    k = width
    while k > 1:
        tree[:, k // 2: k] = np.minimum(tree[:, k: 2 * k: 2], tree[:, k + 1: 2 * k: 2])
        k //= 2

    def update(row: np.ndarray, i: np.ndarray, value: np.ndarray) -> None:
        node = width + i
        tree[row, node] = value
        while node[0] > 1:
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    row = np.flatnonzero(tree[:, 1] != NONE)
    while len(row):
        rank, i = np.divmod(tree[row, 1], width)
        j = after[row, i]
        nxt = after[row, j]
        merged = vocabulary.merged[rank]
        symbols[row, i], symbols[row, j] = merged, -1
        after[row, i] = nxt
        before[row, np.minimum(nxt, width)] = i
        update(row, j, np.full(len(row), NONE))
        update(row, i, keyed(vocabulary.rank(merged, symbols[row, np.minimum(nxt, width)]), i))
        prior = before[row, i]
        has = np.flatnonzero(prior >= 0)
        if len(has):
            update(row[has], prior[has], keyed(vocabulary.rank(symbols[row[has], prior[has]], merged[has]), prior[has]))
        row = row[tree[row, 1] != NONE]
    return symbols[:, :-1]


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """For each character below U+10000: 0 white space, 1 letter, 2 number, 3 other."""
    text = "".join(map(chr, [*range(0xD800), *[0x21] * 0x800, *range(0xE000, 0x10000)]))
    out = np.full(0x10000, 3, np.uint8)
    for kind, pattern in enumerate([r"\s+", r"\p{L}+", r"\p{N}+"]):
        for match in regex.finditer(pattern, text):
            out[match.start(): match.end()] = kind
    return out


class Encoder:
    """Encodes texts with a vocabulary; ``units`` keeps the ids of what was met before."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.units = UnitIds(self._encode_units)

    def pieces(self, text: str) -> list[str]:
        """The pre-tokens of a text by the split pattern; special tokens stay whole."""
        marks = self.vocabulary.marks
        if marks is None or not marks.search(text):
            return PATTERN.findall(text)
        out = []
        for part in marks.split(text):
            out += [part] if part in self.vocabulary.special else PATTERN.findall(part)
        return out

    def piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte offsets of the pre-tokens of units, by character classes where these suffice."""
        text = data.tobytes().decode()
        code = np.frombuffer(text.encode("utf-32-le"), "<u4")
        at = np.flatnonzero((data & 0xC0) != 0x80)
        unit = np.searchsorted(offsets, at, side="right") - 1
        kind = letter_classes()[np.minimum(code, 0xFFFF)]
        opens = np.append(True, unit[1:] != unit[:-1])
        starts = opens.copy()
        starts[1:] |= (kind[1:] != kind[:-1]) & (kind[:-1] > 0)
        # A space belongs to the word after it; white space before that space is its own piece.
        last = np.flatnonzero((kind[1:] > 0) & (kind[:-1] == 0) & ~opens[1:])
        starts[last] = True
        starts[last + 1] = code[last] != 0x20
        hard = unit[(code == 0x27) | (code > 0xFFFF)].tolist()
        if self.vocabulary.marks is not None:
            for match in self.vocabulary.marks.finditer(text):
                hard += unit[match.start(): match.end()].tolist()
        byte_starts = np.zeros(len(data) + 1, dtype=bool)
        byte_starts[at[starts]] = True
        for u in set(hard):
            a, b = offsets[u], offsets[u + 1]
            byte_starts[a:b] = False
            sizes = [len(p.encode()) for p in self.pieces(data[a:b].tobytes().decode())]
            byte_starts[a + np.cumsum([0, *sizes[:-1]])] = True
        return np.flatnonzero(byte_starts[:-1])

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pre-tokens, given as byte spans, one after the other, and the number of each."""
        sizes = ends - starts
        lengths = np.zeros(len(starts), np.int64)
        found, owners = [], []
        width = 2
        while width <= WIDE:
            own = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > 2 else 0)))
            for i in range(0, len(own), 1 << 13):
                part = own[i: i + (1 << 13)]
                inside = np.arange(width) < sizes[part][:, None]
                at = np.where(inside, starts[part][:, None] + np.arange(width), 0)
                done = merge_together(self.vocabulary, np.where(inside, self.vocabulary.of_byte[data[at]], -1))
                lengths[part] = (done >= 0).sum(axis=1)
                found.append(done[done >= 0])
                owners.append(part)
            width *= 2
        special = self.vocabulary.special
        for k in np.flatnonzero(sizes > WIDE).tolist():
            ids = merge_long(self.vocabulary, self.vocabulary.of_byte[data[starts[k]: ends[k]]].tolist())
            lengths[k] = len(ids)
            found.append(np.array(ids))
            owners.append(np.array([k]))
        if not found:
            return np.empty(0, np.int64), lengths
        flat, owner = np.concatenate(found), np.concatenate(owners)
        place = np.empty(len(starts), np.int64)
        place[owner] = np.cumsum(lengths[owner]) - lengths[owner]
        if special:
            for k in np.flatnonzero(np.isin(sizes, [len(t.encode()) for t in special])).tolist():
                i = special.get(data[starts[k]: ends[k]].tobytes().decode())
                if i is not None:
                    flat[place[k]], lengths[k] = i, 1
        return flat[ragged(place, lengths)], lengths

    def _encode_units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self.piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        _, first, same = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        ids, lengths = self.merge(data, starts[first], ends[first])
        begin = np.cumsum(lengths) - lengths
        per_piece = lengths[same]
        total = np.concatenate([[0], np.cumsum(per_piece)])
        return ids[ragged(begin[same], per_piece)], np.diff(total[np.searchsorted(starts, offsets)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a column of texts, one after the other, and the number of ids of each."""
        return self.units.encode(*buffers(texts))


@lru_cache(maxsize=4)
def encoder(content: str) -> Encoder:
    """This worker's encoder for a tokenizer file's content."""
    return Encoder(Vocabulary(content))


def vocabulary_file(path: str | None, name: str) -> str:
    """The content of a tokenizer file; without a path, ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def text_slices(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES):
    """Slices of ``batch`` of about ``limit`` bytes each, by the values of one column."""
    at = batch.schema.get_field_index(column)
    i = 0
    while i < batch.num_rows:
        n = max(1, int(limit * (batch.num_rows - i) / max(1, batch.column(at).slice(i).nbytes)))
        yield batch.slice(i, n)
        i += n


def encode(docs: DataFrame, vocabulary: str | None = None, column: str = "text", ids: str = "ids") -> DataFrame:
    """Replace ``column`` by ``ids array<int>``. Null texts count as empty and have no ids. Where
    there is a column of that name already, it stays and the new one gets underscores.

    ``vocabulary`` is the path of a byte-level tokenizer file; see ``vocabulary_file``.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary_file(vocabulary, "byte_bpe_50k.json"))
    others = [c for c in docs.columns if c != column]
    ids = frames.unused(docs, ids)

    def run(batches):
        own = encoder(content.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                flat, lengths = own.encode(part.columns[-1])
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.ListArray.from_arrays(offsets, pa.array(flat))], names=[*plain, "ids"])

    # Arrow functions do not take columns with a dot in their name.
    plain = [f"c{i}" for i in range(len(others))]
    kept = [c.alias(p) for c, p in zip((c for c, name in zip(frames.same_columns(docs), docs.columns) if name != column), plain)]
    rows = docs.select(*kept, F.col(column).cast("string").alias("text"))
    return rows.mapInArrow(run, frames.with_fields(rows, plain, "ids array<int>")).toDF(*others, ids)


def decode(tokens: DataFrame, vocabulary: str | None = None, ids: str = "ids", column: str = "text") -> DataFrame:
    """Add the text that ``ids`` stand for, special tokens included, as ``column``. Null ids count
    as none; bytes that are not UTF-8 become U+FFFD."""
    content = tokens.sparkSession.sparkContext.broadcast(vocabulary_file(vocabulary, "byte_bpe_50k.json"))

    def run(batches):
        own = encoder(content.value).vocabulary
        for batch in batches:
            for part in text_slices(batch, ids):
                lists = part.column(part.schema.get_field_index(ids)).fill_null([])
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                sizes = own.lengths[flat]
                data = own.bytes[ragged(own.starts[flat], sizes)]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                cuts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                at = ends[cuts].tolist()
                texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, column])

    return tokens.mapInArrow(run, frames.with_fields(tokens, tokens.columns, f"`{column}` string"))


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode the texts of (doc_id, text), decode them again, and return a digest of either."""
    decoded = decode(encode(docs.select("doc_id", "text"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return round_trip(frames.documents(spark, folder))
