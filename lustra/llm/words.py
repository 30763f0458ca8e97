"""Words of whole text columns as NumPy arrays.

A word is a run of characters outside ``[\\x20\\x09-\\x0D]``. The functions here read the UTF-8
buffers of an Arrow string column directly, so no Python string is made per word. Null texts
count as empty. Texts are handled a few megabytes at a time; one text is never divided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32
#: Bytes of text handled at once; larger single texts are handled alone.
BLOCK_BYTES = 2 << 20
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def _random(seed: int, n: int) -> np.ndarray:
    return np.random.PCG64(seed).random_raw(n).astype(np.uint64)


_GRAM_WEIGHTS = _random(13, 256) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts (one more than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + n + 1]
    if data is None:
        return np.empty(0, np.uint8), np.zeros(n + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``start .. start + length - 1`` of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class Words:
    """The words of a block of texts: ``starts`` and ``ends`` (byte offsets into ``data``) and
    ``first``, the index of each text's first word (one more entry than texts)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = LOWER[data] if lower else data
        self.offsets = offsets
        space = SPACE[data]
        before = np.empty(len(data), dtype=bool)
        after = np.empty(len(data), dtype=bool)
        if len(data):
            before[0], before[1:] = True, space[:-1]
            after[-1], after[:-1] = True, space[1:]
            inner = offsets[(offsets > 0) & (offsets < len(data))]
            before[inner] = True
            after[inner - 1] = True
        self.space = space
        self.starts = np.flatnonzero(~space & before)
        self.ends = np.flatnonzero(~space & after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def texts(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: equal words give equal hashes."""
        return span_hashes(self.data, self.starts, self.ends)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]: self.ends[i]].tobytes()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, taken eight bytes at a time; equal bytes give equal hashes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    live, at = None, starts
    while True:
        piece = eight[at] & _LOW_BYTES[np.minimum(left, 8)]
        if live is None:
            out = mix(out ^ piece)
        else:
            out[live] = mix(out[live] * np.uint64(0xD6E8FEB86659FD93) ^ piece)
        more = np.flatnonzero(left > 8)
        if not len(more):
            return out
        live = more if live is None else live[more]
        at, left = at[more] + 8, left[more] - 8


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words of the block; entry ``i`` starts at word ``i``.
    The caller leaves out those that cross the end of a text."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        out += hashes[k: k + size] * _GRAM_WEIGHTS[k]
    return mix(out)


def gram_starts(words: Words, n: int) -> np.ndarray:
    """The word indexes at which ``n`` words of one text start."""
    return ragged(words.first[:-1], np.maximum(words.counts - n + 1, 0))


def blocks(batch: pa.RecordBatch, column: str = "text", lower: bool = False,
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Slices of ``batch`` of about ``limit`` bytes of text, each with its words."""
    data, offsets = buffers(batch.column(batch.schema.get_field_index(column)))
    i, n = 0, len(offsets) - 1
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1))
        yield batch.slice(i, j - i), Words(data[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i], lower)
        i = j


def signed(h: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed integers that Spark stores."""
    return h.view(np.int64)
