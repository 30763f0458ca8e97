"""Token ids of whole texts from the ids of their units, which recur.

A unit is white space and the characters after it up to the next white space. No pre-token of the
tokenizers used here reaches over the start of a unit, so a text's ids are those of its units, one
after the other. A worker encodes a unit when it first meets it and copies its ids afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from lustra.llm.words import SPACE, ragged, span_hashes

#: Units a worker remembers before it starts anew.
REMEMBERED = 600_000
_WIDE_LEADS = np.zeros(256, dtype=bool)
_WIDE_LEADS[[0xE1, 0xE2, 0xE3]] = True


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets at which units start. White space after a character that may itself be white
    space outside ASCII starts none."""
    starts = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 1:
        at = np.flatnonzero(SPACE[data[1:]] & ~SPACE[data[:-1]]) + 1
        wide = at[data[at - 1] >= 0x80]
        starts[at] = True
        unsure = (data[np.maximum(wide - 2, 0)] == 0xC2) | _WIDE_LEADS[data[np.maximum(wide - 3, 0)]]
        starts[wide[unsure]] = False
    starts[offsets[:-1]] = True
    return np.flatnonzero(starts[:-1])


class Places:
    """Maps 64-bit hashes to the numbers 0, 1, 2, ... in the order of their arrival, many at once."""

    def __init__(self, bits: int = 16):
        self.count = 0
        self.keys = np.zeros(1 << bits, np.uint64)
        self.places = np.zeros(1 << bits, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, -1 where it is unknown."""
        out = np.full(len(hashes), -1, np.int64)
        mask = np.uint64(len(self.keys) - 1)
        slot, open_at = hashes & mask, None
        while True:
            held = self.keys[slot]
            hit = held == hashes
            if open_at is None:
                out[hit] = self.places[slot[hit]]
                open_at = np.flatnonzero(~hit & (held != 0))
            else:
                out[open_at[hit]] = self.places[slot[hit]]
                open_at = open_at[~hit & (held != 0)]
            if not len(open_at):
                return out
            slot = (slot[~hit & (held != 0)] + np.uint64(1)) & mask
            hashes = hashes[~hit & (held != 0)]

    def add(self, hashes: np.ndarray) -> None:
        """Give new, distinct hashes the next places."""
        places = np.arange(self.count, self.count + len(hashes))
        self.count += len(hashes)
        if 2 * self.count > len(self.keys):
            full = np.flatnonzero(self.keys)
            hashes, places = np.concatenate([self.keys[full], hashes]), np.concatenate([self.places[full], places])
            size = 1 << (2 * self.count).bit_length()
            self.keys, self.places = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        mask = np.uint64(len(self.keys) - 1)
        slot = hashes & mask
        while len(hashes):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = hashes[free]
            won = free & (self.keys[slot] == hashes)
            self.places[slot[won]] = places[won]
            hashes, places, slot = hashes[~won], places[~won], (slot[~won] + np.uint64(1)) & mask


class UnitIds:
    """``learn`` encodes units, given as bytes and offsets, and returns their ids, one unit after
    the other, and the number of ids of each; ``cut`` finds where units start."""

    def __init__(self, learn: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
                 cut: Callable[[np.ndarray, np.ndarray], np.ndarray] = unit_starts):
        self.learn = learn
        self.cut = cut
        self._forget()

    def _forget(self) -> None:
        self.index = Places()
        self.ids = np.empty(0, np.int32)
        self.lengths = np.empty(0, np.int32)
        self.starts = np.empty(0, np.int64)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each unit in the store; new units are encoded."""
        if self.index.count > REMEMBERED:
            self._forget()
        hashes = np.maximum(span_hashes(data, starts, ends), np.uint64(1))
        places = self.index.find(hashes)
        missing = np.flatnonzero(places < 0)
        if len(missing):
            fresh, first = np.unique(hashes[missing], return_index=True)
            begin, size = starts[missing[first]], (ends - starts)[missing[first]]
            ids, lengths = self.learn(data[ragged(begin, size)], np.concatenate([[0], np.cumsum(size)]))
            self.index.add(fresh)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.lengths = np.concatenate([self.lengths, lengths.astype(np.int32)])
            places[missing] = self.index.find(hashes[missing])
        return places

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte offsets of all units and the number of ids of each."""
        starts = self.cut(data, offsets)
        if not len(starts):
            return starts, np.empty(0, np.int64)
        places = self.look_up(data, starts, np.append(starts[1:], len(data)))
        return starts, self.lengths[places].astype(np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of ids of each."""
        starts = self.cut(data, offsets)
        if not len(starts):
            return np.empty(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        at = self.look_up(data, starts, np.append(starts[1:], len(data)))
        lengths = self.lengths[at].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[ragged(self.starts[at], lengths)]
        return ids, np.diff(ends[np.searchsorted(starts, offsets)])
