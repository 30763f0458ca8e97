"""Fill-in-the-middle training texts from seekable compressed frames.

A model learns to fill gaps when documents are cut in three and the middle comes last. A text is
stored as independent zstandard frames followed by an index of cumulative counts: compressed bytes,
bytes, lines and code points up to the end of each frame. The end of a line is found by the counts
and by reading the one frame that holds it. Frames that no cut touches go to the output as they are,
so a long text is neither decompressed nor compressed again as a whole.

The index is a skippable frame: any zstandard tool reads the text from the same bytes.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm import frames
from lustra.llm.bpe import text_slices
from lustra.llm.words import buffers

#: Bytes of text in a frame.
FRAME_BYTES = 1 << 16
#: Mark the start of the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = MARKS = (b"<P>", b"<S>", b"<M>")
#: Order of the parts by form; the middle is always last.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
_SKIPPABLE = 0x184D2A5A
_HEAD = struct.Struct("<II")
_FOOT = struct.Struct("<II")
_READER = zstandard.ZstdDecompressor()


def code_points(data: bytes) -> int:
    """The number of characters of UTF-8 bytes."""
    return len(data) - int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) == 0x80))


class FrameWriter:
    """Collects the pieces of a text, and whole frames of other texts, in order."""

    def __init__(self):
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.counts: list[tuple[int, int, int, int]] = []
        self.open: list[bytes] = []
        self.size = 0
        self.unfinished = False

    def write(self, piece: bytes) -> None:
        """Append bytes that end between characters."""
        if piece:
            self.open.append(piece)
            self.size += len(piece)
            self.unfinished = not piece.endswith(b"\n")
            if self.size >= FRAME_BYTES:
                self._close()

    def add(self, frame: bytes, counts: tuple[int, int, int], unfinished: bool) -> None:
        """Append a frame as it is, with its bytes, lines and characters."""
        self._close()
        self.frames.append(frame)
        self.counts.append((len(frame), *counts))
        self.unfinished = unfinished

    def _close(self) -> None:
        if self.open:
            data = b"".join(self.open)
            self.open, self.size = [], 0
            frame = self.compressor.compress(data)
            self.frames.append(frame)
            self.counts.append((len(frame), len(data), data.count(b"\n"), code_points(data)))

    def finish(self) -> bytes:
        """The frames and their index. The writer is then empty."""
        self._close()
        index = np.cumsum(np.array(self.counts, "<u8").reshape(-1, 4), axis=0, dtype="<u8").tobytes()
        foot = _FOOT.pack(self.unfinished, len(self.frames))
        out = b"".join([*self.frames, _HEAD.pack(_SKIPPABLE, len(index) + len(foot)), index, foot])
        self.frames, self.counts, self.unfinished = [], [], False
        return out


class FramedText:
    """Reads any part of a text that a ``FrameWriter`` wrote."""

    def __init__(self, data: bytes):
        self.data = data
        self.unfinished, n = _FOOT.unpack_from(data, len(data) - _FOOT.size)
        counts = np.frombuffer(data, "<u8", 4 * n, len(data) - _FOOT.size - 32 * n).reshape(-1, 4).astype(np.int64)
        #: Compressed bytes, bytes, lines and characters before each frame, and in all.
        self.at, self.bytes, self.lines, self.points = np.concatenate([np.zeros((1, 4), np.int64), counts]).T

    def __len__(self) -> int:
        return int(self.bytes[-1])

    @property
    def units(self) -> int:
        """The number of lines, a last one without a line end included."""
        return int(self.lines[-1]) + self.unfinished

    def frame(self, i: int) -> bytes:
        return _READER.decompress(self.data[self.at[i]: self.at[i + 1]])

    def end_of(self, unit: int) -> tuple[int, int]:
        """Bytes and characters up to the end of the first ``unit`` lines."""
        if unit == 0:
            return 0, 0
        if unit > self.lines[-1]:
            return len(self), int(self.points[-1])
        i = int(np.searchsorted(self.lines, unit)) - 1
        data = self.frame(i)
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
        here = int(ends[unit - self.lines[i] - 1]) + 1
        return int(self.bytes[i]) + here, int(self.points[i]) + code_points(data[:here])

    def read(self, start: int = 0, end: int | None = None) -> Iterator[bytes]:
        """The bytes from ``start`` to ``end``, one frame at a time."""
        end = len(self) if end is None else end
        i = int(np.searchsorted(self.bytes, start, side="right")) - 1
        while start < end:
            data = self.frame(i)[start - int(self.bytes[i]): end - int(self.bytes[i])]
            yield data
            start, i = start + len(data), i + 1

    def copy(self, writer: FrameWriter, start: int, end: int) -> None:
        """Append a part to another text; frames wholly inside are not decompressed."""
        first, last = int(np.searchsorted(self.bytes, start)), int(np.searchsorted(self.bytes, end, side="right")) - 1
        if first >= last:
            for piece in self.read(start, end):
                writer.write(piece)
            return
        for piece in self.read(start, int(self.bytes[first])):
            writer.write(piece)
        for i in range(first, last):
            counts = tuple(int(v[i + 1] - v[i]) for v in (self.bytes, self.lines, self.points))
            writer.add(self.data[self.at[i]: self.at[i + 1]], counts, i + 2 == len(self.at) and bool(self.unfinished))
        for piece in self.read(int(self.bytes[last]), end):
            writer.write(piece)

    def find(self, marks: Iterable[bytes]) -> list[int]:
        """Where each mark first occurs, in one pass over the frames."""
        found, tail, at = dict.fromkeys(marks, -1), b"", 0
        for piece in self.read():
            own = tail + piece
            for mark in found:
                if found[mark] < 0 and (here := own.find(mark)) >= 0:
                    found[mark] = at - len(tail) + here
            at += len(piece)
            tail = own[1 - max(map(len, found)):]
        return list(found.values())


def cut(text: FramedText, form: str, prefix_end: int, middle_end: int, writer: FrameWriter) -> bytes:
    """The text with its parts in the order of ``form``, each behind its mark."""
    parts = {PREFIX: (0, prefix_end), MIDDLE: (prefix_end, middle_end), SUFFIX: (middle_end, len(text))}
    for mark in FORMS[form]:
        writer.write(mark)
        text.copy(writer, *parts[mark])
    return writer.finish()


def restored(output: FramedText, form: str) -> Iterator[bytes]:
    """The text before it was cut, piece by piece, from the output and its form alone."""
    if form not in FORMS:
        yield from output.read()
        return
    order = FORMS[form]
    at = output.find(order)
    parts = {m: (a + len(m), b) for m, a, b in zip(order, at, [*at[1:], len(output)])}
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from output.read(*parts[mark])


def framed_texts(docs: DataFrame) -> DataFrame:
    """Store each row's text in frames: doc_id, ``frames`` and ``marked``, whether the text already
    holds one of the marks. Null texts count as empty. Other columns are left out."""

    def run(batches):
        writer = FrameWriter()
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = buffers(part.column(1))
                whole, stored, marked = data.tobytes(), [], []
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    marked.append(any(whole.find(m, a, b) >= 0 for m in MARKS))
                    while a < b:
                        end = min(a + FRAME_BYTES, b)
                        while end < b and whole[end] & 0xC0 == 0x80:
                            end += 1
                        writer.write(whole[a:end])
                        a = end
                    stored.append(writer.finish())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(stored, pa.binary()), pa.array(marked)], names=["doc_id", "frames", "marked"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, frames.with_fields(rows, ["doc_id"], "frames binary, marked boolean"))


def infilled(stored: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """Cut stored texts in three at line ends and put the middle last.

    Returns doc_id, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``
    (frames). Of 100 texts about ``share`` are cut; of those, ``suffix_first`` in 100 have the form
    ``spm``, the others ``psm``. Empty texts, texts that hold a mark and the rest stay as they are,
    with the form ``plain`` and null counts. All draws follow from ``seed`` and doc_id, so repeated
    ids are cut alike and reruns agree; a null id draws as an empty one.
    """

    def run(batches):
        writer = FrameWriter()
        for batch in batches:
            for part in text_slices(batch, "frames"):
                rows = []
                for doc_id, data, marked in zip(*(part.column(k).to_pylist() for k in range(3))):
                    text = FramedText(data)
                    draws = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
                    first, second, chosen, order = struct.unpack(">IIII", draws[:16])
                    n = text.units
                    if marked or not len(text) or chosen % 100 >= share:
                        rows.append((n, "plain", None, None, data))
                        continue
                    form = "spm" if order % 100 < suffix_first else "psm"
                    (a, before), (b, upto) = (text.end_of(k) for k in sorted((first % (n + 1), second % (n + 1))))
                    rows.append((n, form, before, upto - before, cut(text, form, a, b, writer)))
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    fields = "n long, form string, prefix_chars long, middle_chars long, output binary"
    rows = stored.select("doc_id", "frames", "marked")
    return rows.mapInArrow(run, frames.with_fields(rows, ["doc_id"], fields))


def text_of(data: bytes) -> str:
    """A stored text as a string."""
    return b"".join(FramedText(data).read()).decode()


def _digest(pieces: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def with_digests(cuts: DataFrame) -> DataFrame:
    """Replace ``output`` by the SHA-256 of its text and of the text restored from it."""
    others = [c for c in cuts.columns if c != "output"]

    def run(batches):
        for batch in batches:
            form, output = (batch.column(batch.schema.get_field_index(c)) for c in ("form", "output"))
            digests = []
            for data, kind in zip(output, form.to_pylist()):
                text = FramedText(data.as_py())
                digests += _digest(text.read()), _digest(restored(text, kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(c)) for c in others]
                + [pa.array(digests[k::2], pa.string()) for k in range(2)],
                names=[*others, "output_sha256", "restored_sha256"])

    return cuts.mapInArrow(run, frames.with_fields(cuts, others, "output_sha256 string, restored_sha256 string"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every document for infilling, and prove by digests that each can be restored."""
    return with_digests(infilled(framed_texts(frames.documents(spark, folder))))
