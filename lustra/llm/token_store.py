"""Token ids in binary shards, each document compressed alone with a shared dictionary.

A shard holds, in order: the frames of its documents (zstandard, with a dictionary trained on
serialized ids), an index of one 20-byte entry per document (doc_id int64, frame offset uint64,
number of ids uint32), and a footer (SHA-256 of the dictionary, number of documents uint64, bytes
per id uint64, the magic ``LTOKENS1``). All numbers are little-endian. One document is read by its
index entry and its frame alone; the dictionary makes short documents compress well even so.

Tasks write shards under names of their own and report them; the table of reported shards is
written by Spark. A shard of a failed or repeated task is not in that table and does no harm.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lustra.llm import frames
from lustra.llm.bpe import text_slices, vocabulary_file
from lustra.llm.unit_ids import UnitIds, unit_starts
from lustra.llm.words import LOWER, SPACE, buffers
from lustra.session import fresh_folder

MAGIC = b"LTOKENS1"
FOOTER = 32 + 8 + 8 + 8
ENTRY = np.dtype([("doc_id", "<i8"), ("at", "<u8"), ("n", "<u4")])
#: Compressed bytes after which a shard is closed.
SHARD_BYTES = 32 << 20
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on about this many documents, chosen by a hash of their id, and on no
#: more than so many ids of each.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 2000, 4096
#: Words given to the tokenizer at once; it keeps much more than their ids meanwhile.
TOGETHER = 4096
_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a"): ord("z") + 1] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = True


class WordTokenizer:
    """A tokenizer file whose model drops white space and lowers case, run on distinct words."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.units = UnitIds(self._encode_units, self._starts)

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Starts of units, cut again between ASCII letters and the marks beside them."""
        starts = np.zeros(len(data) + 1, dtype=bool)
        starts[unit_starts(data, offsets)] = True
        starts[1:-1] |= (_LETTER[data[:-1]] & _MARK[data[1:]]) | (_MARK[data[:-1]] & _LETTER[data[1:]])
        return np.flatnonzero(starts[:-1])

    def _encode_units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = offsets.tolist()
        raw = data.tobytes()
        flat, lengths = [np.empty(0, np.int32)], []
        for i in range(0, len(at) - 1, TOGETHER):
            part = at[i: i + TOGETHER + 1]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                [raw[a:b].decode() for a, b in zip(part, part[1:])], add_special_tokens=False)]
            lengths += map(len, found)
            flat.append(np.fromiter((k for ids in found for k in ids), np.int32))
        return np.concatenate(flat), np.array(lengths, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a column of texts, one after the other, and the number of ids of each."""
        data, offsets = buffers(texts)
        return self.units.encode(np.where(SPACE[data], np.uint8(0x20), LOWER[data]), offsets)


@lru_cache(maxsize=2)
def word_tokenizer(content: str) -> WordTokenizer:
    """This worker's tokenizer for a tokenizer file's content."""
    return WordTokenizer(content)


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    if not data:
        return None
    trained = data[:4] == b"\x37\xa4\x30\xec"
    return zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for serialized ids. Too few samples for training are used as they are."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


class ShardWriter:
    """Writes the documents of one task to shards below ``root`` and reports them."""

    def __init__(self, root: str, dictionary: bytes, width: int):
        self.files, self.root = pafs.FileSystem.from_uri(root)
        self.digest = hashlib.sha256(dictionary).digest()
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        self.width = width
        self._clear()

    def _clear(self) -> None:
        self.frames: list[bytes] = []
        self.index: list[tuple[int, int, int]] = []
        self.size = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        frame = self.compressor.compress(ids.astype(f"<u{self.width}").tobytes())
        self.index.append((doc_id, self.size, len(ids)))
        self.frames.append(frame)
        self.size += len(frame)

    def close(self) -> tuple[str, int]:
        """Write the shard; its path below the root and its number of ids."""
        name = f"{uuid.uuid4().hex}.tokens"
        index = np.array(self.index, ENTRY)
        footer = self.digest + np.array([len(index), self.width], "<u8").tobytes() + MAGIC
        with self.files.open_output_stream(f"{self.root}/{name}") as out:
            out.write(b"".join([*self.frames, index.tobytes(), footer]))
        self._clear()
        return name, int(index["n"].sum())


class ShardReader:
    """Reads documents of one shard, in any order."""

    def __init__(self, path: str, dictionary: bytes):
        files, at = pafs.FileSystem.from_uri(path)
        self.file = files.open_input_file(at)
        size = self.file.size()
        footer = self.file.read_at(FOOTER, size - FOOTER)
        if footer[-8:] != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        if footer[:32] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} was written with another dictionary")
        count, self.width = np.frombuffer(footer[32:48], "<u8").tolist()
        self.end = size - FOOTER - count * ENTRY.itemsize
        self.index = np.frombuffer(self.file.read_at(count * ENTRY.itemsize, self.end), ENTRY)
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def ids(self, i: int) -> np.ndarray:
        """The ids of the shard's document number ``i``."""
        start = int(self.index["at"][i])
        end = int(self.index["at"][i + 1]) if i + 1 < len(self.index) else self.end
        return np.frombuffer(self.decompressor.decompress(self.file.read_at(end - start, start)), f"<u{self.width}").astype("<u4")


def write_tokens(docs: DataFrame, vocabulary: str | None = None, end: int = 2) -> tuple[DataFrame, bytes]:
    """Encode (doc_id, text), append ``end`` to each document and write shards in ascending order
    of doc_id. Returns the shards (part, no, path, n_tokens) and the dictionary.

    Null texts count as empty: they consist of ``end`` alone. Rows that repeat an id are all kept.
    """
    spark = docs.sparkSession
    text = vocabulary_file(vocabulary, "word_bpe_49k.json")
    content = spark.sparkContext.broadcast(text)
    root = fresh_folder(spark, "token-store")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def ids(batches):
        own = word_tokenizer(content.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                flat, lengths = own.encode(part.column(1))
                cuts = np.concatenate([[0], np.cumsum(lengths)]).tolist()
                for doc_id, a, b in zip(part.column(0).to_pylist(), cuts, cuts[1:]):
                    yield doc_id, np.append(flat[a:b], end)

    width = 2 if word_tokenizer(text).tokenizer.get_vocab_size() <= 1 << 16 else 4

    def sample(batches):
        for _, own in ids(batches):
            yield pa.RecordBatch.from_arrays([pa.array([own[:SAMPLE_IDS].astype(f"<u{width}").tobytes()], pa.binary())], names=["ids"])

    share = max(1, rows.count() // SAMPLE_DOCUMENTS)
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).mapInArrow(sample, "ids binary").collect()
    dictionary = train_dictionary(sorted(bytes(r.ids) for r in chosen))
    shared = spark.sparkContext.broadcast(dictionary)

    def write(batches):
        writer, shards = ShardWriter(root, shared.value, width), []
        for doc_id, own in ids(batches):
            writer.add(doc_id, own)
            if writer.size >= SHARD_BYTES:
                shards.append(writer.close())
        if writer.index:
            shards.append(writer.close())
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "no": i, "path": f"{root}/{name}", "n_tokens": n} for i, (name, n) in enumerate(shards)],
            pa.schema([("part", pa.int32()), ("no", pa.int32()), ("path", pa.string()), ("n_tokens", pa.int64())]))

    files, at = pafs.FileSystem.from_uri(root)
    files.create_dir(at)
    with files.open_output_stream(f"{at}/dictionary") as out:
        out.write(dictionary)
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "part int, no int, path string, n_tokens long").write.parquet(f"{root}/shards")
    return spark.read.parquet(f"{root}/shards"), dictionary


def read_tokens(shards: DataFrame, dictionary: bytes) -> DataFrame:
    """Documents of written shards: doc_id, start (ids of all documents before it), n_tokens, and
    ids as little-endian unsigned 32-bit integers."""
    shared = shards.sparkSession.sparkContext.broadcast(dictionary)
    # One row per shard, so this window stays small.
    before = Window.orderBy("part", "no").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("path", "start")

    def read(batches):
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                reader = ShardReader(path, shared.value)
                n = reader.index["n"].astype(np.int64)
                first = start + np.cumsum(n) - n
                for i in range(0, len(n), 256):
                    j = min(i + 256, len(n))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(reader.index["doc_id"][i:j].copy()), pa.array(first[i:j]), pa.array(n[i:j]),
                         pa.array([reader.ids(k).tobytes() for k in range(i, j)], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    # One task a shard: adaptive execution would merge so small a table into a single one.
    return placed.repartition(max(1, shards.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to shards, read them back, and return each one's place, length
    and checksum."""
    back = read_tokens(*write_tokens(frames.documents(spark, folder)))
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
