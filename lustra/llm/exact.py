"""Exact duplicates by composable polynomial fingerprints.

Two texts are equal when they are the same after deleting white space (``[\\x20\\x09-\\x0D]``). A
fingerprint is a polynomial of the remaining bytes modulo two primes. The fingerprint of ``a + b``
follows from those of ``a`` and ``b`` and the length of ``b`` (shift ``a`` by that length and add),
so a huge text is cut into pieces that separate tasks hash. Equal fingerprints only suggest equal
texts: each member of a group is then compared with the text that stays, piece by piece.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm import frames
from lustra.llm.words import SPACE, buffers
from lustra.session import materialize

PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 69069069)
#: Bytes hashed in one product; powers are kept for this many positions.
CHUNK = 1 << 16
#: Characters in a piece of a huge text, and in a piece that is compared.
PIECE_CHARS = 1 << 20
_WHITE = "[\\x20\\x09-\\x0D]+"


def _powers(base: int, prime: int) -> np.ndarray:
    out = np.ones(CHUNK + 1, dtype=np.uint64)
    done = 1
    while done <= CHUNK:
        step = np.uint64(pow(base, done, prime))
        out[done: 2 * done] = out[:done][: CHUNK + 1 - done] * step % np.uint64(prime)
        done *= 2
    return out


_POWERS = tuple(_powers(b, p) for b, p in zip(BASES, PRIMES))


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """The fingerprint of two texts joined, from theirs and the length of the second."""
    return tuple((a * pow(r, right_length, p) + b) % p for a, b, r, p in zip(left, right, BASES, PRIMES))


def fingerprint(data: np.ndarray) -> tuple[int, int]:
    """The fingerprint of bytes, hashed in chunks that are then combined."""
    out = (0, 0)
    for i in range(0, len(data), CHUNK):
        part = data[i: i + CHUNK].astype(np.uint64) + np.uint64(1)
        own = tuple(int(part @ w[: len(part)][::-1]) % p for w, p in zip(_POWERS, PRIMES))
        out = combine(out, own, len(part)) if i else own
    return out


def _hash_pieces(batches):
    for batch in batches:
        data, offsets = buffers(batch.column(batch.schema.get_field_index("text")))
        rows = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            piece = data[a:b]
            dense = piece[~SPACE[piece]]
            first, second = fingerprint(dense)
            shifts = [pow(r, len(dense), p) for r, p in zip(BASES, PRIMES)]
            rows.append((first, second, *shifts, len(dense), hashlib.sha256(dense).hexdigest()))
        columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in [pa.int64()] * 5 + [pa.string()]]
        yield pa.RecordBatch.from_arrays(
            [c for c, f in zip(batch.columns, batch.schema) if f.name != "text"] + columns,
            names=[f.name for f in batch.schema if f.name != "text"] + ["h1", "h2", "s1", "s2", "size", "sha"])


_HASHES = "h1 long, h2 long, s1 long, s2 long, size long, sha string"


def _pieces(text: str, size: int) -> F.Column:
    """Pieces of ``size`` characters of a text column; an empty text has one empty piece."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.greatest(F.length(text), F.lit(1)) - 1) / size).cast("int")),
                       lambda i: F.substring(F.col(text), i * size + 1, F.lit(size)))


def _fingerprints(rows: DataFrame, piece_chars: int) -> DataFrame:
    """Replace ``text`` by its fingerprint ``(h1, h2)``, dense ``size`` and ``sha`` digest."""
    keys = [c for c in rows.columns if c != "text"]
    short = rows.where(F.length("text") <= piece_chars).mapInArrow(_hash_pieces, frames.with_fields(rows, keys, _HASHES))
    huge = rows.where(F.length("text") > piece_chars).withColumn("whole", F.sha2(F.regexp_replace("text", _WHITE, ""), 256))
    pieces = huge.select(*keys, "whole", F.posexplode(_pieces("text", piece_chars)).alias("no", "text")).repartition(*keys, "no")
    hashed = pieces.mapInArrow(_hash_pieces, frames.with_fields(pieces, [*keys, "whole", "no"], _HASHES))
    ordered = F.array_sort(F.collect_list(F.struct("no", "h1", "h2", "s1", "s2", "size")))

    def joined(h: str, s: str, prime: int) -> F.Column:
        return F.aggregate("parts", F.lit(0).cast("long"), lambda a, x: (a * x[s] + x[h]) % prime)

    whole = hashed.groupBy(*keys, "whole").agg(ordered.alias("parts")).select(
        *keys, joined("h1", "s1", PRIMES[0]).alias("h1"), joined("h2", "s2", PRIMES[1]).alias("h2"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda a, x: a + x["size"]).alias("size"), F.col("whole").alias("sha"))
    return short.drop("s1", "s2").unionByName(whole)


def _stays(*more: str) -> list[F.Column]:
    """Of a group: the row that stays (longest text, then smallest id) and the group's size."""
    best = F.min(F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", *more))
    return [best.alias("stays"), F.count("*").alias("group_size")]


def duplicate_groups(docs: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """One row per row of (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256 and
    ``text_key``, a hash of the text as it was.

    Null texts are equal to empty ones. Of rows that repeat in id and text too, one stays; rows
    without an id stay only where no equal text has one. Other columns are ignored.
    """
    text = docs.select("doc_id", frames.id_key().alias("id_key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    text = text.withColumn("text_key", F.xxhash64("text"))
    rows = text.withColumn("points", F.length("text")).withColumn("row", F.monotonically_increasing_id())
    found = materialize(_fingerprints(rows, piece_chars), "fingerprints")

    alike = ["h1", "h2", "size"]
    suspects = found.groupBy(*alike).agg(*_stays("id_key", "text_key")).where("group_size > 1")
    members = found.join(suspects, alike).select(
        "id_key", "text_key", F.col("stays.id_key").alias("of_id"), F.col("stays.text_key").alias("of_key")).distinct()
    pieces = text.join(members, ["id_key", "text_key"]).withColumn(
        "text", F.regexp_replace("text", _WHITE, "")).select(
        "id_key", "text_key", "of_id", "of_key", F.posexplode(_pieces("text", piece_chars)).alias("no", "piece"))
    kept = pieces.where((F.col("id_key") == F.col("of_id")) & (F.col("text_key") == F.col("of_key"))).select(
        "of_id", "of_key", "no", F.col("piece").alias("of_piece")).dropDuplicates(["of_id", "of_key", "no"])
    others = pieces.where((F.col("id_key") != F.col("of_id")) | (F.col("text_key") != F.col("of_key")))
    unequal = others.join(kept, ["of_id", "of_key", "no"], "left").where(
        ~F.col("piece").eqNullSafe(F.col("of_piece"))).select("id_key", "text_key").distinct().withColumn("apart", F.lit(True))

    alike = [*alike, "own"]
    parted = found.join(unequal, ["id_key", "text_key"], "left").withColumn("own", F.when(F.col("apart"), F.col("sha")).otherwise(""))
    groups = parted.groupBy(*alike).agg(*_stays())
    return parted.join(groups, alike).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"),
        F.col("sha").alias("text_sha256"), "text_key")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, in the columns of ``docs``. Different texts stay
    even where they share an id or have none."""
    kept = duplicate_groups(docs).where("kept")
    return frames.rows_named(docs, kept.select(frames.id_key().alias("id"), F.col("text_key").alias("text")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose texts differ in white space at most, and choose which stays."""
    return duplicate_groups(frames.documents(spark, folder)).drop("text_key")
