"""Quality rules from how often a line recurs across the documents of one host.

Menus, licence notes and share buttons are lines that many documents of a host carry. Lines are
hashed in normalised form (words only, A-Z in lower case) and the distinct documents that hold
them are counted per host. A line is removed where it is above the limit, and a document that
loses most of its words this way is rejected, as is one that fails the base rules (too short, or
too much of it repeats itself).

Copies of one document must not make its own lines look like boilerplate, so texts of the same words
count as one document, among the holders of a line and among the documents of the host.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm import frames
from lustra.llm.words import Words, blocks, buffers, gram_starts, grams, mix, signed, span_hashes
from lustra.session import materialize

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"[#*$%&|<>]"[1:-1])] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """A line is boilerplate when over ``documents`` of its host's documents hold it and these are
    over ``share`` of them, or over ``many`` where the line has ``many_words`` words or more. A
    document is depleted when fewer than ``least_words`` words or less than ``least_left`` of its
    words are left.

    In hosts of 500 documents, ordinary lines are held by up to 4.7% and boilerplate by 8.6% or
    more; in hosts of 50, ordinary lines by up to 5 documents. Short lines such as headings recur
    by themselves in a large host, so only their share counts."""

    share: float = 0.07
    documents: int = 5
    many: int = 10_000
    many_words: int = 5
    least_words: int = 10
    least_left: float = 0.5


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text, first word and word count of every line that has a word."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.sort(np.concatenate([words.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, words.offsets[1:]]))
    first = np.searchsorted(words.starts, starts)
    n = np.searchsorted(words.starts, ends) - first
    full = np.flatnonzero(n > 0)
    starts, ends, first, n = starts[full], ends[full], first[full], n[full]
    return starts, ends, np.searchsorted(words.offsets, starts, side="right") - 1, first, n


def _line_keys(words: Words, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Hashes of lines, or of whole texts, as sequences of lower-case words."""
    lower = Words.__new__(Words)
    lower.data = np.where((words.data >= 65) & (words.data <= 90), words.data + 32, words.data).astype(np.uint8)
    h = span_hashes(lower.data, words.starts, words.ends)
    at = np.arange(len(h)) - np.repeat(first, n) if len(h) else np.empty(0, np.int64)
    placed = mix(h + at.astype(np.uint64) * _ODD)
    return mix(np.add.reduceat(placed, first) + n.astype(np.uint64)) if len(first) else np.empty(0, np.uint64)


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words inside windows that occur twice or more in that text."""
    starts = gram_starts(words, REPEAT_WINDOW)
    if not len(starts):
        return np.zeros(len(words.counts), np.int64)
    texts = words.texts()
    key = mix(grams(words.hashes(), REPEAT_WINDOW)[starts] + texts[starts].astype(np.uint64) * _ODD)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(words) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(change, starts[twice], 1)
    np.add.at(change, starts[twice] + REPEAT_WINDOW, -1)
    covered = np.cumsum(change)[: len(words)] > 0
    return np.bincount(texts[covered], minlength=len(words.counts))


def _describe(batches):
    for batch in batches:
        for part, words in blocks(batch):
            n_texts = len(words.counts)
            starts, ends, text, first, n = _lines(words)
            raw = mix(span_hashes(words.data, starts, ends) + text.astype(np.uint64) * _ODD)
            distinct = np.unique(raw, return_index=True)[1]
            lines = np.bincount(text, minlength=n_texts)
            keys = _line_keys(words, first, n)
            offsets = np.concatenate([[0], np.cumsum(lines)]).astype(np.int32)
            digest = np.zeros(n_texts, np.int64)
            full = np.flatnonzero(words.counts)
            digest[full] = signed(_line_keys(words, words.first[full], words.counts[full]))
            code_points = ~words.space & ((words.data & 0xC0) != 0x80)
            stats = [
                words.counts, _sums(code_points, words.offsets), _sums(_SYMBOL[words.data], words.offsets),
                lines - np.bincount(text[distinct], minlength=n_texts), _repeated_words(words), digest,
            ]
            yield pa.RecordBatch.from_arrays(
                [c for c, f in zip(part.columns, part.schema) if f.name != "text"]
                + [pa.array(x.astype(np.int64)) for x in stats]
                + [pa.ListArray.from_arrays(offsets, pa.array(signed(keys))),
                   pa.ListArray.from_arrays(offsets, pa.array(n.astype(np.int32)))],
                names=[f.name for f in part.schema if f.name != "text"]
                + ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "digest", "lines", "line_words"],
            )


def _described(rows: DataFrame) -> DataFrame:
    """Counts and hashed lines of each row of (key columns, host, text)."""
    schema = frames.with_fields(rows, [c for c in rows.columns if c != "text"],
                                "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                "digest long, lines array<long>, line_words array<int>")
    return rows.mapInArrow(_describe, schema)


def _judged(rows: DataFrame, limits: Limits) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``removed_words`` and ``removed_lines`` to described rows."""
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "line-quality")
    held = rows.select("row", "host", "digest", F.explode(F.arrays_zip("lines", "line_words")).alias("l")).select(
        "row", "host", "digest", F.xxhash64("host", "l.lines").alias("place"), "l.lines", "l.line_words")
    per_line = held.groupBy("host", "place", "digest").agg(F.lit(1).alias("one"), F.max("line_words").alias("words")).groupBy("host", "place").agg(
        F.sum("one").alias("holders"), F.max("words").alias("words")).where(F.col("holders") > limits.documents)
    hosts = rows.where("n_words > 0").groupBy(F.col("host").alias("of_host"), "digest").agg(F.lit(1).alias("one")).groupBy("of_host").agg(F.sum("one").alias("host_documents"))
    many = (F.col("holders") > limits.many) & (F.col("words") >= limits.many_words)
    common = per_line.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).where(
        many | (F.col("holders") > limits.share * F.col("host_documents"))).select("place")
    lost = held.select("row", "place", "lines", "line_words").join(common, "place", "left_semi").groupBy("row").agg(
        F.sum("line_words").alias("removed_words"), F.collect_set("lines").alias("removed_lines"))
    left = F.col("n_words") - F.col("removed_words")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    depleted = (F.col("removed_words") > 0) & ((left < limits.least_words) | (left < limits.least_left * F.col("n_words")))
    return (rows.join(lost, "row", "left").withColumn("removed_words", F.coalesce("removed_words", F.lit(0).cast("long")))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted))


def line_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per document of (doc_id, text, source): its counts and whether it is kept.

    Null texts count as empty and fail the base rules; documents without a source share one
    host. Repeated rows are judged alike. Other columns are ignored.
    """
    rows = docs.select("doc_id", F.col("source").alias("host"), F.col("text").cast("string").alias("text"))
    return _judged(_described(rows), limits).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words")


def _without_lines(batches):
    for batch in batches:
        names = batch.schema.names
        removed, text_at = batch.column(len(names) - 1), names.index("text")
        texts = batch.column(text_at).to_pylist()
        for i in np.flatnonzero(removed.is_valid().to_numpy(zero_copy_only=False)):
            gone = set(removed[int(i)].as_py())
            words = Words(*buffers(pa.array([texts[i]], pa.string())))
            starts, ends, _, first, n = _lines(words)
            drop = {int(s) for s, k in zip(starts, signed(_line_keys(words, first, n)).tolist()) if k in gone}
            kept, at = [], 0
            for line in texts[i].encode().split(b"\n"):
                if at not in drop:
                    kept.append(line)
                at += len(line) + 1
            texts[i] = b"\n".join(kept).decode()
        columns = [pa.array(texts, pa.string()) if j == text_at else c for j, c in enumerate(batch.columns)]
        yield pa.RecordBatch.from_arrays(columns[:-1], names=names[:-1])


def clean_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, without their boilerplate lines, in the columns of ``docs``.

    ``n_chars``, where there is such a column, is set anew for shortened texts.
    """
    key = frames.unused(docs, "_row_key")
    gone = frames.unused(docs, "_removed_lines")
    keyed = docs.withColumn(key, frames.row_key(docs, ["doc_id", "source", "text"]))
    rows = keyed.select(F.col(key).alias("key"), F.col("source").alias("host"), F.col("text").cast("string").alias("text"))
    verdicts = _judged(_described(rows), limits).where("kept").select(
        F.col("key").alias(key), F.col("removed_lines").alias(gone)).dropDuplicates([key])
    kept = keyed.join(verdicts, key).select(*frames.same_columns(docs), gone)
    # Arrow functions do not take columns with a dot in their name.
    plain = ["text" if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)]
    kept = kept.toDF(*plain, "removed_lines")
    out = kept.mapInArrow(_without_lines, kept.drop("removed_lines").schema).toDF(*docs.columns)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its own repetition and by its host's recurring lines."""
    return line_quality(frames.documents(spark, folder))
